"""Deduplicates three-line windows across a corpus using only built-in Spark functions.

Windows are shuffled as 128-bit hashes. First occurrences are found with an aggregation, which
combines frequent windows map-side, and a join whose skewed partitions Spark can split.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.llm.corpus import (
    KEY,
    select_keyed_texts,
    read_corpus,
    unwrap_rows,
    join_document_results,
)
from tillhouse.llm.workspace import workspace
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require_positive
from tillhouse.storage.scratch import checkpoint

WINDOW_LINES = 3

_HAS_WORD = r"RLIKE '[^\\x20\\x09-\\x0D]'"


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text without the three-line windows seen earlier in the corpus."""
    cleaned = remove_repeated_lines(read_corpus(spark, source_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds and compared exactly. A line is removed if it belongs to a window
    of consecutive lines that also occurs earlier, either in a document with a lower id or in the
    same document. Whitespace-only windows never match, and texts shorter than one window are
    unchanged. A null text stays null and has zero lines.

    Duplicate rows count as one document and all get the same text; texts that share an id are
    ordered by hash. Texts are never truncated. Other columns are preserved unless their names
    collide with the count columns. Empty input produces empty output.
    """
    return unwrap_rows(
        _with_cleaned_text(documents, window_lines),
        text="cleaned",
        n_lines="coalesce(array_size(lines), 0L)",
        n_removed_lines="coalesce(array_size(covered), 0L)",
    )


def drop_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but omit the counts and drop rows that lose all words."""
    cleaned = _with_cleaned_text(documents, window_lines)
    # Unlike a filter, a generator is not pushed down into the expressions it depends on.
    retained_text_expr = (
        f"explode(filter(array(cleaned), text -> covered IS NULL OR text {_HAS_WORD}))"
    )
    return unwrap_rows(
        cleaned.select("row", *aliased_columns(cleaned=retained_text_expr)),
        text="cleaned",
    )


def _with_cleaned_text(documents: DataFrame, window_lines: int) -> DataFrame:
    require_positive(window_lines=window_lines)
    joined = join_document_results(
        documents, _find_duplicate_lines(documents, window_lines)
    )
    retained_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), covered), n -> lines[n])"
    )
    return with_expressions(
        with_expressions(joined, lines=r"split(row.text, '\n')"),
        cleaned=rf"if(covered IS NULL, row.text, array_join({retained_lines_expr}, '\n'))",
    )


def _find_duplicate_lines(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return the line indices covered by duplicate windows for each document that has any."""
    position_expr = "struct(id_key, text_key, line)"
    with workspace(documents.sparkSession) as store:
        windows = store(_hash_line_windows(documents, window_lines))
        first_occurrences = store(
            windows.groupBy("high", "low")
            .agg(*aliased_columns(earliest=f"min({position_expr})", copies="count(*)"))
            .filter("copies > 1")
        )
        duplicates = windows.join(first_occurrences, ["high", "low"]).filter(
            f"{position_expr} <> earliest"
        )
        lines = duplicates.select(
            *KEY,
            *aliased_columns(n=f"explode(sequence(line, line + {window_lines - 1}))"),
        )
        return checkpoint(
            lines.groupBy(*KEY).agg(*aliased_columns(covered="collect_set(n)"))
        )


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """Return the start line and both 64-bit hash halves of every non-blank window."""
    starts_expr = f"sequence(1, size(lines) - {window_lines - 1})"
    windows_expr = (
        f"transform({starts_expr}, start -> slice(lines, start, {window_lines}))"
    )
    return (
        with_expressions(select_keyed_texts(documents), lines=r"split(text, '\n')")
        .selectExpr(
            *KEY,
            f"posexplode(if(size(lines) >= {window_lines}, {windows_expr}, NULL)) AS (line, run)",
        )
        .filter(f"concat_ws('', run) {_HAS_WORD}")
        .select(
            *KEY,
            "line",
            *aliased_columns(high="xxhash64(1, run)", low="xxhash64(2, run)"),
        )
    )
