"""Reject documents that fail either base rule or are outliers for their language and source.

Texts are scanned once. All later steps use only a few statistics per document.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from tillhouse.llm.batches import Columns, map_batches
from tillhouse.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    wrap_with_keys,
    read_corpus,
    unwrap_rows,
)
from tillhouse.llm.outliers import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_expr,
)
from tillhouse.llm.texts import WHITE_SPACE, Spans, Texts
from tillhouse.llm.workspace import Store, workspace
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require_positive
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.storage.scratch import checkpoint

PEER_GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_EXTRA_COUNT_COLUMNS = ("n_lines", "n_capitals", "n_digits")
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3

# Maps each feature, transformed to be approximately normal, to its resolution: the variation
# expected between good texts, even in a source that happens to have zero variance.
_FEATURE_RESOLUTIONS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.09,
    "asin(sqrt(n_dup_lines / n_lines))": 0.16,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return assess_quality(read_corpus(spark, source_dir))


def assess_quality(
    documents: DataFrame,
    peers: Sequence[str] = PEER_GROUP_COLUMNS,
    min_peers: int = 50,
    support: float = 0.6,
    false_alarm_rate: float = 1e-6,
) -> DataFrame:
    """Return only ``doc_id``, counts, ``base_failed``, ``kept`` and ``distance`` for each row.

    ``base_failed`` is true if the text is null, has fewer than 50 words, or has over half of its
    words in repeated trigrams. The remaining rows, including duplicates, form the baseline for
    their peer group, defined by the ``peers`` columns with null treated as a regular value. They
    are ``kept`` unless their Mahalanobis ``distance`` is above the threshold that an inlier would
    exceed with probability ``false_alarm_rate``.

    A group with fewer than ``min_peers`` such rows falls back to a coarser one by dropping the
    last ``peers`` column, repeatedly, up to the whole corpus. If that is also too small, the
    distance is null and only the base rules apply. Texts are never truncated, and empty input
    gives empty output.
    """
    results = _compute_quality_results(
        documents, peers, min_peers, support, false_alarm_rate
    )
    return results.select(
        "doc_id", *_BASE_COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame,
    peers: Sequence[str] = PEER_GROUP_COLUMNS,
    min_peers: int = 50,
    support: float = 0.6,
    false_alarm_rate: float = 1e-6,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    results = _compute_quality_results(
        documents, peers, min_peers, support, false_alarm_rate
    )
    rejected = (
        results.filter("NOT kept").select(*KEY, "circles").distinct().hint("rebalance")
    )
    return unwrap_rows(
        _with_peer_group_hashes(documents, peers).join(
            rejected, [*KEY, "circles"], "left_anti"
        )
    )


def _compute_quality_results(
    documents: DataFrame,
    peers: Sequence[str],
    min_peers: int,
    support: float,
    false_alarm_rate: float,
) -> DataFrame:
    require_positive(min_peers=min_peers)
    if not (0.5 <= support < 1 and 0 < false_alarm_rate < 1):
        raise ValueError(
            "support must lie from 0.5 to below 1, false_alarm_rate between 0 and 1"
        )
    n_features = len(_FEATURE_RESOLUTIONS)
    count_schema = ", ".join(
        f"{name} bigint" for name in (*_BASE_COUNT_COLUMNS, *_EXTRA_COUNT_COLUMNS)
    )
    schema = f"{KEY_SCHEMA}, doc_id bigint, circles array<bigint>, {count_schema}"
    texts = _with_peer_group_hashes(documents, peers).select(
        *KEY, "row.doc_id", "circles", "row.text"
    )
    base_failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats = with_expressions(
        map_batches(texts, _measure, schema),
        base_failed=base_failed_expr,
        x=f"if({base_failed_expr} OR word_chars = 0, NULL, array({', '.join(_FEATURE_RESOLUTIONS)}))",
        circle="circles[0]",
    )
    with workspace(documents.sparkSession) as store:
        stats = store(stats)
        valid_stats = stats.filter("x IS NOT NULL")
        group_mapping = broadcast_if_small(
            _select_peer_groups(valid_stats, min_peers, store)
        )
        selected_groups = broadcast_if_small(group_mapping.select("peers").distinct())
        features = valid_stats.selectExpr("explode(circles) AS peers", "x").join(
            selected_groups, "peers"
        )
        estimates = fit_robust_covariance(
            store(features), list(_FEATURE_RESOLUTIONS.values()), support
        )
        with_estimates = stats.join(group_mapping, "circle", "left").join(
            estimates, "peers", "left"
        )
        threshold = chi_square_quantile(1 - false_alarm_rate, n_features) ** 0.5
        results = with_expressions(
            with_expressions(
                with_estimates, distance=f"sqrt({squared_mahalanobis_expr(n_features)})"
            ),
            kept=f"NOT base_failed AND coalesce(distance <= {threshold}D, true)",
        )
        columns = (
            *KEY,
            "circles",
            "doc_id",
            *_BASE_COUNT_COLUMNS,
            "base_failed",
            "kept",
            "distance",
        )
        return checkpoint(results.select(*columns))


def _with_peer_group_hashes(documents: DataFrame, peers: Sequence[str]) -> DataFrame:
    """Add ``circles``, each document's peer group hashes from the finest to the whole corpus."""
    hash_inputs = [f"row.`{name}` IS NULL, row.`{name}`" for name in peers]
    hash_exprs = (
        f"xxhash64({', '.join(['0', *hash_inputs[:n]])})"
        for n in range(len(peers), -1, -1)
    )
    return with_expressions(
        wrap_with_keys(documents), circles=f"array({', '.join(hash_exprs)})"
    )


def _select_peer_groups(
    valid_stats: DataFrame, min_peers: int, store: Store
) -> DataFrame:
    """Map each finest-level group (``circle``) to the group used as its baseline (``peers``)."""
    group_counts = valid_stats.groupBy("circle", "circles").count()
    candidates = store(
        group_counts.selectExpr(
            "circle", "count", "posexplode(circles) AS (width, peers)"
        )
    )
    sizes = candidates.groupBy("peers").agg(*aliased_columns(size="sum(count)"))
    eligible = candidates.join(
        sizes.filter(f"size >= {min_peers}").hint("rebalance"), "peers"
    )
    return eligible.groupBy("circle").agg(
        *aliased_columns(peers="min_by(peers, width)")
    )


def _measure(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    words = texts.words()
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
        for text in texts
    ]
    return {name: batch[name] for name in (*KEY, "doc_id", "circles")} | {
        "n_words": np.diff(words.bounds),
        "word_chars": texts.sizes - texts.count(WHITE_SPACE + _CONTINUATION_BYTES),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_capitals": texts.count(string.ascii_uppercase.encode()),
        "n_digits": texts.count(string.digits.encode()),
    }


def _count_repeated_words(words: Spans) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    hashes, n_remaining = words.window_hashes(_REPEAT_WINDOW)
    starts = np.flatnonzero(n_remaining >= _REPEAT_WINDOW)
    ngram_keys = (hashes + words.owners.view(np.uint64) * GOLDEN_GAMMA)[starts]
    order = np.argsort(ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    repeat_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return np.diff(sizes_to_offsets(is_covered)[words.bounds])
