import random
from collections import Counter

from tests.compare import get_physical_plan, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    get_reference_rows,
    split_into_words,
)
from tillhouse.llm.line_dedup import (
    deduplicated_lines,
    drop_repeated_lines,
    remove_repeated_lines,
)


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for start, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen and split_into_words("".join(window)):
                removed_indices |= {start, start + 1, start + 2}
            seen.add(window)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and cleaned_text, len(lines), len(removed_indices)


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (None, "a\nb\nc\nnull ids come last"),
        (2, "x\na\nb\nc\nd\ny\nb\nc"),
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "p\nq\nr\np\nq\nr\n"),
        (4, "a\nb"),
        (5, "a\nb\nc "),
    ]
    cleaned_rows = remove_repeated_lines(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in cleaned_rows
    ) == {
        (1, "a\nb\nc\nd", 0): 2,
        (2, "x\ny\nb\nc", 4): 1,
        (3, "p\nq\nr\n", 3): 1,
        (4, "a\nb", 0): 1,
        (5, "a\nb\nc ", 0): 1,
        (None, "null ids come last", 3): 1,
    }
    assert_extra_columns_preserved(cleaned_rows[0])


def test_matches_reference_on_random_edge_case_and_long_texts(spark, cluster_like):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["", " ", *"abcdé"], k=rng.randrange(12)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(str(n % 70_000) for n in range(120_000)),
    ]
    rows = list(enumerate(texts))
    cleaned_df = remove_repeated_lines(documents(spark, rows))
    actual = collect_tuples(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed_lines")
    )
    assert sorted(actual) == list(reference_line_dedup(rows))


def test_drops_only_documents_emptied_by_deduplication(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, None), (4, ""), (5, "a\nb\nc\nd")]
    input_df = documents(spark, rows)
    deduplicated_df = drop_repeated_lines(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        rows[0],
        rows[2],
        rows[3],
        (5, "d"),
    ]


def test_keeps_shared_span_once_for_different_texts_with_same_id(spark):
    cleaned_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert sorted(row.n_removed_lines for row in cleaned_df.collect()) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, corpus_dir):
    cleaned_df = deduplicated_lines(spark, corpus_dir)
    assert sorted(collect_tuples(cleaned_df)) == sorted(
        get_reference_rows(corpus_dir, "deduplicated_lines")
    )
    assert not any(
        name in get_physical_plan(cleaned_df) for name in ("Python", "Arrow", "Pandas")
    )
