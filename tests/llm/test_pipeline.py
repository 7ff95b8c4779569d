from collections import Counter

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    reference_token_ids,
    generate_text,
)
from tillhouse.llm.tokenizer import WORD_BPE
from tillhouse.storage.scratch import materialize_parquet


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, corpus, labels, tmp_path
):
    pieces = run(spark, corpus_dir, str(tmp_path)).collect()
    non_toxic, trimmed, deduped, mixed = (
        pq.read_table(tmp_path / name).to_pylist() for name, _ in STAGES[:-1]
    )
    ids = [
        {row["doc_id"] for row in rows}
        for rows in (corpus, non_toxic, trimmed, deduped, mixed)
    ]
    assert ids[0] > ids[1] > ids[2] > ids[3] > ids[4]
    assert all(
        rows[0].keys() == corpus[0].keys()
        for rows in (non_toxic, trimmed, deduped, mixed)
    )

    outcomes = Counter(
        (row["toxic"], doc_id in ids[1]) for doc_id, row in labels.items()
    )
    assert (
        outcomes[0, False] <= 0.02 * outcomes[0, True]
        and outcomes[1, True] <= 0.3 * outcomes[1, False]
    )
    doc_lines = (row["text"].split("\n") for row in trimmed)
    windows = Counter(
        window for lines in doc_lines for window in zip(lines, lines[1:], lines[2:])
    )
    assert max(windows.values()) == 1
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)
    assert len({row["text"] for row in deduped}) == len(deduped)
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}

    remaining_tokens = Counter()
    for row in mixed:
        remaining_tokens[row["doc_id"]] += (
            len(reference_token_ids(WORD_BPE, row["text"])) + 1
        )
    for piece in pieces:
        remaining_tokens[piece.doc_id] -= piece.length
    assert set(remaining_tokens.values()) == {0}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus_dir, tmp_path):
    text = generate_text(1, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(2, 9), None, None),
        (7, text),
        (7, text),
    ]
    docs_df = input_df = documents(
        spark, [*rows, (8, replace_random_words(text, 8, 5))]
    )
    counts = []
    for name, stage in STAGES[:-1]:
        docs_df = materialize_parquet(
            stage(spark, docs_df, corpus_dir), str(tmp_path / name)
        )
        assert docs_df.dtypes == input_df.dtypes
        assert_extra_columns_preserved(docs_df.first())
        counts.append(docs_df.count())
    assert counts[:3] == [10, 10, 8]
    assert (
        STAGES[-1][1](spark, docs_df, corpus_dir).filter("piece = 0").count()
        == counts[3]
    )


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, stage in STAGES:
        assert stage(spark, documents(spark, []), corpus_dir).collect() == []
