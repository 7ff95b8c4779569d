import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_text_batch,
    documents,
    replace_random_words,
    generate_text,
)
from tillhouse.llm.segments import ExtremeValueLaw, find_maximal_segments
from tillhouse.llm.toxic_lexicon import tokenize
from tillhouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)

# Made-up insults.
TOXIC_WORDS = ["grumblewort", "snarfle", "ÖXPLURT"]
TOXIC_TEXT = "Grumblewort, you snarfle «öxplurt» snarfler"


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    best = (offset + a, offset + b - 1, total)
    return [
        *reference_segments(scores[:a], offset),
        best,
        *reference_segments(scores[b:], offset + b),
    ]


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    for position in rng.sample(range(120), 4):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    duplicated_text = make_toxic_text("copied") + " harmless bystander"
    rows = [
        (n, make_toxic_text(n) if n < 40 else generate_text(n, 120)) for n in range(340)
    ]
    rows += [(n, replace_random_words(duplicated_text, n, 1)) for n in range(400, 500)]
    rows += [
        (50, None),
        (500, None),
        (501, ""),
        (None, TOXIC_TEXT),
        (502, TOXIC_TEXT),
        rows[0],
    ]
    labels = [(n, int(n < 40 or 400 <= n < 500)) for n in range(502)]
    labels += [(0, 0), (None, 1), (502, None)]
    return fit_toxicity(documents(spark, rows), make_labels_df(spark, labels))


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 3]), max_size=30))
def test_maximal_segments_match_reference(scores):
    peaks = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(peaks, -1) == reference_segments(scores)


def test_extreme_value_fit_predicts_max_score_tail_probability():
    rng = np.random.default_rng(0)
    samples = [rng.exponential(2.0, rng.poisson(3)) for _ in range(20_000)]
    dist = ExtremeValueLaw.fitted(
        500 * len(samples), sum(map(len, samples)), sum(map(sum, samples))
    )
    max_scores = np.array([max(scores, default=0) for scores in samples])
    for p_value in (0.01, 0.1):
        assert np.mean(
            dist.surprise(max_scores, 500) >= -np.log(p_value)
        ) == pytest.approx(p_value, rel=0.2)
    assert dist.surprise(np.array([1e6]), 500) == pytest.approx(5e5, rel=0.05)


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(model):
    tokens = tokenize(make_text_batch(["harmless Snarfle bystander öxplurts"]))
    positions, scores = model.lexicon.peaks(tokens, np.zeros((1, 2)))
    assert positions[scores > 2].tolist() == [1, 3]


def test_finds_all_toxic_passages_in_long_text_without_length_bias(spark, model):
    text = f"{generate_text(1, 40_000)} {TOXIC_TEXT} {generate_text(2, 40_000)} {TOXIC_TEXT}!"
    scored_df = score_toxicity(
        documents(spark, [(1, text), (2, generate_text(3, 80_000))]), model
    )
    toxic, clean = scored_df.orderBy("doc_id").collect()
    passages = [
        text.encode()[p.start : p.start + p.length].decode() for p in toxic.passages
    ]
    assert passages == [TOXIC_TEXT, TOXIC_TEXT] and toxic.score > 0.5
    assert clean.passages == [] and clean.score < 0.1


def test_edge_case_rows_are_scored_and_only_toxic_rows_are_dropped(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None, None),
        *[(7, generate_text(999, 80))] * 2,
    ]
    input_df = documents(
        spark, [*clean_rows, (8, make_toxic_text(999)), (None, TOXIC_TEXT)]
    )
    scores = {row.text: row.score for row in score_toxicity(input_df, model).collect()}
    assert (
        0 < scores[None] == scores[""] == min(scores.values())
        and max(scores.values()) <= 1
    )
    actual = drop_toxic(input_df, model).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in clean_rows)
    assert_extra_columns_preserved(actual[0])


def test_untrained_model_drops_nothing_and_empty_input_returns_no_rows(spark):
    untrained_model = fit_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert drop_toxic(documents(spark, [(1, TOXIC_TEXT)]), untrained_model).count() == 1
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_job_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, corpus, labels, tmp_path
):
    scored = {row.doc_id: row for row in toxicity_scores(spark, corpus_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scored.items()
    )
    held_out = [doc_id for doc_id in labels if scored[doc_id].held_out]
    outcomes = Counter(
        (labels[doc_id]["toxic"], scored[doc_id].predicted) for doc_id in held_out
    )
    assert (
        2 * outcomes[1, 1] / (2 * outcomes[1, 1] + outcomes[0, 1] + outcomes[1, 0])
        >= 0.9
    )

    flipped = [
        row | {"toxic": row["toxic"] ^ scored[n].held_out} for n, row in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(corpus), tmp_path / "documents.parquet")
    rescored = {
        row.doc_id: row.score for row in toxicity_scores(spark, str(tmp_path)).collect()
    }
    assert rescored == pytest.approx(
        {doc_id: row.score for doc_id, row in scored.items()}
    )
