from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_text_batch,
    documents,
    replace_random_words,
    reference_components,
    generate_text,
    get_reference_rows,
)
from tillhouse.llm.minhash import shingle_sets, compute_signatures
from tillhouse.llm.near_dedup import (
    _SimilarityLinker,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicates,
)
from tillhouse.llm.workspace import workspace


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


ROWS = [
    *enumerate(EDGE_CASE_TEXTS * 2),
    (12, "Two WORDS"),
    (13, "two\n\twords "),
    (14, "two words more"),
    (15, "ÄRGER"),
    (16, "ärger"),
    (17, make_number_text(0, 24)),
    (18, make_number_text(0, 21)),
    (19, make_number_text(4, 24)),
    (20, generate_text(20, 60_000)),
    (21, replace_random_words(generate_text(20, 60_000), 21, 100)),
    *[(22, generate_text(22, 40))] * 3,
    *(
        (30 + step, make_number_text(1000 + 6 * step, 1100 + 6 * step))
        for step in range(25)
    ),
    *(
        (
            doc_id,
            replace_random_words(generate_text("copy", 150), doc_id, 1 + doc_id % 3),
        )
        for doc_id in range(100, 160)
    ),
    *(
        (doc_id, f"{generate_text('frame', 80)} {generate_text(doc_id, doc_id % 25)}")
        for doc_id in range(201, 250)
    ),
    (None, generate_text(22, 40)),
    (None, generate_text(23, 40)),
]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def components(sets, threshold_percent):
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return reference_components(len(sets), edges)


@pytest.mark.parametrize("words", [12, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    errors = []
    for seed in range(60):
        pair = [generate_text(seed, words), generate_text(seed, words * 3 // 4)]
        sig_a, sig_b = compute_signatures(*shingle_sets(make_text_batch(pair)), 210)
        errors.append(
            np.mean(sig_a == sig_b) - len(shingles(pair[1])) / len(shingles(pair[0]))
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_groups_match_brute_force(spark):
    sets = [shingles(text) for _, text in ROWS]
    actual = collect_tuples(group_near_duplicates(documents(spark, ROWS), 0.85))
    assert Counter(actual) == Counter(
        (doc_id, len(shingle_set), ROWS[root][0], doc_id == ROWS[root][0])
        for (doc_id, _), shingle_set, root in zip(ROWS, sets, components(sets, 85))
    )
    component_ids = {row[0]: row[2] for row in actual}
    assert {
        7: 7,
        13: 12,
        14: 14,
        16: 16,
        18: 17,
        19: 19,
        54: 30,
    }.items() <= component_ids.items()


def test_finds_all_links_when_bucket_centre_matches_no_member(spark, cluster_like):
    rng = np.random.default_rng(0)
    sets = [set(range(1000, 1040))]
    sets += [set(np.flatnonzero(rng.random(30) < 0.78).tolist()) for _ in range(150)]
    rows = [(node, sorted(shingle_set)) for node, shingle_set in enumerate(sets)]
    input_df = spark.createDataFrame(rows, "node bigint, shingles array<bigint>")
    with workspace(spark) as store:
        members_df = input_df.selectExpr("0L AS bucket", "node", "0L AS centre")
        actual = dict(
            collect_tuples(
                _SimilarityLinker(store(input_df), Fraction(17, 20), store).components(
                    members_df
                )
            )
        )
    expected = components(sets, 85)
    assert [actual.get(node, node) for node in range(len(sets))] == expected
    assert 20 < len(set(expected)) < 140


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (3, replace_random_words(text, 1, 1)),
        (5, text),
        (None, text),
        (6, None),
    ]
    input_df = documents(spark, [*rows, (7, ""), (8, generate_text(8, 200))])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 6, 7, 8]
    assert_extra_columns_preserved(deduplicated_df.first())


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = get_reference_rows(corpus_dir, "near_duplicates")
    assert sorted(collect_tuples(near_duplicates(spark, corpus_dir))) == sorted(
        expected
    )
