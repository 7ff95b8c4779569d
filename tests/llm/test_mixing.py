from collections import Counter, defaultdict

import pytest

from tests.compare import get_physical_plan, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    split_into_words,
)
from tillhouse.llm.mixing import (
    round_robin_weights,
    sample_copy_counts,
    mix_sources,
    explicit_weights,
    source_mix,
    compute_sampling_rates,
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes.keys() - capped)
        shares = {
            source: remaining_budget * weights[source] / total_weight
            for source in sizes.keys() - capped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, share in shares.items()
            if share > 2 * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def test_redistributes_excess_budget_and_excludes_unlisted_sources(spark):
    sizes = {"a": 10, "b": 40, None: 100, "unlisted": 50, "empty": 0}
    input_df = documents(
        spark, [(0, generate_text(0, size), source) for source, size in sizes.items()]
    )
    rates_df = compute_sampling_rates(
        input_df, explicit_weights({"a": 5, "b": 2, None: 1, "empty": 9}), budget=1.0
    )
    assert {row.source: (row.target, row.rate) for row in rates_df.collect()} == {
        "a": (20, 2),
        "b": (80, 2),
        None: (100, 1),
        "unlisted": (0, 0),
        "empty": (0, 0),
    }


def test_counts_words_in_edge_case_rows_and_orders_sources_by_code_point(
    spark, cluster_like
):
    sources = ["b", None, "B", "￮", "🙂", "", "é"]
    rows = [
        (doc_id, generate_text(doc_id, 30 * doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        *((None, text, "b") for text in EDGE_CASE_TEXTS),
        *[(9, generate_text(9, 50_000), None)] * 2,
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_into_words(text))
    input_df = documents(spark, rows)
    sampled_rows = sample_copy_counts(
        input_df, compute_sampling_rates(input_df, round_robin_weights((5, 2, 1)))
    ).collect()
    assert len(sampled_rows) == len(rows)
    for row in sampled_rows:
        assert (row.size, row.source_size) == (
            len(split_into_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(reference_targets(sizes)[row.source])
    assert len({row.copies for row in sampled_rows if row.doc_id == 9}) == 1
    assert_extra_columns_preserved(
        sampled_rows[0], "size", "Source_Size", "target", "copies"
    )


def test_replicates_by_integer_rate_and_samples_remainder_deterministically(spark):
    input_df = documents(
        spark, [(doc_id, "word", "ab"[doc_id >= 1000]) for doc_id in range(4000)]
    )
    rates_df = compute_sampling_rates(
        input_df, explicit_weights({"a": 3, "b": 1}), budget=0.75, max_rate=3
    )
    mixed_df = mix_sources(input_df, rates_df)
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.dtypes == input_df.dtypes
    assert {copies[doc_id] for doc_id in range(1000)} == {2, 3}
    assert {copies[doc_id] for doc_id in range(1000, 4000)} == {0, 1}
    assert sum(copies[doc_id] for doc_id in range(1000)) == pytest.approx(2250, abs=50)
    assert sum(copies[doc_id] for doc_id in range(1000, 4000)) == pytest.approx(
        750, abs=80
    )
    resampled_df = sample_copy_counts(input_df.repartition(5), rates_df).filter(
        "copies > 0"
    )
    assert dict(collect_tuples(resampled_df.select("doc_id", "copies"))) == copies
    assert (
        Counter(row.doc_id for row in mix_sources(input_df, rates_df, seed=1).collect())
        != copies
    )


def test_caps_rate_when_budget_exceeds_all_limits(spark):
    rates_df = compute_sampling_rates(
        documents(spark, [(1, "two words")]), round_robin_weights([1]), budget=9.0
    )
    assert rates_df.first().rate == 2


def test_empty_input_returns_no_rows(spark):
    input_df = documents(spark, [])
    assert (
        mix_sources(
            input_df, compute_sampling_rates(input_df, round_robin_weights([1]))
        ).collect()
        == []
    )


def test_job_approximates_targets_without_python_udfs_or_shuffle(
    spark, corpus_dir, corpus
):
    mix_df = source_mix(spark, corpus_dir)
    source_by_id = {row["doc_id"]: row["source"] for row in corpus}
    by_source = defaultdict(list)
    for row in mix_df.collect():
        by_source[source_by_id.pop(row.doc_id)].append(row)
    targets = reference_targets(
        {name: sum(r.size for r in rows) for name, rows in by_source.items()}
    )
    for name, rows in by_source.items():
        max_stddev = sum(row.size**2 for row in rows) ** 0.5 / 2
        assert rows[0].target == pytest.approx(targets[name])
        assert sum(row.taken for row in rows) == pytest.approx(
            targets[name], abs=4 * max_stddev
        )
        assert all(row.taken <= 2 * row.size for row in rows)
    assert not source_by_id
    assert not any(
        name in get_physical_plan(mix_df)
        for name in ("Python", "Arrow", "hashpartitioning")
    )
