from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_tuples
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    reference_components,
    get_reference_rows,
)
from tillhouse.llm import embedding_dedup
from tillhouse.llm.batches import map_partitions
from tillhouse.llm.embedding_dedup import group_embeddings, near_duplicate_embeddings
from tillhouse.llm.vector_hashing import HashFamily


def embeddings(spark, rows, element_type="double"):
    df = spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def collect_results(df):
    return collect_tuples(df.select("vec_id", "n_links", "component_id", "kept"))


@pytest.mark.parametrize("block_size", [1024, 7])
def test_links_match_brute_force(spark, block_size):
    rng = np.random.default_rng(0)
    dense_cluster = normalize_vectors(rng.normal(size=24)) + rng.random(
        (100, 1)
    ) / 12 * rng.normal(size=(100, 24))
    loose_clusters = np.repeat(
        normalize_vectors(rng.normal(size=(30, 24))), 6, 0
    ) + 0.075 * rng.normal(size=(180, 24))
    vectors = np.vstack(
        [
            dense_cluster,
            loose_clusters,
            3 * loose_clusters[:9],
            loose_clusters[:5],
            loose_clusters[:5],
        ]
    ).astype(np.float32)
    vectors = rng.permutation(vectors).astype(float)
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    component_ids = reference_components(len(vectors), np.argwhere(adjacency).tolist())

    input_df = embeddings(spark, list(enumerate(vectors.tolist())), "float")
    assert sorted(
        collect_results(group_embeddings(input_df, 0.9, 1e-6, block_size))
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]


def test_dense_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    def spy_map_partitions(df, *args):
        if "tile" in df.columns:
            rows_per_table.extend(
                row["count"] for row in df.groupBy("table").count().collect()
            )
        return map_partitions(df, *args)

    rows_per_table, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(embedding_dedup, "map_partitions", spy_map_partitions)
    dense_cluster = rng.normal(size=24) + 0.05 * rng.normal(size=(3000, 24))
    grouped_df = group_embeddings(
        embeddings(spark, list(enumerate(dense_cluster.tolist()))), 0.9, 0.01, 30
    )
    assert {row[1:3] for row in collect_results(grouped_df)} == {(2999, 0)}
    assert set(rows_per_table) == {3000}


def test_links_duplicate_rows_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1e299]),
    ]
    rows += [
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (None, None),
    ]
    grouped_df = group_embeddings(embeddings(spark, rows))
    assert Counter(collect_results(grouped_df)) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23, None)]
        + [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, None, 21)]
    )
    assert_extra_columns_preserved(grouped_df.first(), "kept")


def test_lsh_tuned_for_a_billion_vectors_has_high_recall_and_few_false_positives():
    family = HashFamily.tuned(10**9, 0.9, 0.01)
    rng = np.random.default_rng(0)
    vectors, orthogonal = normalize_vectors(rng.normal(size=(2, 500, 64)))
    orthogonal = normalize_vectors(
        orthogonal - vectors * np.sum(vectors * orthogonal, axis=1, keepdims=True)
    )
    base_buckets, near_buckets, far_buckets = (
        family.buckets(batch, range(family.tables))
        for batch in (vectors, 0.9 * vectors + np.sqrt(0.19) * orthogonal, orthogonal)
    )
    assert (base_buckets == near_buckets).any(axis=1).mean() >= 0.97
    assert (base_buckets == far_buckets).any(axis=1).mean() <= 0.01


def test_empty_input_returns_no_rows(spark):
    assert group_embeddings(embeddings(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = get_reference_rows(corpus_dir, "near_duplicate_embeddings")
    assert sorted(
        collect_tuples(near_duplicate_embeddings(spark, corpus_dir))
    ) == sorted(expected)
