from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    split_into_words,
)
from tillhouse.llm.outliers import chi_square_quantile, fit_robust_covariance
from tillhouse.llm.quality import assess_quality, document_quality, drop_low_quality


def reference_base_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_tabular_text(seed):
    return generate_text(seed, 100).replace(" ", " | ")


def test_chi_square_quantiles_match_tabulated_values():
    actual = [chi_square_quantile(0.975, dof) for dof in (1, 2, 5, 6)]
    assert actual == pytest.approx([5.024, 7.378, 12.833, 14.449], abs=0.002)


def test_robust_covariance_tolerates_one_third_outliers_per_group(spark, cluster_like):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1, 0.8], [0.8, 1]])
    rows = []
    for group in (0, 1):
        inliers = rng.multivariate_normal([10 * group, 0], true_cov, 2000)
        outliers = [10 * group + 4, -4] + group * rng.normal(size=(1000, 2)) / 3
        rows += [(group, point) for point in np.vstack([inliers, outliers]).tolist()]
    points_df = spark.createDataFrame(rows, "peers bigint, x array<double>")
    for estimate in fit_robust_covariance(points_df, [0.01, 0.01], 0.6).collect():
        cov_factor = np.linalg.inv(np.reshape(estimate.whitening, (2, 2)))
        estimated_cov = cov_factor @ cov_factor.T
        assert estimate.centre == pytest.approx([10 * estimate.peers, 0], abs=0.15)
        assert estimated_cov / estimated_cov[0, 0] == pytest.approx(true_cov, abs=0.1)


def test_edge_case_rows_get_base_metrics_and_small_groups_get_null_distance(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 49)),
        *[(7, generate_text(7, 50))] * 2,
    ]
    rows += [
        (8, "a b\n\n \na b\na b \n\n#*$%&|<>@ a a a a"),
        (9, generate_text(9, 100_000), None, None),
    ]
    rows += [
        (
            10 + extra,
            f"{generate_text(3, 15)} {generate_text(4, 29 + extra)} {generate_text(3, 15)}",
        )
        for extra in (0, 1)
    ]
    actual = assess_quality(documents(spark, rows)).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (r[0], *reference_base_metrics(r[1])) for r in rows
    )
    assert all(row.distance is None and row.kept != row.base_failed for row in actual)


def test_outliers_are_detected_per_source_with_language_fallback(spark):
    rows = [(i, generate_text(i, 100), None) for i in range(200)]
    rows += [(i, make_tabular_text(i), "tables") for i in range(200, 260)]
    rows += [
        (300, generate_text(300, 100), "small"),
        (301, generate_text(301, 100), "small", None),
    ]
    low_quality_rows = [
        (400, make_tabular_text(400), None),
        (401, generate_text(401, 100).upper(), None),
        (402, generate_text(402, 100), "tables"),
        (403, make_tabular_text(403), "small"),
        (404, "too short", None),
        (200, make_tabular_text(200), None),
    ]
    actual = drop_low_quality(documents(spark, rows + low_quality_rows)).collect()
    assert sorted((row.doc_id, row.source) for row in actual) == [
        (row[0], row[2]) for row in rows
    ]
    assert_extra_columns_preserved(actual[0])


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_job_matches_reference_metrics_and_quality_labels(
    spark, corpus_dir, corpus, labels
):
    actual = {row.doc_id: row for row in document_quality(spark, corpus_dir).collect()}
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        row["doc_id"]: reference_base_metrics(row["text"]) for row in corpus
    }
    outcomes = Counter(
        (label["quality"], actual[doc_id].kept)
        for doc_id, label in labels.items()
        if not actual[doc_id].base_failed
    )
    assert outcomes[1, False] <= 0.01 * outcomes[1, True]
    assert outcomes[0, True] <= 0.1 * outcomes[0, False]
