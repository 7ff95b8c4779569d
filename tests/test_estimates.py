"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from statistics import fmean

import pytest

from tests.compare import run_reference_sql
from tillhouse.cross_checks import prepend_ctes
from tillhouse.estimates.distinct_counts import (
    approx_column_cardinality,
    approx_customer_reach,
    column_cardinalities,
)
from tillhouse.estimates.percentiles import (
    approx_clv_cutoffs,
    approx_item_median_prices,
)
from tillhouse.sources.schemas import ORDER_ITEMS


@pytest.fixture(params=["generated", "awkward", "empty"])
def source(request, data_dir, awkward_dir, empty_dir):
    source_dirs = {
        "generated": str(data_dir / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return source_dirs[request.param]


def get_exact_rows(source, sql):
    return run_reference_sql(source, prepend_ctes(sql))[1]


def approx_count(count):
    return pytest.approx(count, abs=max(0.05 * count, 2 if count else 0))


def fractions_below_and_above(value, values):
    assert value in values
    return fmean(v < value for v in values), fmean(v > value for v in values)


def test_column_cardinalities(spark, source):
    rows = get_exact_rows(source, "SELECT * FROM order_items")
    expected = {}
    for index, column in enumerate(ORDER_ITEMS):
        values = [row[index] for row in rows]
        values = [
            value.strip(" ") if isinstance(value, str) else value for value in values
        ]
        non_empty = [value for value in values if value not in (None, "")]
        expected[column] = (
            len(values),
            len(values) - len(non_empty),
            approx_count(len(set(non_empty))),
        )
    actual = approx_column_cardinality(spark, source).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_cardinality_is_accurate_far_above_sketch_size(spark):
    (row,) = column_cardinalities(
        spark.range(4_000_000).selectExpr("id div 2 AS half")
    ).collect()
    assert row.approx_distinct == approx_count(2_000_000)
