"""Tests for the structure and correctness of the physical plans used for large inputs."""

import re

import pytest

from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_reference_sql,
    collect_tuples,
)
from tests.rows import make_source_df, line, option, write_source
from tillhouse.cross_checks import load_cross_check_sql
from tillhouse.deliveries import pieces
from tillhouse.gold import pricing
from tillhouse.operators import distinct
from tillhouse.operators.frames import with_expressions
from tillhouse.registry import get_source_folder_jobs
from tillhouse.silver.lines import validate_lines

JOBS = get_source_folder_jobs()
HOT_KEY_ROWS = 10_000

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write options skewed to one line id, both as duplicate rows and across many order ids."""
    orphan_options = [option("a", order_id=str(i)) for i in range(3 * HOT_KEY_ROWS)]
    options = [*orphan_options, *[option("a")] * (HOT_KEY_ROWS + 7), option("b")]
    source_dir = tmp_path_factory.mktemp("crowded")
    return write_source(
        source_dir, order_items=[line("a"), line("b")], order_item_options=options
    )


def get_shuffle_keys(df) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return sorted(re.sub(r"#\d+L?|_right_", "", key) for key in keys)


def assert_agrees_with_sql(spark, job_name, source):
    df = JOBS[job_name](spark, source)
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(df))
    assert_same_rows(
        collect_tuples(df), run_reference_sql(source, load_cross_check_sql(job_name))[1]
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_extract_read",
        "load_file_preparation",
        "load_ready_order_items",
        "source_file_inventory",
        "source_table_load",
    ],
)
@pytest.mark.parametrize(("large_bytes", "piece_records"), [(0, 1), (90, 3)])
def test_chunked_files_are_validated_at_file_level(
    spark, monkeypatch, awkward_dir, name, large_bytes, piece_records
):
    monkeypatch.setattr(pieces, "LARGE_FILE_BYTES", large_bytes)
    monkeypatch.setattr(pieces, "RECORDS_PER_PIECE", piece_records)
    assert_agrees_with_sql(spark, name, awkward_dir)


def test_pricing_uses_same_shuffle_keys_with_and_without_skew(
    spark, awkward_dir, crowded_dir
):
    for source in (awkward_dir, crowded_dir):
        keys = get_shuffle_keys(pricing.read_priced_lines(spark, source))
        assert keys == ["lineitem_id", "lineitem_id, order_id", "lineitem_id, order_id"]


@pytest.mark.parametrize(
    ("name", "own_shuffles"),
    [
        ("gold_daily_sales", ["order_date, restaurant_id, app_name, item_category"]),
        ("sales_rollup", ["restaurant_id, item_category", "subject, kind"]),
    ],
)
def test_distinct_counts_avoid_expand_and_extra_shuffles(
    spark, awkward_dir, name, own_shuffles
):
    df = JOBS[name](spark, awkward_dir)
    keys = [
        key[:50]
        for key in get_shuffle_keys(df)
        if not re.search("lineitem_id|date_key", key)
    ]
    assert "Expand" not in get_physical_plan(df)
    assert [key for key in keys if key != "order_date"] == own_shuffles


def test_report_prunes_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(JOBS["weekly_sales_trends"](spark, awkward_dir))
    assert "user_id" not in plan and "printed_card_number" not in plan


def test_snapshot_filter_is_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(JOBS["latest_snapshot_sales"](spark, awkward_dir))
    assert "PushedFilters: [In(load_date" in plan


@pytest.mark.parametrize("hot_id", ["'replayed'", "NULL"])
def test_hot_line_id_triggers_aqe_skew_join(spark, settings, hot_id):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    duplicates_df = make_source_df(spark, "order_items", [line("a")] * 8)
    numbered_df = duplicates_df.selectExpr("*", "explode(sequence(1, 5000)) AS number")
    lines_df = with_expressions(
        numbered_df, lineitem_id=f"if(number % 20 > 0, {hot_id}, string(number))"
    )
    validated_df = validate_lines(lines_df)
    assert len(validated_df.collect()) == 40_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(validated_df)


@pytest.mark.parametrize(("limit", "broadcasts"), [("33554432", 1), ("1000", 0)])
def test_date_dim_is_broadcast_only_when_small(
    spark, settings, awkward_dir, limit, broadcasts
):
    settings({"spark.tillhouse.broadcastLimitBytes": limit})
    plan = get_physical_plan(JOBS["gold_fact_order_line"](spark, awkward_dir))
    assert plan.count("BroadcastExchange") == broadcasts
