"""Tests for the number of full-table sorts, shuffles and writes in each pipeline stage."""

import os
import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.rows import day, line, option, write_source
from tillhouse.gold import publish
from tillhouse.gold.tables import create_scratch_gold_lake
from tillhouse.operators import gathering
from tillhouse.plans.daily import daily_workflow_run
from tillhouse.silver.lines import (
    filter_accepted_lines,
    read_accepted_lines,
    read_clean_lines,
)
from tillhouse.sources.control import StageTracker
from tillhouse.sources.lake import BRONZE, GOLD, SILVER, Lake, RunContext
from tillhouse.storage import files

TODAY = "2025-03-01"
MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def orders_dir(tmp_path_factory):
    """Write 20 five-line orders with one option per line, plus a duplicated line item ID."""
    order_ids = {
        f"{order}-{line_no}": f"order-{order}"
        for order in range(20)
        for line_no in range(5)
    }
    return write_source(
        tmp_path_factory.mktemp("orders"),
        order_items=[
            line(line_id, order_id=order_ids[line_id]) for line_id in order_ids
        ]
        + [line("twice")] * 2,
        order_item_options=[
            option(line_id, order_id=order_ids[line_id]) for line_id in order_ids
        ],
        date_dim=[day()],
    )


@pytest.fixture
def stored_shuffles(monkeypatch):
    """Record the shuffle keys of each table written to the lake, ignoring ``date_key`` shuffles."""
    shuffles, original_replace = {}, Lake.replace

    def record_shuffles(lake, layer, table, load_date, df, *layout):
        plan = re.sub(r"#\d+L?", "", get_physical_plan(df))
        shuffles[table] = re.findall(
            r"Exchange hashpartitioning\((?!date_key)(.*?), \d+\)", plan
        )
        return original_replace(lake, layer, table, load_date, df, *layout)

    monkeypatch.setattr(Lake, "replace", record_shuffles)
    monkeypatch.setattr(gathering, "FEWEST_ROWS_PER_BUCKET", 1)
    return shuffles


def get_input_paths(df) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def test_stage_limits_partition_size_and_restores_session_config(spark, lake, settings):
    settings({MAX_WRITERS_CONF: "7"})
    with StageTracker(lake, GOLD, RunContext(TODAY)):
        with pytest.raises(OSError), StageTracker(lake, BRONZE, RunContext(TODAY)):
            raise OSError
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_CONF),
            spark.conf.get(MAX_WRITERS_CONF),
        ) == ("16m", "7")
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_CONF, None),
        spark.conf.get(MAX_WRITERS_CONF),
    ) == (None, "7")


def test_publish_does_not_rewrite_many_normal_sized_files(spark, lake):
    payload_df = spark.createDataFrame([(os.urandom(2**19),)], "cell binary")
    df = spark.range(101, numPartitions=101).crossJoin(payload_df.hint("broadcast"))
    with lake.staging() as staging_dir:
        staged_path = files.join(staging_dir, "draft")
        df.write.parquet(staged_path)
        lake.publish(SILVER, "cells", TODAY, staged_path, df.schema)
        assert not files.exists(spark, staged_path)
    assert lake.read(SILVER, "cells", TODAY).count() == 101


def test_bronze_uses_snappy_and_other_layers_use_zstd(spark, lake, orders_dir):
    daily_workflow_run(spark, orders_dir, lake.root, TODAY)

    def get_codec(layer: str, table: str) -> str:
        path = max(get_input_paths(lake.read(layer, table, TODAY)), key=os.path.getsize)
        return pq.read_metadata(path).row_group(0).column(0).compression

    assert get_codec(BRONZE, "order_items") == "SNAPPY"
    assert (
        get_codec(SILVER, "order_items") == get_codec(GOLD, "fact_order_line") == "ZSTD"
    )


def test_describe_counts_rows_without_sorting(spark, lake):
    lake.replace(
        BRONZE, "numbers", TODAY, spark.range(5).selectExpr("string(id % 2) AS _run_id")
    )
    summary_df = lake.describe([(BRONZE, "numbers", TODAY)])
    assert "Sort" not in get_physical_plan(summary_df).rpartition("Exchange")[2]
    assert [row[-2:] for row in collect_tuples(summary_df)] == [(5, "1")]


@pytest.mark.parametrize(("limit", "is_shuffled"), [("33554432", False), ("1", True)])
def test_accepted_lines_avoid_shuffle_when_duplicate_ids_fit_broadcast_limit(
    spark, settings, awkward_dir, limit, is_shuffled
):
    settings({"spark.tillhouse.broadcastLimitBytes": limit})
    lines_df = read_accepted_lines(spark, awkward_dir, in_place=True)
    assert ("hashpartitioning" in get_physical_plan(lines_df)) == is_shuffled
    assert_same_rows(
        collect_tuples(lines_df),
        collect_tuples(filter_accepted_lines(read_clean_lines(spark, awkward_dir))),
    )


def test_scratch_gold_lake_shuffles_lines_and_options_once(
    spark, orders_dir, stored_shuffles
):
    create_scratch_gold_lake(spark, orders_dir)
    assert stored_shuffles["fact_order_line"] == ["order_id", "order_id"]
    assert stored_shuffles["fact_order"] == []


def test_each_daily_table_is_shuffled_once(spark, orders_dir, stored_shuffles):
    create_scratch_gold_lake(spark, orders_dir)
    assert stored_shuffles["customer_daily_clv"] == ["user_id"]
    assert stored_shuffles["daily_sales"] == ["restaurant_id, order_date"]
