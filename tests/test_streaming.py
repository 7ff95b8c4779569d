"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests import colliding_source
from tests.compare import assert_same_rows, run_reference_sql, collect_tuples
from tests.rows import NOON, line, option, write_rows
from tillhouse.cross_checks import load_cross_check_sql
from tillhouse.sources.schemas import TABLES
from tillhouse.streaming.line_summaries import customer_value_stream, daily_sales_stream
from tillhouse.streaming.quality import order_quality_stream
from tillhouse.streaming.scheduler_events import (
    failure_alert_stream,
    job_failure_counts_stream,
)

UPSERT_STREAMS = {
    daily_sales_stream: "order_items",
    customer_value_stream: "order_items",
    job_failure_counts_stream: "job_events",
}
STREAMS = {
    **UPSERT_STREAMS,
    order_quality_stream: "order_items",
    failure_alert_stream: "job_events",
}


class StreamHarness:
    """Test harness that writes one source table file by file and runs a stream over it."""

    def __init__(self, spark, folder, stream, **static_tables):
        self.spark = spark
        self.folder = folder
        self.stream = stream
        self.table = STREAMS[stream]
        self.files = 0
        for table in TABLES.keys() - {self.table}:
            write_rows(folder / f"{table}.parquet", table, static_tables.get(table, ()))

    def deliver(self, *batches):
        for rows in batches:
            self.files += 1
            path = self.folder / f"{self.table}.parquet" / f"{self.files}.parquet"
            write_rows(path, self.table, rows)

    def catch_up(self):
        output_dir = str(self.folder / "output")
        return collect_tuples(
            self.stream(self.spark, str(self.folder), output_dir, files_per_batch=1)
        )

    def assert_catches_up_with_a_batch_run(self):
        _, expected = run_reference_sql(
            self.folder, load_cross_check_sql(self.stream.__name__)
        )
        assert_same_rows(self.catch_up(), expected)


def make_shuffled_harness(spark, folder, stream):
    tables = colliding_source.tables()
    rows = tables[STREAMS[stream]]
    random.Random(4).shuffle(rows)
    return StreamHarness(spark, folder, stream, **tables), rows


def test_duplicate_line_id_retracts_line_and_its_options(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, customer_value_stream, order_item_options=[option("a")]
    )
    harness.deliver([line("a"), line("b", user_id="bo")])
    assert sorted(row[:3] for row in harness.catch_up()) == [
        ("ada", 1, 11),
        ("bo", 1, 10),
    ]
    harness.deliver(
        [line("a", "-1.00", user_id=None), line("c", order_id="order-b", user_id="bo")]
    )
    assert [row[:3] for row in harness.catch_up()] == [("bo", 1, 20)]


def test_customer_falls_back_to_previous_line_when_latest_is_retracted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, customer_value_stream)
    harness.deliver(
        [line("old", days_ago=9), line("before", days_ago=2), line("latest")]
    )
    harness.catch_up()
    harness.deliver([line("latest")])
    assert harness.catch_up() == [
        ("ada", 2, 20, NOON - timedelta(9), NOON - timedelta(2))
    ]


def test_restarted_stream_prices_new_lines_with_updated_options(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, customer_value_stream, order_item_options=[option("b")]
    )
    harness.deliver([line("a")], [line("b")])
    assert harness.catch_up()[0][:3] == ("ada", 2, 21)
    options = [option("b"), option("c", "3.00")]
    write_rows(tmp_path / "order_item_options.parquet", "order_item_options", options)
    harness.deliver([line("c")])
    assert harness.catch_up()[0][:3] == ("ada", 3, 34)
