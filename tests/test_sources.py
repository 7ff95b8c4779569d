"""Tests for versioned tables, CSV extracts, event files and the shared checkpoint directory."""

import json
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.compare import collect_tuples
from tests.rows import line, option, write_source
from tillhouse.errors import ValidationError
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.guards import require
from tillhouse.reports.sales import monthly_sales_trends
from tillhouse.sources import stored_table
from tillhouse.sources.csv_files import read_extract
from tillhouse.sources.database import Database
from tillhouse.sources.lake import QUARANTINE
from tillhouse.sources.stored_table import VersionedTable, read_versioned_table
from tillhouse.storage import files
from tillhouse.storage.scratch import get_shared_folder
from tillhouse.streaming.event_intake import take_in_events, watch_event_files
from tillhouse.streaming.line_summaries import customer_value_stream

SCHEMA = "id int, label string"


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "ROWS_PER_BUCKET", 25)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.write(spark.range(100).selectExpr("int(id) AS id", "'first' AS label"), 0)
    return table


def make_labeled_df(spark, **labels):
    rows = [{"id": row_id, "label": label} for label, row_id in labels.items()]
    return create_literal_df(spark, rows, SCHEMA)


def test_upsert_writes_only_changed_keys_and_lookup_prunes_files(spark, table):
    initial_df = table.read()
    keys_df = make_labeled_df(spark, new=1, gone=11, added=131).select("id")
    table.upsert(make_labeled_df(spark, new=1, added=131), keys_df, 1)
    expected = {row_id: "first" for row_id in range(100) if row_id != 11} | {
        1: "new",
        131: "added",
    }
    assert sorted(collect_tuples(table.read())) == sorted(expected.items())
    assert set(initial_df.inputFiles()) < set(table.read().inputFiles())
    assert initial_df.filter("label = 'first'").count() == 100

    lookup_df = table.lookup(make_labeled_df(spark, new=1).select("id"))
    assert collect_tuples(lookup_df) == [(1, "new")]
    assert len(set(initial_df.inputFiles()) - set(lookup_df.inputFiles())) == 3


def test_small_upserts_are_compacted_and_old_segments_expire(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "KEPT_VERSIONS", 2)
    base_files = set(table.read().inputFiles())
    for version in range(1, 7):
        update_df = make_labeled_df(spark, **{f"v{version}": 7})
        table.upsert(update_df, update_df.select("id"), version)
    stored_df = read_versioned_table(spark, str(tmp_path))
    assert (stored_df.count(), collect_tuples(stored_df.filter("id = 7"))) == (
        100,
        [(7, "v6")],
    )
    assert (
        base_files < set(stored_df.inputFiles())
        and len(stored_df.inputFiles()) <= len(base_files) + 2
    )
    assert len(list((tmp_path / "_segments").iterdir())) <= 5
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_uncommitted_write_leaves_table_unchanged(spark, table, tmp_path):
    update_df = make_labeled_df(spark, new=1)
    with pytest.raises(ValidationError):
        table.write(update_df, 1, audit=lambda written_df: require(False, "refused"))
    # Simulate a truncated commit file.
    (tmp_path / "_commits" / f"{1:012d}.json").write_text('{"version": 1, "no')
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert (table.version, table.read().count()) == (0, 100)

    table.write(update_df, 1)
    assert collect_tuples(table.read()) == [(1, "new")]


@pytest.mark.parametrize(
    ("draft_files", "can_rename", "published_files", "is_moved"),
    [(3, True, 3, True), (3, False, 3, False), (120, True, 1, False)],
)
def test_publish_renames_copies_or_compacts_staged_files(
    spark, lake, monkeypatch, draft_files, can_rename, published_files, is_moved
):
    monkeypatch.setattr(files, "can_rename_folders", lambda uri: can_rename)
    df = spark.range(240, numPartitions=draft_files)
    with lake.staging() as staging_dir:
        staged_path = files.join(staging_dir, "draft")
        df.write.parquet(staged_path)
        lake.publish(QUARANTINE, "numbers", "2025-03-01", staged_path, df.schema)
        assert files.exists(spark, staged_path) != is_moved
    published_df = lake.read(QUARANTINE, "numbers", "2025-03-01")
    assert sorted(collect_tuples(published_df)) == collect_tuples(df)
    assert len(published_df.inputFiles()) == published_files


def test_read_extract_returns_strings_and_normalizes_column_names(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text('\ufeff ORDER_ID ,Note\r\n007," a,""b"""\r\n008,\r\n', newline="")
    df = read_extract(spark, str(path))
    assert df.columns == ["order_id", "note"]
    assert collect_tuples(df) == [("007", ' a,"b"'), ("008", None)]


@pytest.mark.parametrize(
    ("text", "error"),
    [("id,ID \n1,2\n", ValidationError), ("id,note\n1,2,3\n", Py4JJavaError)],
)
def test_read_extract_rejects_malformed_csv(spark, tmp_path, text, error):
    # The malformed files are synthetic test data.
    (tmp_path / "lines.csv").write_text(text)
    with pytest.raises(error):
        read_extract(spark, str(tmp_path / "lines.csv")).collect()


@pytest.mark.parametrize("job", [monthly_sales_trends, customer_value_stream])
@pytest.mark.parametrize(
    ("table", "column"),
    [("order_items", "item_price"), ("order_item_options", "option_price")],
)
def test_job_rejects_source_missing_required_column(
    spark, tmp_path, job, table, column
):
    source_dir = write_source(
        tmp_path, order_items=[line("a")], order_item_options=[option("a")]
    )
    path = tmp_path / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(ValidationError, match=f"lacks the columns {column}"):
        job(spark, source_dir)


def make_raw_event(event_id, resource_type="Job", **detail):
    """Build an event in the scheduler's raw format, with a dummy account."""
    return {
        "id": event_id,
        "detail-type": f"Glue {resource_type} State Change",
        "source": "aws.glue",
        "account": "main",
        "time": "2025-03-09T02:30:00.25Z",
        "detail": {"jobName": "orders-bronze-ingest", "state": "TIMEOUT"} | detail,
    }


def test_jsonl_and_multiline_events_raise_alerts_and_malformed_are_quarantined(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    crawler_event = make_raw_event(
        "crawler", "Crawler", crawlerName="orders-gold-crawler", state="Failed"
    )
    # The malformed documents are synthetic test data.
    truncated_json = json.dumps(make_raw_event("cut"), indent=2)[:-1]
    lines = [
        "{",
        json.dumps(make_raw_event("first")),
        "not an event",
        json.dumps(make_raw_event("last")),
    ]
    (input_dir / "lines.json").write_text("\r\n".join(lines) + "\n\n")
    (input_dir / "job.json").write_text(
        "\ufeff" + json.dumps(make_raw_event("job"), indent=2) + "\n"
    )
    (input_dir / "cut.json").write_text(truncated_json)
    assert take_in_events(spark, str(input_dir), str(output_dir)).count() == 6

    (input_dir / "crawler.json").write_text(json.dumps(crawler_event, indent=4))
    alerts = watch_event_files(spark, str(input_dir), str(output_dir)).collect()
    assert sorted((alert.event_id, alert.alert_kind) for alert in alerts) == [
        ("crawler", "crawler"),
        ("first", "job"),
        ("job", "job"),
        ("last", "job"),
    ]
    assert alerts[0].event_time == datetime(2025, 3, 9, 2, 30, 0, 250_000)
    rejects = spark.read.json(str(output_dir / "rejects")).collect()
    assert sorted((row.file_name, row.text.strip()) for row in rejects) == [
        ("cut.json", truncated_json.strip()),
        ("lines.json", "not an event"),
        ("lines.json", "{"),
    ]


def test_database_reads_schema_connections_and_splits_from_spark_conf(spark, settings):
    overrides = {
        "schema": "sales",
        "connections": "3",
        "splitBy.order_item_options": "",
    }
    settings(
        {f"spark.tillhouse.database.{name}": value for name, value in overrides.items()}
    )
    database = Database.configured(spark, "jdbc:sqlserver://orders.example")
    assert (database.schema, database.connections) == ("sales", 3)
    assert list(database.split_by) == ["order_items"]
    assert Database.configured(spark, "jdbc:postgresql://orders.example").split_by == {}


def test_jdbc_options_are_read_from_spark_conf_and_hidden_from_repr(spark, settings):
    # This is a dummy password.
    settings({"spark.tillhouse.jdbc.password": "made-up"})
    database = Database.configured(spark, "jdbc:sqlserver://orders.example")
    assert database.options == {"password": "made-up"}
    assert "made-up" not in repr(database)


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
