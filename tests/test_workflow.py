"""End-to-end lake tests: daily loads, crash recovery, validation failures, SQL access and exports."""

import shutil
from decimal import Decimal
from pathlib import Path

import pytest

from tests.compare import csv_rows, get_physical_plan, collect_tuples
from tests.rows import day, line, option, write_source
from tillhouse.cli import main
from tillhouse.errors import ValidationError
from tillhouse.gold import publish as gold_stage
from tillhouse.gold.pricing import option_totals
from tillhouse.gold.tables import GOLD_TABLES, read_snapshot
from tillhouse.plans import operations
from tillhouse.plans.backfill import backfill_lake
from tillhouse.plans.daily import DailyWorkflow, describe_lake, find_unfinished_stages
from tillhouse.plans.recovery_drill import FaultInjectingLake, SimulatedOutageError
from tillhouse.registry import get_all_jobs
from tillhouse.reports.dashboard import build_dashboard_panels
from tillhouse.reports.export import BUSINESS_REPORTS, export_reports
from tillhouse.reports.sales import preaggregate_orders
from tillhouse.silver.backfill import silver_backfill
from tillhouse.silver.lines import LINE_REASONS
from tillhouse.sources.control import (
    STAGES,
    StageTracker,
    list_completed_dates,
    has_incomplete_write,
    read_stage_history,
)
from tillhouse.sources.lake import BRONZE, GOLD, Lake, RunContext
from tillhouse.sources.tables import read_sources

MONDAY, TUESDAY = "2025-03-03", "2025-03-04"
SPECIAL_CHARS_LOCATION = 'North, "old"\nside'


def source(folder, *lines):
    options = [option("a")]
    return write_source(
        folder, order_items=lines, order_item_options=options, date_dim=[day()]
    )


@pytest.fixture(scope="module")
def standing(spark, tmp_path_factory):
    """Build a shared lake with two daily loads. Tests must treat it as read-only."""
    base_dir = tmp_path_factory.mktemp("standing lake's")
    lake = Lake(spark, str(base_dir / "lake"))
    new_line = line("b", "5.00", restaurant_id=SPECIAL_CHARS_LOCATION)
    loads = {MONDAY: [line("a")], TUESDAY: [line("a"), new_line]}
    for load_date, lines in loads.items():
        source_dir = source(base_dir / load_date, *lines)
        operations.load_lake(
            spark, lake.root, source_dir, load_date, database="standing"
        )
    return lake


@pytest.fixture
def copied(standing, lake):
    """Return a copy of the shared lake that a test can modify."""
    shutil.copytree(Path.from_uri(standing.root), Path.from_uri(lake.root))
    return lake


@pytest.mark.parametrize(
    "labels",
    [{"load_date": "20250303"}, {"load_date": "2025-02-30"}, {"run_id": "../up"}],
)
def test_run_context_rejects_invalid_load_date_or_run_id(labels):
    with pytest.raises(ValueError):
        RunContext(**labels)


def test_catalog_tables_expose_snapshots_by_load_date(spark, standing):
    revenue_query = "SELECT string(load_date), sum(order_revenue) FROM standing.fact_order GROUP BY 1"
    assert dict(collect_tuples(spark.sql(revenue_query))) == {MONDAY: 11, TUESDAY: 16}
    assert {table.name for table in spark.catalog.listTables("standing")} == set(
        GOLD_TABLES
    )
    registered_df = operations.register_lake(spark, standing.root, "standing")
    assert {(str(row.load_date), row.is_latest) for row in registered_df.collect()} == {
        (MONDAY, False),
        (TUESDAY, True),
    }


def test_recount_matches_control_document(spark, standing):
    (document,) = read_stage_history(standing, GOLD, TUESDAY)
    recount = operations.recount_lake(spark, standing.root).first()
    assert (
        recount.line_revenue
        == Decimal(document["revenue_totals"]["line_revenue"])
        == 16
    )
    assert document["output_counts"] == {
        table: recount[f"{table}_rows"] for table in GOLD_TABLES
    }
    assert (
        operations.recount_lake(spark, standing.root, MONDAY).first().line_revenue == 11
    )


def test_audit_passes_only_for_completed_load_date(spark, standing):
    assert operations.audit_lake(spark, standing.root, TUESDAY).first().passed
    with pytest.raises(ValidationError, match="no stage has run"):
        operations.audit_lake(spark, standing.root, "2025-03-05")


def test_export_overwrites_previous_output_and_preserves_special_chars(
    spark, standing, tmp_path
):
    operations.export_lake_reports(spark, standing.root, str(tmp_path), MONDAY)
    operations.export_lake_reports(spark, standing.root, str(tmp_path))
    locations = csv_rows(tmp_path / "location_performance")
    assert [(row["restaurant_id"], row["total_revenue"]) for row in locations] == [
        ("north", "11.00"),
        (SPECIAL_CHARS_LOCATION, "5.00"),
    ]
    assert [row["query_name"] for row in csv_rows(tmp_path / "run_summary")] == [
        *BUSINESS_REPORTS
    ]


def test_export_stops_at_first_failed_report(spark, standing, tmp_path):
    reports = {
        "fine": lambda gold: gold["fact_order"],
        "broken": lambda gold: gold["no_such_table"],
        "later": lambda gold: gold["fact_order"],
    }
    with pytest.raises(KeyError):
        export_reports(spark, read_snapshot(standing), str(tmp_path), reports)
    summary = {
        row["query_name"]: row["status"] for row in csv_rows(tmp_path / "run_summary")
    }
    assert summary == {"fine": "SUCCEEDED", "broken": "FAILED"}
    assert not (tmp_path / "later").exists()


def test_dashboard_uses_only_latest_snapshot(spark, standing, tmp_path):
    panels = operations.refresh_lake_dashboard(
        spark, standing.root, str(tmp_path)
    ).collect()
    assert {row.panel for row in panels} == {path.name for path in tmp_path.iterdir()}
    assert sorted(row.revenue or 0 for row in panels) == [0] * 2 + [16] * 8


def test_dashboard_panels_share_two_fact_order_scans(standing):
    gold = read_snapshot(standing)
    assert (
        get_physical_plan(preaggregate_orders(gold["fact_order"])).count("FileScan")
        == 2
    )
    input_files = [
        path
        for panel in build_dashboard_panels(gold).values()
        for path in panel.inputFiles()
    ]
    assert not any("/fact_order/" in path for path in input_files)


def test_gold_crash_hides_load_date_until_resumed(spark, lake, tmp_path):
    source_dir = source(tmp_path, line("a"))
    failing_lake = FaultInjectingLake(lake, GOLD, "daily_sales")
    with pytest.raises(SimulatedOutageError):
        DailyWorkflow(failing_lake, lambda: read_sources(spark, source_dir)).run(
            RunContext(MONDAY, "crashed")
        )
    assert list_completed_dates(lake, GOLD, GOLD_TABLES) == []
    assert find_unfinished_stages(lake, MONDAY) == (GOLD,)
    with pytest.raises(ValidationError, match="gold did not finish"):
        read_snapshot(lake, MONDAY, ["fact_order"])

    summary_df = operations.load_lake(
        spark, lake.root, "source is gone", MONDAY, "resumed", resume=True
    )
    assert {
        (row.layer, row.run_id) for row in summary_df.filter("row_count = 1").collect()
    } == {
        ("bronze", "crashed"),
        ("silver", "crashed"),
        ("gold", "resumed"),
    }
    assert find_unfinished_stages(lake, MONDAY) == ()

    operations.load_lake(spark, lake.root, source_dir, MONDAY, only_stage=BRONZE)
    assert find_unfinished_stages(lake, MONDAY) == STAGES[1:]


def test_incomplete_write_is_cleared_only_by_later_success(lake, tmp_path):
    with pytest.raises(SimulatedOutageError), StageTracker(
        lake, GOLD, RunContext(MONDAY, "same")
    ) as tracker:
        tracker.begin_replacing()
        raise SimulatedOutageError
    with pytest.raises(ValidationError), StageTracker(
        lake, GOLD, RunContext(MONDAY, "same")
    ):
        raise ValidationError
    assert has_incomplete_write(lake, GOLD, MONDAY)

    # Simulate a truncated control document.
    control_dir = (
        tmp_path / "lake" / "control" / GOLD / f"load_date={TUESDAY}" / "run_id=cut"
    )
    control_dir.mkdir(parents=True)
    (control_dir / "summary.json").write_text('{"status": "SUCC')
    assert has_incomplete_write(lake, GOLD, TUESDAY)

    for load_date in (MONDAY, TUESDAY):
        StageTracker(lake, GOLD, RunContext(load_date, "again")).succeed()
        assert not has_incomplete_write(lake, GOLD, load_date)


def test_gold_validation_failure_preserves_previous_snapshot(
    spark, lake, tmp_path, monkeypatch
):
    operations.load_lake(
        spark, lake.root, source(tmp_path / "good", line("a")), MONDAY, "good"
    )

    with monkeypatch.context() as patch, pytest.raises(
        ValidationError, match="equal_joined_options"
    ):
        patch.setattr(
            gold_stage,
            "option_totals",
            lambda options_df: option_totals(options_df.limit(0)),
        )
        gold_stage.publish_gold(lake, RunContext(MONDAY, "lossy"))

    inconsistent_source = source(
        tmp_path / "mixed", line("a"), line("b", order_id="order-a", user_id=None)
    )
    with pytest.raises(ValidationError, match="1 orders disagree"):
        operations.load_lake(spark, lake.root, inconsistent_source, MONDAY, "mixed")

    gold_summary_df = describe_lake(lake, MONDAY).filter("layer = 'gold'")
    assert set(collect_tuples(gold_summary_df.select("row_count", "run_id"))) == {
        (1, "good")
    }
    assert not list((tmp_path / "lake" / "staging").iterdir())
    with pytest.raises(ValidationError, match="gold NOT_SUCCEEDED"):
        operations.audit_lake(spark, lake.root, MONDAY)


def test_cli_passes_options_and_saves_result(spark, tmp_path):
    source_dir = source(tmp_path, line("a"), line("b", user_id="bo"))
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "top_customers_by_clv",
                source_dir,
                "--count",
                "1",
                "--save-to",
                result_path,
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(result_path).select("user_id")) == [
        ("ada",)
    ]


def test_cli_reports_validation_error(lake, empty_dir, capsys):
    assert main(["load_lake", lake.root, empty_dir]) == 1
    assert "the source has no rows" in capsys.readouterr().err


def test_cli_fails_when_job_reports_validation_failure_without_raising(
    lake, empty_dir, tmp_path
):
    result_path = str(tmp_path / "result")
    command = [
        "daily_workflow_run",
        empty_dir,
        "--lake-root",
        lake.root,
        "--save-to",
        result_path,
    ]
    assert main(command) == 1
    assert lake.spark.read.parquet(result_path).count() == 14


def test_register_lake_rejects_database_used_by_another_lake(spark, standing, copied):
    with pytest.raises(
        ValidationError, match="standing.fact_order_line already stands for"
    ):
        operations.register_lake(spark, copied.root, "standing")


def test_empty_snapshot_directory_is_ignored(spark, copied):
    for table in GOLD_TABLES:
        Path.from_uri(copied.snapshot_path(GOLD, table, "2025-03-05")).mkdir()
    assert operations.recount_lake(spark, copied.root).first().line_revenue == 16


@pytest.mark.parametrize(
    ("report", "table", "revenue"),
    [
        ("monthly_sales_trends", "fact_order", "total_revenue"),
        ("menu_item_performance", "fact_order_line", "total_revenue"),
        ("rfm_segment_summary", "customer_profile", "total_lifetime_revenue"),
    ],
)
@pytest.mark.parametrize(
    ("pin", "load_date", "total"), [("", TUESDAY, 16), (f"@{MONDAY}", MONDAY, 11)]
)
def test_lake_report_reads_single_gold_partition(
    spark, standing, report, table, revenue, pin, load_date, total
):
    report_df = get_all_jobs()[report](spark, standing.root + pin)
    partition_dirs = {
        "/".join(path.split("/")[-4:-1]) for path in report_df.inputFiles()
    }
    assert partition_dirs == {f"gold/{table}/load_date={load_date}"}
    assert report_df.first()[revenue] == total


def test_history_jobs_and_models_accept_lake_as_source(spark, standing):
    current_df = get_all_jobs()["snapshot_merge_current"](spark, standing.root)
    assert {
        row.lineitem_id: str(row.first_load_date) for row in current_df.collect()
    } == {
        "a": MONDAY,
        "b": TUESDAY,
    }
    assert (
        get_all_jobs()["rfm_customer_clusters"](spark, standing.root)
        .first()
        .rfm_monetary
        == 16
    )


def test_recent_lake_months_skips_months_without_orders(spark, lake, tmp_path):
    lines = [
        line(str(months_ago), days_ago=30 * months_ago) for months_ago in (0, 1, 5, 6)
    ]
    orders_df = get_all_jobs()["gold_fact_order"](spark, source(tmp_path, *lines))
    lake.replace(GOLD, "fact_order", MONDAY, orders_df)
    recent_df = operations.recent_lake_months(spark, lake.root, months=3)
    assert collect_tuples(recent_df) == [
        (f"2024-0{month}", 1, 10, 0, 10, 10) for month in (1, 5, 6)
    ]


def test_silver_backfill_rebuilds_lake_in_place(spark, copied):
    results_df = silver_backfill(spark, copied.root, run_id="again").orderBy(
        "load_date"
    )
    assert [row.accepted_count for row in results_df.collect()] == [1, 2]
    silver_row = copied.read("silver", "order_items", MONDAY).first()
    assert (silver_row._silver_run_id, silver_row._source_table) == (
        "again",
        "order_items",
    )


def test_backfill_applies_new_rules_and_leaves_failed_date_unchanged(
    spark, copied, monkeypatch
):
    monkeypatch.setitem(LINE_REASONS, "TAKEN_ON_MONDAY", f"_load_date = '{MONDAY}'")
    monkeypatch.setitem(LINE_REASONS, "TOO_CHEAP", "item_price < 6")
    results_df = backfill_lake(spark, copied.root, "again").orderBy("load_date")
    revenues = collect_tuples(results_df.select("status", "order_revenue"))
    assert revenues == [("FAILED", None), ("SUCCEEDED", 11)]
    monday_row, tuesday_row = (
        copied.read(GOLD, "fact_order", day).first() for day in (MONDAY, TUESDAY)
    )
    assert monday_row._gold_run_id != "again" and tuesday_row._gold_run_id == "again"
