"""Tests for each data quality rule on a violating row, and for Silver publishing and reloads."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_same_rows, collect_tuples
from tests.rows import day, make_source_df, line, option
from tillhouse.errors import ValidationError
from tillhouse.operators.rules import FLAG_CODES, REASON_CODES
from tillhouse.plans.recovery_drill import FaultInjectingLake, SimulatedOutageError
from tillhouse.silver.backfill import backfill_lines
from tillhouse.silver.dates import DATE_REASONS, clean_dates, validate_dates
from tillhouse.silver.lines import LINE_REASONS, clean_lines, flag_lines, validate_lines
from tillhouse.silver.options import (
    OPTION_REASONS,
    check_foreign_keys,
    clean_options,
    validate_options,
)
from tillhouse.silver.stages import publish_validated, publish_order_items
from tillhouse.sources.control import StageTracker, read_stage_history
from tillhouse.sources.lake import QUARANTINE, SILVER, RunContext

TODAY, YESTERDAY = "2025-03-02", "2025-03-01"

DATE_VALIDATION_CASES = [
    ({}, []),
    ({"date_key": None}, ["MISSING_OR_INVALID_DATE_KEY"]),
    *[(day(date(2024, 1, 5)), ["DUPLICATE_DATE_KEY"])] * 2,
    ({"year": None}, ["MISSING_OR_INVALID_YEAR"]),
    ({"year": 2023}, ["YEAR_MISMATCH"]),
    ({"month": None}, ["MISSING_OR_INVALID_MONTH"]),
    ({"month": 1}, ["MONTH_MISMATCH"]),
    ({"week": None}, ["MISSING_OR_INVALID_WEEK"]),
    ({"week": 1}, ["WEEK_MISMATCH"]),
    ({"day_of_week": " fRIDAY "}, []),
    ({"day_of_week": None}, ["MISSING_DAY_OF_WEEK"]),
    ({"day_of_week": " "}, ["MISSING_DAY_OF_WEEK", "DAY_OF_WEEK_MISMATCH"]),
    ({"is_weekend": None}, ["MISSING_OR_INVALID_IS_WEEKEND"]),
    ({"is_weekend": True}, ["WEEKEND_FLAG_MISMATCH"]),
    ({"is_holiday": None, "holiday_name": "Fair"}, ["MISSING_OR_INVALID_IS_HOLIDAY"]),
    ({"is_holiday": True, "holiday_name": " "}, ["HOLIDAY_NAME_MISSING"]),
    ({"holiday_name": "Fair"}, ["HOLIDAY_NAME_WITH_FALSE_FLAG"]),
]

LINE_VALIDATION_CASES = [
    ({"item_price": Decimal(0), "user_id": None, "item_name": "\t"}, []),
    ({"app_name": " "}, ["MISSING_APP_NAME"]),
    ({"restaurant_id": ""}, ["MISSING_RESTAURANT_ID"]),
    ({"creation_time_utc": None}, ["MISSING_OR_INVALID_CREATION_TIME_UTC"]),
    ({"order_id": " "}, ["MISSING_ORDER_ID"]),
    ({"is_loyalty": None}, ["MISSING_OR_INVALID_IS_LOYALTY"]),
    ({"currency": " "}, ["MISSING_CURRENCY"]),
    *[({"lineitem_id": None}, ["MISSING_LINEITEM_ID"])] * 2,
    ({"lineitem_id": "twin"}, ["DUPLICATE_LINEITEM_ID"]),
    (
        {"lineitem_id": " twin", "item_name": None},
        ["DUPLICATE_LINEITEM_ID", "MISSING_ITEM_NAME"],
    ),
    ({"lineitem_id": "Twin"}, []),
    ({"item_category": None}, ["MISSING_ITEM_CATEGORY"]),
    ({"item_price": None}, ["MISSING_OR_INVALID_ITEM_PRICE"]),
    ({"item_price": Decimal("-0.01")}, ["NEGATIVE_ITEM_PRICE"]),
    ({"item_quantity": None}, ["MISSING_OR_INVALID_ITEM_QUANTITY"]),
    ({"item_quantity": 0}, ["NON_POSITIVE_ITEM_QUANTITY"]),
]

OPTION_VALIDATION_CASES = [
    ({"option_price": Decimal(0)}, []),
    ({"order_id": " "}, ["MISSING_ORDER_ID"]),
    ({"lineitem_id": " "}, ["MISSING_LINEITEM_ID"]),
    ({"option_group_name": ""}, ["MISSING_OPTION_GROUP_NAME"]),
    ({"option_name": None}, ["MISSING_OPTION_NAME"]),
    ({"option_price": None}, ["MISSING_OR_INVALID_OPTION_PRICE"]),
    ({"option_price": Decimal(-1)}, ["NEGATIVE_OPTION_PRICE"]),
    ({"option_quantity": None}, ["MISSING_OR_INVALID_OPTION_QUANTITY"]),
    ({"option_quantity": 0}, ["NON_POSITIVE_OPTION_QUANTITY"]),
    ({"order_id": "unknown"}, ["ORPHAN_ORDER_ID", "ORPHAN_ORDER_LINEITEM"]),
    (
        {"order_id": "unknown", "lineitem_id": None},
        ["MISSING_LINEITEM_ID", "ORPHAN_ORDER_ID"],
    ),
    ({"lineitem_id": "unknown"}, ["ORPHAN_ORDER_LINEITEM"]),
]


def assert_codes(validated_df, cases, rules):
    expected = [(case_id, codes) for case_id, (_, codes) in enumerate(cases)]
    assert_same_rows(
        collect_tuples(validated_df.select("case", REASON_CODES)), expected
    )
    assert {code for _, codes in cases for code in codes} == set(rules)


def make_validation_df(spark, table, cases, make_valid_row):
    rows = [
        make_valid_row(case_id) | overrides | {"case": case_id}
        for case_id, (overrides, _) in enumerate(cases)
    ]
    return make_source_df(spark, table, rows, case="int")


@pytest.fixture
def publish(spark, lake):
    def publish(load_date, run_id, lines, dates=(day(),)):
        source_df = make_source_df(spark, "order_items", lines)
        dates_df = make_source_df(spark, "date_dim", dates)
        return publish_order_items(
            lake, RunContext(load_date, run_id), source_df, dates_df
        )

    return publish


def summarize_layers(lake, load_date):
    summary_df = lake.describe(
        [(layer, "order_items", load_date) for layer in (SILVER, QUARANTINE)]
    )
    return {row.layer: (row.row_count, row.run_id) for row in summary_df.collect()}


def test_date_validation_rules(spark):
    friday = date(2024, 3, 1)
    dates_df = make_validation_df(
        spark,
        "date_dim",
        DATE_VALIDATION_CASES,
        lambda case_id: day(friday + timedelta(weeks=case_id)),
    )
    assert_codes(
        validate_dates(clean_dates(dates_df)), DATE_VALIDATION_CASES, DATE_REASONS
    )


def test_line_validation_rules(spark):
    lines_df = make_validation_df(
        spark, "order_items", LINE_VALIDATION_CASES, lambda case_id: line(str(case_id))
    )
    assert_codes(
        validate_lines(clean_lines(lines_df)), LINE_VALIDATION_CASES, LINE_REASONS
    )


def test_option_validation_rules(spark):
    raw_df = make_validation_df(
        spark,
        "order_item_options",
        OPTION_VALIDATION_CASES,
        lambda case_id: option("a"),
    )
    options_df = clean_options(raw_df)
    foreign_key_checks = check_foreign_keys(
        options_df, make_source_df(spark, "order_items", [line("a")])
    )
    assert_codes(
        validate_options(options_df, foreign_key_checks),
        OPTION_VALIDATION_CASES,
        OPTION_REASONS,
    )


def test_quality_flags_are_listed_in_order(spark):
    lines = [
        line("quiet", printed_card_number="card"),
        line("loud", days_ago=1, user_id=None, app_name="Kiosk DEVELOPMENT"),
    ]
    dates_df = make_source_df(spark, "date_dim", [day()])
    flagged_df = flag_lines(make_source_df(spark, "order_items", lines), dates_df)
    assert dict(collect_tuples(flagged_df.select("lineitem_id", FLAG_CODES))) == {
        "quiet": [],
        "loud": [
            "MISSING_USER_ID",
            "MISSING_PRINTED_CARD_NUMBER",
            "DATE_OUTSIDE_SUPPLIED_DIMENSION",
            "DEVELOPMENT_APP",
        ],
    }


def test_reload_overwrites_one_partition_and_clears_its_quarantine(lake, publish):
    for load_date in (YESTERDAY, TODAY):
        stage_record = publish(load_date, "first", [line("a"), line("b", "-1.00")])
    assert stage_record["quality_reason_counts"] == {"NEGATIVE_ITEM_PRICE": 1}
    assert stage_record["quality_flag_counts"] == {"MISSING_PRINTED_CARD_NUMBER": 2}

    publish(TODAY, "repair", [line("a"), line("b")])
    assert summarize_layers(lake, TODAY) == {
        SILVER: (2, "repair"),
        QUARANTINE: (0, None),
    }
    assert summarize_layers(lake, YESTERDAY) == {
        SILVER: (1, "first"),
        QUARANTINE: (1, "first"),
    }


@pytest.mark.parametrize(
    ("lines", "dates", "complaint"),
    [
        ([], [day()], "has no rows"),
        ([line("a", "-1.00")], [day()], "no row of order_items was accepted"),
        ([line("a")], [], "no accepted date"),
    ],
)
def test_failed_reload_preserves_previous_output(
    lake, publish, lines, dates, complaint
):
    publish(TODAY, "first", [line("a"), line("b", "-1.00")])
    with pytest.raises(ValidationError, match=complaint):
        publish(TODAY, "second", lines, dates)
    assert summarize_layers(lake, TODAY) == {
        SILVER: (1, "first"),
        QUARANTINE: (1, "first"),
    }
    history = read_stage_history(lake, "silver_order_items", TODAY)
    assert [stage_record["status"] for stage_record in history] == [
        "SUCCEEDED",
        "FAILED",
    ]


def test_row_count_mismatch_blocks_publishing(spark, lake):
    source_df = make_source_df(spark, "order_items", [line("a"), line("b")])
    validated_df = validate_lines(source_df).filter("lineitem_id = 'a'")
    tracker = StageTracker(lake, "silver_order_items", RunContext(TODAY))
    with pytest.raises(
        ValidationError, match="2 rows read, but 1 accepted and 0 quarantined"
    ):
        publish_validated(tracker, "order_items", source_df, validated_df)
    assert not lake.has(SILVER, "order_items", TODAY)


def test_backfill_resumes_after_failure_and_skips_completed_partitions(spark, lake):
    rows = [
        line("a", load_date=date.fromisoformat(YESTERDAY), _run_id="taken"),
        line("b", "-1.00", load_date=date.fromisoformat(YESTERDAY)),
        line("a", "-1.00", load_date=date.fromisoformat(TODAY)),
    ]
    input_dfs = make_source_df(spark, "bronze_order_items", rows), make_source_df(
        spark, "date_dim", [day()]
    )
    run = RunContext(run_id="backfill")
    with pytest.raises(SimulatedOutageError):
        backfill_lines(
            FaultInjectingLake(lake, QUARANTINE, "order_items"), run, *input_dfs
        )

    results = sorted(collect_tuples(backfill_lines(lake, run, *input_dfs)))
    assert [row[1:5] for row in results] == [
        ("SUCCEEDED", 2, 1, 1),
        ("FAILED", 1, None, None),
    ]
    silver_df = lake.read(SILVER, "order_items", YESTERDAY)
    assert collect_tuples(silver_df.select("_run_id")) == [("taken",)]

    assert sorted(collect_tuples(backfill_lines(lake, run, *input_dfs))) == results
    assert (
        lake.read(SILVER, "order_items", YESTERDAY).inputFiles()
        == silver_df.inputFiles()
    )
