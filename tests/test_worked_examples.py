"""Tests against results computed by hand for a small dataset, independent of the jobs and their SQL."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import collect_tuples
from tests.rows import NOON, event, line, option, write_source
from tillhouse.monitoring.events import MonitoredResources
from tillhouse.operators.concurrency import try_each_concurrently
from tillhouse.registry import get_all_jobs

MARCH, APRIL, MAY, JUNE = (date(2024, month, 1) for month in (3, 4, 5, 6))
FIRST = date(2024, 6, 20)
SECOND = date(2024, 6, 29)
DATES = "orders-silver-date-dim"
LINES = "orders-silver-order-items"

TEA = {"item_category": "Drinks", "item_name": "Tea"}

# Ada spends 10 on 20 March and 16 on 28 June, Bo 30 on 9 May, and a guest 4 on 28 June.
ORDER_LINES = [
    line("a", days_ago=100),
    line("b", item_quantity=2),
    line("c", "4.00", order_id="order-b", **TEA),
    line("d", "30.00", days_ago=50, user_id="bo", restaurant_id="south"),
    line("e", "4.00", user_id=None, **TEA),
]
ORDER_OPTIONS = [option("b"), option("b"), option("d", "-5.00")]

SNAPSHOTS = {
    FIRST: [
        *(line(line_id, days_ago=50) for line_id in ("kept", "repriced", "deleted")),
        *(
            line(line_id, "-1.00", days_ago=10)
            for line_id in ("repaired", "broken", "dropped")
        ),
    ],
    SECOND: [
        line("kept", days_ago=50),
        line("repriced", "12.00", days_ago=50),
        line("repaired", "1.00", days_ago=10),
        line("broken", "-1.00", days_ago=10),
        line("new", "7.00"),
    ],
}


def at_minute(minute):
    return NOON + timedelta(minutes=minute)


def make_completed_run_events(account):
    crawler_fields = {
        "detail_type": "Glue Crawler State Change",
        "detail": {"crawler_name": "orders-gold-crawler", "state": "Succeeded"},
    }
    job_events = (
        event(account + job, "SUCCEEDED", 10, job) for job in MonitoredResources.jobs
    )
    return [
        row | {"account": account}
        for row in (*job_events, event(account, None, **crawler_fields))
    ]


EVENTS = [
    *make_completed_run_events("calm") * 2,
    *make_completed_run_events("shaky"),
    event("early", "TIMEOUT", 4, LINES, account="shaky"),
    *make_completed_run_events("stuck"),
    event("tied", "FAILED", 10, DATES, account="stuck"),
    event("only", "SUCCEEDED", account="slow"),
]


def silver_summary(load_date, input_count, quarantined_count):
    body = {
        "status": "SUCCEEDED",
        "input_count": input_count,
        "quarantined_count": quarantined_count,
    }
    return {
        "object_key": str(load_date),
        "deployment": "main",
        "stage": "silver_order_items",
        "load_date": load_date,
        "modified_at": NOON,
        "body": json.dumps(body),
    }


EXPECTED = {
    "dashboard_monthly_revenue": [(MARCH, 1, 10), (MAY, 1, 30), (JUNE, 2, 20)],
    "dashboard_value_tiers": [("MEDIUM", 1, 30, 30), ("LOW", 1, 26, 26)],
    "dashboard_customer_segments": [
        ("CHURN_RISK", 1, 50, 30),
        ("OTHER_ACTIVE", 1, 0, 26),
    ],
    "menu_item_performance": [
        ("Bowls", "Rice Bowl", 3, 4, 52, 2, 13, Decimal("33.33"), NOON.date()),
        ("Drinks", "Tea", 2, 2, 8, 0, 4, 0, NOON.date()),
    ],
    "category_platform_trends": [
        (MARCH, "Bowls", "Web", 1, 1, 1, 10, 100),
        (MAY, "Bowls", "Web", 1, 1, 1, 30, 100),
        (JUNE, "Bowls", "Web", 1, 2, 1, 12, 60),
        (JUNE, "Drinks", "Web", 2, 2, 2, 8, 40),
    ],
    "sales_rollup": [
        ("location_category", "north", "Bowls", 2, 3, 22, 2, 1),
        ("location_category", "north", "Drinks", 2, 2, 8, 2, 1),
        ("location_category", "south", "Bowls", 1, 1, 30, 1, 1),
        ("location", "north", None, 4, 5, 30, 3, 1),
        ("location", "south", None, 1, 1, 30, 1, 1),
        ("category", None, "Bowls", 3, 4, 52, 3, 2),
        ("category", None, "Drinks", 2, 2, 8, 2, 1),
        ("total", None, None, 5, 6, 60, 4, 2),
    ],
    "items_ordered_together": [("Rice Bowl", "Tea", 1, 3, 2, 1 / 3, 1 / 2, 4 / 6)],
    "revenue_rule_sensitivity": [
        (MARCH, 10, 10, 0, 10),
        (MAY, 30, 30, 0, 30),
        (JUNE, 20, 19, 1, 30),
    ],
    "discount_effectiveness": [
        (MARCH, "FULL_PRICE", 1, 1, 10, 0, 10, 10),
        (MAY, "DISCOUNTED", 1, 1, 30, 5, 25, 25),
        (JUNE, "FULL_PRICE", 2, 1, 20, 0, 20, 10),
    ],
    "customer_order_gaps": [
        ("order-a", "ada", datetime(2024, 3, 20, 12), 1, None, None, None),
        ("order-b", "ada", NOON, 2, "order-a", datetime(2024, 3, 20, 12), 100),
        ("order-d", "bo", datetime(2024, 5, 9, 12), 1, None, None, None),
    ],
    "customer_month_end_history": [
        ("ada", date(2024, 3, 31), 1, 10, 11, "ACTIVE"),
        ("ada", date(2024, 4, 30), 1, 10, 41, "ACTIVE"),
        ("ada", date(2024, 5, 31), 1, 10, 72, "AT_RISK"),
        ("ada", NOON.date(), 2, 26, 0, "ACTIVE"),
        ("bo", date(2024, 5, 31), 1, 30, 22, "ACTIVE"),
        ("bo", NOON.date(), 1, 30, 50, "AT_RISK"),
    ],
    "customer_cohort_retention": [
        (MARCH, 0, 1, 1, 10, 100, 10),
        (MARCH, 3, 1, 1, 16, 100, 26),
        (MAY, 0, 1, 1, 30, 100, 30),
    ],
    "clv_tier_migration": [("LOW", "LOW", 1, 10, 26), ("NONE", "MEDIUM", 1, 0, 30)],
    # Ada ordered more recently but spends less, so neither is a VIP. Bo has been inactive for 50 days.
    "segment_parameter_sweep": [
        (lookback, threshold, *segment_metrics)
        for lookback in (90, 180, 365)
        for threshold in (30, 45, 60, 90)
        for segment_metrics in (
            ("OTHER_ACTIVE", 1, 0, 26),
            ("CHURN_RISK", 1, 1, 30) if threshold < 50 else ("NEW_CUSTOMER", 1, 0, 30),
        )
    ],
    "snapshot_line_changes": [
        (SECOND, "repriced", FIRST, "UPDATED", ["item_price"], 2),
        (SECOND, "deleted", FIRST, "DELETED", [], -10),
        (SECOND, "repaired", FIRST, "INSERTED", [], 1),
        (SECOND, "new", FIRST, "INSERTED", [], 7),
    ],
    "revenue_restatement": [
        (SECOND, MAY, FIRST, 3, 2, 30, 22, -8),
        (SECOND, JUNE, FIRST, 0, 1, 0, 1, 1),
    ],
    "quarantine_resolution": [(SECOND, FIRST, "NEGATIVE_ITEM_PRICE", 3, 1, 1, 1)],
    "load_volume_drift": [
        ("main", "silver_order_items", FIRST, 200, 1, None, None, None),
        ("main", "silver_order_items", SECOND, 150, 10, FIRST, -25, 9),
    ],
    "job_recovery_times": [
        (
            "early",
            "shaky",
            "north-1",
            LINES,
            "TIMEOUT",
            at_minute(4),
            at_minute(10),
            360,
        ),
        ("tied", "stuck", "north-1", DATES, "FAILED", at_minute(10), None, None),
    ],
    "workflow_run_validation": [
        ("calm", "north-1", NOON.date(), 6, 0, None, "PASSED"),
        ("shaky", "north-1", NOON.date(), 6, 1, None, "RECOVERED"),
        ("stuck", "north-1", NOON.date(), 6, 1, DATES, "FAILED"),
        ("slow", "north-1", NOON.date(), 1, 0, DATES, "INCOMPLETE"),
    ],
}

ARGUMENTS = {"items_ordered_together": {"min_orders": 1}}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    history = [
        row | {"load_date": load_date}
        for load_date, rows in SNAPSHOTS.items()
        for row in rows
    ]
    source_dir = write_source(
        tmp_path_factory.mktemp("worked"),
        order_items=ORDER_LINES,
        order_item_options=ORDER_OPTIONS,
        bronze_order_items=history,
        job_events=EVENTS,
        control_documents=[
            silver_summary(FIRST, 200, 2),
            silver_summary(SECOND, 150, 15),
        ],
    )
    jobs = get_all_jobs()
    return try_each_concurrently(
        spark,
        EXPECTED,
        lambda name: collect_tuples(
            jobs[name](spark, source_dir, **ARGUMENTS.get(name, {}))
        ),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(results, name):
    rows = results[name].result()
    assert [row for row in rows if row not in EXPECTED[name]] == []
    assert sorted(rows, key=EXPECTED[name].index) == EXPECTED[name]
