"""Tests for Gold table business rules, using orders that are easy to verify by hand."""

from decimal import Decimal

import pytest

from tests.compare import collect_tuples
from tests.rows import NOON, day, line, option, write_source
from tillhouse.gold.customers import ProfileSettings, gold_customer_profile
from tillhouse.gold.facts import gold_fact_order, gold_fact_order_line
from tillhouse.gold.publish import gold_business_metrics


def build_profiles_by_user(spark, folder, lines, **settings):
    profiles_df = gold_customer_profile(
        spark, write_source(folder, order_items=lines), **settings
    )
    return {row.user_id: row for row in profiles_df.collect()}


def test_revenue_ignores_quantity_and_includes_duplicate_options(spark, tmp_path):
    source = write_source(
        tmp_path,
        order_items=[line("a", "12.00", item_quantity=3)],
        order_item_options=[
            *[option("a", "0.50", option_quantity=2)] * 2,
            option("a", "-5.00"),
        ],
    )
    fact = gold_fact_order_line(spark, source).first()
    assert (fact.item_revenue, fact.option_revenue, fact.line_revenue) == (12, 1, 13)
    assert (fact.option_quantity, fact.repeated_option_occurrence_count) == (4, 1)
    assert (fact.date_dimension_match, fact.is_holiday, fact.holiday_name) == (
        False,
        False,
        None,
    )


def test_conflicting_lines_resolve_to_min_values_and_block_publishing(spark, tmp_path):
    source = write_source(
        tmp_path,
        order_items=[
            line("a", days_ago=-1, user_id=None, app_name="Kiosk", is_loyalty=True),
            line("b", order_id="order-a"),
        ],
        order_item_options=[option("a")],
        date_dim=[day(is_holiday=True, holiday_name="Fair")],
    )
    order = gold_fact_order(spark, source).first()
    assert (order.app_name, order.user_id, order.is_loyalty) == ("Kiosk", "ada", False)
    assert (order.creation_time_utc, order.holiday_name, order.line_count) == (
        NOON,
        "Fair",
        2,
    )
    outcomes = {row[1:] for row in collect_tuples(gold_business_metrics(spark, source))}
    assert outcomes == {("FAILED", 1, None, None)}


def test_periods_end_on_latest_order_date_including_guest_orders(spark, tmp_path):
    prices = {
        89: "1.00",
        90: "2.00",
        179: "4.00",
        180: "8.00",
        364: "16.00",
        365: "32.00",
    }
    lines = [line(str(days_ago), price, days_ago) for days_ago, price in prices.items()]
    profile = build_profiles_by_user(
        spark, tmp_path, [line("guest", user_id=None), *lines]
    )["ada"]
    assert (profile.analysis_date, profile.days_since_last_order) == (NOON.date(), 89)
    assert (profile.recent_period_revenue, profile.prior_period_revenue) == (1, 6)
    assert profile.spend_change_percent == Decimal("-83.33")
    assert (profile.rfm_frequency, profile.rfm_monetary, profile.lifetime_revenue) == (
        5,
        31,
        63,
    )
    assert profile.average_gap_days == 55.2


def test_customer_segments_and_churn_threshold(spark, tmp_path):
    order_ages_by_user = {
        "today": [0],
        "returning": [45, 400],
        "just-idle": [46],
        "big-spender": [50, 51, 52],
        **{f"gone-{i}": [500] for i in range(8)},
    }
    lines = [
        line(
            f"{user}-{age}",
            "99.00" if user == "big-spender" else "0.00",
            age,
            user_id=f"{i:02}",
        )
        for i, (user, ages) in enumerate(order_ages_by_user.items())
        for age in ages
    ]
    profiles = build_profiles_by_user(spark, tmp_path, lines)
    assert [
        (profiles[f"0{i}"].customer_segment, profiles[f"0{i}"].churn_status)
        for i in range(4)
    ] == [
        ("NEW_CUSTOMER", "ACTIVE"),
        ("OTHER_ACTIVE", "ACTIVE"),
        ("CHURN_RISK", "AT_RISK"),
        ("VIP", "AT_RISK"),
    ]


def test_profile_applies_and_records_custom_settings(spark, tmp_path):
    lines = [line("guest", user_id=None), line("a", "1.00", 6), line("b", "2.00", 7)]
    settings = {
        "rfm_lookback_days": 7,
        "spend_period_days": 4,
        "churn_threshold_days": 5,
    }
    profile = build_profiles_by_user(spark, tmp_path, lines, **settings)["ada"]
    assert (
        profile.rfm_monetary,
        profile.spend_change_percent,
        profile.churn_status,
    ) == (1, -100, "AT_RISK")
    assert {name: profile[name] for name in settings} == settings


@pytest.mark.parametrize("days", [0, -1, 1.5, "30", True])
def test_settings_must_be_positive_integers(days):
    with pytest.raises(ValueError, match="spend_period_days"):
        ProfileSettings(spend_period_days=days)
