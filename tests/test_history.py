"""Tests that resumed and rerun incremental merges match an uninterrupted merge."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_reference_sql, collect_tuples
from tests.rows import make_source_df, line
from tillhouse.cross_checks import load_cross_check_sql
from tillhouse.errors import ValidationError
from tillhouse.history.merges import update_current_lines, update_customer_values
from tillhouse.history.snapshots import History


@pytest.mark.parametrize(
    ("update", "name"),
    [
        (update_current_lines, "snapshot_merge_current"),
        (update_customer_values, "incremental_clv_update"),
    ],
)
@pytest.mark.parametrize("at_first", ["load_date < '{}'", "load_date <> '{}'"])
def test_merge_applies_new_and_late_arriving_snapshots(
    spark, awkward_dir, tmp_path, update, name, at_first
):
    history = History.read(spark, awkward_dir)
    update(
        History(history.rows.filter(at_first.format(history.load_dates[-2]))),
        str(tmp_path),
    )
    merged_df = update(history, str(tmp_path))
    assert_same_rows(
        collect_tuples(merged_df),
        run_reference_sql(awkward_dir, load_cross_check_sql(name))[1],
    )
    assert update(history, str(tmp_path)).inputFiles() == merged_df.inputFiles()


def make_history_df(spark, **snapshots):
    """Build a History of March 2025 snapshots from keyword arguments such as ``day1``."""
    rows = [
        row | {"load_date": date(2025, 3, int(name[3:]))}
        for name, lines in snapshots.items()
        for row in lines
    ]
    return History(make_source_df(spark, "order_items", rows, load_date="date"))


def test_late_snapshot_is_rejected_when_merged_snapshots_are_missing(spark, tmp_path):
    update_current_lines(make_history_df(spark, day2=[line("a")]), str(tmp_path))
    with pytest.raises(ValidationError, match="2025-03-02 are needed again"):
        update_current_lines(make_history_df(spark, day1=[line("a")]), str(tmp_path))


def test_late_arriving_order_rewrites_only_affected_customers(spark, tmp_path):
    other_lines = [line(str(i), user_id=f"user-{i}") for i in range(40)]
    customer_lines = [line("first", days_ago=9), line("last")]
    deleted_line = line("left", user_id="bo")
    next_snapshot = [*other_lines, *customer_lines, line("late", "5.00", days_ago=4)]
    history = make_history_df(
        spark, day1=[*other_lines, *customer_lines, deleted_line], day2=next_snapshot
    )
    clv_df = update_customer_values(history, str(tmp_path))
    affected_df = clv_df.filter("user_id IN ('ada', 'bo')").orderBy("order_date")
    assert collect_tuples(
        affected_df.select("customer_lifetime_value", "change_type")
    ) == [
        (10, "UNCHANGED"),
        (15, "INSERTED"),
        (25, "UPDATED"),
    ]
    segment_files = (tmp_path / "_segments").glob(f"{1:012d}-*/*/*.parquet")
    rewritten_users = {
        user
        for path in segment_files
        for user in pq.read_table(path)["user_id"].to_pylist()
    }
    assert rewritten_users == {"ada", "bo"}
