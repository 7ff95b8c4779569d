"""Incrementally merge snapshots into versioned tables.

Each table version records its merged load dates. This lets an interrupted or repeated run resume
after the last merged snapshot and detect late-arriving snapshots.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.functions.numbers import MONEY_TYPE, PRICE_TYPE, money_total
from tillhouse.gold.customers import IS_CUSTOMER, with_running_totals
from tillhouse.history.changes import LINE_VALUE_COLUMNS
from tillhouse.history.snapshots import History
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.registry import job
from tillhouse.silver.lines import ORDER_DATE
from tillhouse.sources.schemas import ORDER_ITEMS, to_ddl
from tillhouse.sources.stored_table import VersionedTable
from tillhouse.storage.scratch import checkpoint_with_metrics, resolve_output_folder

_CURRENT_LINES_SCHEMA = {
    **ORDER_ITEMS,
    "item_price": PRICE_TYPE,
    "first_load_date": "date",
    "last_load_date": "date",
    "is_deleted": "boolean",
    "update_count": "int",
}

_CLV_KEY = {"user_id": "string", "order_date": "date"}
_CLV_METRICS = {
    "daily_order_count": "bigint",
    "daily_revenue": MONEY_TYPE,
    "cumulative_order_count": "bigint",
    "customer_lifetime_value": MONEY_TYPE,
}


def merge_lines(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert a snapshot's accepted lines into ``current`` and soft-delete missing lines."""
    values_struct = f"struct({', '.join(LINE_VALUE_COLUMNS)})"
    old = current.selectExpr(
        f"* EXCEPT ({', '.join(LINE_VALUE_COLUMNS)})", f"{values_struct} AS old"
    )
    new = snapshot.selectExpr("lineitem_id", "load_date", f"{values_struct} AS new")
    return old.join(new, "lineitem_id", "full").select(
        "lineitem_id",
        *aliased_columns(
            **{
                name: f"if(new IS NULL, old.{name}, new.{name})"
                for name in LINE_VALUE_COLUMNS
            },
            first_load_date="coalesce(first_load_date, load_date)",
            last_load_date="coalesce(load_date, last_load_date)",
            is_deleted="new IS NULL",
            update_count="coalesce(update_count, 0) + if(old <> new, 1, 0)",
        ),
    )


def update_current_lines(history: History, folder: str) -> DataFrame:
    """Merge pending snapshots into the table in ``folder``, oldest first, and return the table.

    A late-arriving snapshot triggers a full rebuild, which requires every previously merged
    snapshot to still be available.
    """
    table = VersionedTable(
        history.rows.sparkSession,
        folder,
        to_ddl(_CURRENT_LINES_SCHEMA),
        ["lineitem_id"],
    )
    load_dates = {day.isoformat(): day for day in history.load_dates}
    merged_dates = table.note or []
    if late_dates := [
        day
        for day in load_dates
        if day not in merged_dates and day < max(merged_dates, default="")
    ]:
        missing_dates = sorted(set(merged_dates) - load_dates.keys())
        require(
            not missing_dates,
            f"to merge {late_dates[0]}, the snapshots {', '.join(missing_dates)} are needed again",
        )
        merged_dates = []
    for day in sorted(load_dates.keys() - merged_dates):
        current = table.read() if merged_dates else table.read().limit(0)
        merged_dates = [*merged_dates, day]
        table.write(
            merge_lines(current, history.accepted(load_dates[day])),
            table.version + 1,
            merged_dates,
        )
    return table.read()


def aggregate_lines_by_customer_day(lines: DataFrame) -> DataFrame:
    """Aggregate daily orders and item revenue, using each line's own customer and order date."""
    grouped = lines.filter(IS_CUSTOMER).groupBy(
        "user_id", *aliased_columns(order_date=ORDER_DATE)
    )
    order_count = "count(DISTINCT order_id)"
    return grouped.agg(
        *aliased_columns(
            daily_order_count=order_count, daily_revenue=money_total("item_price")
        )
    )


def merge_daily_clv(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming CLV row as inserted, updated or unchanged relative to ``existing``."""
    metrics_struct = f"struct({', '.join(_CLV_METRICS)})"
    old = existing.selectExpr(*_CLV_KEY, f"{metrics_struct} AS old")
    change_type = first_matching_label(
        {"INSERTED": "old IS NULL", "UNCHANGED": f"old = {metrics_struct}"}, "UPDATED"
    )
    joined = incoming.join(old, list(_CLV_KEY), "left")
    return joined.selectExpr(*_CLV_KEY, *_CLV_METRICS, f"{change_type} AS change_type")


def update_customer_values(history: History, folder: str) -> DataFrame:
    """Update the CLV table in ``folder`` by applying the last two snapshots in order, as needed.

    A snapshot may correct any past order, so all daily metrics are compared. Running totals are
    recomputed and written only for changed customers. The update is committed only if the sum of
    all final lifetime values equals the snapshot's revenue from identified customers.
    """
    columns = {**_CLV_KEY, **_CLV_METRICS}
    schema = to_ddl({**columns, "change_type": "string", "version": "int"})
    table = VersionedTable(history.rows.sparkSession, folder, schema, ["user_id"])
    load_dates = {day.isoformat(): day for day in history.load_dates[-2:]}
    merged_dates = table.note or []
    require(
        merged_dates[-1:] <= list(load_dates)[-1:],
        f"{folder} is newer than the latest snapshot",
    )
    pending_dates = [] if merged_dates == list(load_dates) else list(load_dates)
    if pending_dates[:1] == merged_dates[-1:]:
        pending_dates = pending_dates[1:]
    for day in pending_dates:
        merged_dates = [*merged_dates[-1:], day]
        _upsert_and_reconcile(table, history.accepted(load_dates[day]), merged_dates)
    change_type = (
        f"if(version = {table.version}, change_type, 'UNCHANGED') AS change_type"
    )
    return table.read().selectExpr(*columns, change_type)


@job
def snapshot_merge_current(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the snapshots into a current-state table of order lines with soft deletes."""
    folder = resolve_output_folder(spark, output_dir, "current-lines")
    return update_current_lines(History.read(spark, source_dir), folder)


@job
def incremental_clv_update(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily customer lifetime values from the latest snapshot and flag changed rows."""
    folder = resolve_output_folder(spark, output_dir, "customer-values")
    return update_customer_values(History.read(spark, source_dir), folder)


def _upsert_and_reconcile(
    table: VersionedTable, lines: DataFrame, merged_dates: list[str]
) -> None:
    daily, totals = checkpoint_with_metrics(
        aggregate_lines_by_customer_day(lines), earned=money_total("daily_revenue")
    )

    def reconcile(written: DataFrame) -> None:
        latest_clv = aliased_columns(
            value="max_by(customer_lifetime_value, order_date)"
        )
        total_clv = (
            written.groupBy("user_id")
            .agg(*latest_clv)
            .selectExpr(money_total("value"))
            .first()[0]
        )
        require(
            total_clv == totals["earned"],
            f"customers are valued at {total_clv}, unlike {totals}",
        )

    existing, version, changed_users = (
        table.read(),
        table.version + 1,
        daily.select("user_id"),
    )
    if version:
        row_counts = (
            daily.union(existing.select(daily.columns)).groupBy(daily.columns).count()
        )
        changed_users = broadcast_if_small(
            row_counts.filter("count = 1").select("user_id").distinct()
        )
        existing, daily = (
            df.join(changed_users, "user_id", "left_semi") for df in (existing, daily)
        )
    updates = with_expressions(
        merge_daily_clv(existing, with_running_totals(daily)), version=str(version)
    )
    table.upsert(updates, changed_users, version, merged_dates, reconcile)
