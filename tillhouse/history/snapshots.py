"""Read the Bronze history. Each load date is a full snapshot and is validated independently."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions import all_matching_labels, aliased_columns
from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import money_total
from tillhouse.gold.facts import HAS_HEADER_CONFLICT, HEADER_CONFLICTS
from tillhouse.registry import job
from tillhouse.silver.lines import filter_accepted_lines, clean_lines
from tillhouse.sources.tables import read_table


@dataclass(frozen=True)
class History:
    """Raw order lines from all snapshots, each tagged with its snapshot's ``load_date``."""

    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "History":
        """Read the snapshot history from ``source_dir``."""
        return cls(read_table(spark, source_dir, "bronze_order_items"))

    @cached_property
    def load_dates(self) -> list[date]:
        """All load dates in ascending order, including those with no accepted lines."""
        return sorted(
            row.load_date for row in self.rows.select("load_date").distinct().collect()
        )

    def accepted(self, *load_dates: date) -> DataFrame:
        """Return the accepted lines for the given load dates, or for all dates by default."""
        lines = (
            self.rows.filter(col("load_date").isin(*load_dates))
            if load_dates
            else self.rows
        )
        # Partition a single snapshot by line id only, so a merge on that id reuses the shuffle.
        snapshot_keys = () if len(load_dates) == 1 else ("load_date",)
        return filter_accepted_lines(clean_lines(lines), *snapshot_keys)

    def neighbour(self, offset: int) -> str:
        """Return SQL for the load date ``offset`` snapshots from each row; null if out of range."""
        dates = f"CAST(array({', '.join(map(date_literal, self.load_dates))}) AS array<date>)"
        return f"get({dates}, int(array_position({dates}, load_date)) - 1 + {offset})"


def find_header_conflicts(lines: DataFrame, *snapshot_keys: str) -> DataFrame:
    """Return orders whose accepted lines have conflicting headers, with the affected columns."""
    aggregations = aliased_columns(**HEADER_CONFLICTS, line_count="count(*)")
    orders = lines.groupBy("order_id", *snapshot_keys).agg(*aggregations)
    return orders.filter(HAS_HEADER_CONFLICT).selectExpr(
        *snapshot_keys, "order_id", *HEADER_CONFLICTS, "line_count"
    )


def sales_by_snapshot(history: History, **dates_by_label: date) -> DataFrame:
    """Aggregate lines, orders and item revenue by location, separately for each named load date."""
    sales = (
        history.accepted(*dates_by_label.values())
        .groupBy("restaurant_id", "load_date")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                order_count="count(DISTINCT order_id)",
                item_revenue=money_total("item_price"),
            )
        )
    )
    labels = all_matching_labels(
        {
            label: f"load_date = {date_literal(day)}"
            for label, day in dates_by_label.items()
        }
    )
    return sales.selectExpr(f"explode({labels}) AS snapshot", "*")


@job
def order_header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the orders in each snapshot whose header conflicts would fail the Gold stage."""
    return find_header_conflicts(
        History.read(spark, source_dir).accepted(), "load_date"
    )


@job
def latest_snapshot_sales(
    spark: SparkSession, source_dir: str, pinned_date: str = "2025-01-01"
) -> DataFrame:
    """Report sales by location for the latest snapshot and a pinned snapshot."""
    history = History.read(spark, source_dir)
    latest = {"latest": history.load_dates[-1]} if history.load_dates else {}
    return sales_by_snapshot(history, **latest, pinned=date.fromisoformat(pinned_date))
