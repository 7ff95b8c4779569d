"""Incrementally maintains a summary of accepted order lines that can arrive out of order.

A line is accepted only while its ID is unique, so a later duplicate can retract it. Spark's
streaming aggregations do not support retractions. A ledger holds at most two entries per ID: its
first occurrence (``weight`` 1 if accepted, 0 otherwise) and a retraction (``weight`` -1).

Each batch looks up its line IDs, orders and groups in tables organized by those keys, and applies
its deltas to the stored aggregates. A group's history is reread only when its earliest or latest
timestamp is retracted.
"""

import hashlib
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import (
    MONEY_TYPE,
    PRICE_TYPE,
    money_total,
    subtotal,
    total,
)
from tillhouse.gold.pricing import option_charges, price_lines
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.frames import with_expressions, with_labels, union_by_name
from tillhouse.operators.keys import key_not_null_expr, deduplicate_by_key
from tillhouse.operators.rules import passes_rules_expr
from tillhouse.silver.lines import ORDER_DATE, ROW_LEVEL_LINE_REASONS, clean_lines
from tillhouse.sources.schemas import Columns, to_ddl
from tillhouse.sources.stored_table import AppendOnlyTable, VersionedTable
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint, checkpoint_with_metrics
from tillhouse.streaming.running import start_foreach_batch

_LINE_COLUMNS = {
    "lineitem_id": "string",
    "order_id": "string",
    "creation_time_utc": "timestamp_ntz",
    "item_quantity": "int",
    "line_revenue": PRICE_TYPE,
    "weight": "bigint",
}

_OPTION_REVENUE_SCHEMA = (
    f"lineitem_id string, order_id string, option_revenue {PRICE_TYPE}"
)
_SUM_COLUMNS = {
    "line_count": "bigint",
    "order_count": "bigint",
    "units_sold": "bigint",
    "revenue": MONEY_TYPE,
}
_TIME_COLUMNS = {"first_time": "timestamp_ntz", "last_time": "timestamp_ntz"}


class IncrementalSummary:
    """A stored table of line and order counts, units, revenue and first/last times per ``key``.

    Lines with a null in any key column are excluded. Revenue includes charges from ``options``,
    a static DataFrame of cleaned options, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Columns,
        options: DataFrame | None = None,
    ):
        def create_ledger(
            name: str, columns: Sequence[str], lookup_key: Sequence[str]
        ) -> AppendOnlyTable:
            schema = to_ddl(
                {**key, **{column: _LINE_COLUMNS[column] for column in columns}}
            )
            return AppendOnlyTable(
                spark, files.join(folder, "ledgers", name), schema, lookup_key
            )

        self._folder = folder
        self._key = list(key)
        self._options = options
        self._lines = create_ledger("lines", _LINE_COLUMNS, ["lineitem_id"])
        self._orders = create_ledger("orders", ["order_id", "weight"], ["order_id"])
        self._times = create_ledger("times", ["creation_time_utc", "weight"], self._key)
        schema = to_ddl({**key, **_SUM_COLUMNS, **_TIME_COLUMNS})
        self._table = VersionedTable(
            spark, files.join(folder, "table"), schema, self._key
        )
        self._charges = VersionedTable(
            spark,
            files.join(folder, "charges"),
            _OPTION_REVENUE_SCHEMA,
            ["lineitem_id"],
        )

    def follow(self, lines: DataFrame, interval: str | None = None) -> DataFrame:
        """Process a stream of raw order lines until it terminates, then return the summary."""
        start_foreach_batch(
            lines, self._folder, interval, self._apply
        ).awaitTermination()
        return self._table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the ledgers and the summary, unless it is already committed.

        The summary is committed last, so ledger writes from a failed attempt are rolled back first.
        """
        if batch_id <= self._table.version:
            return
        for ledger in (self._lines, self._orders, self._times):
            ledger.rewind(batch_id)
        is_valid = passes_rules_expr(ROW_LEVEL_LINE_REASONS)
        incoming_lines = deduplicate_by_key(
            clean_lines(batch_df), ["lineitem_id"], is_valid, "counts"
        )
        is_first_batch = self._table.version < 0
        entries = checkpoint(
            self._sightings(incoming_lines)
            if is_first_batch
            else self._entries_of(incoming_lines)
        )
        changes = entries.filter(f"weight <> 0 AND {key_not_null_expr(self._key)}")
        changed_keys = changes.select(*self._key).distinct()
        updated_rows = (
            self._summarize(changes)
            if is_first_batch
            else self._updated(changed_keys, changes)
        )

        def sum_weights_by(column: str) -> DataFrame:
            return changes.groupBy(*self._key, column).agg(
                *aliased_columns(weight="sum(weight)")
            )

        run_concurrently(
            batch_df.sparkSession,
            lambda: self._lines.append(entries, batch_id),
            lambda: self._orders.append(sum_weights_by("order_id"), batch_id),
            lambda: self._times.append(sum_weights_by("creation_time_utc"), batch_id),
        )
        self._table.upsert(updated_rows, changed_keys, batch_id)

    def _sightings(self, incoming_lines: DataFrame) -> DataFrame:
        """Build one ledger entry per line ID, treating each as a first occurrence."""
        if self._options is None:
            priced_lines = with_expressions(
                incoming_lines, order_date=ORDER_DATE, line_revenue="item_price"
            )
        else:
            priced_lines = price_lines(incoming_lines, self._charges_of(incoming_lines))
        return with_expressions(priced_lines, weight="int(counts)").select(
            *self._key, *_LINE_COLUMNS
        )

    def _charges_of(self, incoming_lines: DataFrame) -> DataFrame:
        """Return the option charges used to price the incoming lines.

        After the first batch, charges come from a stored copy keyed by line ID, which is
        refreshed when the options have changed.
        """
        if self._table.version < 0:
            return option_charges(self._options)
        if self._charges.note != self._options_edition:
            version = self._charges.version + 1
            self._charges.write(
                option_charges(self._options), version, self._options_edition
            )
        return self._charges.lookup(incoming_lines.select("lineitem_id"))

    @cached_property
    def _options_edition(self) -> str:
        spark = self._options.sparkSession
        paths = sorted(self._options.inputFiles())
        file_mtimes = [
            (path, files.modified_at(spark, unquote(path))) for path in paths
        ]
        return hashlib.sha256(repr(file_mtimes).encode()).hexdigest()

    def _entries_of(self, incoming_lines: DataFrame) -> DataFrame:
        """Build ledger entries for new line IDs and retractions for accepted IDs that recur."""
        incoming_lines = checkpoint(incoming_lines)
        existing_entries = checkpoint(
            self._lines.lookup(incoming_lines.select("lineitem_id"))
        )
        new_entries = self._sightings(
            incoming_lines.join(existing_entries, "lineitem_id", "left_anti")
        )
        prior_retractions = existing_entries.filter("weight = -1")
        entries_to_retract = existing_entries.filter("weight = 1").join(
            prior_retractions, "lineitem_id", "left_anti"
        )
        return union_by_name(
            [new_entries, with_expressions(entries_to_retract, weight="-1")]
        )

    def _summarize(self, accepted_lines: DataFrame) -> DataFrame:
        aggregations = aliased_columns(
            line_count="count(*)",
            order_count="count(DISTINCT order_id)",
            units_sold="sum(item_quantity)",
            revenue=money_total("line_revenue"),
            first_time="min(creation_time_utc)",
            last_time="max(creation_time_utc)",
        )
        return accepted_lines.groupBy(*self._key).agg(*aggregations)

    def _updated(self, changed_keys: DataFrame, changes: DataFrame) -> DataFrame:
        """Return updated summary rows for the changed keys, omitting groups with no lines left."""
        partial_aggregates = union_by_name(
            [self._table.lookup(changed_keys), self._effects(changes)]
        )
        aggregations = aliased_columns(
            **{name: f"sum({name})" for name in _SUM_COLUMNS},
            first_time="min(first_time)",
            last_time="max(last_time)",
            lost_an_end="min(first_lost) <= min(first_time) OR max(last_lost) >= max(last_time)",
        )
        merged, metrics = checkpoint_with_metrics(
            partial_aggregates.groupBy(*self._key)
            .agg(*aggregations)
            .filter("line_count > 0"),
            unsettled="count_if(lost_an_end)",
        )
        if not metrics["unsettled"]:
            return merged
        stale_groups = merged.filter("lost_an_end").drop(*_TIME_COLUMNS)
        time_bounds = (
            union_by_name(
                [self._times.lookup(stale_groups.select(*self._key)), changes]
            )
            .groupBy(*self._key, "creation_time_utc")
            .agg(*aliased_columns(lines="sum(weight)"))
            .filter("lines > 0")
            .groupBy(*self._key)
            .agg(
                *aliased_columns(
                    first_time="min(creation_time_utc)",
                    last_time="max(creation_time_utc)",
                )
            )
        )
        return union_by_name(
            [
                merged.filter("lost_an_end IS NOT TRUE"),
                stale_groups.join(time_bounds, self._key),
            ]
        )

    def _effects(self, changes: DataFrame) -> DataFrame:
        """Compute deltas per group and order. An order counts while it has any accepted line."""
        order_history = self._orders.lookup(changes.select("order_id", *self._key))
        entries = union_by_name(
            [
                with_labels(order_history, is_new=False),
                with_labels(changes, is_new=True),
            ]
        )
        added_time, retracted_time = (
            f"if(is_new AND weight = {w}, creation_time_utc, NULL)" for w in (1, -1)
        )
        return entries.groupBy(*self._key, "order_id").agg(
            *aliased_columns(
                line_count=total("weight", "is_new"),
                order_count=f"int(sum(weight) > 0) - int({total('weight', 'NOT is_new')} > 0)",
                units_sold=total("weight * item_quantity", "is_new"),
                revenue=subtotal("int(sign(weight)) * line_revenue", "is_new"),
                first_time=f"min({added_time})",
                last_time=f"max({added_time})",
                first_lost=f"min({retracted_time})",
                last_lost=f"max({retracted_time})",
            )
        )
