"""Factories for valid source rows. Tests override only the fields they exercise."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.schemas import TABLES, to_ddl

NOON = datetime(2024, 6, 28, 12)

_EVENT_DETAIL_FIELDS = (
    "job_name",
    "crawler_name",
    "state",
    "severity",
    "job_run_id",
    "message",
)
_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
    TABLES["job_events"]["detail"]: pa.struct(
        [(name, pa.string()) for name in _EVENT_DETAIL_FIELDS]
    ),
}


def line(name, price="10.00", days_ago=0, **changes):
    """Build a line item row for a single-line order."""
    return {
        "app_name": "Web",
        "restaurant_id": "north",
        "creation_time_utc": NOON - timedelta(days_ago),
        "order_id": f"order-{name}",
        "user_id": "ada",
        "printed_card_number": None,
        "is_loyalty": False,
        "currency": "USD",
        "lineitem_id": name,
        "item_category": "Bowls",
        "item_name": "Rice Bowl",
        "item_price": Decimal(price),
        "item_quantity": 1,
        **changes,
    }


def option(name, price="1.00", **changes):
    """Build an option row for the line item whose ID is ``name``."""
    return {
        "order_id": f"order-{name}",
        "lineitem_id": name,
        "option_group_name": "Extras",
        "option_name": "Egg",
        "option_price": Decimal(price),
        "option_quantity": 1,
        **changes,
    }


def day(key: date = NOON.date(), **changes):
    """Build a date dimension row with attributes derived from ``key``."""
    return {
        "date_key": key,
        "year": key.year,
        "month": key.month,
        "week": key.isocalendar().week,
        "day_of_week": key.strftime("%A"),
        "is_weekend": key.weekday() >= 5,
        "is_holiday": False,
        "holiday_name": None,
        **changes,
    }


def event(name, state, minute=0, job_name="orders-bronze-ingest", **changes):
    """Build a Glue job state change event."""
    return {
        "event_id": name,
        "event_version": "0",
        "detail_type": "Glue Job State Change",
        "event_source": "aws.glue",
        "account": "main",
        "event_time": NOON + timedelta(minutes=minute),
        "region": "north-1",
        "resources": [],
        "detail": {"job_name": job_name, "state": state, "job_run_id": f"run-{name}"},
        **changes,
    }


def as_text(row, **changes):
    """Format the row's values as they appear in a delivered CSV file."""

    def format_value(value):
        match value:
            case None:
                return None
            case bool():
                return str(value).upper()
            case datetime():
                return value.isoformat(timespec="milliseconds") + "Z"
            case date():
                return value.strftime("%d-%m-%Y")
        return str(value)

    return {name: format_value(value) for name, value in row.items()} | changes


def make_source_df(spark, table: str, rows, **extra_columns):
    """Create a DataFrame with the source table's schema plus any extra columns."""
    return spark.createDataFrame(list(rows), to_ddl({**TABLES[table], **extra_columns}))


def write_rows(path: Path, table: str, rows) -> None:
    """Write rows of a source table as one Parquet file."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source(folder: Path, **tables) -> str:
    """Write all source tables to ``folder``. Omitted tables are written with no rows."""
    for table in TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)
