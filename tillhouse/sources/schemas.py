"""Schemas of all input tables. Timestamps are in UTC."""

from collections.abc import Mapping

Columns = Mapping[str, str]

ORDER_ITEMS = {
    "app_name": "string",
    "restaurant_id": "string",
    "creation_time_utc": "timestamp_ntz",
    "order_id": "string",
    "user_id": "string",
    "printed_card_number": "string",
    "is_loyalty": "boolean",
    "currency": "string",
    "lineitem_id": "string",
    "item_category": "string",
    "item_name": "string",
    "item_price": "decimal(12,2)",
    "item_quantity": "int",
}

ORDER_ITEM_OPTIONS = {
    "order_id": "string",
    "lineitem_id": "string",
    "option_group_name": "string",
    "option_name": "string",
    "option_price": "decimal(12,2)",
    "option_quantity": "int",
}

DATE_DIM = {
    "date_key": "date",
    "year": "int",
    "month": "int",
    "week": "int",
    "day_of_week": "string",
    "is_weekend": "boolean",
    "is_holiday": "boolean",
    "holiday_name": "string",
}

# Tables from the ordering database, in workflow dependency order.
SOURCE_TABLES: dict[str, Columns] = {
    "date_dim": DATE_DIM,
    "order_items": ORDER_ITEMS,
    "order_item_options": ORDER_ITEM_OPTIONS,
}

# CSV extracts of the same tables, where every column is a string.
EXTRACT_TABLES: dict[str, Columns] = {
    f"extract_{name}": dict.fromkeys(columns, "string")
    for name, columns in SOURCE_TABLES.items()
}

TABLES: dict[str, Columns] = {
    **SOURCE_TABLES,
    **EXTRACT_TABLES,
    "bronze_order_items": {
        "load_date": "date",
        **ORDER_ITEMS,
        "_run_id": "string",
        "_ingested_at_utc": "string",
    },
    "extract_files": {
        "file_name": "string",
        "source_table": "string",
        "expected_rows": "bigint",
        "content": "string",
    },
    "job_events": {
        "event_id": "string",
        "event_version": "string",
        "detail_type": "string",
        "event_source": "string",
        "account": "string",
        "event_time": "timestamp_ntz",
        "region": "string",
        "resources": "array<string>",
        "detail": (
            "struct<job_name: string, crawler_name: string, state: string,"
            " severity: string, job_run_id: string, message: string>"
        ),
    },
    "control_documents": {
        "object_key": "string",
        "deployment": "string",
        "stage": "string",
        "load_date": "date",
        "modified_at": "timestamp_ntz",
        "body": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_string_columns(columns: Columns) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in columns.items() if data_type == "string"]
