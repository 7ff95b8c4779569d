"""Loads the prepared CSV files into typed source tables, enforcing the database's constraints."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.deliveries.load_files import prepare_load_files, read_load_files
from tillhouse.deliveries.reading import read_delivered_files
from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.functions.numbers import cast_money, total
from tillhouse.functions.parsing import parse_amount, parse_integer
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.frames import with_expressions, with_labels, union_by_name
from tillhouse.operators.guards import require
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.registry import job
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.schemas import SOURCE_TABLES, Columns, to_ddl, get_string_columns
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint_with_metrics, resolve_output_folder

# Constraints of the ordering database beyond data types: nullability, maximum string lengths in
# UTF-16 code units, small integer ranges, and its only primary key.
_NULLABLE_COLUMNS = (
    "user_id",
    "printed_card_number",
    "lineitem_id",
    "item_category",
    "item_name",
    "holiday_name",
)
_NON_NULLABLE_TABLE = "order_item_options"
_DEFAULT_MAX_TEXT_LENGTH = 150
_MAX_TEXT_LENGTHS = {
    "app_name": 100,
    "restaurant_id": 50,
    "order_id": 50,
    "user_id": 50,
    "printed_card_number": 20,
    "currency": 3,
    "lineitem_id": 50,
    "option_group_name": 100,
    "day_of_week": 10,
    "holiday_name": 100,
}
_INTEGER_RANGES = {"year": (-32768, 32767), "month": (0, 255), "week": (0, 255)}
_PRIMARY_KEYS = {"date_dim": "date_key"}

_NUMBER_PARSERS = {"int": parse_integer, "decimal(12,2)": parse_amount}
_PRICE_COLUMNS = {"order_items": "item_price", "order_item_options": "option_price"}
_IS_LOADED = "outcome = 'LOADED'"


def validate_records(records_df: DataFrame, table: str) -> DataFrame:
    """Add an ``outcome`` to each all-string record: its first constraint violation, or LOADED.

    For duplicate primary keys, the first valid record by ``file_name`` and ``record_no`` is loaded.
    """
    columns = SOURCE_TABLES[table]
    required_columns = [
        name
        for name in columns
        if table == _NON_NULLABLE_TABLE or name not in _NULLABLE_COLUMNS
    ]
    numeric_exprs = [
        _parse_column(name, data_type)
        for name, data_type in columns.items()
        if data_type in _NUMBER_PARSERS
    ]
    rejection_conditions = {
        "MISSING_VALUE": " OR ".join(f"{name} IS NULL" for name in required_columns),
        "BAD_NUMBER": " OR ".join(f"{expr} IS NULL" for expr in numeric_exprs),
        "DOES_NOT_FIT": " OR ".join(_overflow_conditions(columns)),
    }
    validated_df = with_expressions(
        records_df, outcome=first_matching_label(rejection_conditions, "LOADED")
    )
    if table not in _PRIMARY_KEYS:
        return validated_df
    sort_key = "struct(file_name, record_no)"
    first_per_key_df = (
        validated_df.filter(_IS_LOADED)
        .groupBy(_PRIMARY_KEYS[table])
        .agg(*aliased_columns(first=f"min({sort_key})"))
    )
    outcome = f"if({_IS_LOADED} AND {sort_key} <> first, 'DUPLICATE_KEY', outcome)"
    joined_df = validated_df.join(
        broadcast_if_small(first_per_key_df), _PRIMARY_KEYS[table], "left"
    )
    return with_expressions(joined_df, outcome=outcome).drop("first")


@job
def source_table_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid delivered files into a source folder and reconcile the record counts."""
    folder = resolve_output_folder(spark, output_dir, "source-tables")
    staging_dir = files.join(folder, "load_files")
    file_status_df = prepare_load_files(
        read_delivered_files(spark, source_dir), staging_dir
    )
    count_exprs = {
        table: total("rows_written", f"source_table = '{table}'")
        for table in SOURCE_TABLES
    }
    expected_counts = file_status_df.agg(*aliased_columns(**count_exprs)).first()

    def read_and_validate(table: str) -> DataFrame:
        staged_df = read_load_files(spark, staging_dir, table)
        records_df, metrics = checkpoint_with_metrics(staged_df, n="count(*)")
        error_message = f"{table}: {expected_counts[table]} records prepared, but {metrics['n']} accounted for"
        require(metrics["n"] == expected_counts[table], error_message)
        return validate_records(records_df, table)

    validated_dfs = map_concurrently(spark, SOURCE_TABLES, read_and_validate)
    outcome_dfs = map_concurrently(
        spark,
        validated_dfs,
        lambda table: _write_table_and_rejects(validated_dfs[table], table, folder),
    )
    aggregations = aliased_columns(
        record_count="count(*)", price_total=cast_money("sum(price)")
    )
    return (
        union_by_name(outcome_dfs.values())
        .groupBy("source_table", "outcome")
        .agg(*aggregations)
    )


def _write_table_and_rejects(
    validated_df: DataFrame, table: str, folder: str
) -> DataFrame:
    """Overwrite a table and its rejects report; return each record's outcome and stored price."""
    columns = SOURCE_TABLES[table]
    path = files.join(folder, f"{table}.parquet")
    cast_exprs = {
        name: _parse_column(name, data_type) for name, data_type in columns.items()
    }
    validated_df.filter(_IS_LOADED).select(*aliased_columns(**cast_exprs)).write.mode(
        "overwrite"
    ).parquet(path)
    rejected_df = validated_df.filter(f"NOT {_IS_LOADED}")
    report_df = rejected_df.select("file_name", "record_no", "outcome", *columns)
    write_csv(report_df, files.join(folder, "refused_records", table))
    stored_df = validated_df.sparkSession.read.schema(to_ddl(columns)).parquet(path)
    loaded_df = stored_df.select(
        *aliased_columns(
            outcome="'LOADED'", price=cast_money(_PRICE_COLUMNS.get(table, "NULL"))
        )
    )
    return with_labels(
        union_by_name([loaded_df, rejected_df.select("outcome")]), source_table=table
    )


def _parse_column(name: str, data_type: str) -> str:
    expr = (
        _NUMBER_PARSERS[data_type](f"trim({name})")
        if data_type in _NUMBER_PARSERS
        else name
    )
    return f"try_cast({expr} AS {data_type})"


def _overflow_conditions(columns: Columns) -> list[str]:
    too_long = [
        f"octet_length(encode({name}, 'UTF-16LE')) > {2 * _MAX_TEXT_LENGTHS.get(name, _DEFAULT_MAX_TEXT_LENGTH)}"
        for name in get_string_columns(columns)
    ]
    out_of_range = [
        f"{_parse_column(name, 'int')} NOT BETWEEN {low} AND {high}"
        for name, (low, high) in _INTEGER_RANGES.items()
        if name in columns
    ]
    return too_long + out_of_range
