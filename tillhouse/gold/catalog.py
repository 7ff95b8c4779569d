"""Registers the Gold tables in the SQL catalog. Bronze, Silver and quarantine are not exposed."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.gold.tables import GOLD_TABLES, read_snapshot
from tillhouse.operators.frames import with_expressions, union_by_name
from tillhouse.operators.guards import require
from tillhouse.sources.control import list_completed_dates
from tillhouse.sources.lake import GOLD, Lake
from tillhouse.storage import files


def register_gold(lake: Lake, database: str | None = None) -> str:
    """Register the five Gold tables, partitioned by ``load_date``, and add any new partitions.

    Only completed snapshots are added and no files are modified, so it is safe to call at any time.
    Returns the database name, which by default is derived from the lake's root path. Raises if
    the database's tables belong to another lake.
    """
    spark = lake.spark
    database = database or f"gold_{hashlib.sha256(lake.root.encode()).hexdigest()[:12]}"
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"a database name has only letters, digits and _, unlike {database!r}"
        )

    for table in GOLD_TABLES:
        _check_table_location(
            spark, f"{database}.{table}", lake.table_path(GOLD, table)
        )

    latest_snapshot = read_snapshot(lake)
    load_dates = list_completed_dates(lake, GOLD, GOLD_TABLES)
    partitions = " ".join(
        f"PARTITION (load_date = '{load_date}')" for load_date in load_dates
    )
    database_path = files.join(lake.root, GOLD)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{home}}",
        home=database_path,
    )
    for table, df in latest_snapshot.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({df.schema.toDDL()}, load_date date)"
            " USING parquet PARTITIONED BY (load_date) LOCATION {folder}",
            folder=lake.table_path(GOLD, table),
        )
        spark.sql(f"ALTER TABLE {database}.{table} ADD IF NOT EXISTS {partitions}")
        spark.catalog.refreshTable(f"{database}.{table}")
    return database


def list_registered_snapshots(spark: SparkSession, database: str) -> DataFrame:
    """Return row counts per registered table and load date, flagging each table's latest date."""
    combined_df = union_by_name(
        spark.table(f"{database}.{table}").selectExpr(
            f"'{table}' AS table_name", "load_date"
        )
        for table in GOLD_TABLES
    )
    counts = combined_df.groupBy("table_name", "load_date").agg(
        *aliased_columns(row_count="count(*)")
    )
    return with_expressions(
        counts, is_latest="load_date = max(load_date) OVER (PARTITION BY table_name)"
    )


def _check_table_location(spark: SparkSession, table: str, expected_path: str) -> None:
    if spark.catalog.tableExists(table):
        details = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        location = details.get("Location")
        path_matches = (
            location is not None
            and files.qualify_path(spark, location) == expected_path
        )
        require(
            path_matches,
            f"{table} already stands for {location or 'a view'}, not for {expected_path}",
        )
