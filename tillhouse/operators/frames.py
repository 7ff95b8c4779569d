"""General-purpose DataFrame helpers."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions import aliased_columns


def with_expressions(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    columns = {name: f"`{name}`" for name in rows.columns}
    derived = {name: f"{expr} AS `{name}`" for name, expr in expressions.items()}
    if columns.keys().isdisjoint(derived):
        return rows.selectExpr("*", *derived.values())
    return rows.selectExpr(*(columns | derived).values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distribute_rows(rows: DataFrame) -> DataFrame:
    """Evenly repartition compute-heavy rows that adaptive execution would otherwise coalesce."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def with_labels(rows: DataFrame, /, **labels: Any) -> DataFrame:
    """Prepend literal columns that identify the rows after a union."""
    return rows.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine DataFrames with at most one row each and disjoint columns into a single row."""
    unioned = union_by_name(summaries)
    return unioned.agg(
        *aliased_columns(**{name: f"max({name})" for name in unioned.columns})
    )


def with_grand_totals(groups: DataFrame, /, **totals: str) -> DataFrame:
    """Add global aggregates to each row of a DataFrame with a small, fixed number of rows."""
    aggregated = groups.agg(
        *aliased_columns(_groups="collect_list(struct(*))", **totals)
    )
    return aggregated.selectExpr("inline(_groups)", *totals)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata without starting Python workers."""
    json_literal = lit(json.dumps(list(rows), default=str))
    records = from_json(json_literal, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(records))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    array_type = (
        f"array<struct<{schema}>>" if isinstance(schema, str) else ArrayType(schema)
    )
    return spark.range(0).select(inline(lit(None).cast(array_type))).filter("false")
