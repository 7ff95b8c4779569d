"""Approximate distinct counts from HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns, sql_literals
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.text import cleaned
from tillhouse.gold.customers import IS_CUSTOMER
from tillhouse.operators.frames import with_expressions
from tillhouse.registry import job
from tillhouse.silver.lines import ORDER_DATE, read_accepted_lines
from tillhouse.sources.schemas import ORDER_ITEMS, get_string_columns
from tillhouse.sources.tables import read_table
from tillhouse.storage import files
from tillhouse.storage.scratch import resolve_output_folder

# 2 ** 15 registers give a standard error of 0.6%, so a 5% error exceeds eight standard errors.
# Low-cardinality sketches are stored as short lists and are nearly exact.
SKETCH_BITS = 15

# Aggregation levels of the location and year cube, ordered by grouping ID.
_ROLLUP_LEVELS = ("location_year", "location", "year", "total")


def column_cardinalities(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single scan."""

    def build_metrics_struct(column: str) -> str:
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        approx_distinct = (
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))"
        )
        return f"struct('{column}', count(*), count(*) - count({column}), {approx_distinct})"

    summary_df = df.agg(
        *aliased_columns(
            columns=f"array({', '.join(map(build_metrics_struct, df.columns))})"
        )
    )
    return summary_df.selectExpr(
        "inline(columns) AS (column_name, row_count, null_count, approx_distinct)"
    )


def monthly_customer_sketches(lines_df: DataFrame) -> DataFrame:
    """Return the line count and HLL sketch of identified customers per location and month."""
    group_keys = (
        "restaurant_id",
        *aliased_columns(order_month=truncate_to_month(ORDER_DATE)),
    )
    aggregations = aliased_columns(
        line_count="count(*)", customers=f"hll_sketch_agg(user_id, {SKETCH_BITS})"
    )
    return lines_df.filter(IS_CUSTOMER).groupBy(*group_keys).agg(*aggregations)


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate customers by location-year, location, year and overall."""
    cube = with_expressions(sketches_df, order_year="year(order_month)").cube(
        "restaurant_id", "order_year"
    )
    estimates_df = cube.agg(
        *aliased_columns(
            level=f"elt(int(grouping_id()) + 1, {sql_literals(_ROLLUP_LEVELS)})",
            line_count="sum(line_count)",
            approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
        )
    )
    return estimates_df.selectExpr("level", "* EXCEPT (level)")


@job
def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every column of the order lines."""
    lines_df = read_table(spark, source_dir, "order_items")
    trimmed_df = with_expressions(
        lines_df, **{name: cleaned(name) for name in get_string_columns(ORDER_ITEMS)}
    )
    return column_cardinalities(trimmed_df)


@job
def approx_customer_reach(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly customer sketches, and estimate customers per location and year from them."""
    path = files.join(
        resolve_output_folder(spark, output_dir, "sketches"), "monthly_customers"
    )
    sketches_df = monthly_customer_sketches(read_accepted_lines(spark, source_dir))
    sketches_df.write.mode("overwrite").parquet(path)
    return estimate_distinct_customers(
        spark.read.schema(sketches_df.schema).parquet(path)
    )
