"""Reads the text extracts for assessment."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.text import stripped
from tillhouse.sources.tables import read_table

LINES = "extract_order_items"
OPTIONS = "extract_order_item_options"
DATES = "extract_date_dim"


def strip_cells(df: DataFrame) -> DataFrame:
    """Trim Unicode whitespace from every value and convert empty strings to null."""
    return df.select(*aliased_columns(**{name: stripped(name) for name in df.columns}))


def read_stripped(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read an extract and trim all of its values."""
    return strip_cells(read_table(spark, source_dir, table))
