"""Parallel full-table JDBC reads from the ordering database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.operators.concurrency import map_concurrently
from tillhouse.operators.guards import require_columns
from tillhouse.sources.schemas import SOURCE_TABLES

OPTION_PREFIX = "spark.tillhouse.jdbc."
SETTING_PREFIX = "spark.tillhouse.database."

# SQL Server partition expressions for the two large tables. Options have no timestamp, so use a hash.
SQL_SERVER_PARTITION_EXPRESSIONS = {
    "order_items": "CAST(creation_time_utc AS DATE)",
    "order_item_options": "CHECKSUM(lineitem_id, option_name)",
}


@dataclass(frozen=True)
class Database:
    """Connection and read parallelism settings for the source database.

    ``options`` are passed unchanged to Spark's JDBC source (user, password, driver class).
    ``split_by`` maps tables to numeric or date expressions in the database's SQL dialect; each range
    is partitioned across ``connections`` tasks. A table without an entry is read by a single task.
    """

    url: str
    schema: str = "dbo"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    split_by: Mapping[str, str] = field(
        default_factory=SQL_SERVER_PARTITION_EXPRESSIONS.copy
    )

    @classmethod
    def configured(cls, spark: SparkSession, url: str) -> "Database":
        """Build a ``Database`` from the Spark session configuration.

        ``spark.tillhouse.jdbc.*`` sets the JDBC options. ``spark.tillhouse.database.*`` sets
        ``schema``, ``connections`` and ``splitBy.<table>``, where an empty string disables partitioning.
        Only SQL Server has default partition expressions.
        """

        def get_conf_by_prefix(prefix: str) -> dict[str, str]:
            settings = spark.conf.getAll.items()
            return {
                key[len(prefix) :]: value
                for key, value in settings
                if key.startswith(prefix)
            }

        db_settings = get_conf_by_prefix(SETTING_PREFIX)
        default_exprs = (
            SQL_SERVER_PARTITION_EXPRESSIONS
            if url.startswith("jdbc:sqlserver:")
            else {}
        )
        partition_exprs = default_exprs | get_conf_by_prefix(
            f"{SETTING_PREFIX}splitBy."
        )
        return cls(
            url,
            db_settings.get("schema", cls.schema),
            get_conf_by_prefix(OPTION_PREFIX),
            int(db_settings.get("connections", cls.connections)),
            {table: expr for table, expr in partition_exprs.items() if expr},
        )

    def count_rows(self, spark: SparkSession, name: str) -> int:
        """Count rows in one pushed-down query, using ``SUM`` as some databases limit ``COUNT`` to 32 bits."""
        query = f"SELECT SUM(CAST(1 AS DECIMAL(19))) AS total FROM {self.schema}.{name}"
        return int(self._reader(spark).option("query", query).load().first()[0] or 0)

    def read_sources(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the three source tables, keyed by name."""
        return map_concurrently(
            spark, SOURCE_TABLES, lambda name: self.read_table(spark, name)
        )

    def read_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a source table with its declared column order and types."""
        table = f"{self.schema}.{name}"
        columns = SOURCE_TABLES[name]
        partition_options = (
            self._ranges(spark, table, self.split_by[name])
            if name in self.split_by
            else {}
        )
        df = (
            self._reader(spark)
            .options(**{"dbtable": table, **partition_options})
            .load()
        )
        df = require_columns(df.toDF(*map(str.lower, df.columns)), columns, table)
        return df.select(
            *aliased_columns(
                **{c: f"CAST({c} AS {dtype})" for c, dtype in columns.items()}
            )
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"url": self.url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        return spark.read.format("jdbc").options(**{**defaults, **self.options})

    def _ranges(
        self, spark: SparkSession, table: str, partition_expr: str
    ) -> dict[str, str]:
        """Return Spark's JDBC partitioning options, with bounds computed in the database."""
        query = f"SELECT MIN({partition_expr}) AS lowest, MAX({partition_expr}) AS highest FROM {table}"
        bounds = self._reader(spark).option("query", query).load()
        lower_bound, upper_bound = bounds.selectExpr(
            "string(lowest)", "string(highest)"
        ).first()
        if lower_bound is None:
            return {}
        return {
            "dbtable": f"(SELECT whole.*, {partition_expr} AS split_key FROM {table} whole) keyed",
            "partitionColumn": "split_key",
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": str(self.connections),
        }
