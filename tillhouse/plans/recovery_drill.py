"""Use fault injection on an isolated lake to verify that a crashed workflow can resume safely."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.guards import run_checks
from tillhouse.plans.daily import DailyWorkflow, describe_lake
from tillhouse.registry import job
from tillhouse.sources.lake import QUARANTINE, Lake, RunContext, start_run
from tillhouse.sources.tables import read_sources


class SimulatedOutageError(OSError):
    """A storage failure injected during a recovery drill."""


class FaultInjectingLake(Lake):
    """A lake that raises a simulated storage error when publishing the specified dataset."""

    def __init__(self, lake: Lake, layer: str, table: str):
        super().__init__(lake.spark, lake.root)
        self._fails_at = (layer, table)

    def publish(
        self,
        layer: str,
        table: str,
        load_date: str,
        staging_path: str,
        schema: StructType,
    ) -> int:
        if (layer, table) == self._fails_at:
            raise SimulatedOutageError(f"drill: {layer} {table} cannot be written")
        return super().publish(layer, table, load_date, staging_path, schema)


@job
def workflow_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fail the item options stage midway, resume, and report which run wrote each dataset."""
    lake, first_run = start_run(spark)

    def build_workflow(target_lake: Lake) -> DailyWorkflow:
        return DailyWorkflow(target_lake, lambda: read_sources(spark, source_dir))

    with suppress(SimulatedOutageError):
        run_checks(
            lambda: build_workflow(
                FaultInjectingLake(lake, QUARANTINE, "order_item_options")
            ).run(first_run)
        )
    run_checks(
        lambda: build_workflow(lake).resume(RunContext(first_run.load_date, "run-2"))
    )
    return describe_lake(lake, first_run.load_date)
