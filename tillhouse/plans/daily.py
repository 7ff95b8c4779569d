"""The daily workflow: Bronze, three Silver stages, Gold, catalog registration and a final audit."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.ingest import Origin, publish_bronze
from tillhouse.gold.catalog import register_gold
from tillhouse.gold.customers import ProfileSettings
from tillhouse.gold.publish import publish_gold
from tillhouse.gold.tables import GOLD_TABLES
from tillhouse.monitoring.control_checks import audit_run
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.guards import run_checks
from tillhouse.registry import job
from tillhouse.silver.stages import (
    publish_date_dim,
    publish_order_items,
    publish_order_item_options,
)
from tillhouse.sources.control import (
    SILVER_STAGES,
    STAGES,
    SUCCEEDED,
    ControlDocument,
    read_stage_history,
)
from tillhouse.sources.lake import (
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    Lake,
    RunContext,
    start_run,
)
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import read_sources

_TABLES_BY_LAYER = {
    **dict.fromkeys((BRONZE, SILVER, QUARANTINE), SOURCE_TABLES),
    GOLD: GOLD_TABLES,
}


@dataclass(frozen=True)
class DailyWorkflow:
    """The daily pipeline for one lake. Stages share only storage, so each can run independently.

    Only Bronze calls ``read_sources``; starting from a later stage never accesses the source.
    """

    lake: Lake
    read_sources: Callable[[], Mapping[str, DataFrame]]
    settings: ProfileSettings = ProfileSettings()
    origin: Origin = Origin()
    database: str | None = None
    count_source: Callable[[str], int] | None = None

    def run(self, run: RunContext) -> None:
        """Run all stages for one load date, stopping at the first failure."""
        self._finish(run, STAGES)

    def resume(self, run: RunContext) -> None:
        """Resume from the first incomplete or stale stage for this load date."""
        self._finish(run, find_unfinished_stages(self.lake, run.load_date))

    def run_stage(self, stage: str, run: RunContext) -> ControlDocument:
        """Run one stage on the stored upstream output and return its control document."""
        lake = self.lake
        stage_runners = {
            BRONZE: lambda: publish_bronze(
                lake, run, self.read_sources(), self.origin, self.count_source
            ),
            SILVER_STAGES["date_dim"]: lambda: publish_date_dim(lake, run),
            SILVER_STAGES["order_items"]: lambda: publish_order_items(lake, run),
            SILVER_STAGES["order_item_options"]: lambda: publish_order_item_options(
                lake, run
            ),
            GOLD: lambda: publish_gold(lake, run, self.settings),
        }
        if stage not in stage_runners:
            raise ValueError(
                f"the stages are {', '.join(stage_runners)}, not {stage!r}"
            )
        return stage_runners[stage]()

    def _finish(self, run: RunContext, stages: tuple[str, ...]) -> None:
        for stage in stages:
            self.run_stage(stage, run)
        run_concurrently(
            self.lake.spark,
            lambda: register_gold(self.lake, self.database),
            lambda: audit_run(self.lake, run.load_date),
        )


def find_unfinished_stages(lake: Lake, load_date: str) -> tuple[str, ...]:
    """Return all stages from the first whose last attempt did not succeed or predates its input."""
    upstream_completed_at = ""
    for index, stage in enumerate(STAGES):
        last_attempt = next(reversed(read_stage_history(lake, stage, load_date)), {})
        if (
            last_attempt.get("status") != SUCCEEDED
            or last_attempt["completed_at_utc"] < upstream_completed_at
        ):
            return STAGES[index:]
        upstream_completed_at = last_attempt["completed_at_utc"]
    return ()


def describe_lake(lake: Lake, load_date: str) -> DataFrame:
    """Return the row count and originating run ID for each of a load date's fourteen datasets."""
    datasets = [
        (layer, table, load_date)
        for layer, tables in _TABLES_BY_LAYER.items()
        for table in tables
    ]
    return lake.describe(datasets).drop("load_date")


@job
def daily_workflow_run(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    load_date: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the daily workflow, stopping if a check fails, and return row counts per dataset."""
    lake, run = start_run(spark, lake_root, load_date, run_id)
    workflow = DailyWorkflow(lake, lambda: read_sources(spark, source_dir))
    run_checks(lambda: workflow.run(run))
    return describe_lake(lake, run.load_date).drop("run_id")
