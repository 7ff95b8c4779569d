"""Write-audit-publish: stage validated rows once, audit them, and publish to Silver and quarantine."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tillhouse.operators.frames import with_expressions, union_by_name
from tillhouse.operators.guards import require
from tillhouse.operators.rules import ACCEPTED, QUARANTINED, STATUS
from tillhouse.sources.control import ControlDocument, StageTracker
from tillhouse.sources.lake import CODECS, QUARANTINE, SILVER, Lake, RunContext
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize_parquet
from tillhouse.storage.tuning import stage_settings

# Maps each output of a Silver stage to its lake layer.
OUTPUT_LAYERS = {"accepted": SILVER, "quarantine": QUARANTINE}


@dataclass(frozen=True)
class StagedOutput:
    """Validated rows in a staging directory, partitioned into accepted and quarantined."""

    folder: str
    rows: DataFrame


def write_staged_output(
    validated: DataFrame, run: RunContext, staging_dir: str, *snapshot_columns: str
) -> StagedOutput:
    """Add run metadata and stage the accepted and quarantined rows of all snapshots in one pass."""
    run_metadata = {
        "_silver_run_id": run.run_id,
        "_silver_processed_at_utc": run.started_at,
    }
    with_metadata = validated.withColumns(
        {name: lit(value) for name, value in run_metadata.items()}
    )
    output_df = with_expressions(
        with_metadata, accepted=f"int({STATUS} = '{ACCEPTED}')"
    )
    output_dir = files.join(staging_dir, "validated")
    with stage_settings(validated.sparkSession):
        staged_df = materialize_parquet(
            output_df, output_dir, *snapshot_columns, "accepted", codec=CODECS[SILVER]
        )
    return StagedOutput(output_dir, staged_df.drop("accepted"))


def publish_staged_output(
    tracker: StageTracker,
    table: str,
    staged: StagedOutput,
    input_count: int,
    code_counts: Iterable[Row],
    **details: Any,
) -> ControlDocument:
    """Reconcile staged row counts, then overwrite the load date's Silver and quarantine snapshots.

    Quarantine is overwritten even when no rows are quarantined, to clear rows from an earlier load.
    """
    counts = defaultdict(dict)
    for row in sorted(code_counts):
        counts[row.kind][row.code] = row.row_count
    accepted_count, quarantined_count = (
        counts["status"].get(status, 0) for status in (ACCEPTED, QUARANTINED)
    )
    require(input_count > 0, f"the input for {table} has no rows")
    require(
        input_count == accepted_count + quarantined_count,
        f"{table}: {input_count} rows read, but {accepted_count} accepted and {quarantined_count} quarantined",
    )
    require(accepted_count > 0, f"no row of {table} was accepted")

    lake = tracker.lake
    load_date = tracker.run.load_date
    tracker.begin_replacing()
    deleted_objects = {}
    for output_name, layer in OUTPUT_LAYERS.items():
        partition_dir = files.join(staged.folder, f"accepted={int(layer == SILVER)}")
        deleted_objects[output_name] = lake.publish(
            layer, table, load_date, partition_dir, staged.rows.schema
        )
    return tracker.succeed(
        table_name=table,
        accepted_output_path=lake.snapshot_path(SILVER, table, load_date),
        quarantine_output_path=lake.snapshot_path(QUARANTINE, table, load_date),
        input_count=input_count,
        accepted_count=accepted_count,
        quarantined_count=quarantined_count,
        quality_reason_counts=counts["reason"],
        quality_flag_counts=counts["flag"],
        **details,
        objects_deleted_before_write=deleted_objects,
        reconciliation_passed=True,
    )


def read_validated(lake: Lake, table: str, load_date: str) -> DataFrame:
    """Read the accepted and quarantined rows published for a load date."""
    accepted = lake.read(SILVER, table, load_date)
    return union_by_name(
        [accepted, lake.read(QUARANTINE, table, load_date, accepted.schema)]
    )
