"""Track which quarantined lines are repaired at the source and which remain unresolved."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.history.snapshots import History
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.rules import ACCEPTED, QUARANTINED, REASON_CODES, STATUS
from tillhouse.registry import job
from tillhouse.silver.lines import clean_lines, validate_lines
from tillhouse.storage.scratch import checkpoint

_KEY = ["load_date", "lineitem_id"]


def repair_outcomes(history: History) -> DataFrame:
    """Count outcomes of line ids quarantined in the previous snapshot, by snapshot and reason.

    Lines without an id cannot be tracked across snapshots and are excluded.
    """
    validated = validate_lines(clean_lines(history.rows), "load_date")
    reasons = validated.selectExpr(
        "lineitem_id",
        "load_date AS previous_load_date",
        f"{history.neighbour(1)} AS load_date",
        f"explode({REASON_CODES}) AS reason_code",
    )
    quarantined = checkpoint(reasons.dropna().distinct())
    next_statuses = (
        filter_by_keys(validated, quarantined.select(*_KEY))
        .select(*_KEY, STATUS)
        .distinct()
    )
    outcomes = quarantined.join(next_statuses, _KEY, "left")
    return outcomes.groupBy("load_date", "previous_load_date", "reason_code").agg(
        *aliased_columns(
            quarantined_ids="count(*)",
            repaired_ids=f"count_if({STATUS} = '{ACCEPTED}')",
            still_quarantined_ids=f"count_if({STATUS} = '{QUARANTINED}')",
            removed_ids=f"count_if({STATUS} IS NULL)",
        )
    )


@job
def quarantine_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count quarantined lines repaired, unresolved or removed in the next snapshot, by reason."""
    return repair_outcomes(History.read(spark, source_dir))
