"""Validates runs using only their control documents, for any number of deployments and dates."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import first_matching_label, aliased_columns, sql_literals
from tillhouse.functions.json_text import is_json_false, json_string, parse_json_object
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require, require_all
from tillhouse.registry import job
from tillhouse.sources.control import (
    SILVER_STAGES,
    STAGES,
    SUCCEEDED,
    read_control_documents,
    read_stage_history,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.sources.tables import read_documents

# Schema of the fields that the checks read: the common fields, then those specific to each layer.
_COMMON_FIELDS = "status string, run_id variant, reconciliation_passed variant"
_BRONZE_FIELDS = "tables array<string>"
_SILVER_FIELDS = "input_count bigint, accepted_count bigint, quarantined_count bigint"
_GOLD_FIELDS = (
    f"silver_input_counts struct<{', '.join(f'{table} bigint' for table in SOURCE_TABLES)}>,"
    " output_counts struct<fact_order_line bigint>, reconciliation map<string, variant>"
)

# Bronze entries are parsed individually, so that a malformed entry does not hide the others.
_BRONZE_ENTRY = "source_table string, row_count bigint"

_FAILURE_CONDITIONS = {
    "UNREADABLE": "content IS NULL",
    "NOT_SUCCEEDED": f"NOT content.status <=> '{SUCCEEDED}'",
    "RECONCILIATION_FAILED": is_json_false("content.reconciliation_passed"),
}


def get_latest_documents(documents: DataFrame, /, **field_exprs: str) -> DataFrame:
    """Return one row per deployment and load date, with each stage's latest document as a column.

    Each body is parsed into ``content`` and projected to ``field_exprs`` before the only shuffle.
    """
    schema = ", ".join([_COMMON_FIELDS, _BRONZE_FIELDS, _SILVER_FIELDS, _GOLD_FIELDS])
    stage_documents = documents.filter(f"stage IN ({sql_literals(STAGES)})")
    fields = ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())
    parsed = with_expressions(
        with_expressions(stage_documents, content=parse_json_object("body", schema)),
        document=f"struct(modified_at, object_key, {fields})",
    )
    latest_by_stage = {
        stage: f"max(if(stage = '{stage}', document, NULL))" for stage in STAGES
    }
    return parsed.groupBy("deployment", "load_date").agg(
        *aliased_columns(**latest_by_stage)
    )


def check_stage_statuses(documents: DataFrame) -> DataFrame:
    """Check whether each stage's latest document reports a clean success (five rows per run)."""
    runs = get_latest_documents(
        documents,
        verdict=first_matching_label(_FAILURE_CONDITIONS, "OK"),
        run_id=json_string("content.run_id"),
    )
    all_ok = " AND ".join(f"{stage}.verdict <=> 'OK'" for stage in STAGES)
    stages = with_expressions(runs, run_valid=all_ok).unpivot(
        ["deployment", "load_date", "run_valid"], list(STAGES), "stage", "document"
    )
    return stages.selectExpr(
        "deployment",
        "load_date",
        "stage",
        "coalesce(document.verdict, 'MISSING') AS verdict",
        "document.object_key",
        "document.run_id",
        "run_valid",
    )


def reconcile_layer_counts(
    documents: DataFrame, source_schema: str = "dbo"
) -> DataFrame:
    """Reconcile row counts across Bronze, Silver and Gold for each run date.

    A check is null, not false, when a document or field that it needs is missing.
    """

    def bronze_count_expr(table: str) -> str:
        entries = (
            f"transform(content.tables, text -> from_json(text, '{_BRONZE_ENTRY}'))"
        )
        matches_table = f"entry -> entry.source_table = '{source_schema}.{table}'"
        return f"get(filter({entries}, {matches_table}), 0).row_count"

    any_false = (
        f"exists(map_values(content.reconciliation), value -> {is_json_false('value')})"
    )
    runs = get_latest_documents(
        documents,
        **{table: bronze_count_expr(table) for table in SOURCE_TABLES},
        read="content.input_count",
        accepted="content.accepted_count",
        validated="CAST(content.accepted_count AS decimal(20)) + content.quarantined_count",
        taken="content.silver_input_counts",
        lines="content.output_counts.fact_order_line",
        reconciled=f"NOT {any_false}",
    )
    silver_stages = SILVER_STAGES.items()
    comparisons = {
        "bronze_matches_silver": [
            f"bronze.{table} = {stage}.read" for table, stage in silver_stages
        ],
        "silver_balances": [
            f"{stage}.read = {stage}.validated" for _, stage in silver_stages
        ],
        "silver_matches_gold": [
            *(
                f"{stage}.accepted = gold.taken.{table}"
                for table, stage in silver_stages
            ),
            f"{SILVER_STAGES['order_items']}.accepted = gold.lines",
        ],
        "gold_reconciled": ["gold.reconciled"],
    }
    # Unlike AND, a product stays null when one factor is null and another is false.
    checks = {
        name: " * ".join(f"int({condition})" for condition in conditions) + " = 1"
        for name, conditions in comparisons.items()
    }
    results = runs.select("deployment", "load_date", *aliased_columns(**checks))
    return with_expressions(results, passed=f"({' AND '.join(checks)}) IS TRUE")


def audit_run(lake: Lake, load_date: str) -> None:
    """Raise ``ValidationError`` unless every stage's latest document reports a clean success."""
    has_run = any(read_stage_history(lake, stage, load_date) for stage in STAGES)
    require(has_run, f"no stage has run for {load_date}")
    statuses = check_stage_statuses(read_control_documents(lake, load_date)).collect()
    checks = {f"{row.stage} {row.verdict}": row.verdict == "OK" for row in statuses}
    require_all(checks, "the audit")


@job
def control_document_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each stage's latest control document for its status and reconciliation result."""
    return check_stage_statuses(read_documents(spark, source_dir, "control_documents"))


@job
def control_cross_layer_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile row counts across layers using the control documents."""
    return reconcile_layer_counts(
        read_documents(spark, source_dir, "control_documents")
    )
