"""Derives failures, recoveries and daily outcomes from the scheduler's state-change events."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, when

from tillhouse.functions import first_matching_label, aliased_columns, sql_literals
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.ordering import Running, with_preceding_aggregates
from tillhouse.registry import job
from tillhouse.sources.tables import read_table

# Event source, event types and terminal states, exactly as the scheduler emits them.
EVENT_SOURCE = "aws.glue"
JOB_EVENT = "Glue Job State Change"
CRAWLER_EVENT = "Glue Crawler State Change"
JOB_SUCCESS = "SUCCEEDED"
JOB_FAILURES = ("FAILED", "TIMEOUT", "STOPPED")
CRAWLER_SUCCESS = "Succeeded"
CRAWLER_FAILURE = "Failed"

_SUCCEEDED_CONDITION = f"state = '{JOB_SUCCESS}'"


@dataclass(frozen=True)
class MonitoredResources:
    """Names of the workflow's jobs and catalog crawler in the scheduler."""

    jobs: tuple[str, ...] = (
        "orders-bronze-ingest",
        "orders-silver-date-dim",
        "orders-silver-order-items",
        "orders-silver-order-item-options",
        "orders-gold-business-metrics",
    )
    crawlers: tuple[str, ...] = ("orders-gold-crawler",)


def alert_kind(resources: MonitoredResources = MonitoredResources()) -> Column:
    """Return 'job' or 'crawler' for a monitored resource's failure event, otherwise null."""
    return _classify_monitored_event(resources, JOB_FAILURES, CRAWLER_FAILURE)


def failure_alerts(
    events: DataFrame, resources: MonitoredResources = MonitoredResources()
) -> DataFrame:
    """Return one alert per delivery of a monitored resource's failure, in batch or streaming."""
    failures = events.withColumn("alert_kind", alert_kind(resources)).filter(
        "alert_kind IS NOT NULL"
    )
    is_job = "alert_kind = 'job'"
    return failures.selectExpr(
        "event_id",
        "alert_kind",
        f"if({is_job}, detail.job_name, detail.crawler_name) AS resource_name",
        "detail.state",
        f"if({is_job}, detail.job_run_id, NULL) AS job_run_id",
        f"if({is_job}, detail.message, NULL) AS message",
        "event_time",
        "region",
        "account",
    )


def job_outcomes(events: DataFrame) -> DataFrame:
    """Return deduplicated terminal job events; a redelivery is an exact duplicate row."""
    terminal_events = events.filter(
        f"event_source = '{EVENT_SOURCE}' AND detail_type = '{JOB_EVENT}'"
        f" AND detail.state IN ({sql_literals([JOB_SUCCESS, *JOB_FAILURES])})"
        " AND detail.job_name IS NOT NULL"
    )
    columns = (
        "event_id",
        "account",
        "region",
        "detail.job_name",
        "detail.state",
        "event_time",
    )
    return terminal_events.selectExpr(*columns).distinct()


def summarize_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return counts by terminal state and the last failure time per date, account and job."""
    states = (JOB_SUCCESS, *JOB_FAILURES)
    counts = {
        f"{state.lower()}_count": f"count_if(state = '{state}')" for state in states
    }
    return outcomes.groupBy(
        *aliased_columns(event_date="date(event_time)"), "account", "job_name"
    ).agg(
        *aliased_columns(
            **counts,
            last_failure_time=f"max(if({_SUCCEEDED_CONDITION}, NULL, event_time))",
        )
    )


def find_recoveries(
    events: DataFrame, resources: MonitoredResources = MonitoredResources()
) -> DataFrame:
    """Match each failure of a monitored job with the first success strictly after it.

    A running minimum of success times, in reverse chronological order, avoids a self-join.
    """
    outcomes = job_outcomes(events).filter(col("job_name").isin(*resources.jobs))
    with_recovery = with_preceding_aggregates(
        outcomes,
        ["account", "region", "job_name"],
        [desc("event_time"), expr(_SUCCEEDED_CONDITION), "event_id"],
        recovered_at=Running.least(f"if({_SUCCEEDED_CONDITION}, event_time, NULL)"),
    )
    return with_recovery.filter(f"NOT {_SUCCEEDED_CONDITION}").selectExpr(
        "* EXCEPT (event_time, recovered_at)",
        "event_time AS failed_at",
        "recovered_at",
        "(recovered_at - event_time) div INTERVAL '1' SECOND AS recovery_seconds",
    )


def check_workflow_statuses(
    events: DataFrame, resources: MonitoredResources = MonitoredResources()
) -> DataFrame:
    """Return the workflow status and the node to resume from per account, region and date.

    The nodes are the monitored jobs followed by the crawlers. A node is complete if it succeeded
    strictly after all of its failures on that day.
    """
    failure_kind = alert_kind(resources)
    resource_kind = coalesce(
        failure_kind,
        _classify_monitored_event(resources, (JOB_SUCCESS,), CRAWLER_SUCCESS),
    )
    node = when(resource_kind == "job", col("detail.job_name")).otherwise(
        col("detail.crawler_name")
    )
    actions = events.filter(resource_kind.isNotNull()).withColumns(
        {"node": node, "ok": failure_kind.isNull()}
    )
    actions = actions.select(
        "event_id", "account", "region", "event_time", "node", "ok"
    ).distinct()

    # Take each node's latest outcome; on a timestamp tie, a failure takes precedence.
    latest_failed = {
        name: f"max(if(node = {sql_literals([name])}, struct(event_time, NOT ok AS failed), NULL)).failed"
        for name in (*resources.jobs, *resources.crawlers)
    }
    incomplete_conditions = {
        name: f"{failed_expr} IS NOT FALSE"
        for name, failed_expr in latest_failed.items()
    }
    runs = actions.groupBy(
        "account", "region", *aliased_columns(run_date="date(event_time)")
    ).agg(
        *aliased_columns(
            succeeded_actions="count_if(ok)",
            failed_actions="count_if(NOT ok)",
            resume_node=first_matching_label(incomplete_conditions),
            failed_nodes="collect_set(if(ok, NULL, node))",
        )
    )
    verdict_conditions = {
        "PASSED": "resume_node IS NULL AND failed_actions = 0",
        "RECOVERED": "resume_node IS NULL",
        "FAILED": "array_contains(failed_nodes, resume_node)",
    }
    return with_expressions(
        runs, verdict=first_matching_label(verdict_conditions, "INCOMPLETE")
    ).drop("failed_nodes")


@job
def workflow_run_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check scheduler events for whether each day's workflow finished, or where it stopped."""
    return check_workflow_statuses(read_table(spark, source_dir, "job_events"))


@job
def job_recovery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each failed workflow job, find when it next succeeded and how long that took."""
    return find_recoveries(read_table(spark, source_dir, "job_events"))


def _classify_monitored_event(
    resources: MonitoredResources, job_states: tuple[str, ...], crawler_state: str
) -> Column:
    """Return 'job' or 'crawler' if a monitored resource reached a given state, otherwise null."""
    event_type = col("detail_type")
    state = col("detail.state")
    is_job = (event_type == JOB_EVENT) & col("detail.job_name").isin(*resources.jobs)
    is_crawler = (event_type == CRAWLER_EVENT) & col("detail.crawler_name").isin(
        *resources.crawlers
    )
    label = when(is_job & state.isin(*job_states), "job")
    label = label.when(is_crawler & (state == crawler_state), "crawler")
    return when(col("event_source") == EVENT_SOURCE, label)
