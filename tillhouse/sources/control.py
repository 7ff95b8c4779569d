"""Control documents: JSON audit records of the changes each stage of each run made to the lake.

A stage writes ``INCOMPLETE`` before modifying any output and updates it to ``SUCCEEDED`` as its
final step, so a crash in between can be detected from storage alone. ``FAILED`` means that the
stage failed with its output intact.
"""

from collections.abc import Iterable
from contextlib import ExitStack
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timezone,
    lit,
    regexp_extract,
    to_utc_timestamp,
)

from tillhouse.operators.guards import require
from tillhouse.sources.lake import BRONZE, GOLD, Lake, RunContext, utc_now
from tillhouse.sources.schemas import SOURCE_TABLES
from tillhouse.storage import files
from tillhouse.storage.tuning import stage_settings

SUCCEEDED = "SUCCEEDED"
INCOMPLETE = "INCOMPLETE"
FAILED = "FAILED"

SILVER_STAGES = {table: f"silver_{table}" for table in SOURCE_TABLES}
STAGES = (BRONZE, *SILVER_STAGES.values(), GOLD)

ControlDocument = dict[str, Any]

_FILE_NAME = "summary.json"


class StageTracker:
    """Context manager that maintains the control document for one stage of a run.

    The enclosed block runs under :func:`stage_settings`.
    """

    def __init__(self, lake: Lake, stage: str, run: RunContext):
        self.lake, self.stage, self.run = lake, stage, run
        self._settings = ExitStack()

    def __enter__(self) -> Self:
        self._settings.enter_context(stage_settings(self.lake.spark))
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._settings.close()
        if error is not None:
            is_incomplete = has_incomplete_write(
                self.lake, self.stage, self.run.load_date
            )
            self._write(INCOMPLETE if is_incomplete else FAILED, error=str(error))

    def begin_replacing(self) -> None:
        """Mark the stage ``INCOMPLETE`` after its checks pass and before its output is overwritten."""
        self._write(INCOMPLETE)

    def succeed(self, **details: Any) -> ControlDocument:
        """Mark the stage ``SUCCEEDED`` once all output is published, and record its metrics."""
        return self._write(SUCCEEDED, **details)

    def _write(self, status: str, **details: Any) -> ControlDocument:
        run = self.run
        document = {
            "status": status,
            "job_name": self.stage.replace("_", "-"),
            "run_id": run.run_id,
            "load_date": run.load_date,
            "completed_at_utc": utc_now(),
            **details,
        }
        control_dir = _folder(self.lake, self.stage, run.load_date)
        path = files.join(control_dir, f"run_id={run.run_id}", _FILE_NAME)
        files.write_json(self.lake.spark, path, document)
        return document


def read_stage_history(lake: Lake, stage: str, load_date: str) -> list[ControlDocument]:
    """Read the control documents of all runs for a stage and load date, oldest first.

    A partially written document is treated as an incomplete attempt.
    """
    spark = lake.spark
    control_dir = _folder(lake, stage, load_date)

    def read_document(path: str) -> ControlDocument:
        return files.read_json(spark, path) or {
            "status": INCOMPLETE,
            "run_id": None,
            "completed_at_utc": files.modified_at(spark, path).isoformat(
                timespec="microseconds"
            ),
        }

    paths = (
        files.join(control_dir, run_dir, _FILE_NAME)
        for run_dir in files.list_children(spark, control_dir)
    )
    documents = [read_document(path) for path in paths if files.exists(spark, path)]
    return sorted(documents, key=lambda document: document["completed_at_utc"])


def has_incomplete_write(lake: Lake, stage: str, load_date: str) -> bool:
    """Return whether the latest run that modified the stage's output left it incomplete."""
    statuses = [
        document["status"] for document in read_stage_history(lake, stage, load_date)
    ]
    write_statuses = [status for status in statuses if status != FAILED]
    return write_statuses[-1:] == [INCOMPLETE]


def list_completed_dates(lake: Lake, layer: str, tables: Iterable[str]) -> list[str]:
    """List the Bronze or Gold load dates with all ``tables`` and no incomplete write, oldest first."""
    common_dates = set.intersection(
        *(set(lake.load_dates(layer, table)) for table in tables)
    )
    return [
        load_date
        for load_date in sorted(common_dates)
        if not has_incomplete_write(lake, layer, load_date)
    ]


def get_latest_completed_date(lake: Lake, layer: str, tables: Iterable[str]) -> str:
    """Return the latest load date from :func:`list_completed_dates`."""
    dates = list_completed_dates(lake, layer, tables)
    require(bool(dates), f"{lake.root} holds no finished {layer} snapshot")
    return dates[-1]


def read_completed_snapshot(
    lake: Lake, layer: str, table: str, load_date: str
) -> DataFrame:
    """Read a snapshot for downstream use, failing if its stage has an incomplete write."""
    stage = layer if layer in STAGES else SILVER_STAGES[table]
    require(
        not has_incomplete_write(lake, stage, load_date),
        f"{stage} did not finish for {load_date}",
    )
    return lake.read(layer, table, load_date)


def read_control_documents(lake: Lake, load_date: str = "*") -> DataFrame:
    """Read the control documents for one or all load dates into the ``control_documents`` schema."""
    path_glob = files.join(_folder(lake, "*", load_date), "run_id=*", _FILE_NAME)
    path_regex = r"/control/(\w+)/load_date=([\d-]+)/run_id=[^/]+/[^/]+$"
    modified_at = to_utc_timestamp("modificationTime", current_timezone())
    return (
        lake.spark.read.format("binaryFile")
        .load(path_glob)
        .select(
            col("path").alias("object_key"),
            lit(lake.root).alias("deployment"),
            regexp_extract("path", path_regex, 1).alias("stage"),
            regexp_extract("path", path_regex, 2).cast("date").alias("load_date"),
            modified_at.cast("timestamp_ntz").alias("modified_at"),
            col("content").cast("string").alias("body"),
        )
    )


def _folder(lake: Lake, stage: str, load_date: str) -> str:
    return files.join(lake.root, "control", stage, f"load_date={load_date}")
