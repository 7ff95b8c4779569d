"""Reads raw JSON scheduler events into the ``job_events`` schema."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.json_text import parse_json_object
from tillhouse.functions.parsing import parse_time
from tillhouse.operators.frames import with_expressions
from tillhouse.sources.schemas import TABLES, to_ddl

# Uses the scheduler's field names. The detail fields are in the same order as in the table schema.
_RAW_EVENT_SCHEMA = """
    id string, version string, `detail-type` string, source string, account string, time string,
    region string, resources array<string>,
    detail struct<
        jobName string, crawlerName string, state string,
        severity string, jobRunId string, message string
    >
"""

DOCUMENT_SCHEMA = (
    f"file_name string, text string, event struct<{to_ddl(TABLES['job_events'])}>"
)

_EVENT_FIELDS = {
    "event_id": "sent.id",
    "event_version": "sent.version",
    "detail_type": "sent.`detail-type`",
    "event_source": "sent.source",
    "account": "sent.account",
    "event_time": parse_time("sent.time"),
    "region": "sent.region",
    "resources": "sent.resources",
    "detail": f"CAST(sent.detail AS {TABLES['job_events']['detail']})",
}


def read_event_documents(
    reader: DataFrameReader | DataStreamReader, input_dir: str
) -> DataFrame:
    """Read every event document in a directory using ``spark.read`` or ``spark.readStream``.

    Single-line and pretty-printed documents are detected from the content. ``event`` is null unless
    the document is one complete JSON object. An opening brace at the start of a line always begins a
    new document, so a malformed document does not affect others. Each file must fit in a task's memory.
    """
    blocks_expr = r"split(trim(LEADING '\uFEFF' FROM value), r'\n(?=\{)')"
    is_json_object = f"{parse_json_object('block', 'id string')} IS NOT NULL"
    is_single_document = rf"NOT contains(block, '\n') OR block RLIKE r'\A\s*\{{[ \t\r]*\n' OR {is_json_object}"
    documents_expr = rf"if({is_single_document}, array(block), split(block, '\n'))"
    documents = (
        reader.text(input_dir, wholetext=True)
        .selectExpr("_metadata.file_name", f"explode({blocks_expr}) AS block")
        .selectExpr("file_name", f"explode({documents_expr}) AS text")
        .filter(r"text RLIKE r'\S'")
    )
    event_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in _EVENT_FIELDS.items()
    )
    parsed = with_expressions(
        documents, sent=parse_json_object("text", _RAW_EVENT_SCHEMA)
    )
    return with_expressions(
        parsed, event=f"if(sent IS NULL, NULL, struct({event_fields}))"
    ).drop("sent")
