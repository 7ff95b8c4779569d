"""Read a corpus and key its documents so that results can be shuffled without their text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.functions import aliased_columns
from tillhouse.operators.guards import require_columns
from tillhouse.storage import files

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "embeddings": ("vec_id", "embedding"),
    "labels": ("doc_id", "toxic"),
}

# Composite key of two non-null integers that identifies a document and sorts in doc_id order.
_KEY_EXPRESSIONS = {
    "id_key": f"coalesce(doc_id, {2**63 - 1}L)",
    "text_key": "xxhash64(text)",
}
KEY = list(_KEY_EXPRESSIONS)
KEY_SCHEMA = "id_key bigint, text_key bigint"


def read_corpus(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table and check its required columns."""
    df = spark.read.parquet(files.join(source_dir, f"{table}.parquet"))
    return require_columns(df, _REQUIRED_COLUMNS[table], table)


def select_keyed_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each document's key, text and any extra columns."""
    return documents.select(
        *aliased_columns(**_KEY_EXPRESSIONS), "text", *extra_columns
    )


def join_texts(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each row of ``keys`` to its text, deduplicating texts by key before the shuffle."""
    return texts.select(*KEY, "text").dropDuplicates(KEY).join(keys, KEY)


def wrap_rows(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return rows.select(struct("*").alias("row"), *aliased_columns(**expressions))


def wrap_with_keys(documents: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct and add its key columns."""
    return wrap_rows(documents, **_KEY_EXPRESSIONS)


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join wrapped documents to their results. A shuffle hash join avoids sorting the text."""
    return wrap_with_keys(documents).join(results.hint("shuffle_hash"), KEY, "left")


def unwrap_rows(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Flatten ``row`` and append the result columns, replacing same-named columns in place."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    return rows.select(
        *(columns | dict(zip(expressions, aliased_columns(**expressions)))).values()
    )
