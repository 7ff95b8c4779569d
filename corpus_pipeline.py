"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source directory. Every
stage except the last preserves its input columns. See each stage's operator for how it handles
nulls, empty or very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.mixing import (
    WEIGHT_CYCLE,
    round_robin_weights,
    mix_sources,
    compute_sampling_rates,
)
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.toxicity import fit_corpus_model, drop_toxic
from tillhouse.storage import files
from tillhouse.storage.scratch import resolve_output_folder, materialize_parquet


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model fit on the ``sf_dir`` labels; keep those without text."""
    return drop_toxic(docs, fit_corpus_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line spans, drop documents this empties, and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group, plus all documents without words."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to 5:2:1 source weights; copies keep their ``doc_id``."""
    return mix_sources(
        docs, compute_sampling_rates(docs, round_robin_weights(WEIGHT_CYCLE))
    )


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack every chunk of every row, including duplicates, into 4096-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("mixing", mixed_by_source),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    output_root = resolve_output_folder(spark, output_dir, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(
            stage(spark, docs, sf_dir), files.join(output_root, name)
        )
    return docs
