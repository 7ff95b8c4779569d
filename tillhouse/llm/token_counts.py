"""Compute exact token counts with a two-tier, map-side lookup.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens.
The second is a per-worker cache in front of the tokenizer. Both are only optimizations: the counts
match the tokenizer's regardless of what is cached. Rows are never shuffled by pre-token.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.arrays import binary_column, sizes_to_offsets
from tillhouse.llm.batches import Batches, Columns, batch_function, map_partitions
from tillhouse.llm.corpus import read_corpus, unwrap_rows, wrap_rows
from tillhouse.llm.hash_table import NOT_FOUND, HashTable
from tillhouse.llm.texts import Spans, Texts
from tillhouse.llm.tokenizer import BYTE_BPE, Encoder, encoder_of, broadcast_tokenizer
from tillhouse.operators.guards import require_positive

MAX_TABLE_ENTRIES = 2**16

_MAX_ENTRY_LENGTH = 64


def token_counts(
    spark: SparkSession, source_dir: str, tokenizer: str = BYTE_BPE, limit: int = 1024
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context limit."""
    with_counts = count_tokens(read_corpus(spark, source_dir), tokenizer)
    return with_counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit"
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: str = BYTE_BPE,
    frequent: Sequence[bytes] | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to every row, including duplicates.

    Both are 0 for null or empty text. Texts are never truncated and no special tokens are added,
    but a special token's string inside a text counts as that token. Other columns are preserved
    unless they have one of those two names, and empty input gives empty output. Pass a previous
    result of :func:`find_frequent_pre_tokens` as ``frequent`` to avoid an extra scan.
    """
    spark = documents.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer)
    if frequent is None:
        frequent = find_frequent_pre_tokens(documents, tokenizer)
    table = spark.sparkContext.broadcast(
        _build_length_table(frequent, Encoder.of(definition.value))
    )
    count_udf = batch_function(
        spark, _count, "n_bytes bigint, n_tokens bigint", definition, table
    )
    with_counts = wrap_rows(documents).withColumn("sizes", count_udf("row.text"))
    return unwrap_rows(with_counts, n_bytes="sizes.n_bytes", n_tokens="sizes.n_tokens")


def find_frequent_pre_tokens(
    documents: DataFrame, tokenizer: str = BYTE_BPE, entries: int = MAX_TABLE_ENTRIES
) -> list[bytes]:
    """Return up to ``entries`` short pre-tokens that are frequent across all documents.

    Each task produces one summary of at most that size, and these are merged by tree aggregation.
    """
    require_positive(entries=entries)
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer)
    schema = "pre_tokens array<binary>, counts array<bigint>"
    summaries = map_partitions(
        documents.select("text"), _summarize, schema, definition, entries
    )
    counts = summaries.rdd.map(
        lambda row: dict(zip(map(bytes, row.pre_tokens), row.counts))
    )
    merge = partial(_merge_top_counts, entries=entries)
    return list(counts.treeAggregate({}, merge, merge, depth=3))


def _build_length_table(frequent: Sequence[bytes], encoder: Encoder) -> HashTable:
    texts = Texts.of(pa.array(frequent, pa.binary()))
    table = HashTable(len(frequent))
    pre_tokens = Spans(texts, texts.bounds[:-1], texts.bounds[1:])
    table.insert(pre_tokens.hashes(), encoder.lengths(pre_tokens))
    return table


def _merge_top_counts(
    first: dict[bytes, int], second: dict[bytes, int], entries: int
) -> dict[bytes, int]:
    counts = Counter(first)
    counts.update(second)
    return dict(counts.most_common()[:entries]) if len(counts) > entries else counts


def _summarize(
    batches: Batches, definition: Broadcast, entries: int
) -> Iterator[Columns]:
    encoder = encoder_of(definition.value)
    summary = {}
    for batch in batches:
        texts = Texts.of(batch["text"])
        offsets = np.append(0, encoder.pre_tokens(texts).ends)
        value_counts = binary_column(texts.data, offsets).value_counts()
        pre_tokens = value_counts.field("values")
        counts = value_counts.field("counts").to_numpy()
        is_candidate = (counts > 1) & (Texts.of(pre_tokens).sizes <= _MAX_ENTRY_LENGTH)
        batch_counts = dict(
            zip(
                Texts.of(pre_tokens.filter(is_candidate)), counts[is_candidate].tolist()
            )
        )
        summary = _merge_top_counts(summary, batch_counts, entries)
    yield {"pre_tokens": [list(summary)], "counts": [list(summary.values())]}


def _count(column: pa.Array, definition: Broadcast, table: Broadcast) -> Columns:
    encoder = encoder_of(definition.value)
    texts = Texts.of(column)
    pre_tokens = encoder.pre_tokens(texts)
    lengths = table.value.lookup(pre_tokens.hashes())
    miss_indices = np.flatnonzero(lengths == NOT_FOUND)
    lengths[miss_indices] = encoder.lengths(pre_tokens[miss_indices])
    return {
        "n_bytes": texts.sizes,
        "n_tokens": np.diff(sizes_to_offsets(lengths)[pre_tokens.bounds]),
    }
