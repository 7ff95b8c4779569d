"""Writes a corpus as packed token ID matrices that a trainer can load directly.

Document chunks are distributed evenly across shards in a single shuffle, which also mixes the
corpus. Each shard is packed in bounded token pools using best-fit decreasing with a segment tree
over remaining capacities; see Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillhouse.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    enumerate_lists,
    list_column,
)
from tillhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    rebatch_by_group,
)
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.pieces import PIECE_SCHEMA, SEQUENCE_LENGTH, cut_pieces
from tillhouse.llm.texts import Texts
from tillhouse.llm.tokenizer import BYTE_BPE, Encoder, broadcast_tokenizer
from tillhouse.operators.guards import require_positive
from tillhouse.storage import files
from tillhouse.storage.scratch import observe, resolve_output_folder

MANIFEST = "_manifest.json"
END_TOKEN = "<|endoftext|>"
POOL_TOKENS = 2**24

_SEQUENCE_SCHEMA = (
    "shard int, row int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, pieces array<int>"
)

_ROW_GROUP_BYTES = 16 * 2**20
_ROWS_PER_BATCH = 128


def packed_token_shards(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer: str = BYTE_BPE,
) -> DataFrame:
    """Write all documents as packed sequences of 4096 token IDs and return the written rows."""
    folder = resolve_output_folder(spark, output_dir, "token-shards")
    return write_token_shards(read_corpus(spark, source_dir), folder, tokenizer)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer: str = BYTE_BPE,
    capacity: int = SEQUENCE_LENGTH,
    end_token: str = END_TOKEN,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Write a new folder with one Parquet file per shard and one row per sequence.

    ``input_ids`` and ``position_ids`` each hold ``capacity`` little-endian integers, so either
    column can be read as a matrix; see :func:`as_matrix`. Positions reset to 0 in every segment.
    ``cu_seqlens`` holds 0 and each segment's end offset, and ``doc_ids`` and ``pieces`` identify
    the segments. After ``n_tokens``, a row is padded with the end token and position ID 0. The
    manifest records the dtype and is written last, so it also serves as the completion marker.

    Each document is encoded as its token IDs plus the end token; null or empty text yields only
    the end token. Documents longer than ``capacity`` are chunked without truncation. All rows are
    packed, including duplicates and rows with a null ID. All other input columns are dropped, and
    empty input produces a folder with no rows. ``pool_tokens`` bounds memory use per task.
    """
    require_positive(capacity=capacity, pool_tokens=pool_tokens)
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)
    hf_tokenizer = Encoder.of(tokenizer_broadcast.value).tokenizer
    end_id = hf_tokenizer.token_to_id(end_token)
    if end_id is None:
        raise ValueError(f"{tokenizer} has no token {end_token!r}")
    id_type = "<u2" if max(hf_tokenizer.get_vocab_size(), capacity) <= 2**16 else "<u4"
    layout = {"capacity": capacity, "end_id": end_id, "id_type": id_type}

    chunk_schema = f"{PIECE_SCHEMA}, ids binary"
    chunks = map_batches(
        texts, cut_pieces, chunk_schema, tokenizer_broadcast, *layout.values()
    )
    # Pseudo-random partitioning, even for duplicate rows, but deterministic across task retries.
    shuffled = chunks.repartition("ids_crc32", "doc_id", spark_partition_id())
    shards = shuffled.sortWithinPartitions("ids_crc32", "doc_id", "piece")
    packed = map_partitions(
        shards, _pack, _SEQUENCE_SCHEMA, *layout.values(), pool_tokens
    )
    observed, totals = observe(
        packed, sequences="count(*)", tokens="coalesce(sum(n_tokens), 0)"
    )
    writer = observed.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(folder, compression="zstd")
    files.write_json(spark, files.join(folder, MANIFEST), layout | totals.get)
    return spark.read.schema(_SEQUENCE_SCHEMA).parquet(folder)


def as_matrix(column: pa.Array, manifest: dict) -> np.ndarray:
    """Decode an ``input_ids`` or ``position_ids`` column into a matrix, one row per sequence."""
    values = np.frombuffer(Texts.of(column).data, manifest["id_type"])
    return values.reshape(-1, manifest["capacity"])


class _CapacityTree:
    """Max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 2 ** capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[list[int]]] = defaultdict(list)

    def offer(self, remaining: int, sequence: list[int]) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._sequences[remaining].append(sequence)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, list[int]] | None:
        """Pop the best fit for ``length`` as (remaining capacity, sequence), or return None."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        sequence = self._sequences[remaining].pop()
        self._refresh(remaining)
        return remaining, sequence

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        subtree_max = remaining if self._sequences[remaining] else 0
        while node and self._tree[node] != subtree_max:
            self._tree[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._tree[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack ``lengths`` and return the indices in each sequence; ties keep their input order."""
    tree, sequences = _CapacityTree(capacity), []
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        remaining, sequence = tree.take_tightest(lengths[index]) or (capacity, [])
        if not sequence:
            sequences.append(sequence)
        sequence.append(index)
        tree.offer(remaining - lengths[index], sequence)
    return sequences


def _pack(
    batches: Batches, capacity: int, end_id: int, id_type: str, pool_tokens: int
) -> Iterator[Columns]:
    shard_id = TaskContext.get().partitionId()
    row_numbers = count()
    for pool in _iter_pools(batches, pool_tokens):
        sequences = best_fit_decreasing(pool["length"].to_numpy().tolist(), capacity)
        for rows in batched(sequences, _ROWS_PER_BATCH):
            keys = {
                "shard": [shard_id] * len(rows),
                "row": list(islice(row_numbers, len(rows))),
            }
            yield keys | _build_sequence_columns(pool, rows, capacity, end_id, id_type)


def _iter_pools(batches: Batches, pool_tokens: int) -> Batches:
    """Rebatch chunks into pools of about ``pool_tokens`` tokens, preserving order."""

    def assign_pool_ids() -> Batches:
        token_offset = 0
        for batch in batches:
            starts = token_offset + sizes_to_offsets(batch["length"].to_numpy())
            token_offset = starts[-1]
            yield batch.append_column("pool", pa.array(starts[:-1] // pool_tokens))

    return rebatch_by_group(assign_pool_ids(), "pool")


def _build_sequence_columns(
    pool: pa.RecordBatch,
    rows: Sequence[list[int]],
    capacity: int,
    end_id: int,
    id_type: str,
) -> dict:
    segments = pool.take(list(chain.from_iterable(rows)))
    lengths = segments["length"].to_numpy()
    offsets = sizes_to_offsets([len(row) for row in rows])
    n_tokens = np.add.reduceat(lengths, offsets[:-1])
    token_mask = np.arange(capacity) < n_tokens[:, None]
    ids = np.full(token_mask.shape, end_id, id_type)
    positions = np.zeros(token_mask.shape, id_type)
    ids[token_mask] = np.frombuffer(Texts.of(segments["ids"]).data, id_type)
    positions[token_mask] = enumerate_lists(lengths)[1]
    byte_offsets = np.arange(len(rows) + 1) * ids[0].nbytes
    return {
        "n_tokens": n_tokens,
        "input_ids": binary_column(ids, byte_offsets),
        "position_ids": binary_column(positions, byte_offsets),
        "cu_seqlens": [
            sizes_to_offsets(row).tolist() for row in np.split(lengths, offsets[1:-1])
        ],
        "doc_ids": list_column(segments["doc_id"], offsets),
        "pieces": list_column(segments["piece"], offsets),
    }
