"""Packs a whole corpus into as few training sequences as exact-fit bin packing allows.

Only the histogram of piece lengths (one count per possible length) is collected to the driver. The
resulting plan assigns the n-th piece of each length to a sequence, so pieces from anywhere in the
corpus can be packed together without shuffling texts or token ids.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillhouse.functions import aliased_columns
from tillhouse.llm.batches import map_batches
from tillhouse.llm.corpus import read_corpus
from tillhouse.llm.packing_plan import plan_sequences
from tillhouse.llm.pieces import PIECE_SCHEMA, SEQUENCE_LENGTH, cut_pieces
from tillhouse.llm.tokenizer import WORD_BPE, broadcast_tokenizer
from tillhouse.llm.workspace import workspace
from tillhouse.operators.frames import with_expressions, create_literal_df
from tillhouse.operators.guards import require_positive
from tillhouse.operators.ordering import with_global_row_number

_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, last_rank bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer: str = WORD_BPE
) -> DataFrame:
    """Return the position of every document piece after packing into 4096-token sequences."""
    return pack_documents(read_corpus(spark, source_dir), tokenizer)


def pack_documents(
    documents: DataFrame,
    tokenizer: str = WORD_BPE,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 1,
) -> DataFrame:
    """Return one row per piece with its ``sequence_id`` and ``offset``, packed contiguously.

    Each document is encoded as its token ids followed by ``eos_token_id``; a null or empty text
    yields only that token. Only documents longer than ``capacity`` are split. Every row is packed,
    including duplicates and rows with a null id, and pieces of equal length are assigned in id
    order. ``doc_id`` is the only input column returned, regardless of the other columns' names.
    Empty input produces empty output.
    """
    require_positive(capacity=capacity)
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)
    pieces = map_batches(
        texts, cut_pieces, PIECE_SCHEMA, tokenizer_broadcast, capacity, eos_token_id
    )
    with workspace(spark) as store:
        # A unique tiebreaker lets the sort spread many identical rows across partitions.
        materialized = store(
            with_expressions(pieces, serial="monotonically_increasing_id()")
        )
        counts = dict(materialized.groupBy("length").count().collect())
        ranked = with_global_row_number(
            materialized, ["length", "doc_id", "piece", "ids_crc32", "serial"], "rank"
        )
    slots = broadcast(
        create_literal_df(spark, _generate_slots(counts, capacity), _SLOT_SCHEMA)
    )
    assigned = ranked.join(slots, "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    return assigned.select(
        *pieces.columns,
        *aliased_columns(
            sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
            offset="first_offset + (rank - first_rank) % per_sequence * length",
        ),
    )


def _generate_slots(
    counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each length in each packing pattern."""
    lengths = sorted(counts)
    next_rank = dict(zip(lengths, accumulate(map(counts.get, lengths), initial=1)))
    next_sequence = 0
    for pattern in plan_sequences(counts, capacity):
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * pattern.sequences
            yield {
                "length": length,
                "first_rank": first_rank,
                "last_rank": next_rank[length] - 1,
                "per_sequence": per_sequence,
                "first_sequence": next_sequence,
                "first_offset": offset,
            }
            offset += per_sequence * length
        next_sequence += pattern.sequences
