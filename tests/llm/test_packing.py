import json
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import batched, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    library,
    reference_token_ids,
    generate_text,
)
from tillhouse.llm.packing import pack_documents, packed_pieces
from tillhouse.llm.packing_plan import plan_best_fit, plan_sequences
from tillhouse.llm.token_shards import (
    MANIFEST,
    as_matrix,
    best_fit_decreasing,
    packed_token_shards,
    write_token_shards,
)
from tillhouse.llm.tokenizer import BYTE_BPE, WORD_BPE

LENGTHS = st.lists(st.integers(1, 30), max_size=60)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    *[(7, "the same row again")] * 40,
    (8, " ".join(["a"] * 63)),
    (9, " ".join(["a"] * 64)),
    (10, generate_text(10, 5000)),
    *((i, generate_text(i, i % 23)) for i in range(11, 90)),
]


def reference_best_fit(lengths, capacity):
    """Return the sorted sequence lengths produced by naive best-fit decreasing packing."""
    seq_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in seq_lengths if used + length <= capacity]
        if candidates:
            seq_lengths.remove(max(candidates))
        seq_lengths.append(max(candidates, default=0) + length)
    return sorted(seq_lengths)


def expand_patterns(patterns):
    return [
        sorted(lengths) for lengths, n_sequences in patterns for _ in range(n_sequences)
    ]


def check_sequence_lengths(pieces, capacity):
    """Assert that no sequence has gaps or exceeds capacity, and return their token counts."""
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= capacity
    return list(seq_lengths.values())


@given(LENGTHS)
def test_plan_assigns_each_piece_once_within_capacity(lengths):
    sequences = expand_patterns(plan_sequences(Counter(lengths), 30))
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert all(0 < sum(sequence) <= 30 for sequence in sequences)


@given(LENGTHS)
def test_best_fit_implementations_match_reference(lengths):
    expected = reference_best_fit(lengths, 30)
    assert (
        sorted(map(sum, expand_patterns(plan_best_fit(Counter(lengths), 30))))
        == expected
    )
    sequences = best_fit_decreasing(lengths, 30)
    assert sorted(sum(sequences, [])) == list(range(len(lengths)))
    assert (
        sorted(sum(lengths[n] for n in sequence) for sequence in sequences) == expected
    )


def test_plan_fills_gaps_with_up_to_three_available_pieces():
    counts = {90: 2, 10: 1, 70: 1, 15: 2, 61: 1, 13: 3}
    sequences = sorted(expand_patterns(plan_sequences(counts, 100)))
    assert sequences == [[10, 90], [13, 13, 13, 61], [15, 15, 70], [90]]


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert len(expand_patterns(plan_sequences(counts, 100))) == 900
    assert len(expand_patterns(plan_best_fit(counts, 100))) == 1100


def test_plan_for_billions_of_pieces_has_few_patterns_and_little_padding():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(1, 10**10) // (length + 300) for length in range(1, 4097)
    }
    plan = plan_sequences(counts, 4096)
    total_tokens = sum(length * count for length, count in counts.items())
    assert len(plan) < 3 * 4096
    assert sum(pattern.sequences for pattern in plan) * 4096 < 1.0001 * total_tokens


def test_edge_case_rows_are_split_and_packed_losslessly(spark, cluster_like):
    packed = pack_documents(documents(spark, ROWS), capacity=64).collect()
    assert Counter(piece[:5] for piece in packed) == Counter(
        (
            doc_id,
            index,
            64 * index,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc_id, text in ROWS
        for index, ids in enumerate(
            batched([*reference_token_ids(WORD_BPE, text), 1], 64)
        )
    )
    seq_lengths = check_sequence_lengths(packed, 64)
    assert len(seq_lengths) <= len(
        reference_best_fit([piece.length for piece in packed], 64)
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_corpus_packs_into_minimum_number_of_sequences(spark, corpus_dir):
    seq_lengths = check_sequence_lengths(
        packed_pieces(spark, corpus_dir).collect(), 4096
    )
    assert len(seq_lengths) == -(-sum(seq_lengths) // 4096)


def read_packed_segments(shard_dir):
    """Read and validate shards without Spark, returning ``(doc_id, piece, ids)`` per segment."""
    manifest = json.loads((shard_dir / MANIFEST).read_text())
    table = pq.read_table(shard_dir)
    ids, positions = (
        as_matrix(table[name].combine_chunks(), manifest).tolist()
        for name in ("input_ids", "position_ids")
    )
    segments = []
    for row, row_ids, row_positions in zip(
        table.to_pylist(), ids, positions, strict=True
    ):
        spans, padding = (
            list(pairwise(row["cu_seqlens"])),
            manifest["capacity"] - row["n_tokens"],
        )
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert row_ids[row["n_tokens"] :] == [manifest["end_id"]] * padding
        assert (
            row_positions == [n for a, b in spans for n in range(b - a)] + [0] * padding
        )
        segments += zip(
            row["doc_ids"], row["pieces"], (tuple(row_ids[a:b]) for a, b in spans)
        )
    assert manifest["sequences"] == len(table)
    assert manifest["tokens"] == sum(len(segment[2]) for segment in segments)
    return segments


def test_edge_case_rows_round_trip_through_multiple_shards(
    spark, tmp_path, cluster_like
):
    path = tmp_path / "shards"
    shards_df = write_token_shards(
        documents(spark, ROWS), str(path), capacity=64, pool_tokens=900
    )
    assert Counter(read_packed_segments(path)) == Counter(
        (doc_id, index, ids)
        for doc_id, text in ROWS
        for index, ids in enumerate(
            batched([*reference_token_ids(BYTE_BPE, text), 50256], 64)
        )
    )
    locations = collect_tuples(shards_df.select("shard", "row"))
    assert len(set(locations)) == len(locations) and len(dict(locations)) > 3


def test_empty_input_writes_no_segments_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    path = tmp_path / "shards"
    assert write_token_shards(documents(spark, []), str(path)).collect() == []
    assert read_packed_segments(path) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(documents(spark, []), str(path))


def test_corpus_shards_decode_to_original_texts(spark, corpus_dir, corpus, tmp_path):
    shards_df = packed_token_shards(spark, corpus_dir, str(tmp_path / "shards"))
    tokens = defaultdict(list)
    for doc_id, _, piece in sorted(read_packed_segments(tmp_path / "shards")):
        tokens[doc_id] += piece
    texts = {
        doc_id: library(BYTE_BPE).decode(ids[:-1], False)
        for doc_id, ids in tokens.items()
    }
    assert texts == {row["doc_id"]: row["text"] for row in corpus}
    assert sum(map(len, tokens.values())) > 0.99 * 4096 * shards_df.count()
