"""Tokenize documents and split those longer than a training sequence into pieces."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tillhouse.llm.arrays import binary_column, sizes_to_offsets, enumerate_lists
from tillhouse.llm.batches import Columns, taken
from tillhouse.llm.texts import Texts
from tillhouse.llm.tokenizer import encoder_of

SEQUENCE_LENGTH = 4096

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_pieces(
    documents: pa.RecordBatch,
    definition: Broadcast,
    capacity: int,
    end_id: int,
    id_type: str = "<u4",
) -> Columns:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns the ``PIECE_SCHEMA`` columns plus ``ids``, the token IDs serialized as ``id_type``.
    ``end_id`` is appended to every document, so even an empty one produces a piece. Only the last
    piece of a document can be partial. The checksum covers the IDs as little-endian uint32 values.
    """
    token_ids, doc_offsets = encoder_of(definition.value).encode(
        Texts.of(documents["text"])
    )
    token_ids, doc_lengths = (
        np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4"),
        np.diff(doc_offsets) + 1,
    )
    row_indices, piece_indices = enumerate_lists(-(-doc_lengths // capacity))
    piece_lengths = np.minimum(
        doc_lengths[row_indices] - piece_indices * capacity, capacity
    )
    piece_offsets = sizes_to_offsets(piece_lengths)
    output_ids = token_ids.astype(id_type, copy=False)
    return taken(documents, row_indices, "doc_id") | {
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": piece_lengths,
        "ids_crc32": [
            zlib.crc32(piece) for piece in np.split(token_ids, piece_offsets[1:-1])
        ],
        "ids": binary_column(output_ids, piece_offsets * output_ids.itemsize),
    }
