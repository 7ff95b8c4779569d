"""Cached BPE encoding that matches the ``tokenizers`` library at a fraction of the cost.

A BPE tokenizer splits text into pre-tokens and encodes each independently. Most pre-tokens recur,
so each worker caches their token IDs. Text is split only where ASCII characters guarantee a
pre-token boundary. Boundaries that depend on Unicode tables, contractions or special tokens are
left inside a span for the library to resolve.
"""

import os
import re
import string
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.hash_table import NOT_FOUND, HashTable
from tillhouse.llm.texts import WHITE_SPACE, Spans, Texts

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# The cache is cleared when it reaches either limit, at which point it uses about 120 MB.
_CACHED_PRE_TOKENS = 2**21
_MAX_CACHED_IDS = 12 * 2**20

_ENCODE_BATCH_SIZE = 500

# ASCII bytes by class, plus the UTF-8 lead bytes that cannot start a whitespace character.
_BYTE_CLASSES = {
    "unknown": b"",
    "letter": string.ascii_letters.encode(),
    "digit": string.digits.encode(),
    "mark": string.punctuation.replace("'", "").encode(),
    "apostrophe": b"'",
    "space": b" ",
    "break": WHITE_SPACE.replace(b" ", b""),
    "visible": bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
}
_NON_WHITESPACE_CLASSES = ("letter", "digit", "mark", "apostrophe", "visible")

# Maps each byte class to the classes that always start a new pre-token when they follow it.
_BOUNDARY_PAIRS = {
    "letter": ("digit", "mark", "apostrophe", "space", "break"),
    "digit": ("letter", "mark", "apostrophe", "space", "break"),
    "mark": ("letter", "digit", "space", "break"),
    "apostrophe": ("digit", "space", "break"),
    "break": _NON_WHITESPACE_CLASSES,
}

# Pairs whose first byte always starts a pre-token: whitespace followed by non-whitespace.
_OPENING_PAIRS = {"space": _NON_WHITESPACE_CLASSES, "break": _NON_WHITESPACE_CLASSES}

_PROBE_TEXT = (
    "It's 1234x5,  isn't\n\n it?\t'Sure'(really):née  Ünï 7'8 a_b.c\r\n\nend \n"
)


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a ``tokenizers`` file; a bare filename is resolved against ``TOKENIZER_DIR``.

    Raises ``ValueError`` if the tokenizer's pre-tokens cross the boundaries this module assumes.
    """
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    definition = path.read_text("utf-8")
    if not Encoder.of(definition).agrees_with_library(_PROBE_TEXT):
        raise ValueError(
            f"{file} does not split text at changes between letters, digits and marks"
        )
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> "Encoder":
    """Return this worker's encoder, reused across tasks and single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder.of(definition)


def _build_pair_table(pairs: dict[str, Sequence[str]]) -> bytes:
    table = bytes(
        second in pairs.get(first, ())
        for first in _BYTE_CLASSES
        for second in _BYTE_CLASSES
    )
    return table.ljust(256, b"\0")


_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_BORDER_TABLE = _build_pair_table(_BOUNDARY_PAIRS)
_OPENING_TABLE = _build_pair_table(_OPENING_PAIRS)


class Encoder:
    """Tokenizer with a bounded cache of token IDs per pre-token. Does not add special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._special_strings = [
            re.compile(re.escape(token.content.encode())) for token in added_tokens
        ]
        self._empty_cache(0)

    @classmethod
    def of(cls, definition: str) -> "Encoder":
        """Create an encoder from the JSON contents of a ``tokenizers`` file."""
        return cls(Tokenizer.from_str(definition))

    def pre_tokens(self, texts: Texts) -> Spans:
        """Split the texts into contiguous spans that can be encoded independently."""
        byte_classes = np.frombuffer(texts.data.translate(_BYTE_CLASS_TABLE), np.uint8)
        class_pairs = (
            byte_classes[:-1] * len(_BYTE_CLASSES) + byte_classes[1:]
        ).tobytes()
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = np.frombuffer(class_pairs.translate(_BORDER_TABLE), bool)
        is_boundary[:-2] |= np.frombuffer(class_pairs.translate(_OPENING_TABLE), bool)
        for pattern in self._special_strings:
            for match in pattern.finditer(texts.data):
                is_boundary[max(match.start() - 1, 0) : match.end() + 1] = False
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(texts, boundaries[:-1], boundaries[1:])

    def lengths(self, pre_tokens: Spans) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._cached(pre_tokens)[1]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets of each text."""
        pre_tokens = self.pre_tokens(texts)
        starts, lengths = self._cached(pre_tokens)
        offsets = sizes_to_offsets(lengths)
        cache_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return (
            np.frombuffer(self._ids, np.uint32)[cache_indices],
            offsets[pre_tokens.bounds],
        )

    def agrees_with_library(self, text: str) -> bool:
        """Return whether encoding span by span matches the library's IDs for the whole text."""
        ids, _ = self.encode(Texts.of(pa.array([text])))
        return ids.tolist() == self.tokenizer.encode(text, add_special_tokens=False).ids

    def _cached(self, pre_tokens: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache offset and token count, encoding any cache misses."""
        hashes = pre_tokens.hashes()
        entries = self._entries.lookup(hashes)
        misses = np.flatnonzero(entries == NOT_FOUND)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        if len(new_hashes) > self._entries.room or len(self._ids) > _MAX_CACHED_IDS:
            self._empty_cache(max(_CACHED_PRE_TOKENS, len(np.unique(hashes))))
            return self._cached(pre_tokens)

        new_entries = np.arange(len(new_hashes)) + len(self._bounds) - 1
        entries[misses], uncached = (
            new_entries[inverse],
            pre_tokens[misses[first_indices]],
        )
        for batch in batched(
            uncached.texts.slices(uncached.starts, uncached.ends), _ENCODE_BATCH_SIZE
        ):
            decoded = [span.decode(errors="replace") for span in batch]
            for encoding in self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                self._ids.fromlist(encoding.ids)
                self._bounds.append(len(self._ids))
        self._entries.insert(new_hashes, new_entries)
        starts, ends = np.frombuffer(self._bounds, np.int64)[
            np.stack([entries, entries + 1])
        ]
        return starts, ends - starts

    def _empty_cache(self, capacity: int) -> None:
        self._entries, self._ids, self._bounds = (
            HashTable(capacity),
            array("I"),
            array("q", [0]),
        )
