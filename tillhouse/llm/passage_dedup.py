"""Find and remove long duplicate byte strings using a partitioned suffix array.

Texts are split into short, overlapping sections so that identical strings of the minimum length
always fall in sections with the same anchor. Each anchor's partition of the suffix array can then
be built and scanned independently without missing a match. Sections are first shuffled as hashes;
their bytes are fetched only for recurring anchors, and only once per distinct section.

A skewed anchor, with too many distinct sections for one task, is searched recursively with longer
anchors. At the last level the anchor covers the whole string, so it has a single section.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    list_column,
    merge_spans,
)
from tillhouse.llm.batches import (
    Batches,
    Columns,
    batch_function,
    map_batches,
    map_partitions,
    taken,
    rebatch_by_group,
)
from tillhouse.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_texts,
    select_keyed_texts,
    read_corpus,
    unwrap_rows,
    join_document_results,
)
from tillhouse.llm.suffix_array import (
    Repeat,
    find_anchored_sections,
    find_maximal_repeats,
    may_contain_repeat,
)
from tillhouse.llm.texts import Texts
from tillhouse.llm.workspace import Store, workspace
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require_positive
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.storage.scratch import checkpoint

MIN_LENGTH = 200
SECTIONS_PER_ANCHOR = 10_000

_SECTION_KEY = ["anchor", "digest"]
_SECTION_SCHEMA = "anchor bigint, digest bigint"
_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"

# Maps a suffix array and its repeats to the start positions, lengths and repeat IDs to output.
_RepeatReporter = Callable[
    [Texts, np.ndarray, list[Repeat]], Iterator[tuple[np.ndarray, ...]]
]


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; return per-document removal counts and a digest of the rest."""
    return remove_repeated_passages(read_corpus(spark, source_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *aliased_columns(
            n_spans="bigint(size(removed_spans))", kept_sha256="sha2(kept_bytes, 256)"
        ),
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    sections_per_anchor: int = SECTIONS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte string that occurs more than once.

    All occurrences are removed, including those that overlap, share a document or appear in
    duplicate rows. Adds the original size ``n_bytes``, ``n_removed``, the merged ``removed_spans``
    and ``kept_bytes``. ``text`` is replaced by the kept bytes, with U+FFFD where a removal left
    invalid UTF-8; a null text stays null and counts as zero bytes. Texts are never truncated,
    other columns are preserved unless they share a name with an output column, and empty input
    gives empty output. ``sections_per_anchor`` limits task memory without affecting the result.
    """
    spark = documents.sparkSession
    with workspace(spark) as store:
        matches = _RepeatSearch(
            min_length, sections_per_anchor, _iter_covered_spans, store
        ).run(documents)
        spans = matches.groupBy(*KEY).agg(
            *aliased_columns(spans="collect_set(struct(start, length))")
        )
        removals = checkpoint(
            map_batches(spans, _merge_spans, f"{KEY_SCHEMA}, spans {_SPANS_TYPE}")
        )
    rows = with_expressions(
        join_document_results(documents, removals),
        spans="coalesce(spans, array())",
        affected="if(spans IS NULL, NULL, row.text)",
    )
    remove_spans_udf = batch_function(spark, _cut_out, "bytes binary")
    rows = with_expressions(
        rows.withColumn("rest", remove_spans_udf("affected", "spans")),
        kept="if(affected IS NULL, binary(row.text), rest.bytes)",
    )
    return unwrap_rows(
        rows,
        text="make_valid_utf8(string(kept))",
        n_bytes="coalesce(octet_length(row.text), 0L)",
        n_removed="aggregate(spans, 0L, (total, span) -> total + span.length)",
        removed_spans="spans",
        kept_bytes="coalesce(kept, X'')",
    )


def find_repeat_occurrences(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    sections_per_anchor: int = SECTIONS_PER_ANCHOR,
) -> DataFrame:
    """Return the maximal repeats as ``repeat_id``, ``length``, ``doc_id`` and byte ``start``.

    There is one row per occurrence, since a repeat can have any number of them. A maximal repeat
    cannot be extended in either direction without losing an occurrence or leaving its section, so
    one longer than a section appears as a chain of overlapping repeats. An occurrence can span two
    sections only in text that repeats within ``min_length`` bytes, in which case its parts are
    listed separately.
    """
    doc_ids = select_keyed_texts(documents, "doc_id").drop("text").distinct()
    with workspace(documents.sparkSession) as store:
        matches = _RepeatSearch(
            min_length, sections_per_anchor, _iter_occurrences, store
        ).run(documents)
        return checkpoint(
            matches.join(doc_ids, KEY).select("repeat_id", "length", "doc_id", "start")
        )


@dataclass(frozen=True)
class _RepeatSearch:
    min_length: int
    sections_per_anchor: int
    report: _RepeatReporter
    store: Store

    def run(self, documents: DataFrame) -> DataFrame:
        """Return the document key, ``start``, ``length`` and ``repeat_id`` of each reported match."""
        require_positive(
            min_length=self.min_length, sections_per_anchor=self.sections_per_anchor
        )
        length = self.min_length
        anchor_lengths = sorted({-(-length * 2 // 5), length - length // 12, length})
        return self._search(
            with_expressions(select_keyed_texts(documents), copies="1L"), anchor_lengths
        )

    def _search(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        anchor_length, *next_lengths = anchor_lengths
        sections = self._recurring_sections(texts, anchor_length)
        unique_sections = self.store(_deduplicate_sections(sections, texts))
        skewed_counts = (
            unique_sections.groupBy("anchor")
            .count()
            .filter(f"count > {self.sections_per_anchor}")
        )
        skewed_anchors = broadcast_if_small(skewed_counts.select("anchor"))
        if next_lengths and not skewed_anchors.isEmpty():
            skewed_texts = unique_sections.join(
                skewed_anchors, "anchor", "left_semi"
            ).toDF(*KEY, "copies", "text")
            skewed_matches = self._search(
                skewed_texts, next_lengths
            ).withColumnsRenamed(dict(zip(KEY, _SECTION_KEY)))
            matches = self._scan(
                unique_sections.join(skewed_anchors, "anchor", "left_anti")
            ).unionByName(skewed_matches)
        else:
            matches = self._scan(unique_sections)
        occurrences = sections.join(self.store(matches), _SECTION_KEY)
        return occurrences.selectExpr(
            *KEY, "origin + start AS start", "length", "repeat_id"
        )

    def _recurring_sections(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the sections whose anchor recurs or that may contain an internal repeat."""
        schema = f"{KEY_SCHEMA}, origin int, size int, {_SECTION_SCHEMA}, copies bigint, echoes int"
        with workspace(texts.sparkSession) as temp_store:
            sections = temp_store(
                map_batches(texts, _cut, schema, self.min_length, anchor_length)
            )
            anchor_counts = sections.groupBy("anchor").agg(
                *aliased_columns(seen="sum(copies + echoes)")
            )
            recurring_anchors = temp_store(
                anchor_counts.filter("seen > 1").select("anchor")
            ).hint("shuffle_hash")
            return self.store(sections.join(recurring_anchors, "anchor", "left_semi"))

    def _scan(self, unique_sections: DataFrame) -> DataFrame:
        schema = f"{_SECTION_SCHEMA}, start bigint, length bigint, repeat_id bigint"
        partitioned = unique_sections.repartition("anchor").sortWithinPartitions(
            "anchor"
        )
        return map_partitions(
            partitioned, _scan_suffixes, schema, self.min_length, self.report
        )


def _deduplicate_sections(sections: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct section, with its copy count and bytes."""
    representatives = sections.groupBy(*_SECTION_KEY).agg(
        *aliased_columns(
            copies="sum(copies)", place="min(struct(id_key, text_key, origin, size))"
        )
    )
    sections_by_text = representatives.groupBy("place.id_key", "place.text_key").agg(
        *aliased_columns(
            wanted="collect_list(struct(anchor, digest, copies, place.origin, place.size))"
        )
    )
    schema = f"{_SECTION_SCHEMA}, copies bigint, text binary"
    return map_batches(join_texts(sections_by_text, texts), _slice_sections, schema)


def _compute_digests(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64).view(np.int64)


def _cut(batch: pa.RecordBatch, min_length: int, anchor_length: int) -> Columns:
    texts = Texts.of(batch["text"])
    starts, ends, anchors = find_anchored_sections(texts, min_length, anchor_length)
    row_indices = texts.owners(starts)
    sections = texts.slices(starts, ends)
    return taken(batch, row_indices, *KEY, "copies") | {
        "origin": starts - texts.bounds[row_indices],
        "size": ends - starts,
        "anchor": anchors,
        "digest": _compute_digests(sections),
        "echoes": np.array(
            [may_contain_repeat(section, min_length) for section in sections], np.int32
        ),
    }


def _slice_sections(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    sections = batch["wanted"].flatten()
    row_indices = batch["wanted"].value_parent_indices().to_numpy()
    starts = texts.bounds[row_indices] + sections.field("origin").to_numpy()
    contents = texts.slices(starts, starts + sections.field("size").to_numpy())
    return {name: sections.field(name) for name in (*_SECTION_KEY, "copies")} | {
        "text": contents
    }


def _scan_suffixes(
    batches: Batches, min_length: int, report: _RepeatReporter
) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "anchor"):
        sections = Texts.of(batch["text"])
        suffixes, repeats = find_maximal_repeats(
            sections, batch["copies"].to_numpy() > 1, min_length
        )
        for starts, lengths, repeat_ids in report(sections, suffixes, repeats):
            row_indices = sections.owners(starts)
            matches = {
                "start": starts - sections.bounds[row_indices],
                "length": lengths,
                "repeat_id": repeat_ids,
            }
            yield taken(batch, row_indices, *_SECTION_KEY) | matches


def _iter_occurrences(
    sections: Texts, suffixes: np.ndarray, repeats: list[Repeat]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield all repeat occurrences, batched by length so no batch exceeds the suffix count."""
    lengths, firsts, ends = np.array(repeats, np.int64).reshape(-1, 3).T
    repeat_ids = _compute_digests(
        sections.slices(suffixes[firsts], suffixes[firsts] + lengths)
    )
    for length in np.unique(lengths):
        mask = lengths == length
        groups = [
            np.unique(suffixes[first:end])
            for first, end in zip(firsts[mask], ends[mask])
        ]
        starts = np.concatenate(groups)
        yield starts, np.full(len(starts), length), np.repeat(
            repeat_ids[mask], list(map(len, groups))
        )


def _iter_covered_spans(
    sections: Texts, suffixes: np.ndarray, repeats: list[Repeat]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the merged spans of each section that are covered by any repeat."""
    max_lengths = np.zeros(len(suffixes), np.int64)
    for length, first, end in reversed(repeats):
        max_lengths[first:end] = length
    starts = suffixes[max_lengths > 0]
    max_lengths = max_lengths[max_lengths > 0]
    _, starts, ends = merge_spans(sections.owners(starts), starts, starts + max_lengths)
    yield starts, ends - starts, np.zeros(len(starts), np.int64)


def _flatten_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, lengths = (field.to_numpy() for field in column.flatten().flatten())
    return column.value_parent_indices().to_numpy(), starts, starts + lengths


def _merge_spans(batch: pa.RecordBatch) -> Columns:
    row_indices, starts, ends = merge_spans(*_flatten_spans(batch["spans"]))
    spans = pa.StructArray.from_arrays([starts, ends - starts], ["start", "length"])
    offsets = row_indices.searchsorted(np.arange(len(batch) + 1))
    return {name: batch[name] for name in KEY} | {"spans": list_column(spans, offsets)}


def _cut_out(column: pa.Array, spans: pa.Array) -> Columns:
    texts = Texts.of(column)
    row_indices, starts, ends = _flatten_spans(spans)
    starts = starts + texts.bounds[row_indices]
    ends = ends + texts.bounds[row_indices]
    kept_bytes = b"".join(
        texts.slices(np.append(0, ends), np.append(starts, len(texts.data)))
    )
    removed_before = sizes_to_offsets(ends - starts)[starts.searchsorted(texts.bounds)]
    return {"bytes": binary_column(kept_bytes, texts.bounds - removed_before)}
