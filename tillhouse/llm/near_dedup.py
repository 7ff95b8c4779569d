"""Groups near-duplicate documents by word-shingle similarity and keeps one per group.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a MinHash
bucket are compared only with its centre (the node with the lowest id), so the number of comparisons
is linear in the bucket size. Every edge is verified against the full shingle sets.

This star topology can miss an edge between two members that are both dissimilar to the centre.
Members of buckets that still span several components therefore go through an exact prefix filter
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), which only generates
candidate pairs across components.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.llm.arrays import sizes_to_offsets, list_column
from tillhouse.llm.batches import Columns, map_batches, taken
from tillhouse.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_texts,
    wrap_with_keys,
    select_keyed_texts,
    read_corpus,
    unwrap_rows,
)
from tillhouse.llm.groups import (
    merge_components,
    assign_node_ids,
    with_component,
    with_representative,
)
from tillhouse.llm.minhash import (
    SHINGLE_WORDS,
    band_buckets,
    shingle_sets,
    compute_signatures,
)
from tillhouse.llm.texts import Texts
from tillhouse.llm.workspace import Store, workspace
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require_positive
from tillhouse.storage.scratch import checkpoint

SIMILARITY_THRESHOLD = 0.8

# Maximum probability that a pair at the threshold shares no bucket; sets the number of bands.
_MISS_PROBABILITY = 1e-5
_BINS_PER_BAND = 7

_IS_CANDIDATE_PAIR = (
    "component <> other.component AND size <= other.reach AND other.size <= reach"
)
_PAIR_COLUMNS = (
    "node",
    "component",
    "other.node AS partner",
    "other.component AS side",
)


def near_duplicates(
    spark: SparkSession, source_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return group_near_duplicates(read_corpus(spark, source_dir), similarity)


def group_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``component_id`` is the lowest id in the connected component, and is null only if all its ids
    are null. ``kept`` is true if it equals the row's own id. Texts that are null or have no words
    are never linked, and texts are never truncated. Duplicate rows get the same result. Empty input
    produces empty output.
    """
    return _with_representatives(documents, similarity, shingle_words).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one unchanged row (lowest id) per group from :func:`group_near_duplicates`."""
    grouped = _with_representatives(documents, similarity, shingle_words)
    duplicates = grouped.filter(
        "id_key <> leader.id_key OR text_key <> leader.text_key"
    )
    duplicate_keys = duplicates.select(*KEY).distinct()
    return unwrap_rows(
        wrap_with_keys(documents)
        .dropDuplicates(KEY)
        .join(duplicate_keys, KEY, "left_anti")
    )


def _with_representatives(
    documents: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Return each row's key, id and shingle count, plus its group representative's key and id."""
    require_positive(shingle_words=shingle_words)
    if not 0.5 <= similarity < 1:
        raise ValueError(
            f"similarity must be at least 0.5 and below 1, not {similarity}"
        )
    bands = math.ceil(
        math.log(_MISS_PROBABILITY) / math.log(1 - similarity**_BINS_PER_BAND)
    )
    schema = f"{KEY_SCHEMA}, doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    texts = select_keyed_texts(documents, "doc_id")
    doc_key_expr = "struct(id_key, text_key, doc_id)"
    with workspace(documents.sparkSession) as store:
        sketches = store(map_batches(texts, _sketch, schema, shingle_words, bands))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        nodes = assign_node_ids(
            by_digest.agg(
                *aliased_columns(
                    first=f"min({doc_key_expr})", buckets="any_value(buckets)"
                )
            ),
            store,
        )
        members = _bucket_members(nodes, store)
        candidates = nodes.join(members, "node", "left_semi").select("first.*", "node")
        candidate_texts = join_texts(candidates, texts).select("node", "text")
        sets = map_batches(
            candidate_texts,
            _shingles,
            "node bigint, shingles array<bigint>",
            shingle_words,
        )
        components = _SimilarityLinker(
            store(sets), Fraction(str(similarity)), store
        ).components(members)
        representatives = with_representative(
            nodes.select("node", "digest", "first"), components
        )
        joined = sketches.join(
            representatives.select("digest", "leader"), "digest", "left"
        )
        return checkpoint(
            joined.select(
                *KEY,
                "doc_id",
                "n_shingles",
                *aliased_columns(leader=f"coalesce(leader, {doc_key_expr})"),
            )
        )


def _bucket_members(nodes: DataFrame, store: Store) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centre`` for every member of a non-singleton bucket."""
    members = nodes.selectExpr("explode(buckets) AS bucket", "node")
    buckets = members.groupBy("bucket").agg(
        *aliased_columns(centre="min(node)", size="count(*)")
    )
    centres = store(buckets.filter("size > 1").drop("size"))
    return store(members.join(centres.hint("shuffle_hash"), "bucket"))


@dataclass(frozen=True)
class _SimilarityLinker:
    sets: DataFrame
    threshold: Fraction
    store: Store

    def components(self, members: DataFrame) -> DataFrame:
        """Return the same connected components as an all-pairs comparison within each bucket."""
        non_centres = members.filter("node <> centre")
        centre_pairs = non_centres.selectExpr("node", "centre AS partner").distinct()
        components = connected_components(self._confirmed(centre_pairs))
        labelled = with_component(non_centres, components)
        buckets = labelled.groupBy("bucket").agg(
            *aliased_columns(is_mixed="min(component) < max(component)")
        )
        unresolved_buckets = self.store(buckets.filter("is_mixed"))
        if unresolved_buckets.isEmpty():
            return components
        prefixes = self._prefixes(
            non_centres.join(unresolved_buckets, "bucket", "left_semi")
        )
        for generate_candidates in (_hub_candidate_pairs, _remaining_candidate_pairs):
            pairs = self.store(
                generate_candidates(
                    self.store(with_component(prefixes, components))
                ).distinct()
            )
            if not pairs.isEmpty() and not (edges := self._confirmed(pairs)).isEmpty():
                components = self.store(
                    merge_components(components, edges.select("component", "side"))
                )
        return components

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Keep the ``node``/``partner`` pairs whose exact Jaccard similarity meets the threshold."""
        joined = pairs.join(self.sets.toDF("partner", "others"), "partner").join(
            self.sets, "node"
        )
        return self.store(
            map_batches(joined, _similar_pairs, pairs.schema.toDDL(), self.threshold)
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return each node's prefix: shingles that could be the rarest shared with a near duplicate.

        If a shingle is the rarest one shared, the overlap is limited to it and the more frequent
        shingles. This bound gives its ``reach``: the largest set size that could meet the threshold.
        """
        entries = self.sets.join(nodes, "node", "left_semi").selectExpr(
            "node", "bigint(size(shingles)) AS size", "shingles"
        )
        entries = entries.selectExpr("node", "size", "explode(shingles) AS shingle")
        shared_shingles = self.store(
            entries.groupBy("shingle").count().filter("count > 1")
        )
        overlap_expr = (
            "bigint(row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle))"
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        ranked = with_expressions(
            entries.join(shared_shingles.hint("shuffle_hash"), "shingle"),
            overlap=overlap_expr,
        )
        max_size_expr = (
            f"overlap * {numerator + denominator} DIV {numerator} - size AS reach"
        )
        prefixes = ranked.filter(f"overlap * {denominator} >= size * {numerator}")
        return self.store(prefixes.selectExpr("shingle", "node", "size", max_size_expr))


def _filter_index_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep the few entries with ``reach >= size``, which the smaller set of a pair must satisfy."""
    other_expr = "struct(reach - size AS slack, node, component, size, reach) AS other"
    return prefixes.filter("reach >= size").selectExpr(
        "shingle", "component AS side", other_expr
    )


def _hub_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair nodes with each shingle's hub: the node with the most slack (least unique text)."""
    hubs = (
        _filter_index_prefixes(prefixes)
        .groupBy("shingle")
        .agg(*aliased_columns(other="max(other)"))
    )
    pairs = prefixes.join(hubs.hint("rebalance"), "shingle").filter(_IS_CANDIDATE_PAIR)
    return pairs.selectExpr(*_PAIR_COLUMNS)


def _remaining_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all cross-component pairs that pass the filter, pruning whole components first."""
    index_prefixes = _filter_index_prefixes(prefixes)
    bounds_expr = (
        "struct(side AS component, min(other.size) AS size, max(other.reach) AS reach)"
    )
    bounds = (
        index_prefixes.groupBy("shingle", "side")
        .agg(*aliased_columns(other=bounds_expr))
        .hint("rebalance")
    )
    candidates = (
        prefixes.join(bounds, "shingle").filter(_IS_CANDIDATE_PAIR).drop("other")
    )
    pairs = candidates.join(index_prefixes, ["shingle", "side"]).filter(
        _IS_CANDIDATE_PAIR
    )
    return pairs.selectExpr(*_PAIR_COLUMNS)


def _sketch(batch: pa.RecordBatch, shingle_words: int, bands: int) -> Columns:
    hashes, offsets = shingle_sets(Texts.of(batch["text"]), shingle_words)
    buckets = band_buckets(
        compute_signatures(hashes, offsets, bands * _BINS_PER_BAND), bands
    )
    return {name: batch[name] for name in (*KEY, "doc_id")} | {
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(text_hashes)
            for text_hashes in np.split(hashes, offsets[1:-1])
        ],
        "buckets": list_column(buckets.ravel(), np.arange(len(offsets)) * bands),
    }


def _shingles(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    hashes, offsets = shingle_sets(Texts.of(batch["text"]), shingle_words)
    return {
        "node": batch["node"],
        "shingles": list_column(hashes.view(np.int64), offsets),
    }


def _similar_pairs(batch: pa.RecordBatch, threshold: Fraction) -> Columns:
    def split_list_column(column: pa.Array) -> list[np.ndarray]:
        offsets = sizes_to_offsets(column.value_lengths().to_numpy())
        return np.split(column.flatten().to_numpy(), offsets[1:-1])

    numerator, denominator = threshold.as_integer_ratio()
    is_similar = []
    for left, right in zip(
        split_list_column(batch["shingles"]), split_list_column(batch["others"])
    ):
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        is_similar.append(
            overlap * denominator >= (len(left) + len(right) - overlap) * numerator
        )
    return taken(batch, np.flatnonzero(is_similar), *batch.schema.names)
