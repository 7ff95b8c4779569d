"""Group near-duplicate embeddings by cosine similarity and keep one per group.

Unit vectors are bucketed with locality-sensitive hashing (LSH), using quantised Gaussian
projections in several hash tables. Oversized buckets are split into tiles of bounded size. A task
computes exact cosine similarities within a tile and emits at most one row per vector, never pairs.

Identical vectors are first deduplicated into one node. A large cluster of nearly identical vectors
becomes a clique: by the triangle inequality, all vectors within half the threshold angle of its
centroid are linked, so they are only compared with vectors outside the clique.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from tillhouse.functions import aliased_columns
from tillhouse.llm.arrays import list_column, run_starts
from tillhouse.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    taken,
    rebatch_by_group,
)
from tillhouse.llm.corpus import read_corpus, unwrap_rows, wrap_rows
from tillhouse.llm.groups import assign_node_ids, with_representative
from tillhouse.llm.vector_hashing import (
    HashFamily,
    as_matrix,
    label_components,
    normalize_vectors,
)
from tillhouse.llm.workspace import Store, workspace
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import with_expressions, union_by_name
from tillhouse.operators.guards import require_positive
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.storage.scratch import checkpoint

MIN_COSINE = 0.9
BLOCK_SIZE = 1024

# Each hash table adds a copy of the vectors to the shuffle, so limit the tables searched per pass.
_TABLES_PER_PASS = 12

# Only this many of the largest buckets are clique candidates; the rest are compared tile by tile.
_MAX_CLIQUES = 256

_VECTOR_KEY = {"high": "xxhash64(1, embedding)", "low": "xxhash64(2, embedding)"}
_IS_FINITE_NONZERO = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) "
    "AND exists(embedding, x -> x <> 0)"
)


def near_duplicate_embeddings(
    spark: SparkSession, source_dir: str, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return each vector's near-duplicate count, component id and keep flag."""
    grouped = group_embeddings(read_corpus(spark, source_dir, "embeddings"), min_cosine)
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def group_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_probability: float = 1e-4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with a ``vec_id`` and ``embedding``.

    Rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``miss_probability`` is the false-negative rate for pairs exactly at the threshold; it is much
    lower for more similar pairs. ``block_size`` bounds the memory used per task.

    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. A row is ``kept`` if its id equals ``component_id``. Duplicate rows are linked to each
    other. Vectors that are null, empty or zero, or contain a null or non-finite element, have no
    links. Vectors of different dimensions are never linked.

    Other columns pass through unless they share a name with a result column. Empty input produces
    empty output.
    """
    require_positive(block_size=block_size)
    if not (0 < min_cosine < 1 and 0 < miss_probability < 1):
        raise ValueError("min_cosine and miss_probability must lie between 0 and 1")
    vector_key = {
        name: f"if({_IS_FINITE_NONZERO}, {expr}, NULL)"
        for name, expr in _VECTOR_KEY.items()
    }
    wrapped = wrap_rows(vectors, **vector_key)
    by_vector = wrapped.filter("high IS NOT NULL").groupBy(*vector_key)
    aggregations = aliased_columns(
        vector="any_value(row.embedding)", copies="count(*)", first="min(row.vec_id)"
    )
    with workspace(vectors.sparkSession) as store:
        nodes = assign_node_ids(by_vector.agg(*aggregations), store)
        family = HashFamily.tuned(nodes.count(), min_cosine, miss_probability)
        points = _with_cliques(nodes, family, block_size, store)
        tables = range(family.tables)
        passes = [
            tables[start : start + _TABLES_PER_PASS]
            for start in tables[::_TABLES_PER_PASS]
        ]
        pass_results = [
            store(_search(points, family, pass_tables, block_size))
            for pass_tables in passes
        ]
        matches = union_by_name([_links_within_cliques(points), *pass_results])
        degrees = matches.groupBy("node").agg(*aliased_columns(links="sum(links)"))
        nodes_with_degrees = nodes.drop("vector").join(degrees, "node", "left")
        grouped = with_representative(
            nodes_with_degrees, connected_components(matches.select("node", "root"))
        )
        link_count = "copies - 1 + coalesce(links, 0) AS links"
        duplicates = checkpoint(
            grouped.selectExpr(*vector_key, link_count, "leader").filter("links > 0")
        )
    representative_id = "bigint(if(links IS NULL, row.vec_id, leader))"
    return unwrap_rows(
        wrapped.join(duplicates, list(vector_key), "left"),
        n_links="coalesce(links, 0)",
        component_id=representative_id,
        kept=f"row.vec_id <=> {representative_id}",
    )


def _with_cliques(
    nodes: DataFrame, family: HashFamily, block_size: int, store: Store
) -> DataFrame:
    """Add a ``clique`` column: a negative id for clique members, otherwise the node id.

    Cliques form around the centroids of oversized buckets in the first hash table.
    """
    points = nodes.selectExpr("node", "copies", "vector", "node AS clique")
    bucketed = _assign_buckets(points, family, range(1))
    oversized_buckets = (
        bucketed.groupBy("bucket").count().filter(f"count > {block_size}")
    )
    largest_buckets = oversized_buckets.orderBy(desc("count"), "bucket").take(
        _MAX_CLIQUES
    )
    if not largest_buckets:
        return points
    scale = "array_max(transform(vector, x -> abs(x))) AS scale"
    centres_by_bucket = dict(
        bucketed.filter(col("bucket").isin([row.bucket for row in largest_buckets]))
        .selectExpr("bucket", "vector", scale)
        .selectExpr("bucket", "scale", "posexplode(vector)")
        .groupBy("bucket", "pos")
        .agg(*aliased_columns(mean="avg(col / scale)"))
        .groupBy("bucket")
        .agg(
            *aliased_columns(centre="array_sort(collect_list(struct(pos, mean))).mean")
        )
        .collect()
    )
    centres = [np.array(centres_by_bucket[row.bucket]) for row in largest_buckets]
    schema = points.schema.toDDL()
    return store(
        map_partitions(points, _join_cliques, schema, centres, family.min_cosine)
    )


def _links_within_cliques(points: DataFrame) -> DataFrame:
    members = points.filter("clique < 0")
    cliques = members.groupBy("clique").agg(
        *aliased_columns(size="sum(copies)", root="min(node)")
    )
    joined = members.join(broadcast(cliques), "clique")
    return joined.selectExpr("node", "size - copies AS links", "root")


def _assign_buckets(points: DataFrame, family: HashFamily, tables: range) -> DataFrame:
    schema = f"{points.schema.toDDL()}, buckets array<bigint>"
    hashed = map_partitions(points, _hash_vectors, schema, family, tables)
    return hashed.selectExpr(*points.columns, "posexplode(buckets) AS (number, bucket)")


def _search(
    points: DataFrame, family: HashFamily, tables: range, block_size: int
) -> DataFrame:
    """Return the count of newly linked rows and the minimum reachable node id, per node and tile.

    A tile is a pair of blocks. The blocks of a bucket's largest clique (``core``) are numbered
    after the remaining (``loose``) blocks and are paired only with those.
    """
    bucketed = _assign_buckets(points, family, tables)
    group_counts = bucketed.groupBy(
        "bucket", *aliased_columns(part="if(clique < 0, clique, NULL)")
    ).count()
    clique_size = "if(part IS NULL, 0, count)"
    block_layout = aliased_columns(
        core=f"max_by(part, {clique_size})",
        core_blocks=f"ceil(max({clique_size}) / {block_size})",
        loose=f"greatest(ceil((sum(count) - max({clique_size})) / {block_size}), 1)",
    )
    split_buckets = broadcast_if_small(
        group_counts.groupBy("bucket")
        .agg(*block_layout)
        .filter("loose + core_blocks > 1")
    )
    blocked = with_expressions(
        bucketed.join(split_buckets, "bucket", "left").fillna(
            {"loose": 1, "core_blocks": 0}
        ),
        block="if(clique = core, loose + pmod(hash(node), core_blocks), pmod(hash(node), loose))",
        partners="if(clique = core, loose, loose + core_blocks)",
    )
    tiled = with_expressions(
        blocked, other="explode(sequence(0, partners - 1))"
    ).select(
        *points.columns,
        *aliased_columns(
            tile="xxhash64(bucket, least(block, other), greatest(block, other))",
            side="int(sign(block - other))",
            table=f"number + {tables.start}",
        ),
    )
    ordered = tiled.repartition("tile").sortWithinPartitions("tile")
    return map_partitions(
        ordered, _check_tiles, "node bigint, links bigint, root bigint", family
    )


def _group_by_dimension(
    batches: Batches,
) -> Iterator[tuple[dict[str, pa.Array], np.ndarray]]:
    """Split each batch by vector dimension and yield each group's columns and vector matrix."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            points = taken(
                batch, np.flatnonzero(dimensions == dimension), *batch.schema.names
            )
            yield points, as_matrix(points["vector"])


def _hash_vectors(
    batches: Batches, family: HashFamily, tables: range
) -> Iterator[Columns]:
    for points, vectors in _group_by_dimension(batches):
        offsets = np.arange(len(vectors) + 1) * len(tables)
        yield points | {
            "buckets": list_column(family.buckets(vectors, tables).ravel(), offsets)
        }


def _join_cliques(
    batches: Batches, centres: Sequence[np.ndarray], min_cosine: float
) -> Iterator[Columns]:
    # Cosine of half the threshold angle, plus a margin well above any rounding error.
    clique_threshold = math.sqrt((1 + min_cosine) / 2) + 1e-9
    for points, vectors in _group_by_dimension(batches):
        cliques = points["clique"].to_numpy().copy()
        unit_vectors = normalize_vectors(vectors)
        for clique_number, centre in enumerate(centres, start=1):
            if len(centre) == vectors.shape[1]:
                is_near = unit_vectors @ centre > clique_threshold * np.linalg.norm(
                    centre
                )
                cliques[is_near & (cliques >= 0)] = -clique_number
        yield points | {"clique": cliques}


def _check_tiles(batches: Batches, family: HashFamily) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "tile"):
        nodes, copies, cliques, tiles, sides, tables = (
            batch[name].to_numpy()
            for name in ("node", "copies", "clique", "tile", "side", "table")
        )
        degrees = np.zeros(len(batch), np.int64)
        roots = nodes.copy()
        for start, end in pairwise([*run_starts(tiles).tolist(), len(batch)]):
            if end - start < 2:
                continue
            tile = slice(start, end)
            vectors = as_matrix(batch["vector"][tile])
            left, right = family.new_links(
                vectors, sides[tile], cliques[tile], int(tables[start])
            )
            if len(left):
                left, right = np.append(left, right), np.append(right, left)
                np.add.at(degrees[tile], left, copies[tile][right])
                roots[tile] = label_components(nodes[tile], left, right)
        yield {
            "node": nodes[degrees > 0],
            "links": degrees[degrees > 0],
            "root": roots[degrees > 0],
        }
