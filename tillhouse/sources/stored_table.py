"""Versioned Parquet tables whose update cost scales with the size of the change."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import with_expressions, create_empty_df, union_by_name
from tillhouse.operators.guards import require
from tillhouse.operators.joins import prepare_lookup_with_stats
from tillhouse.storage import files
from tillhouse.storage.scratch import observe

ROWS_PER_BUCKET = 2**20
KEPT_VERSIONS = 10

Audit = Callable[[DataFrame], None]


class _Segment(NamedTuple):
    name: str
    rows: int
    buckets: int


class VersionedTable:
    """A Parquet table with atomic commits to support merges.

    An update writes only the changed keys to a new segment folder, then records the active
    segments in a small commit file. A job that fails before committing leaves the table unchanged.
    A segment is compacted into its predecessor once it reaches half the predecessor's size, so
    there are few segments and large ones are rarely rewritten. Large segments are bucketed by key
    hash, so lookups can skip files.

    Read a table with :func:`read_versioned_table`. Only one writer at a time is supported. A writer
    deletes the segments it created once they have been unreferenced for ``KEPT_VERSIONS`` commits.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        """Open the table at its latest ``version``, which is -1 for a new table."""
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._last_needed: dict[str, int] = {}
        self._adopt(_read_last_commit(spark, path))

    def rewind(self, version: int) -> None:
        """Roll back to the last commit before ``version`` so that version can be rewritten."""
        if self.version >= version:
            self._adopt(_read_last_commit(self._spark, self._path, before=version))

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._visible(self._segments)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching ``keys_df`` on all its columns, which must include the key."""
        buckets = max((segment.buckets for segment in self._segments), default=1)
        keys_df, stats = prepare_lookup_with_stats(
            keys_df, buckets=f"collect_set({self._bucket(buckets)})"
        )
        return self._visible(self._segments, stats["buckets"]).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def write(
        self,
        rows: DataFrame,
        version: int,
        note: Any = None,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, storing ``note`` as commit metadata.

        ``audit`` receives the written rows and can raise to abort the commit.
        """
        self._extend([], rows, version, note, audit)

    def upsert(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        version: int,
        note: Any = None,
        audit: Audit | None = None,
    ) -> None:
        """Like :meth:`write`, but only for the keys in ``keys_df``. Keys with no rows are deleted."""
        changes_df = (
            union_by_name([rows, with_expressions(keys_df, _is_mark="true")])
            if self._segments
            else rows
        )
        self._extend(self._segments, changes_df, version, note, audit)

    def _combined(self, older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
        return older_df.join(newer_df, self._key, "left_anti").unionByName(newer_df)

    def _bucket(self, buckets: int) -> str:
        return f"pmod(xxhash64({', '.join(self._key)}), {buckets})"

    def _folder(self, name: str) -> str:
        return files.join(self._path, "_segments", name)

    def _stored(
        self, segments: Sequence[_Segment], buckets: list[int] | None = None
    ) -> DataFrame:
        """Read and merge segments, including tombstones. All bucket counts are powers of two."""
        schema = f"{self._schema}, _is_mark boolean"
        segment_dfs = []
        for name, _, num_buckets in segments:
            bucket_ids = (
                range(num_buckets)
                if buckets is None
                else {bucket % num_buckets for bucket in buckets}
            )
            existing_partitions = set(
                files.list_children(self._spark, self._folder(name))
            )
            partitions = sorted(
                existing_partitions & {f"bucket={bucket}" for bucket in bucket_ids}
            )
            if paths := [
                files.join(self._folder(name), partition) for partition in partitions
            ]:
                segment_dfs.append(self._spark.read.schema(schema).parquet(*paths))
        if not segment_dfs:
            return create_empty_df(self._spark, schema)
        return reduce(self._combined, segment_dfs).select(segment_dfs[0].columns)

    def _visible(
        self, segments: Sequence[_Segment], buckets: list[int] | None = None
    ) -> DataFrame:
        return (
            self._stored(segments, buckets).filter("_is_mark IS NULL").drop("_is_mark")
        )

    def _extend(
        self,
        kept: list[_Segment],
        rows: DataFrame,
        version: int,
        note: Any,
        audit: Audit | None,
    ) -> None:
        kept, pending = list(kept), [self._write_segment(rows, version, buckets=1)]
        row_count = pending[0].rows
        while kept and kept[-1].rows <= 2 * row_count:
            pending.insert(0, kept.pop())
            row_count += pending[0].rows
        if len(pending) > 1 or row_count > ROWS_PER_BUCKET:
            rows = self._stored(pending) if kept else self._visible(pending)
            buckets = 2 ** ((row_count - 1) // ROWS_PER_BUCKET).bit_length()
            pending = [self._write_segment(rows, version, buckets, regroup=True)]
        segments = [segment for segment in kept + pending if segment.rows]
        if audit:
            audit(self._visible(segments))
        self._commit({"version": version, "note": note, "segments": segments})

    def _write_segment(
        self, rows: DataFrame, version: int, buckets: int, regroup: bool = False
    ) -> _Segment:
        name = f"{version:012d}-{uuid.uuid4().hex}"
        self._last_needed[name] = version
        empty_df = self._stored([])
        bucketed_df = with_expressions(
            union_by_name([empty_df, rows]).to(empty_df.schema),
            bucket=self._bucket(buckets),
        )
        if regroup:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        bucketed_df, observation = observe(bucketed_df, size="count(*)")
        bucketed_df.write.parquet(self._folder(name), partitionBy="bucket")
        return _Segment(name, observation.get["size"], buckets)

    def _commit(self, commit: dict[str, Any]) -> None:
        path = files.join(self._path, "_commits", f"{commit['version']:012d}.json")
        files.write_json(
            self._spark, path, commit | {"schema": self._schema, "key": self._key}
        )
        self._adopt(commit)
        for name in self._last_needed.keys() & {
            segment.name for segment in self._segments
        }:
            self._last_needed[name] = self.version
        for name, version in list(self._last_needed.items()):
            if version <= self.version - KEPT_VERSIONS:
                files.delete_owned_folder(self._spark, self._folder(name))
                del self._last_needed[name]

    def _adopt(self, commit: dict[str, Any]) -> None:
        self.version, self.note = commit.get("version", -1), commit.get("note")
        self._segments = [_Segment(*segment) for segment in commit.get("segments", ())]


class AppendOnlyTable(VersionedTable):
    """A versioned table for append-only data."""

    def append(self, rows: DataFrame, version: int) -> None:
        """Append the rows without deduplicating by key."""
        self._extend(self._segments, rows, version, None, None)

    def _combined(self, older_df: DataFrame, newer_df: DataFrame) -> DataFrame:
        return older_df.unionByName(newer_df)


def read_versioned_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``, which cannot be read as plain Parquet."""
    commit = _read_last_commit(spark, path)
    require(bool(commit), f"{path} holds no stored table")
    return VersionedTable(spark, path, commit["schema"], commit["key"]).read()


def _read_last_commit(
    spark: SparkSession, path: str, before: float = float("inf")
) -> dict[str, Any]:
    folder = files.join(path, "_commits")
    names = reversed(files.list_children(spark, folder))
    commits = filter(
        None, (files.read_json(spark, files.join(folder, name)) for name in names)
    )
    return next((commit for commit in commits if commit["version"] < before), {})
