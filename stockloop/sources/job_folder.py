"""Versioned storage for job output, with atomic commits across multiple Parquet tables.

A commit writes its tables to a staging directory and renames it to ``version=<n>``::

    <root>/version=0/table=store_stock/part-*.parquet
    <root>/version=1/table=daily_totals/business_day=2024-02-15/part-*.parquet

Nothing is overwritten or deleted, so an interrupted job leaves every table unchanged. Like Spark's
streaming checkpoints, this requires atomic renames. Updates use optimistic concurrency control: a
job picks its target version before reading, so if two jobs overlap, the later commit fails and
that job is retried.
"""

from __future__ import annotations

import contextlib
import copy
import functools
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloop.session import scratch_path
from stockloop.sources.filesystem import FileSystem
from stockloop.sources.tables import stream_parquet

# An empty partitioned table has no Parquet file to infer the schema from.
_SCHEMA_FILE = "_schema.json"
# Compact a table into a full snapshot after this many change sets to keep reads cheap.
CHANGE_SETS = 50
# Also compact once the change sets exceed both the snapshot size and this many bytes.
CHANGE_BYTES = 2**20


class CommitConflict(FileExistsError):
    """Raised when another writer has already committed the target version."""


@dataclass(frozen=True)
class Partitioned:
    """Rows to write partitioned by a date or integer ``column``.

    Values in ``replaces`` get a directory even if they have no rows, which clears that partition.
    """

    rows: DataFrame
    column: str
    replaces: Sequence[object] = ()


Tables = Mapping[str, DataFrame | Partitioned]


class JobFolder:
    """Versioned tables under ``root``. Reads return None for a table that was never committed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._seen: list[int] = []
        self._claimed: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> JobFolder:
        """Return a new, empty job folder in the cluster's shared checkpoint directory."""
        return cls(spark, scratch_path(spark, label))

    def path(self, name: str) -> str:
        """Return a path under the root, for checkpoints, streaming sinks and sub-jobs."""
        return f"{self.root}/{name}"

    def versions(self) -> list[int]:
        """Return the committed versions in order. The directory listing is cached."""
        versions = [*self._seen] or [
            _parse_version(path) for path in self._in_commit_order("version=*")
        ]
        while versions and self._files.exists(self.path(f"version={versions[-1] + 1}")):
            versions.append(versions[-1] + 1)
        self._seen = versions
        return versions

    def as_of_now(self) -> JobFolder:
        """Return a copy whose ``commit`` fails if another commit has been made since this call."""
        pinned = copy.copy(self)
        pinned._claimed = self._next_version()
        return pinned

    def commit(self, tables: Tables, metadata: Mapping[str, str] | None = None) -> None:
        """Write ``tables`` in parallel and publish them with any ``metadata`` as a new version."""
        version = self._next_version() if self._claimed is None else self._claimed
        staging_path = self.path(f"_staging/_{uuid.uuid4().hex}")
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self._write),
                    table,
                    f"{staging_path}/table={name}",
                )
                for name, table in tables.items()
            ]
        for future in futures:
            future.result()
        for name, text in (metadata or {}).items():
            self._files.write_text(f"{staging_path}/{name}", text)
        try:
            self._files.rename(staging_path, self.path(f"version={version}"))
        except FileExistsError as exc:
            raise CommitConflict(*exc.args) from None

    def commit_batch(
        self, writer_id: str, batch_id: int, build: Callable[[], Tables]
    ) -> bool:
        """Commit ``build()`` unless ``writer_id`` has already reached ``batch_id``.

        Returns whether a commit was made. On conflict, the batch is rebuilt from the new state.
        """

        @retried_on_conflict
        def try_commit(folder: JobFolder) -> bool:
            if is_new_batch := folder.last_batch(writer_id) < batch_id:
                folder.commit(build(), {f"_batch-{writer_id}": str(batch_id)})
            return is_new_batch

        return try_commit(self)

    def last_batch(self, writer_id: str) -> int:
        """Return the last batch ID committed by ``writer_id``, or -1 if there is none."""
        marker_path = self._newest(f"_batch-{writer_id}")
        return int(self._files.read_text(marker_path)) if marker_path else -1

    def changes(
        self, name: str, table: DataFrame, updates_df: DataFrame, key: list[str]
    ) -> Tables:
        """Return the tables to commit to upsert ``updates_df`` into table ``name``.

        ``table`` is the current ``latest(name)``. Usually only the changed rows are written, so
        the cost of a commit scales with the batch size.
        """
        snapshot_path = self._newest(f"table={name}")
        if not snapshot_path or self._is_outgrown(
            snapshot_path, self._change_sets(name, snapshot_path)
        ):
            return {name: _upsert(table, updates_df, key)}
        return {f"{name}_changes": updates_df.withColumn("_key", F.struct(*key))}

    def seed(self, name: str, build: Callable[[], Tables]) -> DataFrame:
        """Commit ``build()`` only if table ``name`` is missing or empty; return the stored rows."""
        existing_df = self.latest(name)
        if existing_df is not None and not existing_df.isEmpty():
            return existing_df
        self.commit(build())
        return self.latest(name)

    def latest(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """Return the latest snapshot with later change sets applied, or ``default`` if missing."""
        snapshot_path = self._newest(f"table={name}")
        if not snapshot_path:
            return default
        snapshot_df = self._read(name, [snapshot_path])
        change_sets = self._change_sets(name, snapshot_path)
        if not change_sets:
            return snapshot_df
        changes_df = self._read_versions(f"{name}_changes", change_sets)
        is_latest = F.col("version") == F.max("version").over(
            Window.partitionBy("_key")
        )
        updates_df = (
            changes_df.withColumn("_newest", is_latest)
            .filter("_newest")
            .select(*snapshot_df.columns)
        )
        return _upsert(
            snapshot_df, updates_df, changes_df.schema["_key"].dataType.names
        )

    def history(self, name: str) -> DataFrame | None:
        """Read an append-only table across all commits."""
        paths = self._in_commit_order(f"version=*/table={name}")
        return self._read(name, paths) if paths else None

    def latest_partitions(self, name: str) -> DataFrame | None:
        """Read the latest version of each partition of a table updated by partition overwrite."""
        partition_paths = self._in_commit_order(f"version=*/table={name}/*=*")
        latest_paths = {path.rpartition("/")[2]: path for path in partition_paths}
        return (
            self._read(name, [*latest_paths.values()])
            if latest_paths
            else self.latest(name)
        )

    def follow(self, name: str, schema: str) -> DataFrame:
        """Read the ``history`` of an unpartitioned table as a stream for a downstream job."""
        return stream_parquet(self.spark, self.path(f"version=*/table={name}"), schema)

    def _next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _change_sets(self, name: str, snapshot_path: str) -> list[str]:
        later_versions = range(_parse_version(snapshot_path) + 1, self._next_version())
        paths = (
            self.path(f"version={version}/table={name}_changes")
            for version in later_versions
        )
        return list(filter(self._files.exists, paths))

    def _is_outgrown(self, snapshot_path: str, change_sets: list[str]) -> bool:
        max_bytes = max(self._files.size(snapshot_path), CHANGE_BYTES)
        return (
            len(change_sets) >= CHANGE_SETS
            or sum(map(self._files.size, change_sets)) > max_bytes
        )

    def _in_commit_order(self, pattern: str) -> list[str]:
        return sorted(self._files.glob(self.path(pattern)), key=_parse_version)

    def _newest(self, entry: str) -> str | None:
        paths = (
            self.path(f"version={version}/{entry}")
            for version in reversed(self.versions())
        )
        return next(filter(self._files.exists, paths), None)

    def _write(self, table: DataFrame | Partitioned, path: str) -> None:
        if isinstance(table, Partitioned):
            df = table.rows
            # Rebalance so small partitions get one file and large ones are split across tasks.
            df.hint("rebalance", table.column).write.partitionBy(table.column).parquet(
                path
            )
            for value in table.replaces:
                self._files.make_folder(f"{path}/{table.column}={value}")
        else:
            df = table
            df.write.parquet(path)
        self._files.write_text(f"{path}/{_SCHEMA_FILE}", df.schema.json())

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        return self._read_versions(name, paths).drop("version")

    def _read_versions(self, name: str, paths: list[str]) -> DataFrame:
        latest_path = self.path(
            f"version={max(map(_parse_version, paths))}/table={name}"
        )
        schema = StructType.fromJson(
            json.loads(self._files.read_text(f"{latest_path}/{_SCHEMA_FILE}"))
        )
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*paths).drop("table")


def retried_on_conflict(job: Callable) -> Callable:
    """Decorate a job that reads its folder and commits once to retry on ``CommitConflict``."""

    @functools.wraps(job)
    def wrapper(folder: JobFolder, *args: object, **kwargs: object) -> object:
        while True:
            with contextlib.suppress(CommitConflict):
                return job(folder.as_of_now(), *args, **kwargs)

    return wrapper


def is_committed(path: str) -> bool:
    """Return whether ``path`` is inside a job folder table, which a later commit may supersede."""
    return bool(re.search(r"/version=\d+/table=", path))


def get_streaming_query_id(batch_df: DataFrame) -> str:
    """Return the running query's ID from inside ``foreachBatch``. It is stable across restarts."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("no streaming query is running on this thread")
    return query_id


def _upsert(table: DataFrame, updates_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        table.join(updates_df, list(key), "left_anti")
        .unionByName(updates_df)
        .select(*table.columns)
    )


def _parse_version(path: str) -> int:
    return int(re.findall(r"/version=(\d+)", path)[-1])
