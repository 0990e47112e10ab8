"""Utilities for passing data between job steps with bounded disk and memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from stockloop.session import scratch_path
from stockloop.sources.filesystem import FileSystem

Built = TypeVar("Built")
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared scratch storage, where it survives executor loss.

    Spark deletes the upstream shuffle files immediately, so a job only needs enough disk for its
    largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    cleanup = FileSystem(spark, path).new_folder(path)
    with _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path, mode="append")
    materialised_df = spark.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[materialised_df] = cleanup
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch directories ``stored`` created for ``dfs``; ignore other DataFrames."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Built]) -> list[Built]:
    """Run independent ``steps`` concurrently to use idle cores, and return their results."""
    # Override for the whole run, or one step's ``stored`` could reset it while another is writing.
    with _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true"), ThreadPoolExecutor(
        len(steps)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def compactly(spark: SparkSession) -> Iterator[None]:
    """Temporarily write Parquet with zstd for a higher compression ratio.

    Dictionary encoding is disabled because Parquet would build dictionaries for hash and text
    columns only to discard them.
    """
    with (
        _override_conf(spark, "spark.sql.parquet.compression.codec", "zstd"),
        _override_conf(spark, "parquet.enable.dictionary", "false"),
    ):
        yield


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile."""
    return _override_conf(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def disable_overflow_checks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable ANSI mode to skip the overflow check on each integer operation.

    Only use this for plans that cannot overflow. The setting is session-wide, so the caller's
    DataFrames must be materialised before entering the context.
    """
    return _override_conf(spark, "spark.sql.ansi.enabled", "false")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def iter_broadcast_blocks(
    df: DataFrame, col_name: str, max_size: int
) -> Iterator[list[Row]]:
    """Yield the rows of ``df`` in blocks small enough to broadcast.

    The total length of a block's ``col_name`` values is at most ``max_size``, unless the block has
    only one row. An empty DataFrame yields one empty block.
    """
    block, size = [], 0
    for row in df.toLocalIterator():
        if block and size + len(row[col_name]) > max_size:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row[col_name])
    yield block


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily computes and caches ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so the caller must ensure that they are small.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
