"""Readers for the retail chain's tables, each stored in a data folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloop.schemas import TABLE_SCHEMAS
from stockloop.session import enable_skew_join_optimization
from stockloop.sources.filesystem import FileSystem

# These tables hold raw JSON, which costs far more to parse than to shuffle.
_RAW_JSON_TABLES = ("broker_messages", "shop_captures")
_RATE_LIMIT_MARKER = "cut_by_count"


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``, which may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether ``path`` names a table rather than a folder of messages or raw files."""
    return path.endswith(".parquet")


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if ``path`` is one file, which may load as one task."""
    spark = df.sparkSession
    if FileSystem(spark, path).is_file(path):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_table(
    spark: SparkSession, folder: str, name: str, parsed: bool = True
) -> DataFrame:
    """Read a table from ``folder``, using its declared schema if it has one.

    A single-file raw JSON table is repartitioned for parallel parsing unless ``parsed`` is False.
    """
    enable_skew_join_optimization(spark)
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    path = table_path(folder, name)
    df = reader.parquet(path)
    return (
        repartition_single_file(df, path) if parsed and name in _RAW_JSON_TABLES else df
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder`` in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_table(path):
        if not FileSystem(spark, path).exists(path):
            raise FileNotFoundError(f"there is no table at {path}")
        # The file source rejects a single file path but accepts a glob that matches it.
        path = path[:-1] + "[t]"
    return (
        cut_by_count(reader.parquet(path)) if files_per_batch else reader.parquet(path)
    )


def cut_by_count(stream_df: DataFrame) -> DataFrame:
    """Mark a stream as rate-limited, meaning rows may arrive out of order across micro-batches."""
    return stream_df.withMetadata("seq", {_RATE_LIMIT_MARKER: True})


def is_rate_limited(stream_df: DataFrame) -> bool:
    """Return whether ``stream_df`` derives from a stream marked by ``cut_by_count``."""
    return _RATE_LIMIT_MARKER in stream_df.schema["seq"].metadata


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` as a stream that also picks up files added later."""
    path = table_path(folder, name)
    df = stream_parquet(spark, path, TABLE_SCHEMAS[name])
    return repartition_single_file(df, path) if name in _RAW_JSON_TABLES else df
