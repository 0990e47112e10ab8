"""Read files saved from the web into the ``shop_captures`` and ``store_pages`` schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the HTTP archive (HAR) files under ``folder``, one row per file."""
    return _read_whole_files(spark, folder, "*.har").select(
        F.col("path").alias("file_path"), F.col("content").cast("string").alias("body")
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved store-finder pages under ``folder`` as raw bytes, one row per page."""
    return _read_whole_files(spark, folder, "*.htm").select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("body"),
    )


def _read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.load(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
