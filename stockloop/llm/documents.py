"""Document keys, label cleaning and fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> Column:
    """Build a non-null key from ``id`` and ``text_hash``. Only duplicate rows share a key.

    Keys sort by ``doc_id``, with null ids last.
    """
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(non_null_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def key_by_document(documents: DataFrame) -> DataFrame:
    """Add a ``document`` key and nest the input columns in ``row`` to avoid name collisions."""
    return documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, invalid values and conflicts."""
    return (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``. False for null ids."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
