"""Build sets of hashed word shingles and find the shingles shared between sets.

Shingles and sets are identified by 64-bit hashes. Two distinct values collide with probability
``2 ** -64``, which is the join's only source of error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.llm.words import (
    LOWER_CASE,
    to_binary_array,
    distinct,
    hash_ngrams,
    iter_text_chunks,
    raw_bytes,
    run_starts,
    split_words,
    chunked_text_udf,
)

_SHINGLES_PER_BUCKET = 2**21
_BYTES_PER_SHUFFLE_BATCH = 2**22


def summarize_shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return the ``size`` of a text's shingle set and a ``set_key`` hash identifying the set."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(texts, shingle_words)
        return pa.StructArray.from_arrays(
            [_hash_sets(sets), list(map(len, sets))], ["set_key", "size"]
        )

    return chunked_text_udf(summarize, "set_key long, size long")(text)


def find_shared_shingles(
    documents: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """For each ``set_key``, return the ``shingles`` that also occur in a different set.

    Nearly all shingles occur once, so they are packed into a few large rows for the shuffle, and
    only the shared ones are expanded into individual rows.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(num_partitions, total_shingles // _SHINGLES_PER_BUCKET)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _BYTES_PER_SHUFFLE_BATCH):
                yield _partition_shingles(
                    _build_shingle_sets(batch["text"][chunk], shingle_words),
                    num_buckets,
                )

    return (
        documents.select("text")
        # Sort deterministically so a retried task assigns the same buckets as the failed attempt.
        .sortWithinPartitions(F.xxhash64("text"))
        .mapInArrow(partition_batches, "bucket int, shingles binary, owners binary")
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(_find_shared_in_bucket, "set_key long, shingle long")
        .groupBy("set_key")
        .agg(F.sort_array(F.collect_set("shingle")).alias("shingles"))
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles. A text under ``shingle_words`` words is one shingle."""
    words = split_words(texts, LOWER_CASE)
    ngram_hashes = hash_ngrams(words.hashes(), words.remaining(), range(shingle_words))
    return [
        distinct(
            ngram_hashes[span][: max(1, span.stop - span.start - shingle_words + 1)]
        )
        for span in words.spans()
    ]


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)


def _partition_shingles(sets: list[np.ndarray], num_buckets: int) -> pa.RecordBatch:
    """Hash-partition shingles and their set keys into one row per bucket.

    Each shingle is sent to its primary bucket only once. If several of these sets contain it, all
    of its entries also go to one salted bucket, so even the most frequent shingle causes no skew.
    """
    distinct_keys, first_indices = np.unique(_hash_sets(sets), return_index=True)
    sets = [sets[index] for index in first_indices]
    shingles = np.concatenate(sets)
    set_keys = np.repeat(distinct_keys, list(map(len, sets)))
    distinct_indices, shared_indices = _find_distinct_and_shared_indices(
        shingles, set_keys
    )
    bucket_ids = (
        np.concatenate(
            [shingles[distinct_indices], shingles[shared_indices] ^ distinct_keys.sum()]
        )
        % num_buckets
    )
    # A stable sort preserves runs of the same set key, which compress very well in the shuffle.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    entry_indices = np.concatenate([distinct_indices, shared_indices])[order]
    offsets = np.append(run_starts(bucket_ids), len(bucket_ids))
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
            "shingles": to_binary_array(shingles[entry_indices], offsets),
            "owners": to_binary_array(set_keys[entry_indices], offsets),
        }
    )


def _find_shared_in_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    columns = {"shingles": [np.zeros(0, np.int64)], "owners": [np.zeros(0, np.int64)]}
    for batch in batches:
        for name, chunks in columns.items():
            chunks.append(raw_bytes(batch[name])[0].view(np.int64))
    shingles, set_keys = map(np.concatenate, columns.values())
    _, shared_indices = _find_distinct_and_shared_indices(shingles, set_keys)
    yield pa.record_batch(
        {"set_key": set_keys[shared_indices], "shingle": shingles[shared_indices]}
    )


def _find_distinct_and_shared_indices(
    shingles: np.ndarray, set_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, and all indices of shingles found in multiple sets."""
    order = np.argsort(shingles)
    starts = run_starts(shingles[order])
    set_keys = set_keys[order]
    run_lengths = np.diff(starts, append=len(order))
    run_ids = np.repeat(np.arange(len(starts)), run_lengths)
    is_shared = np.zeros(len(starts), bool)
    is_shared[run_ids[set_keys != set_keys[starts][run_ids]]] = True
    return np.sort(order[starts]), np.sort(order[is_shared[run_ids]])
