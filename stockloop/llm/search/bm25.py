"""Batch BM25 search over a corpus for a table of queries.

The corpus is never shuffled. One pass computes document frequencies. Then, for each size-limited
block of queries, every shard indexes its documents one segment at a time and keeps its top ``k``
per query. All shards score with the global statistics, so merging their results is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.llm.cluster import iter_broadcast_blocks, cache_per_worker, stored
from stockloop.llm.search.block_max import TopHits, Segment
from stockloop.llm.words import (
    ALPHANUMERIC,
    contains,
    iter_text_chunks,
    run_starts,
    split_words,
    chunked_text_udf,
)
from stockloop.operators.ordered import top_k

TOP_K = 10
K1, B = 1.2, 0.75
TERMS_PER_BLOCK = 2**22
POSTINGS_PER_SEGMENT = 2**21
_PARTITIONS_PER_SHARD = 4
_TERM_DTYPE = np.dtype(np.int64)


class _Postings(NamedTuple):
    """Term frequencies for a batch of texts, ordered by text."""

    vocabulary: np.ndarray  # 64-bit hashes of the words
    terms: np.ndarray  # indices into the vocabulary
    texts: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray  # words per text


class _QueryBlock(NamedTuple):
    """Queries as indices into a sorted ``vocabulary``, with BM25 statistics and parameters."""

    ids: list[int | None]
    terms: list[np.ndarray]
    vocabulary: np.ndarray
    idf: np.ndarray
    average_length: float
    k1: float
    b: float


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    k1: float = K1,
    b: float = B,
    shards: int | None = None,
    terms_per_block: int = TERMS_PER_BLOCK,
    postings_per_segment: int = POSTINGS_PER_SEGMENT,
) -> DataFrame:
    """Find the top ``k`` documents for each of ``queries`` (integer ``query_id``, ``text``).

    Returns ``query_id``, ``rank``, ``doc_id`` and ``score``. A query is a set of terms: runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each term contributes
    ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / average length))``, where ``idf`` is
    ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are rounded to six decimals, and ties go to the
    lower id. The last three arguments tune performance and do not affect the result.

    Only documents that share a term with a query are returned, so null and empty texts never
    match. Documents with a null id are excluded from the corpus. Documents and queries are not
    deduplicated, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = documents.sparkSession
    corpus = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    term_stats = stored(compute_term_statistics(corpus))
    n_documents = corpus.count()
    average_length = term_stats.agg(total("occurrences")).first()[0] / max(
        1, n_documents
    )
    corpus = corpus.coalesce(shards or _shard_count(corpus))

    def search_block(rows: list[Row]) -> DataFrame:
        hashes = np.frombuffer(b"".join(row.terms for row in rows), _TERM_DTYPE)
        vocabulary, term_indices = np.unique(hashes, return_inverse=True)
        ends = np.cumsum(
            [len(row.terms) // _TERM_DTYPE.itemsize for row in rows], dtype=int
        )
        terms = np.split(term_indices.astype(np.int32), ends)[:-1]
        doc_freqs = _collect_document_frequencies(term_stats, vocabulary)
        idf = np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        ids = [row.query_id for row in rows]
        get_block = cache_per_worker(
            spark, _QueryBlock, ids, terms, vocabulary, idf, average_length, k1, b
        )
        shard_hits = corpus.mapInArrow(
            lambda batches: _search_shard(
                batches, get_block(), k, postings_per_segment
            ),
            "query long, query_id long, doc_id long, score double",
        )
        top_hits = top_k(shard_hits, k, [F.desc("score"), "doc_id"], ["query"])
        return stored(
            top_hits.select("query_id", F.col("place").alias("rank"), "doc_id", "score")
        )

    term_sets = chunked_text_udf(_build_term_sets, "binary")("text").alias("terms")
    query_terms = stored(queries.select(F.col("query_id").cast("long"), term_sets))
    blocks = iter_broadcast_blocks(
        query_terms, "terms", terms_per_block * _TERM_DTYPE.itemsize
    )
    return reduce(lambda acc, df: acc.union(df), map(search_block, blocks))


def compute_term_statistics(documents: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each hashed ``term`` and its total ``occurrences``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], 2**23):
                postings = _build_postings(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "term": postings.vocabulary,
                        "documents": np.bincount(postings.terms),
                        "occurrences": np.bincount(
                            postings.terms, postings.counts
                        ).astype(int),
                    }
                )

    return (
        documents.select("text")
        .mapInArrow(count_terms, "term long, documents long, occurrences long")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("documents", "occurrences")))
    )


def _shard_count(corpus: DataFrame) -> int:
    """Choose a shard count. Larger shards prune better and merge faster, but cost more to retry."""
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    return max(2 * cores, corpus.rdd.getNumPartitions() // _PARTITIONS_PER_SHARD)


def _build_postings(texts: pa.Array) -> _Postings:
    words = split_words(texts, ALPHANUMERIC)
    pairs = np.sort(words.owners() << 32 | words.codes)
    starts = run_starts(pairs)
    return _Postings(
        vocabulary=words.vocabulary_hashes(),
        terms=pairs[starts].astype(np.int32),
        texts=(pairs[starts] >> 32).astype(np.int32),
        counts=np.diff(starts, append=len(pairs)),
        lengths=np.diff(words.bounds),
    )


def _build_term_sets(texts: pa.Array) -> pa.Array:
    postings = _build_postings(texts)
    offsets = np.searchsorted(postings.texts, np.arange(1, len(texts)))
    term_sets = np.split(postings.vocabulary[postings.terms], offsets)
    return pa.array([np.sort(terms).tobytes() for terms in term_sets])


def _collect_document_frequencies(
    term_stats: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Collect the document frequencies of one block's terms. The block size bounds the result."""
    terms_df = term_stats.sparkSession.createDataFrame(pa.table({"term": vocabulary}))
    matched = (
        term_stats.join(F.broadcast(terms_df), "term", "left_semi")
        .drop("occurrences")
        .toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary))
    doc_freqs[np.searchsorted(vocabulary, matched["term"])] = matched["documents"]
    return doc_freqs


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    block: _QueryBlock,
    k: int,
    postings_per_segment: int,
) -> Iterator[pa.RecordBatch]:
    top_hits = [TopHits()] * len(block.ids)
    for segment in _build_segments(batches, block, postings_per_segment):
        top_hits = [
            segment.search(terms, hits, k) for terms, hits in zip(block.terms, top_hits)
        ]
    if top_hits:
        query_idx = np.repeat(
            np.arange(len(top_hits)), [len(hits.scores) for hits in top_hits]
        )
        scores, doc_ids = map(np.concatenate, zip(*top_hits))
        ids = pa.array(block.ids, pa.int64()).take(query_idx)
        yield pa.record_batch(
            {"query": query_idx, "query_id": ids, "doc_id": doc_ids, "score": scores}
        )


def _build_segments(
    batches: Iterator[pa.RecordBatch], block: _QueryBlock, target_size: int
) -> Iterator[Segment]:
    """Index a shard's documents in segments of about ``target_size`` postings each."""
    buffer, n_documents, n_postings = [], 0, 0
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            doc_ids = batch["doc_id"][chunk].to_numpy()
            terms, text_idx, impacts = _compute_impacts(
                _build_postings(batch["text"][chunk]), block
            )
            buffer.append((doc_ids, terms, text_idx + n_documents, impacts))
            n_documents += len(doc_ids)
            n_postings += len(terms)
            if n_postings + n_documents >= target_size:
                yield Segment(*map(np.concatenate, zip(*buffer)), len(block.vocabulary))
                buffer, n_documents, n_postings = [], 0, 0
    if buffer:
        yield Segment(*map(np.concatenate, zip(*buffer)), len(block.vocabulary))


def _compute_impacts(postings: _Postings, block: _QueryBlock) -> tuple[np.ndarray, ...]:
    """Return the term index, text index and BM25 contribution of each posting of a query term."""
    term_indices = np.searchsorted(block.vocabulary, postings.vocabulary).astype(
        np.int32
    )
    is_query_term = contains(block.vocabulary, postings.vocabulary)[postings.terms]
    terms = term_indices[postings.terms[is_query_term]]
    text_idx = postings.texts[is_query_term]
    tf = postings.counts[is_query_term]
    norm = block.k1 * (
        1 - block.b + block.b * postings.lengths[text_idx] / block.average_length
    )
    return terms, text_idx, block.idf[terms] * tf * (block.k1 + 1) / (tf + norm)
