"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Documents and benchmarks use the same normalisation: A-Z are lowercased, and non-alphanumeric ASCII
characters separate words. A *window* is a word n-gram from a benchmark item, or the whole item if
it has fewer than n words. A document word covered by any matching window counts as a *hit*.

The corpus is scanned once per benchmark block and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockloop.llm.cluster import iter_broadcast_blocks, cache_per_worker, stored
from stockloop.llm.words import (
    ALPHANUMERIC,
    Words,
    raw_bytes,
    split_words,
    chunked_text_udf,
)

WINDOW_WORDS = 13
HIT_PERCENT = 5
# About 650,000 n-grams, which take 0.5 GB of memory per worker.
MAX_AUTOMATON_CHARS = 2**22

_OVERLAP_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<first_word long, n_words long, start long, end long>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    dict.fromkeys(["first_word", "n_words", "start", "end"], pa.int64())
)
_OVERLAP_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_ARROW_TYPE),
    }
)


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = HIT_PERCENT,
    automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Compute each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, the ``spans`` of
    matched words with ``start`` and ``end`` code-point offsets into the original text, and a
    ``contaminated`` flag, set when there is a match and at least ``min_hit_percent`` percent of
    the words are hits.

    Null or empty text has no words in either input. Benchmark rows sharing an ID, such as a
    question and its answer, count as one item, and a null ID is treated as an empty string.
    Duplicate documents each produce a row, and other columns are ignored. A benchmark larger than
    ``automaton_chars`` characters is processed in multiple scans, with the same result.
    """
    return _scan_documents(
        documents.select("doc_id", "text"), benchmark, ngram_size, automaton_chars
    ).select(
        "row.doc_id",
        "overlap.n_words",
        _count_hit_words().alias("n_hit"),
        "overlap.item_ids",
        "overlap.spans",
        _is_contaminated(min_hit_percent).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = HIT_PERCENT,
    automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Drop rows that ``compute_benchmark_overlap`` flags as contaminated, keeping all columns."""
    overlap_df = _scan_documents(documents, benchmark, ngram_size, automaton_chars)
    return overlap_df.filter(~_is_contaminated(min_hit_percent)).select("row.*")


def _count_hit_words() -> Column:
    return F.aggregate(
        "overlap.spans.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )


def _is_contaminated(min_hit_percent: int) -> Column:
    return (_count_hit_words() > 0) & (
        100 * _count_hit_words() >= min_hit_percent * F.col("overlap.n_words")
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, max_chars: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its benchmark ``overlap``."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = benchmark.select(item_id.alias("item_id"), "text").dropna()
    null_overlap = F.lit(None).cast(f"struct<{_OVERLAP_SCHEMA}>")
    df = documents.select(F.struct("*").alias("row"), null_overlap.alias("overlap"))
    for block_index, block in enumerate(
        iter_broadcast_blocks(items_df, "text", max_chars)
    ):
        df = _scan_benchmark_block(stored(df) if block_index else df, block, ngram_size)
    return df


def _scan_benchmark_block(
    df: DataFrame, items: list[Row], ngram_size: int
) -> DataFrame:
    get_automaton = cache_per_worker(
        df.sparkSession, _Automaton, list(map(tuple, items)), ngram_size
    )
    scan_udf = chunked_text_udf(
        lambda texts, overlaps: get_automaton().scan(texts, overlaps), _OVERLAP_SCHEMA
    )
    return df.withColumn("overlap", scan_udf("row.text", "overlap"))


def _encode_as_letters(word_ids: np.ndarray) -> str:
    """Hash word IDs to a 127-character alphabet to limit automaton states and branching."""
    return (word_ids % 127 + 1).astype(np.uint8).tobytes().decode()


class _Automaton:
    """Benchmark n-gram matcher. Encoded words can collide, so matches are verified by word ID."""

    def __init__(self, items: list[tuple[str, str]], ngram_size: int) -> None:
        words = split_words(
            pa.array([text for _, text in items], pa.string()), ALPHANUMERIC
        )
        self.word_ids = {word: word_id for word_id, word in enumerate(words.vocabulary)}
        self.sources: dict[bytes, list[str]] = defaultdict(list)
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for (item_id, _), span in zip(items, words.spans()):
            word_ids = words.codes[span]
            encoded = _encode_as_letters(word_ids)
            for start in range(
                min(len(word_ids), max(1, len(word_ids) - ngram_size + 1))
            ):
                self.sources[word_ids[start : start + ngram_size].tobytes()].append(
                    item_id
                )
                self.trie.add_word(encoded[start : start + ngram_size])
        self.trie.make_automaton()

    def scan(self, texts: pa.Array, prev_overlaps: pa.Array) -> pa.Array:
        """Compute each text's overlap and merge it with the results of previous scans."""
        words = split_words(texts, ALPHANUMERIC)
        id_lookup = np.array(
            [self.word_ids.get(word, -1) for word in words.vocabulary], np.int32
        )
        word_ids = id_lookup[words.codes]
        overlaps = []
        for index, (span, prev_overlap) in enumerate(
            zip(words.spans(), prev_overlaps.to_pylist())
        ):
            hit_mask, item_ids = self._matches(word_ids[span])
            if prev_overlap:
                item_ids.update(prev_overlap["item_ids"])
                for prev_span in prev_overlap["spans"]:
                    hit_mask[
                        prev_span["first_word"] : prev_span["first_word"]
                        + prev_span["n_words"]
                    ] = True
            spans = (
                _map_to_original_spans(hit_mask, texts, words, index)
                if item_ids
                else []
            )
            overlaps.append((len(hit_mask), sorted(item_ids), spans))
        return pa.array(overlaps, _OVERLAP_ARROW_TYPE)

    def _matches(self, word_ids: np.ndarray) -> tuple[np.ndarray, set[str]]:
        hit_mask = np.zeros(len(word_ids), bool)
        matched_ngrams = set()
        for last_index, length in (
            self.trie.iter(_encode_as_letters(word_ids)) if self.sources else ()
        ):
            match = slice(last_index + 1 - length, last_index + 1)
            if (ngram := word_ids[match].tobytes()) in self.sources:
                hit_mask[match] = True
                matched_ngrams.add(ngram)
        return hit_mask, {
            item_id for ngram in matched_ngrams for item_id in self.sources[ngram]
        }


def _map_to_original_spans(
    hit_mask: np.ndarray, texts: pa.Array, words: Words, index: int
) -> list[tuple]:
    """Map runs of matched words to code-point offsets in ``texts[index]``."""
    word_starts, word_ends = (
        np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    byte_ranges = (
        words.extents[words.bounds[index] : words.bounds[index + 1]]
        - words.origins[index]
    )
    utf8_bytes, _ = raw_bytes(texts[index : index + 1])
    # In UTF-8, every byte except a continuation byte (10xxxxxx) starts a code point.
    code_point_starts = np.flatnonzero(utf8_bytes >> 6 != 0b10)
    starts, ends = np.searchsorted(
        code_point_starts, [byte_ranges[word_starts, 0], byte_ranges[word_ends - 1, 1]]
    )
    return list(zip(word_starts, word_ends - word_starts, starts, ends))
