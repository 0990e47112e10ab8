"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

Token ids are passed between operators as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stockloop.llm.cluster import cache_per_worker
from stockloop.llm.words import PRESERVE_CASE, to_binary_array, raw_bytes, split_words

TOKEN = np.dtype("<u4")
# Cache size limit, enough for the token ids of about two million words.
_REMEMBERED_BYTES = 2**26
_PROBE = " It's  a\tprobe,\r\n\n12 3 (ÉTÉ) \u0301 ' s\x0b.\x0c. "


class Encoder:
    """Encodes texts without truncation, appending ``end_id`` to each as the only special token.

    If the tokenizer ignores whitespace between words, each distinct word is encoded once and
    cached, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.highest_id = max(end_id, *self.tokenizer.get_vocab().values())
        self.by_word = self._whole(_PROBE) == b"".join(map(self._whole, _PROBE.split()))
        self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and offsets of ``texts``, treating nulls as empty."""
        if self.by_word:
            words = split_words(texts, PRESERVE_CASE)
            data, offsets = raw_bytes(self._words(words.vocabulary).take(words.codes))
            offsets = offsets[words.bounds]
        else:
            encoded = [self._whole(text or "") for text in texts.to_pylist()]
            data, offsets = raw_bytes(pa.array(encoded, pa.large_binary()))
        offsets = offsets // TOKEN.itemsize
        return np.insert(
            data.view(TOKEN), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    def _whole(self, text: str) -> bytes:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN
        ).tobytes()

    def _words(self, vocabulary: list[bytes]) -> pa.Array:
        if self.known_words.nbytes + self.known_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since words first seen later tend to be rarer.
            half = len(self.known_words) // 2
            self.known_words, self.known_ids = (
                self.known_words[:half],
                self.known_ids[:half],
            )
        words = pa.array(vocabulary, pa.binary())
        hit_indices = pc.index_in(self.known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hit_indices.drop_null()] = np.flatnonzero(hit_indices.is_valid())
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(uncached_words)
        )
        self.known_words, self.known_ids = (
            pa.concat_arrays([self.known_words, uncached_words]),
            pa.concat_arrays([self.known_ids, self._each(uncached_words)]),
        )
        return self.known_ids.take(cache_indices).cast(pa.large_binary())

    def _each(self, words: pa.Array) -> pa.Array:
        word_list = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(np.array(encoding.ids, TOKEN), offsets)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker ``Encoder``. Only the driver needs ``tokenizer_file``."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
