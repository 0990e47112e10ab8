"""Vectorized tokenization and hashing of Arrow text batches, with no per-token Python loop."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR_BYTE = ord(" ")


def _build_byte_table(separators: str, lower_case: bool) -> bytes:
    table = bytes(
        _SEPARATOR_BYTE if chr(code) in separators else code for code in range(256)
    )
    return table.lower() if lower_case else table


_NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Byte translation tables for tokenization. Separators are ASCII only, and only A-Z are lowercased.
PRESERVE_CASE = _build_byte_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_byte_table(string.whitespace, lower_case=True)
ALPHANUMERIC = _build_byte_table(_NOT_ALPHANUMERIC, lower_case=True)


class Words(NamedTuple):
    """Flattened tokens of a batch of texts. ``bounds[i:i + 2]`` is the range of text ``i``."""

    vocabulary: list[bytes]
    codes: np.ndarray  # vocabulary index of each token
    bounds: np.ndarray
    extents: np.ndarray  # start and exclusive end byte offsets of each token
    origins: np.ndarray  # start byte offset of each text

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.origins)), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Return, for each token, the number of tokens left in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each distinct token."""
        digests = map(xxhash.xxh3_64_intdigest, self.vocabulary)
        return np.fromiter(digests, np.uint64, len(self.vocabulary)).view(np.int64)

    def hashes(self) -> np.ndarray:
        """Return the hash of each token."""
        return self.vocabulary_hashes()[self.codes]

    def spans(self) -> list[slice]:
        """Return the slice of token indices for each text."""
        return list(map(slice, self.bounds[:-1].tolist(), self.bounds[1:].tolist()))


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the given element ``offsets``."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Tokenize ``texts`` with one of this module's translation tables. Nulls yield no tokens."""
    data, offsets = raw_bytes(texts)
    # Append a separator to each text so that tokens do not merge across texts.
    data = np.frombuffer(
        np.insert(data, offsets[1:], _SEPARATOR_BYTE).tobytes().translate(table),
        np.uint8,
    )
    text_offsets = offsets + np.arange(len(offsets))
    token_offsets = np.flatnonzero(np.diff(data != _SEPARATOR_BYTE, prepend=False))
    tokens_and_separators = to_binary_array(data, np.append(token_offsets, len(data)))
    encoded = tokens_and_separators.take(
        np.arange(0, len(token_offsets), 2)
    ).dictionary_encode()
    return Words(
        vocabulary=encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        codes=encoded.indices.to_numpy(),
        bounds=np.searchsorted(token_offsets, text_offsets) // 2,
        extents=token_offsets.reshape(-1, 2),
        origins=text_offsets[:-1],
    )


def hash_ngrams(
    hashes: np.ndarray, remaining: np.ndarray, offsets: Sequence[int]
) -> np.ndarray:
    """Hash the n-gram at the given ``offsets`` from each token, truncated at the end of its text."""
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        ngram_hashes ^= (np.roll(hashes, -offset) * (remaining > offset) + offset).view(
            np.uint64
        )
        # An odd multiplier (2**64 / golden ratio) and an xorshift make the hash order-sensitive.
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes.view(np.int64)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of which ``values`` occur in the ascending array ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 2**21) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``chunk_bytes`` each, to bound memory use."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(np.cumsum(lengths, dtype=np.int64) // chunk_bytes).tolist()
    yield from map(slice, starts, [*starts[1:], len(texts)])
    # Python workers are reused across tasks and would otherwise hold memory that the JVM needs.
    pa.default_memory_pool().release_unused()


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in iter_text_chunks(columns[0])
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(apply_in_chunks, return_type)
