"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Pieces are randomly assigned to groups
of a fixed expected size, and each group is packed independently, so task memory does not depend
on corpus size and token ids are shuffled only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.llm.tokenizing import TOKEN, Encoder, broadcast_encoder
from stockloop.llm.words import iter_text_chunks

SEQUENCE_LENGTH = 4096
# A few hundred sequences per group, so the waste from its one underfilled sequence is negligible.
GROUP_BYTES = 2**22

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_RANDOMIZED_PIECE_ARROW_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64())
    | {"ids": pa.binary(), "draw": pa.int64()}
)
_GROUP_SHIFT = 28


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``documents`` and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its token ``ids``, and its assigned ``sequence_id`` and ``offset``. Pieces are
    contiguous within a sequence. Each group holds about ``group_bytes`` of text.

    A null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are
    packed normally, ties in length are broken by a seeded hash, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, end_id)
    num_groups = (
        1 + documents.agg(total(F.octet_length("text"))).first()[0] // group_bytes
    )

    def pack_group(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("draw", "ascending")])
        sequence_indices, offsets = first_fit(
            pieces["length"].to_pylist(), sequence_length
        )
        return (
            pieces.drop_columns(["draw", "group"])
            .append_column(
                "sequence_id",
                pa.array(sequence_indices + (key[0].as_py() << _GROUP_SHIFT)),
            )
            .append_column("offset", pa.array(offsets))
        )

    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            lambda batches: _split_into_pieces(
                batches, get_encoder(), sequence_length, seed
            ),
            f"{_PIECE_SCHEMA}, draw long",
        )
        .withColumn("group", F.col("draw") % num_groups)
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate ``pieces`` into rows of ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    Sequences are padded with ``pad_id`` unless their length is a power of two, since those can be
    batched without padding.
    """
    length = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(length) == 1, 0)
        .otherwise(sequence_length - length)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN).tobytes().hex()), pad_length)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list("offset")).alias("offsets"),
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        )
        .withColumn("ids", F.concat("ids", padding))
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length to the first bin with enough space and return the bins and offsets.

    Bins are the leaves of a tournament tree whose nodes store the maximum free space in their
    subtree, so finding and updating a bin takes logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[i], offsets[i] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, max_length: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield pieces with pseudorandom keys that are stable across task retries and row order."""
    occurrences = Counter()
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            token_ids, bounds = encoder.encode(batch["text"][chunk])
            pieces = []
            for doc_id, tokens in zip(
                batch["doc_id"][chunk].to_pylist(), np.split(token_ids, bounds[1:-1])
            ):
                # Hash the occurrence count too, so duplicate rows are grouped independently.
                row_key = (doc_id, xxhash.xxh3_64_intdigest(tokens))
                occurrences[row_key] += 1
                for start in range(0, len(tokens), max_length):
                    piece = tokens[start : start + max_length]
                    random_key = xxhash.xxh3_64_intdigest(
                        f"{row_key} {occurrences[row_key]} {start}".encode(), seed
                    )
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(piece),
                            len(tokens),
                            piece.tobytes(),
                            random_key >> 1,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, _RANDOMIZED_PIECE_ARROW_TYPE)
            )
