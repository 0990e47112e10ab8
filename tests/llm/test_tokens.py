"""Tests for tokenization, packing and token files, using full-text encoding as the reference."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockloop.llm import packing, queries, token_files, tokenizing
from stockloop.llm.queries import END_ID, tokenizer_file
from stockloop.llm.tokenizing import TOKEN, Encoder
from tests.building import read_rows
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    generate_text,
)

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "'s", "Σ", "e\u0301", "\u00a0", "\x1c", "<|endoftext|>", "42"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(6)
    return [
        (n, generate_text(rng, rng.randint(1, 60))) for n in rng.sample(range(900), 300)
    ] + [
        (1000, generate_text(rng, 20_000)),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    encoder = Encoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8"), END_ID
    )
    assert encoder.by_word == (request.param == queries.TOKENIZER)
    return encoder


def unpack_token_ids(ids):
    return np.frombuffer(ids, TOKEN).tolist()


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*encoding.ids, END_ID] for encoding in expected
    ]


def test_word_cache_eviction_preserves_token_ids(encode, records, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    encoder = Encoder(Path(tokenizer_file()).read_text("utf-8"), END_ID)
    for _, text in records[:100]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)
        assert len(encoder.known_words) < 200


@given(st.lists(st.integers(1, 20)))
def test_first_fit_selects_first_bin_with_capacity(lengths):
    bin_loads = [0] * len(lengths)
    for length, bin_index, offset in zip(lengths, *packing.first_fit(lengths, 20)):
        assert bin_index == next(
            n for n, load in enumerate(bin_loads) if load + length <= 20
        )
        assert offset == bin_loads[bin_index]
        bin_loads[bin_index] += length


def test_every_token_is_packed_once_with_low_padding_overhead(
    spark, records, encode, as_on_a_cluster
):
    documents = create_df_with_conflicting_columns(spark, records)
    packed = packing.pack_documents(
        documents, tokenizer_file(), END_ID, 200, group_bytes=50_000
    )
    chunks = packed.orderBy("offset").collect()
    expected = [(doc_id, encode(text)) for doc_id, text in records]
    assert Counter(
        (c.doc_id, c.start, c.doc_tokens, *unpack_token_ids(c.ids)) for c in chunks
    ) == Counter(
        (doc_id, start, len(ids), *ids[start : start + 200])
        for doc_id, ids in expected
        for start in range(0, len(ids), 200)
    )

    sequences = defaultdict(list)
    for chunk in chunks:
        assert chunk.offset == len(sequences[chunk.sequence_id]) <= 200 - chunk.length
        sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert sum(map(len, sequences.values())) > 0.98 * 200 * len(sequences)
    for row in packing.build_padded_sequences(
        packed, pad_id=7, sequence_length=200
    ).collect():
        ids = sequences.pop(row.sequence_id)
        padding = 0 if len(ids).bit_count() == 1 else 200 - len(ids)
        assert unpack_token_ids(row.ids) == ids + [7] * padding
    assert not sequences


def test_duplicate_rows_are_distributed_across_groups(spark):
    documents = create_df_with_conflicting_columns(spark, [(1, "same")] * 400)
    packed = packing.pack_documents(
        documents, tokenizer_file(), END_ID, group_bytes=400
    )
    assert max(Counter(row.sequence_id for row in packed.collect()).values()) < 200


def test_token_files_round_trip_corpus_in_order(
    spark, records, encode, tmp_path, as_on_a_cluster
):
    output_dir = tmp_path / "token files"
    write_args = (
        create_df_with_conflicting_columns(spark, records),
        str(output_dir),
        tokenizer_file(),
        END_ID,
    )
    shards = token_files.write_token_files(*write_args).orderBy("shard").collect()
    (output_dir / "000000-lost-attempt.tokens").write_bytes(b"never read")
    all_tokens = []
    for shard in shards:
        assert shard.base == len(all_tokens)
        all_tokens += np.memmap(
            output_dir / f"{shard.name}.tokens", shard.token_type, "r"
        ).tolist()

    rows = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    assert (
        len(shards) == 3
        and [token for row in rows for token in unpack_token_ids(row.ids)] == all_tokens
    )
    assert all(
        all_tokens[row.start : row.start + row.n_tokens] == unpack_token_ids(row.ids)
        for row in rows
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in rows) == Counter(
        (doc_id, *encode(text)) for doc_id, text in records
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*write_args)


def test_token_ids_above_16_bits_use_wider_dtype(spark, tmp_path):
    documents = create_df_with_conflicting_columns(spark, [(1, "")])
    token_files.write_token_files(documents, str(tmp_path), tokenizer_file(), 2**20)
    assert unpack_token_ids(
        token_files.read_token_files(spark, str(tmp_path)).first().ids
    ) == [2**20]


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir, encode):
    documents = read_rows(sample_dir, "documents")
    ids = {row["doc_id"]: np.array(encode(row["text"]), TOKEN) for row in documents}
    offsets = np.cumsum([0, *(len(ids[doc_id]) for doc_id in sorted(ids))])
    assert collect_sorted_tuples(queries.token_file_index(spark, sample_dir)) == [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(ids[doc_id]))
        for doc_id, start in zip(sorted(ids), offsets)
    ]
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        c.ids_crc32 == zlib.crc32(ids[c.doc_id][c.start :][: c.length]) for c in chunks
    )
    assert sum(c.length for c in chunks) == offsets[-1]
    assert offsets[-1] > 0.99 * 4096 * len({c.sequence_id for c in chunks})
