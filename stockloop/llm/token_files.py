"""Read and write a tokenized corpus as flat files that a trainer can memory-map.

Each task writes one shard of three headerless little-endian files:

- ``<name>.tokens``: token ids, as unsigned 16-bit integers, or 32-bit if the vocabulary needs it.
- ``<name>.offsets``: unsigned 64-bit offsets into the shard, one per document plus the end offset.
- ``<name>.doc_ids``: signed 64-bit ids. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists the shards. A shard's ``base``, the global offset of its first
token, is the token count of all preceding shards. Each task attempt uses a unique name and the
manifest is written last, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.llm.cluster import stored
from stockloop.llm.tokenizing import TOKEN, Encoder, broadcast_encoder
from stockloop.llm.words import to_binary_array, iter_text_chunks, run_starts
from stockloop.operators.ordered import with_running_totals
from stockloop.sources.filesystem import FileSystem

_MANIFEST_SCHEMA = (
    "shard long, name string, token_type string, documents long, tokens long"
)
_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_TOKENS_PER_BATCH = 2**21


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Write token ids to ``folder`` in ascending ``doc_id`` order and return the manifest.

    ``folder`` must be shared by all executors and must not already contain a manifest. ``end_id``
    is appended to each text and is the only token for a null or empty one. Rows with the same id
    are ordered by a hash of their text, duplicate rows are kept, and other columns are ignored.
    """
    spark = documents.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(_manifest_path(folder)):
        raise FileExistsError(_manifest_path(folder))
    filesystem.make_folder(folder)
    base_uri = filesystem.qualified(folder)
    get_encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    shards = stored(
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shard(batches, base_uri, get_encoder()),
            _MANIFEST_SCHEMA,
        )
    )
    totals = with_running_totals(shards, ["shard"], base=F.col("tokens"))
    totals.withColumn("base", F.col("base") - F.col("tokens")).write.parquet(
        _manifest_path(folder)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest in ``folder``, with one row per shard."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        _manifest_path(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``."""
    base_uri = FileSystem(spark, folder).qualified(folder)
    manifest = read_manifest(spark, folder).filter(F.col("documents") > 0)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(base_uri, shard)

    partitioned = manifest.repartitionById(
        max(1, manifest.count()), F.col("shard").cast("int")
    )
    return partitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _manifest_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest"


def _open_output(uri: str) -> pa.NativeFile:
    if uri.startswith("file:"):
        return pa.OSFile(uri.removeprefix("file:"), "wb")
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_output_stream(path)


def _open_input(uri: str) -> pa.NativeFile:
    """Memory-map a locally mounted file, or open a remote file for range reads."""
    if uri.startswith("file:"):
        return pa.memory_map(uri.removeprefix("file:"))
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _write_shard(
    batches: Iterator[pa.RecordBatch], base_uri: str, encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    token_type = "<u2" if encoder.highest_id < 2**16 else "<u4"
    name = f"{shard_id:06d}-{uuid.uuid4().hex}"
    shard = {
        "shard": shard_id,
        "name": name,
        "token_type": token_type,
        "documents": 0,
        "tokens": 0,
    }
    with (
        _open_output(f"{base_uri}/{name}.tokens") as token_file,
        _open_output(f"{base_uri}/{name}.offsets") as offset_file,
        _open_output(f"{base_uri}/{name}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET))
        for batch in batches:
            id_file.write(batch["doc_id"].drop_null().to_numpy().astype(_DOC_ID))
            shard["documents"] += len(batch)
            for chunk in iter_text_chunks(batch["text"]):
                token_ids, offsets = encoder.encode(batch["text"][chunk])
                token_file.write(token_ids.astype(token_type))
                offset_file.write((shard["tokens"] + offsets[1:]).astype(_OFFSET))
                shard["tokens"] += len(token_ids)
    yield pa.RecordBatch.from_pylist([shard])


def _read_shard(base_uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    token_type = np.dtype(shard["token_type"])
    with (
        _open_input(f"{base_uri}/{shard['name']}.tokens") as token_file,
        _open_input(f"{base_uri}/{shard['name']}.offsets") as offset_file,
        _open_input(f"{base_uri}/{shard['name']}.doc_ids") as id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), _OFFSET).astype(np.int64)
        non_null_ids = pa.array(np.frombuffer(id_file.read_buffer(), _DOC_ID))
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["documents"] - len(non_null_ids), pa.int64())]
        )
        batch_starts = run_starts(offsets[:-1] // _TOKENS_PER_BATCH).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], shard["documents"]]):
            batch_offsets = offsets[start : end + 1]
            data = token_file.read_buffer(
                int(batch_offsets[-1] - batch_offsets[0]) * token_type.itemsize
            )
            token_ids = np.frombuffer(data, token_type).astype(TOKEN)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": shard["base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": to_binary_array(token_ids, batch_offsets - batch_offsets[0]),
                }
            )
