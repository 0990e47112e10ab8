"""Read and write transactions as JSON files: one array per file, or one object per line.

Array files are not splittable, so prefer ``lines`` for large files. Compressed files are not
splittable either, so they are kept small. The reader infers the codec from the file extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.functions.payloads import sale_json
from stockloop.functions.times import parse_iso
from stockloop.schemas import TOTAL_TYPE, shopping_list

LAYOUTS = ("array", "lines")
_LINES_PER_COMPRESSED_FILE = 100_000

_SALE_SCHEMA = f"""
    txn_id string, date string, client_id string, shopping_list {shopping_list()},
    total_cost {TOTAL_TYPE}
"""


def read_transactions(
    spark: SparkSession, path: str, layout: str = "lines"
) -> DataFrame:
    """Read the transactions under ``path``, failing fast on malformed files to avoid data loss."""
    sales_df = spark.read.json(
        path, schema=_SALE_SCHEMA, multiLine=_is_array_layout(layout), mode="FAILFAST"
    )
    ts = parse_iso(F.col("date")).alias("ts")
    return sales_df.select("txn_id", ts, "client_id", "shopping_list", "total_cost")


def write_transactions(
    transactions_df: DataFrame,
    path: str,
    layout: str = "lines",
    compression: str | None = None,
) -> None:
    """Export transactions to a new folder. The array layout writes one Arrow batch per file.

    Plain JSON is many times larger than the transaction log; a ``compression`` codec such as
    ``gzip`` removes most of that overhead.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            json_records = batch["value"].to_numpy(zero_copy_only=False)
            yield pa.record_batch({"value": ["[" + ",\n".join(json_records) + "]"]})

    json_df = transactions_df.select(sale_json().alias("value"))
    if _is_array_layout(layout):
        json_df = json_df.mapInArrow(to_json_arrays, "value string")
        rows_per_file = 1
    else:
        rows_per_file = _LINES_PER_COMPRESSED_FILE if compression else None
    # Higher gzip levels are several times slower and save little extra space.
    writer = json_df.write.option("zlib.compress.level", "BEST_SPEED")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.text(path, compression=compression)


def _is_array_layout(layout: str) -> bool:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    return layout == "array"
