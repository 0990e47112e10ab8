"""Helpers for building synthetic test rows and tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloop.schemas import TABLE_SCHEMAS

NOON = datetime(2024, 2, 15, 12)
SCHEMAS = TABLE_SCHEMAS | {
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double",
    "part": "p_partkey bigint, p_name string, p_retailprice double",
}


def table(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a table name or a DDL string; missing fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_rows(path: Path, schema: str, rows: list[dict]) -> None:
    """Write ``rows`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sale(seq: int, *lines: tuple, total: str | None = None, **fields: object) -> dict:
    """Build a transaction log row from ``(upc, quantity)`` or ``(upc, quantity, price)`` lines."""
    line_items = [
        {"upc": upc, "quantity": quantity, "price": Decimal(*price or ["1"])}
        for upc, quantity, *price in lines
    ]
    row = {
        "txn_id": f"t{seq}",
        "seq": seq,
        "ts": NOON,
        "city": "town",
        "retail_id": "s",
    } | fields
    total_cost = None if total is None else Decimal(total)
    return {
        "logged_at": row["ts"] or NOON,
        "shopping_list": line_items,
        "total_cost": total_cost,
    } | row


def make_basket_message(
    seq: int, *lines: tuple, topic: str = "town.s", at: datetime | None = None
) -> dict:
    """Build a till message from ``(upc, quantity)`` lines, by default ``seq`` minutes past noon."""
    at = at or NOON + timedelta(minutes=seq)
    line_items = [{"upc": upc, "quantity": quantity} for upc, quantity in lines]
    payload = {"txn_id": f"t{seq}", "date": at.isoformat(), "shopping_list": line_items}
    return {
        "seq": seq,
        "topic": topic,
        "payload": json.dumps(payload),
        "received_at": at,
    }


def order(
    seq: int, kind: str, upc: str | None, quantity: int | None, **fields: object
) -> dict:
    """Build an order message whose timestamp defaults to ``seq`` minutes past noon."""
    row = {"seq": seq, "kind": kind, "upc": upc, "quantity": quantity, "retail_id": "s"}
    return row | {"order_id": f"o{seq}", "ts": NOON + timedelta(minutes=seq)} | fields


def item(upc: str, level: int, **fields: object) -> dict:
    """Build a stock row with reorder quantity ``level`` and reorder point ``level / 2``."""
    row = {
        "retail_id": "s",
        "upc": upc,
        "category": "deli",
        "in_restock": False,
        "lead_time": 1,
    }
    return (
        row
        | {"stock_level": level, "reorder_quantity": level, "rop": level / 2}
        | fields
    )


def _to_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
