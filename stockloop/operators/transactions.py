"""Assemble, flatten, validate and deduplicate nested transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.baskets import basket_total
from stockloop.operators.ordered import first_per_key

LINE_FIELDS = ("upc", "description", "price", "quantity")


def assemble_transactions(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``shopping_list`` and ``total_cost`` to each header by joining its lines on ``txn_id``.

    ``lines`` has the line fields and a ``position`` of any sortable type. A header without lines
    gets an empty list and a total of 0.
    """
    sortable_line = F.struct("position", F.struct(*LINE_FIELDS).alias("line"))
    baskets = lines.groupBy("txn_id").agg(
        F.sort_array(F.collect_list(sortable_line))["line"].alias("shopping_list")
    )
    return (
        headers.join(baskets, "txn_id", "left")
        .withColumn("shopping_list", F.coalesce("shopping_list", F.array()))
        .withColumn("total_cost", basket_total("shopping_list"))
    )


def explode_sales_lines(transactions: DataFrame) -> DataFrame:
    """Return one row per basket line with its ``line_no``; an empty basket yields one null line."""
    header_columns = [name for name in transactions.columns if name != "shopping_list"]
    lines = F.posexplode_outer("shopping_list").alias("line_no", "line")
    return transactions.select(*header_columns, lines).select(
        *header_columns, "line_no", "line.*"
    )


def explode_product_lines(transactions: DataFrame, *fields: str) -> DataFrame:
    """Return one row per line with a non-null ``upc``, including the given line ``fields``.

    Exploding the full line structs would prevent nested column pruning in the Parquet scan.
    """
    columns = (F.col("shopping_list")[name].alias(name) for name in ("upc", *fields))
    lines = transactions.select("*", F.inline(F.arrays_zip(*columns))).drop(
        "shopping_list"
    )
    return lines.filter(F.col("upc").isNotNull())


def get_stock_movement_lines(transactions: DataFrame, *fields: str) -> DataFrame:
    """Return product lines with a non-null ``quantity``, which is negative for returned goods."""
    return explode_product_lines(transactions, "quantity", *fields).filter(
        F.col("quantity").isNotNull()
    )


def get_demand_lines(transactions: DataFrame, *fields: str) -> DataFrame:
    """Return product lines with a positive ``quantity``."""
    return explode_product_lines(transactions, "quantity", *fields).filter(
        F.col("quantity") > 0
    )


def validate_basket_totals(log: DataFrame) -> DataFrame:
    """Check each record's stated total against its lines: match, mismatch or unknown."""
    totals = log.select(
        "seq",
        "txn_id",
        F.col("total_cost").alias("stated_total"),
        basket_total("shopping_list").alias("computed_total"),
    ).distinct()
    difference = F.col("stated_total") - F.col("computed_total")
    status = (
        F.when(difference == 0, "match")
        .when(difference != 0, "mismatch")
        .otherwise("unknown")
    )
    return totals.withColumns({"difference": difference, "status": status})


def deduplicate_transactions(log: DataFrame) -> DataFrame:
    """Deduplicate by ``txn_id``, keeping the record with the lowest ``seq``."""
    return first_per_key(log, ["txn_id"], ["seq"])


def merge_transactions(log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge to one record per ``txn_id``, with its ``origin`` and the number of ``copies`` seen.

    Logged records take precedence over incoming ones; ties are broken by the lowest ``seq``.
    """
    candidates = (
        incoming.withColumn("origin", F.lit("broker"))
        .unionByName(log.withColumn("origin", F.lit("log")), allowMissingColumns=True)
        .select(*incoming.columns, "origin")
    )
    record = F.struct(*(name for name in candidates.columns if name != "txn_id"))
    precedence = F.struct(F.col("origin") != "log", "seq")
    return (
        candidates.groupBy("txn_id")
        .agg(F.min_by(record, precedence).alias("winner"), F.count("*").alias("copies"))
        .select("txn_id", "winner.*", "copies")
    )
