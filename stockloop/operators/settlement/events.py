"""Normalize baskets, deliveries and overrides into store events. Supports streaming DataFrames.

Each event has a store ID, the ``EVENT_ORDER`` sort columns, parallel ``upcs`` and ``quantities``
arrays, and a rejection ``reason`` if it fails validation before any stock check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import zero_if_null
from stockloop.operators.inventory import DEFAULT_STOCK_LEVEL

# Values of ``step``, the tie-breaker for equal timestamps. A refill is an overnight delivery.
REFILL, DELIVERY, OVERRIDE, BASKET = range(4)
EVENT_ORDER = ("at", "step", "seq")

MALFORMED = "malformed"
BAD_QUANTITY = "bad_quantity"
UNLISTED = "unlisted"
SHORT_STOCK = "short_stock"

# Columns needed to forward or quarantine a basket's message downstream.
FEED_PASSTHROUGH_COLUMNS = ("txn_id", "topic", "payload", "received_at")


def to_basket_events(
    decoded: DataFrame, at: str = "ts", keep: Sequence[str] = ()
) -> DataFrame:
    """Convert decoded till messages to basket events.

    ``at`` names the event-time column, and ``keep`` lists the columns to pass through.
    """
    quantities = F.col("shopping_list.quantity")
    has_bad_quantity = F.exists(
        quantities, lambda quantity: zero_if_null(quantity) <= 0
    )
    return decoded.select(
        "retail_id",
        F.col(at).alias("at"),
        F.lit(BASKET).alias("step"),
        "seq",
        F.col("shopping_list.upc").alias("upcs"),
        quantities.alias("quantities"),
        F.when(~F.col("well_formed"), MALFORMED)
        .when(has_bad_quantity, BAD_QUANTITY)
        .alias("reason"),
        *keep,
    )


def union_deliveries(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Append one event per delivery, preserving ``order_id``, ``upc`` and ``quantity``."""
    delivery_events = deliveries.select(
        *_single_item_event_columns(DELIVERY, F.col("quantity")),
        F.when(zero_if_null("quantity") == 0, BAD_QUANTITY).alias("reason"),
        "order_id",
    )
    return events.unionByName(delivery_events, allowMissingColumns=True)


def union_overrides(events: DataFrame, commands: DataFrame) -> DataFrame:
    """Append one event per stock override command, preserving ``upc`` and ``quantity``."""
    stock_level = F.coalesce("quantity", F.lit(DEFAULT_STOCK_LEVEL))
    override_events = commands.select(
        *_single_item_event_columns(OVERRIDE, stock_level)
    )
    return events.unionByName(override_events, allowMissingColumns=True)


def extract_original_messages(events: DataFrame, step: int) -> DataFrame:
    """Return the deliveries or overrides in ``events`` in their original message schema."""
    extra_cols = ["order_id"] if step == DELIVERY else []
    step_events = events.filter(F.col("step") == step)
    return step_events.select(
        "seq", F.col("at").alias("ts"), *extra_cols, "retail_id", "upc", "quantity"
    )


def _single_item_event_columns(step: int, quantity: Column) -> list[Column | str]:
    return [
        "retail_id",
        F.col("ts").alias("at"),
        F.lit(step).alias("step"),
        "seq",
        F.array("upc").alias("upcs"),
        F.array(quantity).alias("quantities"),
        "upc",
        "quantity",
    ]
