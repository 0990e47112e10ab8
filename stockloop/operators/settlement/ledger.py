"""Derive basket outcomes, restock orders and stock levels from a settlement ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total, zero_if_null
from stockloop.functions.times import day_of
from stockloop.functions.topics import valid_topic
from stockloop.operators.inventory import build_orders
from stockloop.operators.messages import FEED_COLUMNS, to_outbox
from stockloop.operators.ordered import with_row_number
from stockloop.operators.settlement.events import (
    BASKET,
    DELIVERY,
    MALFORMED,
    EVENT_ORDER,
    OVERRIDE,
    SHORT_STOCK,
)
from stockloop.schemas import ITEM_KEY
from stockloop.session import checkpoint


def overnight(stock: DataFrame) -> Column:
    """Return whether an item's orders are delivered automatically at the end of the order day.

    Uses the ``overnight`` column of ``stock``, or false if that column is absent.
    """
    return F.col("overnight") if "overnight" in stock.columns else F.lit(False)


def orders_raised() -> Column:
    """Return the number of restock orders triggered by a ledger event."""
    return F.size(F.array_compact(F.coalesce("moves.ordered", F.array())))


def verdicts(ledger: DataFrame) -> DataFrame:
    """Return the well-formed baskets with an ``accepted`` flag."""
    baskets = ledger.filter(
        (F.col("step") == BASKET) & ~F.col("reason").eqNullSafe(MALFORMED)
    )
    return baskets.withColumn("accepted", F.col("reason").isNull())


def rejects(ledger: DataFrame) -> DataFrame:
    """Return the raw malformed messages. The ledger must include the feed columns."""
    return ledger.filter(F.col("reason") == MALFORMED).select(*FEED_COLUMNS)


def get_valid_transactions(ledger: DataFrame) -> DataFrame:
    """Return the accepted payloads, unchanged, as outbox messages for their valid topics."""
    accepted = verdicts(ledger).filter("accepted")
    return to_outbox(
        accepted, valid_topic("topic"), F.col("payload"), F.col("received_at")
    )


def get_reorder_requests(ledger: DataFrame) -> DataFrame:
    """Return the restock orders with the ``trigger_seq`` and ``ts`` of the triggering sale."""
    triggers = _get_stock_movements(ledger).filter(F.col("ordered").isNotNull())
    return build_orders(
        triggers.withColumnRenamed("ordered", "reorder_quantity"), "seq"
    ).select(
        F.col("seq").alias("trigger_seq"),
        "upc",
        "retail_id",
        F.col("at").alias("ts"),
        "quantity",
        "order_id",
    )


def compute_closing_stock(
    stock: DataFrame, ledger: DataFrame, only_moved: bool = False
) -> DataFrame:
    """Apply the ledger's events to ``stock``; ``only_moved`` drops items without movements.

    Adds ``opening_units``, ``sold_units``, ``delivered_units`` and ``orders_raised``.
    """
    is_delivery = F.col("step") == DELIVERY
    activity = (
        _get_stock_movements(ledger)
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum(_stock_delta()).alias("change"),
            F.sum(F.when(F.col("step") == BASKET, F.col("quantity"))).alias(
                "sold_units"
            ),
            F.sum(F.when(is_delivery, F.col("quantity"))).alias("delivered_units"),
            F.count("ordered").alias("orders_raised"),
            F.max(F.when(is_delivery, F.col("at"))).alias("last_delivery"),
            F.max(F.when(F.col("ordered").isNotNull(), F.col("at"))).alias(
                "last_order"
            ),
        )
    )
    metric_columns = ["sold_units", "delivered_units", "orders_raised"]
    refill_units = F.when(
        overnight(stock), F.col("orders_raised") * F.col("reorder_quantity")
    )
    is_order_latest = F.col("last_order") == F.greatest("last_order", "last_delivery")
    in_restock = F.when(is_order_latest, ~overnight(stock)).otherwise(
        F.col("in_restock") & F.col("last_delivery").isNull()
    )
    closing_level = (
        F.col("stock_level") + zero_if_null("change") + refill_units.otherwise(0)
    )
    return (
        stock.join(activity, ITEM_KEY, "inner" if only_moved else "left")
        .fillna(0, metric_columns)
        .withColumn(
            "delivered_units", F.col("delivered_units") + refill_units.otherwise(0)
        )
        .withColumns(
            {
                "opening_units": F.col("stock_level"),
                "stock_level": closing_level,
                "in_restock": in_restock,
            }
        )
        .select(*stock.columns, "opening_units", *metric_columns)
    )


def stock_journal(ledger: DataFrame) -> DataFrame:
    """Return each movement with its ``kind``, resulting ``stock_level`` and ``change_units``."""
    step = F.col("step")
    kind = (
        F.when(step == DELIVERY, "delivery")
        .when(step == OVERRIDE, "override")
        .otherwise("sale")
    )
    return _get_stock_movements(ledger).select(
        kind.alias("kind"),
        "seq",
        *ITEM_KEY,
        (F.col("found") + _stock_delta()).alias("stock_level"),
        _stock_delta().alias("change_units"),
        F.col("at").alias("ts"),
    )


def compute_store_service_level(ledger: DataFrame) -> DataFrame:
    """Compute the basket acceptance rate, revenue and lost revenue per store and day."""
    is_accepted = F.col("accepted")
    return (
        verdicts(ledger)
        .groupBy("retail_id", day_of("at").alias("business_day"))
        .agg(
            F.count("*").alias("baskets"),
            F.count_if(is_accepted).alias("accepted"),
            (F.count_if(is_accepted) / F.count("*")).alias("service_level"),
            total(F.when(is_accepted, F.col("total_cost"))).alias("revenue"),
            total(F.when(~is_accepted, F.col("total_cost"))).alias("lost_revenue"),
        )
    )


def find_blocking_items(ledger: DataFrame) -> DataFrame:
    """Find items whose insufficient stock caused baskets to be rejected.

    Counts the baskets each item blocked, those it alone blocked, and the missing units.
    """
    shortages = F.filter(
        "moves", lambda movement: movement["quantity"] > movement["found"]
    )
    return (
        ledger.filter(F.col("reason") == SHORT_STOCK)
        .select("retail_id", shortages.alias("short"))
        .select("retail_id", F.size("short").alias("blockers"), F.inline("short"))
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("blocked_baskets"),
            F.count_if(F.col("blockers") == 1).alias("sole_blocks"),
            F.sum(F.col("quantity") - F.col("found")).alias("missing_units"),
        )
    )


def find_stockout_periods(stock: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find each item's stockout periods. A start or end outside the ledger's range is null."""
    zero_crossings = _get_stock_movements(ledger).filter(
        (F.col("found") > 0) != (F.col("found") + _stock_delta() > 0)
    )
    initial_stockouts = stock.filter(F.col("stock_level") <= 0).select(*ITEM_KEY)
    transitions = zero_crossings.select(*ITEM_KEY, *EVENT_ORDER).unionByName(
        initial_stockouts, allowMissingColumns=True
    )
    # Transitions alternate between out of stock and in stock: odd ones start a stockout, even ones end it.
    is_start = F.col("turn") % 2 == 1
    return (
        with_row_number(checkpoint(transitions), "turn", EVENT_ORDER, ITEM_KEY)
        .groupBy(*ITEM_KEY, F.ceil(F.col("turn") / 2).cast("int").alias("spell_no"))
        .agg(
            F.max(F.when(is_start, F.col("at"))).alias("started_at"),
            F.max(F.when(~is_start, F.col("at"))).alias("ended_at"),
        )
    )


def _stock_delta() -> Column:
    """Return the signed stock level change for a row of ``_get_stock_movements``."""
    step, quantity = F.col("step"), F.col("quantity")
    return (
        F.when(step == BASKET, -quantity)
        .when(step == OVERRIDE, quantity - F.col("found"))
        .otherwise(quantity)
    )


def _get_stock_movements(ledger: DataFrame) -> DataFrame:
    """Explode each accepted event into one stock movement row per product."""
    return ledger.filter(F.col("reason").isNull()).select(
        "retail_id", *EVENT_ORDER, F.inline("moves")
    )
