"""Replay each store's events against its stock, using the same plan for stores of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators.messages import decode_till_messages
from stockloop.operators.settlement.claims import (
    build_bounded_claims,
    preceding_claims_window,
    with_stock_level,
)
from stockloop.operators.settlement.contested import settle_contested
from stockloop.operators.settlement.events import (
    BASKET,
    DELIVERY,
    REFILL,
    SHORT_STOCK,
    UNLISTED,
    to_basket_events,
    union_deliveries,
)
from stockloop.operators.settlement.ledger import overnight
from stockloop.schemas import ITEM_KEY
from stockloop.session import materialize_to_parquet


def replay(stock: DataFrame, events: DataFrame) -> DataFrame:
    """Build the ledger: each event with its rejection ``reason``, if any, and its ``moves``.

    A delivery adds to a listed item and clears its restock flag, and an override sets its level. A
    basket is sold if the store lists all its products and has enough of each. A sale that leaves
    an unflagged item strictly below its reorder point raises one order and sets the flag.

    ``moves`` holds each product's ``quantity``, prior stock level (``found``) and units
    ``ordered``. Spark computes this column only if the caller uses it.
    """
    policy_columns = ("stock_level", "rop", "reorder_quantity", "in_restock")
    stock = stock.select(
        *ITEM_KEY, *policy_columns, overnight(stock).alias("overnight")
    )
    # Materialize the nondeterministic event IDs before use so that task retries cannot change them.
    events = materialize_to_parquet(
        events.withColumn("event", F.monotonically_increasing_id())
    )
    claims = materialize_to_parquet(build_bounded_claims(stock, events))
    outcomes = materialize_to_parquet(settle_contested(claims))

    contested_rejections = outcomes.select(
        "event", F.lit(False).alias("unlisted")
    ).dropna()
    rejections = (
        claims.filter("refused")
        .select(*contested_rejections.columns)
        .union(contested_rejections)
        .groupBy("event")
        .agg(
            F.when(F.bool_or("unlisted"), UNLISTED)
            .otherwise(SHORT_STOCK)
            .alias("refusal")
        )
    )
    settled = claims.filter("not unlisted").join(
        contested_rejections.toDF("event", "sold"), "event", "left"
    )
    settled = settled.withColumn("sold", F.coalesce("sold", ~F.col("refused")))
    return (
        events.join(rejections, "event", "left")
        .join(
            _compute_stock_movements(settled, outcomes.filter(F.col("event").isNull())),
            "event",
            "left",
        )
        .withColumn("reason", F.coalesce("reason", "refusal"))
        .drop("event", "upcs", "quantities", "refusal")
    )


def replay_feed(
    stock: DataFrame, feed: DataFrame, deliveries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Replay a recorded feed in till timestamp order, retaining the message columns in ``keep``."""
    return replay(
        stock,
        union_deliveries(
            to_basket_events(decode_till_messages(feed), keep=keep), deliveries
        ),
    )


def _compute_stock_movements(claims: DataFrame, refills: DataFrame) -> DataFrame:
    """Compute each event's ``moves`` from settled claims, using running sums for stock levels.

    Only the first sale below the reorder point in each replenishment cycle triggers an order.
    """
    midnight = F.date_from_unix_date("day").cast("timestamp_ntz")
    refills = refills.withColumns({"at": midnight, "step": F.lit(REFILL)})
    claims = claims.unionByName(refills, allowMissingColumns=True)
    step, is_sold = F.col("step"), F.col("sold")
    is_below_rop = (
        (step == BASKET) & is_sold & (F.col("found") - F.col("quantity") < F.col("rop"))
    )
    flag_update = F.when(step.isin(REFILL, DELIVERY), False).when(is_below_rop, True)
    in_restock = F.coalesce(
        F.last(flag_update, True).over(preceding_claims_window()), "in_restock"
    )
    movement = F.struct("upc", "quantity", "found", "ordered")
    return (
        with_stock_level(claims, "found", is_sold)
        .withColumn(
            "ordered", F.when(is_below_rop & ~in_restock, F.col("reorder_quantity"))
        )
        .filter(step != REFILL)
        .groupBy("event")
        .agg(F.collect_list(movement).alias("moves"))
    )
