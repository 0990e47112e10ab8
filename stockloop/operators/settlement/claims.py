"""Split events into per-item claims and compute bounds on the stock available to each.

The upper bound, ``ceiling``, assumes that no earlier basket was sold. The lower bound, ``floor``,
assumes that every earlier basket claim within the ceiling was sold. A basket within the floor is
accepted and one that exceeds the ceiling is rejected, regardless of other outcomes. The work is
partitioned by item and by event, never by store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockloop.functions.aggregates import zero_if_null
from stockloop.operators.settlement.events import (
    BASKET,
    DELIVERY,
    EVENT_ORDER,
    OVERRIDE,
    REFILL,
)
from stockloop.schemas import ITEM_KEY

CLAIM_ORDER = (*EVENT_ORDER, "event")
_MAX_INT64 = 2**63 - 1


def preceding_claims_window() -> WindowSpec:
    """Return a window over earlier claims on the same item, excluding the current row."""
    return (
        Window.partitionBy(*ITEM_KEY)
        .orderBy(*CLAIM_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_stock_level(claims: DataFrame, name: str, is_sold: Column) -> DataFrame:
    """Add the stock level before each claim, deducting only basket claims matching ``is_sold``."""
    step, quantity = F.col("step"), F.col("quantity")
    delta = F.when(step.isin(REFILL, DELIVERY), quantity).when(
        (step == BASKET) & is_sold, -quantity
    )
    running_totals = claims.withColumn(
        name, zero_if_null(F.sum(delta).over(preceding_claims_window()))
    )
    override_offset = F.last(
        F.when(step == OVERRIDE, quantity - F.col(name)), True
    ).over(preceding_claims_window())
    return running_totals.withColumn(
        name, F.coalesce(override_offset, "stock_level") + F.col(name)
    )


def build_bounded_claims(stock: DataFrame, events: DataFrame) -> DataFrame:
    """Build one row per event and product, with the stock policy and flags derived from the bounds.

    An item is ``refilling`` if it may trigger an overnight reorder, which invalidates its bounds,
    and ``scarce`` if the bounds leave any of its claims unresolved. An event is ``refused`` if it
    exceeds a ceiling or references an ``unlisted`` product. It is ``contested`` if it has an
    unresolved claim and is not refused; ``anchor`` is then the lowest UPC among its scarce items.
    """
    lines = F.arrays_zip(
        F.col("upcs").alias("upc"), F.col("quantities").alias("quantity")
    )
    claims = (
        events.filter(F.col("reason").isNull())
        .select("retail_id", *CLAIM_ORDER, F.inline(lines))
        .repartition(*ITEM_KEY)
        .groupBy(*ITEM_KEY, *CLAIM_ORDER)
        .agg(F.coalesce(F.try_sum("quantity"), F.lit(_MAX_INT64)).alias("quantity"))
        .join(stock, ITEM_KEY, "left")
    )
    is_basket = F.col("step") == BASKET
    quantity = F.col("quantity")
    is_feasible = F.col("possible")
    override_count = F.count_if(F.col("step") == OVERRIDE).over(
        preceding_claims_window()
    )
    claims = with_stock_level(
        claims.withColumn("resets", override_count), "ceiling", F.lit(False)
    )
    claims = claims.withColumn("possible", is_basket & (quantity <= F.col("ceiling")))
    claims = with_stock_level(claims.fillna(False, "possible"), "floor", is_feasible)

    min_stock = F.min(F.when(is_feasible, F.col("floor") - quantity)).over(
        Window.partitionBy(*ITEM_KEY)
    )
    is_refilling = F.col("refilling")
    is_unlisted = F.col("stock_level").isNull()
    is_unresolved = is_basket & (is_refilling | (quantity > F.col("floor")))
    event_window = Window.partitionBy("event")
    return (
        claims.withColumn("lowest", min_stock)
        .withColumn("refilling", F.col("overnight") & (F.col("lowest") < F.col("rop")))
        .withColumn("scarce", is_refilling | (F.col("lowest") < 0))
        .fillna(False, ["refilling", "scarce"])
        .withColumns(
            {
                "unlisted": F.bool_or(is_unlisted).over(event_window),
                "refused": F.bool_or(
                    is_unlisted | (is_basket & ~is_feasible & ~is_refilling)
                ).over(event_window),
                "contested": F.bool_or(is_unresolved).over(event_window),
                "anchor": F.min(F.when(F.col("scarce"), F.col("upc"))).over(
                    event_window
                ),
            }
        )
        .withColumn("contested", F.col("contested") & ~F.col("refused"))
        .drop("ceiling", "lowest", "overnight")
    )
