"""Jobs that replay a recorded till feed in event-time order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.functions.baskets import sum_non_null
from stockloop.functions.times import day_literal, day_of, end_of_day
from stockloop.operators import messages
from stockloop.operators.inventory import failed_deliveries
from stockloop.operators.settlement import ledger as ledgers
from stockloop.operators.settlement.events import (
    FEED_PASSTHROUGH_COLUMNS,
    to_basket_events,
)
from stockloop.operators.settlement.replay import replay, replay_feed
from stockloop.operators.warehouse import deduct_reserved_stock
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder, retried_on_conflict

_LATE = "late"


def settle_baskets(
    folder: JobFolder, feed: DataFrame, deliveries: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return each basket's outcome; commit ``valid_sales``, ``rejects``, ``failed_deliveries``."""
    ledger = replay_feed(stock, feed, deliveries, FEED_PASSTHROUGH_COLUMNS).drop(
        "moves"
    )
    folder.commit(
        {
            "valid_sales": ledgers.get_valid_transactions(ledger),
            "rejects": ledgers.rejects(ledger),
            "failed_deliveries": failed_deliveries(deliveries, stock),
        }
    )
    return ledgers.verdicts(ledger)


def restock_cycle(
    folder: JobFolder, feed: DataFrame, deliveries: DataFrame, stock: DataFrame
) -> DataFrame:
    """Commit closing ``store_stock`` and ``failed_deliveries``; return stock movements per item."""
    closing_stock = checkpoint(
        ledgers.compute_closing_stock(stock, replay_feed(stock, feed, deliveries))
    )
    failed = failed_deliveries(deliveries, stock)
    folder.commit(
        {
            "store_stock": closing_stock.select(*stock.columns),
            "failed_deliveries": failed,
        }
    )
    return closing_stock


@retried_on_conflict
def replenishment_cycle(
    folder: JobFolder,
    feed: DataFrame,
    stock: DataFrame,
    warehouse: DataFrame,
    through: date | None = None,
) -> DataFrame:
    """Process the days after the last closed day, up to ``through``; return the ``cycle_report``.

    The first run starts with no open orders. Each night the warehouse delivers the day's orders for
    the products it carries. Appends to ``valid_sales``, ``orders``, ``deliveries`` and ``rejects``,
    and overwrites ``store_stock`` and ``warehouse_stock``. Baskets that arrive after their day was
    closed are written to ``late``. Messages recorded in ``handled`` are never reprocessed.
    """
    report = folder.history("cycle_report")
    is_closed_day = F.lit(False)
    if report is None:
        stock = stock.withColumn("in_restock", F.lit(False))
    else:
        stock = folder.latest("store_stock")
        warehouse = folder.latest("warehouse_stock")
        feed = feed.join(folder.history("handled"), ["seq", "topic"], "left_anti")
        is_closed_day = day_of("at") <= day_literal(
            report.agg(F.max("business_day")).first()[0]
        )
    baskets = to_basket_events(
        messages.decode_till_messages(feed), keep=FEED_PASSTHROUGH_COLUMNS
    )
    baskets = baskets.withColumn(
        "reason", F.when(is_closed_day, _LATE).otherwise(F.col("reason"))
    )
    if through:
        baskets = baskets.filter(
            F.col("at").isNull() | (day_of("at") <= day_literal(through))
        )

    warehouse_products = warehouse.select("upc", F.lit(True).alias("overnight"))
    store_stock = stock.join(warehouse_products, "upc", "left").fillna(
        False, "overnight"
    )
    processed = checkpoint(replay(store_stock, baskets))
    if report is not None and processed.isEmpty():
        return report

    is_late = F.col("reason").eqNullSafe(_LATE)
    ledger = processed.filter(~is_late)
    orders = ledgers.get_reorder_requests(ledger)
    shipped = orders.join(warehouse, "upc", "left_semi")
    folder.commit(
        {
            "cycle_report": _build_daily_report(ledger, shipped, stock),
            "valid_sales": ledgers.get_valid_transactions(ledger),
            "orders": orders,
            "deliveries": shipped.withColumn("ts", end_of_day(day_of("ts"))),
            "rejects": ledgers.rejects(ledger),
            "late": processed.filter(is_late).select(*messages.FEED_COLUMNS),
            "handled": processed.select("seq", "topic"),
            "store_stock": ledgers.compute_closing_stock(store_stock, ledger).select(
                *stock.columns
            ),
            "warehouse_stock": deduct_reserved_stock(warehouse, shipped),
        }
    )
    return folder.history("cycle_report")


def _build_daily_report(
    ledger: DataFrame, shipped: DataFrame, stock: DataFrame
) -> DataFrame:
    group_cols = [F.col("retail_id"), day_of("ts").alias("business_day")]
    is_accepted = F.col("accepted")
    daily_sales = (
        ledgers.verdicts(ledger)
        .withColumnRenamed("at", "ts")
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("rejected"),
            F.sum(ledgers.orders_raised()).alias("orders_raised"),
            total(F.when(is_accepted, sum_non_null("moves.quantity"))).alias(
                "sold_units"
            ),
        )
    )
    daily_deliveries = shipped.groupBy(*group_cols).agg(
        F.sum("quantity").alias("delivered_units")
    )
    opening_stock = stock.groupBy("retail_id").agg(
        F.sum("stock_level").alias("opening")
    )
    net_change = F.sum(F.col("delivered_units") - F.col("sold_units"))
    cumulative_window = Window.partitionBy("retail_id").orderBy("business_day")
    return (
        daily_sales.join(daily_deliveries, ["retail_id", "business_day"], "left")
        .join(opening_stock, "retail_id", "left")
        .fillna(0, ["delivered_units", "opening"])
        .withColumn(
            "closing_units", F.col("opening") + net_change.over(cumulative_window)
        )
        .drop("opening")
    )
