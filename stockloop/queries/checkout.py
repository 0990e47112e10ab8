"""Reports that replay the till feed and deliveries against store stock in event-time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.operators.messages import encode_requests
from stockloop.operators.orders import deliveries
from stockloop.operators.settlement import ledger as ledgers
from stockloop.operators.settlement.events import FEED_PASSTHROUGH_COLUMNS
from stockloop.operators.settlement.replay import replay_feed
from stockloop.plans import settlement
from stockloop.queries.common import STOCK_COUNTED_AT, cast_decimals_to_double
from stockloop.schemas import ITEM_KEY
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    table_names = ("broker_messages", "order_messages", "store_stock")
    feed, messages, stock = read_tables(spark, data_dir, *table_names)
    return feed, deliveries(messages, since=STOCK_COUNTED_AT), stock


def _build_ledger(
    spark: SparkSession, data_dir: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    feed, store_deliveries, stock = _read_inputs(spark, data_dir)
    return replay_feed(stock, feed, store_deliveries, passthrough_cols)


def settle_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each basket was fulfilled from store stock, with any rejection reason."""
    folder = JobFolder.scratch(spark, "settle_baskets")
    outcomes = settlement.settle_baskets(folder, *_read_inputs(spark, data_dir))
    return outcomes.select("seq", "txn_id", "retail_id", "accepted", "reason")


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted baskets as outgoing messages, with payloads unchanged."""
    return ledgers.get_valid_transactions(
        _build_ledger(spark, data_dir, FEED_PASSTHROUGH_COLUMNS)
    )


def reorder_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restock orders raised when sales take items below their reorder points."""
    return ledgers.get_reorder_requests(_build_ledger(spark, data_dir))


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the restock orders as request messages for the warehouse."""
    return encode_requests(reorder_requests(spark, data_dir))


def restock_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening stock, stock movements and closing stock for each store item."""
    folder = JobFolder.scratch(spark, "restock_cycle")
    return settlement.restock_cycle(folder, *_read_inputs(spark, data_dir)).select(
        *ITEM_KEY,
        "opening_units",
        "sold_units",
        "delivered_units",
        "orders_raised",
        F.col("stock_level").alias("closing_units"),
        "in_restock",
    )


def store_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket fill rate and lost revenue per store and day."""
    return cast_decimals_to_double(
        ledgers.compute_store_service_level(
            _build_ledger(spark, data_dir, ["total_cost"])
        )
    )


def blocking_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items whose low stock caused basket rejections, with the shortfall in units."""
    return ledgers.find_blocking_items(_build_ledger(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout periods for each store item."""
    stock = read_table(spark, data_dir, "store_stock")
    return ledgers.find_stockout_periods(stock, _build_ledger(spark, data_dir))


def replenishment_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily report per store, simulating overnight delivery of each day's orders."""
    folder = JobFolder.scratch(spark, "replenishment_cycle")
    inputs = read_tables(
        spark, data_dir, "broker_messages", "store_stock", "warehouse_stock"
    )
    return settlement.replenishment_cycle(folder, *inputs)
