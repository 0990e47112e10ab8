"""Query and update a snapshot of store inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total, zero_if_null
from stockloop.functions.hashing import stable_id
from stockloop.functions.topics import request_topic
from stockloop.operators.ordered import top_k
from stockloop.operators.transactions import explode_sales_lines
from stockloop.schemas import ITEM_KEY, PRODUCT_ATTRIBUTES, STOCK_POLICY_COLUMNS

DEFAULT_STOCK_LEVEL = 100


def filter_stock_by_stores(
    stock: DataFrame, stores: DataFrame | Sequence[str] = ()
) -> DataFrame:
    """Filter stock by a DataFrame or list of store ids; an empty list keeps all rows."""
    if isinstance(stores, DataFrame):
        return stock.join(stores, "retail_id", "left_semi")
    return stock.filter(F.col("retail_id").isin(list(stores))) if stores else stock


def join_store_inventory(stores: DataFrame, stock: DataFrame) -> DataFrame:
    """Left join ``stores`` to their stock items; a store with no items keeps one row."""
    return stores.join(stock, "retail_id", "left").select(
        *ITEM_KEY, "store_name", "stock_level", "rop", "in_restock"
    )


def nest_inventory(stock: DataFrame) -> DataFrame:
    """Return one record per store with its items in an array, bounded by the catalogue size."""
    items = F.sort_array(
        F.collect_list(F.struct("upc", *PRODUCT_ATTRIBUTES, *STOCK_POLICY_COLUMNS))
    )
    return stock.groupBy("retail_id").agg(
        F.count("*").cast("int").alias("item_count"), items.alias("inventory")
    )


def find_stock_item(stock: DataFrame, upc: str | None = None) -> DataFrame:
    """Return each store's listing status and stock for ``upc`` (default: most listed product)."""
    most_listed = top_k(
        stock.groupBy("upc").count(), 1, [F.desc("count"), "upc"]
    ).select("upc")
    target_upc = most_listed.scalar() if upc is None else F.lit(upc)
    is_match = F.col("upc") == F.col("sought")
    detail_cols = ("stock_level", "rop", "in_restock")
    return (
        stock.withColumn("sought", target_upc)
        .groupBy("retail_id", "sought")
        .agg(
            F.bool_or(is_match).alias("listed"),
            *(F.max(F.when(is_match, F.col(name))).alias(name) for name in detail_cols),
        )
        .withColumnRenamed("sought", "upc")
    )


def find_reorder_candidates(stock: DataFrame) -> DataFrame:
    """Return the items strictly below their reorder point that have no open order."""
    return stock.filter((F.col("stock_level") < F.col("rop")) & ~F.col("in_restock"))


def build_orders(items: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Add an order for each item's fixed reorder quantity: ``order_id``, ``topic``, ``quantity``.

    ``extra_key_cols`` are hashed into ``order_id`` to distinguish orders for the same item.
    """
    return items.withColumns(
        {
            "order_id": stable_id("order", *ITEM_KEY, *extra_key_cols),
            "topic": request_topic("retail_id"),
            "quantity": F.col("reorder_quantity"),
        }
    )


def set_stock(stock: DataFrame, commands: DataFrame) -> DataFrame:
    """Set each item's level from its latest matching command; add ``old_level``, ``applied_seq``.

    A null ``retail_id`` matches all stores and a null ``upc`` matches all products. Commands are
    deduplicated to the latest per scope, then applied with equi-joins.
    """
    level = F.coalesce("quantity", F.lit(DEFAULT_STOCK_LEVEL)).alias("level")
    latest = commands.groupBy(*ITEM_KEY).agg(
        F.max(F.struct("ts", "seq", level)).alias("command")
    )

    def get_scoped_commands(*join_keys: str) -> DataFrame:
        store_cond, upc_cond = (
            F.col(name).isNotNull() == (name in join_keys) for name in ITEM_KEY
        )
        return latest.filter(store_cond & upc_cond).select(*join_keys, "command")

    matched = stock.withColumn("winner", get_scoped_commands().scalar())
    for join_keys in (["upc"], ["retail_id"], ITEM_KEY):
        matched = (
            matched.join(get_scoped_commands(*join_keys), join_keys, "left")
            .withColumn("winner", F.greatest("winner", "command"))
            .drop("command")
        )
    return matched.withColumns(
        {
            "old_level": F.col("stock_level"),
            "stock_level": F.coalesce("winner.level", "stock_level"),
            "applied_seq": F.col("winner.seq"),
        }
    ).select(*stock.columns, "old_level", "applied_seq")


def match_stock_commands(commands: DataFrame, stock: DataFrame) -> DataFrame:
    """Expand each ``set_stock`` command into one row per matching item, with that item's key."""
    wildcard = F.lit(None).cast("string")
    scopes = [
        F.struct(store.alias("retail_id"), product.alias("upc"))
        for store in (F.col("retail_id"), wildcard)
        for product in (F.col("upc"), wildcard)
    ]
    items = stock.select(*ITEM_KEY, F.explode(F.array(*scopes)).alias("scope"))
    scoped_commands = commands.withColumn("scope", F.struct(*ITEM_KEY)).drop(*ITEM_KEY)
    return items.join(scoped_commands, "scope").select(*commands.columns)


def unmatched_commands(commands: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the ``set_stock`` commands that match no item."""
    scopes = stock.cube(*ITEM_KEY).count().select(F.struct(*ITEM_KEY).alias("scope"))
    scoped_commands = commands.withColumn("scope", F.struct(*ITEM_KEY))
    return scoped_commands.join(scopes, "scope", "left_anti").drop("scope")


def check_line_availability(baskets: DataFrame, stock: DataFrame) -> DataFrame:
    """Check each basket line independently against ``stock``, without decrementing stock levels."""
    header_cols = ["seq", "txn_id", "retail_id"]
    lines = explode_sales_lines(baskets.select(*header_cols, "shopping_list"))
    is_available = F.coalesce(
        F.col("quantity").between(1, F.col("stock_level")), F.lit(False)
    )
    first_unavailable = F.min(F.when(~is_available, F.col("line_no")))
    return (
        lines.join(stock, ITEM_KEY, "left")
        .groupBy(*header_cols)
        .agg(
            F.count("line_no").cast("int").alias("line_count"),
            F.count_if(is_available).cast("int").alias("covered_lines"),
            first_unavailable.isNull().alias("available"),
            first_unavailable.alias("first_uncovered"),
        )
    )


def apply_deliveries(stock: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add delivered units and clear the restock flag; add ``deliveries``, ``delivered_units``."""
    delivery_totals = (
        deliveries.filter(F.col("quantity") != 0)
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("deliveries"), F.sum("quantity").alias("delivered_units")
        )
    )
    return stock.join(delivery_totals, ITEM_KEY, "left").withColumns(
        {
            "stock_level": F.col("stock_level") + zero_if_null("delivered_units"),
            "in_restock": F.col("in_restock") & F.col("deliveries").isNull(),
            "deliveries": zero_if_null("deliveries"),
            "delivered_units": zero_if_null("delivered_units"),
        }
    )


def failed_deliveries(deliveries: DataFrame, stock: DataFrame) -> DataFrame:
    """Return deliveries that cannot be applied, with the ``reason``: unlisted or bad_quantity."""
    reason = F.when(F.col("stock_level").isNull(), "unlisted").when(
        zero_if_null("quantity") == 0, "bad_quantity"
    )
    return (
        deliveries.join(stock, ITEM_KEY, "left")
        .select(*deliveries.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def compute_stock_valuation(
    stock: DataFrame, warehouse: DataFrame, stores: DataFrame
) -> DataFrame:
    """Sum units on hand and their list-price value per category for each city and the warehouse."""
    cities = stores.select("retail_id", F.lower("city").alias("city"))
    store_stock = stock.join(cities, "retail_id", "left").withColumn(
        "site", F.lit("store")
    )
    warehouse_stock = warehouse.withColumn("site", F.lit("warehouse"))
    on_hand = F.greatest("stock_level", F.lit(0))
    return (
        store_stock.unionByName(warehouse_stock, allowMissingColumns=True)
        .groupBy("site", "city", "category")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(on_hand).alias("units"),
            total(on_hand * F.col("price")).alias("list_value"),
            F.count_if(F.col("price").isNull()).alias("unpriced_items"),
            F.count_if(F.col("stock_level") < F.col("rop")).alias("low_items"),
        )
    )
