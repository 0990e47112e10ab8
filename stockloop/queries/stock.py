"""Store inventory reports: initialization, lookups and stock health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockloop.operators import backtest, inventory, opening_stock, stock_health
from stockloop.operators.directory import filter_stores_by_city
from stockloop.operators.messages import decode_till_messages
from stockloop.operators.orders import deliveries
from stockloop.plans import master_data, stock_updates
from stockloop.queries.common import (
    LINES_CTE,
    MESSAGES_CTE,
    ORDERS_CTE,
    STOCK_COUNTED_AT,
    cast_decimals_to_double,
)
from stockloop.schemas import ITEM_KEY, STOCK_POLICY_COLUMNS
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables

STORES_WITHOUT_INVENTORY_SQL = (
    "SELECT * FROM stores ANTI JOIN store_stock USING (retail_id)"
)


def stores_without_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores that have no inventory records yet."""
    stores, stock = read_tables(spark, data_dir, "stores", "store_stock")
    return opening_stock.find_stores_without_inventory(stores, stock)


def store_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random initial product assortment for each store."""
    stores, products = read_tables(spark, data_dir, "stores", "products")
    return opening_stock.store_assortment(stores, products.select("upc", "category"))


def category_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a base quantity for each store item from its category's quantity range."""
    stock, bands = read_tables(spark, data_dir, "store_stock", "category_bands")
    return opening_stock.category_quantities(
        stock.select(*ITEM_KEY, "category"), bands, ITEM_KEY
    )


def stock_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening stock and a reorder policy for each item, treating every store as new."""
    return opening_stock.stock_policy(category_quantities(spark, data_dir))


def build_store_inventories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the assortment, opening stock and reorder policy of stores without inventory."""
    folder = JobFolder.scratch(spark, "build_store_inventories")
    inputs = read_tables(
        spark, data_dir, "stores", "store_stock", "products", "category_bands"
    )
    slot = F.row_number().over(Window.partitionBy("retail_id").orderBy("upc"))
    new_stock = master_data.build_store_inventories(folder, *inputs)
    return new_stock.select(
        "retail_id", slot.alias("slot"), "upc", "category", *STOCK_POLICY_COLUMNS
    )


INVENTORIES_FOR_SQL = "SELECT * FROM store_stock SEMI JOIN stores USING (retail_id)"


def inventories_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock for the stores present in the ``stores`` table."""
    return cast_decimals_to_double(
        inventory.filter_stock_by_stores(
            *read_tables(spark, data_dir, "store_stock", "stores")
        )
    )


CITY_INVENTORIES_SQL = """
SELECT retail_id, upc, store_name, stock_level, rop, in_restock
FROM stores LEFT JOIN store_stock USING (retail_id) WHERE lower(city) = 'velmora'
"""


def city_inventories(
    spark: SparkSession,
    data_dir: str,
    city: str | None = "Velmora",
    store_ids: Sequence[str] = (),
) -> DataFrame:
    """Return inventory for ``store_ids`` if given, else for ``city`` if set, else all stores."""
    stores, stock = read_tables(spark, data_dir, "stores", "store_stock")
    if store_ids:
        return inventory.join_store_inventory(
            inventory.filter_stock_by_stores(stores, store_ids), stock
        )
    return inventory.join_store_inventory(filter_stores_by_city(stores, city), stock)


NEST_INVENTORY_SQL = """
SELECT retail_id, count(*) AS item_count,
    list(struct_pack(upc, description, category, price, qty, price_per_kg, stock_level,
                     reorder_quantity, rop, in_restock, lead_time) ORDER BY upc) AS inventory
FROM store_stock GROUP BY retail_id
"""


def nest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per store with its inventory nested as an array of structs."""
    return cast_decimals_to_double(
        inventory.nest_inventory(read_table(spark, data_dir, "store_stock"))
    )


FIND_STOCK_ITEM_SQL = """
WITH sought AS (SELECT upc FROM store_stock GROUP BY upc ORDER BY count(*) DESC, upc LIMIT 1)
SELECT retail_id, upc, stock_level IS NOT NULL AS listed, stock_level, rop, in_restock
FROM (SELECT DISTINCT retail_id, (FROM sought) AS upc FROM store_stock)
LEFT JOIN store_stock USING (retail_id, upc)
"""


def find_stock_item(
    spark: SparkSession, data_dir: str, upc: str | None = None
) -> DataFrame:
    """Look up a product's stock in every store, e.g. for a recall.

    Defaults to the product carried by the most stores.
    """
    return inventory.find_stock_item(read_table(spark, data_dir, "store_stock"), upc)


REORDER_CANDIDATES_SQL = """
SELECT retail_id, upc, retail_id || '.requestorder' AS topic, reorder_quantity AS quantity,
    stock_level, rop
FROM store_stock WHERE stock_level < rop AND NOT in_restock
"""


def reorder_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one order for each item below its reorder point with no restock in progress."""
    candidates = inventory.find_reorder_candidates(
        read_table(spark, data_dir, "store_stock")
    )
    orders = inventory.build_orders(candidates)
    return orders.select(
        *ITEM_KEY, "order_id", "topic", "quantity", "stock_level", "rop"
    )


SET_STOCK_SQL = """
SELECT s.retail_id, s.upc, s.stock_level AS old_level, o.seq AS applied_seq, rop, in_restock,
    CASE WHEN o.seq IS NULL THEN s.stock_level ELSE coalesce(o.quantity, 100) END AS stock_level
FROM store_stock s LEFT JOIN stock_overrides o
    ON coalesce(o.retail_id, s.retail_id) = s.retail_id AND coalesce(o.upc, s.upc) = s.upc
QUALIFY row_number() OVER (PARTITION BY s.retail_id, s.upc ORDER BY o.ts DESC, o.seq DESC) = 1
"""


def set_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stock overrides (counts and resets) and return each store item's old and new level."""
    folder = JobFolder.scratch(spark, "set_stock")
    stock, overrides = read_tables(spark, data_dir, "store_stock", "stock_overrides")
    return stock_updates.set_stock(folder, stock, overrides).select(
        *ITEM_KEY, "old_level", "stock_level", "applied_seq", "rop", "in_restock"
    )


LINE_AVAILABILITY_SQL = f"""
WITH {MESSAGES_CTE},
baskets AS (SELECT * FROM messages WHERE feed = 'till' AND well_formed),
uncovered AS (
    SELECT seq, count(*) AS missing, min(line_no) AS first_uncovered
    FROM (
        SELECT seq, retail_id, generate_subscripts(shopping_list, 1) - 1 AS line_no,
            unnest(shopping_list, recursive := true)
        FROM baskets
    ) LEFT JOIN store_stock USING (retail_id, upc)
    WHERE (quantity > 0 AND quantity <= stock_level) IS NOT TRUE GROUP BY seq
)
SELECT seq, txn_id, retail_id, len(shopping_list) AS line_count, first_uncovered,
    line_count - coalesce(missing, 0) AS covered_lines, missing IS NULL AS available
FROM baskets LEFT JOIN uncovered USING (seq)
"""


def line_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items in each basket that can be fulfilled from the stock snapshot."""
    feed, stock = read_tables(spark, data_dir, "broker_messages", "store_stock")
    return inventory.check_line_availability(
        decode_till_messages(feed).filter("well_formed"), stock
    )


STOCK_VALUATION_SQL = """
SELECT site, city, category, count(*) AS item_count, sum(greatest(stock_level, 0)) AS units,
    sum(greatest(stock_level, 0) * coalesce(price, 0)) AS list_value,
    count(*) - count(price) AS unpriced_items, count_if(stock_level < rop) AS low_items
FROM (
    SELECT 'store' AS site, lower(city) AS city, s.*
    FROM store_stock s LEFT JOIN stores USING (retail_id)
    UNION ALL BY NAME SELECT 'warehouse' AS site, * FROM warehouse_stock
) GROUP BY ALL
"""


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock value at list price by category, for each city's stores and the warehouse."""
    inputs = read_tables(spark, data_dir, "store_stock", "warehouse_stock", "stores")
    return cast_decimals_to_double(inventory.compute_stock_valuation(*inputs))


DAYS_OF_COVER_SQL = f"""
WITH {LINES_CTE}
SELECT retail_id, upc, stock_level, coalesce(sum(quantity), 0) AS units,
    CASE WHEN units > 0 THEN stock_level * any_value(days) / units END AS cover_days,
    max(business_day) FILTER (quantity > 0) AS last_sold,
    CASE WHEN units <= 0 THEN 'dead' WHEN cover_days < lead_time THEN 'at_risk' ELSE 'covered'
    END AS status
FROM (SELECT *, (SELECT count(*) FROM log_days) AS days FROM store_stock)
LEFT JOIN (FROM sold WHERE ts IS NOT NULL) USING (retail_id, upc)
GROUP BY retail_id, upc, stock_level, lead_time
"""


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover for each store item, flagging stockout risk and dead stock."""
    stock, transactions = read_tables(spark, data_dir, "store_stock", "transaction_log")
    return stock_health.days_of_cover(stock, transactions)


SAFETY_STOCK_POINTS_SQL = f"""
WITH {LINES_CTE},
daily AS (
    SELECT retail_id, upc, business_day, sum(quantity) AS units
    FROM (SELECT retail_id, upc, business_day FROM store_stock, log_days)
    LEFT JOIN sold USING (retail_id, upc, business_day) GROUP BY ALL
),
series AS (
    SELECT retail_id, upc, count(units) AS days_sold, avg(coalesce(units, 0)) AS mean,
        stddev_samp(coalesce(units, 0)) AS sd
    FROM daily GROUP BY ALL
)
SELECT retail_id, upc, coalesce(mean, 0) AS mean_units, coalesce(sd, 0) AS sd_units,
    1.65 * sd_units * sqrt(greatest(lead_time, 0)) AS safety_stock,
    CASE WHEN days_sold > 0 THEN mean_units * greatest(lead_time, 0) + safety_stock ELSE rop
    END AS new_rop
FROM store_stock LEFT JOIN series USING (retail_id, upc)
"""


def safety_stock_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute store item reorder points from the mean and standard deviation of daily demand."""
    folder = JobFolder.scratch(spark, "safety_stock_points")
    stock, transactions = read_tables(spark, data_dir, "store_stock", "transaction_log")
    return stock_updates.safety_stock_points(folder, stock, transactions).select(
        *ITEM_KEY,
        "mean_units",
        "sd_units",
        "safety_stock",
        F.col("rop").alias("new_rop"),
    )


RESTOCK_FLAG_AUDIT_SQL = """
WITH earlier AS (SELECT * FROM order_messages WHERE ts < '2024-02-15'),
unanswered AS (
    SELECT * FROM earlier WHERE kind = 'request'
    AND order_id NOT IN (SELECT order_id FROM earlier WHERE kind = 'delivery')
)
SELECT retail_id, upc, count(DISTINCT order_id) AS open_orders, min(ts) AS oldest_request,
    CASE WHEN NOT in_restock THEN 'missing_flag' WHEN open_orders = 0 THEN 'stuck_flag'
         ELSE 'double_order' END AS finding
FROM store_stock LEFT JOIN unanswered USING (retail_id, upc)
GROUP BY retail_id, upc, in_restock HAVING open_orders <> in_restock::INT
"""


def restock_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose restock flag is inconsistent with their open orders.

    A stuck flag blocks all reordering of the item.
    """
    stock, messages = read_tables(spark, data_dir, "store_stock", "order_messages")
    return stock_health.audit_restock_flags(stock, messages, STOCK_COUNTED_AT)


SHELF_AGE_SQL = f"""
WITH {ORDERS_CTE},
layers AS (
    SELECT retail_id, upc, ts, least(quantity, stock_level + quantity - sum(quantity)
        OVER (PARTITION BY retail_id, upc ORDER BY ts DESC, seq)) AS units
    FROM first_deliveries JOIN store_stock USING (retail_id, upc)
    WHERE quantity > 0 AND ts < '2024-02-15' QUALIFY units > 0
)
SELECT retail_id, upc, coalesce(sum(units) FILTER (ts >= '2024-02-08'), 0) AS fresh_units,
    coalesce(sum(units) FILTER (ts < '2024-02-08'), 0) AS aged_units,
    stock_level - fresh_units - aged_units AS untraced_units, min(ts) AS oldest_delivery
FROM store_stock LEFT JOIN layers USING (retail_id, upc)
WHERE stock_level > 0 GROUP BY retail_id, upc, stock_level
"""


def shelf_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store item's on-hand units by delivery age, assuming FIFO."""
    stock, messages = read_tables(spark, data_dir, "store_stock", "order_messages")
    return stock_health.shelf_age(stock, deliveries(messages), STOCK_COUNTED_AT)


STORE_TRANSFERS_SQL = """
WITH parties AS (
    SELECT *, sum(abs(gap)) OVER (
        PARTITION BY city, upc, sign(gap) ORDER BY abs(gap) DESC, retail_id) AS reach
    FROM (
        SELECT lower(city) AS city, upc, retail_id, stock_level - ceil(rop)::BIGINT AS gap
        FROM store_stock JOIN stores USING (retail_id)
    )
)
SELECT city, upc, g.retail_id AS from_store, t.retail_id AS to_store,
    least(g.reach, t.reach) - greatest(g.reach - g.gap, t.reach + t.gap) AS units
FROM parties g JOIN parties t USING (city, upc) WHERE g.gap > 0 AND t.gap < 0 AND units > 0
"""


def store_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers of surplus stock to understocked stores in the same city."""
    return stock_health.store_transfers(
        *read_tables(spark, data_dir, "store_stock", "stores")
    )


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three reorder points per store item, reporting lost units, orders and stock held."""
    stock, transactions = read_tables(spark, data_dir, "store_stock", "transaction_log")
    return backtest.reorder_policy_backtest(stock, transactions)
