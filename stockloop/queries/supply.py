"""Reports on warehouse inventory and store replenishment orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.functions.payloads import parse_order
from stockloop.operators import orders, warehouse
from stockloop.plans import daily_close as closing
from stockloop.plans import dispatch, master_data, stock_updates
from stockloop.queries.common import LINES_CTE, ORDERS_CTE, cast_decimals_to_double
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables


def _read_stock_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stock, messages = read_tables(spark, data_dir, "warehouse_stock", "order_messages")
    return stock, orders.requests(messages)


BUILD_WAREHOUSE_INVENTORY_SQL = """
SELECT upc, description, category, price, qty, price_per_kg, false AS in_restock, 1 AS lead_time
FROM products JOIN category_bands USING (category) WHERE lo <= hi
"""


def build_warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the warehouse's opening stock and reorder policy at 100 times store scale."""
    folder = JobFolder.scratch(spark, "build_warehouse_inventory")
    products, bands = read_tables(spark, data_dir, "products", "category_bands")
    return cast_decimals_to_double(
        master_data.build_warehouse_inventory(folder, products, bands)
    )


UPDATE_REORDER_POINTS_SQL = f"""
WITH {LINES_CTE}
SELECT upc, lead_time, sum(quantity) AS velocity, rop AS old_rop,
    coalesce(lead_time * velocity, rop) AS new_rop
FROM warehouse_stock LEFT JOIN sold USING (upc) GROUP BY upc, lead_time, rop
"""


def update_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse product's sales velocity and the reorder point derived from it."""
    folder = JobFolder.scratch(spark, "update_reorder_points")
    stock, transactions = read_tables(
        spark, data_dir, "warehouse_stock", "transaction_log"
    )
    return stock_updates.update_reorder_points(folder, stock, transactions).select(
        "upc", "lead_time", "velocity", "old_rop", F.col("rop").alias("new_rop")
    )


RESERVE_WAREHOUSE_STOCK_SQL = f"""
WITH {ORDERS_CTE}
SELECT upc, count(seq) AS requests, coalesce(sum(quantity), 0) AS reserved_units,
    stock_level - reserved_units AS balance, greatest(-balance, 0) AS shortfall
FROM warehouse_stock LEFT JOIN queued USING (upc) GROUP BY upc, stock_level
"""


def reserve_warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve warehouse stock for all requests and return each product's balance and shortfall."""
    reserved = warehouse.reserve_warehouse_stock(
        *_read_stock_and_requests(spark, data_dir)
    )
    return reserved.select("upc", "requests", "reserved_units", "balance", "shortfall")


DISPATCH_ORDERS_SQL = f"""
WITH {ORDERS_CTE}
SELECT seq, retail_id || '.receiveorder' AS topic, order_id, retail_id, upc, quantity
FROM queued ANTI JOIN first_deliveries USING (order_id)
"""


def dispatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch queued orders to their stores and return the messages read back from the outbox."""
    folder = JobFolder.scratch(spark, "dispatch_orders")
    messages, stock = read_tables(spark, data_dir, "order_messages", "warehouse_stock")
    outbox = dispatch.dispatch_orders(folder, messages, stock)
    return outbox.withColumn("body", parse_order("value")).select(
        "seq", "topic", "body.*"
    )


DAILY_CLOSE_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
runs AS (SELECT DISTINCT logged_at::DATE AS run_day FROM transaction_log),
offers AS (
    SELECT logged_at::DATE AS run_day, upc, sum(quantity) AS units, price * units AS revenue
    FROM sold GROUP BY run_day, upc, description, price
),
customer AS (
    SELECT DISTINCT ON (run_day) logged_at::DATE AS run_day, client_id AS best_client_id,
        total_cost AS best_amount
    FROM transaction_log WHERE client_id IS NOT NULL AND total_cost IS NOT NULL
    ORDER BY run_day, total_cost DESC, client_id
),
seller AS (
    SELECT DISTINCT ON (run_day) run_day, upc AS best_seller_upc, units AS best_seller_units
    FROM offers ORDER BY run_day, units DESC, upc
),
earner AS (
    SELECT DISTINCT ON (run_day) run_day, upc AS top_revenue_upc, revenue AS top_revenue
    FROM offers WHERE revenue IS NOT NULL ORDER BY run_day, revenue DESC, upc
),
points AS (
    SELECT g.run_day, sum(coalesce(lead_time * velocity, rop)) AS rop_total
    FROM (SELECT * FROM runs, warehouse_stock) g
    ASOF LEFT JOIN (SELECT run_day, upc, sum(units) AS velocity FROM offers GROUP BY ALL) v
        ON g.upc = v.upc AND g.run_day >= v.run_day
    GROUP BY g.run_day
),
due AS (SELECT run_day, (SELECT count(*) FROM queued WHERE ts::DATE <= run_day) AS so_far FROM runs)
SELECT * EXCLUDE (so_far) REPLACE (coalesce(rop_total, 0) AS rop_total),
    row_number() OVER (ORDER BY run_day) - 1 AS trial_number,
    so_far - lag(so_far, 1, 0) OVER (ORDER BY run_day) AS dispatched
FROM due LEFT JOIN customer USING (run_day) LEFT JOIN seller USING (run_day)
LEFT JOIN earner USING (run_day) LEFT JOIN points USING (run_day)
"""


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each daily close: top customer and products, reorder points and dispatch count."""
    folder = JobFolder.scratch(spark, "daily_close")
    transactions = read_table(spark, data_dir, "transaction_log")
    return cast_decimals_to_double(
        closing.daily_close(
            folder, transactions, *_read_stock_and_requests(spark, data_dir)
        ),
        "run_day",
        "trial_number",
        "best_client_id",
        "best_amount",
        "best_seller_upc",
        "best_seller_units",
        "top_revenue_upc",
        "top_revenue",
        "rop_total",
        "dispatched",
    )


WAREHOUSE_PURCHASE_PLAN_SQL = f"""
WITH {ORDERS_CTE},
asked AS (SELECT upc, sum(quantity) AS units FROM first_requests WHERE quantity > 0 GROUP BY upc)
SELECT upc, stock_level - coalesce(units, 0) AS balance,
    ceil((rop - balance) / reorder_quantity)::BIGINT AS lots,
    lots * reorder_quantity AS purchase_units, purchase_units * price AS list_value
FROM warehouse_stock LEFT JOIN asked USING (upc)
WHERE balance < rop AND NOT in_restock AND reorder_quantity > 0
"""


def warehouse_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the purchases, in whole lots, that restore warehouse stock to its reorder points."""
    return cast_decimals_to_double(
        warehouse.plan_warehouse_purchases(*_read_stock_and_requests(spark, data_dir))
    )


ALLOCATE_SCARCE_STOCK_SQL = f"""
WITH {ORDERS_CTE},
shares AS (
    SELECT *, sum(quantity) OVER (PARTITION BY upc) AS demand,
        least(greatest(stock_level, 0), demand) AS supply,
        supply * quantity // demand AS whole, supply * quantity % demand AS remainder
    FROM first_requests JOIN warehouse_stock USING (upc) WHERE quantity > 0
)
SELECT order_id, retail_id, upc, quantity,
    whole + (row_number() OVER (PARTITION BY upc ORDER BY remainder DESC, ts, seq)
             <= supply - sum(whole) OVER (PARTITION BY upc))::INT AS allocated
FROM shares
"""


def allocate_scarce_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate warehouse stock to orders pro rata, using the largest remainder method."""
    return warehouse.allocate_scarce_stock(*_read_stock_and_requests(spark, data_dir))


ORDER_RECONCILIATION_SQL = f"""
WITH {ORDERS_CTE},
resent AS (
    SELECT order_id, count(*) - count(DISTINCT kind) AS repeats
    FROM order_messages WHERE kind IN ('request', 'delivery') GROUP BY order_id
)
SELECT order_id, coalesce(r.retail_id, d.retail_id) AS retail_id,
    CASE WHEN r.seq IS NULL THEN d.upc ELSE r.upc END AS upc, r.ts AS requested_at,
    r.quantity AS requested_units, d.ts AS delivered_at, d.quantity AS delivered_units, repeats,
    CASE WHEN d.seq IS NULL THEN 'open' WHEN r.seq IS NULL THEN 'unrequested'
         WHEN d.ts < r.ts THEN 'out_of_order'
         WHEN (r.retail_id, r.upc, r.quantity) IS DISTINCT FROM (d.retail_id, d.upc, d.quantity)
         THEN 'altered' ELSE 'fulfilled' END AS status
FROM resent LEFT JOIN first_requests r USING (order_id)
LEFT JOIN first_deliveries d USING (order_id)
"""


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile restock requests with their deliveries."""
    return orders.reconcile_orders(read_table(spark, data_dir, "order_messages"))


LEAD_TIME_PERFORMANCE_SQL = f"""
WITH {ORDERS_CTE},
waits AS (
    SELECT w.upc, lead_time, date_diff('microsecond', r.ts, d.ts) / 3.6e9 AS hours,
        d.ts::DATE - r.ts::DATE <= lead_time AS on_time,
        cume_dist() OVER (PARTITION BY w.upc ORDER BY hours) AS share
    FROM first_requests r JOIN first_deliveries d USING (order_id)
    JOIN warehouse_stock w ON w.upc = r.upc WHERE d.ts >= r.ts
)
SELECT upc, lead_time, count(*) AS order_count, avg(hours) AS mean_hours,
    min(hours) FILTER (share >= 0.5) AS median_hours, min(hours) FILTER (share >= 0.9) AS p90_hours,
    avg(on_time::INT) AS on_time_share
FROM waits GROUP BY ALL
"""


def lead_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual delivery times per product with the warehouse's planned lead time."""
    messages, stock = read_tables(spark, data_dir, "order_messages", "warehouse_stock")
    return orders.lead_time_performance(messages, stock)
