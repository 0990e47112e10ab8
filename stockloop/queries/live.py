"""Queries that run a streaming job over entire input tables and read back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.functions.baskets import sum_non_null
from stockloop.functions.topics import TILL_TOPICS, VALID_TOPICS
from stockloop.operators import orders
from stockloop.operators.messages import encode_transactions, get_stated_total
from stockloop.plans.statistics import read_saved_statistics
from stockloop.queries import sales
from stockloop.queries.common import (
    MESSAGES_CTE,
    ORDERS_CTE,
    STOCK_COUNTED_AT,
    line_count,
    cast_decimals_to_double,
)
from stockloop.schemas import FEED_SCHEMA, ITEM_KEY
from stockloop.sources import broker
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables, stream_table, table_path
from stockloop.streaming import feeds, live_loop, stores, totals, warehouse
from stockloop.streaming.runner import append_rows, start, await_termination


def _subscribe(spark: SparkSession, data_dir: str, topic_pattern: str) -> DataFrame:
    path = table_path(data_dir, "broker_messages")
    return broker.read_messages(spark, path, broker.Subscription(pattern=topic_pattern))


def _stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.requests(stream_table(spark, data_dir, "order_messages"))


def _stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.deliveries(
        stream_table(spark, data_dir, "order_messages"), STOCK_COUNTED_AT
    )


READ_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE} SELECT seq, topic, payload, received_at FROM messages WHERE city IS NOT NULL
"""


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to all store sales topics and return the consumed messages."""
    folder = JobFolder.scratch(spark, "read_messages")
    messages_df = _subscribe(spark, data_dir, f"{TILL_TOPICS}|{VALID_TOPICS}")
    await_termination([append_rows(messages_df, folder, "received")])
    return spark.read.schema(FEED_SCHEMA).parquet(folder.path("received"))


WRITE_MESSAGES_SQL = """
SELECT seq, city || '.' || retail_id AS topic, logged_at AS received_at FROM transaction_log
"""


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each transaction log record to its store's topic and return the published messages."""
    folder = JobFolder.scratch(spark, "write_messages")
    outbox_df = encode_transactions(stream_table(spark, data_dir, "transaction_log"))
    await_termination(
        [start(broker.write_messages(outbox_df, folder.path("feed")), folder, "feed")]
    )
    return spark.read.schema(FEED_SCHEMA).parquet(
        folder.path("feed"), recursiveFileLookup=True
    )


def store_checkout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process baskets and deliveries on arrival and return each POS message's checkout result."""
    folder = JobFolder.scratch(spark, "store_checkout_stream")
    messages_df = _subscribe(spark, data_dir, TILL_TOPICS)
    deliveries_df = _stream_deliveries(spark, data_dir)
    stock_df = read_table(spark, data_dir, "store_stock")
    await_termination(
        stores.store_checkout(folder, messages_df, deliveries_df, stock_df)
    )
    return folder.history("verdicts").drop("reason", "received_at")


def stock_journal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales, deliveries and overrides; return stock movements and failed deliveries."""
    folder = JobFolder.scratch(spark, "stock_journal_stream")
    messages_df = _subscribe(spark, data_dir, TILL_TOPICS)
    deliveries_df = _stream_deliveries(spark, data_dir)
    overrides_df = stream_table(spark, data_dir, "stock_overrides")
    stock_df = read_table(spark, data_dir, "store_stock")
    await_termination(
        stores.stock_journal(folder, messages_df, deliveries_df, overrides_df, stock_df)
    )
    return folder.history("journal").drop("ts")


APPLY_DELIVERIES_SQL = """
SELECT retail_id, upc, count(seq) AS deliveries, coalesce(sum(quantity), 0) AS delivered_units,
    s.stock_level + delivered_units AS stock_level, s.in_restock AND deliveries = 0 AS in_restock
FROM store_stock s LEFT JOIN (
    FROM order_messages WHERE kind = 'delivery' AND ts >= '2024-02-15' AND quantity <> 0
) USING (retail_id, upc)
GROUP BY retail_id, upc, s.stock_level, s.in_restock
"""


def apply_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply deliveries made since the stock count and return the updated store inventory."""
    folder = JobFolder.scratch(spark, "apply_deliveries")
    stock_df = read_table(spark, data_dir, "store_stock")
    await_termination(
        stores.apply_deliveries(folder, _stream_deliveries(spark, data_dir), stock_df)
    )
    metric_cols = ["deliveries", "delivered_units"]
    agg_exprs = (F.sum(col_name).alias(col_name) for col_name in metric_cols)
    received_df = folder.history("receipts").groupBy(*ITEM_KEY).agg(*agg_exprs)
    restocked_df = (
        folder.latest("store_stock")
        .join(received_df, ITEM_KEY, "left")
        .fillna(0, metric_cols)
    )
    return restocked_df.select(*ITEM_KEY, *metric_cols, "stock_level", "in_restock")


ARCHIVE_TRANSACTIONS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT seq, txn_id, ts, business_day, client_id, city, retail_id, len(shopping_list) AS line_count,
    coalesce(list_sum(list_transform(shopping_list, lambda l: l.quantity)), 0) AS units, total_cost
FROM messages WHERE feed = 'valid' AND well_formed
"""


def archive_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid sales from all stores to the transaction log and return the archived records."""
    folder = JobFolder.scratch(spark, "archive_transactions")
    await_termination(
        feeds.archive_transactions(folder, _subscribe(spark, data_dir, VALID_TOPICS))
    )
    header_cols = (
        "seq",
        "txn_id",
        "ts",
        "business_day",
        "client_id",
        "city",
        "retail_id",
    )
    units = sum_non_null("shopping_list.quantity").alias("units")
    return cast_decimals_to_double(
        feeds.read_archived_log(folder),
        *header_cols,
        line_count(),
        units,
        get_stated_total(),
    )


DRAIN_TRANSACTIONS_SQL = sales.SALES_STATISTICS_SQL


def drain_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new transaction log files incrementally and return per-batch statistics."""
    folder = JobFolder.scratch(spark, "drain_transactions")
    await_termination(
        feeds.drain_transactions(
            folder, stream_table(spark, data_dir, "transaction_log")
        )
    )
    return cast_decimals_to_double(read_saved_statistics(folder).drop("computed_at"))


PREVIEW_STREAM_SQL = f"""
WITH {MESSAGES_CTE}
SELECT seq, line_no, txn_id, retail_id, unnest(shopping_list[line_no + 1])
FROM (
    SELECT *, unnest(list_resize(range(len(shopping_list)), greatest(len(shopping_list), 1)))
        AS line_no
    FROM messages WHERE feed = 'till' AND well_formed
)
"""


def preview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the POS stream, returning each line item once."""
    folder = JobFolder.scratch(spark, "preview_stream")
    messages_df = _subscribe(spark, data_dir, TILL_TOPICS)
    await_termination(feeds.preview_stream(folder, messages_df))
    lines_df = spark.read.schema(feeds.preview_lines(messages_df).schema).parquet(
        folder.path("lines")
    )
    line_cols = ("upc", "description", "price", "quantity")
    return cast_decimals_to_double(
        lines_df, "seq", "line_no", "txn_id", "retail_id", *line_cols
    )


PENDING_ORDERS_SQL = """
SELECT seq, order_id, retail_id, upc, quantity,
    CASE WHEN stock_level IS NULL THEN 'unknown_upc' WHEN quantity <> 0 THEN 'queued'
         ELSE 'bad_quantity' END AS status,
    CASE WHEN status = 'queued' THEN quantity ELSE 0 END AS reserved_units
FROM order_messages LEFT JOIN warehouse_stock USING (upc) WHERE kind = 'request'
"""


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse intake status and reserved units for each restock request."""
    folder = JobFolder.scratch(spark, "pending_orders")
    stock_df = read_table(spark, data_dir, "warehouse_stock")
    await_termination(
        warehouse.pending_orders(folder, _stream_requests(spark, data_dir), stock_df)
    )
    processed_df = folder.history("order_log").unionByName(
        folder.history("failed_requests")
    )
    return processed_df.select("seq", *orders.ORDER_FIELDS, "status", "reserved_units")


STREAMING_VELOCITY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT upc, sum(quantity) AS units, count(*) AS line_count
FROM (SELECT unnest(shopping_list, recursive := true) FROM messages WHERE feed = 'valid')
WHERE upc IS NOT NULL AND quantity IS NOT NULL GROUP BY upc
"""


def streaming_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative units sold per product after consuming all valid sales."""
    folder = JobFolder.scratch(spark, "streaming_velocity")
    await_termination(
        totals.running_velocity(folder, _subscribe(spark, data_dir, VALID_TOPICS))
    )
    return folder.latest("velocity")


STREAM_DAILY_VELOCITY_SQL = f"""
WITH {MESSAGES_CTE}
SELECT business_day, upc, sum(quantity) AS units, sum(coalesce(price, 0) * quantity) AS revenue
FROM (
    SELECT business_day, unnest(shopping_list, recursive := true) FROM messages
    WHERE feed = 'valid' AND received_at <= ts + INTERVAL 24 HOUR
)
WHERE upc IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
"""


def stream_daily_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue per product and business day, excluding sales over 24 hours late."""
    folder = JobFolder.scratch(spark, "stream_daily_velocity")
    await_termination(
        totals.daily_velocity(folder, _subscribe(spark, data_dir, VALID_TOPICS))
    )
    daily_df = folder.latest_partitions("daily_velocity")
    return cast_decimals_to_double(daily_df, "business_day", "upc", "units", "revenue")


STREAM_DEDUPE_SALES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT txn_id, seq, retail_id, ts, received_at, total_cost
FROM messages WHERE feed = 'till' AND well_formed
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, seq) = 1
"""


def stream_dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate POS messages by transaction ID, keeping the first received."""
    folder = JobFolder.scratch(spark, "stream_dedupe_sales")
    await_termination(
        feeds.dedupe_sales(folder, _subscribe(spark, data_dir, TILL_TOPICS))
    )
    output_cols = ("txn_id", "seq", "retail_id", "ts", "received_at", "total_cost")
    return cast_decimals_to_double(folder.history("passed"), *output_cols)


STREAM_SLIDING_REVENUE_SQL = """
SELECT lower(city) AS city,
    time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(earlier) AS period_start,
    period_start + INTERVAL 1 HOUR AS period_end, count(*) AS transactions,
    coalesce(sum(total_cost), 0) AS revenue, max(total_cost) AS max_basket
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM transaction_log WHERE ts IS NOT NULL)
GROUP BY 1, 2
"""


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per city over one-hour windows that slide every 15 minutes."""
    folder = JobFolder.scratch(spark, "stream_sliding_revenue")
    await_termination(
        totals.sliding_revenue(folder, stream_table(spark, data_dir, "transaction_log"))
    )
    return cast_decimals_to_double(
        folder.latest_partitions("period_totals").drop("day")
    )


STREAM_SHOPPER_VISITS_SQL = """
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY retail_id, client_id ORDER BY ts)
        + INTERVAL 30 MINUTE AS returns
    FROM transaction_log WHERE client_id IS NOT NULL AND ts IS NOT NULL
)
SELECT retail_id, client_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS transactions,
    coalesce(sum(total_cost), 0) AS spend
FROM (
    SELECT *,
        count(*) FILTER (returns) OVER (PARTITION BY retail_id, client_id ORDER BY ts) AS visit
    FROM marked
) GROUP BY retail_id, client_id, visit
"""


def stream_shopper_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize purchases into visits per store and customer."""
    folder = JobFolder.scratch(spark, "stream_shopper_visits")
    await_termination(
        totals.shopper_visits(folder, stream_table(spark, data_dir, "transaction_log"))
    )
    return cast_decimals_to_double(folder.latest_partitions("visits").drop("day"))


STREAM_FEED_HEALTH_SQL = f"""
WITH {MESSAGES_CTE}
SELECT topic, received_at::DATE AS received_day, count(*) AS messages,
    count(*) FILTER (NOT well_formed) AS malformed, count(*) FILTER (micros > 6e7) AS late,
    count(*) FILTER (micros < -6e7) AS early, max(micros) AS max_lag_micros
FROM (SELECT *, date_diff('microsecond', ts, received_at) AS micros FROM messages) GROUP BY ALL
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, late and early messages per topic and day."""
    folder = JobFolder.scratch(spark, "stream_feed_health")
    await_termination(
        totals.feed_health(folder, stream_table(spark, data_dir, "broker_messages"))
    )
    metric_cols = ("messages", "malformed", "late", "early", "max_lag_micros")
    return folder.latest_partitions("health").select(
        "topic", "received_day", *metric_cols
    )


STREAM_OVERDUE_ORDERS_SQL = """
SELECT seq, order_id, retail_id, upc, quantity, ts + INTERVAL 72 HOUR AS deadline
FROM order_messages r
WHERE kind = 'request' AND deadline < (SELECT max(ts) FROM order_messages) AND NOT EXISTS (
    FROM order_messages d WHERE d.kind = 'delivery' AND d.order_id = r.order_id
    AND d.ts BETWEEN r.ts AND r.ts + INTERVAL 72 HOUR
)
"""


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restock requests with no matching delivery within 72 hours."""
    folder = JobFolder.scratch(spark, "stream_overdue_orders")
    await_termination(
        warehouse.overdue_orders(
            folder, stream_table(spark, data_dir, "order_messages")
        )
    )
    return folder.history("alerts")


STREAM_WAREHOUSE_ALERTS_SQL = f"""
WITH {ORDERS_CTE},
running AS (
    SELECT *, stock_level - sum(quantity) OVER (PARTITION BY upc ORDER BY ts, seq) AS balance
    FROM queued JOIN warehouse_stock USING (upc)
)
SELECT upc, alert, seq, ts, balance
FROM (
    SELECT *, 'below_rop' AS alert FROM running WHERE balance < rop
    UNION ALL SELECT *, 'shortfall' FROM running WHERE balance < 0
)
QUALIFY row_number() OVER (PARTITION BY upc, alert ORDER BY ts, seq) = 1
"""


def stream_warehouse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first requests to take a product's balance below its reorder point or zero."""
    folder = JobFolder.scratch(spark, "stream_warehouse_alerts")
    stock_df = read_table(spark, data_dir, "warehouse_stock")
    await_termination(
        warehouse.warehouse_alerts(folder, _stream_requests(spark, data_dir), stock_df)
    )
    return folder.history("alerts")


def live_replenishment_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checkout, archiving, order intake and dispatch together; return daily store metrics.

    Restock flags are cleared because the loop starts with no open orders.
    """
    folder = JobFolder.scratch(spark, "live_replenishment_loop")
    table_names = ("broker_messages", "store_stock", "warehouse_stock")
    messages_df, store_stock_df, warehouse_stock_df = read_tables(
        spark, data_dir, *table_names
    )
    initial_stock_df = store_stock_df.withColumn("in_restock", F.lit(False))
    return live_loop.replay_live(
        folder, messages_df, initial_stock_df, warehouse_stock_df
    )
