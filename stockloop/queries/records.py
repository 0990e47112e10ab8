"""Record-level queries that decode, encode, merge and validate messages and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.functions.times import format_iso
from stockloop.operators import audits, messages, transactions
from stockloop.plans import dispatch, sales_log
from stockloop.queries.common import (
    LINES_CTE,
    MESSAGES_CTE,
    line_count,
    cast_decimals_to_double,
)
from stockloop.schemas import TOTAL_TYPE
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables

ROUTE_TOPICS_SQL = (
    f"WITH {MESSAGES_CTE} SELECT seq, topic, feed, city, retail_id FROM messages"
)


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed, city and store ID from each message's topic."""
    routed_df = messages.route_topics(
        read_table(spark, data_dir, "broker_messages", parsed=False)
    )
    return routed_df.select("seq", "topic", "feed", "city", "retail_id")


DECODE_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT * EXCLUDE (topic, payload, received_at, shopping_list), len(shopping_list) AS line_count
FROM messages
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed transactions, flagging malformed records."""
    folder = JobFolder.scratch(spark, "decode_messages")
    decoded_df = sales_log.decode_feed(
        folder, read_table(spark, data_dir, "broker_messages")
    )
    metadata_cols = ("seq", "feed", "city", "retail_id", "well_formed")
    transaction_cols = (
        "txn_id",
        "ts",
        "business_day",
        "client_id",
        line_count(),
        messages.get_stated_total(),
    )
    return cast_decimals_to_double(decoded_df, *metadata_cols, *transaction_cols)


EVENT_TIMES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT seq, ts, business_day,
    replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS date_text
FROM messages WHERE well_formed
"""


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's event time as a timestamp, a business day and a normalised ISO string."""
    decoded_df = messages.decode_messages(
        read_table(spark, data_dir, "broker_messages")
    )
    date_text = format_iso("ts").alias("date_text")
    return decoded_df.filter("well_formed").select(
        "seq", "ts", "business_day", date_text
    )


PUBLISH_TRANSACTIONS_SQL = """
SELECT DISTINCT seq, city || '.' || retail_id AS topic, retail_id AS message_key,
    replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS date_text
FROM transaction_log
"""


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transactions as JSON messages for store topics and read them back from the outbox."""
    folder = JobFolder.scratch(spark, "publish_transactions")
    published_df = dispatch.publish_transactions(
        folder, read_table(spark, data_dir, "transaction_log")
    )
    return published_df.select(
        "seq",
        "topic",
        F.col("key").alias("message_key"),
        F.get_json_object("value", "$.date").alias("date_text"),
        F.col("value").alias("payload"),
    )


MERGE_STORE_FEEDS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT *, row_number() OVER (PARTITION BY retail_id ORDER BY event_time, feed, seq) AS event_no
FROM (
    SELECT feed, seq, retail_id, received_at AS event_time FROM messages WHERE city IS NOT NULL
    UNION ALL
    SELECT kind, seq, retail_id, ts FROM order_messages WHERE kind IN ('request', 'delivery')
)
"""


def merge_store_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union sales, requests and deliveries into one event log, numbered sequentially per store."""
    messages_df = read_table(spark, data_dir, "broker_messages", parsed=False)
    return messages.merge_store_feeds(
        messages_df, read_table(spark, data_dir, "order_messages")
    )


MERGE_TRANSACTION_LOG_SQL = f"""
WITH {MESSAGES_CTE}
SELECT txn_id, origin, seq, ts, client_id, retail_id, len(shopping_list) AS line_count, total_cost,
    count(*) OVER (PARTITION BY txn_id) AS copies
FROM (
    SELECT 'log' AS origin, * FROM transaction_log
    UNION ALL BY NAME
    SELECT 'broker' AS origin, * FROM messages WHERE feed = 'valid' AND well_formed
)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY origin DESC, seq) = 1
"""


def merge_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending valid sales into the transaction log, deduplicating by transaction ID."""
    folder = JobFolder.scratch(spark, "merge_transaction_log")
    transactions_df, messages_df = read_tables(
        spark, data_dir, "transaction_log", "broker_messages"
    )
    merged_df = sales_log.merge_transaction_log(folder, transactions_df, messages_df)
    transaction_cols = (
        "seq",
        "ts",
        "client_id",
        "retail_id",
        line_count(),
        messages.get_stated_total(),
    )
    return cast_decimals_to_double(
        merged_df, "txn_id", "origin", *transaction_cols, "copies"
    )


ASSEMBLE_TRANSACTIONS_SQL = """
WITH priced AS (
    SELECT l_orderkey AS o_orderkey, l_linenumber, l_partkey, l_quantity, l_partkey::TEXT AS upc,
        p_name AS description, p_retailprice::TEXT::DECIMAL(18,2) AS price,
        trunc(l_quantity)::BIGINT AS quantity
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE isfinite(p_retailprice) AND isfinite(l_quantity)
),
baskets AS (
    SELECT o_orderkey, sum(price * quantity) AS total,
        list(struct_pack(upc, description, price, quantity)
             ORDER BY l_linenumber NULLS LAST, l_partkey, l_quantity) AS listed
    FROM priced GROUP BY o_orderkey
)
SELECT o_orderkey::TEXT AS txn_id, o_custkey::TEXT AS client_id, o_orderdate AS ts,
    coalesce(listed, []) AS shopping_list, coalesce(total, 0) AS total_cost
FROM orders LEFT JOIN baskets USING (o_orderkey)
"""


def assemble_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested transactions with totals from flat order, line item and part tables."""
    orders_df, line_items_df, parts_df = read_tables(
        spark, data_dir, "orders", "lineitem", "part"
    )
    headers_df = orders_df.select(
        F.col("o_orderkey").cast("string").alias("txn_id"),
        F.col("o_custkey").cast("string").alias("client_id"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("ts"),
    )
    sort_key = F.struct(
        F.isnull("l_linenumber"), "l_linenumber", "l_partkey", "l_quantity"
    )
    products_df = parts_df.select(
        F.col("p_partkey").alias("l_partkey"),
        F.col("p_partkey").cast("string").alias("upc"),
        F.col("p_name").alias("description"),
        F.col("p_retailprice").try_cast(TOTAL_TYPE).alias("price"),
    )
    enriched_lines_df = line_items_df.join(products_df, "l_partkey").withColumns(
        {
            "txn_id": F.col("l_orderkey").cast("string"),
            "position": sort_key,
            "quantity": F.col("l_quantity").try_cast("bigint"),
        }
    )
    valid_lines_df = enriched_lines_df.dropna(subset=["price", "quantity"])
    return cast_decimals_to_double(
        transactions.assemble_transactions(headers_df, valid_lines_df)
    )


SALES_LINES_SQL = """
SELECT seq, txn_id, ts, client_id, retail_id, total_cost, line_no,
    unnest(shopping_list[line_no + 1])
FROM (
    SELECT *, unnest(list_resize(range(len(shopping_list)), greatest(len(shopping_list), 1)))
        AS line_no
    FROM transaction_log
)
"""


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the transaction log into one row per line item."""
    transactions_df = read_table(spark, data_dir, "transaction_log")
    header_cols = ("seq", "txn_id", "ts", "client_id", "retail_id", "total_cost")
    return cast_decimals_to_double(
        transactions.explode_sales_lines(
            transactions_df.select(*header_cols, "shopping_list")
        )
    )


BASKET_TOTALS_SQL = """
SELECT DISTINCT seq, txn_id, total_cost AS stated_total,
    CASE WHEN list_count(amounts) = len(amounts) THEN coalesce(list_sum(amounts), 0)
    END AS computed_total,
    stated_total - computed_total AS difference,
    CASE WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match' ELSE 'mismatch'
    END AS status
FROM (
    SELECT *, list_transform(shopping_list, lambda l: l.price * l.quantity) AS amounts
    FROM transaction_log
)
"""


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each basket's stated total against the sum of its line items."""
    return cast_decimals_to_double(
        transactions.validate_basket_totals(
            read_table(spark, data_dir, "transaction_log")
        )
    )


UNKNOWN_ID_AUDIT_SQL = f"""
WITH {LINES_CTE}
SELECT check_name, missing_id, count(*) AS occurrences
FROM (
    SELECT 'sale_store', retail_id FROM transaction_log ANTI JOIN stores USING (retail_id)
    UNION ALL SELECT 'sale_client', client_id FROM transaction_log
        ANTI JOIN shoppers USING (client_id)
    UNION ALL SELECT 'sale_product', upc FROM lines ANTI JOIN products USING (upc)
    UNION ALL SELECT 'order_store', retail_id FROM order_messages ANTI JOIN stores USING (retail_id)
    UNION ALL SELECT 'order_product', upc FROM order_messages ANTI JOIN warehouse_stock USING (upc)
    UNION ALL SELECT 'stock_product', upc FROM store_stock ANTI JOIN warehouse_stock USING (upc)
) AS used (check_name, missing_id)
WHERE missing_id IS NOT NULL GROUP BY ALL
"""


def unknown_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced store, customer and product IDs that are missing from the master tables."""
    fact_tables = ("transaction_log", "order_messages", "store_stock")
    master_tables = ("stores", "shoppers", "products", "warehouse_stock")
    transactions_df, orders_df, store_stock_df = read_tables(
        spark, data_dir, *fact_tables
    )
    stores_df, shoppers_df, products_df, warehouse_stock_df = read_tables(
        spark, data_dir, *master_tables
    )
    return audits.audit_unknown_ids(
        {
            "sale_store": (transactions_df, stores_df, "retail_id"),
            "sale_client": (transactions_df, shoppers_df, "client_id"),
            "sale_product": (
                transactions.explode_product_lines(transactions_df),
                products_df,
                "upc",
            ),
            "order_store": (orders_df, stores_df, "retail_id"),
            "order_product": (orders_df, warehouse_stock_df, "upc"),
            "stock_product": (store_stock_df, warehouse_stock_df, "upc"),
        }
    )
