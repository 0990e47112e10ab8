"""Decode raw messages into typed rows and encode rows as outgoing messages.

All transformations except ``merge_store_feeds`` also support streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions import topics
from stockloop.functions.payloads import order_json, parse_order, parse_sale, sale_json
from stockloop.functions.times import day_of, micros_between, parse_iso
from stockloop.functions.topics import topic_matches
from stockloop.operators.ordered import with_row_number
from stockloop.schemas import MONEY_TYPE, STATED_AMOUNT_TYPE, TOTAL_TYPE, shopping_list

FEED_COLUMNS = ("seq", "topic", "payload", "received_at")
SALES_FEEDS = ("till", "valid")
ORDER_FEEDS = ("request", "delivery")
# Amounts are parsed as doubles, which only guarantee 15 significant digits.
_EXACT_TOTAL = "decimal(15,2)"


def route_topics(feed: DataFrame) -> DataFrame:
    """Add ``feed``, ``city`` and ``retail_id`` columns parsed from the topic name."""
    first, second = (F.get(topics.split_topic(), index) for index in (0, 1))
    is_sale = F.col("feed").isin(*SALES_FEEDS)
    is_order = F.col("feed").isin(*ORDER_FEEDS)
    return feed.withColumn("feed", topics.feed_kind()).withColumns(
        {
            "city": F.when(is_sale, first),
            "retail_id": F.when(is_sale, second).when(is_order, first),
        }
    )


def decode_messages(feed: DataFrame) -> DataFrame:
    """Add routing columns, a ``well_formed`` flag and transaction fields (null if malformed).

    A well-formed payload is a single JSON object with a ``txn_id``, a valid ISO ``date`` and an
    array of line items with numeric amounts and integer quantities. ``in_cents`` indicates whether
    the transaction log can store all of the amounts without loss of precision.
    """
    parsed = (
        route_topics(feed)
        .withColumn("sale", parse_sale("payload"))
        .withColumn("ts", parse_iso(F.col("sale.date")))
    )
    lines = F.col("sale.shopping_list")
    well_formed = (
        F.col("sale.txn_id").isNotNull()
        & F.col("ts").isNotNull()
        & lines.isNotNull()
        & F.forall(lines, lambda line: line.isNotNull())
    )
    fields = {
        "txn_id": F.col("sale.txn_id"),
        "ts": F.col("ts"),
        "business_day": day_of("ts"),
        "client_id": F.col("sale.client_id"),
        "shopping_list": lines.try_cast(shopping_list(STATED_AMOUNT_TYPE)),
        "total_cost": F.col("sale.total_cost").try_cast(STATED_AMOUNT_TYPE),
        "stated_total": F.col("sale.total_cost"),
        "in_cents": _is_lossless_cast(F.col("sale.total_cost"), _EXACT_TOTAL)
        & F.forall(lines["price"], lambda price: _is_lossless_cast(price, MONEY_TYPE)),
    }
    return (
        parsed.withColumn("well_formed", well_formed)
        .withColumns(
            {
                name: F.when(F.col("well_formed"), value)
                for name, value in fields.items()
            }
        )
        .drop("sale")
    )


def decode_till_messages(feed: DataFrame) -> DataFrame:
    """Decode messages from the till topics without parsing other payloads."""
    return decode_messages(feed.filter(topics.feed_kind() == "till"))


def decode_valid_messages(feed: DataFrame) -> DataFrame:
    """Decode messages from the accepted-sales topics."""
    return decode_messages(feed.filter(topics.feed_kind() == "valid"))


def malformed(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that could not be decoded."""
    return decoded.filter(~F.col("well_formed")).select(*FEED_COLUMNS)


def to_log_entries(decoded: DataFrame) -> DataFrame:
    """Convert well-formed messages to the transaction log schema, which has cent precision.

    Sales with an amount that exceeds the supported scale or precision also retain their
    ``stated_total`` and ``stated_payload``.
    """
    is_lossy = ~F.col("in_cents")
    return decoded.filter("well_formed").select(
        "txn_id",
        "ts",
        "client_id",
        "city",
        "retail_id",
        F.col("shopping_list").try_cast(shopping_list()).alias("shopping_list"),
        F.col("total_cost").try_cast(TOTAL_TYPE).alias("total_cost"),
        "seq",
        F.col("received_at").alias("logged_at"),
        F.when(is_lossy, F.col("stated_total")).alias("stated_total"),
        F.when(is_lossy, F.col("payload")).alias("stated_payload"),
    )


def get_stated_total() -> Column:
    """Return the unrounded ``total_cost`` of a decoded message or log entry."""
    return F.coalesce("stated_total", F.col("total_cost").cast("double")).alias(
        "total_cost"
    )


def decode_orders(feed: DataFrame) -> DataFrame:
    """Decode request and delivery messages into the ``order_messages`` schema.

    Unparseable messages are kept with null fields so that consumers can report them as failed.
    """
    kind = F.when(topic_matches(topics.REQUEST_TOPICS), "request").when(
        topic_matches(topics.DELIVERY_TOPICS), "delivery"
    )
    return (
        feed.filter(kind.isNotNull())
        .withColumn("body", parse_order("payload"))
        .select("seq", kind.alias("kind"), F.col("received_at").alias("ts"), "body.*")
    )


def encode_transactions(log: DataFrame) -> DataFrame:
    """Encode logged transactions as outgoing messages for each store's till topic."""
    return to_outbox(
        log, topics.till_topic("city", "retail_id"), sale_json(), F.col("logged_at")
    )


def encode_requests(orders: DataFrame) -> DataFrame:
    """Encode new orders as outgoing request messages to the warehouse."""
    orders = orders.withColumn("seq", F.xxhash64("order_id"))
    return to_outbox(
        orders, topics.request_topic("retail_id"), order_json(), F.col("ts")
    )


def encode_deliveries(requests: DataFrame, sent_at: Column) -> DataFrame:
    """Encode an outgoing delivery message for each request."""
    return to_outbox(
        requests, topics.delivery_topic("retail_id"), order_json(), sent_at
    )


def to_outbox(
    df: DataFrame, topic: Column, value: Column, sent_at: Column
) -> DataFrame:
    """Build outgoing messages, keyed by store so that the broker preserves per-store ordering."""
    return df.select(
        "seq",
        topic.alias("topic"),
        F.col("retail_id").alias("key"),
        value.alias("value"),
        sent_at.alias("sent_at"),
    )


def merge_store_feeds(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Union sales, requests and deliveries and number them per store, keeping duplicates."""
    sales = route_topics(feed).select(
        "feed", "seq", "retail_id", F.col("received_at").alias("event_time")
    )
    restocks = orders.select(
        F.col("kind").alias("feed"), "seq", "retail_id", F.col("ts").alias("event_time")
    )
    events = sales.filter(F.col("feed").isin(*SALES_FEEDS)).unionByName(
        restocks.filter(F.col("feed").isin(*ORDER_FEEDS))
    )
    journal = with_row_number(
        events, "event_no", ["event_time", "feed", "seq"], by=["retail_id"]
    )
    return journal.select(*events.columns, "event_no")


def feed_health(decoded: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count malformed, late and early (clock-skewed) messages per topic and arrival day."""
    tolerance_micros = tolerance_seconds * 1_000_000
    return (
        decoded.withColumn("lag", micros_between("ts", "received_at"))
        .groupBy("topic", day_of("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("well_formed")).alias("malformed"),
            F.count_if(F.col("lag") > tolerance_micros).alias("late"),
            F.count_if(F.col("lag") < -tolerance_micros).alias("early"),
            F.max("lag").alias("max_lag_micros"),
        )
    )


def _is_lossless_cast(amount: Column, data_type: str) -> Column:
    return amount.try_cast(data_type).cast("double").eqNullSafe(amount)
