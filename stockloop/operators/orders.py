"""Match and analyse restock orders: store requests and the corresponding warehouse deliveries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.times import day_of, hours_between, timestamp_ntz_literal
from stockloop.operators.joins import join_aggregate
from stockloop.operators.ordered import first_per_key, with_row_number
from stockloop.session import checkpoint, materialize_to_parquet

ORDER_FIELDS = ("order_id", "retail_id", "upc", "quantity")
DELIVERY_TIMEOUT = timedelta(hours=72)


def requests(messages: DataFrame) -> DataFrame:
    """Return the request messages sent from stores to the warehouse."""
    return messages.filter(F.col("kind") == "request")


def deliveries(messages: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return warehouse-to-store delivery messages, optionally only those at or after ``since``."""
    delivery_df = messages.filter(F.col("kind") == "delivery")
    return (
        delivery_df.filter(F.col("ts") >= timestamp_ntz_literal(since))
        if since
        else delivery_df
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest message per order. All input messages must be of the same kind."""
    return first_per_key(messages, ["order_id"], ["ts", "seq"])


def match_requests_to_deliveries(messages: DataFrame) -> DataFrame:
    """Return each order's earliest ``request`` and ``delivery`` and its ``messages`` count."""
    message = F.struct("ts", "seq", "retail_id", "upc", "quantity")
    kinds = ("request", "delivery")
    earliest_by_kind = (
        F.min(F.when(F.col("kind") == kind, message)).alias(kind) for kind in kinds
    )
    return (
        messages.filter(F.col("kind").isin(*kinds))
        .groupBy("order_id")
        .agg(*earliest_by_kind, F.count("*").alias("messages"))
    )


def compute_order_lead_times(messages: DataFrame) -> DataFrame:
    """Compute the lead time in hours (``wait``) for each requested order.

    The lead time is null if the delivery is missing or precedes the request.
    """
    matched = match_requests_to_deliveries(messages).filter(
        F.col("request").isNotNull()
    )
    lead_time_hours = hours_between("request.ts", "delivery.ts")
    return matched.select(
        "order_id",
        "request.retail_id",
        "request.upc",
        F.col("request.ts").alias("requested_at"),
        F.col("delivery.ts").alias("delivered_at"),
        F.when(lead_time_hours >= 0, lead_time_hours).alias("wait"),
    )


def reconcile_orders(messages: DataFrame) -> DataFrame:
    """Reconcile each order's request with its delivery and assign a status.

    The status is one of open, unrequested, out_of_order, altered or fulfilled.
    """
    request = F.col("request")
    delivery = F.col("delivery")
    status = (
        F.when(delivery.isNull(), "open")
        .when(request.isNull(), "unrequested")
        .when(delivery["ts"] < request["ts"], "out_of_order")
        .when(
            request.dropFields("ts", "seq") != delivery.dropFields("ts", "seq"),
            "altered",
        )
        .otherwise("fulfilled")
    )
    unique_count = request.isNotNull().cast("int") + delivery.isNotNull().cast("int")
    return match_requests_to_deliveries(messages).select(
        "order_id",
        F.coalesce(request, delivery)["retail_id"].alias("retail_id"),
        F.coalesce(request, delivery)["upc"].alias("upc"),
        request["ts"].alias("requested_at"),
        request["quantity"].alias("requested_units"),
        delivery["ts"].alias("delivered_at"),
        delivery["quantity"].alias("delivered_units"),
        (F.col("messages") - unique_count).alias("repeats"),
        status.alias("status"),
    )


def filter_undelivered(request_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    """Return the requests whose ``order_id`` has no matching delivery."""
    return join_aggregate(
        request_df, delivery_df.select("order_id").distinct(), ["order_id"], "left_anti"
    )


def lead_time_performance(messages: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Compare actual and planned lead times per product, including exact percentiles."""
    elapsed_days = F.datediff(day_of("delivered_at"), day_of("requested_at"))
    lead_times = checkpoint(
        compute_order_lead_times(messages)
        .filter(F.col("wait").isNotNull())
        .join(warehouse, "upc")
        .select(
            "upc",
            "lead_time",
            "wait",
            (elapsed_days <= F.col("lead_time")).alias("on_time"),
        )
    )
    summary = lead_times.groupBy("upc", "lead_time").agg(
        F.count("*").alias("order_count"),
        F.avg("wait").alias("mean_hours"),
        F.avg(F.col("on_time").cast("int")).alias("on_time_share"),
    )
    # The tie-breaker lets many equal lead times be split across range partitions.
    sort_keys = lead_times.select(
        "upc", "wait", F.monotonically_increasing_id().alias("tie")
    )
    ranked = with_row_number(sort_keys, "rank", ["wait", "tie"], by=["upc"])

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("order_count") * percent, F.col("wait"))
        )

    return (
        ranked.join(materialize_to_parquet(summary), "upc")
        .groupBy("upc", "lead_time", "order_count", "mean_hours")
        .agg(
            percentile(50).alias("median_hours"),
            percentile(90).alias("p90_hours"),
            F.max("on_time_share").alias("on_time_share"),
        )
    )


def find_overdue_requests(
    messages: DataFrame, timeout: timedelta = DELIVERY_TIMEOUT
) -> DataFrame:
    """Return requests with no matching delivery between their timestamp and their ``deadline``.

    Messages are bucketed into tumbling windows of length ``timeout``. Each request only needs to be
    checked against the last delivery in its own window and the first in the next, which avoids a
    many-to-many join for frequently resent orders.
    """
    window_start = F.window("ts", f"{int(timeout.total_seconds())} seconds")[
        "start"
    ].alias("period")
    delivery_df = deliveries(messages).select("order_id", "ts", window_start)
    request_windows = F.array(
        F.struct("period", F.lit(True).alias("same")),
        F.struct(
            (F.col("period") - F.lit(timeout)).alias("period"),
            F.lit(False).alias("same"),
        ),
    )
    candidates = (
        delivery_df.select("order_id", "ts", F.inline(request_windows))
        .groupBy("order_id", "period")
        .agg(
            F.max(F.when(F.col("same"), F.col("ts"))).alias("last_in_period"),
            F.min(F.when(~F.col("same"), F.col("ts"))).alias("first_in_next"),
        )
    )
    request_df = requests(messages).select(
        *messages.columns,
        window_start,
        (F.col("ts") + F.lit(timeout)).alias("deadline"),
    )
    is_on_time = (F.col("last_in_period") >= F.col("ts")) | (
        F.col("first_in_next") <= F.col("deadline")
    )
    return (
        join_aggregate(request_df, candidates, ["order_id", "period"], "left")
        .filter(~F.coalesce(is_on_time, F.lit(False)))
        .select(*messages.columns, "deadline")
    )
