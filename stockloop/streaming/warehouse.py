"""Warehouse streaming jobs: request intake, stock balance alerts and overdue order alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators import orders
from stockloop.operators.warehouse import (
    deduct_reserved_stock,
    compute_balance_alerts,
    validate_requests,
)
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder, Tables
from stockloop.streaming.runner import (
    Queries,
    commit_batches,
    commit_in_order,
    require_no_rate_limit,
)


def pending_orders(
    folder: JobFolder,
    requests: DataFrame,
    warehouse: DataFrame,
    every: str | None = None,
) -> Queries:
    """Reserve ``warehouse_stock`` for requests; append to ``order_log`` and ``failed_requests``."""

    def process_batch(batch: DataFrame) -> Tables:
        stock = folder.latest("warehouse_stock", warehouse)
        validated = validate_requests(batch, stock)
        is_queued = F.col("status") == "queued"
        return {
            "order_log": validated.filter(is_queued),
            "failed_requests": validated.filter(~is_queued),
            "warehouse_stock": deduct_reserved_stock(stock, batch),
        }

    return [commit_batches(requests, folder, process_batch, every)]


def warehouse_alerts(
    folder: JobFolder,
    requests: DataFrame,
    warehouse: DataFrame,
    every: str | None = None,
    batch_limit: int | None = None,
) -> Queries:
    """Append to ``alerts`` when a product's balance falls below its reorder point or zero.

    Each alert type is emitted at most once per product.
    """

    def process_batch(batch: DataFrame) -> Tables:
        stock = folder.latest("warehouse_stock", warehouse)
        existing_alerts = folder.history("alerts")
        alerts = compute_balance_alerts(stock, batch)
        if existing_alerts is not None:
            alerts = alerts.join(existing_alerts, ["upc", "alert"], "left_anti")
        return {
            "alerts": alerts,
            "warehouse_stock": deduct_reserved_stock(stock, batch),
        }

    return [
        commit_in_order(
            require_no_rate_limit(requests),
            "ts",
            folder,
            process_batch,
            every,
            batch_limit,
        )
    ]


def overdue_orders(
    folder: JobFolder,
    messages: DataFrame,
    patience: timedelta = orders.DELIVERY_TIMEOUT,
    every: str | None = None,
    batch_limit: int | None = None,
) -> Queries:
    """Append an undelivered request to ``alerts`` once event time passes its deadline.

    The ``waiting`` state table holds open requests, plus recent deliveries in case their request
    arrives late. A watermark is not used because it only has millisecond precision.
    """

    def process_batch(batch: DataFrame) -> Tables:
        state = folder.latest("waiting")
        events = batch if state is None else batch.unionByName(state)
        max_event_time = events.agg(F.max("ts")).scalar()
        unfulfilled = checkpoint(
            orders.find_overdue_requests(events, patience).withColumn(
                "overdue", F.col("deadline") < max_event_time
            )
        )
        recent_deliveries = orders.deliveries(events).filter(
            F.col("ts") + F.lit(patience) >= max_event_time
        )
        return {
            "alerts": unfulfilled.filter("overdue").select(
                "seq", *orders.ORDER_FIELDS, "deadline"
            ),
            "waiting": unfulfilled.filter("not overdue")
            .select(*recent_deliveries.columns)
            .unionByName(recent_deliveries),
        }

    return [
        commit_in_order(
            require_no_rate_limit(messages),
            "ts",
            folder,
            process_batch,
            every,
            batch_limit,
        )
    ]
