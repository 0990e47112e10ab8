"""Streaming aggregations.

A watermark would drop late-arriving sales, and without one the state grows unbounded. Time-based
aggregates are therefore stored in tables partitioned by day, and each micro-batch overwrites only
the affected partitions. Read them with ``JobFolder.latest_partitions``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.functions.times import day_literal, day_of
from stockloop.operators import messages, turnout
from stockloop.operators.calendar import list_days
from stockloop.operators.transactions import get_stock_movement_lines
from stockloop.plans.incremental import merge_daily_totals
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder, Partitioned, Tables
from stockloop.streaming.runner import Queries, append_rows, commit_batches

ALLOWED_LATENESS = timedelta(hours=24)


def running_velocity(
    folder: JobFolder, feed: DataFrame, every: str | None = None
) -> Queries:
    """Write cumulative units per product to ``velocity`` after every batch of valid sales."""
    decoded_df = messages.decode_valid_messages(feed)
    totals_df = (
        get_stock_movement_lines(decoded_df)
        .groupBy("upc")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("line_count"))
    )
    return [
        commit_batches(
            totals_df,
            folder,
            lambda batch_df: {"velocity": batch_df},
            every,
            mode="complete",
        ),
        append_rows(messages.malformed(decoded_df), folder, "rejects", every),
    ]


def daily_velocity(
    folder: JobFolder,
    feed: DataFrame,
    allowed_delay: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> Queries:
    """Maintain ``daily_velocity`` per product.

    Late-arriving sales are routed to ``late`` and malformed messages to ``rejects``.
    """
    is_late = F.col("received_at") > F.col("ts") + F.lit(allowed_delay)

    def process_batch(batch_df: DataFrame) -> Tables:
        decoded_df = checkpoint(batch_df)
        batch_totals_df = (
            get_stock_movement_lines(decoded_df.filter(~is_late), "price")
            .groupBy("business_day", "upc")
            .agg(
                F.sum("quantity").alias("units"),
                total(F.col("price") * F.col("quantity")).alias("revenue"),
            )
        )
        existing_df = folder.latest_partitions("daily_velocity")
        return {
            "daily_velocity": merge_daily_totals(
                existing_df, batch_totals_df, "business_day", ["upc"]
            ),
            "late": decoded_df.filter(is_late).select(*messages.FEED_COLUMNS),
            "rejects": messages.malformed(decoded_df),
        }

    return [
        commit_batches(
            messages.decode_valid_messages(feed), folder, process_batch, every
        )
    ]


def sliding_revenue(
    folder: JobFolder,
    log: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
    every: str | None = None,
) -> Queries:
    """Maintain ``period_totals`` per city over sliding windows."""

    def process_batch(batch_df: DataFrame) -> Tables:
        batch_totals_df = (
            batch_df.select("*", F.window("ts", length, slide))
            .groupBy(
                F.lower("city").alias("city"),
                F.col("window.start").alias("period_start"),
                F.col("window.end").alias("period_end"),
            )
            .agg(
                F.count("*").alias("transactions"),
                total("total_cost").alias("revenue"),
                F.max("total_cost").alias("max_basket"),
            )
            .withColumn("day", day_of("period_start"))
        )
        existing_df = folder.latest_partitions("period_totals")
        group_keys = batch_totals_df.columns[:3]
        agg_overrides = {"max_basket": F.max("max_basket")}
        return {
            "period_totals": merge_daily_totals(
                existing_df, batch_totals_df, "day", group_keys, agg_overrides
            )
        }

    return [
        commit_batches(
            log.select("city", "ts", "total_cost"), folder, process_batch, every
        )
    ]


def feed_health(
    folder: JobFolder, feed: DataFrame, every: str | None = None
) -> Queries:
    """Maintain ``health`` metrics per topic and arrival day."""

    def process_batch(batch_df: DataFrame) -> Tables:
        batch_metrics_df = messages.feed_health(messages.decode_messages(batch_df))
        existing_df = folder.latest_partitions("health")
        max_lag = F.max("max_lag_micros")
        merged_df = merge_daily_totals(
            existing_df,
            batch_metrics_df,
            "received_day",
            ["topic"],
            {"max_lag_micros": max_lag},
        )
        return {"health": merged_df}

    return [commit_batches(feed, folder, process_batch, every)]


def shopper_visits(
    folder: JobFolder,
    log: DataFrame,
    gap: timedelta = turnout.VISIT_GAP,
    every: str | None = None,
) -> Queries:
    """Sessionize purchases into ``visits``. A late purchase may extend a visit or merge two.

    Visits are partitioned by the ``day`` on which they end.
    """

    def process_batch(batch_df: DataFrame) -> Tables:
        partial_visits_df = turnout.build_partial_visits(batch_df, gap)
        candidate_days = []
        existing_df = folder.latest_partitions("visits")
        if existing_df is not None:
            partial_visits_df = checkpoint(partial_visits_df)
            candidate_days = _get_candidate_days(existing_df, partial_visits_df, gap)
            candidates_df = existing_df.filter(
                F.col("day").isin(*map(day_literal, candidate_days))
            )
            partial_visits_df = partial_visits_df.unionByName(candidates_df.drop("day"))
        visits_df = turnout.merge_visits(partial_visits_df, gap).withColumn(
            "day", day_of("last_ts")
        )
        return {"visits": Partitioned(visits_df, "day", replaces=candidate_days)}

    return [
        commit_batches(
            log.select(*turnout.VISITOR_KEY, "ts", "total_cost"),
            folder,
            process_batch,
            every,
        )
    ]


def _get_candidate_days(
    visits_df: DataFrame, partial_visits_df: DataFrame, gap: timedelta
) -> list[date]:
    """Return the stored day partitions whose visits may merge with ``partial_visits_df``."""
    lookback_day = (F.col("first_ts") - F.lit(gap)).cast("date")
    batch_days_df = partial_visits_df.select(
        F.explode(F.sequence(lookback_day, day_of("last_ts"))).alias("day")
    )
    batch_days = list_days(batch_days_df, "day")
    candidates_df = visits_df.filter(
        F.col("day") >= day_literal(min(batch_days, default=None))
    )
    day_ranges = candidates_df.groupBy("day").agg(F.min(lookback_day)).collect()
    return [
        day
        for day, start in day_ranges
        if any(start <= batch_day <= day for batch_day in batch_days)
    ]
