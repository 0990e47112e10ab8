"""Jobs that maintain the transaction log and the aggregates derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.functions.times import day_literal, day_of
from stockloop.operators import messages, sketches
from stockloop.operators.calendar import with_business_day, list_days
from stockloop.operators.transactions import merge_transactions
from stockloop.plans.incremental import PendingRuns, merge_daily_totals
from stockloop.session import checkpoint, materialize_to_parquet
from stockloop.sources.job_folder import JobFolder, Partitioned, retried_on_conflict


def decode_feed(folder: JobFolder, feed: DataFrame) -> DataFrame:
    """Decode every message in ``feed`` and write the malformed ones to ``rejects``.

    Requests and deliveries are legitimate non-sale messages, so they are not rejected.
    """
    rejected_payload = F.when(~F.col("well_formed"), F.col("payload"))
    decoded = checkpoint(
        messages.decode_messages(feed).withColumn("payload", rejected_payload)
    )
    non_order_messages = decoded.filter(~F.col("feed").isin(*messages.ORDER_FEEDS))
    folder.commit({"rejects": messages.malformed(non_order_messages)})
    return decoded.drop("payload")


@retried_on_conflict
def merge_transaction_log(
    folder: JobFolder, log: DataFrame, feed: DataFrame
) -> DataFrame:
    """Merge pending valid sales into ``transaction_log``, deduplicating transactions.

    The log is partitioned by business day, with one partition for undated sales. Malformed messages
    go to ``rejects``. The first run compacts ``log``. Later runs match incoming sales on ``txn_id``
    alone and rewrite only partitions with new sales; stored sales keep their ``origin`` and
    ``copies``.
    """
    decoded = checkpoint(messages.decode_valid_messages(feed))
    incoming = messages.to_log_entries(decoded)
    stored = folder.latest_partitions("transaction_log")
    merged = merge_transactions(log if stored is None else log.limit(0), incoming)
    merged = merged.withColumn("business_day", day_of("ts"))
    if stored is not None:
        merged = materialize_to_parquet(merged)
        existing_ids = stored.select("txn_id").join(merged, "txn_id", "left_semi")
        new_sales = materialize_to_parquet(
            merged.join(existing_ids, "txn_id", "left_anti")
        )
        is_affected_day = F.col("business_day").isin(
            *map(day_literal, list_days(new_sales, "business_day"))
        )
        merged = stored.filter(is_affected_day).unionByName(new_sales)
    daily_partitions = Partitioned(merged, "business_day")
    folder.commit(
        {"transaction_log": daily_partitions, "rejects": messages.malformed(decoded)}
    )
    return folder.latest_partitions("transaction_log")


@retried_on_conflict
def restate_late_sales(
    folder: JobFolder, log: DataFrame, through: date | None = None
) -> DataFrame:
    """Incrementally update daily ``store_totals``, tracking restatements from late-arriving sales.

    A row is attributed to the run for the day it was logged, even if it arrives after that run.
    Sales without a till timestamp have no business day and are written to ``undated_sales``.
    """
    runs = PendingRuns.find(folder, log, through)
    stored = folder.latest_partitions("store_totals")
    if stored is not None and not runs.days:
        return stored

    updates = (
        with_business_day(runs.rows)
        .groupBy("retail_id", "business_day", "run_day")
        .agg(F.count("*").alias("transactions"), total("total_cost").alias("revenue"))
        .groupBy("retail_id", "business_day")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").alias("revenue"),
            F.min_by("revenue", "run_day").alias("first_revenue"),
            (F.count("*") - 1).cast("int").alias("restatements"),
            F.max("run_day").alias("last_run_day"),
            F.sort_array(F.collect_list("run_day")).alias("run_days"),
        )
    )
    first_run_day = F.array_min("run_days")
    same_run_revenue = F.when(
        F.min(first_run_day) == F.max(first_run_day), F.sum("first_revenue")
    )
    run_days = F.sort_array(F.array_distinct(F.flatten(F.collect_list("run_days"))))
    agg_overrides = {
        "first_revenue": same_run_revenue.otherwise(
            F.min_by("first_revenue", first_run_day)
        ),
        "restatements": F.size(run_days) - 1,
        "last_run_day": F.max("last_run_day"),
        "run_days": run_days,
    }
    folder.commit(
        {
            "store_totals": merge_daily_totals(
                stored, updates, "business_day", ["retail_id"], agg_overrides
            ),
            "undated_sales": runs.rows.filter(F.col("ts").isNull()),
            "taken": runs.taken,
        }
    )
    return folder.latest_partitions("store_totals")


@retried_on_conflict
def count_shoppers(folder: JobFolder, log: DataFrame) -> DataFrame:
    """Merge ``log`` into daily ``shopper_sketches`` and estimate distinct customers from them."""
    daily_sketches = sketches.shopper_sketches(log)
    stored = folder.latest("shopper_sketches")
    if stored is not None:
        merged_sketch = F.hll_union_agg("sketch").alias("sketch")
        daily_sketches = (
            stored.unionByName(daily_sketches)
            .groupBy("city", "business_day")
            .agg(merged_sketch)
        )
    folder.commit({"shopper_sketches": daily_sketches})
    return sketches.estimate_distinct_shoppers(folder.latest("shopper_sketches"))
