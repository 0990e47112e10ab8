"""End-of-day job: compute statistics, update warehouse reorder points and dispatch queued orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.functions.times import day_literal, day_of, days_literal, end_of_day
from stockloop.operators.calendar import list_days
from stockloop.operators.messages import encode_deliveries
from stockloop.operators.sales import (
    compute_sales_aggregates,
    compute_velocity_from_aggregates,
)
from stockloop.operators.warehouse import get_queued_requests, update_reorder_points
from stockloop.plans.dispatch import filter_unsent
from stockloop.plans.incremental import PendingRuns
from stockloop.plans.statistics import compute_statistics
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder, Tables, retried_on_conflict


@retried_on_conflict
def daily_close(
    folder: JobFolder,
    log: DataFrame,
    warehouse: DataFrame,
    requests: DataFrame,
    through: date | None = None,
) -> DataFrame:
    """Close every open day up to ``through`` and return ``daily_statistics`` for all closed days.

    Also overwrites ``warehouse_stock``, and appends to ``daily_velocity`` and the ``dispatched``
    outbox. All open days are processed in one pass. A late-arriving row still counts towards its
    original day: statistics from that day onwards are recomputed from the stored ``run_sums``,
    without rescanning the rest of the log.
    """
    runs = PendingRuns.find(folder, log, through)
    if runs.days or folder.latest("daily_statistics") is None:
        folder.commit(_build_daily_close_tables(folder, runs, warehouse, requests))
    return folder.latest("daily_statistics")


def _build_daily_close_tables(
    folder: JobFolder, runs: PendingRuns, warehouse: DataFrame, requests: DataFrame
) -> Tables:
    new_aggregates = checkpoint(compute_sales_aggregates(runs.rows, ["run_day"]))
    saved_statistics, aggregates, days = (
        folder.latest("daily_statistics"),
        new_aggregates,
        runs.days,
    )
    if saved_statistics is not None:
        aggregates = new_aggregates.unionByName(folder.history("run_sums"))
        days = sorted({*days, *list_days(saved_statistics, "run_day")})
    metrics, velocity = compute_statistics(aggregates, ["run_day"])
    latest_velocity = velocity.groupBy("upc").agg(
        F.max_by("velocity", "run_day").alias("velocity")
    )

    unsent_requests = filter_unsent(folder, get_queued_requests(requests, warehouse))
    dispatched = _with_run_day(
        unsent_requests, [day for day in days if day >= runs.days[0]]
    )
    dispatch_counts = dispatched.select("run_day", F.lit(1).alias("dispatched"))
    if saved_statistics is not None:
        dispatch_counts = dispatch_counts.union(
            saved_statistics.select(*dispatch_counts.columns)
        )
    dispatch_counts = dispatch_counts.groupBy("run_day").agg(
        F.sum("dispatched").alias("dispatched")
    )
    run_index = F.array_position(days_literal(days), F.col("run_day")) - 1
    statistics = (
        _with_rop_total(metrics, velocity, warehouse)
        .withColumn("trial_number", run_index.cast("int"))
        .join(dispatch_counts, "run_day", "left")
        .fillna(0, "dispatched")
    )
    if saved_statistics is not None:
        is_unchanged = F.col("run_day") < day_literal(runs.days[0])
        statistics = saved_statistics.filter(is_unchanged).unionByName(
            statistics.filter(~is_unchanged)
        )
    updated_warehouse = update_reorder_points(warehouse, latest_velocity)
    return {
        "daily_statistics": statistics,
        "daily_velocity": compute_velocity_from_aggregates(new_aggregates, ["run_day"]),
        "warehouse_stock": updated_warehouse.select(*warehouse.columns),
        "dispatched": encode_deliveries(dispatched, end_of_day("run_day")),
        "run_sums": new_aggregates,
        "taken": runs.taken,
    }


def _with_run_day(requests: DataFrame, run_days: list[date]) -> DataFrame:
    """Assign each request the first of ``run_days`` on or after its date; drop those with none."""
    days = days_literal(run_days)
    request_day = day_of("ts")
    next_run_day = F.get(F.filter(days, lambda day: day > request_day), 0)
    run_day = F.when(F.array_contains(days, request_day), request_day).otherwise(
        next_run_day
    )
    return requests.filter(request_day <= F.array_max(days)).withColumn(
        "run_day", run_day
    )


def _with_rop_total(
    metrics: DataFrame, velocity: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Add ``rop_total`` per run: the opening sum of reorder points plus the cumulative changes."""
    previous_rop = F.lag("rop").over(Window.partitionBy("upc").orderBy("run_day"))
    changes = (
        update_reorder_points(warehouse, velocity)
        .filter(F.col("run_day").isNotNull())
        .withColumn("change", F.col("rop") - F.coalesce(previous_rop, "old_rop"))
        .groupBy("run_day")
        .agg(F.sum("change").alias("change"))
        .agg(F.sort_array(F.collect_list(F.struct("run_day", "change"))))
    )

    def accumulate_change(acc: Column, run: Column) -> Column:
        return acc + F.when(
            run["run_day"] <= F.col("run_day"), run["change"]
        ).otherwise(0.0)

    opening_total = warehouse.agg(total("rop"))
    return (
        metrics.withColumns(
            {"changes": changes.scalar(), "opening": opening_total.scalar()}
        )
        .withColumn("rop_total", F.aggregate("changes", "opening", accumulate_change))
        .drop("changes", "opening")
    )
