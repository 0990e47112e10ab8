"""Compute sales statistics for a batch of transactions and save them by trial number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators.sales import (
    compute_summary_metrics,
    compute_sales_aggregates,
    compute_velocity_from_aggregates,
)
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder, Partitioned


def compute_statistics(
    aggregates: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Derive per-group summary metrics and product velocity from ``compute_sales_aggregates``."""
    metrics = compute_summary_metrics(aggregates, group_cols).withColumn(
        "computed_at", F.current_timestamp()
    )
    return metrics, compute_velocity_from_aggregates(aggregates, group_cols)


def sales_statistics(
    folder: JobFolder, transactions: DataFrame, trial: int = 0
) -> DataFrame:
    """Commit ``trial_statistics`` and ``trial_velocity``, overwriting only this trial's partition.

    Returns the statistics of all trials.
    """
    trial_col = "trial_number"
    aggregates = checkpoint(
        compute_sales_aggregates(
            transactions.withColumn(trial_col, F.lit(trial)), [trial_col]
        )
    )
    metrics, velocity = compute_statistics(aggregates, [trial_col])
    folder.commit(
        {
            "trial_statistics": Partitioned(metrics, trial_col, replaces=[trial]),
            "trial_velocity": Partitioned(velocity, trial_col, replaces=[trial]),
        }
    )
    return read_saved_statistics(folder)


def read_saved_statistics(folder: JobFolder) -> DataFrame:
    """Read the latest statistics for every trial in ``folder``."""
    saved = folder.latest_partitions("trial_statistics")
    return saved.select("trial_number", *saved.drop("trial_number").columns)
