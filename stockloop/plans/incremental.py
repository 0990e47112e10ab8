"""Helpers for incremental jobs: find unprocessed rows and update the affected daily partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.times import day_literal, day_of
from stockloop.operators.calendar import list_days
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder, Partitioned, is_committed


@dataclass(frozen=True)
class PendingRuns:
    """Unprocessed log ``rows``, each tagged with the ``run_day`` on which it was logged.

    ``taken`` records the days processed from each log file, and a job commits it with its results.
    Fully processed files are not read again, and rows in new files are picked up regardless of
    ``logged_at``, so log files must never be rewritten. If the log is not file-backed, or is
    stored in a job folder, progress is tracked per row instead.
    """

    rows: DataFrame
    days: list[date]
    taken: DataFrame

    @classmethod
    def find(
        cls, folder: JobFolder, log: DataFrame, through: date | None = None
    ) -> PendingRuns:
        """Find the rows logged on or before ``through`` that are not yet recorded in ``taken``."""
        processed = folder.history("taken")
        file_id = _file_id(log)
        occurrence = F.row_number().over(
            Window.partitionBy("seq", "txn_id").orderBy("logged_at")
        )
        source_id = (
            F.xxhash64("seq", "txn_id", occurrence) if file_id is None else file_id
        )
        rows = log.withColumns({"source": source_id, "run_day": day_of("logged_at")})
        if processed is not None:
            # Collect only one ID per file, on par with Spark's file listing, which this filter prunes.
            finished_ids = [
                str(row.source) for row in processed.filter("finished").collect()
            ]
            rows = (
                rows.filter(f"source NOT IN ({', '.join(finished_ids)})")
                if finished_ids
                else rows
            )
            rows = rows.join(processed, ["source", "run_day"], "left_anti")

        is_due = F.col("run_day") <= day_literal(through or date.max)
        is_last_day = F.col("run_day") == F.max("run_day").over(
            Window.partitionBy("source")
        )
        pending = rows.select("source", "run_day").distinct()
        progress = checkpoint(
            pending.withColumn("finished", is_last_day & (file_id is not None)).filter(
                is_due
            )
        )
        return cls(
            rows.filter(is_due).drop("source"), list_days(progress, "run_day"), progress
        )


def _file_id(log: DataFrame) -> Column | None:
    if any(map(is_committed, log.inputFiles())):
        return None
    try:
        return F.xxhash64(log.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return None


def merge_daily_totals(
    stored: DataFrame | None,
    updates: DataFrame,
    day_col: str,
    key_cols: Sequence[str],
    agg_overrides: Mapping[str, Column] | None = None,
) -> Partitioned:
    """Merge ``updates`` into the stored totals and return only the affected daily partitions.

    Rows with the same day and ``key_cols`` are summed, except for columns in ``agg_overrides``.
    Other partitions are neither read nor written, so a late row reprocesses only one day.
    """
    if stored is None:
        return Partitioned(updates, day_col)
    updates = checkpoint(updates)
    agg_exprs = (
        (agg_overrides or {})
        .get(field.name, F.sum(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in updates.drop(day_col, *key_cols).schema.toNullable()
    )
    affected = stored.filter(
        F.col(day_col).isin(*map(day_literal, list_days(updates, day_col)))
    )
    return Partitioned(
        affected.unionByName(updates).groupBy(day_col, *key_cols).agg(*agg_exprs),
        day_col,
    )
