"""Helpers for running streaming queries that checkpoint to their job folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockloop.functions.times import day_literal, day_of
from stockloop.operators.calendar import list_days
from stockloop.session import materialize_to_parquet
from stockloop.sources.job_folder import JobFolder, Tables, get_streaming_query_id
from stockloop.sources.tables import is_rate_limited

Queries = list[StreamingQuery]
_POLL_SECONDS = 1
_ALL_DAYS = date.max.toordinal()


def start(
    writer: DataStreamWriter, folder: JobFolder, name: str, every: str | None = None
) -> StreamingQuery:
    """Start ``writer`` using the checkpoint called ``name`` in ``folder``."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", folder.path(f"_checkpoints/{name}")
    ).start()


def append_rows(
    stream_df: DataFrame,
    folder: JobFolder,
    name: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append ``stream_df`` exactly once to the Parquet table at ``folder.path(name)``."""
    writer = stream_df.writeStream.format("parquet").option("path", folder.path(name))
    return start(writer.partitionBy(*partition_by), folder, name, every)


def commit_batches(
    stream_df: DataFrame,
    folder: JobFolder,
    process_batch: Callable[[DataFrame], Tables],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Commit the result of ``process_batch`` exactly once for each micro-batch.

    State and output are committed atomically, so ``process_batch`` sees the state left by the
    previous batch. Replaying an already committed batch is a no-op.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not folder.commit_batch(
            get_streaming_query_id(batch_df), batch_id, lambda: process_batch(batch_df)
        ):
            _consume_batch(batch_df)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(on_batch)
    return start(writer, folder, "batches", every)


def commit_in_order(
    stream_df: DataFrame,
    arrival_col: str,
    folder: JobFolder,
    process_batch: Callable[[DataFrame], Tables],
    every: str | None = None,
    batch_limit: int | None = None,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Commit like ``commit_batches``, for jobs whose results depend on ``arrival_col`` order.

    Each micro-batch reads all available data from every source, because per-source rate limits
    would let one source get ahead of another. Instead, ``batch_limit`` splits the output of
    ``preprocess`` into chunks of that many days, each committed separately. Results do not depend
    on the limit, even if it changes across restarts.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A chunk's ID combines the micro-batch ID with the ordinal of the chunk's last day.
        query_id = get_streaming_query_id(batch_df)
        base_id = batch_id * _ALL_DAYS
        committed_ordinal = folder.last_batch(query_id) - base_id
        if committed_ordinal >= _ALL_DAYS:
            return _consume_batch(batch_df)
        pending_df, boundaries = preprocess(batch_df), []
        if batch_limit:
            pending_df = materialize_to_parquet(
                pending_df.sortWithinPartitions(arrival_col)
            )
            boundaries = list_days(pending_df, arrival_col)[
                batch_limit - 1 : -1 : batch_limit
            ]
        if committed_ordinal > 0:
            pending_df = pending_df.filter(
                day_of(arrival_col) > day_literal(date.fromordinal(committed_ordinal))
            )
        for lower, upper in zip([None, *boundaries], [*boundaries, date.max]):
            chunk_df = (
                pending_df.filter(day_of(arrival_col) > day_literal(lower))
                if lower
                else pending_df
            )
            chunk_df = (
                chunk_df.filter(day_of(arrival_col) <= day_literal(upper))
                if upper < date.max
                else chunk_df
            )
            folder.commit_batch(
                query_id, base_id + upper.toordinal(), partial(process_batch, chunk_df)
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    return start(writer, folder, "batches", every)


def require_no_rate_limit(stream_df: DataFrame) -> DataFrame:
    """Return ``stream_df``, or raise if a rate limit would break ``commit_in_order`` ordering."""
    if is_rate_limited(stream_df):
        raise ValueError(
            "this job depends on order: give the batch limit to it, not to its source"
        )
    return stream_df


def await_termination(queries: Queries) -> None:
    """Block until all ``queries`` have ended. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _consume_batch(batch_df: DataFrame) -> None:
    """Force evaluation of the batch, as upstream stateful operators only save state if it runs."""
    batch_df.write.format("noop").mode("append").save()
