"""Streaming jobs that archive, preview, deduplicate and forward sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.times import day_of
from stockloop.operators.messages import (
    FEED_COLUMNS,
    to_log_entries,
    malformed,
    decode_till_messages,
    decode_valid_messages,
)
from stockloop.operators.transactions import explode_sales_lines
from stockloop.plans.statistics import sales_statistics
from stockloop.schemas import (
    STATED_FIELDS_SCHEMA,
    OUTBOX_SCHEMA,
    TRANSACTION_LOG_SCHEMA,
)
from stockloop.session import checkpoint
from stockloop.sources.broker import write_messages
from stockloop.sources.job_folder import JobFolder, Tables
from stockloop.streaming.runner import (
    Queries,
    append_rows,
    commit_in_order,
    start,
    require_no_rate_limit,
)


def archive_transactions(
    folder: JobFolder, feed: DataFrame, every: str | None = None
) -> Queries:
    """Append valid sales to ``transaction_log`` by business day, malformed ones to ``rejects``."""
    decoded_df = decode_valid_messages(feed)
    entries_df = to_log_entries(decoded_df).withColumn("business_day", day_of("ts"))
    return [
        append_rows(
            entries_df, folder, "transaction_log", every, partition_by=["business_day"]
        ),
        append_rows(malformed(decoded_df), folder, "rejects", every),
    ]


def read_archived_log(folder: JobFolder) -> DataFrame:
    """Read the transaction log written by ``archive_transactions``."""
    reader = folder.spark.read.schema(
        f"{TRANSACTION_LOG_SCHEMA}, {STATED_FIELDS_SCHEMA}, business_day date"
    )
    return reader.parquet(folder.path("transaction_log"))


def drain_transactions(
    folder: JobFolder, log: DataFrame, every: str | None = None
) -> Queries:
    """Pass each micro-batch of new log entries to the statistics job as its next trial.

    The checkpoint tracks which files were processed, so the log itself is never truncated.
    """
    writer = log.select(
        "client_id", "shopping_list", "total_cost"
    ).writeStream.foreachBatch(
        lambda batch_df, batch_id: sales_statistics(folder, batch_df, batch_id)
    )
    return [start(writer, folder, "drain", every)]


def preview_lines(feed: DataFrame) -> DataFrame:
    """Explode the till feed into one row per line item, keeping one row for an empty basket."""
    baskets_df = decode_till_messages(feed).filter("well_formed")
    return explode_sales_lines(
        baskets_df.select("seq", "txn_id", "retail_id", "shopping_list")
    )


def preview_stream(
    folder: JobFolder, feed: DataFrame, console: bool = False, every: str | None = None
) -> Queries:
    """Stream ``preview_lines`` to the console or to ``lines``, a table readable during the run."""
    lines_df = preview_lines(feed)
    if console:
        return [start(lines_df.writeStream.format("console"), folder, "console", every)]
    return [append_rows(lines_df, folder, "lines", every)]


def dedupe_sales(
    folder: JobFolder,
    feed: DataFrame,
    every: str | None = None,
    batch_limit: int | None = None,
) -> Queries:
    """Deduplicate well-formed till messages, appending the first per ``txn_id`` to ``passed``.

    Spark's state store holds a running message count per sale, so earlier batches are never reread:
    a sale is new if its count in the batch equals its running count. ``dropDuplicates`` would keep
    an arbitrary duplicate within a micro-batch rather than the first.
    """
    columns = ["txn_id", *FEED_COLUMNS, "retail_id", "ts", "total_cost"]
    baskets_df = (
        decode_till_messages(require_no_rate_limit(feed))
        .filter("well_formed")
        .select(*columns)
    )
    counts_df = baskets_df.groupBy("txn_id").agg(F.count("*").alias("copies"))

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        arrival_order = F.when(F.col("copies").isNull(), F.struct("received_at", "seq"))
        return checkpoint(
            batch_df.groupBy("txn_id")
            .agg(
                F.min_by(F.struct(*columns), arrival_order).alias("first"),
                (F.count(arrival_order) == F.max("copies")).alias("is_new"),
            )
            .filter("is_new")
            .select("first.*")
        )

    def process_batch(new_sales_df: DataFrame) -> Tables:
        return {"passed": new_sales_df}

    combined_df = baskets_df.unionByName(counts_df, allowMissingColumns=True)
    return [
        commit_in_order(
            combined_df,
            "received_at",
            folder,
            process_batch,
            every,
            batch_limit,
            deduplicate,
        )
    ]


def relay_outbox(
    folder: JobFolder, outbox: str, to: str, every: str | None = None
) -> Queries:
    """Publish the messages committed to the job's ``outbox`` table to a broker or folder."""
    writer = write_messages(folder.follow(outbox, OUTBOX_SCHEMA), to)
    return [start(writer, folder, f"relay-{outbox}", every)]
