"""Streaming message sources and sinks backed by Kafka or a directory.

Kafka requires the ``spark-sql-kafka`` connector on the classpath. The file-based alternative
uses one commit subdirectory per producer, so any number of jobs can write to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockloop.functions.topics import VALID_TOPICS, topic_matches
from stockloop.schemas import FEED_SCHEMA
from stockloop.sources.job_folder import JobFolder, get_streaming_query_id
from stockloop.sources.tables import (
    cut_by_count,
    is_table,
    repartition_single_file,
    stream_parquet,
)

KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 20


@dataclass(frozen=True)
class Subscription:
    """A subscription to one or more ``topics``, or a regex ``pattern`` for full topic names."""

    topics: str | Sequence[str] = ()
    pattern: str | None = None

    def __post_init__(self) -> None:
        if bool(self.topics) == bool(self.pattern):
            raise ValueError("subscribe to either topics or a pattern")

    def condition(self) -> Column:
        """Return a predicate that matches rows whose ``topic`` is in this subscription."""
        return (
            topic_matches(self.pattern)
            if self.pattern
            else F.col("topic").isin(self._names())
        )

    def kafka_options(self) -> dict[str, str]:
        """Return the Kafka source options for this subscription."""
        if self.pattern:
            return {"subscribePattern": self.pattern}
        return {"subscribe": ",".join(self._names())}

    def forwarded(self) -> Subscription:
        """Return a subscription to the accepted-sales topics for these till topics.

        Topics that already end in ``.validtxns`` are included unchanged.
        """
        if self.pattern:
            return Subscription(
                pattern=rf"(?={VALID_TOPICS}\z)(?:{self.pattern})(?:\.validtxns)?"
            )
        till_topics = (name.removesuffix(".validtxns") for name in self._names())
        return Subscription([f"{topic}.validtxns" for topic in till_topics])

    def store_ids(self) -> list[str]:
        """Return the sorted, distinct store IDs parsed from the listed topic names."""
        return sorted({name.split(".")[1] for name in self._names() if "." in name})

    def _names(self) -> list[str]:
        return [self.topics] if isinstance(self.topics, str) else list(self.topics)


def read_messages(
    spark: SparkSession,
    location: str,
    subscription: Subscription,
    batch_limit: int | None = None,
) -> DataFrame:
    """Stream subscribed messages from ``kafka://host:port``, a directory or a recorded table.

    ``batch_limit`` caps the number of Kafka records or files per micro-batch. Jobs that depend
    on message ordering reject streams limited this way and accept their own limit instead.
    """
    if is_table(location):
        recorded_feed = stream_parquet(spark, location, FEED_SCHEMA, batch_limit)
        return repartition_single_file(
            recorded_feed.filter(subscription.condition()), location
        )
    if not location.startswith(KAFKA_SCHEME):
        path_glob = f"{location}/*/version=*/table=messages"
        return stream_parquet(spark, path_glob, FEED_SCHEMA, batch_limit).filter(
            subscription.condition()
        )
    options = {
        **_bootstrap_server_options(location),
        **subscription.kafka_options(),
        "startingOffsets": "earliest",
    }
    if batch_limit:
        options["maxOffsetsPerTrigger"] = str(batch_limit)
    feed = kafka_to_feed(spark.readStream.format("kafka").options(**options).load())
    return cut_by_count(feed) if batch_limit else feed


def write_messages(outbox: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that publishes ``outbox`` to ``location`` for ``read_messages``.

    Delivery is exactly-once for a directory and at-least-once for Kafka.
    """
    if location.startswith(KAFKA_SCHEME):
        records = outbox.select("topic", "key", "value")
        return records.writeStream.format("kafka").options(
            **_bootstrap_server_options(location)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        producer_id = get_streaming_query_id(batch_df)
        producer_folder = JobFolder(batch_df.sparkSession, f"{location}/{producer_id}")
        producer_folder.commit_batch(
            producer_id, batch_id, lambda: {"messages": batch_df}
        )

    return outbox_to_feed(outbox).writeStream.foreachBatch(write_batch)


def kafka_to_feed(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the feed schema.

    ``seq`` holds the offset in its high bits and a topic-partition hash in its low bits.
    """
    partition_hash = F.pmod(
        F.xxhash64("topic", "partition"), F.lit(1 << _PARTITION_BITS)
    )
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + partition_hash).alias("seq"),
        "topic",
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
    )


def outbox_to_feed(outbox: DataFrame) -> DataFrame:
    """Convert outbox messages to the feed schema consumed by downstream jobs."""
    return outbox.select(
        "seq",
        "topic",
        F.col("value").alias("payload"),
        F.col("sent_at").alias("received_at"),
    )


def _bootstrap_server_options(location: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": location.removeprefix(KAFKA_SCHEME)}
