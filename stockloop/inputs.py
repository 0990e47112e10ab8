"""Resolve and read a job's input tables, which may be stored in different locations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.functions.topics import DELIVERY_TOPICS, REQUEST_TOPICS, till_topic
from stockloop.operators.messages import decode_orders
from stockloop.schemas import TABLE_SCHEMAS
from stockloop.sources.broker import Subscription, read_messages
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import is_table, stream_parquet, table_path
from stockloop.sources.web_files import read_captures, read_pages

_RAW_FILE_READERS = {"shop_captures": read_captures, "store_pages": read_pages}


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables in ``data_dir``, with per-table location overrides in ``elsewhere``.

    ``batch_limit`` is the maximum number of files or Kafka records per micro-batch.
    """

    spark: SparkSession
    data_dir: str | None = None
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    batch_limit: int | None = None

    def location(self, name: str) -> str:
        """Resolve the source location of table ``name``."""
        if name in self.elsewhere:
            return self.elsewhere[name].rstrip("/")
        if self.data_dir is None:
            raise LookupError(f"no location for table {name}")
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read a table from Parquet, another job's output, or a directory of saved web files."""
        location = self.location(name)
        if name in _RAW_FILE_READERS and not is_table(location):
            return _RAW_FILE_READERS[name](self.spark, location)
        committed_df = JobFolder(self.spark, location).latest_partitions(name)
        if committed_df is not None:
            return committed_df
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a stream."""
        return stream_parquet(
            self.spark, self.location(name), TABLE_SCHEMAS[name], self.batch_limit
        )

    def feed(self, subscription: Subscription) -> DataFrame:
        """Stream the subscribed topics from ``broker_messages``."""
        location = self.location("broker_messages")
        return read_messages(self.spark, location, subscription, self.batch_limit)

    def order_stream(self) -> DataFrame:
        """Stream ``order_messages`` from a ``.parquet`` table or a feed's order topics."""
        location = self.location("order_messages")
        if is_table(location):
            return self.stream("order_messages")
        subscription = Subscription(pattern=f"{REQUEST_TOPICS}|{DELIVERY_TOPICS}")
        return decode_orders(
            read_messages(self.spark, location, subscription, self.batch_limit)
        )

    def of_stores(
        self, df: DataFrame, till_topics: Subscription, shared: bool = False
    ) -> DataFrame:
        """Filter ``df`` to the stores selected by the ``till_topics`` subscription.

        A topic list identifies stores directly; a pattern is matched against the ``stores`` table.
        Rows with a null ``retail_id`` pass through unchanged or, if ``shared`` is true, are
        replicated for each selected store.
        """
        if till_topics.pattern:
            topics_df = self.table("stores").withColumn(
                "topic", till_topic("city", "retail_id")
            )
            stores_df = topics_df.filter(till_topics.condition()).select(
                F.col("retail_id").alias("chosen")
            )
        else:
            stores_df = self.spark.createDataFrame(
                [*zip(till_topics.store_ids())], "chosen string"
            )
        join_keys = F.array("chosen", F.lit(None)) if shared else F.array("chosen")
        stores_df = stores_df.withColumn("scope", F.explode(join_keys))
        return (
            df.join(stores_df, F.col("retail_id").eqNullSafe(F.col("scope")), "left")
            .filter(
                F.col("chosen").isNotNull()
                | (F.col("retail_id").isNull() & F.lit(not shared))
            )
            .withColumn("retail_id", F.col("chosen"))
            .select(*df.columns)
        )
