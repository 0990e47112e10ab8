"""The end-to-end replenishment loop as streaming jobs, each consuming an upstream job's outbox.

::

    tills -> checkout -> valid sales ------> archive -> log -------+
               ^   +---> restock requests -> intake --> order log -+-> daily close
               +------------------------ deliveries ---------------------+
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.baskets import sum_non_null
from stockloop.functions.times import day_literal, day_of
from stockloop.functions.topics import TILL_TOPICS, topic_matches
from stockloop.operators.calendar import list_days
from stockloop.operators.messages import decode_orders
from stockloop.plans.daily_close import daily_close
from stockloop.schemas import FEED_SCHEMA, OUTBOX_SCHEMA
from stockloop.session import scratch_path
from stockloop.sources.broker import outbox_to_feed
from stockloop.sources.job_folder import JobFolder
from stockloop.streaming.feeds import archive_transactions, read_archived_log
from stockloop.streaming.runner import Queries
from stockloop.streaming.stores import store_checkout
from stockloop.streaming.warehouse import pending_orders

_ARRIVAL_DAY_COLUMN = "arrival_day"
# Without a trigger interval, idle queries list files continuously and slow down the active one.
_REPLAY_TRIGGER = "200 milliseconds"


class LiveLoop:
    """Context manager that runs the checkout, archive and order intake jobs under ``folder``."""

    def __init__(
        self,
        folder: JobFolder,
        tills: DataFrame,
        stock: DataFrame,
        warehouse: DataFrame,
        every: str = "1 minute",
    ) -> None:
        self.checkout, self.archive, self.intake, self.close = (
            JobFolder(folder.spark, folder.path(name))
            for name in ("checkout", "archive", "intake", "close")
        )
        self._tills = tills
        self._stock = stock
        self._warehouse = warehouse
        self._every = every
        self._queries: Queries = []

    def __enter__(self) -> LiveLoop:
        def stream_outbox(folder: JobFolder, outbox: str) -> DataFrame:
            return outbox_to_feed(folder.follow(outbox, OUTBOX_SCHEMA))

        deliveries_df = decode_orders(stream_outbox(self.close, "dispatched"))
        requests_df = decode_orders(stream_outbox(self.checkout, "order_requests"))
        sales_df = stream_outbox(self.checkout, "valid_sales")
        every = self._every
        try:
            self._queries += store_checkout(
                self.checkout, self._tills, deliveries_df, self._stock, every
            )
            self._queries += archive_transactions(self.archive, sales_df, every)
            self._queries += pending_orders(
                self.intake, requests_df, self._warehouse, every
            )
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._queries:
            self._queries.pop().stop()

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        for query in self._queries:
            query.processAllAvailable()

    def close_day(self, day: date | None = None) -> None:
        """Run the daily close up to ``day``, dispatching the orders back to the checkout job."""
        self.catch_up()
        orders_df = self.intake.history("order_log")
        if orders_df is not None:
            warehouse_df = self.intake.latest("warehouse_stock")
            daily_close(
                self.close,
                read_archived_log(self.archive),
                warehouse_df,
                orders_df,
                day,
            )

    def report(self) -> DataFrame:
        """Return metrics for each stage of the loop by store and arrival day."""

        def sum_by_store_day(
            df: DataFrame, time_col: str, **metrics: object
        ) -> DataFrame:
            agg_exprs = (
                F.sum(value).cast("bigint").alias(name)
                for name, value in metrics.items()
            )
            return df.groupBy("retail_id", day_of(time_col).alias("business_day")).agg(
                *agg_exprs
            )

        verdict = F.col("verdict")
        join_keys = ["retail_id", "business_day"]
        report_df = sum_by_store_day(
            self.checkout.history("verdicts"),
            "received_at",
            accepted=(verdict == "accepted").cast("int"),
            rejected=(verdict == "rejected").cast("int"),
            malformed=(verdict == "malformed").cast("int"),
            orders_raised="orders_raised",
        )
        units = sum_non_null("shopping_list.quantity")
        archive_metrics_df = sum_by_store_day(
            read_archived_log(self.archive),
            "logged_at",
            archived=F.lit(1),
            sold_units=units,
        )
        orders_df = self.intake.history("order_log")
        dispatched_df = self.close.history("dispatched").select(
            "seq", F.col("key").alias("retail_id")
        )
        intake_metrics_df = sum_by_store_day(orders_df, "ts", orders_queued=F.lit(1))
        dispatch_metrics_df = sum_by_store_day(
            orders_df.join(dispatched_df, dispatched_df.columns, "left_semi"),
            "ts",
            orders_dispatched=F.lit(1),
            delivered_units="quantity",
        )
        for metrics_df in (archive_metrics_df, intake_metrics_df, dispatch_metrics_df):
            report_df = report_df.join(metrics_df, join_keys, "left")
        return report_df.fillna(0)


def replay_live(
    folder: JobFolder, feed: DataFrame, stock: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Replay a recorded feed through the loop one arrival day at a time and return the report."""
    tills_df = _partition_by_arrival_day(feed.filter(topic_matches(TILL_TOPICS)))
    inbox = JobFolder(folder.spark, folder.path("inbox"))
    stream_df = inbox.follow("tills", FEED_SCHEMA)

    def publish_day(day: date) -> None:
        day_df = tills_df.filter(
            F.col(_ARRIVAL_DAY_COLUMN) == F.unix_date(day_literal(day))
        ).drop(_ARRIVAL_DAY_COLUMN)
        inbox.commit_batch("replay", day.toordinal(), lambda: {"tills": day_df})

    with LiveLoop(folder, stream_df, stock, warehouse, every=_REPLAY_TRIGGER) as loop:
        # Run one day even for an empty feed so that every job creates its tables.
        for day in list_days(tills_df, "received_at") or [date.min]:
            publish_day(day)
            loop.close_day(day)
            loop.catch_up()
    return loop.report()


def _partition_by_arrival_day(feed: DataFrame) -> DataFrame:
    """Materialize ``feed`` partitioned by arrival day, with one file per core in each partition.

    A recorded feed is sorted by time, so each day spans very few files, which would limit decoding
    parallelism. This also scans the source once rather than once per day.
    """
    spark = feed.sparkSession
    dated_df = feed.withColumn(_ARRIVAL_DAY_COLUMN, F.unix_date(day_of("received_at")))
    path = scratch_path(spark, "feed")
    repartitioned_df = dated_df.repartition(
        spark.sparkContext.defaultParallelism, "seq"
    )
    repartitioned_df.write.partitionBy(_ARRIVAL_DAY_COLUMN).parquet(path)
    return spark.read.schema(dated_df.schema).parquet(path)
