"""Jobs that write messages to an outbox, skipping any that have already been sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators import orders
from stockloop.operators.messages import encode_deliveries, encode_transactions
from stockloop.operators.warehouse import get_queued_requests
from stockloop.sources.job_folder import JobFolder, retried_on_conflict


def filter_unsent(
    folder: JobFolder, df: DataFrame, outbox: str = "dispatched"
) -> DataFrame:
    """Return the rows of ``df`` with no message in ``outbox`` for the same store and ``seq``."""
    sent = folder.history(outbox)
    if sent is None:
        return df
    return df.join(
        sent.withColumnRenamed("key", "retail_id"), ["seq", "retail_id"], "left_anti"
    )


@retried_on_conflict
def dispatch_orders(
    folder: JobFolder, messages: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Dispatch each queued, undelivered request in full and return the delivery messages sent."""
    pending_requests = orders.filter_undelivered(
        get_queued_requests(orders.requests(messages), warehouse),
        orders.deliveries(messages),
    )
    outgoing = encode_deliveries(
        filter_unsent(folder, pending_requests), F.localtimestamp()
    )
    folder.commit({"dispatched": outgoing})
    return folder.latest("dispatched")


@retried_on_conflict
def publish_transactions(folder: JobFolder, log: DataFrame) -> DataFrame:
    """Publish each log record once to its store's till topic; return all ``published`` messages."""
    unsent = filter_unsent(folder, log.dropDuplicates(["seq"]), "published")
    folder.commit({"published": encode_transactions(unsent)})
    return folder.history("published")
