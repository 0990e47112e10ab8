"""Naming conventions for the chain's four topic types.

- ``<city>.<store>``: baskets from the tills, not yet validated against stock.
- ``<city>.<store>.validtxns``: accepted sales.
- ``<store>.requestorder``: restock requests to the warehouse.
- ``<store>.receiveorder``: deliveries to the store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TILL_TOPICS = r"[^.]+\.[^.]+"
VALID_TOPICS = TILL_TOPICS + r"\.validtxns"
REQUEST_TOPICS = r"[^.]+\.requestorder"
DELIVERY_TOPICS = r"[^.]+\.receiveorder"
# Order topics also have two segments, so a broker that hosts both needs this stricter pattern.
TILL_TOPICS_ONLY = f"(?!(?:{REQUEST_TOPICS}|{DELIVERY_TOPICS})$){TILL_TOPICS}"


def topic_matches(pattern: str) -> Column:
    """Check whether ``topic`` fully matches ``pattern``, as in a Kafka subscription."""
    return F.col("topic").rlike(rf"\A(?:{pattern})\z")


def split_topic() -> Column:
    """Split ``topic`` into its dot-separated segments."""
    return F.split("topic", r"\.")


def feed_kind() -> Column:
    """Classify ``topic`` as request, delivery, till, valid or other; faster than the regexes."""
    segments = split_topic()
    return (
        F.when(F.array_contains(segments, ""), "other")
        .when(
            (F.size(segments) == 2) & (F.get(segments, 1) == "requestorder"), "request"
        )
        .when(
            (F.size(segments) == 2) & (F.get(segments, 1) == "receiveorder"), "delivery"
        )
        .when(F.size(segments) == 2, "till")
        .when((F.size(segments) == 3) & (F.get(segments, 2) == "validtxns"), "valid")
        .otherwise("other")
    )


def till_topic(city: Column | str, retail_id: Column | str) -> Column:
    """Return the topic that a store's tills publish baskets to."""
    return F.concat(city, F.lit("."), retail_id)


def valid_topic(source_topic: Column | str) -> Column:
    """Return the topic that a till topic's accepted sales are forwarded to."""
    return F.concat(source_topic, F.lit(".validtxns"))


def request_topic(retail_id: Column | str) -> Column:
    """Return the topic for a store's restock requests."""
    return F.concat(retail_id, F.lit(".requestorder"))


def delivery_topic(retail_id: Column | str) -> Column:
    """Return the topic for a store's delivery notifications."""
    return F.concat(retail_id, F.lit(".receiveorder"))
