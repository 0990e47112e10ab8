"""Store-side streaming jobs: checkout, delivery processing and the stock journal.

Stock is stored in a table rather than in streaming state, because a stateful function receives all
of a store's events unordered in a single task. A micro-batch writes only the items it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.topics import valid_topic
from stockloop.operators import inventory
from stockloop.operators.messages import encode_requests, decode_till_messages
from stockloop.operators.settlement import ledger as ledgers
from stockloop.operators.settlement.events import (
    BASKET,
    DELIVERY,
    FEED_PASSTHROUGH_COLUMNS,
    MALFORMED,
    OVERRIDE,
    to_basket_events,
    extract_original_messages,
    union_deliveries,
    union_overrides,
)
from stockloop.operators.settlement.replay import replay
from stockloop.schemas import ITEM_KEY
from stockloop.session import checkpoint, materialize_to_parquet
from stockloop.sources.job_folder import JobFolder, Tables
from stockloop.streaming.runner import (
    Queries,
    commit_batches,
    commit_in_order,
    require_no_rate_limit,
)


def store_checkout(
    folder: JobFolder,
    feed: DataFrame,
    deliveries: DataFrame,
    stock: DataFrame,
    every: str | None = None,
    batch_limit: int | None = None,
) -> Queries:
    """Process baskets and deliveries in arrival order, using ``stock`` as the initial state.

    Appends to ``verdicts``, ``rejects``, ``failed_deliveries`` and the outboxes ``valid_sales`` and
    ``order_requests``, and updates ``store_stock``. A basket's outcome is final once committed.
    """

    def process_batch(batch_df: DataFrame) -> Tables:
        current_stock_df = folder.latest("store_stock", stock)
        return _build_checkout_tables(
            folder,
            current_stock_df,
            materialize_to_parquet(replay(current_stock_df, batch_df)),
        )

    return [
        commit_in_order(
            _build_events(feed, deliveries),
            "at",
            folder,
            process_batch,
            every,
            batch_limit,
        )
    ]


def stock_journal(
    folder: JobFolder,
    feed: DataFrame,
    deliveries: DataFrame,
    overrides: DataFrame,
    stock: DataFrame,
    every: str | None = None,
    batch_limit: int | None = None,
) -> Queries:
    """Run checkout with stock count overrides and record every stock movement in ``journal``.

    An override sets the stock level of all matching items. At equal timestamps it applies after
    deliveries and before baskets. In addition to the ``store_checkout`` outputs, appends to
    ``unmatched_commands`` and ``journal``, where failed deliveries have a ``failure`` reason
    instead of a stock level.
    """

    def process_batch(batch_df: DataFrame) -> Tables:
        current_stock_df = folder.latest("store_stock", stock)
        events_df = checkpoint(batch_df)
        commands_df = extract_original_messages(events_df, OVERRIDE)
        matched_df = inventory.match_stock_commands(commands_df, current_stock_df)
        expanded_events_df = union_overrides(
            events_df.filter(F.col("step") != OVERRIDE), matched_df
        )
        ledger_df = materialize_to_parquet(replay(current_stock_df, expanded_events_df))
        tables = _build_checkout_tables(folder, current_stock_df, ledger_df)
        kind = F.lit("delivery").alias("kind")
        failure = F.col("reason").alias("failure")
        failed_df = tables["failed_deliveries"].select(
            kind, "seq", "ts", *ITEM_KEY, failure
        )
        return tables | {
            "journal": ledgers.stock_journal(ledger_df).unionByName(
                failed_df, allowMissingColumns=True
            ),
            "unmatched_commands": inventory.unmatched_commands(
                commands_df, current_stock_df
            ),
        }

    stream_df = union_overrides(
        _build_events(feed, deliveries), require_no_rate_limit(overrides)
    )
    return [commit_in_order(stream_df, "at", folder, process_batch, every, batch_limit)]


def apply_deliveries(
    folder: JobFolder, deliveries: DataFrame, stock: DataFrame, every: str | None = None
) -> Queries:
    """Apply deliveries to ``store_stock``; append to ``receipts`` and ``failed_deliveries``."""

    def process_batch(batch_df: DataFrame) -> Tables:
        current_stock_df = folder.latest("store_stock", stock)
        restocked_df = checkpoint(
            inventory.apply_deliveries(current_stock_df, batch_df).filter(
                "deliveries > 0"
            )
        )
        return _build_stock_changes(folder, current_stock_df, restocked_df) | {
            "receipts": restocked_df.select(*ITEM_KEY, "deliveries", "delivered_units"),
            "failed_deliveries": inventory.failed_deliveries(
                batch_df, current_stock_df
            ),
        }

    return [commit_batches(deliveries, folder, process_batch, every)]


def _build_events(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    baskets_df = to_basket_events(
        decode_till_messages(require_no_rate_limit(feed)),
        at="received_at",
        keep=FEED_PASSTHROUGH_COLUMNS,
    )
    return union_deliveries(baskets_df, require_no_rate_limit(deliveries))


def _build_stock_changes(
    folder: JobFolder, stock_df: DataFrame, updates_df: DataFrame
) -> Tables:
    return folder.changes(
        "store_stock", stock_df, updates_df.select(*stock_df.columns), ITEM_KEY
    )


def _build_checkout_tables(
    folder: JobFolder, stock_df: DataFrame, ledger_df: DataFrame
) -> Tables:
    updates_df = ledgers.compute_closing_stock(stock_df, ledger_df, only_moved=True)
    failed_df = inventory.failed_deliveries(
        extract_original_messages(ledger_df, DELIVERY), stock_df
    )
    tables = _build_stock_changes(folder, stock_df, updates_df) | {
        "failed_deliveries": failed_df
    }
    # Avoid triggering downstream jobs with empty outboxes when the batch has no baskets.
    if (
        folder.latest("verdicts") is not None
        and ledger_df.filter(F.col("step") == BASKET).isEmpty()
    ):
        return tables
    return tables | {
        "verdicts": _get_basket_outcomes(ledger_df),
        "rejects": ledgers.rejects(ledger_df),
        "valid_sales": ledgers.get_valid_transactions(ledger_df),
        "order_requests": encode_requests(ledgers.get_reorder_requests(ledger_df)),
    }


def _get_basket_outcomes(ledger_df: DataFrame) -> DataFrame:
    is_accepted = F.col("reason").isNull()
    verdict = (
        F.when(is_accepted, "accepted")
        .when(F.col("reason") == MALFORMED, "malformed")
        .otherwise("rejected")
    )
    return ledger_df.filter(F.col("step") == BASKET).select(
        "seq",
        "retail_id",
        verdict.alias("verdict"),
        ledgers.orders_raised().alias("orders_raised"),
        F.when(is_accepted, valid_topic("topic")).alias("forward_topic"),
        "reason",
        "received_at",
    )
