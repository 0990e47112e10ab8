"""Run one of the chain's jobs, or show one of its reports."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockloop import queries
from stockloop.functions.topics import TILL_TOPICS_ONLY, VALID_TOPICS
from stockloop.inputs import Inputs
from stockloop.operators import opening_stock, orders
from stockloop.plans import (
    daily_close,
    dispatch,
    learning,
    master_data,
    sales_log,
    settlement,
    statistics,
    stock_updates,
)
from stockloop.schemas import TABLE_SCHEMAS
from stockloop.session import build_session
from stockloop.sources.broker import Subscription
from stockloop.sources.job_folder import JobFolder
from stockloop.streaming import feeds, live_loop, stores, totals, warehouse
from stockloop.streaming.runner import await_termination

Report = Callable[[SparkSession, str], DataFrame]

OPTIONS = {
    "cities": {"nargs": "+", "metavar": "CITY", "help": "load only these cities"},
    "size": {
        "type": int,
        "help": f"products per store, 0 for all (default {opening_stock.ASSORTMENT_SIZE})",
    },
    "at_random": {
        "action": argparse.BooleanOptionalAction,
        "help": "choose products at random (default), or take the catalogue's first",
    },
    "scale": {
        "type": int,
        "help": f"times a store's stock (default {opening_stock.WAREHOUSE_SCALE})",
    },
    "seed": {"type": int, "help": "seed of the random draws (default 0)"},
    "trial": {"type": int, "help": "the number to save the figures under (default 0)"},
    "through": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the last day to close",
    },
    "held_out": {
        "type": int,
        "metavar": "DAYS",
        "help": "last log days to test the model on",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "when training ends",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute', say",
    },
    "batch_limit": {
        "type": int,
        "metavar": "DAYS",
        "help": "work a backlog off in steps of this many days of arrival, with the same results",
    },
    "console": {
        "action": "store_true",
        "help": "print the lines instead of storing them",
    },
    "outbox": {"required": True, "help": "the outbox table of the job in --out"},
    "to": {
        "required": True,
        "metavar": "LOCATION",
        "help": "kafka://host:port or a folder",
    },
}


@dataclass(frozen=True)
class Job:
    """A job function, the inputs passed after its ``JobFolder``, and the ``OPTIONS`` it accepts."""

    run: Callable[..., object]
    inputs: Sequence[str]
    options: Sequence[str] = ()


# Options for streaming jobs whose results depend on input order.
ORDERED_STREAM_OPTIONS = ("every", "batch_limit")

JOBS = {
    "build-catalogue": Job(master_data.build_catalogue, ["shop_captures"]),
    "refresh-catalogue": Job(
        master_data.refresh_catalogue, ["shop_captures", "products"]
    ),
    "build-city-index": Job(master_data.build_city_index, ["store_pages"]),
    "build-store-directory": Job(
        master_data.build_store_directory, ["store_pages", "stores"], ["cities"]
    ),
    "build-store-inventories": Job(
        master_data.build_store_inventories,
        ["stores", "store_stock", "products", "category_bands"],
        ["size", "at_random", "seed"],
    ),
    "build-warehouse-inventory": Job(
        master_data.build_warehouse_inventory,
        ["products", "category_bands"],
        ["scale", "seed"],
    ),
    "load-shoppers": Job(master_data.load_shoppers, ["shoppers"]),
    "set-stock": Job(stock_updates.set_stock, ["store_stock", "stock_overrides"]),
    "safety-stock-points": Job(
        stock_updates.safety_stock_points, ["store_stock", "transaction_log"]
    ),
    "update-reorder-points": Job(
        stock_updates.update_reorder_points, ["warehouse_stock", "transaction_log"]
    ),
    "sales-statistics": Job(
        statistics.sales_statistics, ["transaction_log"], ["trial"]
    ),
    "daily-close": Job(
        daily_close.daily_close,
        ["transaction_log", "warehouse_stock", "requests"],
        ["through"],
    ),
    "dispatch-orders": Job(
        dispatch.dispatch_orders, ["order_messages", "warehouse_stock"]
    ),
    "publish-transactions": Job(dispatch.publish_transactions, ["transaction_log"]),
    "decode-feed": Job(sales_log.decode_feed, ["broker_messages"]),
    "merge-transaction-log": Job(
        sales_log.merge_transaction_log, ["transaction_log", "broker_messages"]
    ),
    "restate-late-sales": Job(
        sales_log.restate_late_sales, ["transaction_log"], ["through"]
    ),
    "count-shoppers": Job(sales_log.count_shoppers, ["transaction_log"]),
    "settle-baskets": Job(
        settlement.settle_baskets, ["broker_messages", "deliveries", "store_stock"]
    ),
    "restock-cycle": Job(
        settlement.restock_cycle, ["broker_messages", "deliveries", "store_stock"]
    ),
    "replenishment-cycle": Job(
        settlement.replenishment_cycle,
        ["broker_messages", "store_stock", "warehouse_stock"],
        ["through"],
    ),
    "forecast-demand": Job(
        learning.forecast_demand, ["transaction_log", "products"], ["held_out"]
    ),
    "model-delivery-times": Job(
        learning.model_delivery_times, ["order_messages", "warehouse_stock"], ["cutoff"]
    ),
    "score-lapse-risk": Job(
        learning.score_lapse_risk, ["transaction_log", "shoppers"], ["held_out"]
    ),
    "segment-shoppers": Job(learning.segment_shoppers, ["transaction_log", "products"]),
    "recommend-products": Job(
        learning.recommend_products, ["transaction_log"], ["held_out"]
    ),
    "store-checkout": Job(
        stores.store_checkout,
        ["till_feed", "live_deliveries", "store_stock"],
        ORDERED_STREAM_OPTIONS,
    ),
    "stock-journal": Job(
        stores.stock_journal,
        ["till_feed", "live_deliveries", "live_overrides", "store_stock"],
        ORDERED_STREAM_OPTIONS,
    ),
    "apply-deliveries": Job(
        stores.apply_deliveries, ["live_deliveries", "store_stock"], ["every"]
    ),
    "archive-transactions": Job(feeds.archive_transactions, ["valid_feed"], ["every"]),
    "drain-transactions": Job(feeds.drain_transactions, ["live_log"], ["every"]),
    "dedupe-sales": Job(feeds.dedupe_sales, ["till_feed"], ORDERED_STREAM_OPTIONS),
    "preview-stream": Job(feeds.preview_stream, ["till_feed"], ["console", "every"]),
    "relay-outbox": Job(feeds.relay_outbox, [], ["outbox", "to", "every"]),
    "pending-orders": Job(
        warehouse.pending_orders, ["live_requests", "warehouse_stock"], ["every"]
    ),
    "warehouse-alerts": Job(
        warehouse.warehouse_alerts,
        ["live_requests", "warehouse_stock"],
        ORDERED_STREAM_OPTIONS,
    ),
    "overdue-orders": Job(
        warehouse.overdue_orders, ["live_orders"], ORDERED_STREAM_OPTIONS
    ),
    "running-velocity": Job(totals.running_velocity, ["valid_feed"], ["every"]),
    "daily-velocity": Job(totals.daily_velocity, ["valid_feed"], ["every"]),
    "sliding-revenue": Job(totals.sliding_revenue, ["live_log"], ["every"]),
    "shopper-visits": Job(totals.shopper_visits, ["live_log"], ["every"]),
    "feed-health": Job(totals.feed_health, ["whole_feed"], ["every"]),
    "replay-live": Job(
        live_loop.replay_live, ["broker_messages", "store_stock", "warehouse_stock"]
    ),
}

# Default topic subscription pattern for each feed type.
FEED_TOPIC_PATTERNS = {
    "till_feed": TILL_TOPICS_ONLY,
    "valid_feed": VALID_TOPICS,
    "whole_feed": "(?s).*",
}
# Other streams, which are filtered to the stores of the selected till topics.
STORE_STREAMS = {"live_deliveries", "live_requests", "live_orders", "live_overrides"}


def discover_reports() -> dict[str, Report]:
    """Return the public ``stockloop.queries`` functions that take ``data_dir``, keyed by name."""
    reports = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(function).parameters
            ):
                reports[name] = function
    return reports


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job or report."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"stockloop {args.command}"
    )
    if args.command == "report":
        report_df = discover_reports()[args.name](spark, args.data)
        if args.out:
            report_df.write.parquet(args.out)
        else:
            report_df.show(truncate=False)
        return

    job = JOBS[args.command]
    inputs = Inputs(
        spark, args.data, dict(args.table), getattr(args, "source_limit", None)
    )
    try:
        input_dfs = [_load_input(inputs, name, args) for name in job.inputs]
    except LookupError as error:
        parser.error(f"{error}; give --data or --table")
    except (AnalysisException, FileNotFoundError) as error:
        parser.error(str(error))
    options = {name: value for name, value in vars(args).items() if name in job.options}
    result = job.run(JobFolder(spark, args.out), *input_dfs, **options)
    if isinstance(result, list):
        await_termination(result)


def _load_input(inputs: Inputs, name: str, args: argparse.Namespace) -> DataFrame:
    topics = getattr(args, "topics", None)
    pattern = getattr(args, "pattern", None)
    till_topics = Subscription(topics or (), pattern) if topics or pattern else None
    if name in FEED_TOPIC_PATTERNS:
        subscription = (
            till_topics.forwarded()
            if till_topics and name == "valid_feed"
            else till_topics
        )
        return inputs.feed(
            subscription or Subscription(pattern=FEED_TOPIC_PATTERNS[name])
        )
    df = _read_all_stores_stream(inputs, name, args)
    if till_topics and name in STORE_STREAMS:
        return inputs.of_stores(df, till_topics, shared=name == "live_overrides")
    return df


def _read_all_stores_stream(
    inputs: Inputs, name: str, args: argparse.Namespace
) -> DataFrame:
    if name == "live_log":
        return inputs.stream("transaction_log")
    if name == "live_overrides":
        return inputs.stream("stock_overrides")
    if name in TABLE_SCHEMAS:
        return inputs.table(name)
    messages = (
        inputs.order_stream()
        if name.startswith("live")
        else inputs.table("order_messages")
    )
    if name.endswith("deliveries"):
        return orders.deliveries(messages, args.since)
    return orders.requests(messages) if name.endswith("requests") else messages


def _table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in TABLE_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with one of {', '.join(TABLE_SCHEMAS)}"
        )
    return name, location


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stockloop", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    report = commands.add_parser(
        "report", help="Show a report, or write it as Parquet."
    )
    report.add_argument(
        "name", choices=sorted(discover_reports()), metavar="NAME", help="%(choices)s"
    )
    report.add_argument("--data", required=True, help="folder of <table>.parquet")
    report.add_argument("--out", help="a new folder to write the report to")

    for name, job in JOBS.items():
        docstring = inspect.getdoc(job.run).replace("``", "")
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("--data", help="folder of <table>.parquet")
        command.add_argument("--out", required=True, help="the job's own folder")
        command.add_argument(
            "--table",
            type=_table_location,
            action="append",
            default=[],
            metavar="NAME=LOCATION",
            help="take one table from Parquet, a job's folder, saved files or kafka://host:port",
        )
        if (FEED_TOPIC_PATTERNS.keys() | STORE_STREAMS) & set(job.inputs):
            topic_group = command.add_mutually_exclusive_group()
            topic_group.add_argument(
                "--topics", nargs="+", help="till topics of the stores to serve"
            )
            topic_group.add_argument(
                "--pattern", help="regular expression for those till topics"
            )
        if any(source.endswith("deliveries") for source in job.inputs):
            command.add_argument(
                "--since",
                type=datetime.fromisoformat,
                help="skip deliveries before this time",
            )
        if "every" in job.options and "batch_limit" not in job.options and job.inputs:
            command.add_argument(
                "--batch-limit",
                dest="source_limit",
                metavar="FILES",
                type=int,
                help="work a backlog off in batches of this many files, oldest first, or records",
            )
        for option in job.options:
            flag = "--" + option.replace("_", "-")
            command.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])
    return parser
