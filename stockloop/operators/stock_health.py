"""Store inventory health: days of cover, safety stock, restock audits, stock age and transfers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import scatter, total, zero_if_null
from stockloop.functions.times import timestamp_ntz_literal
from stockloop.operators import orders
from stockloop.operators.calendar import with_business_day, log_day_count
from stockloop.operators.demand import daily_units, series_sums
from stockloop.operators.ordered import with_running_totals
from stockloop.operators.transactions import get_stock_movement_lines
from stockloop.schemas import ITEM_KEY
from stockloop.session import checkpoint

# Standard deviations of safety stock (z-score) for a 95% cycle service level.
SAFETY_FACTOR = 1.65
MAX_FRESH_AGE = timedelta(days=7)


def days_of_cover(stock: DataFrame, log: DataFrame) -> DataFrame:
    """Compute days of cover at each item's mean sales rate; label it covered, at_risk or dead."""
    item_sales = (
        get_stock_movement_lines(with_business_day(log))
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum("quantity").alias("units"),
            F.max(F.when(F.col("quantity") > 0, F.col("business_day"))).alias(
                "last_sold"
            ),
        )
    )
    units = F.col("units")
    unit_days = F.col("stock_level") * F.col("days")
    status = (
        F.when(units <= 0, "dead")
        .when(unit_days < F.col("lead_time") * units, "at_risk")
        .otherwise("covered")
    )
    items = stock.join(item_sales, ITEM_KEY, "left").fillna(0, "units")
    return items.withColumn("days", log_day_count(log)).select(
        *ITEM_KEY,
        "stock_level",
        "units",
        F.when(units > 0, unit_days / units).alias("cover_days"),
        "last_sold",
        status.alias("status"),
    )


def with_demand_stats(stock: DataFrame, log: DataFrame) -> DataFrame:
    """Add each item's ``has_sold`` flag and the ``mean_units`` and ``sd_units`` of daily demand."""
    sums = series_sums(daily_units(log, ITEM_KEY), ITEM_KEY)
    days, units = F.col("days"), F.col("units")
    variance_numerator = scatter(days, units, F.col("squares")).cast("double")
    items = stock.join(sums, ITEM_KEY, "left").withColumn("days", log_day_count(log))
    return items.select(
        *stock.columns,
        units.isNotNull().alias("has_sold"),
        zero_if_null(F.try_divide(units, days)).alias("mean_units"),
        zero_if_null(F.sqrt(F.try_divide(variance_numerator, days * (days - 1)))).alias(
            "sd_units"
        ),
    )


def safety_stock_points(
    stock: DataFrame, log: DataFrame, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Set ``rop`` to lead-time demand plus ``safety_stock`` for items with sales."""
    lead_time = F.greatest("lead_time", F.lit(0))
    reorder_point = F.col("mean_units") * lead_time + F.col("safety_stock")
    return (
        with_demand_stats(stock, log)
        .withColumn(
            "safety_stock", safety_factor * F.col("sd_units") * F.sqrt(lead_time)
        )
        .withColumn(
            "rop", F.when(F.col("has_sold"), reorder_point).otherwise(F.col("rop"))
        )
        .drop("has_sold")
    )


def audit_restock_flags(
    stock: DataFrame, messages: DataFrame, counted_at: datetime
) -> DataFrame:
    """Find items whose restock flag is inconsistent with their open orders.

    Each ``finding`` is stuck_flag, missing_flag or double_order.
    """
    prior_messages = messages.filter(F.col("ts") < timestamp_ntz_literal(counted_at))
    requests = (
        orders.requests(prior_messages)
        .groupBy("order_id", *ITEM_KEY)
        .agg(F.min("ts").alias("ts"))
    )
    open_order_stats = (
        orders.filter_undelivered(requests, orders.deliveries(prior_messages))
        .groupBy(*ITEM_KEY)
        .agg(F.count("*").alias("open_orders"), F.min("ts").alias("oldest_request"))
    )
    in_restock = F.col("in_restock")
    open_orders = F.col("open_orders")
    finding = (
        F.when(in_restock & (open_orders == 0), "stuck_flag")
        .when(in_restock & (open_orders > 1), "double_order")
        .when(~in_restock & (open_orders > 0), "missing_flag")
    )
    return (
        stock.join(open_order_stats, ITEM_KEY, "left")
        .fillna(0, "open_orders")
        .select(*ITEM_KEY, finding.alias("finding"), "open_orders", "oldest_request")
        .filter(F.col("finding").isNotNull())
    )


def shelf_age(
    stock: DataFrame,
    deliveries: DataFrame,
    counted_at: datetime,
    max_fresh_age: timedelta = MAX_FRESH_AGE,
) -> DataFrame:
    """Compute stock age by matching on-hand units to the latest deliveries, assuming FIFO."""
    on_hand = stock.filter(F.col("stock_level") > 0).select(*ITEM_KEY, "stock_level")
    received = orders.deduplicate_messages(
        deliveries.filter(F.col("ts") < timestamp_ntz_literal(counted_at))
    )
    received = received.filter(F.col("quantity") > 0).select(
        *ITEM_KEY, "ts", "seq", "quantity"
    )
    fifo_layers = with_running_totals(
        received.join(on_hand, ITEM_KEY),
        [F.desc("ts"), "seq"],
        ITEM_KEY,
        since=F.col("quantity"),
    )
    remaining_units = F.col("stock_level") - (F.col("since") - F.col("quantity"))
    units = F.least("quantity", remaining_units)
    is_fresh = F.col("ts") >= timestamp_ntz_literal(counted_at - max_fresh_age)
    units_by_age = (
        fifo_layers.filter(remaining_units > 0)
        .groupBy(*ITEM_KEY)
        .agg(
            total(F.when(is_fresh, units)).alias("fresh_units"),
            total(F.when(~is_fresh, units)).alias("aged_units"),
            F.min("ts").alias("oldest_delivery"),
        )
    )
    untraced_units = F.col("stock_level") - F.col("fresh_units") - F.col("aged_units")
    return (
        on_hand.join(units_by_age, ITEM_KEY, "left")
        .fillna(0, ["fresh_units", "aged_units"])
        .withColumn("untraced_units", untraced_units)
        .select(
            *ITEM_KEY, "fresh_units", "aged_units", "untraced_units", "oldest_delivery"
        )
    )


def store_transfers(stock: DataFrame, stores: DataFrame) -> DataFrame:
    """Plan transfers within a city from stores above their reorder point to stores below it.

    Per city and product, surpluses and deficits are each sorted largest first and converted to
    cumulative intervals. Each overlap between a surplus and a deficit interval is one transfer.
    This needs only running totals and avoids a cross join of source and destination stores.
    """
    group_keys = ["city", "upc"]
    imbalance = F.col("stock_level") - F.ceil("rop")
    candidates = (
        stock.filter(imbalance != 0)
        .join(stores.select("retail_id", F.lower("city").alias("city")), "retail_id")
        .select(
            *group_keys,
            "retail_id",
            (imbalance > 0).alias("gives"),
            F.abs(imbalance).alias("units"),
        )
    )
    sort_order = [F.desc("units"), "retail_id"]
    candidates = checkpoint(
        with_running_totals(
            candidates,
            sort_order,
            [*group_keys, "gives"],
            end=F.col("units"),
            turn=F.lit(1),
        )
    )
    interval_ends = candidates.groupBy(*group_keys, "end").agg(
        F.count_if("gives").alias("giver_ends"),
        F.count_if(~F.col("gives")).alias("taker_ends"),
    )
    transfers = with_running_totals(
        interval_ends,
        ["end"],
        group_keys,
        givers_done=F.col("giver_ends"),
        takers_done=F.col("taker_ends"),
    ).withColumns(
        {
            "from_turn": F.col("givers_done") - F.col("giver_ends") + 1,
            "to_turn": F.col("takers_done") - F.col("taker_ends") + 1,
        }
    )
    for side, is_source in (("from", True), ("to", False)):
        side_stores = candidates.filter(F.col("gives") == is_source).select(
            *group_keys,
            F.col("turn").alias(f"{side}_turn"),
            F.col("retail_id").alias(f"{side}_store"),
            (F.col("end") - F.col("units")).alias(f"{side}_start"),
        )
        transfers = transfers.join(side_stores, [*group_keys, f"{side}_turn"])
    units = F.col("end") - F.greatest("from_start", "to_start")
    return transfers.select(*group_keys, "from_store", "to_store", units.alias("units"))
