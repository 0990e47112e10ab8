"""Central warehouse request validation, stock reservation, allocation and purchase planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import zero_if_null
from stockloop.operators.joins import join_aggregate
from stockloop.operators.ordered import with_row_number, with_running_totals
from stockloop.operators.orders import ORDER_FIELDS, deduplicate_messages
from stockloop.session import checkpoint, materialize_to_parquet


def validate_requests(requests: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Add each request's ``status`` (unknown_upc, bad_quantity or queued) and ``reserved_units``.

    Requests are never rejected for insufficient stock; the balance goes negative instead.
    """
    known_products = warehouse.select("upc", F.lit(True).alias("carried"))
    status = (
        F.when(F.col("carried").isNull(), "unknown_upc")
        .when(zero_if_null("quantity") == 0, "bad_quantity")
        .otherwise("queued")
    )
    reserved_units = F.when(status == "queued", F.col("quantity")).otherwise(0)
    return requests.join(known_products, "upc", "left").select(
        *requests.columns,
        status.alias("status"),
        reserved_units.alias("reserved_units"),
    )


def get_queued_requests(requests: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the accepted requests: those with a known product and a non-zero quantity."""
    return requests.filter(F.col("quantity") != 0).join(warehouse, "upc", "left_semi")


def reserve_warehouse_stock(warehouse: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each product's ``requests``, ``reserved_units``, ``balance`` and ``shortfall``."""
    request_totals = (
        requests.filter(F.col("quantity") != 0)
        .groupBy("upc")
        .agg(F.count("*").alias("requests"), F.sum("quantity").alias("reserved_units"))
    )
    return (
        warehouse.join(request_totals, "upc", "left")
        .fillna(0, ["requests", "reserved_units"])
        .withColumn("balance", F.col("stock_level") - F.col("reserved_units"))
        .withColumn("shortfall", F.greatest(-F.col("balance"), F.lit(0)))
    )


def deduct_reserved_stock(warehouse: DataFrame, requests: DataFrame) -> DataFrame:
    """Subtract the requested units from the warehouse stock levels."""
    balances = reserve_warehouse_stock(warehouse, requests)
    return balances.withColumn("stock_level", F.col("balance")).select(
        *warehouse.columns
    )


def update_reorder_points(warehouse: DataFrame, velocity: DataFrame) -> DataFrame:
    """Set ``rop`` to ``lead_time * velocity`` for products with sales, and add ``old_rop``."""
    lead_time_demand = (F.col("lead_time") * F.col("velocity")).cast("double")
    return warehouse.join(velocity, "upc", "left").withColumns(
        {"old_rop": F.col("rop"), "rop": F.coalesce(lead_time_demand, F.col("rop"))}
    )


def compute_balance_alerts(warehouse: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the first request per product to trigger each alert: ``below_rop`` and ``shortfall``.

    Only requests for products that could cross a threshold are sorted.
    """
    requests = requests.filter(F.col("quantity") != 0).select(
        "upc", "seq", "ts", "quantity"
    )
    worst_case_balances = reserve_warehouse_stock(
        warehouse, requests.filter(F.col("quantity") > 0)
    )
    at_risk = worst_case_balances.filter(F.col("balance") < F.greatest("rop", F.lit(0)))
    running_balances = with_running_totals(
        join_aggregate(requests, at_risk.select("upc", "stock_level", "rop"), ["upc"]),
        ["ts", "seq"],
        by=["upc"],
        taken=F.col("quantity"),
    ).withColumn("balance", F.col("stock_level") - F.col("taken"))
    alerts = F.array(
        F.when(F.col("balance") < F.col("rop"), "below_rop"),
        F.when(F.col("balance") < 0, "shortfall"),
    )
    return (
        running_balances.withColumn("alert", F.explode(F.array_compact(alerts)))
        .groupBy("upc", "alert")
        .agg(F.min(F.struct("ts", "seq", "balance")).alias("first"))
        .select("upc", "alert", "first.seq", "first.ts", "first.balance")
    )


def plan_warehouse_purchases(warehouse: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the whole lots to buy to restore each product to its reorder point after all orders."""
    low_stock = reserve_warehouse_stock(
        warehouse, _get_valid_requests(requests)
    ).filter(
        (F.col("balance") < F.col("rop"))
        & ~F.col("in_restock")
        & (F.col("reorder_quantity") > 0)
    )
    lots = F.expr("(ceil(rop) - balance + reorder_quantity - 1) div reorder_quantity")
    units = lots * F.col("reorder_quantity")
    return low_stock.select(
        "upc",
        "balance",
        lots.alias("lots"),
        units.alias("purchase_units"),
        (units * F.col("price")).alias("list_value"),
    )


def allocate_scarce_stock(warehouse: DataFrame, requests: DataFrame) -> DataFrame:
    """Allocate each product's stock to its orders pro rata, using the largest remainder method."""
    orders = checkpoint(
        _get_valid_requests(requests).select(*ORDER_FIELDS, "ts", "seq")
    )
    supply_and_demand = reserve_warehouse_stock(warehouse, orders).select(
        "upc",
        F.col("reserved_units").alias("demand"),
        F.least(F.greatest("stock_level", F.lit(0)), "reserved_units").alias("supply"),
    )
    numerator = "cast(supply as decimal(19,0)) * cast(quantity as decimal(19,0))"
    shares = orders.join(materialize_to_parquet(supply_and_demand), "upc").withColumns(
        {
            "allocated": F.expr(f"{numerator} div demand"),
            "remainder": F.expr(f"{numerator} % demand"),
        }
    )
    # Each remainder represents less than one unit, so exact shares never receive a leftover unit.
    exact_shares = shares.filter("remainder = 0")
    fractional_shares = shares.filter("remainder > 0")
    leftover_units = fractional_shares.groupBy("upc").agg(
        F.expr("sum(remainder) div max(demand)").alias("spare")
    )
    rounded_shares = (
        with_row_number(
            fractional_shares, "turn", [F.desc("remainder"), "ts", "seq"], by=["upc"]
        )
        .join(materialize_to_parquet(leftover_units), "upc")
        .withColumn(
            "allocated",
            F.col("allocated") + (F.col("turn") <= F.col("spare")).cast("int"),
        )
    )
    columns = [*ORDER_FIELDS, "allocated"]
    return exact_shares.select(*columns).unionByName(rounded_shares.select(*columns))


def _get_valid_requests(requests: DataFrame) -> DataFrame:
    return deduplicate_messages(requests).filter(F.col("quantity") > 0)
