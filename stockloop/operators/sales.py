"""Sales metrics computed from nested transactions.

Input records are not deduplicated. The ``by`` parameter lists the transaction columns to group by,
such as store or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.operators.calendar import with_business_day
from stockloop.operators.ordered import top_k
from stockloop.operators.transactions import (
    explode_product_lines,
    get_stock_movement_lines,
)

# Rankings treat each combination of product, description and price as a separate offer.
OFFER_KEY = ("upc", "description", "price")
_GRAIN_BY_GROUPING_ID = {
    0b000: "category",
    0b001: "store",
    0b011: "city",
    0b111: "chain",
}


def sales_velocity(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute units sold per product, net of returns."""
    return (
        get_stock_movement_lines(transactions)
        .groupBy(*by, "upc")
        .agg(F.sum("quantity").alias("velocity"))
    )


def compute_customer_max_basket(
    transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each customer's largest basket total, as reported by the tills."""
    customer_sales = transactions.filter(F.col("client_id").isNotNull())
    return customer_sales.groupBy(*by, "client_id").agg(
        F.max("total_cost").alias("max_basket")
    )


def compute_product_units(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute units sold per product, description and price."""
    lines = get_stock_movement_lines(transactions, "description", "price")
    return lines.groupBy(*by, *OFFER_KEY).agg(F.sum("quantity").alias("units"))


def compute_product_revenue(
    transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute units sold and ``revenue`` per offer. Revenue is null if the price is null."""
    return compute_product_units(transactions, by).withColumn(
        "revenue", F.col("price") * F.col("units")
    )


def get_top_customers(
    transactions: DataFrame, k: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` customers by largest basket total, breaking ties by lowest ID."""
    max_baskets = compute_customer_max_basket(
        transactions.filter(F.col("total_cost").isNotNull()), by
    )
    amounts = max_baskets.withColumnRenamed("max_basket", "amount")
    return top_k(amounts, k, [F.desc("amount"), "client_id"], by)


def get_top_products_by_units(
    transactions: DataFrame, k: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` offers by units sold."""
    return top_k(
        compute_product_units(transactions, by), k, _offer_sort_order("units"), by
    )


def get_top_products_by_revenue(
    transactions: DataFrame, k: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` offers by revenue."""
    priced_offers = compute_product_revenue(transactions, by).filter(
        F.col("price").isNotNull()
    )
    return top_k(priced_offers, k, _offer_sort_order("revenue"), by)


def compute_sales_aggregates(transactions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute partial aggregates for the sales metrics. Results can be unioned across batches.

    The output has one ``compute_product_units`` row per offer, plus one row per group with a null
    product that holds the ``transactions`` count and the top ``customer``.
    """
    transaction_stats = transactions.groupBy(*by).agg(
        F.count("*").alias("transactions"),
        _argmax("client_id", "total_cost").alias("customer"),
    )
    return compute_product_units(transactions, by).unionByName(
        transaction_stats, allowMissingColumns=True
    )


def compute_velocity_from_aggregates(
    aggregates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``sales_velocity`` from the output of ``compute_sales_aggregates``."""
    return (
        aggregates.dropna(subset="upc")
        .groupBy(*by, "upc")
        .agg(F.sum("units").alias("velocity"))
    )


def compute_summary_metrics(aggregates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's sales volumes, top customer and top products by units and revenue.

    ``aggregates`` is the output of ``compute_sales_aggregates``.
    """
    transaction_aggs = (
        F.sum("transactions").alias("transactions"),
        F.min("customer").alias("customer"),
    )
    top_customer = F.min("customer")
    top_by_units = _argmax("upc", "units")
    top_by_revenue = _argmax("upc", "revenue")
    return (
        aggregates.repartition(*by, "upc")
        .groupBy(*by, *OFFER_KEY)
        .agg(*transaction_aggs, F.sum("units").alias("units"))
        .groupBy(*by, "upc")
        .agg(
            *transaction_aggs,
            F.sum("units").alias("velocity"),
            F.max("units").alias("units"),
            F.max(F.col("price") * F.col("units")).alias("revenue"),
        )
        .groupBy(*by)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.count("upc").alias("products_sold"),
            total("velocity").alias("units"),
            top_customer["id"].alias("best_client_id"),
            (-top_customer["negated"]).alias("best_amount"),
            top_by_units["id"].alias("best_seller_upc"),
            (-top_by_units["negated"]).alias("best_seller_units"),
            top_by_revenue["id"].alias("top_revenue_upc"),
            (-top_by_revenue["negated"]).alias("top_revenue"),
        )
    )


def compute_sales_rollup(log: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up units, revenue and basket counts at store-category, store, city and chain grain."""
    lines = get_stock_movement_lines(log.withColumn("city", F.lower("city")), "price")
    grain_map = F.create_map(
        *(F.lit(part) for entry in _GRAIN_BY_GROUPING_ID.items() for part in entry)
    )
    return (
        lines.join(products.select("upc", "category"), "upc", "left")
        .withColumn("takings", F.col("price") * F.col("quantity"))
        .rollup("city", "retail_id", "category")
        .agg(
            grain_map[F.grouping_id().cast("int")].alias("grain"),
            F.sum("quantity").alias("units"),
            total("takings").alias("revenue"),
            F.count_distinct("txn_id").alias("baskets"),
        )
        .select("grain", "city", "retail_id", "category", "units", "revenue", "baskets")
    )


def price_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from each product's most frequent line price per day."""
    price_counts = (
        explode_product_lines(with_business_day(log), "price")
        .filter(F.col("price") > 0)
        .groupBy("upc", F.col("business_day").alias("valid_from"), "price")
        .count()
    )
    daily_prices = price_counts.groupBy("upc", "valid_from").agg(
        F.max(F.struct("count", "price"))["price"].alias("price")
    )
    product_window = Window.partitionBy("upc").orderBy("valid_from")
    return (
        daily_prices.withColumn("previous_price", F.lag("price").over(product_window))
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
        .withColumn("valid_to", F.lead("valid_from").over(product_window))
        .select("upc", "valid_from", "valid_to", "price", "previous_price")
    )


def _offer_sort_order(measure: str) -> list[Column]:
    return [F.desc(measure), *(F.asc_nulls_last(name) for name in OFFER_KEY)]


def _argmax(key: str, measure: str) -> Column:
    """Aggregate to the ``key`` with the highest ``measure`` (lowest on ties), ignoring nulls."""
    entry = F.struct((-F.col(measure)).alias("negated"), F.col(key).alias("id"))
    return F.min(F.when(F.col(key).isNotNull() & F.col(measure).isNotNull(), entry))
