"""Recommend unpurchased products based on their popularity at the stores each customer visits.

Customers can only buy what their stores carry. A product's score at a store is the share of the
store's customers who buy it, times the share of the customer's purchases made there. The final
score is the maximum across stores. The chain-wide ranking acts as an extra low-weight store, a
fallback that gives every customer a full list.

Rankings are stored as one row per rank. Each customer is joined only to the top N ranks, where N is
their number of purchased products plus the number of recommendations, so the cost scales with
purchases rather than catalogue size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloop.operators.joins import join_aggregate
from stockloop.operators.ordered import top_k
from stockloop.operators.transactions import get_demand_lines

RECOMMENDATIONS = 5
CHAIN_WEIGHT = 0.01


def purchases(log: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Collect products ``bought`` and count ``lines`` per identified customer and ``group_cols``."""
    return (
        get_demand_lines(log.filter(F.col("client_id").isNotNull()))
        .groupBy("client_id", *group_cols)
        .agg(F.collect_set("upc").alias("bought"), F.count("*").alias("lines"))
    )


def aggregate_across_stores(store_purchases: DataFrame) -> DataFrame:
    """Roll up per-store ``purchases`` to one row per customer."""
    return (
        store_purchases.select(
            "client_id", "lines", F.posexplode("bought").alias("position", "upc")
        )
        .groupBy("client_id")
        .agg(
            F.collect_set("upc").alias("bought"),
            F.sum(F.when(F.col("position") == 0, F.col("lines"))).alias("lines"),
        )
    )


def fit(store_purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute product ``reach`` and ``rank`` per store. Chain-wide rows have a null store id."""
    all_purchases = store_purchases.unionByName(customers, allowMissingColumns=True)
    # Each customer has exactly one product at position 0, so those rows give the customer count.
    product_counts = (
        all_purchases.select(
            "retail_id", F.posexplode("bought").alias("position", "upc")
        )
        .groupBy("retail_id", "upc")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.col("position") == 0).alias("firsts"),
        )
    )
    # Each window partition has at most one row per product in the catalogue.
    store_window = Window.partitionBy("retail_id")
    return product_counts.select(
        "retail_id",
        F.row_number()
        .over(store_window.orderBy(F.desc("buyers"), "upc"))
        .alias("rank"),
        "upc",
        (F.col("buyers") / F.sum("firsts").over(store_window)).alias("reach"),
    )


def recommend_most_popular(
    model: DataFrame, customers: DataFrame, k: int = RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products by chain-wide popularity."""
    return _top_unpurchased_products(model, _chain_visits(customers), customers, k)


def recommend(
    model: DataFrame,
    store_purchases: DataFrame,
    customers: DataFrame,
    k: int = RECOMMENDATIONS,
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, with ``place`` and ``score``."""
    totals = customers.select("client_id", F.size("bought").alias("known"), "lines")
    store_lines = store_purchases.select(
        "client_id", "retail_id", F.col("lines").alias("lines_there")
    )
    weight = (F.col("lines_there") / F.col("lines")).alias("weight")
    visits = join_aggregate(store_lines, totals, ["client_id"]).select(
        "client_id", "retail_id", "known", weight
    )
    return _top_unpurchased_products(
        model, visits.unionByName(_chain_visits(customers)), customers, k
    )


def _chain_visits(customers: DataFrame) -> DataFrame:
    return customers.select(
        "client_id",
        F.lit(None).cast("string").alias("retail_id"),
        F.size("bought").alias("known"),
        F.lit(CHAIN_WEIGHT).alias("weight"),
    )


def _top_unpurchased_products(
    model: DataFrame, visits: DataFrame, customers: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` unpurchased products. A store's first ``known + k`` ranks suffice."""
    join_key = F.struct("retail_id", "rank").alias("slot")
    ranks = F.explode(F.sequence(F.lit(1), F.col("known") + k))
    candidates = (
        visits.withColumn("rank", ranks)
        .select("client_id", "weight", join_key)
        .join(model.select(join_key, "upc", "reach"), "slot")
        .select("client_id", "upc", (F.col("weight") * F.col("reach")).alias("score"))
    )
    purchased = customers.select("client_id", F.explode("bought").alias("upc"))
    scores = (
        candidates.unionByName(purchased, allowMissingColumns=True)
        .groupBy("client_id", "upc")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
    )
    top_products = top_k(
        scores.filter("is_new"), k, [F.desc("score"), "upc"], by=["client_id"]
    )
    return top_products.select("client_id", "place", "upc", "score")
