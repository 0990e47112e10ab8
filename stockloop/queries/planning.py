"""Queries for model predictions and inventory planning estimates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockloop.models import shelf_demand as shelves
from stockloop.models import stock_policy, unconstrained
from stockloop.plans import learning
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables

DELIVERY_TRAINING_CUTOFF = datetime(2024, 2, 5)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand per product for the log's final week, using earlier data."""
    folder = JobFolder.scratch(spark, "demand_forecast")
    transactions_df, products_df = read_tables(
        spark, data_dir, "transaction_log", "products"
    )
    return learning.forecast_demand(folder, transactions_df, products_df)


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DELIVERY_TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual lead times for orders requested at or after ``cutoff``."""
    folder = JobFolder.scratch(spark, "delivery_time_model")
    orders_df, warehouse_stock_df = read_tables(
        spark, data_dir, "order_messages", "warehouse_stock"
    )
    return learning.model_delivery_times(folder, orders_df, warehouse_stock_df, cutoff)


def shopper_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk of churn (two weeks of inactivity) and the actual outcome."""
    folder = JobFolder.scratch(spark, "shopper_lapse_risk")
    transactions_df, shoppers_df = read_tables(
        spark, data_dir, "transaction_log", "shoppers"
    )
    scored_df = learning.score_lapse_risk(folder, transactions_df, shoppers_df)
    return scored_df.select("client_id", "baskets", "lapsed", "risk")


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by product category mix."""
    folder = JobFolder.scratch(spark, "shopper_segments")
    transactions_df, products_df = read_tables(
        spark, data_dir, "transaction_log", "products"
    )
    return learning.segment_shoppers(folder, transactions_df, products_df)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per customer and flag those bought in the log's final week."""
    folder = JobFolder.scratch(spark, "product_recommendations")
    return learning.recommend_products(
        folder, read_table(spark, data_dir, "transaction_log")
    )


def unconstrained_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales per store item assuming no stockouts."""
    input_dfs = read_tables(
        spark, data_dir, "store_stock", "transaction_log", "order_messages"
    )
    return unconstrained.estimate_unconstrained_demand(*input_dfs)


def shelf_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily demand and lost unit sales per store item from recorded stock and sales."""
    return shelves.estimate_shelf_demand(read_table(spark, data_dir, "shelf_days"))


def two_level_stock_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reorder points and order sizes that meet the fill-rate target with minimal stock."""
    table_names = (
        "store_stock",
        "warehouse_stock",
        "transaction_log",
        "order_messages",
    )
    return stock_policy.two_level_stock_policy(
        *read_tables(spark, data_dir, *table_names)
    )
