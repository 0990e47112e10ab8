"""Segment customers with k-means on each category's share of their purchased units."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import zero_if_null
from stockloop.models import UNBOUNDED_MAX_ITER
from stockloop.operators.transactions import get_demand_lines
from stockloop.session import checkpoint

NUM_SEGMENTS = 6


def build_category_profiles(log: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each customer's ``units``, ``top_category`` and ``profile`` (in category order)."""
    category_units = (
        get_demand_lines(log.filter(F.col("client_id").isNotNull()))
        .join(products.select("upc", "category"), "upc")
        .groupBy("client_id", "category")
        .agg(F.sum("quantity").alias("units"))
    )
    customers = category_units.groupBy("client_id").agg(
        F.sum("units").alias("units"),
        F.min(F.struct(-F.col("units"), "category"))["category"].alias("top_category"),
        F.map_from_entries(F.collect_list(F.struct("category", "units"))).alias("mix"),
    )
    profile = F.transform(
        "categories",
        lambda category: zero_if_null(F.try_element_at("mix", category))
        / F.col("units"),
    )
    return customers.withColumn("categories", _categories(products)).select(
        "client_id", "units", "top_category", profile.alias("profile")
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Run k-means to convergence and add each customer's zero-based ``segment``."""
    features = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    if features.isEmpty():
        return features.drop("features").withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments, seed=seed, predictionCol="segment", maxIter=UNBOUNDED_MAX_ITER
    )
    return kmeans.fit(features).transform(features).drop("features")


def build_segment_profiles(assignments: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each segment's ``size`` and ``mean_profile``, with the matching ``categories``."""
    centroid = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    return (
        assignments.groupBy("segment")
        .agg(F.count("*").alias("size"), centroid.alias("mean_profile"))
        .withColumn("categories", _categories(products))
    )


def with_distances(assignments: DataFrame, segments: DataFrame) -> DataFrame:
    """Replace each customer's profile with its Euclidean ``distance`` to the segment centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(segments, "segment").select(
        "client_id", "units", "top_category", "segment", distance.alias("distance")
    )


def _categories(products: DataFrame) -> Column:
    return products.agg(F.sort_array(F.collect_set("category"))).scalar()
