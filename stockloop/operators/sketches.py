"""Mergeable sketches that approximate metrics too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.times import week_of
from stockloop.operators.calendar import with_business_day
from stockloop.operators.transactions import get_demand_lines
from stockloop.session import checkpoint

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 5000
_BATCHES_PER_MERGE = 25
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def shopper_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customers per city and day."""
    sketch = F.hll_sketch_agg(F.xxhash64("client_id"), _HLL_PRECISION)
    identified_sales = with_business_day(log).where(F.col("client_id").isNotNull())
    return identified_sales.groupBy(F.lower("city").alias("city"), "business_day").agg(
        sketch.alias("sketch")
    )


def estimate_distinct_shoppers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per city and week; null marks the total over that dimension."""
    return (
        sketches.withColumn("week_start", week_of("business_day"))
        .cube("city", "week_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("shopper_count"))
    )


def estimate_basket_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 basket value per store and chain-wide (null ``retail_id``)."""
    quantiles = F.percentile_approx(
        F.col("total_cost").cast("double"),
        list(_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        log.where(F.col("total_cost").isNotNull())
        .rollup("retail_id")
        .agg(
            F.count("*").alias("baskets"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(
    log: DataFrame, min_share: float = 0.01, max_counters: int = 1000
) -> DataFrame:
    """Find products with at least ``min_share`` of a city's units, using Misra-Gries summaries.

    Each task keeps at most ``max_counters`` products per city, regardless of cardinality.
    ``units`` is therefore underestimated by at most ``city_units / max_counters``, and products
    within that margin of ``min_share`` are included.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = city_totals = None
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            sums = pa.Table.from_batches(chunk).group_by(
                ["city", "upc"], use_threads=False
            )
            sums = sums.aggregate([("quantity", "sum")])
            chunk_units = (
                sums.to_pandas()
                .set_index(["city", "upc"])["quantity_sum"]
                .rename("units")
            )
            city_totals = (
                pd.concat([city_totals, chunk_units.droplevel("upc")])
                .groupby("city")
                .sum()
            )
            counters = pd.concat([counters, chunk_units]).groupby(["city", "upc"]).sum()
            exceeds_limit = (
                counters.groupby("city").rank("first", ascending=False) > max_counters
            )
            counters -= (
                counters.where(exceeds_limit, 0).groupby("city").transform("max")
            )
            counters = counters[counters > 0]
        if counters is not None:
            summary = pd.concat([counters.reset_index(), city_totals.reset_index()])
            yield pa.RecordBatch.from_pandas(summary, preserve_index=False)

    lines = get_demand_lines(log.withColumn("city", F.lower("city"))).select(
        "city", "upc", "quantity"
    )
    # A row with a null upc holds the city's exact total.
    merged = checkpoint(
        lines.mapInArrow(summarise_partition, "city string, upc string, units bigint")
        .groupBy("city", "upc")
        .agg(F.sum("units").alias("units"))
    )
    city_units = merged.where(F.col("upc").isNull()).select(
        "city", F.col("units").alias("city_units")
    )
    return (
        merged.where(F.col("upc").isNotNull())
        .join(city_units, "city")
        .where(F.col("units") >= (min_share - 1 / max_counters) * F.col("city_units"))
    )
