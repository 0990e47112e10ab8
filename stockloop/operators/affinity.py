"""Market basket analysis and clustering of stores by shared customers."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators.components import find_connected_components
from stockloop.operators.joins import join_aggregate
from stockloop.operators.overlap import find_overlapping_pairs
from stockloop.operators.transactions import get_demand_lines
from stockloop.session import checkpoint, materialize_to_parquet

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(1, 2000)


@dataclass(frozen=True)
class _EncodedBaskets:
    """The distinct products per ``txn_id``; duplicate transactions count as one basket.

    ``contents`` holds sorted arrays of integer codes, which are cheaper to count than strings.
    ``products`` maps each code (``member``) to its ``upc`` and basket count (``baskets``).
    """

    contents: DataFrame
    products: DataFrame
    count: int

    @classmethod
    def of(cls, txns: DataFrame, min_count: int) -> _EncodedBaskets:
        """Encode baskets, dropping products that appear on fewer than ``min_count`` lines.

        Baskets left empty still count towards the total.
        """
        lines = get_demand_lines(txns)
        frequent = lines.groupBy("upc").count().filter(F.col("count") >= min_count)
        codes = materialize_to_parquet(
            frequent.select("upc", F.monotonically_increasing_id().alias("member"))
        )
        contents = materialize_to_parquet(
            lines.join(codes, "upc", "left")
            .groupBy("txn_id")
            .agg(F.sort_array(F.collect_set("member")).alias("members"))
            .select(F.monotonically_increasing_id().alias("group"), "members")
        )
        counts = (
            contents.select(F.explode("members").alias("member"))
            .groupBy("member")
            .count()
        )
        products = counts.withColumnRenamed("count", "baskets").join(codes, "member")
        return cls(contents, materialize_to_parquet(products), contents.count())

    def pairs(self, min_count: int) -> DataFrame:
        """Return the product pairs that co-occur in at least ``min_count`` baskets."""
        memberships = self.contents.select(
            "group", F.explode("members").alias("member")
        )
        thresholds = self.products.filter(F.col("baskets") >= min_count).withColumn(
            "needs", F.lit(min_count)
        )
        return find_overlapping_pairs(memberships, thresholds)


def product_pairs(txns: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    baskets = _EncodedBaskets.of(txns, min_baskets)
    sides = [
        F.struct(
            F.col(f"upc_{side}").alias("upc"), F.col(f"baskets_{side}").alias("baskets")
        )
        for side in "ab"
    ]
    a = F.least(*sides)
    b = F.greatest(*sides)
    pair_count = F.col("shared").cast("double")
    return baskets.pairs(min_baskets).select(
        a["upc"].alias("upc_a"),
        b["upc"].alias("upc_b"),
        F.col("shared").alias("baskets"),
        (pair_count / a["baskets"]).alias("confidence_a"),
        (pair_count / b["baskets"]).alias("confidence_b"),
        (pair_count * baskets.count / a["baskets"] / b["baskets"]).alias("lift"),
    )


def frequent_itemsets(
    txns: DataFrame,
    max_size: int = 4,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products that meet ``min_baskets`` and ``min_support``.

    Itemsets grow one product at a time. Each basket is projected onto its frequent prefixes, with
    the candidate extensions in ``rest``, which avoids enumerating every subset of a large basket.
    """
    basket_count = get_demand_lines(txns).select("txn_id").distinct().count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    baskets = _EncodedBaskets.of(txns, min_count)
    pairs = baskets.pairs(min_count).select(F.array("a"), "b", "shared")
    levels = [checkpoint(pairs.toDF("prefix", "last", "baskets"))]
    projected = baskets.contents.select(
        F.array().cast("array<bigint>"), "members", F.lit(1)
    )
    projected = projected.toDF("prefix", "rest", "baskets")
    while len(levels) + 1 < max_size and not levels[-1].isEmpty():
        projected = checkpoint(_extend_frequent_prefixes(projected, levels[-1]))
        levels.append(
            checkpoint(
                _count_candidates(projected).filter(F.col("baskets") >= min_count)
            )
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .withColumn("member", F.explode(F.array_append("prefix", F.col("last"))))
        .join(baskets.products.select("member", "upc"), "member")
        .groupBy("prefix", "last", "baskets")
        .agg(F.sort_array(F.collect_list("upc")).alias("upcs"))
        .select(
            F.array_join("upcs", ",").alias("itemset"),
            F.size("upcs").alias("set_size"),
            "baskets",
            (F.col("baskets") / baskets.count).alias("support"),
        )
    )


def store_trade_areas(
    txns: DataFrame, min_shared: int = 2, min_percent: int = 10
) -> DataFrame:
    """Group stores into trade areas, the connected components of the shared-customer graph.

    Two stores are linked if they share at least ``min_shared`` customers and at least
    ``min_percent`` percent of each store's customers.
    """
    memberships = checkpoint(
        txns.select("client_id", "retail_id").distinct().toDF("group", "member")
    )
    threshold = F.greatest(
        F.lit(min_shared), F.ceil(F.count("group") * min_percent / 100)
    )
    is_eligible = (F.count("group") >= threshold).alias("enough")
    stores = materialize_to_parquet(
        memberships.groupBy("member").agg(threshold.alias("needs"), is_eligible)
    )
    links = checkpoint(
        find_overlapping_pairs(memberships.dropna(), stores.filter("enough")).select(
            "a", "b"
        )
    )
    degrees = (
        links.select(F.explode(F.array("a", "b")).alias("retail_id"))
        .groupBy("retail_id")
        .agg(F.count("*").alias("links"))
    )
    roots = find_connected_components(links).toDF("retail_id", "area_id")
    area_sizes = roots.groupBy("area_id").agg((F.count("*") + 1).alias("area_size"))
    store_areas = (
        stores.select(F.col("member").alias("retail_id"))
        .join(degrees, "retail_id", "left")
        .join(roots, "retail_id", "left")
        .withColumn("area_id", F.coalesce("area_id", "retail_id"))
    )
    return (
        join_aggregate(store_areas, area_sizes, ["area_id"], "left")
        .fillna({"area_size": 1, "links": 0})
        .select("retail_id", "area_id", "area_size", "links")
    )


def _extend_frequent_prefixes(projected: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each product in ``rest``, then prune ``rest`` to frequent extensions.

    Identical projected baskets are merged, and those with fewer than two extensions are dropped.
    """
    sorted_items = F.sort_array(F.collect_list("last"))
    extensions = itemsets.groupBy("prefix").agg(sorted_items.alias("partners"))
    return (
        projected.withColumn("next", F.explode("rest"))
        .withColumn("prefix", F.array_append("prefix", F.col("next")))
        .join(materialize_to_parquet(extensions), "prefix")
        .withColumn("rest", F.array_intersect("partners", "rest"))
        .filter(F.size("rest") >= 2)
        .groupBy("prefix", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _count_candidates(projected: DataFrame) -> DataFrame:
    """Count the baskets that contain each candidate itemset.

    A candidate is a prefix plus two of its frequent extensions; no other itemset can be frequent.
    """
    return (
        projected.select("*", F.posexplode("rest").alias("before", "last"))
        .withColumn("next", F.explode(F.slice("rest", 1, F.col("before"))))
        .groupBy(F.array_append("prefix", F.col("next")).alias("prefix"), "last")
        .agg(F.sum("baskets").alias("baskets"))
    )
