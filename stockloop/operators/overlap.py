"""Exact pairwise co-occurrence counts, e.g. products sharing baskets or stores sharing customers.

Each group is split into chunks, and each pair of chunks forms a tile. Tiles are distributed across
tasks and their pair counts are pre-aggregated before the shuffle, so the same plan handles groups
of any size.

Prefix filtering reduces the work on the largest groups. A member that requires ``n`` shared groups
defers up to ``n - 1`` of its largest groups. No pair is generated from a group that both members
deferred, since those groups alone cannot reach the threshold. They are added back to the count of
any pair found through other groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators.joins import join_aggregate
from stockloop.operators.ordered import top_k
from stockloop.session import materialize_to_parquet

CHUNK_SIZE = 128
_MAX_DEFERRED_GROUPS = 8


def find_overlapping_pairs(
    memberships: DataFrame, thresholds: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the pairs ``a < b`` whose ``shared`` group count meets both members' thresholds.

    ``memberships`` must contain distinct ``group`` and ``member`` rows. ``thresholds`` gives each
    ``member`` a minimum overlap (at least 1) in its ``needs`` column; members without a threshold
    are excluded. All of its columns are returned for both sides with a suffix, e.g. ``needs_a``.
    """
    eligible = memberships.join(thresholds, "member", "left_semi")
    group_sizes = eligible.groupBy("group").agg(F.count("*").alias("width"))
    candidates = materialize_to_parquet(
        join_aggregate(eligible, group_sizes.filter(F.col("width") > 1), ["group"])
    )
    largest_groups = F.sort_array(F.collect_list(F.struct("place", "group")))["group"]
    members = materialize_to_parquet(
        top_k(candidates, _MAX_DEFERRED_GROUPS, [F.desc("width"), "group"], ["member"])
        .groupBy("member")
        .agg(largest_groups.alias("aside"))
        .join(thresholds, "member")
        .withColumn(
            "aside", F.slice("aside", 1, F.least(F.col("needs") - 1, F.size("aside")))
        )
    )
    pairs = _count_pairs(
        candidates.join(members.select("member", "aside"), "member"), chunk_size
    )
    for side in "ab":
        side_members = members.toDF(*(f"{name}_{side}" for name in members.columns))
        pairs = pairs.join(side_members, F.col(side) == F.col(f"member_{side}"))
    deferred_overlap = F.size(F.array_intersect("aside_a", "aside_b"))
    return (
        pairs.withColumn("shared", F.col("shared") + deferred_overlap)
        .filter(F.col("shared") >= F.greatest("needs_a", "needs_b"))
        .drop("aside_a", "aside_b")
    )


def _count_pairs(memberships: DataFrame, chunk_size: int) -> DataFrame:
    chunk_id = F.pmod(F.xxhash64("member"), F.ceil(F.col("width") / chunk_size)).alias(
        "part"
    )
    is_deferred = F.array_contains("aside", F.col("group")).alias("aside")
    chunks = materialize_to_parquet(
        memberships.groupBy("group", F.struct(is_deferred, chunk_id)).agg(
            F.collect_list("member")
        )
    )
    row, column, a, b = map(F.col, ("row", "column", "a", "b"))
    # Tiles are small but expensive, so set the partition count to stop AQE coalescing them by size.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        chunks.toDF("group", "row", "these")
        .join(chunks.toDF("group", "column", "those"), "group")
        .filter((row <= column) & ~(row.aside & column.aside))
        .repartition(num_partitions, "group", "row", "column")
        .select(
            (row == column).alias("diagonal"), F.explode("these").alias("a"), "those"
        )
        .select("diagonal", "a", F.explode("those").alias("b"))
        .filter(~F.col("diagonal") | (a < b))
        .groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .agg(F.count("*").alias("shared"))
    )
