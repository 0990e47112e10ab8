"""Join helper that handles key skew on the larger side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``agg_df``, which was just aggregated on ``join_keys``.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning, so the rebalance hint forces an
    extra shuffle. ``agg_df`` is still broadcast if it turns out to be small.
    """
    return df.join(agg_df.hint("rebalance"), list(join_keys), how)
