"""Inverted index for finding pairs of families that may contain matching sets.

Shingles are ordered by ascending frequency. If a set has ``remaining`` shingles from the first one
it shares with another set, their overlap is at most ``remaining``. Each position therefore has a
``reach``: the maximum size of a set that can still match from that position. This bound decreases
with every position, so only a short prefix of each set is indexed.

Each shingle's posting list is split into blocks of similar size and reach. A probe reads the block
header and skips the whole block if its sets fail the size or position filter.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.llm.cluster import stored
from stockloop.llm.jaccard.families import Family
from stockloop.llm.words import contains
from stockloop.operators.joins import join_aggregate

_ENTRIES_PER_BLOCK = 1024
_BAND_RATIO = 1.05
_ENTRY_FIELDS = ["shingle", "frequency", "size", "reach"]


def find_candidate_family_pairs(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of different families ``a`` and ``b``, with no false negatives."""
    entries = stored(_build_prefix_entries(families, threshold))
    probe = F.col("probe")

    def within_size_bounds(indexed: Column) -> Column:
        return (indexed["size"] <= probe["reach"]) & (probe["size"] <= indexed["reach"])

    probes = entries.select(
        "shingle", F.struct("family", "size", "reach").alias("probe")
    )
    candidates = F.filter(
        "block",
        lambda entry: within_size_bounds(entry) & (entry.family != probe.family),
    )
    return (
        join_aggregate(probes, _build_posting_blocks(entries), ["shingle"])
        .filter(within_size_bounds(F.col("header")))
        .select("probe.family", F.explode(candidates["family"]).alias("other"))
        .select(
            F.least("family", "other").alias("a"),
            F.greatest("family", "other").alias("b"),
        )
        .distinct()
    )


def _build_posting_blocks(entries: DataFrame) -> DataFrame:
    """Build posting blocks for the smaller set of each pair, which must have ``reach >= size``."""
    size_band, reach_band = (
        F.floor(F.log(_BAND_RATIO, name)) for name in ("size", "reach")
    )
    salt = F.pmod("family", F.ceil(F.col("frequency") / _ENTRIES_PER_BLOCK))
    return (
        entries.filter(F.col("reach") >= F.col("size"))
        .groupBy("shingle", size_band, reach_band, salt)
        .agg(
            F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
                "header"
            ),
            F.collect_list(F.struct("family", "size", "reach")).alias("block"),
        )
        .select("shingle", "header", "block")
    )


def _build_prefix_entries(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one index entry per family and shingle in any of its members' prefixes."""
    all_shingles = F.array_union("members.anchor", "members.changed")
    family_shingles = families.select(
        "family", F.explode(all_shingles).alias("shingle")
    )
    frequencies = family_shingles.groupBy("shingle").agg(
        F.count("*").alias("frequency")
    )
    shared_shingles = (
        join_aggregate(
            family_shingles, frequencies.filter(F.col("frequency") > 1), ["shingle"]
        )
        .groupBy("family")
        .agg(F.collect_list(F.struct("shingle", "frequency")).alias("common"))
    )

    def build_entries(members: pa.Array, shared_shingles: pa.Array) -> pa.Array:
        arrays = [
            _build_family_entries(Family.read(m), s.values, threshold)
            for m, s in zip(members, shared_shingles)
        ]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, arrays)]), pa.concat_arrays(arrays)
        )

    schema = f"array<struct<{', '.join(f'{name} long' for name in _ENTRY_FIELDS)}>>"
    entries = F.arrow_udf(build_entries, schema)("members", "common")
    return families.join(shared_shingles, "family").select("family", F.inline(entries))


def _build_family_entries(
    family: Family, shared_shingles: pa.StructArray, threshold: Fraction
) -> pa.StructArray:
    """Compute the minimum size and maximum reach across members for each prefix shingle.

    Shingles unique to this family sort first and need no index entry.
    """
    shared_shingles = shared_shingles.sort(by="shingle")
    shingles, frequencies = (field.to_numpy() for field in shared_shingles.flatten())
    frequency_order = np.argsort(frequencies, kind="stable")
    in_anchor = contains(family.anchor, shingles)
    delta_mask = contains(shingles, family.changed)
    delta_indices = np.searchsorted(shingles, family.changed[delta_mask])
    offsets = np.searchsorted(
        family.changed_by[delta_mask], np.arange(1, len(family.ids))
    )
    min_size = np.full(len(shingles), family.sizes.max())
    max_reach = np.zeros(len(shingles), np.int64)
    numerator, denominator = threshold.as_integer_ratio()
    for size, member_deltas in zip(family.sizes, np.split(delta_indices, offsets)):
        in_member = in_anchor.copy()
        in_member[member_deltas] ^= True
        shingle_indices = frequency_order[in_member[frequency_order]]
        remaining = np.arange(len(shingle_indices), 0, -1)
        remaining = remaining[remaining * denominator >= size * numerator]
        prefix = shingle_indices[: len(remaining)]
        min_size[prefix] = np.minimum(min_size[prefix], size)
        max_reach[prefix] = np.maximum(
            max_reach[prefix], remaining * (numerator + denominator) // numerator - size
        )
    in_prefix = max_reach > 0
    columns = [
        column[in_prefix] for column in (shingles, frequencies, min_size, max_reach)
    ]
    return pa.StructArray.from_arrays(columns, _ENTRY_FIELDS)
