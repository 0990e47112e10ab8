"""Families of highly similar sets, whose overlaps are derived from those of one anchor set.

Families are only an optimization: any grouping of the sets produces the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.llm.words import contains, distinct
from stockloop.operators.joins import join_aggregate

MAX_FAMILY_SIZE = 512
# A set uses one member slot per this many shingles, which bounds a family's memory usage.
_SHINGLES_PER_SLOT = 1024
_COLUMNS_PER_PRODUCT = 4096


class Family(NamedTuple):
    """Delta-encoded sets: member ``i`` is ``anchor`` XOR ``changed[changed_by == i]``."""

    ids: np.ndarray  # with ``text_hashes``, the key of each member's first document
    text_hashes: np.ndarray
    sizes: np.ndarray  # includes shingles unique to the set
    copies: np.ndarray
    anchor: np.ndarray
    changed: np.ndarray
    changed_by: np.ndarray

    @classmethod
    def read(cls, value: pa.StructScalar) -> Family:
        """Deserialize a family from one value of a ``members`` column."""
        return cls(*(value[name].values.to_numpy() for name in cls._fields))

    def overlaps(self, other: Family) -> np.ndarray:
        """Count the shingles that each member shares with each member of ``other``.

        Only the anchors are intersected in full. The anchor's overlaps are derived from the other
        family's deltas, and each member's overlaps from the anchor's overlaps and its own deltas.
        """
        base_overlap = np.count_nonzero(contains(self.anchor, other.anchor))
        anchor_overlaps = base_overlap + other._gain_on(self.anchor)
        member_overlaps = anchor_overlaps + self._gain_on(other.anchor)[:, None]
        shared_deltas = distinct(
            self.changed[contains(np.sort(other.changed), self.changed)]
        )
        for start in range(0, len(shared_deltas), _COLUMNS_PER_PRODUCT):
            columns = shared_deltas[start : start + _COLUMNS_PER_PRODUCT]
            member_overlaps += (
                self._changes(columns) @ other._changes(columns).T
            ).astype(np.int64)
        return member_overlaps

    def _signs(self, mask: np.ndarray) -> np.ndarray:
        return np.where(contains(self.anchor, self.changed[mask]), -1, 1)

    def _gain_on(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``shingles`` minus the anchor's overlap."""
        mask = contains(shingles, self.changed)
        return np.bincount(
            self.changed_by[mask], self._signs(mask), len(self.ids)
        ).astype(int)

    def _changes(self, shingles: np.ndarray) -> np.ndarray:
        """Build a member-by-shingle delta matrix: 1 if added to the anchor, -1 if removed."""
        mask = contains(shingles, self.changed)
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        columns = np.searchsorted(shingles, self.changed[mask])
        matrix[self.changed_by[mask], columns] = self._signs(mask)
        return matrix


_MEMBERS_ARROW_TYPE = pa.struct(dict.fromkeys(Family._fields, pa.list_(pa.int64())))


def group_into_families(
    sets: DataFrame, family_size: int = MAX_FAMILY_SIZE
) -> DataFrame:
    """Group ``sets`` by their lowest and highest shingle hash, a two-value MinHash signature.

    Returns a ``family`` id, ``n_members`` and ``members``. Each group is counted first and salted
    into families of about ``family_size``, so no single task collects an entire large group.
    """
    signature = F.xxhash64(F.array_min("shingles"), F.array_max("shingles"))
    sets = sets.withColumn("kin", signature)
    num_slots = F.sum(F.ceil(F.size("shingles") / _SHINGLES_PER_SLOT))
    salt_counts = sets.groupBy("kin").agg(
        F.ceil(num_slots / family_size).alias("parts")
    )
    member = F.struct("first.id", "first.text_hash", "size", "copies", "shingles")
    return (
        join_aggregate(sets, salt_counts, ["kin"])
        # Use one combined key, or Spark would keep the partitioning by ``kin`` alone.
        .groupBy(F.xxhash64("kin", F.pmod("set_key", "parts")))
        .agg(F.min("set_key").alias("family"), F.collect_list(member).alias("sets"))
        .select(
            "family",
            F.size("sets").alias("n_members"),
            _delta_encode_sets("sets").alias("members"),
        )
    )


def _delta_encode_sets(sets_col: str) -> Column:
    def encode_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            [tuple(_fields(group.values)) for group in groups], _MEMBERS_ARROW_TYPE
        )

    schema = ", ".join(f"{name} array<long>" for name in Family._fields)
    return F.arrow_udf(encode_groups, schema)(sets_col)


def _fields(sets: pa.StructArray) -> Iterator[np.ndarray]:
    """Yield the ``Family`` fields, using shingles found in a majority of members as the anchor."""
    *metadata, shingles = sets.flatten()
    yield from (field.to_numpy() for field in metadata)
    distinct_shingles, counts = np.unique(
        shingles.flatten().to_numpy(), return_counts=True
    )
    anchor = distinct_shingles[2 * counts > len(sets)]
    deltas = [
        np.setxor1d(member.values.to_numpy(), anchor, assume_unique=True)
        for member in shingles
    ]
    yield anchor
    yield np.concatenate(deltas)
    yield np.repeat(np.arange(len(sets)), list(map(len, deltas)))
