"""Candidate bucketing for texts within a small edit distance, using Spark expressions.

Two similar texts can be made equal by deleting at most the allowed number of edits from each.
Very short texts get a bucket for every deletion variant, so no match is missed.

Longer texts use a bottom-k sketch: the sorted lowest hashes of their character n-grams
(Broder, 1997). Each run of consecutive hashes defines a bucket. Texts with a fraction s of their
n-grams in common share a given run of length r with probability s ** r, and each has dozens of
runs. False negatives are still possible, mostly when many small edits are spread across the text.

Unrelated texts also collide on runs of frequent n-grams, and these pairs grow quadratically with
the corpus. Two filters prune them without reading the texts: ``positions_align`` checks the
positions of the run's n-grams, and ``bitmaps_overlap`` checks for overlap beyond that one run.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.llm.similarity import allowed_edits

# Looks up a bucket member's column by name.
ColumnGetter = Callable[[str], Column]


class _LengthTier(NamedTuple):
    """Sketch parameters for pairs whose longer text has ``shortest`` to ``longest`` characters."""

    shortest: int
    longest: int
    gram: int
    run: int
    sketches: int
    runs: int


# An edit affects a larger fraction of a short text, so it gets shorter n-grams and more sketches.
_TIERS = (
    _LengthTier(15, 19, gram=2, run=4, sketches=16, runs=8),
    _LengthTier(20, 39, gram=3, run=4, sketches=8, runs=16),
    _LengthTier(40, 79, gram=4, run=4, sketches=3, runs=32),
    _LengthTier(80, 159, gram=5, run=4, sketches=1, runs=64),
    _LengthTier(160, 2**31 - 1, gram=8, run=3, sketches=1, runs=48),
)
_LONGEST_RUN = max(tier.run for tier in _TIERS)
_LARGEST_SKETCH = max(tier.runs + tier.run - 1 for tier in _TIERS)
# Extra hashes included in the initial bottom-k slice to allow for duplicates.
_SPARE_GRAMS = 12
# Texts with less than this fraction of their n-grams in common rarely share a run anyway.
_MIN_SHARE = 0.25
# Below this ratio of distinct n-grams, a text's allowed edits may change all of them.
_MIN_VARIETY = 0.6
_BITMAP = [f"bits{word}" for word in range(8)]
_SEAT_BITS = {"values": 16, "places": 8}


def build_deletion_buckets(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Explode very short texts into one ``bucket`` row per deletion variant, dropping ``text``."""
    return (
        texts.filter(F.col("length") < _TIERS[0].shortest)
        .withColumn("rest", F.explode(_deletion_variants(min_similarity)))
        .withColumn("bucket", F.xxhash64("rest"))
        .drop("text", "rest")
    )


def build_sketches(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Expand rows with ``text`` and ``length`` into one row per sketch, dropping ``text``.

    Each sketch has a configuration id (``recipe``), a ``run`` length, hash ``values`` and the
    first position of each n-gram (``places``). ``varied`` is false for highly repetitive texts.
    """
    ngrams, size = F.col("grams"), F.col("size")

    def first_position(slot: int) -> Column:
        start = F.array_position(ngrams, F.get("sketch", slot)) * 2 - 1
        return F.call_function("div", start, F.col("step")).cast("int")

    head_is_sufficient = (F.size("head") >= size) | (
        F.size(ngrams) <= size + _SPARE_GRAMS
    )
    lowest_hashes = F.when(head_is_sufficient, F.col("head")).otherwise(
        F.array_distinct("ordered")
    )
    # A full sketch's coverage of the hash range estimates its fraction of the distinct n-grams.
    coverage = (F.get("sketch", size - 1).cast("long") + 2**31) / 2**32
    is_varied = F.size("sketch") >= _MIN_VARIETY * F.size(ngrams) * F.coalesce(
        coverage, F.lit(1)
    )
    # The upper bits of the lowest hashes have too little entropy to be worth storing.
    values = F.transform("sketch", lambda ngram_hash: ngram_hash.bitwiseAND(0xFFFF))
    # Unroll over the slots because Spark does not generate code for lambda bodies.
    positions = F.slice(
        F.array(*map(first_position, range(_LARGEST_SKETCH))), 1, F.size("sketch")
    )
    return (
        _with_ngrams(texts, min_similarity)
        .withColumn("ordered", F.sort_array(ngrams))
        .withColumn(
            "head", F.array_distinct(F.slice("ordered", 1, size + _SPARE_GRAMS))
        )
        .withColumn("sketch", F.slice(lowest_hashes, 1, size))
        .select(
            *texts.drop("text").columns,
            "recipe",
            "run",
            is_varied.alias("varied"),
            values.alias("values"),
            positions.alias("places"),
        )
    )


def pack_sketches(sketches: DataFrame) -> DataFrame:
    """Bit-pack each sketch's ``values`` and ``places`` into 64-bit words and add its ``size``.

    Parquet has a per-element cost for arrays, and the sketches are read once per part.
    """

    def pack_column(name: str, slot_bits: int) -> Column:
        zero = F.lit(0).cast("long")
        slots_per_word = 64 // slot_bits
        slots = [F.coalesce(F.get(name, slot), zero) for slot in range(_LARGEST_SKETCH)]
        words = (
            _pack_bits(slots[i : i + slots_per_word], slot_bits)
            for i in range(0, len(slots), slots_per_word)
        )
        return F.slice(
            F.array(*words), 1, F.ceil(F.size(name) / slots_per_word).cast("int")
        )

    # With a lambda in the projection, Spark splits the slot expressions into methods short enough
    # for the JVM to compile.
    has_positions = F.exists("places", lambda position: position.isNotNull())
    packed_columns = {
        name: pack_column(name, slot_bits) for name, slot_bits in _SEAT_BITS.items()
    }
    return sketches.withColumns(
        {"size": F.size("values"), "placed": has_positions, **packed_columns}
    )


def sketch_buckets(sketches: DataFrame, part: int, parts: int) -> DataFrame:
    """Explode packed sketches into runs, keeping hash partition ``part`` of ``parts``.

    Each run yields a ``bucket`` and its n-gram positions (``places``), one byte each.
    """
    start = F.col("start")
    run_length = F.col("run")
    size = F.col("size")
    starts = F.sequence(F.lit(0), F.greatest(size - run_length, F.lit(0)))
    slots = [start + F.least(F.lit(offset), "last") for offset in range(_LONGEST_RUN)]
    values = _pack_bits(
        (_unpack_slot("values", slot) for slot in slots), _SEAT_BITS["values"]
    )
    positions = _pack_bits(
        (_unpack_slot("places", slot).cast("int") for slot in slots),
        _SEAT_BITS["places"],
    )
    # Unlike a scalar, an array literal is not inlined by codegen, so all parts share compiled code.
    part_mask = F.lit([index == part for index in range(parts)])
    return (
        sketches.withColumn("last", F.least(run_length, size) - 1)
        .withColumn("start", F.explode(starts))
        .filter(F.get(part_mask, _unpack_slot("values", start).cast("int") % parts))
        .withColumn("places", F.when(F.col("placed") & (size >= run_length), positions))
        .withColumn("bucket", F.xxhash64("recipe", "last", values))
        .drop("run", "size", "last", "placed", "values", "start")
    )


def build_sketch_bitmaps(sketches: DataFrame, key: str) -> DataFrame:
    """Build a packed sketch's ``bitmap`` per ``key`` and ``recipe``, for ``bitmaps_overlap``."""
    slot_bits = _SEAT_BITS["values"]
    slots, masks = range(64 // slot_bits), {}
    for slot in slots:
        value = (
            F.shiftright("number", slot_bits * slot)
            .bitwiseAND(2**slot_bits - 1)
            .cast("int")
        )
        is_occupied = (F.col("at") * len(slots) + slot < F.col("size")).cast("long")
        word_index = F.shiftright(value, 6).bitwiseAND(len(_BITMAP) - 1)
        masks[f"bit{slot}"] = F.call_function(
            "shiftleft", is_occupied, value.bitwiseAND(63)
        )
        masks[f"word{slot}"] = F.call_function("shiftleft", F.lit(1), word_index)

    def build_word(word_index: int) -> Column:
        slot_masks = (
            F.col(f"bit{n}") * F.shiftright(f"word{n}", word_index).bitwiseAND(1)
            for n in slots
        )
        return reduce(lambda acc, x: acc.bitwiseOR(x), slot_masks)

    words = (
        F.bit_or(build_word(word_index)).alias(name)
        for word_index, name in enumerate(_BITMAP)
    )
    min_overlap = (
        F.when(F.col("varied"), _MIN_SHARE * F.col("ones")).otherwise(0).cast("int")
    )
    return (
        sketches.select("*", F.posexplode("values").alias("at", "number"))
        .withColumns(masks)
        .groupBy(key, "recipe", "varied")
        .agg(*words)
        .withColumn("ones", reduce(operator.add, map(F.bit_count, _BITMAP)))
        .select(
            key,
            "recipe",
            F.struct("ones", min_overlap.alias("needed"), *_BITMAP).alias("bitmap"),
        )
    )


def positions_align(a: ColumnGetter, b: ColumnGetter, min_similarity: float) -> Column:
    """Check whether two bucket members' ``length`` and ``places`` agree within the allowed edits.

    An edit shifts an n-gram by at most half a character relative to the center of its text.
    """
    max_length = F.greatest(a("length"), b("length"))
    max_edit_rate = 1 - min_similarity + 1e-6

    def center_offset(member: ColumnGetter, slot: int) -> Column:
        steps = F.shiftright(member("places"), 8 * slot).bitwiseAND(0xFF)
        return 2 * steps * _position_step(member("length")) - member("length")

    shifts = (
        F.abs(center_offset(a, slot) - center_offset(b, slot))
        for slot in range(_LONGEST_RUN)
    )
    is_aligned = F.greatest(*shifts) <= max_length * (max_edit_rate + 2 / 256)
    return (
        F.abs(a("length") - b("length")) <= max_length * max_edit_rate
    ) & F.coalesce(is_aligned, F.lit(True))


def bitmaps_overlap(a: ColumnGetter, b: ColumnGetter) -> Column:
    """Check whether two bitmaps meet both minimum overlaps beyond chance. True if one is null."""
    overlap = reduce(
        operator.add, (F.bit_count(a(name).bitwiseAND(b(name))) for name in _BITMAP)
    )
    min_overlap = F.greatest(a("needed"), b("needed"))
    scaled_chance_overlap = (a("ones") - min_overlap) * (b("ones") - min_overlap)
    return F.coalesce(
        (overlap - min_overlap) * (64 * len(_BITMAP) - min_overlap)
        >= scaled_chance_overlap,
        F.lit(True),
    )


def _pack_bits(values: Iterable[Column], slot_bits: int) -> Column:
    """Pack ``values`` into one integer, with the first in the lowest ``slot_bits`` bits."""
    shifted = (
        F.shiftleft(value, slot_bits * slot) for slot, value in enumerate(values)
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), shifted)


def _unpack_slot(name: str, slot: Column) -> Column:
    """Extract one element from a packed sketch's ``values`` or ``places``."""
    slot_bits = _SEAT_BITS[name]
    word = F.get(name, F.shiftright(slot * slot_bits, 6))
    return F.call_function(
        "shiftright", word, (slot * slot_bits).bitwiseAND(63)
    ).bitwiseAND(2**slot_bits - 1)


def _position_step(length: Column) -> Column:
    """Return the step, in characters, that quantizes a text's positions into 256 bins."""
    return F.shiftright(length, 8) + 1


def _deletion_variants(min_similarity: float) -> Column:
    """Generate every variant of ``text`` with at most the allowed number of characters deleted."""

    def single_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(
            positions, lambda position: F.overlay(text, F.lit(""), position, 1)
        )

    def expand_variants(texts: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(texts, single_deletions)))

    edits = F.array_repeat(F.lit(0), allowed_edits(F.col("length"), min_similarity))
    return F.aggregate(edits, F.array("text"), expand_variants)


def _with_ngrams(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Add hashed n-grams (``grams``) for each text's tier and those of longer texts it may match.

    The n-grams are in text order and start two bytes apart. ``step`` is the number of bytes per
    quantized position.
    """

    def build_config(config_id: int, tier: _LengthTier, repetition: int) -> Column:
        size = tier.runs + tier.run - 1
        fields = {
            "recipe": config_id,
            "width": 2 * tier.gram,
            "run": tier.run,
            "size": size,
        }
        salt = F.hash(F.lit(tier.shortest), F.lit(repetition)).alias("salt")
        return F.struct(
            salt, *(F.lit(value).alias(name) for name, value in fields.items())
        )

    def count_configs(min_length: Callable[[_LengthTier], int]) -> Column:
        return sum(
            (F.col("length") >= min_length(tier)).cast("int") * tier.sketches
            for tier in _TIERS
        )

    def hash_ngrams(code_units: Column) -> Column:
        width = F.col("width")
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(code_units) - width + 1, F.lit(1)), F.lit(2)
        )
        return F.transform(
            starts, lambda start: F.hash("salt", code_units.substr(start, width))
        )

    repetitions = [
        (tier, repetition) for tier in _TIERS for repetition in range(tier.sketches)
    ]
    configs = F.array(
        *(build_config(config_id, *args) for config_id, args in enumerate(repetitions))
    )
    config_end = count_configs(lambda tier: math.floor(tier.shortest * min_similarity))
    config_start = count_configs(lambda tier: tier.longest + 1)
    applicable_configs = F.slice(
        configs, config_start + 1, F.greatest(config_end - config_start, F.lit(0))
    )
    # Two-byte code units allow slicing an n-gram without scanning the preceding text. Pass them as
    # a lambda argument, because Spark would copy a binary column for every n-gram.
    encoded = F.encode(F.concat(F.lit(" "), "text", F.lit(" ")), "UTF-16BE")
    # Aggregating an empty array binds them without copying the result, as ``transform`` would.
    ngram_hashes = F.aggregate(F.array(), "units", lambda acc, _: acc, hash_ngrams)
    # Positions count characters, so they are omitted for texts containing surrogate pairs.
    step = F.when(
        F.length("units") == 2 * (F.col("length") + 2),
        2 * _position_step(F.col("length")),
    )
    return (
        texts.select("*", encoded.alias("units"), F.inline(applicable_configs))
        .withColumns({"grams": ngram_hashes, "step": step})
        .drop("text", "units")
    )
