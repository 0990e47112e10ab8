"""SimHash (Charikar, 2002), pigeonhole bucketing and edit similarity as Spark expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total

# Hashes that differ in at most this many bits always share a bucket.
GUARANTEED_HAMMING_DISTANCE = 3

# Counters are packed into longs (SWAR): 8-bit lanes for a few words, then 32-bit lanes for totals.
_EACH_BYTE = 0x0101010101010101
_EACH_HALF = 0x0000000100000001
_WORDS_PER_ROW, _MOST_VOTES = 4, 31
# Up to this length the exact edit distance is cheaper to compute than any bound on it.
_SHORT_TEXT_LENGTH = 128
# Up to this length it is not worth splitting words into pieces.
_MEDIUM_TEXT_LENGTH = 2048
# Ships with Spark. It uses UTF-16 code units, whereas ``levenshtein`` re-decodes UTF-8 per cell.
_UTF16_LEVENSHTEIN_METHOD = (
    "org.apache.commons.lang3.StringUtils",
    "getLevenshteinDistance",
)


def compute_simhashes(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute a 64-bit ``simhash`` for each group of ``key_cols`` that has any ``words``.

    Each bit is the weighted majority of that bit across the word hashes. A word's weight is its
    byte length minus two, clamped to [1, 31], so common short words have little influence.
    """
    starts = F.sequence(F.lit(0), F.size("words"), F.lit(_WORDS_PER_ROW))
    slots = range(_WORDS_PER_ROW)

    def word_weight(word_col: str) -> Column:
        weight = F.least(
            F.greatest(F.octet_length(word_col) - 2, F.lit(1)), F.lit(_MOST_VOTES)
        )
        return F.when(F.col(word_col).isNull(), 0).otherwise(weight).cast("long")

    def sum_8bit_lanes(bit: int) -> Column:
        set_bits = (F.shiftright(f"hash{n}", bit).bitwiseAND(_EACH_BYTE) for n in slots)
        return _sum_columns(
            bits * F.col(f"votes{n}") for n, bits in enumerate(set_bits)
        )

    def sum_32bit_lanes(bit: int) -> Column:
        counts = F.shiftright(f"bytes{bit % 8}", bit - bit % 8).bitwiseAND(
            0xFF * _EACH_HALF
        )
        return total(counts).alias(f"halves{bit}")

    def extract_majority_bits(bit: int) -> Column:
        carry_bits = F.shiftright(F.col(f"halves{bit}") + F.col("to_majority"), 30)
        return F.shiftleft(carry_bits.bitwiseAND(_EACH_HALF), bit)

    # Adding this bias carries into bit 30 of a lane if and only if its count is a majority.
    majority_bias = (2**30 - 1 - F.shiftright(total("votes"), 1)) * _EACH_HALF
    simhash = reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(extract_majority_bits, range(32))
    )
    return (
        df.select(*key_cols, "words", F.explode(starts).alias("start"))
        .select(
            *key_cols,
            *(F.get("words", F.col("start") + n).alias(f"word{n}") for n in slots),
        )
        .dropna(subset="word0")
        .withColumns({f"hash{n}": F.xxhash64(f"word{n}") for n in slots})
        .withColumns({f"votes{n}": word_weight(f"word{n}") for n in slots})
        .withColumns({f"bytes{bit}": sum_8bit_lanes(bit) for bit in range(8)})
        .withColumn("votes", _sum_columns(F.col(f"votes{n}") for n in slots))
        .groupBy(*key_cols)
        .agg(*map(sum_32bit_lanes, range(32)), majority_bias.alias("to_majority"))
        # A single-row explode splits a generated method otherwise too long for the JVM to compile.
        .withColumn("to_majority", F.explode(F.array("to_majority")))
        .select(*key_cols, simhash.alias("simhash"))
    )


def bucket_masks(n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each way to omit ``GUARANTEED_HAMMING_DISTANCE`` blocks."""
    return [
        sum(
            (-(2**63) if bit == 63 else 2**bit)
            for bit in range(64)
            if bit % n_blocks in selected
        )
        for selected in combinations(
            range(n_blocks), n_blocks - GUARANTEED_HAMMING_DISTANCE
        )
    ]


def allowed_edits(max_len: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between similar texts, given the longer text's length."""
    return (
        max_len - F.ceil(max_len * F.lit(min_similarity).cast("decimal(7,6)"))
    ).cast("int")


def edit_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether ``1 - Levenshtein distance / longer length`` is at least ``min_similarity``.

    The exact distance takes quadratic time, so cheaper upper bounds are tried first: replacing each
    differing word, replacing everything between the common prefix and suffix, and editing whole
    word pieces, each charged at the maximum piece length. The common prefix and suffix do not
    affect the distance and are trimmed.

    Spark allows this expression in a projection or filter, but not in a join condition.
    """
    max_len = F.greatest(F.length(a), F.length(b))
    return _evaluate_once(
        allowed_edits(max_len, min_similarity), partial(_within_edits, a, b)
    )


def ends_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Prefilter for ``edit_similar`` with no false negatives, for use when few pairs are similar.

    Trimming the same number of characters from the same end of two texts never increases their
    distance, so both the prefixes and the suffixes must be within the full texts' edit limit.
    Short and very long texts pass unchecked, since ``edit_similar`` has faster paths for them.
    """

    def check_affixes(lengths: Column) -> Column:
        max_len = F.array_max(lengths)
        allowed = allowed_edits(max_len, min_similarity)
        # Unrelated texts need about three edits per four characters, so keep enough to reject them.
        trim_len = F.greatest(
            F.shiftright(lengths[0] + lengths[1] - 3 * allowed, 1), F.lit(0)
        )
        prefix_ok, suffix_ok = (
            _within_levenshtein(
                allowed,
                take(a, lengths[0] - trim_len),
                take(b, lengths[1] - trim_len),
                likely=False,
            )
            for take in (F.left, F.right)
        )
        length_ok = F.abs(lengths[0] - lengths[1]) <= allowed
        return ~max_len.between(_SHORT_TEXT_LENGTH, _MEDIUM_TEXT_LENGTH) | (
            length_ok & prefix_ok & suffix_ok
        )

    return _evaluate_once(F.array(F.length(a), F.length(b)), check_affixes)


def _within_edits(a: Column, b: Column, allowed: Column) -> Column:
    def replacement_cost(word: Column, other: Column) -> Column:
        return F.when(word == other, 0).otherwise(
            F.greatest(F.length(word), F.length(other)) + 1
        )

    def check_trimmed(trimmed: Column) -> Column:
        x, y = trimmed[0], trimmed[1]
        max_len = F.greatest(F.length(x), F.length(y))
        checks = (
            _within_code_point_levenshtein(allowed / n, _pieces(x, n), _pieces(y, n))
            for n in (8, 3)
        )
        piece_bound_ok = (max_len > _MEDIUM_TEXT_LENGTH) & reduce(operator.or_, checks)
        return (
            (max_len <= allowed) | piece_bound_ok | _within_levenshtein(allowed, x, y)
        )

    def check_words(words: Column) -> Column:
        costs = F.zip_with(words[0], words[1], replacement_cost)
        total_cost = F.aggregate(costs, F.lit(0), lambda acc, cost: acc + cost)
        return (total_cost <= allowed) | _evaluate_once(
            _trim_common_affixes(words), check_trimmed
        )

    words = F.array(F.split(a, " "), F.split(b, " "))
    is_similar = F.when(
        F.greatest(F.length(a), F.length(b)) <= _SHORT_TEXT_LENGTH,
        _within_levenshtein(allowed, a, b),
    )
    is_similar = is_similar.otherwise(_evaluate_once(words, check_words))
    return (F.abs(F.length(a) - F.length(b)) <= allowed) & is_similar


def _within_levenshtein(
    max_edits: Column, a: Column, b: Column, likely: bool = True
) -> Column:
    """Check whether the edit distance is at most ``max_edits``. Faster without surrogate pairs."""

    def check_utf16(limit: Column) -> Column:
        return (
            F.java_method(
                *map(F.lit, _UTF16_LEVENSHTEIN_METHOD), a, b, limit.cast("int")
            ).cast("int")
            >= 0
        )

    combined = F.concat(a, b)
    no_surrogates = F.length(F.encode(combined, "UTF-16BE")) == 2 * F.length(combined)
    # Cost grows with the limit, and most near-duplicates need far fewer edits than the maximum.
    within_limit = (
        (check_utf16(max_edits / 3) | check_utf16(max_edits))
        if likely
        else check_utf16(max_edits)
    )
    return F.when(no_surrogates, within_limit).otherwise(
        _within_code_point_levenshtein(max_edits, a, b)
    )


def _within_code_point_levenshtein(max_edits: Column, a: Column, b: Column) -> Column:
    return F.call_function("levenshtein", a, b, max_edits.cast("int")) >= 0


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), func)[0]


def _trim_common_affixes(words: Column) -> Column:
    """Trim two word arrays' common prefix and suffix and rejoin each, keeping at least one word."""
    max_trim = F.least(F.size(words[0]), F.size(words[1])) - 1

    def common_prefix_length(left: Column, right: Column) -> Column:
        matches = F.array_append(
            F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False
        )
        return F.least((F.array_position(matches, False) - 1).cast("int"), max_trim)

    def trim(lengths: Column) -> Column:
        n_trimmed = F.least(lengths[0] + lengths[1], max_trim)
        return F.transform(
            words,
            lambda arr: F.array_join(
                F.slice(arr, lengths[0] + 1, F.size(arr) - n_trimmed), " "
            ),
        )

    suffix_length = common_prefix_length(F.reverse(words[0]), F.reverse(words[1]))
    return _evaluate_once(
        F.array(common_prefix_length(words[0], words[1]), suffix_length), trim
    )


def _pieces(text: Column, size: int) -> Column:
    """Split words into pieces of up to ``size`` characters, each hashed to a single code point."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s)[^ ]{{0,{size - 1}}}."), 0)
    code_points = F.transform(
        pieces,
        lambda piece: F.lpad(
            F.hex(F.pmod(F.hash(piece), F.lit(2**20)) + 2**16), 8, "0"
        ),
    )
    return F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)
