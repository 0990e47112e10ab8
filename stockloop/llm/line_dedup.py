"""Exact and near-duplicate line removal for a corpus, using only built-in Spark expressions.

1. Each line is normalised to its lower-case words and given a 64-bit SimHash. Exact duplicates
   are merged.
2. The hash is split into blocks. Two hashes within Hamming distance 3 differ in at most three
   blocks, so they collide in one of the buckets whose key omits three blocks (Manku et al., 2007).
3. Most similar lines have a larger Hamming distance, so all lines also go into ``edit_buckets``,
   which buckets them by their characters, independently of their SimHash.
4. Two lines in a bucket are linked if their edit similarity meets the threshold.
5. Only the first occurrence in the corpus is kept from each connected component.

Each bucket has a leader, and its other lines (followers) are compared with it. Matching lines are
connected through the leader, so only lines still in different components need pairwise comparison:
a large cluster of near-duplicates takes linear work and loses no link. Lines are shuffled through
the buckets as ids, and texts are joined back only after chance collisions are filtered out. Many
lines that share a long passage without being similar still take quadratic time; they are compared
in small tiles, and only matching pairs are emitted as rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.llm import edit_buckets
from stockloop.llm.cluster import (
    compactly,
    limit_codegen_method_size,
    release,
    run_concurrently,
    stored,
    disable_overflow_checks,
)
from stockloop.llm.documents import document_key, key_by_document
from stockloop.llm.edit_buckets import ColumnGetter
from stockloop.llm.similarity import (
    GUARANTEED_HAMMING_DISTANCE,
    bucket_masks,
    edit_similar,
    ends_similar,
    compute_simhashes,
)
from stockloop.operators.components import find_connected_components

MIN_SIMILARITY = 0.8
BLOCKS = 5
# Maximum Hamming distance at which lines in the same SimHash bucket are compared.
NEAR_BITS = 10

# Large sets of buckets are shuffled in sequential batches to reduce peak disk usage.
_MOST_PARTS, _ROWS_PER_PART = 8, 2**23
# Sentinel recipe for the deletion buckets of very short lines, which have no sketch.
_NO_RECIPE = -1
# Disk usage of a member with its bitmap on both sides of a join, relative to a plain member.
_JOINED_WEIGHT = 4
# Number of bits in the Bloom filter used to prefilter texts, independent of corpus size.
_MARKS = 2**23
# Approximate number of a bucket's lines on each side of a comparison tile.
_TILE_SIDE = 128
# One side of a tile is collected into a single row, so it shrinks to fit this many characters.
_TILE_CHARACTERS = 2**18
_TILE = ["bucket", "row", "column"]
# The a-z range avoids a Unicode category lookup for the most common letters.
_WORD = r"[a-z[\p{L}\p{M}\p{N}]]+"
# Per-match overhead dominates, so words separated by single spaces are matched together.
# The group must be possessive to repeat without overflowing the stack.
_PHRASE = f"(?>{_WORD})(?: {_WORD})*+"


def dedupe_lines(
    documents: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    blocks: int = BLOCKS,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from ``documents``, keeping all columns.

    Lines are ordered by ``doc_id``, nulls last, then by position in the text. Edit similarity is
    one minus the Levenshtein distance divided by the length of the longer normalised line.
    Five ``blocks`` give 10 buckets per line with 26-bit keys, which suits about ten million
    distinct lines; 6, 7 and 8 give 20, 35 and 56 buckets with 32, 37 and 40 bits.

    Lines without a letter or digit are always kept, and null and empty texts are unchanged.
    Duplicate rows are treated as one document and all get the same result. With ``drop_emptied``,
    rows that had words and lose all of them are dropped.

    ANSI mode is disabled on the session during comparison; other threads need their own session.
    """
    if blocks <= GUARANTEED_HAMMING_DISTANCE:
        raise ValueError(f"more than {GUARANTEED_HAMMING_DISTANCE} blocks are needed")
    with compactly(documents.sparkSession):
        lines = stored(distinct_lines(documents))
        with disable_overflow_checks(documents.sparkSession):
            roots = _find_duplicate_roots(lines, min_similarity, blocks)
        first_occurrences = (
            lines.join(roots, "line_id", "left")
            .groupBy(F.coalesce("root", "line_id"))
            .agg(F.min("line").alias("line"))
        )
        line_bitmaps = stored(_build_line_bitmaps(first_occurrences))
    release(lines)
    joined = key_by_document(documents).join(
        line_bitmaps.hint("shuffle_hash"), "document", "left"
    )
    if drop_emptied:
        had_words = F.col("row.text").rlike(_WORD).eqNullSafe(True)
        joined = joined.filter(F.col("kept").isNotNull() | ~had_words)
    return joined.withColumn(
        "row", F.col("row").withField("text", _remaining_text())
    ).select("row.*")


def distinct_lines(documents: DataFrame) -> DataFrame:
    """Return the normalised ``text``, ``length`` and ``copies`` of each distinct line with words.

    ``line`` locates the first occurrence by ``document`` key and line ``number``. Each row also
    gets a ``line_id``, which is non-deterministic until the result is materialised.
    """
    phrases = F.regexp_extract_all(F.lower("written"), F.lit(_PHRASE), 0)
    return (
        documents.select(document_key().alias("document"), "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("number", "written")
        )
        .groupBy("written")
        .agg(
            F.min(F.struct("document", "number")).alias("line"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("written").rlike(_WORD))
        .select("line", "copies", F.array_join(phrases, " ").alias("text"))
        .withColumns(
            {"line_id": F.monotonically_increasing_id(), "length": F.length("text")}
        )
    )


def _find_duplicate_roots(
    lines: DataFrame, min_similarity: float, blocks: int
) -> DataFrame:
    """Map each non-root ``line_id`` to ``root``, the lowest id in its near-duplicate component."""
    texts = lines.drop("line")
    simhash_followers, (edit_followers, bitmaps) = run_concurrently(
        lines.sparkSession,
        lambda: _find_simhash_followers(texts, min_similarity, blocks),
        lambda: _find_edit_followers(texts, min_similarity),
    )
    followers = reduce(DataFrame.union, edit_followers, simhash_followers)

    leader_links = _filter_similar_pairs(
        stored(_build_leader_pairs(followers, bitmaps)), texts, min_similarity
    )
    roots = find_connected_components(leader_links).toDF("line_id", "root")
    unmerged = stored(_find_unmerged_groups(followers, roots))
    release(simhash_followers, *edit_followers)

    num_parts = _parts(_JOINED_WEIGHT * unmerged.count())
    batches = (
        unmerged.filter(F.pmod("bucket", F.lit(num_parts)) == part)
        for part in range(num_parts)
    )
    candidates = [
        _find_cross_group_candidates(batch, bitmaps, min_similarity)
        for batch in batches
    ]
    release(unmerged, bitmaps)
    links = _find_cross_group_links(
        reduce(DataFrame.union, candidates), texts, min_similarity
    )
    release(*candidates)
    return find_connected_components(links.union(roots)).toDF("line_id", "root")


def _parts(num_rows: int) -> int:
    return min(max(math.ceil(num_rows / _ROWS_PER_PART), 1), _MOST_PARTS)


def _plan_shuffle_batches(
    row_counts: dict[int, int],
) -> list[tuple[int, int, int, int]]:
    """Plan ``(first_recipe, last_recipe, part, num_parts)`` batches from per-recipe row counts.

    Buckets never span recipes, so a sketch is read only by the batches that cover its recipe.
    """
    total_rows = sum(row_counts.values())
    max_rows = max(math.ceil(total_rows / _parts(total_rows)), 1)
    ranges = []
    for recipe, size in sorted(row_counts.items()):
        fits = ranges and ranges[-1][2] + size <= max_rows
        first, _, range_size = ranges.pop() if fits else (recipe, recipe, 0)
        ranges.append((first, recipe, range_size + size))
    splits = (
        (first, last, max(math.ceil(size / max_rows), 1))
        for first, last, size in ranges
    )
    return [
        (first, last, part, num_parts)
        for first, last, num_parts in splits
        for part in range(num_parts)
    ]


def _find_simhash_followers(
    texts: DataFrame, min_similarity: float, blocks: int
) -> DataFrame:
    """Bucket lines by SimHash and return the followers in each bucket.

    Each distinct word counts once, so a heavily repeated word cannot make unrelated lines collide.
    """
    with_words = texts.withColumn("words", F.array_distinct(F.split("text", " ")))
    hashed = stored(compute_simhashes(with_words, texts.drop("text").columns))
    simhash = F.col("simhash")
    keys = [
        F.xxhash64(F.lit(mask), simhash.bitwiseAND(mask))
        for mask in bucket_masks(blocks)
    ]
    bucketed = hashed.withColumn("bucket", F.explode(F.array(*keys)))
    followers = stored(_find_bucket_followers(bucketed, min_similarity))
    release(hashed)
    return followers


def _find_edit_followers(
    texts: DataFrame, min_similarity: float
) -> tuple[list[DataFrame], DataFrame]:
    """Return the edit-bucket followers for each shuffle batch, and the bitmaps of all sketches."""
    deletion_buckets = stored(
        edit_buckets.build_deletion_buckets(texts, min_similarity)
    )
    packed = edit_buckets.pack_sketches(
        edit_buckets.build_sketches(texts, min_similarity)
    )
    # Sort by recipe so each batch can skip the pages that hold other recipes.
    sketches = stored(packed.sortWithinPartitions("recipe"))
    row_counts = dict(sketches.groupBy("recipe").agg(total("size")).collect())

    def select_members(
        first_recipe: int, last_recipe: int, part: int, num_parts: int
    ) -> DataFrame:
        batch_sketches = sketches.filter(
            F.col("recipe").between(first_recipe, last_recipe)
        )
        sketch_members = edit_buckets.sketch_buckets(batch_sketches, part, num_parts)
        if first_recipe != _NO_RECIPE:
            return sketch_members
        deletion_members = deletion_buckets.filter(
            F.pmod("bucket", F.lit(num_parts)) == part
        )
        return sketch_members.unionByName(deletion_members, allowMissingColumns=True)

    batches = _plan_shuffle_batches(
        {_NO_RECIPE: deletion_buckets.count(), **row_counts}
    )
    followers = [
        stored(_find_bucket_followers(select_members(*batch), min_similarity))
        for batch in batches
    ]
    bitmaps = stored(edit_buckets.build_sketch_bitmaps(sketches, "line_id"))
    release(deletion_buckets, sketches)
    return followers, bitmaps


def _find_bucket_followers(members: DataFrame, min_similarity: float) -> DataFrame:
    """Return the non-leader members of each ``bucket``, with ``leader`` set if they may match it.

    A follower that cannot match is kept only if its bucket has other followers (``crowded``).
    """
    bucket_window = Window.partitionBy("bucket")
    other = F.col("other")
    signature_cols = (
        name if name in members.columns else F.lit(None).cast(dtype).alias(name)
        for name, dtype in {"simhash": "long", "recipe": "int", "places": "int"}.items()
    )
    # The leader is the most likely original: the most frequent line, then the shortest.
    member = F.struct(
        "copies",
        (-F.col("length")).alias("brevity"),
        "line_id",
        "length",
        *signature_cols,
    )
    may_match_leader = _may_match(
        F.col("member").getField, other.getField, min_similarity
    )
    leader = F.when(may_match_leader, other.line_id)
    return (
        members.withColumn("size", F.count("*").over(bucket_window))
        .filter(F.col("size") > 1)
        .select(
            "bucket",
            "size",
            member.alias("member"),
            F.max(member).over(bucket_window).alias("other"),
        )
        .filter(F.col("member.line_id") != other.line_id)
        .select(
            "bucket",
            "member.*",
            leader.alias("leader"),
            (F.col("size") > 2).alias("crowded"),
        )
        .filter(F.col("crowded") | F.col("leader").isNotNull())
        .drop("copies", "brevity")
    )


def _may_match(
    member: ColumnGetter, other: ColumnGetter, min_similarity: float
) -> Column:
    hashes_close = (
        F.bit_count(member("simhash").bitwiseXOR(other("simhash"))) <= NEAR_BITS
    )
    return F.coalesce(
        hashes_close, edit_buckets.positions_align(member, other, min_similarity)
    )


def _build_leader_pairs(followers: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the distinct follower-leader pairs that are candidates for text comparison."""
    candidates = (
        followers.select("line_id", "leader", "recipe")
        .dropna(subset="leader")
        .distinct()
        .join(bitmaps, ["line_id", "recipe"], "left")
        .join(bitmaps.toDF("leader", "recipe", "other"), ["leader", "recipe"], "left")
        .filter(
            edit_buckets.bitmaps_overlap(
                F.col("bitmap").getField, F.col("other").getField
            )
        )
    )
    id_cols = "line_id", "leader"
    return candidates.select(
        F.least(*id_cols).alias("a"), F.greatest(*id_cols).alias("b")
    ).distinct()


def _find_unmerged_groups(followers: DataFrame, roots: DataFrame) -> DataFrame:
    """Return followers in multi-component buckets, with ``group`` ranked by size (1 = largest)."""
    bucket_window = Window.partitionBy("bucket")
    return (
        followers.filter("crowded")
        .join(roots, "line_id", "left")
        .withColumn("root", F.coalesce("root", "line_id"))
        .withColumn(
            "mixed",
            F.min("root").over(bucket_window) != F.max("root").over(bucket_window),
        )
        .filter("mixed")
        .withColumn("size", F.count("*").over(Window.partitionBy("bucket", "root")))
        .withColumn(
            "group", F.dense_rank().over(bucket_window.orderBy(F.desc("size"), "root"))
        )
        .drop("leader", "crowded", "root", "mixed", "size")
    )


def _other_col(name: str) -> Column:
    return F.col(f"other_{name}")


def _add_other_prefix(members: DataFrame) -> DataFrame:
    # Use flat columns: compiling a join on struct fields costs the JVM hundreds of megabytes.
    return members.toDF(*(f"other_{name}" for name in members.columns))


def _is_candidate_pair(other: ColumnGetter, min_similarity: float) -> Column:
    return _may_match(F.col, other, min_similarity) & edit_buckets.bitmaps_overlap(
        F.col, other
    )


def _find_cross_group_candidates(
    unmerged: DataFrame, bitmaps: DataFrame, min_similarity: float
) -> DataFrame:
    """Materialise the members that have a candidate match in another group of their bucket."""
    with_bitmaps = unmerged.join(bitmaps, ["line_id", "recipe"], "left")
    members = stored(with_bitmaps.select(*unmerged.columns, "bitmap.*"))
    # Empty and null bitmaps behave alike in the overlap test; filling avoids null checks in joins.
    filled = members.fillna(0, ["group", "length", *bitmaps.select("bitmap.*").columns])
    largest_group = filled.filter(F.col("group") == 1)
    smaller_groups = filled.filter(F.col("group") > 1)
    join_condition = (
        (F.col("group") != _other_col("group"))
        & (F.col("bucket") == _other_col("bucket"))
        & _is_candidate_pair(_other_col, min_similarity)
    )
    with limit_codegen_method_size(unmerged.sparkSession):
        candidates = stored(
            smaller_groups.join(
                _add_other_prefix(filled), join_condition, "left_semi"
            ).union(
                largest_group.join(
                    _add_other_prefix(smaller_groups), join_condition, "left_semi"
                )
            )
        )
    release(members)
    return candidates


def _find_cross_group_links(
    contested: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Materialise the pairs of similar lines ``a`` and ``b`` from different groups of a bucket.

    Each bucket is split into tiles: ``row`` partitions the members outside the largest group and
    ``column`` partitions all members. Lines that share several runs of a sketch are compared only
    in the first such bucket.
    """
    bucket_window = Window.partitionBy("bucket")
    in_smaller_group = F.col("group") > 1
    sketch_window = Window.partitionBy("line_id", "recipe", "simhash").orderBy("bucket")
    preceding_window = sketch_window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_buckets = F.map_from_entries(
        F.collect_list(F.struct("bucket", "places")).over(preceding_window)
    )
    texts = stored(_prefilter_texts(texts, contested))
    tile_fraction = F.greatest(
        F.lit(1 / _TILE_SIDE), F.least(F.col("length") / _TILE_CHARACTERS, F.lit(1))
    )
    members = (
        contested.withColumn(
            "rows",
            F.ceil(F.count_if(in_smaller_group).over(bucket_window) / _TILE_SIDE),
        )
        .withColumn("columns", F.ceil(F.sum(tile_fraction).over(bucket_window)))
        .join(texts, "line_id")
        .withColumn("earlier", earlier_buckets)
    )

    tile_rows = members.filter(in_smaller_group).withColumn(
        "row", F.pmod(F.hash("line_id"), "rows")
    )
    tile_columns = members.groupBy(
        "bucket", "rows", F.pmod(F.hash("line_id"), "columns").alias("column")
    ).agg(F.collect_list(F.struct(*members.columns)).alias("others"))

    def replicate_across_tiles(df: DataFrame, axis: str) -> DataFrame:
        indices = F.sequence(F.lit(0), F.col(f"{axis}s") - 1)
        return df.withColumn(axis, F.explode(indices)).repartition(
            _comparison_partition_count(df), *_TILE
        )

    matches = F.filter(
        "others", lambda other: _is_cross_group_match(other.getField, min_similarity)
    )
    links = stored(
        replicate_across_tiles(tile_rows, "column")
        .join(replicate_across_tiles(tile_columns, "row").hint("merge"), _TILE)
        .select(F.col("line_id").alias("a"), F.explode(matches.line_id).alias("b"))
    )
    release(texts)
    return links


def _is_cross_group_match(other: ColumnGetter, min_similarity: float) -> Column:
    """Check if a member matches ``other`` from a larger group and was not compared with it yet."""

    def aligned_in_bucket(bucket: Column) -> Column:
        def with_bucket_positions(member: ColumnGetter) -> ColumnGetter:
            return lambda name: (
                member("earlier")[bucket] if name == "places" else member(name)
            )

        aligned = edit_buckets.positions_align(
            with_bucket_positions(F.col), with_bucket_positions(other), min_similarity
        )
        return F.map_contains_key(other("earlier"), bucket) & aligned

    return (
        (F.col("group") > other("group"))
        & _is_candidate_pair(other, min_similarity)
        & ~F.exists(F.map_keys("earlier"), aligned_in_bucket)
        & ends_similar(F.col("text"), other("text"), min_similarity)
        & edit_similar(F.col("text"), other("text"), min_similarity)
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """Materialise the pairs whose lines ``a`` and ``b`` are similar, then release ``pairs``."""
    texts = stored(
        _prefilter_texts(
            texts, pairs.select(F.explode(F.array("a", "b")).alias("line_id"))
        )
    )
    is_similar = edit_similar(F.col("a_text"), F.col("b_text"), min_similarity)
    links = stored(
        pairs.join(texts.toDF("a", "a_text"), "a")
        .join(texts.toDF("b", "b_text"), "b")
        .repartition(_comparison_partition_count(pairs), "a", "b")
        # Spark would push a filter down into the join, where one task holds all pairs of a leader.
        .select("a", F.explode(F.when(is_similar, F.array("b"))).alias("b"))
    )
    release(texts, pairs)
    return links


def _comparison_partition_count(df: DataFrame) -> int:
    """Return a fixed partition count for comparisons, which are CPU-heavy even on small inputs."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _prefilter_texts(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter ``texts`` by the ids in ``lines`` without shuffling text, allowing false positives."""
    position = F.pmod(F.hash("line_id"), F.lit(_MARKS))
    word_index = F.shiftright(position, 6)
    bit_index = position % 64
    bloom_filter = lines.groupBy(word_index.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "bits"
        )
    )
    might_contain = (word_index == F.col("word")) & (F.getbit("bits", bit_index) == 1)
    return texts.select("line_id", "text").join(
        F.broadcast(bloom_filter), might_contain, "left_semi"
    )


def _build_line_bitmaps(lines: DataFrame) -> DataFrame:
    """Build a bitmap of line numbers for each ``document``, as a map of 64-bit words."""
    line_number = F.col("line.number")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), line_number % 64)
    return (
        lines.select(
            "line.document.*",
            F.shiftright(line_number, 6).alias("at"),
            bit_mask.alias("bit"),
        )
        .repartition("id", "text_hash")
        .groupBy("id", "text_hash", "at")
        .agg(F.bit_or("bit").alias("bits"))
        .groupBy("id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("at", "bits"))).alias("kept"))
        .select(F.struct("id", "text_hash").alias("document"), "kept")
    )


def _remaining_text() -> Column:
    def should_keep(line: Column, line_number: Column) -> Column:
        bits = F.try_element_at("kept", F.shiftright(line_number, 6))
        return (F.getbit(bits, line_number % 64) == 1) | ~line.rlike(_WORD)

    return F.array_join(F.filter(F.split("row.text", "\n"), should_keep), "\n")
