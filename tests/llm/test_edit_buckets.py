import random
from collections import Counter, defaultdict

from stockloop.llm import edit_buckets, line_dedup
from stockloop.llm.cluster import stored
from tests.building import table


def lines(spark):
    """Build a DataFrame of synthetic lines: prefixes of a random string plus a few edge cases."""
    base_text = "".join(
        random.Random(22).choices("abcdefghijklmnopqrstuvwxyzé ", k=700)
    )
    texts = [base_text[:length] for length in (12, 19, 35, 70, 140, 150, 600, 700)]
    texts += ["a" * 30, "a" * 31, "a" * 200, f"{base_text[:140]}\U00020000"]
    rows = [(line_id, 1, text, len(text)) for line_id, text in enumerate(texts)]
    return table(spark, "line_id bigint, copies bigint, text string, length int", rows)


def test_materialized_sketches_have_bounded_array_sizes(spark, monkeypatch):
    element_counts = []

    def stored_spy(df):
        df = stored(df)
        if "values" in df.columns:
            element_counts.extend(
                len(row["values"]) + len(row.places) for row in df.collect()
            )
        return df

    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    line_dedup._find_edit_followers(lines(spark), 0.8)
    assert max(element_counts) <= 26


def test_packed_sketches_preserve_bucket_and_positions_of_each_run(spark):
    sketches = stored(edit_buckets.build_sketches(lines(spark), 0.8))
    expected = defaultdict(list)
    actual = defaultdict(list)
    for row in sketches.collect():
        for start in range(max(len(row["values"]) - row.run, 0) + 1):
            positions = row.places[start : start + row.run]
            has_positions = len(positions) == row.run and None not in positions
            run_key = row.recipe, *row["values"][start : start + row.run]
            expected[run_key].append(
                (
                    row.line_id,
                    bytes([*positions, positions[-1]][:4] if has_positions else []),
                )
            )
    packed = stored(edit_buckets.pack_sketches(sketches))
    for partition in range(3):
        for row in edit_buckets.sketch_buckets(packed, partition, 3).collect():
            positions = (
                b""
                if row.places is None
                else row.places.to_bytes(4, "little", signed=True)
            )
            actual[row.bucket].append((row.line_id, positions))
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


def test_partitions_unpack_only_their_own_sketches_and_find_all_followers(
    spark, monkeypatch
):
    lines_df, original_sketch_buckets, unpacked_counts = (
        lines(spark),
        edit_buckets.sketch_buckets,
        [],
    )
    lines_df = lines_df.union(lines_df.withColumn("line_id", lines_df.line_id + 100))

    def sketch_buckets_spy(sketches, part, parts):
        unpacked_counts.append(sketches.count())
        return original_sketch_buckets(sketches, part, parts)

    def collect_followers():
        follower_dfs, _ = line_dedup._find_edit_followers(lines_df.coalesce(1), 0.8)
        return Counter(row for df in follower_dfs for row in df.collect())

    monkeypatch.setattr(edit_buckets, "sketch_buckets", sketch_buckets_spy)
    single_partition_result = collect_followers()
    monkeypatch.setattr(line_dedup, "_parts", lambda rows: 8)
    assert collect_followers() == single_partition_result and single_partition_result
    assert (
        len(unpacked_counts) > 8 and sum(unpacked_counts[1:]) < 2 * unpacked_counts[0]
    )


def test_bitmap_sets_a_bit_per_value_and_ignores_empty_slots(spark):
    sketches = stored(edit_buckets.build_sketches(lines(spark), 0.8))
    expected = {
        (row.line_id, row.recipe): {value % 512 for value in row["values"]}
        for row in sketches.collect()
    }
    bitmaps = edit_buckets.build_sketch_bitmaps(
        stored(edit_buckets.pack_sketches(sketches)), "line_id"
    )
    assert expected == {
        (line_id, recipe): {
            bit for bit in range(512) if bitmap[f"bits{bit // 64}"] >> bit % 64 & 1
        }
        for line_id, recipe, bitmap in bitmaps.collect()
    }
