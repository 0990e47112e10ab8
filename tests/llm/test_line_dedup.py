import random
from itertools import combinations
from pathlib import Path
from threading import Barrier

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from stockloop.llm import line_dedup
from stockloop.llm.cluster import compactly, release, run_concurrently, stored
from stockloop.llm.edit_buckets import _BITMAP, build_sketches
from stockloop.llm.line_dedup import dedupe_lines
from stockloop.llm.similarity import _trim_common_affixes, bucket_masks, edit_similar
from tests.building import table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    replace_random_words,
    find_connected_components,
    generate_text,
)


def normalised(line):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def edit_distance(a, b):
    b_chars = np.array([*b])
    offsets = np.arange(len(b) + 1)
    row = offsets
    for char in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def brute_force_dedup_lines(records, min_similarity_pct):
    """Compare all pairs of distinct lines and keep the first line of each connected component."""
    lines = {normalised(line) for _, text in records for line in text.split("\n")}

    def is_similar(a, b):
        max_edits = (100 - min_similarity_pct) * max(len(a), len(b)) // 100
        return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits

    components = find_connected_components(
        lines, (pair for pair in combinations(lines, 2) if is_similar(*pair))
    )
    component_by_line = {
        line: component for component in components for line in component
    }
    for doc_id, text in sorted(records):
        retained_lines = []
        for line in text.split("\n"):
            if component := component_by_line[normalised(line)]:
                retained_lines.append(line)
                component.clear()
        yield doc_id, "\n".join(retained_lines)


@pytest.mark.parametrize("blocks", [4, 5, 6])
def test_hashes_at_hamming_distance_three_share_a_bucket(blocks):
    masks = bucket_masks(blocks)
    for bits in combinations(range(64), 3):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(diff_mask & mask == 0 for mask in masks)


def test_edit_similar_matches_reference_edit_distance(spark):
    rng, pairs = random.Random(12), []
    for _ in range(300):
        words = [
            normalised(generate_text(rng, 1)) for _ in range(rng.choice([2, 10, 40]))
        ]
        edited = [*words]
        for _ in range(rng.randint(0, len(words) // 2)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 2)] = [
                rng.choice(["é", edited[pos] + "s"])
            ]
        pairs.append((" ".join(words), " ".join(edited)))
    is_similar = edit_similar(F.col("a"), F.col("b"), 0.8)
    result_df = table(spark, "a string, b string", pairs).withColumn(
        "similar", is_similar
    )
    expected = [
        (a, b, 5 * edit_distance(a, b) <= max(len(a), len(b))) for a, b in pairs
    ]
    assert (
        collect_sorted_tuples(result_df) == sorted(expected)
        and 50 < sum(row[2] for row in expected) < 250
    )


def test_edit_similar_is_exact_for_single_edited_span_in_long_text(spark):
    affix = " ".join(["same"] * 320)
    long_text = normalised(generate_text(random.Random(13), 300_000))
    # An 800-character span is exactly 20% of the full text, so that pair is at the threshold.
    pairs = [(n, *(f"{affix} {char * n} {affix}" for char in "xy")) for n in (800, 801)]
    pairs.append((0, f"{long_text} {long_text}", f"{long_text} inserted {long_text}"))
    is_similar = edit_similar(F.col("a"), F.col("b"), 0.8)
    assert collect_sorted_tuples(
        table(spark, "n int, a string, b string", pairs).where(is_similar), "n"
    ) == [
        (0,),
        (800,),
    ]


@pytest.mark.parametrize("percent, blocks", [(80, 5), (97, 4)])
def test_leader_clustering_matches_brute_force(spark, as_on_a_cluster, percent, blocks):
    rng, lines = random.Random(percent), []
    for length in (3, 20, 40, 60):
        variants = [generate_text(rng, length)]
        for _ in range(30):
            variants.append(
                replace_random_words(rng, rng.choice(variants), rng.randint(0, 1))
            )
        # Shuffling the words gives a line with the same hash that is not a near-duplicate.
        lines += variants + [" ".join(rng.sample(variants[0].split(), length))] * 20
    rng.shuffle(lines)
    records = [(n, "\n".join(lines[n::40])) for n in rng.sample(range(40), 40)]
    expected = [*brute_force_dedup_lines(records, percent)]
    assert (
        sum(len(text.splitlines()) for _, text in expected)
        < len({*map(normalised, lines)}) - 10
    )
    result_df = dedupe_lines(
        create_df_with_conflicting_columns(spark, records), percent / 100, blocks
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == expected


def test_dedup_depends_only_on_edit_similarity_at_any_line_length(spark):
    rng, lines = random.Random(14), []
    # Synthetic data: lines with replaced words, and lines with a substituted or deleted character.
    for length in (1, 2, 3, 5, 8, 12, 20, 40) * 4:
        line = generate_text(rng, length)
        pos = rng.randrange(len(line) - 1)
        lines += [line, replace_random_words(rng, line, 1 + length // 10)]
        lines += [
            f"{line[:pos]}é{line[pos + 1 :]}",
            f"{line[:pos]}{line[pos + 1 : -1]}s",
        ]
    records = [*enumerate(lines)]
    expected = [*brute_force_dedup_lines(records, 80)]
    assert 60 < sum(not text for _, text in expected) < 96
    assert (
        collect_sorted_tuples(
            dedupe_lines(create_df_with_conflicting_columns(spark, records)),
            "doc_id",
            "text",
        )
        == expected
    )


def test_query_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys):
    monkeypatch.setattr(line_dedup, "stored", lambda df: df.explain() or stored(df))
    dedupe_lines(create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)).explain()
    plans = capsys.readouterr().out
    assert "levenshtein" in plans
    assert not regex.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


def test_handles_edge_case_rows_blank_lines_and_long_texts(spark):
    rng = random.Random(10)
    long_line = generate_text(rng, 5000)
    multiline_text = "\n".join(generate_text(rng, 12) for _ in range(3000))
    cases = [
        (2, "own\n\nSHARE, this!\r\n---\nown\n", "own\n\n---\n"),
        (1, "Share this", "Share this"),
        (3, "share this\n", None),
        (
            4,
            f"{long_line}\n{multiline_text}\n{replace_random_words(rng, long_line, 2)}",
            f"{long_line}\n{multiline_text}",
        ),
        (5, "«ÇA va» 日本\nça\u00a0va — 日本。", "«ÇA va» 日本"),
        (None, "own\nlast", "last"),
    ]
    documents = create_df_with_conflicting_columns(
        spark, [case[:2] for case in cases] + EDGE_CASE_ROWS
    )
    expected = [(doc_id, text) for doc_id, _, text in cases if text] + EDGE_CASE_ROWS
    assert collect_sorted_tuples(
        dedupe_lines(documents, drop_emptied=True)
    ) == collect_sorted_tuples(create_df_with_conflicting_columns(spark, expected))


def test_intermediate_text_sketch_and_bucket_files_are_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stockloop.session.shared_folder", lambda spark: str(tmp_path))
    result_df = dedupe_lines(
        create_df_with_conflicting_columns(
            spark, [(1, "one line, written twice\n" * 2)]
        )
    )
    files = tmp_path.rglob("*.parquet")
    columns = {name for file in files for name in pq.read_schema(file).names}
    assert {"kept"} <= columns <= {"document", "kept", "a", "b", "node", "root"}
    assert collect_sorted_tuples(result_df, "text") == [("one line, written twice\n",)]


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = stored(source_df)
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    release(source_df, materialized_df.limit(1))
    assert source_df.count() == 3 and all(file.exists() for file in files)
    release(materialized_df)
    assert not any(file.exists() for file in files)


def test_lines_sharing_only_a_phrase_produce_few_candidate_pairs(spark, monkeypatch):
    rng, pair_counts = random.Random(16), []

    def generate_words(count):
        return [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
            for _ in range(count)
        ]

    def stored_spy(df):
        df = stored(df)
        if df.columns == ["a", "b"]:
            pair_counts.append(df.count())
        return df

    # Synthetic data: random words around one of 40 phrases, plus near-duplicates with one typo.
    lines = []
    for phrase in [generate_words(8) for _ in range(40)] * 60:
        prefix_length = rng.randrange(43)
        lines.append(
            " ".join(
                generate_words(prefix_length)
                + phrase
                + generate_words(42 - prefix_length)
            )
        )
    near_duplicates = [f"é{line[1:]}" for line in lines[:20]]
    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    monkeypatch.setattr(line_dedup, "_ROWS_PER_PART", 50_000)
    result_df = dedupe_lines(
        create_df_with_conflicting_columns(
            spark, [*enumerate(lines + near_duplicates)]
        ),
        drop_emptied=True,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [*enumerate(lines)]
    assert sum(pair_counts) < len(lines) / 6


def test_trims_common_prefix_and_suffix(spark):
    cases = [
        ("a b c d", "a x d", "b c|x"),
        ("a a", "a a a", "a|a a"),
        ("a b", "c d", "a b|c d"),
    ]
    trimmed = _trim_common_affixes(F.array(F.split("a", " "), F.split("b", " ")))
    pairs_df = table(spark, "a string, b string", [case[:2] for case in cases])
    assert collect_sorted_tuples(
        pairs_df.withColumn("middles", F.array_join(trimmed, "|"))
    ) == sorted(cases)


def test_lines_sharing_a_passage_do_not_materialize_all_pairs(
    spark, as_on_a_cluster, monkeypatch
):
    rng, pair_counts = random.Random(17), []

    def generate_letters(count):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    def stored_spy(df):
        df = stored(df)
        if df.columns == ["a", "b"]:
            pair_counts.append(df.count())
        return df

    # Synthetic data: one passage with different suffixes, plus near-duplicates with one typo. The
    # bare passage is the leader of most buckets, but is too short to match any other line.
    passage = generate_letters(160)
    lines = [passage] + [f"{passage} {generate_letters(70)}" for _ in range(250)]
    near_duplicates = [f"{line[:-1]}é" for line in lines[1:40]]
    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    result_df = dedupe_lines(
        create_df_with_conflicting_columns(
            spark, [*enumerate(lines + near_duplicates)]
        ),
        drop_emptied=True,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [*enumerate(lines)]
    assert max(pair_counts) < 40 * len(lines)


def test_tiled_comparison_emits_each_link_once(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TILE_SIDE", 4)
    group_by_line = {n: max(n - 4, 1) for n in range(20)}
    # In the first bucket, the run positions of odd and even lines are too far apart to be paired.
    members = [
        (n, bucket, group_by_line[n], 90 * (n % 2) * (bucket == 0))
        for n in group_by_line
        for bucket in range(3)
    ]
    constant_columns = {
        "length": 100,
        "recipe": 0,
        "ones": 8,
        "needed": 2,
        **dict.fromkeys(_BITMAP, 1),
    }
    candidates_df = (
        table(spark, "line_id bigint, bucket bigint, group int, places int", members)
        .withColumns({name: F.lit(value) for name, value in constant_columns.items()})
        .withColumn("simhash", F.lit(None).cast("long"))
    )
    texts_df = table(
        spark,
        "line_id bigint, text string",
        [(n, "xyz"[n % 3] * 100) for n in group_by_line],
    )
    expected = [
        (b, a)
        for a, b in combinations(group_by_line, 2)
        if group_by_line[a] < group_by_line[b] and a % 3 == b % 3
    ]
    assert collect_sorted_tuples(
        line_dedup._find_cross_group_links(candidates_df, texts_df, 0.8)
    ) == sorted(expected)


def test_text_is_fetched_only_for_candidate_lines(spark, monkeypatch):
    text_row_counts = []

    def stored_spy(df):
        df = stored(df)
        if "text" in df.columns:
            text_row_counts.append(df.count())
        return df

    rng = random.Random(18)
    lines = [generate_text(rng, 60) for _ in range(200)]
    near_duplicates = [f"{lines[0]} x"]
    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    result_df = dedupe_lines(
        create_df_with_conflicting_columns(
            spark, [*enumerate(lines + near_duplicates)]
        ),
        drop_emptied=True,
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [*enumerate(lines)]
    assert text_row_counts == [201, 2, 0]


def test_pairs_with_low_word_overlap_are_rejected_before_chunking(spark, monkeypatch):
    rng = random.Random(19)
    passage = generate_text(rng, 40)
    a, b = (
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}" for _ in range(2)
    )
    monkeypatch.setattr(
        "stockloop.llm.similarity._pieces",
        lambda text, size: F.raise_error(text).cast("string"),
    )
    is_similar = edit_similar(F.col("a"), F.col("b"), 0.8).alias("similar")
    assert 5 * abs(len(a) - len(b)) <= max(len(a), len(b)) < 5 * edit_distance(a, b)
    assert collect_sorted_tuples(
        table(spark, "a string, b string", [(a, b)]).select(is_similar)
    ) == [(False,)]


def test_sketch_keeps_only_first_occurrence_of_each_ngram(spark):
    phrase = "".join(random.Random(20).choices("abcdefghijklmnopqrstuvwxyzé", k=60))
    texts_df = table(
        spark, "text string, length int", [(f"{phrase} " * 3 + phrase, 243)]
    )
    [sketch] = build_sketches(texts_df, 0.8).collect()
    assert len(sketch["values"]) == len(set(sketch.places)) == 50
    assert set(sketch.places) <= set(range(61)) and not sketch.varied


def test_normalisation_handles_any_word_separator(spark):
    lines = [
        " One,  two\tTHREE 4 ",
        "a - b\u00a0c_d e\u0301 \U00020000!",
        "word " * 100_000 + ".",
    ]
    result_df = line_dedup.distinct_lines(
        table(spark, "doc_id int, text string", [*enumerate(lines)])
    )
    assert collect_sorted_tuples(result_df, "text") == sorted(
        (normalised(line),) for line in lines
    )


def test_compact_writes_use_zstd_without_dictionary_encoding_and_restore_conf(spark):
    original_conf = spark.conf.getAll
    with compactly(spark):
        [file] = stored(
            spark.range(1000, numPartitions=1).select(F.lit(7).alias("n"))
        ).inputFiles()
    column = pq.read_metadata(file.removeprefix("file://")).row_group(0).column(0)
    assert column.compression == "ZSTD" and not column.has_dictionary_page
    assert spark.conf.getAll == original_conf


def test_run_concurrently_overlaps_steps_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    barrier = Barrier(2, timeout=60)

    def count_after_barrier(num_rows):
        barrier.wait()
        return stored(spark.range(num_rows)).count()

    assert run_concurrently(
        spark, lambda: count_after_barrier(3), lambda: count_after_barrier(5)
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: count_after_barrier(3), lambda: 1 / count_after_barrier(0)
        )
    assert spark.conf.getAll == original_conf


def test_ansi_mode_is_disabled_only_during_similarity_search(
    spark, configure, monkeypatch
):
    configure({"spark.sql.ansi.enabled": "true"})
    ansi_modes = []

    def stored_spy(df):
        ansi_modes.append(spark.conf.get("spark.sql.ansi.enabled"))
        return stored(df)

    monkeypatch.setattr(line_dedup, "stored", stored_spy)
    result_df = dedupe_lines(
        create_df_with_conflicting_columns(
            spark, [(1, "one line, written twice\none line writen twice")]
        )
    )
    read_mode, *search_modes, output_mode = ansi_modes
    assert (
        read_mode == output_mode == spark.conf.get("spark.sql.ansi.enabled") == "true"
    )
    assert set(search_modes) == {"false"}
    assert collect_sorted_tuples(result_df, "text") == [("one line, written twice",)]
