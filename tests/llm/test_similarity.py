import random

from pyspark.sql import functions as F

from stockloop.llm import line_dedup, similarity
from stockloop.llm.edit_buckets import _BITMAP
from stockloop.llm.similarity import edit_similar
from tests.building import table
from tests.comparing import collect_sorted_tuples


def make_threshold_cases(alphabet, replacement):
    """Yield synthetic (text, edited, is_similar) cases with 1, 20% and 20% + 1 substitutions."""
    rng = random.Random(21)
    for length in (10, 100, 600):
        text = rng.choices(alphabet, k=length)
        for edits in (1, length // 5, length // 5 + 1):
            positions = set(rng.sample(range(length), edits))
            edited = [
                replacement if pos in positions else char
                for pos, char in enumerate(text)
            ]
            yield "".join(text), "".join(edited), 5 * edits <= length


def evaluate_similarity(spark, cases):
    pairs_df = table(spark, "a string, b string", [case[:2] for case in cases])
    return collect_sorted_tuples(
        pairs_df.withColumn("similar", edit_similar(F.col("a"), F.col("b"), 0.8))
    )


def test_bmp_text_skips_slow_levenshtein_fallback(spark, monkeypatch):
    original_call_function = F.call_function

    def fail_on_levenshtein(name, *args):
        if name == "levenshtein":
            return F.raise_error(args[0]).cast("int")
        return original_call_function(name, *args)

    monkeypatch.setattr(F, "call_function", fail_on_levenshtein)
    cases = [*make_threshold_cases("abcdeé日本 ", "ß")]
    assert evaluate_similarity(spark, cases) == sorted(cases)


def test_surrogate_pair_counts_as_one_edit(spark):
    cases = [
        *make_threshold_cases("abcde ", "\U00020000"),
        *make_threshold_cases("\U00020001a ", "z"),
    ]
    assert evaluate_similarity(spark, cases) == sorted(cases)


def test_small_tiles_of_long_lines_emit_each_link_once(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_TILE_CHARACTERS", 250)
    lines = {n: "xy"[n % 2] * (100 if n < 8 else 300) for n in range(12)}
    members = [(n, n + 1, len(text)) for n, text in lines.items()]
    constant_columns = dict.fromkeys(
        ["bucket", "recipe", "places", "simhash", "ones", "needed", *_BITMAP], 0
    )
    candidates_df = table(
        spark, "line_id bigint, group int, length int", members
    ).withColumns({name: F.lit(value) for name, value in constant_columns.items()})
    texts_df = table(spark, "line_id bigint, text string", [*lines.items()])
    expected = [(a, b) for a in lines for b in range(a) if lines[a] == lines[b]]
    assert (
        collect_sorted_tuples(
            line_dedup._find_cross_group_links(candidates_df, texts_df, 0.8)
        )
        == expected
    )


def test_lines_with_dissimilar_affixes_skip_full_comparison(spark, monkeypatch):
    rng = random.Random(23)

    def generate_letters(count):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    # Synthetic data: one shared passage with either a random prefix or a random suffix.
    passage = generate_letters(300)
    lines = [
        generate_letters(150) + passage if n % 2 else passage + generate_letters(150)
        for n in range(8)
    ]
    members = [(n, n + 1, len(text)) for n, text in enumerate(lines)]
    constant_columns = dict.fromkeys(
        ["bucket", "recipe", "places", "simhash", "ones", "needed", *_BITMAP], 0
    )
    candidates_df = table(
        spark, "line_id bigint, group int, length int", members
    ).withColumns({name: F.lit(value) for name, value in constant_columns.items()})
    texts_df = table(spark, "line_id bigint, text string", [*enumerate(lines)])
    monkeypatch.setattr(
        line_dedup, "edit_similar", lambda a, b, min_similarity: F.lit(True)
    )
    assert (
        collect_sorted_tuples(
            line_dedup._find_cross_group_links(candidates_df, texts_df, 0.8)
        )
        == []
    )


def test_affix_filter_has_no_false_negatives_for_prefix_or_suffix_edits(spark):
    rng, cases = random.Random(24), []
    # Synthetic data: substitutions, deletions and shifts, at and just over the edit threshold.
    for alphabet in ("abcdefghé日 ", "abcdefgh\U00020000"):
        for length in (130, 600, 2040):
            text = "".join(rng.choices(alphabet, k=length))
            for edits in (length // 5, length // 5 + 2):
                shifted = text[edits // 2 :] + "z" * (edits // 2)
                for edited in ("z" * edits + text[edits:], text[edits:], shifted):
                    is_similar = 5 * edits <= length
                    cases += [
                        (text, edited, is_similar),
                        (edited[::-1], text[::-1], is_similar),
                    ]
    pairs_df = table(spark, "a string, b string", [case[:2] for case in cases])
    result_df = pairs_df.withColumn(
        "passed", similarity.ends_similar(F.col("a"), F.col("b"), 0.8)
    )
    assert (
        collect_sorted_tuples(result_df)
        == evaluate_similarity(spark, cases)
        == sorted(cases)
    )
