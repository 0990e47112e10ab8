import random
from fractions import Fraction
from itertools import combinations

import pytest

from stockloop.llm.jaccard.join import drop_near_duplicates, find_near_duplicates
from tests.building import table
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    replace_random_words,
    find_connected_components,
    generate_text,
)


def brute_force_components(records, threshold, width):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
        } - {()}

    shingles = [build_shingles(text) for _, text in records]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    ]
    return [
        {
            "doc_id": records[n][0],
            "n_shingles": len(shingles[n]),
            "component_id": min(
                {records[m][0] for m in component} - {None}, default=None
            ),
            "n_links": sum(n in edge for edge in edges),
        }
        for component in find_connected_components(range(len(shingles)), edges)
        for n in component
    ]


@pytest.mark.parametrize(
    "threshold, width, family_size", [(0.8, 5, 512), (0.8, 5, 3), (0.5, 2, 1)]
)
def test_similarity_join_matches_brute_force(
    spark, as_on_a_cluster, threshold, width, family_size
):
    rng, texts = random.Random(family_size), []
    shared_prefix = generate_text(rng, 40)
    chain_words = generate_text(rng, 200).split()
    long_text = generate_text(rng, 20_000)
    for length in (4, 14, 30, 60, 60, 120):
        original = generate_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 3)) for _ in range(15)
        ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 12))}" for _ in range(25)
    ]
    texts += [
        " ".join(chain_words[start : start + rng.randint(40, 50)])
        for start in range(0, 99, 3)
    ]
    texts += [
        long_text,
        long_text.upper(),
        replace_random_words(rng, long_text, 300),
        replace_random_words(rng, long_text, 900),
    ]
    rng.shuffle(texts)
    records = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]
    result_df = find_near_duplicates(
        create_df_with_conflicting_columns(spark, records),
        threshold,
        width,
        family_size,
    )
    assert_same_rows(result_df, brute_force_components(records, threshold, width))


def test_large_near_duplicate_component_has_exact_link_counts(spark):
    original = generate_text(random.Random(3), 80)
    records = [(n, f"{original} variant{n % 1500}") for n in range(3000)]
    result_df = find_near_duplicates(table(spark, DOCUMENTS_SCHEMA, records))
    assert set(collect_sorted_tuples(result_df, "component_id", "n_links")) == {
        (0, 2999)
    }


def test_drop_near_duplicates_keeps_lowest_id_per_component(spark):
    # These have 10, 8 and 6 shingles, so the first two are exactly at the threshold.
    texts = [" ".join("abcdefghijklmn"[:length]) for length in (14, 12, 10)]
    records = [
        (2, texts[0]),
        (1, texts[1]),
        (3, texts[2]),
        (None, texts[2]),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = drop_near_duplicates(
        create_df_with_conflicting_columns(spark, records)
    )
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        create_df_with_conflicting_columns(spark, [*records[1:3], *set(EDGE_CASE_ROWS)])
    )
