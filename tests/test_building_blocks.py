"""Tests for skew-resistant operators against pure Python references on generated data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockloop.operators import affinity
from stockloop.operators.components import find_connected_components
from stockloop.operators.ordered import first_rows, with_running_totals
from stockloop.operators.overlap import find_overlapping_pairs
from tests.building import sale, table
from tests.comparing import collect_sorted_tuples

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@few_examples
@given(st.lists(st.tuples(st.sampled_from("aaaabc"), st.integers(-5, 5)), max_size=60))
@example([("a", 1)] * 50)
def test_running_totals_accumulate_across_partitions(spark, as_on_a_cluster, amounts):
    records = [(key, -seq, amount) for seq, (key, amount) in enumerate(amounts)]
    sums, counts, expected = Counter(), Counter(), []
    for key, seq, amount in records:
        sums[key] += amount
        counts[key] += 1
        expected.append((key, seq, amount, sums[key], counts[key]))
    df = table(spark, "key string, seq int, amount int", records)
    totals = with_running_totals(
        df, [F.desc("seq")], ["key"], sum=F.col("amount"), rank=F.lit(1)
    )
    assert collect_sorted_tuples(totals) == sorted(expected)


@pytest.mark.parametrize("limit, count", [(2, 2), (99, 30), (0, 30), (None, 30)])
def test_first_rows(spark, as_on_a_cluster, limit, count):
    result = first_rows(spark.range(30), [F.desc("id")], limit)
    assert collect_sorted_tuples(result, "place", "id") == [
        (rank, 30 - rank) for rank in range(1, count + 1)
    ]


@pytest.mark.parametrize("chunk", [1, 4, 100])
def test_overlap_counts_are_exact_for_any_chunk_size(spark, chunk):
    rng = random.Random(chunk)
    groups = [
        rng.sample(range(20), rng.choice([1, 2, 3, 4, 5, 12, 20])) for _ in range(25)
    ]
    member_counts = Counter(member for group in groups for member in group)
    min_overlap = {member: rng.randint(1, 9) for member in member_counts}
    overlaps = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, n)
        for (a, b), n in sorted(overlaps.items())
        if n >= max(min_overlap[a], min_overlap[b])
    ]

    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    pairs = find_overlapping_pairs(
        table(spark, "group int, member int", memberships),
        table(spark, "member int, needs int", list(min_overlap.items())),
        chunk,
    )
    assert 0 < len(expected) < len(overlaps)
    assert collect_sorted_tuples(pairs, "a", "b", "shared") == expected


def test_product_pair_counts_are_exact_for_large_baskets(spark):
    rng = random.Random(4)
    incidence = np.zeros((20, 6000), np.float32)
    for basket in incidence:
        basket[rng.sample(range(6000), 600)] = 1
    log = [
        sale(seq, *((f"{n:04}", 1) for n in row.nonzero()[0]))
        for seq, row in enumerate(incidence)
    ]
    pair_counts = np.triu(incidence.T @ incidence, 1)
    expected = [
        (f"{a:04}", f"{b:04}", pair_counts[a, b])
        for a, b in np.argwhere(pair_counts >= 3)
    ]
    result = affinity.product_pairs(table(spark, "transaction_log", log), min_baskets=3)
    assert (
        expected
        and collect_sorted_tuples(result, "upc_a", "upc_b", "baskets") == expected
    )


def test_trade_areas_avoid_pair_explosion_for_hot_client_key(spark):
    stores = spark.range(30_000).select(
        F.format_string("s%05d", "id").alias("retail_id")
    )
    skewed_log = stores.withColumn(
        "client_id", F.explode(F.array(F.lit("card"), "retail_id"))
    )
    log = skewed_log.union(
        stores.filter("retail_id < 's00002'").withColumn("client_id", F.lit("c"))
    )
    linked_stores = affinity.store_trade_areas(log).filter("links > 0")
    assert collect_sorted_tuples(linked_stores) == [
        ("s00000", "s00000", 2, 1),
        ("s00001", "s00000", 2, 1),
    ]


def test_frequent_itemsets_avoid_pair_explosion_for_large_basket(spark):
    large_sale = sale(0, *((f"p{n}", 1) for n in range(30_000)))
    small_sales = [sale(seq, ("p1", 1), ("p2", 1), ("p3", 1)) for seq in range(1, 5)]
    result = affinity.frequent_itemsets(
        table(spark, "transaction_log", [large_sale, *small_sales])
    )
    assert dict(collect_sorted_tuples(result, "itemset", "baskets")) == dict.fromkeys(
        ["p1,p2", "p1,p3", "p2,p3", "p1,p2,p3"], 5
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 21_000), 20_000)
    edges = [*zip(chain, chain[1:]), *((450, leaf) for leaf in range(400, 500))]
    edges += [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ] * 2

    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start_node in sorted(neighbours):
        frontier = set() if start_node in roots else {start_node}
        while frontier:
            roots.update(dict.fromkeys(frontier, start_node))
            frontier = {
                dst for src in frontier for dst in neighbours[src] if dst not in roots
            }
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_tuples(
            find_connected_components(table(spark, "a int, b int", edges))
        )
        == expected
    )
