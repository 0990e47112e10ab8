"""Tests for URL filtering. All URLs and pages are synthetic."""

import random

import numpy as np
import pytest

from stockloop.llm import queries, url_filter
from stockloop.llm.url_filter import ALLOW, BLOCK
from tests.building import table, write_rows
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.llm.corpus import create_df_with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
URL_RULE_CASES = [
    (
        "https://a.example.net/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("HTTP://EXAMPLE.NET/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?/en/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("http://internet/", "internet", "/", None, None),
    ("x://É.org/fr/http://a.net/", "É.org", "/fr/http://a.net/", "org/fr/", ALLOW),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("example.com/de/", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages = create_df_with_conflicting_columns(
        spark,
        [(n, case[0], None) for n, case in enumerate(URL_RULE_CASES)],
        PAGES_SCHEMA,
    )
    result_df = url_filter.apply_rules(
        pages.withColumnRenamed("row", "host"), queries.URL_RULES
    )
    assert collect_sorted_tuples(result_df) == [
        (n, *case[1:]) for n, case in enumerate(URL_RULE_CASES)
    ]


def test_extracts_only_distinct_cross_host_links(spark):
    html = """<A class=x HREF="HTTPS://B.test/p"><a href='//c.test'><a href=http://b.test>
        <a href="/own"><a href="http://a.test/"><img src="//d.test/"><a data-href="//e.test">"""
    pages = [
        (1, "http://a.test/", "<p>text</p>" * 50_000 + html),
        (2, None, html),
        (3, "x", None),
    ]
    links = url_filter.extract_host_links(table(spark, PAGES_SCHEMA, pages * 2))
    assert collect_sorted_tuples(links) == [("a.test", "b.test"), ("a.test", "c.test")]


def test_scores_solve_the_pagerank_equations(spark, as_on_a_cluster):
    rng = random.Random(1)
    num_hosts = 30
    damping = 0.4
    links = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(90)
    ]
    seeds = {ALLOW: [1, 2], BLOCK: [0, 3]}
    reputation = url_filter.compute_host_reputation(
        table(spark, "source int, target int", [*links, (None, 1)]),
        table(
            spark,
            "host int, verdict string",
            [(h, v) for v in seeds for h in seeds[v]] * 2,
        ),
        damping,
        tolerance=1e-4,
    ).collect()

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for score_column, verdict, edges in ("trust", ALLOW, adjacency), (
        "distrust",
        BLOCK,
        adjacency.T,
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        seed_vector = np.isin(range(num_hosts), seeds[verdict])
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, seed_vector
        )
        actual = {row.host: row[score_column] for row in reputation}
        assert [actual.get(host, 0) for host in range(num_hosts)] == pytest.approx(
            expected, abs=1e-3
        )


def test_distrust_propagates_despite_unrelated_seeds_and_small_contributions(spark):
    links = [("b", "a"), ("a", "spam")]
    links += [
        link
        for n in range(2000)
        for link in [("hub", f"via{n}"), (f"via{n}", "casino")]
    ]
    seeds = [
        (host, BLOCK)
        for host in ["spam", "casino", *(f"alone{n}" for n in range(5000))]
    ]
    reputation = url_filter.compute_host_reputation(
        table(spark, "source string, target string", links),
        table(spark, "host string, verdict string", seeds),
    )
    actual = collect_sorted_tuples(
        reputation.filter("host in ('b', 'hub')"), "distrust", "verdict"
    )
    assert actual == [(pytest.approx(0.85**2), BLOCK)] * 2


def test_host_linking_to_spam_is_blocked_unless_trusted(spark, tmp_path):
    spam_link = '<a href="http://casino.test/">'
    pages = [
        (1, "http://casino.test/", None),
        (2, "http://feeder.test/", spam_link),
        (3, "http://fan.test/", '<a href="http://feeder.test/">'),
        (4, "http://good.org/fr/", '<a href="http://news.test/">'),
        (5, "http://news.test/", spam_link),
        (6, "http://alone.test/", ""),
        (6, "http://alone.test/", ""),
        (7, "http://casino.org/fr/", None),
        (None, None, spam_link),
    ]
    write_rows(tmp_path / "pages.parquet", PAGES_SCHEMA, pages)
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert collect_sorted_tuples(
        verdicts_df.filter("verdict = 'block'"), "page_id"
    ) == [(1,), (2,), (3,)]
    assert_same_rows(verdicts_df, run_sql(str(tmp_path), queries.FITTING_URL_RULES_SQL))
