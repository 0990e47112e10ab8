"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "line",
    "lines",
    "kept",
    "overlap",
    "label",
    "size",
    "draw",
    "a.b",
)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "Één"),
    (9005, "twice the very same row"),
    (9005, "twice the very same row"),
    (9006, "one id"),
    (9006, "with another text 🙂"),
    (None, "no id at all"),
    (None, None),
    (-3, "nul\x00and no\u00a0break"),
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words, about a third of which are stop words."""
    return [
        (
            rng.choice(["the", "of", "and", "a", "in"])
            if rng.random() < 1 / 3
            else "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        )
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate one line of ``count`` random words."""
    return " ".join(words(rng, count)).capitalize() + "."


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(rng.sample(range(len(tokens)), count), words(rng, count)):
        tokens[index] = word
    return " ".join(tokens)


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with extra columns to test for name collisions."""
    return table(spark, schema, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Return the connected components of an undirected graph."""
    neighbours = defaultdict(set)
    components = []
    unvisited = set(nodes)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(component)
    return components
