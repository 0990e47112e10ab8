"""Near-duplicate document grouping and deduplication."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total, zero_if_null
from stockloop.llm.cluster import stored
from stockloop.llm.documents import NULL_ID_SENTINEL, document_key, key_by_document
from stockloop.llm.jaccard.families import MAX_FAMILY_SIZE, Family, group_into_families
from stockloop.llm.jaccard.index import find_candidate_family_pairs
from stockloop.llm.jaccard.shingles import summarize_shingle_set, find_shared_shingles
from stockloop.operators.components import find_connected_components
from stockloop.operators.ordered import first_per_key

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
_LINK_COLUMNS = ["id", "text_hash", "root_id", "root_text_hash", "n_links"]


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    family_size: int = MAX_FAMILY_SIZE,
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. For each row, returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the lowest ``doc_id`` in its connected component) and
    ``n_links`` (the number of other rows it matches directly).

    A text with fewer than ``shingle_words`` words is one shingle. A null or blank text has none and
    matches nothing. Repeated rows count as duplicates, a group with only null ids has a null
    ``component_id``, and other columns are ignored. ``family_size`` does not affect the result.
    """
    return _assign_duplicate_groups(
        documents, threshold, shingle_words, family_size
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.nullif("root.id", F.lit(NULL_ID_SENTINEL)).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    family_size: int = MAX_FAMILY_SIZE,
) -> DataFrame:
    """Keep the lowest-id row of each ``find_near_duplicates`` group, preserving all columns."""
    grouped = _assign_duplicate_groups(documents, threshold, shingle_words, family_size)
    root_keys = stored(grouped.select(F.col("root").alias("document")).distinct())
    tiebreaker = [F.xxhash64(F.col("row").cast("string"))]
    unique_rows = first_per_key(key_by_document(documents), ["document"], tiebreaker)
    return unique_rows.join(root_keys, "document", "left_semi").select("row.*")


def _assign_duplicate_groups(
    documents: DataFrame, threshold: float, shingle_words: int, family_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``size``, ``n_links`` and its group's ``root`` key."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    summary = summarize_shingle_set("text", shingle_words).alias("summary")
    doc_summaries = documents.select(
        "doc_id", document_key().alias("document"), summary
    )
    doc_summaries = stored(doc_summaries.select("doc_id", "document", "summary.*"))
    distinct_sets = stored(
        doc_summaries.filter(F.col("size") > 0)
        .groupBy("set_key", "size")
        .agg(F.min("document").alias("first"), F.count("*").alias("copies"))
    )
    ratio = Fraction(threshold).limit_denominator(10**6)
    shared_shingles = find_shared_shingles(
        documents, shingle_words, doc_summaries.agg(total("size")).first()[0]
    )
    num_shared = F.size("shingles").cast("long")
    is_candidate = num_shared * ratio.denominator >= F.col("size") * ratio.numerator
    candidate_sets = stored(
        shared_shingles.join(distinct_sets, "set_key").filter(is_candidate)
    )
    edges = stored(
        _build_similarity_edges(
            stored(group_into_families(candidate_sets, family_size)), ratio
        )
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "first")
    degrees = edges.groupBy(F.col("a").alias("first")).agg(
        F.sum("n_links").alias("n_links")
    )
    groups = (
        distinct_sets.join(roots, "first", "left")
        .join(degrees, "first", "left")
        .select(
            "set_key",
            F.coalesce("root", "first").alias("root"),
            (F.col("copies") - 1 + zero_if_null("n_links")).alias("n_links"),
        )
    )
    return doc_summaries.join(groups, "set_key", "left").withColumns(
        {"root": F.coalesce("root", "document"), "n_links": zero_if_null("n_links")}
    )


def _build_similarity_edges(families: DataFrame, threshold: Fraction) -> DataFrame:
    """Build edges from ``a`` to ``b`` spanning the match graph, with ``a``'s partial degree."""
    self_pairs = families.filter(F.col("n_members") > 1).select(
        "members", F.col("members").alias("others")
    )
    candidate_pairs = (
        find_candidate_family_pairs(families, threshold)
        .join(families.select(F.col("family").alias("a"), "members"), "a")
        .join(
            families.select(
                F.col("family").alias("b"), F.col("members").alias("others")
            ),
            "b",
        )
        .select("members", "others")
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, other_members in zip(batch["members"], batch["others"]):
                edges = _find_spanning_edges(
                    Family.read(members), Family.read(other_members), threshold
                )
                yield pa.record_batch(edges, names=_LINK_COLUMNS)

    edges = self_pairs.union(candidate_pairs).mapInArrow(
        verify_pairs, ", ".join(f"{n} long" for n in _LINK_COLUMNS)
    )
    root = F.struct(
        F.col("root_id").alias("id"), F.col("root_text_hash").alias("text_hash")
    )
    return edges.select(
        F.struct("id", "text_hash").alias("a"), root.alias("b"), "n_links"
    )


def _find_spanning_edges(
    family: Family, other: Family, threshold: Fraction
) -> list[np.ndarray]:
    """Return an edge per matched set rather than per match, across two families or within one."""
    intersection_sizes = family.overlaps(other)
    union_sizes = family.sizes[:, None] + other.sizes - intersection_sizes
    adjacency = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    if (family.ids[0], family.text_hashes[0]) == (other.ids[0], other.text_hashes[0]):
        adjacency = np.triu(adjacency, 1)
    n_links = np.concatenate([adjacency @ other.copies, family.copies @ adjacency])
    ids = np.concatenate([family.ids, other.ids])
    text_hashes = np.concatenate([family.text_hashes, other.text_hashes])
    matched = np.flatnonzero(n_links)
    roots = _label_components(adjacency)[matched]
    return [
        ids[matched],
        text_hashes[matched],
        ids[roots],
        text_hashes[roots],
        n_links[matched],
    ]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with the lowest row index in its connected component."""
    num_rows = len(adjacency)
    row_labels = np.arange(num_rows)
    while True:
        column_labels = np.where(adjacency, row_labels[:, None], num_rows).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, column_labels, num_rows).min(axis=1)
        )
        if np.array_equal(new_labels, row_labels):
            return np.concatenate([row_labels, column_labels])
        row_labels = new_labels[new_labels]
