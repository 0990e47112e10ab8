import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stockloop.llm.search.block_max import TopHits, Segment
from stockloop.llm.search.bm25 import search
from tests.building import table
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, create_df_with_conflicting_columns

QUERIES_SCHEMA = "query_id bigint, text string"


def brute_force_search(records, queries, k):
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    corpus = [
        (doc_id, count_terms(text)) for doc_id, text in records if doc_id is not None
    ]
    doc_freq = Counter(term for _, counts in corpus for term in counts)
    avg_doc_length = sum(counts.total() for _, counts in corpus) / len(corpus)

    def score_term(term, counts):
        idf = math.log(
            1 + (len(corpus) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / avg_doc_length)
        return idf * counts[term] * 2.2 / (counts[term] + length_norm)

    for query_id, text in queries:
        query_terms = count_terms(text)
        scores = [
            (-round(sum(score_term(term, counts) for term in query_terms), 6), doc_id)
            for doc_id, counts in corpus
        ]
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            if score:
                yield {
                    "query_id": query_id,
                    "rank": rank,
                    "doc_id": doc_id,
                    "score": -score,
                }


@pytest.mark.parametrize(
    "k, shape",
    [(10, {}), (3, {"shards": 3, "terms_per_block": 300, "postings_per_segment": 900})],
)
def test_search_matches_brute_force_bm25(spark, as_on_a_cluster, k, shape):
    rng = random.Random(k)

    def generate_skewed_text(length):
        return " ".join(f"W{int(rng.paretovariate(0.4))}," for _ in range(length))

    records = [
        (n, generate_skewed_text(rng.choice([1, 5, 30, 90]))) for n in range(400)
    ]
    records += [(n, records[7][1]) for n in range(500, 540)] + [
        (600, generate_skewed_text(50_000)),
        *EDGE_CASE_ROWS,
    ]
    queries = [*records[:12], records[7], (700, "unknown"), *EDGE_CASE_ROWS]
    result_df = search(
        create_df_with_conflicting_columns(spark, records),
        create_df_with_conflicting_columns(spark, queries, QUERIES_SCHEMA),
        k,
        **shape,
    )
    assert_same_rows(result_df, brute_force_search(records, queries, k))


@pytest.mark.parametrize(
    "records, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")],) * 2]
)
def test_empty_input_returns_no_hits(spark, records, queries):
    assert (
        search(
            create_df_with_conflicting_columns(spark, records),
            table(spark, QUERIES_SCHEMA, queries),
        ).collect()
        == []
    )


def test_block_max_pruning_skips_most_documents():
    rng = np.random.default_rng(4)
    impacts = rng.random((4000, 50)) * np.log(2 + np.arange(50))
    impacts *= rng.random(impacts.shape) < 1 / (1 + np.arange(50))
    documents, terms = impacts.nonzero()
    segment = Segment(np.arange(4000), terms, documents, impacts[documents, terms], 50)
    probed_docs, original_probe = [], segment.probe
    segment.probe = lambda candidates, rows: probed_docs.extend(
        candidates
    ) or original_probe(candidates, rows)

    query = np.array([0, 1, 2, 20, 30, 40])
    hits = segment.search(query, TopHits(), 10)
    assert (
        hits.doc_ids.tolist()
        == np.argsort(-impacts[:, query].sum(axis=1))[:10].tolist()
    )
    assert len(probed_docs) < 400
