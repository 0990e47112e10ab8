"""Tests for the predefined queries and the pipeline, run against full data directories."""

import random

import pytest
from stockloop.llm import queries
from stockloop.sources.tables import read_table
from tests.building import table, write_rows
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SQL_BY_QUERY = {
    queries.url_verdicts: queries.FITTING_URL_RULES_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.most_similar_documents: queries.MOST_SIMILAR_DOCUMENTS_SQL,
}


def write_data_dir(path, **tables):
    for name, schema in SCHEMAS.items():
        write_rows(path / f"{name}.parquet", schema, tables.get(name, []))
    return str(path)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, SQL_BY_QUERY[query]))
