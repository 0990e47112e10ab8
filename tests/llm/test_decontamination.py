"""Tests for benchmark decontamination. All benchmark questions and answers are synthetic."""

import random

from stockloop.llm import queries
from stockloop.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.building import table, write_rows
from tests.comparing import assert_same_rows, rows, run_sql, collect_sorted_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_df_with_conflicting_columns,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_span_offsets_refer_to_original_text(spark):
    text = "Ünïcode 🙂 first: WHAT is\n\tthe   Capital? Then été, été!"
    benchmark = table(
        spark, ITEMS_SCHEMA, [(10, "what is the capital"), (9, "été"), (8, "capita")]
    )
    overlap = compute_benchmark_overlap(
        table(spark, DOCUMENTS_SCHEMA, [(1, text)]), benchmark
    ).first()
    assert [text[span.start : span.end] for span in overlap.spans] == [
        "WHAT is\n\tthe   Capital",
        "été, été",
    ]
    assert (overlap.n_words, overlap.n_hit, overlap.item_ids) == (10, 6, ["10", "9"])


def test_drops_documents_at_five_percent_overlap(spark):
    records = [(1, "leak" + " x" * 19), (2, "leak" + " x" * 20), *EDGE_CASE_ROWS]
    decontaminated = drop_contaminated(
        create_df_with_conflicting_columns(spark, records),
        table(spark, ITEMS_SCHEMA, [(1, "Leak?")]),
    )
    assert collect_sorted_tuples(decontaminated) == collect_sorted_tuples(
        create_df_with_conflicting_columns(spark, records[1:])
    )


def test_overlapping_ngrams_match_sql_with_single_or_multiple_scans(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(2)
    items = [
        (n % 12, generate_text(rng, rng.choice([1, 2, 12, 13, 14, 40])))
        for n in range(16)
    ]
    items += [(20, None), (21, "?!"), (None, "no id"), (22, items[0][1]), items[1]]

    def sample_excerpt():
        words = rng.choice(items[:16])[1].split()
        return " ".join(
            words[rng.choice([0, 0, 1, 9]) :][: rng.choice([12, 13, 20, 99])]
        )

    records = [
        (n, f"{sample_excerpt()} {generate_text(rng, n)}\n{sample_excerpt().upper()}")
        for n in range(60)
    ]
    records += [*EDGE_CASE_ROWS, (99, f"{generate_text(rng, 30_000)} {items[3][1]}")]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, records)
    write_rows(tmp_path / "benchmark.parquet", ITEMS_SCHEMA, items)
    expected = run_sql(str(tmp_path), queries.BENCHMARK_CONTAMINATION_SQL)
    assert {row["n_items"] for row in expected} >= {0, 1, 2}
    assert_same_rows(queries.benchmark_contamination(spark, str(tmp_path)), expected)

    inputs = create_df_with_conflicting_columns(spark, records), table(
        spark, ITEMS_SCHEMA, items
    )
    single_scan_rows = rows(compute_benchmark_overlap(*inputs))
    assert_same_rows(
        compute_benchmark_overlap(*inputs, automaton_chars=600), single_scan_rows
    )


def test_empty_benchmark_has_no_overlap(spark):
    overlap = compute_benchmark_overlap(
        table(spark, DOCUMENTS_SCHEMA, [(1, "a b")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_tuples(overlap) == [(1, 2, 0, [], [], False)]
