"""Tests for report thresholds and tie-breaking rules, using hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from stockloop.cli import discover_reports
from tests.building import NOON, item, order, sale, write_rows
from tests.comparing import collect_sorted_tuples

REPORTS = discover_reports()
DAY, HOUR = timedelta(days=1), timedelta(hours=1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        for table_name, records in tables.items():
            write_rows(tmp_path / f"{table_name}.parquet", table_name, records)
        return REPORTS[name](spark, str(tmp_path))

    return run_report


def test_product_at_threshold_is_assigned_lower_class(report):
    log = [
        sale(1, ("a", 40), ("b", 3, "3.75"), ("c", 5), ("returned", -1)),
        sale(2, ("a", 40), ("b", 1, "3.75"), ts=NOON + DAY),
    ]
    assert collect_sorted_tuples(report("abc_xyz_classes", transaction_log=log)) == [
        ("a", 80, 0, "A", 0, "X"),
        ("b", 15, 0.8, "B", 0.5, "Y"),
        ("c", 5, 0.95, "C", 1, "Z"),
    ]


def test_remaining_units_are_allocated_by_largest_remainder_then_earliest_order(report):
    demand = [
        (1, "A", 1),
        (2, "A", 1),
        (3, "A", 3),
        (4, "A", 5),
        (5, "B", 2),
        (6, "C", 2),
    ]
    allocations = report(
        "allocate_scarce_stock",
        warehouse_stock=[item("A", 4), item("B", -1), item("C", 2)],
        order_messages=[
            order(seq, "request", *line, ts=NOON - seq * HOUR) for seq, *line in demand
        ],
    )
    assert [
        units
        for _, units in collect_sorted_tuples(allocations, "order_id", "allocated")
    ] == [0, 1, 1, 2, 0, 2]


def test_transfers_stop_at_rounded_up_reorder_point(report):
    levels = {"g1": 8, "g2": 8, "even": 5, "t1": 1, "t2": 4, "far": 0}
    transfers = report(
        "store_transfers",
        store_stock=[
            item("A", level, retail_id=store, rop=4.5)
            for store, level in levels.items()
        ],
        stores=[
            {"retail_id": store, "city": city} for store, city in zip(levels, "xXxxXy")
        ],
    )
    expected = [("g1", "t1", 3), ("g2", "t1", 1), ("g2", "t2", 1)]
    assert (
        collect_sorted_tuples(transfers, "from_store", "to_store", "units") == expected
    )


def test_stock_is_fresh_for_exactly_seven_days(report):
    as_of = datetime(2024, 2, 15)
    cutoff = datetime(2024, 2, 8)
    times = [as_of, cutoff, cutoff - timedelta(microseconds=1), cutoff - DAY]
    deliveries = [
        order(seq, "delivery", "AB"[seq // 4], 3, ts=times[seq % 4]) for seq in range(8)
    ]
    stock = [item("A", 6), item("B", 10), item("C", 0)]
    assert collect_sorted_tuples(
        report("shelf_age", store_stock=stock, order_messages=deliveries)
    ) == [
        ("s", "A", 3, 3, 0, times[2]),
        ("s", "B", 3, 6, 1, times[3]),
    ]


def test_tied_shoppers_get_equal_rfm_scores(report):
    totals = ["1", "2", "2", "3", None]
    log = [
        sale(n, total=t, client_id=f"c{n}", ts=NOON - n * DAY)
        for n, t in enumerate(totals)
    ]
    duplicate = log[0] | {"seq": 9, "client_id": "c4"}
    scores = report("shopper_rfm", transaction_log=[*log, duplicate])
    assert collect_sorted_tuples(
        scores, "recency_days", "r_score", "f_score", "m_score"
    ) == [
        (0, 5, 1, 2),
        (1, 4, 1, 3),
        (2, 3, 1, 3),
        (3, 2, 1, 5),
        (4, 1, 1, 1),
    ]


def test_anomaly_requires_deviation_above_five_times_spread(report):
    counts = dict.fromkeys(range(21), 7) | {0: 12, 1: 13, 2: 2, 3: 1}
    log = [
        sale(100 * day + n, ts=NOON + day * DAY)
        for day in counts
        for n in range(counts[day])
    ]
    anomalies = report("sales_anomalies", transaction_log=log)
    assert collect_sorted_tuples(anomalies, "transactions", "usual", "direction") == [
        (1, 7, "low"),
        (13, 7, "high"),
    ]


def test_price_history_breaks_ties_by_higher_price_and_spans_date_gaps(report):
    prices = [
        (0, "1"),
        (0, "2"),
        (3, "2"),
        (4, "1"),
        (4, "1"),
        (4, "2"),
        (5, "0"),
        (6, "2"),
    ]
    log = [sale(day, ("A", 1, price), ts=NOON + day * DAY) for day, price in prices]
    first_start, second_start, third_start = (
        (NOON + day * DAY).date() for day in (0, 4, 6)
    )
    assert collect_sorted_tuples(report("price_history", transaction_log=log)) == [
        ("A", first_start, second_start, 2, None),
        ("A", second_start, third_start, 1, 2),
        ("A", third_start, None, 2, 1),
    ]


def test_lead_times_use_calendar_days_and_lower_median(report):
    hours = [-1, 0, 1, 2, 3, 4, 5, 6, 35, 36, 108]
    messages = [order(seq, "request", "A", 1, ts=NOON) for seq in range(len(hours))]
    messages += [
        order(seq, "delivery", "A", 1, ts=NOON + h * HOUR)
        for seq, h in enumerate(hours)
    ]
    result = report(
        "lead_time_performance", order_messages=messages, warehouse_stock=[item("A", 1)]
    )
    assert collect_sorted_tuples(result) == [("A", 1, 10, 20, 4, 36, 0.8)]


@pytest.mark.parametrize(
    "name, column",
    [("category_quantities", "base_quantity"), ("stock_policy", "stock_level")],
)
def test_item_without_valid_band_is_retained_and_flagged(report, name, column):
    stock = [
        item("A", 1),
        item("B", 1, category="unknown"),
        item("C", 1, category="reversed"),
    ]
    result = report(
        name, store_stock=stock, category_bands=[("deli", 7, 7), ("reversed", 2, 1)]
    )
    expected = [("A", 7, None), ("B", None, "no_band"), ("C", None, "no_band")]
    assert collect_sorted_tuples(result, "upc", column, "problem") == expected
