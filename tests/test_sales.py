import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from stockloop.operators import sales, sketches, turnout
from stockloop.operators.transactions import explode_sales_lines
from stockloop.operators.warehouse import reserve_warehouse_stock, update_reorder_points
from stockloop.queries import customers, demand, stock
from stockloop.queries import sales as reports
from stockloop.queries.common import LINES_CTE
from stockloop.sources.tables import read_table
from tests import brute_force
from tests.building import NOON, item, order, read_rows, sale, table
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture
def log(spark):
    records = [
        sale(1, ("A", 4, "1.50"), ("B", 1, "4.00"), total="10.00", client_id="c1"),
        sale(2, ("A", 3, "2.00"), total="6.00", client_id="c1"),
        sale(3, ("B", 3, "4.00"), total="12.00", client_id="c2"),
        sale(4, total="0.00", client_id="c3"),
    ]
    return table(spark, "transaction_log", records)


def test_explode_keeps_one_row_for_empty_basket(log):
    assert collect_sorted_tuples(explode_sales_lines(log), "seq", "line_no") == [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, None),
    ]


def test_top_customer_is_ranked_by_largest_basket_not_total_spend(log):
    assert collect_sorted_tuples(
        sales.get_top_customers(log), "client_id", "amount"
    ) == [("c2", Decimal("12.00"))]


def test_product_rankings_group_by_price_but_velocity_does_not(log):
    assert collect_sorted_tuples(sales.sales_velocity(log)) == [("A", 7), ("B", 4)]
    assert collect_sorted_tuples(
        sales.get_top_products_by_units(log), "upc", "units"
    ) == [("A", 4)]
    assert collect_sorted_tuples(
        sales.get_top_products_by_revenue(log), "upc", "revenue"
    ) == [("B", Decimal("16.00"))]


def test_unsold_products_keep_their_reorder_point(spark, log):
    items = [item("A", 10, lead_time=2), item("B", 10), item("C", 5)]
    warehouse = table(spark, "warehouse_stock", items)
    updated = update_reorder_points(warehouse, sales.sales_velocity(log))
    assert collect_sorted_tuples(updated, "upc", "rop") == [
        ("A", 14.0),
        ("B", 4.0),
        ("C", 2.5),
    ]


def test_warehouse_balance_can_go_negative(spark):
    requests = [order(seq, "request", upc, 10) for seq, upc in enumerate("AAZ")]
    reserved = reserve_warehouse_stock(
        table(spark, "warehouse_stock", [item("A", 15)]),
        table(spark, "order_messages", requests),
    )
    assert collect_sorted_tuples(reserved, "upc", "balance", "shortfall") == [
        ("A", -5, 5)
    ]


def test_turnout_uses_configured_opening_hours(log):
    hours = turnout.OpeningHours(opens=11, closes=13, slot_minutes=45)
    profile = collect_sorted_tuples(
        turnout.turnout_profile(log, hours, scale=10), "slot", "observed", "expected"
    )
    curve = [math.floor(10 * (math.sin(hour - 2) + 2)) for hour in (11, 11.75, 12.5)]
    assert NOON.hour == 12 and profile == list(zip(range(3), (0, 4, 0), curve))


def test_turnout_fit_matches_numpy_least_squares(spark, data_dir):
    counts = defaultdict(lambda: np.zeros(120))
    for row in run_sql(data_dir, demand.TURNOUT_PROFILE_SQL):
        counts[row["retail_id"]][row["slot"]] = row["observed"]
    angles = [6 + slot / 10 for slot in range(120)]
    design_matrix = np.array(
        [[1, math.sin(angle), math.cos(angle)] for angle in angles]
    )
    expected = []
    for store, observed in counts.items():
        weights, (sse,), *_ = np.linalg.lstsq(design_matrix, observed)
        fit = dict(zip(("intercept", "sin_weight", "cos_weight"), weights))
        expected.append({"retail_id": store, **fit, "rmse": math.sqrt(sse / 120)})
    assert_same_rows(demand.turnout_curve_fit(spark, data_dir), expected)


def test_backtest_matches_per_item_simulation(spark, data_dir, as_on_a_cluster):
    days = sorted(
        {
            row["ts"].date()
            for row in read_rows(data_dir, "transaction_log")
            if row["ts"]
        }
    )
    daily_demand = defaultdict(Counter)
    for line in run_sql(data_dir, f"WITH {LINES_CTE} FROM sold WHERE quantity > 0"):
        daily_demand[line["retail_id"], line["upc"]][line["business_day"]] += line[
            "quantity"
        ]
    expected = [
        {"retail_id": row["retail_id"], "upc": row["upc"], "rop_percent": percent}
        | brute_force.backtest(
            daily_demand[row["retail_id"], row["upc"]],
            days,
            lot_size,
            row["lead_time"],
            lot_size * percent / 100,
        )
        for row in read_rows(data_dir, "store_stock")
        if (lot_size := row["reorder_quantity"]) > 0
        for percent in (25, 50, 75)
    ]
    assert_same_rows(stock.reorder_policy_backtest(spark, data_dir), expected)


def test_approx_distinct_shoppers_is_within_five_percent(spark, data_dir):
    statement = """
        SELECT lower(city) AS town, date_trunc('week', ts)::DATE AS week, count(DISTINCT client_id)
        FROM transaction_log WHERE client_id IS NOT NULL AND ts IS NOT NULL GROUP BY CUBE (1, 2)
    """
    exact = {
        (city, week): n
        for city, week, n in map(dict.values, run_sql(data_dir, statement))
    }
    estimates = collect_sorted_tuples(
        customers.approx_distinct_shoppers(spark, data_dir)
    )
    assert {(city, week): n for city, week, n in estimates} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    totals = defaultdict(list)
    for row in read_rows(data_dir, "transaction_log"):
        for group in (row["retail_id"], None) if row["total_cost"] is not None else ():
            totals[group].append(float(row["total_cost"]))
    estimates = collect_sorted_tuples(reports.approx_basket_quantiles(spark, data_dir))
    assert len(estimates) == len(totals)
    for store, basket_count, *values in estimates:
        sorted_totals = sorted(totals[store])
        assert basket_count == len(sorted_totals) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in sorted_totals
            assert bisect_left(sorted_totals, value) / basket_count <= quantile + 0.005
            assert bisect_right(sorted_totals, value) / basket_count >= quantile - 0.005


@pytest.mark.parametrize("share, counters", [(0.01, 1000), (0.03, 50)])
def test_heavy_hitters_stay_within_error_bound(
    spark, sample_dir, configure, share, counters
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    units, city_units = Counter(), Counter()
    for line in run_sql(sample_dir, f"WITH {LINES_CTE} FROM sold WHERE quantity > 0"):
        units[line["city"].lower(), line["upc"]] += line["quantity"]
        city_units[line["city"].lower()] += line["quantity"]
    heavy_hitters = {
        key for key, sold in units.items() if sold >= share * city_units[key[0]]
    }

    log = read_table(spark, sample_dir, "transaction_log").repartition(3)
    estimates = sketches.find_heavy_hitters(log, share, counters).collect()
    assert heavy_hitters and heavy_hitters <= {(row.city, row.upc) for row in estimates}
    for row in estimates:
        assert row.city_units == city_units[row.city]
        assert 0 <= units[row.city, row.upc] - row.units <= row.city_units / counters
        assert units[row.city, row.upc] >= (share - 1 / counters) * row.city_units
