"""Check that models beat their baselines on holdout data without leakage into training."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockloop.models import stock_policy, unconstrained
from stockloop.models.shelf_demand import estimate_shelf_demand
from stockloop.plans import learning
from stockloop.queries import planning
from stockloop.queries.common import LINES_CTE, ORDERS_CTE
from stockloop.sources.tables import read_table, read_tables
from tests import brute_force
from tests.building import NOON, item, order, read_rows, sale, table
from tests.comparing import assert_same_rows, rows, run_sql, collect_sorted_tuples


def sold(data_dir, condition="ts IS NOT NULL"):
    return run_sql(data_dir, f"WITH {LINES_CTE} FROM sold WHERE {condition}")


def log_days(data_dir):
    return sorted(
        {
            row["ts"].date()
            for row in read_rows(data_dir, "transaction_log")
            if row["ts"]
        }
    )


def perturb_holdout_days(spark, data_dir, holdout_days):
    """Return the transaction log with client IDs and baskets altered in the holdout period."""
    is_holdout = F.col("ts").cast("date") >= log_days(data_dir)[-holdout_days]
    overrides = {
        "client_id": F.lit("c3"),
        "shopping_list": F.slice("shopping_list", 1, 1),
    }
    return read_table(spark, data_dir, "transaction_log").withColumns(
        {
            name: F.when(is_holdout, expr).otherwise(F.col(name))
            for name, expr in overrides.items()
        }
    )


def test_forecast(spark, data_dir, sample_dir, folder):
    log, products = read_tables(spark, data_dir, "transaction_log", "products")
    forecasts = rows(learning.forecast_demand(folder, log, products))

    days = log_days(data_dir)
    train_units = defaultdict(int)
    actual = Counter()
    for line in sold(data_dir):
        actual[line["upc"], line["business_day"]] += line["quantity"]
        if line["business_day"] < days[-7]:
            train_units[line["upc"]] += line["quantity"]
    expected = [
        {"upc": upc, "business_day": day, "actual_units": actual[upc, day]}
        | {"baseline_units": units / len(days[:-7])}
        for upc, units in train_units.items()
        for day in days[-7:]
    ]
    assert_same_rows(forecasts, expected)
    assert all(0 <= row["forecast_units"] < math.inf for row in forecasts)
    errors = folder.latest("demand_errors").first()
    sse = sum((row["forecast_units"] - row["actual_units"]) ** 2 for row in forecasts)
    assert errors.forecast == pytest.approx(sse)
    if data_dir == sample_dir:
        assert errors.forecast < errors.baseline


def test_forecast_beats_baseline_by_15_percent_on_larger_sample(spark, samples, folder):
    inputs = read_tables(spark, str(samples / "sf0.1"), "transaction_log", "products")
    learning.forecast_demand(folder, *inputs)
    errors = folder.latest("demand_errors").first()
    assert errors.forecast <= 0.85 * errors.baseline


def test_delivery_times(spark, data_dir, sample_dir, folder):
    orders = f"""
        WITH {ORDERS_CTE}
        SELECT order_id, r.ts AS asked, d.ts AS came,
            CASE WHEN d.ts >= r.ts THEN date_diff('microsecond', r.ts, d.ts) / 3.6e9 END AS hours
        FROM first_requests r LEFT JOIN first_deliveries d USING (order_id)
    """
    cutoff, orders = planning.DELIVERY_TRAINING_CUTOFF, run_sql(data_dir, orders)
    inputs = read_tables(spark, data_dir, "order_messages", "warehouse_stock")
    scored = rows(learning.model_delivery_times(folder, *inputs, cutoff))

    holdout = [row for row in orders if row["asked"] >= cutoff]
    expected = [
        {"order_id": row["order_id"], "actual_hours": row["hours"]} for row in holdout
    ]
    assert_same_rows(scored, expected)
    assert all(0 <= row["predicted_hours"] < math.inf for row in scored)
    if data_dir == sample_dir:
        baseline = median(
            o["hours"] for o in orders if o["hours"] is not None and o["came"] < cutoff
        )
        labeled = [row for row in scored if row["actual_hours"] is not None]
        mae = mean(abs(row["predicted_hours"] - row["actual_hours"]) for row in labeled)
        assert mae <= 0.7 * mean(abs(baseline - row["actual_hours"]) for row in labeled)
        assert folder.latest("delivery_errors").first().model == pytest.approx(mae)


def test_lapse_risk(spark, data_dir, sample_dir, folder):
    cutoff = log_days(data_dir)[-14]
    baskets = defaultdict(set)
    retained_clients = set()
    for row in read_rows(data_dir, "transaction_log"):
        if row["ts"] and row["ts"].date() >= cutoff:
            retained_clients.add(row["client_id"])
        elif row["ts"] and row["client_id"] is not None:
            baskets[row["client_id"]].add(row["txn_id"])
    inputs = read_tables(spark, data_dir, "transaction_log", "shoppers")
    scored = rows(learning.score_lapse_risk(folder, *inputs))

    expected = [
        {
            "client_id": client,
            "baskets": len(txn_ids),
            "lapsed": client not in retained_clients,
        }
        for client, txn_ids in baskets.items()
    ]
    assert_same_rows(scored, expected)
    assert all(0 <= row["risk"] <= 1 for row in scored)
    if data_dir == sample_dir:
        pos_scores, neg_scores = (
            [r["risk"] for r in scored if r["lapsed"] == label]
            for label in (True, False)
        )
        auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
        assert auc >= 0.68
        assert folder.latest("lapse_quality").first().auc == pytest.approx(
            auc, abs=0.01
        )


def test_segments(spark, data_dir, sample_dir, folder):
    categories = {
        row["upc"]: row["category"] for row in read_rows(data_dir, "products")
    }
    names = sorted(set(categories.values()))
    units_by_client = defaultdict(Counter)
    for line in sold(data_dir, "quantity > 0 AND client_id IS NOT NULL"):
        if line["upc"] in categories:
            units_by_client[line["client_id"]][categories[line["upc"]]] += line[
                "quantity"
            ]
    inputs = read_tables(spark, data_dir, "transaction_log", "products")
    clients = learning.segment_shoppers(folder, *inputs).collect()

    assert sorted(row.client_id for row in clients) == sorted(units_by_client)
    units = np.array(
        [[units_by_client[row.client_id][name] for name in names] for row in clients]
    )
    assert [row.units for row in clients] == units.sum(axis=1).tolist()
    assert [row.top_category for row in clients] == [
        names[idx] for idx in units.argmax(axis=1)
    ]
    profiles = units / units.sum(axis=1, keepdims=True)
    labels = np.array([row.segment for row in clients])
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    distances = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    assert [row.distance for row in clients] == pytest.approx(distances, abs=1e-9)
    for segment in folder.latest("segments").collect():
        assert segment["size"] == (labels == segment.segment).sum()
        assert segment.mean_profile == pytest.approx(centroids[segment.segment])
    if data_dir == sample_dir:
        assert centroids.keys() == set(range(6))
        min_distances = np.linalg.norm(
            profiles[:, None] - [*centroids.values()], axis=2
        ).min(axis=1)
        assert distances == pytest.approx(
            min_distances, abs=1e-3
        ), "another pass would move someone"
        assert (distances**2).sum() <= 0.7 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_recommendations(spark, data_dir, sample_dir, folder):
    cutoff = log_days(data_dir)[-7]
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in sold(
        data_dir, "quantity > 0 AND client_id IS NOT NULL AND ts IS NOT NULL"
    ):
        (train if line["business_day"] < cutoff else holdout)[line["client_id"]].add(
            line["upc"]
        )
    buyer_counts = Counter(upc for purchased in train.values() for upc in purchased)
    popular = sorted(buyer_counts, key=lambda upc: (-buyer_counts[upc], upc))
    recs_by_client = defaultdict(list)
    log = read_table(spark, data_dir, "transaction_log")
    for row in learning.recommend_products(folder, log).orderBy("place").collect():
        recs_by_client[row.client_id].append(row)

    assert recs_by_client.keys() <= train.keys()
    hits = baseline_hits = 0
    for client, purchased in train.items():
        eligible, recs = [
            upc for upc in popular if upc not in purchased
        ], recs_by_client[client]
        assert [row.place for row in recs] == list(range(1, len(eligible[:5]) + 1))
        assert len({row.upc for row in recs} & set(eligible)) == len(recs)
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )
        assert all(row.hit == (row.upc in holdout[client]) for row in recs)
        hits += sum(row.hit for row in recs)
        baseline_hits += len(holdout[client].intersection(eligible[:5]))
    assert collect_sorted_tuples(folder.latest("recommendation_hits")) == [
        (hits, baseline_hits)
    ]
    if data_dir == sample_dir:
        assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize(
    "job, held_out, tables, outcomes",
    [
        (learning.forecast_demand, 7, ["products"], "actual_units"),
        (learning.score_lapse_risk, 14, ["shoppers"], "lapsed"),
        (learning.recommend_products, 7, [], "hit"),
    ],
)
def test_holdout_days_do_not_leak(
    spark, awkward_dir, folder, job, held_out, tables, outcomes
):
    log, *dimensions = read_tables(spark, awkward_dir, "transaction_log", *tables)
    perturbed_result = job(
        folder, perturb_holdout_days(spark, awkward_dir, held_out), *dimensions
    )
    assert_same_rows(perturbed_result, job(folder, log, *dimensions).drop(outcomes))


def test_deliveries_after_cutoff_do_not_leak(spark, awkward_dir, folder):
    messages, stock = read_tables(
        spark, awkward_dir, "order_messages", "warehouse_stock"
    )
    cutoff = planning.DELIVERY_TRAINING_CUTOFF
    filtered_messages = messages.filter(f"kind <> 'delivery' or ts < '{cutoff}'")
    assert_same_rows(
        learning.model_delivery_times(folder, filtered_messages, stock, cutoff),
        learning.model_delivery_times(folder, messages, stock, cutoff).drop(
            "actual_hours"
        ),
    )


def test_recovers_demand_censored_by_stockouts(spark):
    """Simulate demand of 1 unit/hour with 20 in stock, reorder point 10 and a 30-hour lead time."""
    log = []
    messages = []
    stock_level = 20
    delivery_hour = None
    for hour in range(600):
        now = NOON + timedelta(hours=hour)
        if hour == delivery_hour:
            stock_level = stock_level + 20
            delivery_hour = None
            messages.append(order(hour, "delivery", "A", 20, ts=now))
        log.append(sale(hour, ("B", 1), *[("A", 1)] * (stock_level > 0), ts=now))
        stock_level -= stock_level > 0
        if stock_level < 10 and delivery_hour is None:
            delivery_hour = hour + 30
            messages.append(order(-hour, "request", "A", 20, ts=now))
    estimates = unconstrained.estimate_unconstrained_demand(
        table(spark, "store_stock", [item(upc, 20) for upc in "ABC"]),
        table(spark, "transaction_log", log),
        table(spark, "order_messages", messages),
    )
    scarce, ample, unsold = estimates.orderBy("upc").collect()
    assert scarce.sold_units < 320 and scarce.demand_units == pytest.approx(
        600, rel=0.01
    )
    assert (ample.stockouts, ample.demand_units, unsold.demand_units) == (0, 600, 0)


def test_recovers_censored_demand_for_varying_sale_quantities(spark):
    """Simulate Poisson arrivals where each shopper demands each item with probability 0.5."""
    rng = random.Random(1)
    quantities = {"1": [1], "2": [2], "4": [4], "mixed": [1, 2, 4]}
    inventory = {f"{name} scarce": item(f"{name} scarce", 20) for name in quantities}
    inventory |= {f"{name} ample": item(f"{name} ample", 300) for name in quantities}
    stock = table(spark, "store_stock", [*inventory.values()])
    log = []
    messages = []
    true_demand = Counter()
    delivery_times = {}
    now = NOON
    for seq in range(5000):
        now += timedelta(minutes=rng.expovariate(1 / 40))
        lines = []
        for upc, stock_item in inventory.items():
            if upc in delivery_times and delivery_times[upc] <= now:
                stock_item["stock_level"] += stock_item["reorder_quantity"]
                messages.append(
                    order(len(messages), "delivery", upc, 1, ts=delivery_times.pop(upc))
                )
            units = rng.choice(quantities[upc.split()[0]]) * rng.randint(0, 1)
            true_demand[upc] += units
            if 0 < units <= stock_item["stock_level"]:
                stock_item["stock_level"] -= units
                lines.append((upc, units))
                if (
                    stock_item["stock_level"] < stock_item["rop"]
                    and upc not in delivery_times
                ):
                    delivery_times[upc] = now + timedelta(hours=30)
                    messages.append(order(len(messages), "request", upc, 1, ts=now))
        log.append(sale(seq, *lines, ts=now))

    inputs = table(spark, "transaction_log", log), table(
        spark, "order_messages", messages
    )
    for row in unconstrained.estimate_unconstrained_demand(stock, *inputs).collect():
        if row.upc.endswith("scarce"):
            assert row.sold_units < 0.7 * true_demand[row.upc] and row.stockouts > 20
            assert row.demand_units == pytest.approx(true_demand[row.upc], rel=0.1)
        else:
            assert row.lost_units <= 0.01 * true_demand[row.upc]


def test_unconstrained_demand_is_never_below_sales(spark, data_dir):
    units = Counter()
    for line in sold(data_dir, "quantity > 0 AND ts IS NOT NULL"):
        units[line["retail_id"], line["upc"]] += line["quantity"]
    estimates = planning.unconstrained_demand(spark, data_dir).collect()
    assert len(estimates) == len(read_rows(data_dir, "store_stock"))
    assert any(row.lost_units > 0 for row in estimates)
    for row in estimates:
        assert (
            row.sold_units
            == units[row.retail_id, row.upc]
            <= row.demand_units
            < math.inf
        )
        assert 0 <= row.sold_out_share < 1 and (row.stockouts or not row.lost_units)


def test_shelf_demand_predicts_sales_in_fully_stocked_period(spark, sample_dir):
    records = read_table(spark, sample_dir, "shelf_days")
    is_fully_stocked = F.col("ts") >= "2023-12-18"
    holdout = (
        records.filter(is_fully_stocked)
        .filter("sold_units between 0 and available_units")
        .distinct()
    )
    observed = holdout.groupBy("retail_id", "upc").agg(
        F.avg("sold_units").alias("seen")
    )
    scarce = estimate_shelf_demand(records.filter(~is_fully_stocked)).filter(
        "sold_out_days > days / 3"
    )
    sums = (
        F.sum("daily_demand"),
        F.sum(F.col("sold_units") / F.col("days")),
        F.sum("seen"),
    )
    estimated, censored_sales, actual = (
        scarce.join(observed, ["retail_id", "upc"]).agg(*sums).first()
    )
    assert censored_sales < 0.6 * actual and estimated == pytest.approx(actual, rel=0.1)


def test_shelf_demand_skips_invalid_records_and_keeps_every_item(spark):
    counts = {
        "ample": [(9, 2), (9, 3), (None, 1), (5, -1), (2, 7)],
        "always out": [(3, 3), (1000, 1000)],
        "empty": [(0, 0)],
        "unusable": [(1, None)],
    }
    records = [
        ("s", upc, NOON + timedelta(days=7 * week), *day_counts)
        for upc in counts
        for week, day_counts in enumerate(counts[upc])
    ]
    estimates = estimate_shelf_demand(table(spark, "shelf_days", records * 2))
    assert collect_sorted_tuples(
        estimates, "upc", "days", "sold_units", "sold_out_days", F.col("lost_units") > 0
    ) == [
        ("always out", 2, 1003, 2, True),
        ("ample", 2, 5, 0, False),
        ("empty", 1, 0, 1, True),
        ("unusable", 0, 0, 0, False),
    ]
    assert all(0 < row.daily_demand < 2000 for row in estimates.collect())


POLICY_INPUTS = ("store_stock", "warehouse_stock", "transaction_log", "order_messages")


def test_policy_grid_search_minimizes_mean_stock(spark, awkward_dir):
    inputs = read_tables(spark, awkward_dir, *POLICY_INPUTS)

    def compute_mean_stock(**grid):
        policy = stock_policy.two_level_stock_policy(*inputs, **grid).collect()
        assert all(row.fill_rate >= 0.98 for row in policy if row.site == "store")
        stock = Counter()
        for row in policy:
            stock[row.upc] += 0 if row.problem else row.mean_stock
        return stock

    cover_days, factors = (2, 7), (-3.0, 1.0)
    candidates = [
        compute_mean_stock(cover_days=[days], safety_factors=[z])
        for days in cover_days
        for z in factors
    ]
    min_stock = {
        upc: min(candidate[upc] for candidate in candidates) for upc in candidates[0]
    }
    assert min_stock and compute_mean_stock(
        cover_days=cover_days, safety_factors=factors
    ) == pytest.approx(min_stock)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_two_level_policy_meets_target_fill_rate_on_holdout_days(spark, samples, scale):
    sample_dir = str(samples / scale)
    stock, warehouse, log, messages = read_tables(spark, sample_dir, *POLICY_INPUTS)
    days = log_days(sample_dir)[-14:]
    demand = defaultdict(Counter)
    for line in sold(sample_dir, "quantity > 0"):
        demand[line["upc"]][line["retail_id"], line["business_day"]] += line["quantity"]
    train_inputs = (df.filter(f"ts < '{days[0]}'") for df in (log, messages))
    policy = rows(stock_policy.two_level_stock_policy(stock, warehouse, *train_inputs))

    warehouse_policies = {
        row["upc"]: row for row in policy if row["site"] == "warehouse"
    }
    assert (len(warehouse_policies), len(policy)) == (
        warehouse.count(),
        warehouse.count() + stock.count(),
    )
    store_policies = defaultdict(list)
    totals = Counter()
    for row in policy:
        if row["site"] == "store":
            store_policies[row["upc"]].append(row)
    for upc, stores in store_policies.items():
        totals += brute_force.simulate_two_echelon(
            warehouse_policies.get(upc), stores, demand[upc], days
        )
    assert totals["sold"] / totals["wanted"] >= stock_policy.TARGET_FILL_RATE
