from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockloop.operators.messages import decode_till_messages
from stockloop.operators.settlement import ledger as ledgers
from stockloop.operators.settlement.claims import build_bounded_claims
from stockloop.operators.settlement.contested import build_claim_queues
from stockloop.operators.settlement.events import (
    FEED_PASSTHROUGH_COLUMNS,
    to_basket_events,
)
from stockloop.operators.settlement.replay import replay_feed
from stockloop.plans import settlement
from stockloop.queries import checkout
from stockloop.sources.tables import read_tables
from tests import brute_force
from tests.building import NOON, make_basket_message, item, order, read_rows, table
from tests.comparing import assert_same_rows, pick, rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def chain(data_dir):
    return brute_force.replay(data_dir)


def settle(spark, stock, baskets, deliveries=()):
    feed = table(spark, "broker_messages", baskets)
    stock = table(spark, "store_stock", stock)
    deliveries = table(spark, "order_messages", list(deliveries))
    return stock, replay_feed(stock, feed, deliveries)


def test_single_store_matches_hand_computed_results(spark):
    baskets = [
        make_basket_message(1, ("A", 5)),
        make_basket_message(2, ("A", 1), ("B", 4)),
        make_basket_message(3, ("A", 1), ("B", 3)),
        make_basket_message(4, ("A", 1)),
        make_basket_message(5, ("A", 2), ("A", 2)),
        make_basket_message(7, ("A", 9)),
        make_basket_message(8, ("Z", 1)),
        make_basket_message(9, ("A", 0), ("Z", 1)),
        make_basket_message(10),
    ]
    deliveries = [order(6, "delivery", "A", 10)]
    stock, ledger = settle(spark, [item("A", 10), item("B", 3)], baskets, deliveries)

    assert dict(
        collect_sorted_tuples(
            ledgers.verdicts(ledger).filter("not accepted"), "seq", "reason"
        )
    ) == {
        2: "short_stock",
        5: "short_stock",
        8: "unlisted",
        9: "bad_quantity",
    }
    orders = collect_sorted_tuples(
        ledgers.get_reorder_requests(ledger), "trigger_seq", "upc", "quantity"
    )
    assert orders == [(3, "A", 10), (3, "B", 3), (7, "A", 10)]
    closing_stock = collect_sorted_tuples(
        ledgers.compute_closing_stock(stock, ledger), "upc", "stock_level", "in_restock"
    )
    assert closing_stock == [("A", 4, True), ("B", 0, True)]
    assert collect_sorted_tuples(ledgers.find_blocking_items(ledger)) == [
        ("s", "A", 1, 1, 1),
        ("s", "B", 1, 1, 1),
    ]
    stockout_start = NOON + timedelta(minutes=3)
    assert collect_sorted_tuples(ledgers.find_stockout_periods(stock, ledger)) == [
        ("s", "B", 1, stockout_start, None)
    ]


def test_delivery_is_applied_before_basket_with_same_timestamp(spark):
    stock, ledger = settle(
        spark,
        [item("A", 0, rop=1.0, in_restock=True)],
        [make_basket_message(1, ("A", 2), at=NOON)],
        [order(2, "delivery", "A", 2, ts=NOON)],
    )
    assert collect_sorted_tuples(ledgers.verdicts(ledger), "accepted") == [(True,)]
    assert collect_sorted_tuples(
        ledgers.compute_closing_stock(stock, ledger), "stock_level", "in_restock"
    ) == [(0, True)]


def test_interleaved_sales_and_deliveries_have_no_lost_updates(spark):
    baskets = [make_basket_message(seq, ("A", 1)) for seq in range(0, 20, 2)]
    deliveries = [order(seq * 7 % 20, "delivery", "A", 1) for seq in range(10)]
    stock, ledger = settle(spark, [item("A", 100)], baskets, deliveries)
    assert collect_sorted_tuples(
        ledgers.compute_closing_stock(stock, ledger), "stock_level"
    ) == [(100,)]


def test_large_quantities_keep_precision_when_column_has_nulls(spark):
    large_qty = 2**53
    baskets = [
        make_basket_message(1, ("A", None)),
        make_basket_message(2, ("A", large_qty + 1)),
        make_basket_message(3, ("A", large_qty - 1)),
    ]
    stock, ledger = settle(spark, [item("A", large_qty)], baskets)
    assert collect_sorted_tuples(
        ledgers.compute_closing_stock(stock, ledger), "stock_level"
    ) == [(1,)]


def test_overflowing_quantity_sums_are_rejected_without_error(spark):
    baskets = [
        make_basket_message(seq, *[("A", 2**62)] * seq) for seq in (1, 1, 1, 2)
    ] + [make_basket_message(3, ("A", 1))]
    _, ledger = settle(spark, [item("A", 1)], baskets)
    assert [row[1] for row in collect_sorted_tuples(ledger, "seq", "reason")] == [
        "short_stock"
    ] * 4 + [None]


LINES = st.lists(st.tuples(st.sampled_from("AABBC"), st.integers(0, 4)), max_size=3)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.booleans(), LINES), min_size=10, max_size=40))
def test_stock_is_non_negative_with_at_most_one_open_order_per_item(spark, events):
    baskets = [
        make_basket_message(seq, *lines)
        for seq, (is_sale, lines) in enumerate(events)
        if is_sale
    ]
    deliveries = [
        order(seq, "delivery", *lines[0])
        for seq, (is_sale, lines) in enumerate(events)
        if lines and not is_sale
    ]
    _, ledger = settle(spark, [item("A", 6), item("B", 3)], baskets, deliveries)

    stock_levels, on_order = {"A": 6, "B": 3}, set()
    for event in ledger.orderBy("seq").collect():
        is_sale = events[event.seq][0]
        for movement in event.moves or []:
            assert movement.found == stock_levels[movement.upc]
            if event.reason is None:
                stock_levels[movement.upc] += (
                    -movement.quantity if is_sale else movement.quantity
                )
            assert stock_levels[movement.upc] >= 0
            if movement.ordered:
                assert event.reason is None and movement.upc not in on_order
                on_order.add(movement.upc)
            if not is_sale:
                on_order.discard(movement.upc)


def test_verdicts(spark, data_dir, chain):
    expected = pick(chain.baskets, "seq", "txn_id", "retail_id", "accepted", "reason")
    assert len({row["reason"] for row in expected}) == 4
    assert_same_rows(checkout.settle_baskets(spark, data_dir), expected)


def test_accepted_payloads_are_forwarded_unchanged(spark, data_dir, chain):
    expected = [
        {
            "seq": row["seq"],
            "topic": row["topic"] + ".validtxns",
            "value": row["payload"],
        }
        for row in chain.baskets
        if row["accepted"]
    ]
    assert_same_rows(checkout.valid_transactions(spark, data_dir), expected)


def test_reorder_requests_and_order_messages(spark, data_dir, chain, as_on_a_cluster):
    orders = rows(checkout.reorder_requests(spark, data_dir))
    assert_same_rows(orders, chain.orders)
    assert len({row["order_id"] for row in orders}) == len(orders)

    schema = "order_id string, retail_id string, upc string, quantity bigint"
    messages = checkout.build_orders(spark, data_dir).withColumn(
        "body", F.from_json("value", schema)
    )
    assert messages.filter("topic <> concat(body.retail_id, '.requestorder')").isEmpty()
    assert_same_rows(orders, messages.select("body.*"))


def test_closing_stock(spark, data_dir, chain):
    order_counts = Counter((row["retail_id"], row["upc"]) for row in chain.orders)
    metrics = (
        "opening_units",
        "sold_units",
        "delivered_units",
        "orders_raised",
        "closing_units",
    )
    expected = [
        row | {"orders_raised": order_counts[key], "closing_units": row["stock_level"]}
        for key, row in chain.items.items()
    ]
    assert_same_rows(
        checkout.restock_cycle(spark, data_dir),
        pick(expected, "retail_id", "upc", "in_restock", *metrics),
    )


def test_service_level(spark, data_dir, chain):
    daily_totals = defaultdict(lambda: Counter(revenue=0, lost_revenue=0))
    for row in chain.baskets:
        revenue = {
            "revenue" if row["accepted"] else "lost_revenue": row["total_cost"] or 0
        }
        day = daily_totals[row["retail_id"], row["business_day"]]
        day.update(revenue, baskets=1, accepted=row["accepted"])
    expected = [
        {"retail_id": store, "business_day": day, **totals}
        | {"service_level": totals["accepted"] / totals["baskets"]}
        for (store, day), totals in daily_totals.items()
    ]
    assert_same_rows(checkout.store_service_level(spark, data_dir), expected)


def test_blocking_items(spark, data_dir, chain):
    expected = [
        {"retail_id": store, "upc": upc, **totals}
        for (store, upc), totals in chain.blocks.items()
    ]
    assert_same_rows(checkout.blocking_items(spark, data_dir), expected)


def test_stockout_periods(spark, data_dir, chain):
    expected = [
        {
            "retail_id": store,
            "upc": upc,
            "spell_no": number,
            "started_at": start,
            "ended_at": end,
        }
        for (store, upc), periods in chain.spells.items()
        for number, (start, end) in enumerate(periods, 1)
    ]
    assert_same_rows(checkout.stockout_spells(spark, data_dir), expected)


def test_skewed_store_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stores = ["busy" if seq % 3 == 0 else f"s{seq % 7}" for seq in range(3000)]
    baskets = [
        make_basket_message(
            seq,
            ("ample", 1),
            (f"a{seq % 50}", 1),
            (f"b{seq % 50}", 1),
            topic=f"town.{store}",
        )
        for seq, store in enumerate(stores)
    ]
    levels = {"ample": 5000} | {
        f"{prefix}{n}": 15 for prefix in "ab" for n in range(50)
    }
    items = [
        item(*level, retail_id=store)
        for store in set(stores)
        for level in levels.items()
    ]
    feed = table(spark, "broker_messages", baskets)
    events = to_basket_events(decode_till_messages(feed), keep=FEED_PASSTHROUGH_COLUMNS)
    stock = table(spark, "store_stock", items).withColumn("overnight", F.lit(False))
    claims = build_bounded_claims(stock, events.withColumn("event", F.col("seq")))

    for df in claims, build_claim_queues(claims):
        records = df.withColumn("task", F.spark_partition_id()).collect()
        partition_sizes = Counter(
            row.task for row in records if row.retail_id == "busy"
        )
        assert max(partition_sizes.values()) < partition_sizes.total() / 3
    # Of 9,000 lines, only the last five per scarce item in the busy store need sequential processing.
    assert len(records) == 500 and "payload" not in df.columns


def test_cycle_report(spark, data_dir):
    _, expected = brute_force.simulate_nightly_cycle(data_dir)
    assert_same_rows(checkout.replenishment_cycle(spark, data_dir), expected)


def test_cycle_resumes_from_last_closed_day(
    spark, awkward_dir, folder, as_on_a_cluster
):
    inputs = read_tables(
        spark, awkward_dir, "broker_messages", "store_stock", "warehouse_stock"
    )
    chain, expected = brute_force.simulate_nightly_cycle(awkward_dir)

    first_run = settlement.replenishment_cycle(folder, *inputs, date(2024, 2, 15))
    assert {row.business_day for row in first_run.collect()} == {date(2024, 2, 15)}
    assert_same_rows(settlement.replenishment_cycle(folder, *inputs), expected)
    assert_same_rows(settlement.replenishment_cycle(folder, *inputs), expected)
    assert folder.versions() == [0, 1]

    closing_stock = pick(chain.items.values(), *inputs[1].columns)
    assert_same_rows(folder.latest("store_stock"), closing_stock)
    assert_same_rows(folder.history("orders"), chain.orders)
    assert folder.history("valid_sales").count() == sum(
        row["accepted"] for row in expected
    )
    malformed = [
        row
        for row in brute_force.read_till_baskets(awkward_dir)
        if not row["well_formed"]
    ]
    assert_same_rows(folder.history("rejects"), pick(malformed, "seq", "payload"))
    opening_units = sum(
        row["stock_level"] for row in read_rows(awkward_dir, "warehouse_stock")
    )
    shipped_units = sum(row["delivered_units"] for row in expected)
    assert (
        folder.history("deliveries").agg(F.sum("quantity")).first()[0] == shipped_units
    )
    remaining_units = (
        folder.latest("warehouse_stock").agg(F.sum("stock_level")).first()[0]
    )
    assert remaining_units == opening_units - shipped_units


def test_late_basket_for_closed_day_is_quarantined_once(spark, folder):
    stock = table(spark, "store_stock", [item("A", 10)])
    messages = [
        make_basket_message(1, ("A", 1)),
        make_basket_message(2, ("A", 2)),
        make_basket_message(3, ("A", 4), at=NOON + timedelta(1)),
    ]
    for received_count in (1, 3, 3):
        feed = table(spark, "broker_messages", messages[:received_count])
        report = settlement.replenishment_cycle(
            folder, feed, stock, stock.drop("retail_id")
        )
    assert collect_sorted_tuples(report, "sold_units", "closing_units") == [
        (1, 9),
        (4, 5),
    ]
    assert collect_sorted_tuples(folder.history("late"), "seq", "payload") == [
        (2, messages[1]["payload"])
    ]
