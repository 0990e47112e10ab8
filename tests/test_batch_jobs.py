"""Tests for recurring batch jobs: outputs, incremental processing and idempotency."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockloop.operators import orders
from stockloop.plans import dispatch, sales_log, settlement, statistics, stock_updates
from stockloop.plans.daily_close import daily_close
from stockloop.queries import sales, supply
from stockloop.queries.common import MESSAGES_CTE
from stockloop.sources.tables import read_table, read_tables
from tests.building import (
    NOON,
    make_basket_message,
    item,
    order,
    read_rows,
    sale,
    table,
    write_rows,
)
from tests.comparing import assert_same_rows, rows, run_sql, collect_sorted_tuples

CUTOFF_DATES = [date(2023, 1, 1), date(2024, 1, 6), date(2024, 2, 2), None]


def test_incremental_daily_close_matches_full_run(spark, awkward_dir, folder):
    table_names = ("transaction_log", "warehouse_stock", "order_messages")
    log, warehouse, messages = read_tables(spark, awkward_dir, *table_names)
    for cutoff in [*CUTOFF_DATES, None]:
        result = daily_close(folder, log, warehouse, orders.requests(messages), cutoff)

    expected = run_sql(awkward_dir, supply.DAILY_CLOSE_SQL)
    assert_same_rows(result, expected)
    assert len(folder.versions()) == len(CUTOFF_DATES)
    assert result.filter("computed_at is null").isEmpty()
    sent = folder.history("dispatched").collect()
    assert (
        len({row.seq for row in sent})
        == len(sent)
        == sum(row["dispatched"] for row in expected)
    )
    assert all(
        row.topic == json.loads(row.value)["retail_id"] + ".receiveorder"
        for row in sent
    )
    stock = folder.latest("warehouse_stock")
    last_run = max(expected, key=lambda row: row["run_day"])
    assert stock.agg(F.sum("rop")).first()[0] == last_run["rop_total"]
    assert_same_rows(stock, warehouse.drop("rop"))
    by_product = folder.history("daily_velocity").groupBy("upc")
    velocity = by_product.agg(F.sum("velocity").alias("velocity"))
    assert_same_rows(velocity, run_sql(awkward_dir, sales.SALES_VELOCITY_SQL))


def test_late_arriving_sale_counts_toward_closed_day(spark, folder):
    log_times = [NOON, NOON, NOON - timedelta(seconds=1), NOON + timedelta(days=2)]
    log = [sale(seq, ("A", 10**seq), logged_at=ts) for seq, ts in enumerate(log_times)]
    stock = table(spark, "warehouse_stock", [item("A", 9)])
    requests = table(spark, "order_messages", [])
    for records in log[:1], log[:3], [*log, log[0]]:
        result = daily_close(
            folder, table(spark, "transaction_log", records), stock, requests
        )
    assert collect_sorted_tuples(result, "trial_number", "units", "rop_total") == [
        (0, 112, 112),
        (1, 1000, 1000),
    ]


@pytest.mark.parametrize("job", ["close", "restate"])
def test_files_overlapping_in_time_are_processed_exactly_once(
    spark, awkward_dir, folder, job
):
    stock, messages = read_tables(
        spark, awkward_dir, "warehouse_stock", "order_messages"
    )
    records = read_rows(awkward_dir, "transaction_log")
    data_dir = Path(folder.path("data"))
    for part in range(3):
        part_path = data_dir / "transaction_log.parquet" / f"{part}.parquet"
        write_rows(part_path, "transaction_log", records[part::3])
        log = read_table(spark, str(data_dir), "transaction_log")
        if job == "close":
            result = daily_close(folder, log, stock, orders.requests(messages))
        else:
            result = sales_log.restate_late_sales(folder, log)
        # Corrupt the processed file so that any attempt to re-read it fails.
        part_path.write_bytes(b"no longer Parquet")

    if job == "restate":
        assert_same_rows(result, run_sql(awkward_dir, sales.RESTATE_LATE_SALES_SQL))
        return
    expected = run_sql(awkward_dir, supply.DAILY_CLOSE_SQL)
    expected_dispatched = sum(row.pop("dispatched") for row in expected)
    assert_same_rows(result, expected)
    assert folder.history("dispatched").count() == expected_dispatched
    assert sum(row.dispatched for row in result.collect()) == expected_dispatched


def test_late_sales_rewrite_only_affected_partitions(spark, awkward_dir, folder):
    log = read_table(spark, awkward_dir, "transaction_log")
    for cutoff in [*CUTOFF_DATES, None]:
        totals = sales_log.restate_late_sales(folder, log, cutoff)
    assert_same_rows(totals, run_sql(awkward_dir, sales.RESTATE_LATE_SALES_SQL))
    assert_same_rows(folder.history("undated_sales"), log.filter("ts is null"))
    assert len(folder.versions()) == len(CUTOFF_DATES)
    partitions = Path(folder.root).glob(
        f"version={len(CUTOFF_DATES) - 1}/table=store_totals/*=*"
    )
    assert min(path.name for path in partitions) > "business_day=2024-01-28"


def test_rerunning_trial_overwrites_only_its_own_results(spark, folder):
    def run_trial(trial_number, *records):
        log = table(spark, "transaction_log", [*records])
        result = statistics.sales_statistics(folder, log, trial_number)
        return collect_sorted_tuples(result, "trial_number", "units")

    run_trial(0, sale(1, ("A", 1)))
    assert run_trial(1, sale(1, ("A", 2))) == [(0, 1), (1, 2)]
    assert run_trial(0, sale(1, ("B", 3))) == [(0, 3), (1, 2)]
    assert run_trial(1) == [(0, 3)]
    assert collect_sorted_tuples(folder.latest_partitions("trial_velocity")) == [
        ("B", 3, 0)
    ]


def test_orders_are_dispatched_once(spark, folder):
    def run_dispatch(*messages):
        stock = table(spark, "warehouse_stock", [item("A", 1)])
        sent = dispatch.dispatch_orders(
            folder, table(spark, "order_messages", [*messages]), stock
        )
        return [json.loads(value) for (value,) in collect_sorted_tuples(sent, "value")]

    first = order(1, "request", "A", 5)
    second = order(2, "request", "A", 6)
    assert run_dispatch(first) == [
        {"order_id": "o1", "retail_id": "s", "upc": "A", "quantity": 5}
    ]
    assert run_dispatch(first) == []
    assert [message["order_id"] for message in run_dispatch(first, second)] == ["o2"]


def test_publishing_resumes_without_duplicates(spark, folder):
    dispatch.publish_transactions(
        folder, table(spark, "transaction_log", [sale(1), sale(1)])
    )
    updated_log = table(spark, "transaction_log", [sale(1), sale(2)])
    published = dispatch.publish_transactions(folder, updated_log)
    assert collect_sorted_tuples(published, "seq", "topic", "key") == [
        (1, "town.s", "s"),
        (2, "town.s", "s"),
    ]


def test_merge_transaction_log_is_idempotent(spark, folder):
    log = table(spark, "transaction_log", [sale(1, ("A", 1)), sale(2, ts=None)])
    pending = [
        make_basket_message(seq, ("B", 2), topic="town.s.validtxns")
        for seq in (1, 3, 4)
    ]
    # Synthetic input: the last payload is intentionally truncated.
    feed = table(
        spark, "broker_messages", [*pending[:2], pending[2] | {"payload": '{"txn'}]
    )
    for _ in range(2):
        merged = sales_log.merge_transaction_log(folder, log, feed)
        baskets = dict(collect_sorted_tuples(merged, "txn_id", "shopping_list.upc"))
        assert merged.count() == 3 and baskets == {"t1": ["A"], "t2": [], "t3": ["B"]}
    assert collect_sorted_tuples(folder.latest("rejects"), "seq", "payload") == [
        (4, '{"txn')
    ]
    partitions = Path(folder.root).glob(
        "version=*/table=transaction_log/business_day=*"
    )
    assert [path.parts[-3] for path in partitions] == ["version=0"] * 2


def test_incremental_merge_rewrites_only_partitions_with_new_sales(spark, folder):
    log = table(
        spark,
        "transaction_log",
        [sale(n, ts=NOON + timedelta(days=n)) for n in range(3)],
    )
    sales_log.merge_transaction_log(folder, log, table(spark, "broker_messages", []))
    pending = [make_basket_message(seq, topic="town.s.validtxns") for seq in (2, 7)]
    merged = sales_log.merge_transaction_log(
        folder, log, table(spark, "broker_messages", pending)
    )
    assert collect_sorted_tuples(merged, "txn_id") == [
        ("t0",),
        ("t1",),
        ("t2",),
        ("t7",),
    ]
    partitions = Path(folder.root).glob("version=1/table=transaction_log/*=*")
    assert [path.name for path in partitions] == [f"business_day={NOON.date()}"]


def test_requests_and_deliveries_are_routed_and_not_rejected(spark, folder):
    topics = [
        "s.requestorder",
        "s.receiveorder",
        "requestorder.s",
        "a.requestorder.validtxns",
    ]
    feed = [
        make_basket_message(seq, topic=topic) | {"payload": "{}"}
        for seq, topic in enumerate(topics)
    ]
    decoded = sales_log.decode_feed(folder, table(spark, "broker_messages", feed))
    assert collect_sorted_tuples(
        decoded, "seq", "feed", "city", "retail_id", "well_formed"
    ) == [
        (0, "request", None, "s", False),
        (1, "delivery", None, "s", False),
        (2, "till", "requestorder", "s", False),
        (3, "valid", "a", "requestorder", False),
    ]
    assert collect_sorted_tuples(folder.latest("rejects"), "seq") == [(2,), (3,)]


def test_payload_cannot_escape_parser_json_wrapper(spark, folder):
    # Synthetic input: text appended to a valid sale that would be valid JSON inside an array.
    suffixes = [
        "",
        '],"closed":true} junk',
        '],"x":[1',
        ',{"_seal":""}]}',
        '],"content":[{},{}',
    ]
    feed = [
        make_basket_message(n) | {"payload": make_basket_message(n)["payload"] + suffix}
        for n, suffix in enumerate(suffixes)
    ]
    decoded = sales_log.decode_feed(folder, table(spark, "broker_messages", feed))
    assert collect_sorted_tuples(decoded.filter("well_formed"), "seq") == [(0,)]


def test_malformed_messages_are_written_to_rejects_unchanged(
    spark, awkward_dir, folder
):
    sales_log.decode_feed(folder, read_table(spark, awkward_dir, "broker_messages"))
    query = f"""
        WITH {MESSAGES_CTE} SELECT seq, topic, payload FROM messages WHERE NOT well_formed
    """
    assert_same_rows(folder.latest("rejects"), run_sql(awkward_dir, query))


def test_sketches_merge_across_runs(spark, awkward_dir, folder):
    log = read_table(spark, awkward_dir, "transaction_log")
    sales_log.count_shoppers(folder, log.filter("seq < 1200"))
    incremental_rows = rows(sales_log.count_shoppers(folder, log.filter("seq > 800")))
    assert_same_rows(sales_log.count_shoppers(folder, log), incremental_rows)


def test_set_stock_is_idempotent(spark, awkward_dir, folder):
    stock, overrides = read_tables(spark, awkward_dir, "store_stock", "stock_overrides")
    updated = rows(
        stock_updates.set_stock(folder, stock, overrides).select(*stock.columns)
    )
    stock_updates.set_stock(folder, stock, overrides)
    assert_same_rows(folder.latest("store_stock"), updated)
    unmatched_query = """
        FROM stock_overrides o ANTI JOIN store_stock s
        ON coalesce(o.retail_id, s.retail_id) = s.retail_id AND coalesce(o.upc, s.upc) = s.upc
    """
    assert not folder.latest("unmatched_commands").isEmpty()
    assert_same_rows(
        folder.latest("unmatched_commands"), run_sql(awkward_dir, unmatched_query)
    )


def test_latest_override_takes_precedence_regardless_of_scope(spark, folder):
    stock = [item(upc, 1, retail_id=store) for store in "st" for upc in "AB"]
    overrides = [
        (1, NOON, "s", "A", 5),
        (2, NOON, None, None, None),
        (3, NOON, "t", None, -2),
    ]
    overrides.append((0, NOON + timedelta(hours=1), None, "B", 7))
    updated = stock_updates.set_stock(
        folder,
        table(spark, "store_stock", stock),
        table(spark, "stock_overrides", overrides),
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(updated, "retail_id", "upc", "stock_level")
    ] == [100, 7, -2, 7]


def test_reorder_point_jobs_are_idempotent_and_update_only_rop(
    spark, awkward_dir, folder
):
    log = read_table(spark, awkward_dir, "transaction_log")
    jobs = {
        "warehouse_stock": stock_updates.update_reorder_points,
        "store_stock": stock_updates.safety_stock_points,
    }
    for table_name, job in jobs.items():
        stock = read_table(spark, awkward_dir, table_name)
        first_run_rows = rows(job(folder, stock, log).select(*stock.columns))
        job(folder, stock, log)
        assert_same_rows(folder.latest(table_name), first_run_rows)
        assert_same_rows(folder.latest(table_name), stock.drop("rop"))
        assert folder.latest(table_name).dtypes == stock.dtypes
    assert collect_sorted_tuples(folder.latest("uncarried_products"), "upc") == [
        ("",),
        ("unknown",),
        ("z",),
    ]


def test_settlement_jobs_write_sales_rejects_and_stock(spark, folder):
    baskets = [
        make_basket_message(1, ("A", 3)),
        make_basket_message(2, ("A", 3)),
        make_basket_message(3) | {"payload": None},
    ]
    feed = table(spark, "broker_messages", baskets)
    stock = table(spark, "store_stock", [item("A", 4)])
    deliveries = table(
        spark, "order_messages", [order(9, "delivery", upc, 4) for upc in "AZ"]
    )
    settlement.settle_baskets(folder, feed, deliveries, stock)
    settlement.restock_cycle(folder, feed, deliveries, stock)

    valid_sales = collect_sorted_tuples(folder.latest("valid_sales"), "topic", "value")
    assert valid_sales == [("town.s.validtxns", baskets[0]["payload"])]
    assert collect_sorted_tuples(folder.latest("rejects"), "seq") == [(3,)]
    assert (
        collect_sorted_tuples(folder.history("failed_deliveries"), "upc", "reason")
        == [("Z", "unlisted")] * 2
    )
    assert_same_rows(
        folder.latest("store_stock"), stock.withColumn("stock_level", F.lit(5))
    )
