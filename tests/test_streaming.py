"""Test that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockloop.operators import orders
from stockloop.operators.messages import decode_orders
from stockloop.plans import dispatch, statistics, stock_updates
from stockloop.queries import live
from stockloop.queries.common import MESSAGES_CTE, STOCK_COUNTED_AT
from stockloop.queries.supply import DISPATCH_ORDERS_SQL, RESERVE_WAREHOUSE_STOCK_SQL
from stockloop.schemas import ORDER_MESSAGES_SCHEMA
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import (
    read_table,
    read_tables,
    stream_parquet,
    stream_table,
)
from stockloop.streaming import feeds, live_loop, stores, totals, warehouse
from stockloop.streaming.runner import (
    commit_batches,
    commit_in_order,
    await_termination,
)
from tests import brute_force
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
from tests.comparing import assert_same_rows, pick, rows, run_sql, collect_sorted_tuples

# Arrival time column for each table. Timestamp ties are broken by the table order listed here.
ARRIVAL_TIME_COLUMNS = {
    "order_messages": "ts",
    "stock_overrides": "ts",
    "broker_messages": "received_at",
    "transaction_log": "logged_at",
}


class IncrementalStreamHarness:
    """Write input tables in batches and restart a streaming job for each batch."""

    def __init__(self, spark, data_dir, path, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.path = path
        self.folder = folder
        self.parts = 0

    def stream(self, name):
        return stream_table(self.spark, str(self.path), name)

    def add(self, name, records):
        self.parts += 1
        write_rows(
            self.path / f"{name}.parquet" / f"{self.parts}.parquet", name, records
        )

    def play(self, start_job, *table_names):
        """Run the job over three input batches, replaying the second to simulate crash recovery."""
        events = sorted(
            (
                (name, row)
                for name in table_names
                for row in read_rows(self.data_dir, name)
            ),
            key=lambda event: (
                event[1][ARRIVAL_TIME_COLUMNS[event[0]]],
                [*ARRIVAL_TIME_COLUMNS].index(event[0]),
                event[1]["seq"],
            ),
        )
        boundaries = [0, len(events) * 5 // 10, len(events) * 8 // 10, len(events)]
        for batch_id, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            for name in table_names:
                self.add(
                    name, [row for source, row in events[start:end] if source == name]
                )
            await_termination(start_job(*map(self.stream, table_names)))
            if batch_id == 1:
                self._forget_commit_of_batch(1)
                await_termination(start_job(*map(self.stream, table_names)))

    def _forget_commit_of_batch(self, batch_id):
        commit_files = [
            *Path(self.folder.root).glob(f"_checkpoints/*/commits/*{batch_id}*")
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()

    def check(self, actual, sql):
        expected = run_sql(self.data_dir, sql)
        assert expected
        assert_same_rows(actual, expected)

    def check_messages(self, actual, condition):
        columns = "seq, topic, payload"
        self.check(
            actual,
            f"WITH {MESSAGES_CTE} SELECT {columns} FROM messages WHERE {condition}",
        )


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path, folder):
    return IncrementalStreamHarness(spark, awkward_dir, tmp_path / "in", folder)


def build_expected_verdicts(reference):
    verdict_by_reason = {None: "accepted", "malformed": "malformed"}
    return [
        {
            "seq": row["seq"],
            "retail_id": row["retail_id"],
            "verdict": verdict_by_reason.get(row["reason"], "rejected"),
            "orders_raised": row["orders_raised"],
            "forward_topic": row["topic"] + ".validtxns" if row["accepted"] else None,
        }
        for row in reference.baskets
    ]


def test_checkout_in_one_batch(spark, data_dir):
    reference = brute_force.replay(data_dir, clock="received_at")
    assert_same_rows(
        live.store_checkout_stream(spark, data_dir), build_expected_verdicts(reference)
    )


def test_checkout(spark, awkward_dir, folder, arrivals):
    stock_df = read_table(spark, awkward_dir, "store_stock")

    def start_job(feed_df, messages_df):
        deliveries_df = orders.deliveries(messages_df, STOCK_COUNTED_AT)
        return stores.store_checkout(folder, feed_df, deliveries_df, stock_df)

    arrivals.play(start_job, "broker_messages", "order_messages")
    reference = brute_force.replay(awkward_dir, clock="received_at")
    assert_same_rows(folder.history("verdicts"), build_expected_verdicts(reference))
    assert_same_rows(
        folder.latest("store_stock"), pick(reference.items.values(), *stock_df.columns)
    )
    expected_sales = [
        {"value": row["payload"]} for row in reference.baskets if row["accepted"]
    ]
    assert_same_rows(folder.history("valid_sales"), expected_sales)
    requests = [
        json.loads(row.value) for row in folder.history("order_requests").collect()
    ]
    assert_same_rows(requests, pick(reference.orders, "retail_id", "upc", "quantity"))
    arrivals.check_messages(
        folder.history("rejects"), "feed = 'till' AND NOT well_formed"
    )


def test_checkout_uses_stock_override_committed_between_runs(spark, folder, arrivals):
    stock_df = table(spark, "store_stock", [item("A", 0)])
    arrivals.add("order_messages", [])
    for seq, stock_level in enumerate([1, 0, 5]):
        override_df = table(
            spark, "stock_overrides", [(seq, NOON, "s", "A", stock_level)]
        )
        stock_updates.set_stock(folder, stock_df, override_df)
        arrivals.add("broker_messages", [make_basket_message(seq, ("A", 1))])
        empty_deliveries_df = arrivals.stream("order_messages")
        feed_df = arrivals.stream("broker_messages")
        await_termination(
            stores.store_checkout(folder, feed_df, empty_deliveries_df, stock_df)
        )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_tuples(
            folder.history("verdicts"), "seq", "verdict"
        )
    ]
    assert verdicts == ["accepted", "rejected", "accepted"]
    assert collect_sorted_tuples(folder.latest("store_stock"), "stock_level") == [(4,)]


def test_concurrent_stock_override_is_not_overwritten(
    spark, folder, arrivals, monkeypatch
):
    stock_df = table(spark, "store_stock", [item("A", 10)])
    original_replay = stores.replay

    def replay_with_concurrent_override(current_stock_df, events_df):
        monkeypatch.undo()
        override_df = table(spark, "stock_overrides", [(0, NOON, "s", "A", 100)])
        stock_updates.set_stock(JobFolder(spark, folder.root), stock_df, override_df)
        return original_replay(current_stock_df, events_df)

    monkeypatch.setattr(stores, "replay", replay_with_concurrent_override)
    arrivals.add("order_messages", [])
    arrivals.add("broker_messages", [make_basket_message(1, ("A", 1))])
    streams = map(arrivals.stream, ["broker_messages", "order_messages"])
    await_termination(stores.store_checkout(folder, *streams, stock_df))
    assert collect_sorted_tuples(folder.latest("store_stock"), "stock_level") == [(99,)]
    assert folder.history("verdicts").count() == 1


def test_checkout_writes_only_changed_items_and_records_failed_deliveries(
    spark, folder, arrivals
):
    stock_df = table(spark, "store_stock", [item(f"p{i}", 10) for i in range(500)])
    for seq, (upc, quantity) in enumerate([("p1", 0), ("unknown", 0)]):
        arrivals.add("order_messages", [order(seq, "delivery", upc, quantity)])
        arrivals.add("broker_messages", [make_basket_message(seq, ("p1", 1))])
        streams = map(arrivals.stream, ["broker_messages", "order_messages"])
        await_termination(stores.store_checkout(folder, *streams, stock_df))
    (changes_path,) = Path(folder.root).glob("version=1/table=store_stock*")
    assert collect_sorted_tuples(
        spark.read.parquet(str(changes_path)), "upc", "stock_level"
    ) == [("p1", 8)]
    assert Counter(
        collect_sorted_tuples(folder.latest("store_stock"), "stock_level")
    ) == {(10,): 499, (8,): 1}
    failures = collect_sorted_tuples(
        folder.history("failed_deliveries"), "order_id", "reason"
    )
    assert failures == [("o0", "bad_quantity"), ("o1", "unlisted")]


def test_journal_in_one_batch(spark, sample_dir):
    _, expected = brute_force.journal(sample_dir)
    assert_same_rows(live.stock_journal_stream(spark, sample_dir), expected)


def test_journal(spark, awkward_dir, folder, arrivals):
    stock_df, commands_df = read_tables(
        spark, awkward_dir, "store_stock", "stock_overrides"
    )

    def start_job(feed_df, messages_df, overrides_df):
        deliveries_df = orders.deliveries(messages_df, STOCK_COUNTED_AT)
        return stores.stock_journal(
            folder, feed_df, deliveries_df, overrides_df, stock_df
        )

    arrivals.play(start_job, "broker_messages", "order_messages", "stock_overrides")
    reference, expected = brute_force.journal(awkward_dir)
    assert {row["failure"] for row in expected} == {None, "unlisted", "bad_quantity"}
    assert_same_rows(folder.history("journal"), expected)
    assert_same_rows(
        folder.latest("store_stock"), pick(reference.items.values(), *stock_df.columns)
    )
    matched_seqs = {row["seq"] for row in expected if row["kind"] == "override"}
    unmatched_df = commands_df.filter(~commands_df.seq.isin(matched_seqs))
    assert_same_rows(folder.history("unmatched_commands"), unmatched_df)


def test_deliveries(spark, awkward_dir, folder, arrivals):
    stock_df, messages_df = read_tables(
        spark, awkward_dir, "store_stock", "order_messages"
    )

    def start_job(stream_df):
        return stores.apply_deliveries(
            folder, orders.deliveries(stream_df, STOCK_COUNTED_AT), stock_df
        )

    arrivals.play(start_job, "order_messages")
    levels_sql = f"SELECT retail_id, upc, stock_level, in_restock FROM ({live.APPLY_DELIVERIES_SQL})"
    arrivals.check(folder.latest("store_stock"), levels_sql)
    failure_counts = Counter(
        row.reason for row in folder.history("failed_deliveries").collect()
    )
    applied_count = sum(row.deliveries for row in folder.history("receipts").collect())
    assert failure_counts.keys() == {"unlisted", "bad_quantity"}
    assert (
        applied_count + failure_counts.total()
        == orders.deliveries(messages_df, STOCK_COUNTED_AT).count()
    )


def test_archive(spark, folder, arrivals):
    arrivals.play(lambda df: feeds.archive_transactions(folder, df), "broker_messages")
    expected_sql = f"""
        WITH {MESSAGES_CTE} SELECT seq, txn_id, ts, business_day, city, shopping_list, total_cost
        FROM messages WHERE feed = 'valid' AND well_formed
    """
    arrivals.check(feeds.read_archived_log(folder), expected_sql)
    rejects_df = spark.read.parquet(folder.path("rejects"))
    arrivals.check_messages(rejects_df, "feed = 'valid' AND NOT well_formed")
    assert len([*Path(folder.path("transaction_log")).glob("business_day=*")]) == 3


def test_archive_preserves_sub_cent_and_out_of_range_amounts(spark, folder, arrivals):
    amounts = [(1.5, 2.25), (1.005, 1), (1e30, 1), (3, 0.125), (None, 1e11)]
    messages = [
        make_basket_message(seq, topic="town.s.validtxns")
        for seq in range(len(amounts))
    ]
    for message, (total, price) in zip(messages, amounts):
        amount_fields = {"total_cost": total, "shopping_list": [{"price": price}]}
        message["payload"] = json.dumps(json.loads(message["payload"]) | amount_fields)
    arrivals.add("broker_messages", messages)
    await_termination(
        feeds.archive_transactions(folder, arrivals.stream("broker_messages"))
    )
    archived_payloads = [
        payload
        for _, payload in collect_sorted_tuples(
            feeds.read_archived_log(folder), "seq", "stated_payload"
        )
    ]
    assert archived_payloads == [
        None,
        *(message["payload"] for message in messages[1:]),
    ]
    query_rows = collect_sorted_tuples(
        live.archive_transactions(spark, str(arrivals.path)), "seq", "total_cost"
    )
    assert [total for _, total in query_rows] == [total for total, _ in amounts]


def test_drain_processes_each_row_exactly_once(awkward_dir, folder, arrivals):
    arrivals.play(lambda df: feeds.drain_transactions(folder, df), "transaction_log")
    counts_by_trial = dict(
        collect_sorted_tuples(
            statistics.read_saved_statistics(folder), "trial_number", "transactions"
        )
    )
    assert counts_by_trial.keys() == {0, 1, 2}
    assert sum(counts_by_trial.values()) == len(
        read_rows(awkward_dir, "transaction_log")
    )


def test_preview(spark, folder, arrivals):
    arrivals.play(lambda df: feeds.preview_stream(folder, df), "broker_messages")
    arrivals.check(spark.read.parquet(folder.path("lines")), live.PREVIEW_STREAM_SQL)


def test_dedupe(folder, arrivals):
    arrivals.play(lambda df: feeds.dedupe_sales(folder, df), "broker_messages")
    arrivals.check(folder.history("passed"), live.STREAM_DEDUPE_SALES_SQL)
    dedupe_condition = f"seq IN (SELECT seq FROM ({live.STREAM_DEDUPE_SALES_SQL}))"
    arrivals.check_messages(folder.history("passed"), dedupe_condition)


def test_dedupe_does_not_reread_previous_output(folder, arrivals):
    arrivals.add("broker_messages", [make_basket_message(1)])
    await_termination(feeds.dedupe_sales(folder, arrivals.stream("broker_messages")))
    # Deliberately corrupt the output files so the job fails if it rereads them.
    for file in Path(folder.root).glob("version=0/table=passed/*.parquet"):
        file.write_bytes(b"no longer Parquet")
    arrivals.add(
        "broker_messages",
        [make_basket_message(1, at=NOON) | {"seq": 2}, make_basket_message(3)],
    )
    await_termination(feeds.dedupe_sales(folder, arrivals.stream("broker_messages")))
    assert collect_sorted_tuples(folder.latest("passed"), "txn_id") == [("t3",)]


def test_order_intake(spark, awkward_dir, folder, arrivals):
    stock_df = read_table(spark, awkward_dir, "warehouse_stock")
    arrivals.play(
        lambda df: warehouse.pending_orders(folder, orders.requests(df), stock_df),
        "order_messages",
    )
    for name, operator in [("order_log", "="), ("failed_requests", "<>")]:
        expected_sql = (
            f"FROM ({live.PENDING_ORDERS_SQL}) WHERE status {operator} 'queued'"
        )
        arrivals.check(folder.history(name), expected_sql)
    balances_sql = (
        f"SELECT upc, balance AS stock_level FROM ({RESERVE_WAREHOUSE_STOCK_SQL})"
    )
    arrivals.check(folder.latest("warehouse_stock"), balances_sql)


def test_warehouse_alerts(spark, awkward_dir, folder, arrivals):
    stock_df = read_table(spark, awkward_dir, "warehouse_stock")
    arrivals.play(
        lambda df: warehouse.warehouse_alerts(folder, orders.requests(df), stock_df),
        "order_messages",
    )
    arrivals.check(folder.history("alerts"), live.STREAM_WAREHOUSE_ALERTS_SQL)


def test_overdue_orders(folder, arrivals):
    arrivals.play(lambda df: warehouse.overdue_orders(folder, df), "order_messages")
    arrivals.check(folder.history("alerts"), live.STREAM_OVERDUE_ORDERS_SQL)


def test_delivery_deadline_has_microsecond_precision(folder, arrivals):
    deadline = NOON + timedelta(hours=72)

    def run_and_collect_alerts(*messages):
        arrivals.add("order_messages", [*messages])
        await_termination(
            warehouse.overdue_orders(folder, arrivals.stream("order_messages"))
        )
        return [
            order_id
            for (order_id,) in collect_sorted_tuples(
                folder.history("alerts"), "order_id"
            )
        ]

    assert (
        run_and_collect_alerts(order(0, "delivery", "A", 1, ts=NOON, order_id="o1"))
        == []
    )
    assert (
        run_and_collect_alerts(
            *(order(seq, "request", "A", 1, ts=NOON) for seq in (1, 2, 3))
        )
        == []
    )
    assert (
        run_and_collect_alerts(order(4, "delivery", "A", 1, ts=deadline, order_id="o2"))
        == []
    )
    overdue_ts = deadline + timedelta(microseconds=1)
    assert run_and_collect_alerts(
        order(5, "delivery", "A", 1, ts=overdue_ts, order_id="o3")
    ) == ["o3"]


def test_running_velocity(spark, folder, arrivals):
    arrivals.play(lambda df: totals.running_velocity(folder, df), "broker_messages")
    arrivals.check(folder.latest("velocity"), live.STREAMING_VELOCITY_SQL)
    rejects_df = spark.read.parquet(folder.path("rejects"))
    arrivals.check_messages(rejects_df, "feed = 'valid' AND NOT well_formed")


def test_daily_velocity(folder, arrivals):
    arrivals.play(lambda df: totals.daily_velocity(folder, df), "broker_messages")
    arrivals.check(
        folder.latest_partitions("daily_velocity"), live.STREAM_DAILY_VELOCITY_SQL
    )
    arrivals.check_messages(
        folder.history("rejects"), "feed = 'valid' AND NOT well_formed"
    )
    late_condition = "feed = 'valid' AND received_at > ts + INTERVAL 1 DAY"
    arrivals.check_messages(folder.history("late"), late_condition)


def test_feed_health(folder, arrivals):
    arrivals.play(lambda df: totals.feed_health(folder, df), "broker_messages")
    arrivals.check(folder.latest_partitions("health"), live.STREAM_FEED_HEALTH_SQL)


def test_sliding_revenue(folder, arrivals):
    arrivals.play(lambda df: totals.sliding_revenue(folder, df), "transaction_log")
    arrivals.check(
        folder.latest_partitions("period_totals"), live.STREAM_SLIDING_REVENUE_SQL
    )


def test_visits(folder, arrivals):
    arrivals.play(lambda df: totals.shopper_visits(folder, df), "transaction_log")
    arrivals.check(folder.latest_partitions("visits"), live.STREAM_SHOPPER_VISITS_SQL)


def test_late_purchase_merges_visit_sessions_across_midnight(folder, arrivals):
    def run_and_collect_visits(*minute_offsets):
        timestamps = [
            NOON + timedelta(hours=12, minutes=offset) for offset in minute_offsets
        ]
        arrivals.add(
            "transaction_log", [sale(0, ts=ts, client_id="c") for ts in timestamps]
        )
        await_termination(
            totals.shopper_visits(folder, arrivals.stream("transaction_log"))
        )
        return collect_sorted_tuples(folder.latest_partitions("visits"), "transactions")

    assert run_and_collect_visits(-20, 40) == [(1,), (1,)]
    assert run_and_collect_visits() == [(1,), (1,)]
    assert run_and_collect_visits(10) == [(3,)]
    assert run_and_collect_visits(-5000) == [(1,), (3,)]
    assert len([*Path(folder.root).glob("version=3/table=visits/day=*")]) == 1


@pytest.mark.parametrize(
    "job, name, counted",
    [
        (totals.sliding_revenue, "period_totals", 24),
        (totals.shopper_visits, "visits", 6),
    ],
)
def test_job_handles_extreme_event_timestamps(folder, arrivals, job, name, counted):
    timestamps = [NOON.replace(year=year) for year in (1, 2024, 9999)]
    for _ in range(2):
        arrivals.add(
            "transaction_log", [sale(0, ts=ts, client_id="c") for ts in timestamps]
        )
        await_termination(job(folder, arrivals.stream("transaction_log")))
    assert (
        sum(row.transactions for row in folder.latest_partitions(name).collect())
        == counted
    )


def test_outbox_messages_are_relayed_exactly_once(spark, awkward_dir, folder, tmp_path):
    input_dfs = read_tables(spark, awkward_dir, "order_messages", "warehouse_stock")
    for _ in range(2):
        dispatch.dispatch_orders(folder, *input_dfs)
        await_termination(
            feeds.relay_outbox(folder, "dispatched", str(tmp_path / "feed"))
        )
    received_df = decode_orders(
        spark.read.parquet(str(tmp_path / "feed"), recursiveFileLookup=True)
    )
    expected_sql = (
        f"SELECT * EXCLUDE (topic), 'delivery' AS kind FROM ({DISPATCH_ORDERS_SQL})"
    )
    assert_same_rows(received_df, run_sql(awkward_dir, expected_sql))


def test_failed_batch_raises_and_is_retried_on_restart(folder, arrivals):
    def fail_batch(batch_df):
        raise OSError("storage is away")

    arrivals.add("order_messages", [order(1, "request", "A", 1)])
    stream_df = arrivals.stream("order_messages")
    with pytest.raises(StreamingQueryException, match="storage is away"):
        await_termination([commit_batches(stream_df, folder, fail_batch)])
    await_termination(
        [commit_batches(stream_df, folder, lambda batch_df: {"seen": batch_df})]
    )
    assert collect_sorted_tuples(folder.history("seen"), "seq") == [(1,)]


def test_partially_processed_backlog_resumes_with_different_batch_limit(
    folder, arrivals
):
    def fail_on_third_day(batch_df):
        if batch_df.first().seq == 2:
            raise OSError("storage is away")
        return {"seen": batch_df}

    daily_orders = [
        order(n, "request", "A", 1, ts=NOON + timedelta(days=n)) for n in (3, 0, 2, 1)
    ]
    arrivals.add("order_messages", daily_orders)
    stream_df = arrivals.stream("order_messages")
    with pytest.raises(StreamingQueryException, match="storage is away"):
        await_termination(
            [commit_in_order(stream_df, "ts", folder, fail_on_third_day, batch_limit=1)]
        )
    await_termination(
        [commit_in_order(stream_df, "ts", folder, lambda batch_df: {"seen": batch_df})]
    )
    assert collect_sorted_tuples(folder.history("seen"), "seq") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert len(folder.versions()) == 3


def test_ordered_job_rejects_source_with_max_files_per_trigger(
    spark, awkward_dir, folder
):
    rate_limited_df = stream_parquet(
        spark, f"{awkward_dir}/order_messages.parquet", ORDER_MESSAGES_SCHEMA, 1
    )
    with pytest.raises(ValueError, match="depends on order"):
        warehouse.overdue_orders(folder, rate_limited_df)


def test_live_loop_matches_nightly_cycle_simulation(spark, awkward_dir):
    _, expected = brute_force.simulate_nightly_cycle(
        awkward_dir,
        clock="received_at",
        accepts=lambda request: request["quantity"] != 0,
    )
    report = rows(live.live_replenishment_loop(spark, awkward_dir))
    assert_same_rows(report, pick(expected, *expected[0].keys() - {"closing_units"}))
    assert all(row["archived"] == row["accepted"] for row in report)
    assert all(row["orders_dispatched"] == row["orders_queued"] for row in report)
    assert sum(row["orders_dispatched"] for row in report) > 0


def test_single_partition_day_is_repartitioned_for_parallel_decoding(spark):
    feed_df = table(
        spark, "broker_messages", [make_basket_message(seq) for seq in range(200)]
    ).coalesce(1)
    partitioned_df = live_loop._partition_by_arrival_day(feed_df)
    assert_same_rows(partitioned_df.select(*feed_df.columns), feed_df)
    num_partitions = partitioned_df.select(F.spark_partition_id()).distinct().count()
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)


def test_stock_is_compacted_when_changes_exceed_snapshot_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("stockloop.sources.job_folder.CHANGE_BYTES", 0)
    for stock_level in range(5):
        stock_df = table(
            spark, "store_stock", [item(f"p{i}", stock_level) for i in range(50)]
        )
        folder.commit(
            folder.changes("stock", folder.latest("stock", stock_df), stock_df, ["upc"])
        )
    assert collect_sorted_tuples(folder.latest("stock"), "stock_level") == [(4,)] * 50
    assert 1 < len([*Path(folder.root).glob("*/table=stock")]) < 5
