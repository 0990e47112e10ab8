import inspect
from datetime import timedelta

import pytest

from stockloop.cli import JOBS, main
from stockloop.queries import live
from stockloop.queries.sales import SALES_VELOCITY_SQL
from stockloop.sources.job_folder import JobFolder
from stockloop.streaming.feeds import read_archived_log
from tests.building import NOON, make_basket_message, item, order, read_rows, write_rows
from tests.comparing import assert_same_rows, rows, run_sql, collect_sorted_tuples


@pytest.mark.parametrize("name", JOBS)
def test_command_arguments_match_job_signature(name):
    job = JOBS[name]
    inspect.signature(job.run).bind("folder", *job.inputs, **dict.fromkeys(job.options))


def test_report_is_written_as_parquet(spark, awkward_dir, tmp_path):
    main(
        ["report", "sales_velocity", "--data", awkward_dir, "--out", f"{tmp_path}/out"]
    )
    result = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(result, run_sql(awkward_dir, SALES_VELOCITY_SQL))


def test_raw_file_ingestion_feeds_downstream_job(spark, awkward_dir, tmp_path):
    capture = read_rows(awkward_dir, "shop_captures")[4]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "dry goods.har").write_text(capture["body"])
    out_dir = f"{tmp_path}/master"

    main(
        [
            "build-catalogue",
            "--table",
            f"shop_captures={tmp_path}/crawl",
            "--out",
            out_dir,
        ]
    )
    args = [
        "--data",
        awkward_dir,
        "--table",
        f"products={out_dir}",
        "--out",
        out_dir,
        "--scale",
        "3",
    ]
    main(["build-warehouse-inventory", *args])
    stock = JobFolder(spark, out_dir).latest("warehouse_stock")
    assert set(collect_sorted_tuples(stock, "category", "stock_level")) == {
        ("dry goods", 21)
    }


@pytest.mark.parametrize(
    "command, choice, tables",
    [
        ("store-checkout", "--topics town.s", ["verdicts", "failed_deliveries"]),
        ("stock-journal", r"--pattern town\..*", ["journal"]),
        ("pending-orders", "--topics town.s", ["order_log"]),
        ("archive-transactions", "--topics town.s", []),
        ("archive-transactions", r"--pattern town\.\w", []),
    ],
)
def test_topic_filters_select_same_stores_in_every_job(
    folder, tmp_path, command, choice, tables
):
    for city, store in ("town", "s"), ("village", "t"):
        till_topic, store_key = f"{city}.{store}", {"retail_id": store}
        for name, records in {
            "stores": [store_key | {"city": city}],
            "store_stock": [item("A", 9, **store_key)],
            "warehouse_stock": [item(store, 9)],
            "stock_overrides": [{"seq": ord(store), "ts": NOON}],
            "broker_messages": [
                make_basket_message(1, topic=till_topic),
                make_basket_message(2, topic=f"{till_topic}.validtxns"),
            ],
            "order_messages": [
                order(3, kind, store, 1, **store_key)
                for kind in ("request", "delivery")
            ],
        }.items():
            write_rows(tmp_path / f"{name}.parquet" / f"{store}.parquet", name, records)
    main([command, "--data", str(tmp_path), "--out", folder.root, *choice.split()])
    for output in (
        map(folder.history, tables) if tables else [read_archived_log(folder)]
    ):
        assert set(collect_sorted_tuples(output, "retail_id")) == {("s",)}
    if command == "stock-journal":
        assert collect_sorted_tuples(folder.latest("store_stock"), "stock_level") == [
            (9,),
            (100,),
        ]


@pytest.fixture
def backlog_dir(awkward_dir, tmp_path):
    """Write a week of messages in time-overlapping files, with a different file count per table."""
    table_names = [
        "store_stock",
        "warehouse_stock",
        "broker_messages",
        "order_messages",
    ]
    for num_files, name in enumerate(table_names, 1):
        records = [
            r
            for r in read_rows(awkward_dir, name)
            if r.get("ts", NOON) > NOON - timedelta(1)
        ]
        for part in range(num_files):
            write_rows(
                tmp_path / f"{name}.parquet" / f"{part}.parquet",
                name,
                records[part::num_files],
            )
    return str(tmp_path)


@pytest.mark.parametrize(
    "command, written, report",
    [
        ("store-checkout --since 2024-02-15", "verdicts", live.store_checkout_stream),
        ("dedupe-sales", "passed", live.stream_dedupe_sales),
        ("overdue-orders", "alerts", live.stream_overdue_orders),
        ("warehouse-alerts", "alerts", live.stream_warehouse_alerts),
    ],
)
def test_batch_limit_does_not_change_results(
    spark, backlog_dir, folder, command, written, report
):
    main(
        [
            *command.split(),
            "--data",
            backlog_dir,
            "--out",
            folder.root,
            "--batch-limit",
            "1",
        ]
    )
    expected = rows(report(spark, backlog_dir))
    assert expected and len(folder.versions()) > 3
    assert_same_rows(expected, folder.history(written).select(*expected[0]))


def test_batch_limit_splits_backlog_into_micro_batches(awkward_dir, folder):
    main(
        [
            "running-velocity",
            "--data",
            awkward_dir,
            "--out",
            folder.root,
            "--batch-limit",
            "1",
        ]
    )
    assert len(folder.versions()) == 3
    assert_same_rows(
        folder.latest("velocity"), run_sql(awkward_dir, live.STREAMING_VELOCITY_SQL)
    )


def test_replenishment_runs_end_to_end_through_shared_message_directory(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    bus_dir = tmp_path / "bus"
    for name, records in [
        ("store_stock", [item("A", 4)]),
        ("warehouse_stock", [item("A", 400)]),
        ("broker_messages", [make_basket_message(1, ("A", 3))]),
    ]:
        write_rows(data_dir / f"{name}.parquet", name, records)
    input_args = f"--data {data_dir} --table order_messages={bus_dir}"
    checkout_command = f"store-checkout {input_args} --out {tmp_path}/checkout"
    commands = [
        checkout_command,
        f"relay-outbox --out {tmp_path}/checkout --outbox valid_sales --to {bus_dir}",
        f"relay-outbox --out {tmp_path}/checkout --outbox order_requests --to {bus_dir}",
        f"archive-transactions --table broker_messages={bus_dir} --out {tmp_path}/archive",
        f"pending-orders {input_args} --out {tmp_path}/intake",
        f"""daily-close --out {tmp_path}/close --table warehouse_stock={tmp_path}/intake
            --table transaction_log={tmp_path}/archive/transaction_log
            --table order_messages={tmp_path}/intake/version=*/table=order_log""",
        f"relay-outbox --out {tmp_path}/close --outbox dispatched --to {bus_dir}",
        checkout_command,
    ]
    for command in commands:
        main(command.split())

    store_stock = JobFolder(spark, f"{tmp_path}/checkout").latest("store_stock")
    warehouse_stock = JobFolder(spark, f"{tmp_path}/close").latest("warehouse_stock")
    assert collect_sorted_tuples(store_stock, "stock_level", "in_restock") == [
        (5, False)
    ]
    assert collect_sorted_tuples(warehouse_stock, "stock_level", "rop") == [(396, 3.0)]


def test_missing_input_error_includes_table_name(spark, folder, capsys):
    with pytest.raises(SystemExit):
        main(["daily-close", "--out", folder.root])
    assert "no location for table transaction_log" in capsys.readouterr().err
