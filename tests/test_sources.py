import gzip
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockloop.queries import records
from stockloop.session import scratch_path, shared_folder
from stockloop.sources import broker, job_folder, transaction_files, web_files
from stockloop.sources.broker import Subscription
from stockloop.sources.job_folder import JobFolder, Partitioned
from stockloop.sources.tables import read_table
from stockloop.streaming.runner import append_rows, await_termination
from tests.building import make_basket_message, read_rows, table, write_rows
from tests.comparing import assert_same_rows, pick, collect_sorted_tuples

SALE_FIELDS = ("txn_id", "ts", "client_id", "shopping_list", "total_cost")


def test_versions_are_ordered_numerically(spark, folder):
    assert folder.latest("t") is None and folder.history("t") is None
    folder.commit({"t": spark.range(1)})
    Path(folder.path("version=0")).rename(folder.path("version=9"))
    folder = JobFolder(spark, folder.root)
    folder.commit({"t": spark.range(5, 7)})
    folder.commit({"other": spark.range(1)})
    assert collect_sorted_tuples(folder.latest("t")) == [(5,), (6,)]
    assert collect_sorted_tuples(folder.history("t")) == [(0,), (5,), (6,)]


def test_failed_commit_publishes_no_tables(spark, folder):
    folder.commit({"t": spark.range(1)})
    failing_df = spark.range(3).select(F.raise_error("stopped").cast("int").alias("id"))
    with pytest.raises(PySparkException, match="stopped"):
        folder.commit({"t": spark.range(3), "failing": failing_df})
    assert collect_sorted_tuples(folder.history("t")) == [
        (0,)
    ] and folder.versions() == [0]


def test_conflicting_commit_does_not_overwrite_existing_version(
    spark, folder, monkeypatch
):
    folder.commit({"t": spark.range(1)})
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(folder, "versions", list)
        folder.commit({"t": spark.range(3)})
    assert collect_sorted_tuples(folder.latest("t")) == [(0,)]


def test_commit_batch_is_idempotent_per_writer(spark, folder):
    def commit(writer_id, batch_id):
        return folder.commit_batch(writer_id, batch_id, lambda: {"t": spark.range(1)})

    folder.commit({"t": spark.range(1)})
    assert commit("a", 0) and commit("b", 0)
    assert not commit("a", 0)
    assert commit("a", 1) and folder.history("t").count() == 4


def test_partitions_are_overwritten_or_cleared_independently(spark, folder):
    def commit_and_read(rows, replaces=()):
        df = table(spark, "value string, day date", rows)
        folder.commit({"t": Partitioned(df, "day", replaces)})
        return collect_sorted_tuples(folder.latest_partitions("t"))

    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    assert commit_and_read([]) == []
    commit_and_read([("a", day1), ("b", day2), ("c", day3)])
    assert commit_and_read([("d", day2)], replaces=[day3]) == [("a", day1), ("d", day2)]


def test_changes_are_merged_on_read_and_compacted_periodically(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(job_folder, "CHANGE_SETS", 2)
    expected = {"a": 0, "b": 0}
    initial_df = table(spark, "key string, value int", [*expected.items()])
    for value, key in enumerate("abbca", 1):
        updates_df = table(spark, "key string, value int", [(key, value)])
        folder.commit(
            folder.changes("t", folder.latest("t", initial_df), updates_df, ["key"])
        )
        expected[key] = value
        assert collect_sorted_tuples(folder.latest("t")) == [*expected.items()]
    snapshot_versions = {
        path.parent.name for path in Path(folder.root).glob("*/table=t")
    }
    assert snapshot_versions == {"version=0", "version=3"}


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = scratch_path(spark, "x")
    second_path = scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("layout", transaction_files.LAYOUTS)
def test_json_files_round_trip(spark, awkward_dir, tmp_path, configure, layout):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    log_df = read_table(spark, awkward_dir, "transaction_log")
    path = str(tmp_path / "sales")
    transaction_files.write_transactions(log_df.coalesce(1), path, layout)
    actual_df = transaction_files.read_transactions(spark, path, layout)
    assert_same_rows(actual_df, log_df.select(*SALE_FIELDS))
    if layout == "array":
        row_counts = [
            len(json.loads(file.read_bytes())) for file in Path(path).glob("part-*")
        ]
        assert max(row_counts) == 300 and sum(row_counts) == log_df.count()


def test_published_payloads_round_trip(spark, data_dir):
    parsed_sales = []
    for row in records.publish_transactions(spark, data_dir).collect():
        sale = json.loads(row.payload, parse_float=Decimal)
        ts = sale["date"] and datetime.fromisoformat(sale["date"])
        parsed_sales.append(sale | {"seq": row.seq, "ts": ts})
    rows_by_seq = {row["seq"]: row for row in read_rows(data_dir, "transaction_log")}
    assert_same_rows(parsed_sales, pick(rows_by_seq.values(), "seq", *SALE_FIELDS))


def test_web_file_readers_match_source_tables(spark, awkward_dir, tmp_path):
    captures, pages = read_rows(awkward_dir, "shop_captures"), read_rows(
        awkward_dir, "store_pages"
    )
    pages = [page for page in pages if page["file_name"].isascii()]
    for capture in captures:
        (tmp_path / capture["file_path"]).parent.mkdir()
        (tmp_path / capture["file_path"]).write_bytes(capture["body"].encode())
    for page in pages:
        (tmp_path / page["file_name"]).write_bytes(page["body"])

    relative_path = F.substring_index("file_path", "/", -2)
    captures_df = web_files.read_captures(spark, str(tmp_path)).withColumn(
        "file_path", relative_path
    )
    assert_same_rows(captures_df, captures)
    assert_same_rows(web_files.read_pages(spark, str(tmp_path)), pages)


@pytest.mark.parametrize(
    "subscription, expected, options",
    [
        (Subscription("a.1"), [0], {"subscribe": "a.1"}),
        (Subscription(["a.1", "b.1"]), [0, 2], {"subscribe": "a.1,b.1"}),
        (Subscription(pattern=r"a\.\d|x"), [0, 1], {"subscribePattern": r"a\.\d|x"}),
    ],
)
def test_subscriptions(spark, folder, tmp_path, subscription, expected, options):
    topics = ["a.1", "a.2", "b.1", "a.1.validtxns"]
    messages = [
        make_basket_message(seq, topic=topic) for seq, topic in enumerate(topics)
    ]
    write_rows(tmp_path / "feed.parquet", "broker_messages", messages)
    feed_df = broker.read_messages(spark, str(tmp_path / "feed.parquet"), subscription)
    await_termination([append_rows(feed_df, folder, "got")])
    assert collect_sorted_tuples(spark.read.parquet(folder.path("got")), "seq") == [
        (seq,) for seq in expected
    ]
    assert subscription.kafka_options() == options


@pytest.mark.parametrize("arguments", [{}, {"topics": "a.1", "pattern": "a.*"}])
def test_subscription_requires_exactly_one_of_topics_or_pattern(arguments):
    with pytest.raises(ValueError):
        Subscription(**arguments)


def test_kafka_seq_is_unique_and_ordered_within_partition(spark):
    schema = (
        "topic string, partition int, offset bigint, value binary, timestamp timestamp"
    )
    kafka_records = [
        ("a.1", partition, offset, "é".encode())
        for offset in (0, 1, 2**40)
        for partition in (0, 1)
    ]
    feed_rows = broker.kafka_to_feed(table(spark, schema, kafka_records)).collect()
    seqs = [row.seq for row in feed_rows]
    assert (
        len(set(seqs)) == 6
        and seqs[::2] == sorted(seqs[::2])
        and feed_rows[0].payload == "é"
    )


@pytest.mark.parametrize("layout", transaction_files.LAYOUTS)
def test_gzip_json_files_round_trip_at_under_half_size(
    spark, awkward_dir, tmp_path, layout
):
    log_df = read_table(spark, awkward_dir, "transaction_log")
    path = str(tmp_path / "sales")
    transaction_files.write_transactions(log_df, path, layout, compression="gzip")
    actual_df = transaction_files.read_transactions(spark, path, layout)
    assert_same_rows(actual_df, log_df.select(*SALE_FIELDS))
    gzip_parts = [file.read_bytes() for file in Path(path).glob("part-*")]
    assert 2 * sum(map(len, gzip_parts)) < sum(
        len(gzip.decompress(file)) for file in gzip_parts
    )
