"""Check the physical plan properties that reports need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from stockloop.cli import discover_reports
from stockloop.operators.joins import join_aggregate
from stockloop.operators.messages import decode_till_messages
from stockloop.operators.ordered import with_row_number
from stockloop.operators.orders import deliveries
from stockloop.operators.settlement.events import to_basket_events, union_deliveries
from stockloop.queries.common import STOCK_COUNTED_AT
from stockloop.sources.tables import read_tables

REPORTS = discover_reports()


@pytest.fixture
def plan(spark, awkward_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(report):
        df = REPORTS[report](spark, awkward_dir) if isinstance(report, str) else report
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_velocity_prunes_nested_columns_and_shuffles_once(plan):
    plan_text = plan("sales_velocity")
    assert (
        "ReadSchema: struct<shopping_list:array<struct<upc:string,quantity:bigint>>>"
        in plan_text
    )
    assert plan_text.count("Exchange") == 1 and "partial_sum" in plan_text


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("best_customers_by_store"))


def test_events_are_parsed_once_without_shuffle(spark, awkward_dir, plan):
    feed, messages = read_tables(
        spark, awkward_dir, "broker_messages", "order_messages"
    )
    deliveries_df = deliveries(messages, STOCK_COUNTED_AT)
    plan_text = plan(
        union_deliveries(to_basket_events(decode_till_messages(feed)), deliveries_df)
    )
    assert plan_text.count("from_json") == 1 and "Exchange" not in plan_text
    assert re.search(
        r"PushedFilters: .*EqualTo\(kind,delivery\), GreaterThanOrEqual\(ts", plan_text
    )


def test_settle_baskets_skips_stock_level_computation(plan):
    assert not re.search("from_json|Window|InArrow", plan("settle_baskets"))


def test_routing_single_file_does_not_shuffle(spark, sample_dir, plan):
    assert "Exchange" not in plan(REPORTS["route_topics"](spark, sample_dir))


def test_skew_join_optimization_is_forced_unless_disabled(
    spark, awkward_dir, configure
):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    configure({conf_key: "false"})
    for expected in "false", "true":
        read_tables(spark, awkward_dir, "stores")
        assert spark.conf.get(conf_key) == expected
        spark.conf.unset(conf_key)


@pytest.mark.parametrize(
    "name",
    [
        "abc_xyz_classes",
        "allocate_scarce_stock",
        "assign_upc",
        "bullwhip_ratio",
        "days_of_cover",
        "find_stock_item",
        "product_pairs",
        "rolling_velocity",
        "sales_anomalies",
        "shopper_rfm",
        "store_assortment",
        "store_transfers",
        "turnout_profile",
    ],
)
def test_grids_and_global_aggregates_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan(name)
    )


def get_max_partition_share(df):
    partition_sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def half_on_one_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(80_000, numPartitions=8)
    return df.select(key.alias("key"), F.xxhash64("id").alias("x"))


def test_row_number_spreads_hot_key_across_partitions(half_on_one_key):
    ranked = with_row_number(half_on_one_key, "rank", ["x"], by=["key"]).where(
        "rank > 0"
    )
    assert (
        get_max_partition_share(ranked.withColumn("task", F.spark_partition_id()))
        < 0.25
    )


def test_join_aggregate_spreads_hot_key_across_partitions(half_on_one_key):
    joined = join_aggregate(
        half_on_one_key, half_on_one_key.groupBy("key").count(), ["key"]
    )
    with_partition_id = joined.where("x <> count").withColumn(
        "task", F.spark_partition_id()
    )
    assert get_max_partition_share(with_partition_id) < 0.25
