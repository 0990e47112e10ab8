"""Customer master data, RFM scoring and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.functions.text import parse_flag
from stockloop.functions.times import day_of, week_of
from stockloop.operators.ordered import with_running_totals
from stockloop.operators.transactions import deduplicate_transactions
from stockloop.session import checkpoint

_SCORE_LEVELS = 5


def cast_shopper_columns(shoppers: DataFrame) -> DataFrame:
    """Cast the customer master's ``loyalty_card`` to boolean; unparseable values become null."""
    return shoppers.withColumn(
        "loyalty_card", parse_flag(F.col("loyalty_card").cast("string"))
    )


def shopper_rfm(log: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 for recency, frequency and spend, using deduplicated sales.

    A score is the value's quintile among all customers, and ties get the same score.
    Only distinct values are ranked, and customers are then compared with the few cut points.
    """
    clients = checkpoint(
        _get_purchases(log)
        .groupBy("client_id")
        .agg(
            F.max(day_of("ts")).alias("last_day"),
            F.count("*").alias("frequency"),
            total("total_cost").alias("spend"),
        )
    )
    measures = {
        "r_score": F.unix_date("last_day"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    values = clients.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "value")
    )
    ranked = with_running_totals(
        values.groupBy("measure", "value").count(),
        ["value"],
        ["measure"],
        reached=F.col("count"),
    ).withColumn("clients", clients.agg(F.count("*")).scalar())
    cut_points = ranked.groupBy(
        "measure",
        F.expr(f"1 + {_SCORE_LEVELS} * (reached - count) div clients").alias("score"),
    ).agg(F.min("value").alias("lowest"))

    def compute_score(measure_index: int, value: Column) -> Column:
        cuts_met = F.filter(
            "cuts", lambda cut: (cut.measure == measure_index) & (cut.lowest <= value)
        )
        return F.array_max(cuts_met["score"]).cast("int")

    return clients.withColumns(
        {
            "cuts": cut_points.agg(
                F.collect_list(F.struct("measure", "score", "lowest"))
            ).scalar(),
            "today": clients.agg(F.max("last_day")).scalar(),
        }
    ).select(
        "client_id",
        F.datediff("today", "last_day").alias("recency_days"),
        "frequency",
        "spend",
        *(
            compute_score(index, measures[name]).alias(name)
            for index, name in enumerate(measures)
        ),
    )


def compute_loyalty_retention(log: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Compute weekly retention and spend by cohort week and loyalty ``card`` status."""
    weekly_spend = (
        _get_purchases(log)
        .groupBy("client_id", week_of("ts").alias("week"))
        .agg(total("total_cost").alias("spend"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_id")))
    )
    has_card = F.col("loyalty_card")
    cohorts = (
        weekly_spend.join(cast_shopper_columns(shoppers), "client_id", "left")
        .groupBy(
            F.when(has_card, "yes")
            .when(~has_card, "no")
            .otherwise("unknown")
            .alias("card"),
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_clients"), F.sum("spend").alias("spend"))
    )
    cohort_size = F.max("active_clients").over(
        Window.partitionBy("card", "cohort_week")
    )
    return cohorts.select(
        "card",
        "cohort_week",
        "week_no",
        "active_clients",
        (F.col("active_clients") / cohort_size).alias("retention"),
        "spend",
    )


def _get_purchases(log: DataFrame) -> DataFrame:
    return deduplicate_transactions(log).dropna(subset=["client_id", "ts"])
