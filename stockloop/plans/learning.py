"""Jobs that train and save a model, score with the saved copy and report evaluation metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.times import timestamp_ntz_literal
from stockloop.models import (
    delivery_time,
    demand_forecast,
    lapse_risk,
    recommendations,
    segments,
)
from stockloop.models.holdout import Period
from stockloop.operators.demand import daily_units
from stockloop.operators.orders import compute_order_lead_times
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder

HOLDOUT_DAYS = 7


def forecast_demand(
    folder: JobFolder, log: DataFrame, products: DataFrame, held_out: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on the log's earlier days and return forecast and actual units for the holdout period.

    Commits ``demand_model``, ``demand_forecasts`` and ``demand_errors``.
    """
    training, test = Period.whole(log).split(held_out)
    folder.commit({"demand_model": demand_forecast.fit(training, products)})
    actual = daily_units(test.log).withColumnRenamed("units", "actual_units")
    forecasts = checkpoint(
        demand_forecast.forecast(folder.latest("demand_model"), test.days)
        .join(actual, ["upc", "business_day"], "left")
        .fillna(0, "actual_units")
        .select(
            "upc", "business_day", "actual_units", "baseline_units", "forecast_units"
        )
    )

    def sum_squared_errors(name: str) -> Column:
        return F.sum(F.pow(F.col(f"{name}_units") - F.col("actual_units"), 2))

    errors = forecasts.agg(
        *(sum_squared_errors(name).alias(name) for name in ("forecast", "baseline"))
    )
    folder.commit({"demand_forecasts": forecasts, "demand_errors": errors})
    return forecasts


def model_delivery_times(
    folder: JobFolder, messages: DataFrame, warehouse: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and score those requested at or after it.

    Commits ``delivery_model`` and ``delivery_errors``; the baseline always predicts the median.
    """
    orders = checkpoint(compute_order_lead_times(messages))
    training = orders.filter(
        F.col("wait").isNotNull()
        & (F.col("delivered_at") < timestamp_ntz_literal(cutoff))
    )
    folder.commit({"delivery_model": delivery_time.fit(training, warehouse)})

    test = orders.filter(F.col("requested_at") >= timestamp_ntz_literal(cutoff))
    scored = checkpoint(
        delivery_time.predict(folder.latest("delivery_model"), test, warehouse).select(
            "order_id", F.col("wait").alias("actual_hours"), "predicted_hours"
        )
    )
    median = training.agg(F.percentile_approx("wait", 0.5)).scalar()
    errors = scored.withColumn("median", median).agg(
        F.avg(F.abs(F.col("predicted_hours") - F.col("actual_hours"))).alias("model"),
        F.avg(F.abs(F.col("median") - F.col("actual_hours"))).alias("baseline"),
    )
    folder.commit({"delivery_errors": errors})
    return scored


def score_lapse_risk(
    folder: JobFolder,
    log: DataFrame,
    shoppers: DataFrame,
    held_out: int = lapse_risk.HORIZON_DAYS,
) -> DataFrame:
    """Score training-period customers for lapse risk, labelled by inactivity in the holdout period.

    Commits ``lapse_model`` and ``lapse_quality``, which contains the holdout ``auc``.
    """
    training, test = Period.whole(log).split(held_out)
    folder.commit({"lapse_model": lapse_risk.fit(training, shoppers)})
    labelled = lapse_risk.with_lapse_label(
        lapse_risk.build_customer_features(training, shoppers), test
    )
    scored = checkpoint(lapse_risk.score(folder.latest("lapse_model"), labelled))
    auc = F.lit(lapse_risk.compute_roc_auc(scored)).alias("auc")
    folder.commit({"lapse_quality": scored.agg(F.count("*").alias("clients"), auc)})
    return scored


def segment_shoppers(
    folder: JobFolder, log: DataFrame, products: DataFrame
) -> DataFrame:
    """Assign each customer to a segment and commit segment sizes and profiles as ``segments``."""
    assigned = segments.assign_segments(segments.build_category_profiles(log, products))
    folder.commit({"segments": segments.build_segment_profiles(assigned, products)})
    return segments.with_distances(assigned, folder.latest("segments"))


def recommend_products(
    folder: JobFolder, log: DataFrame, held_out: int = HOLDOUT_DAYS
) -> DataFrame:
    """Recommend products from the training period, flagging holdout purchases as a ``hit``.

    Commits ``recommendation_model`` and ``recommendation_hits``. The baseline recommends the most
    popular products to every customer.
    """
    training, test = Period.whole(log).split(held_out)
    store_purchases = checkpoint(recommendations.purchases(training.log, ["retail_id"]))
    customer_purchases = checkpoint(
        recommendations.aggregate_across_stores(store_purchases)
    )
    folder.commit(
        {
            "recommendation_model": recommendations.fit(
                store_purchases, customer_purchases
            )
        }
    )
    model = folder.latest("recommendation_model")
    test_purchases = checkpoint(recommendations.purchases(test.log))

    def with_hit_flag(df: DataFrame) -> DataFrame:
        is_hit = F.coalesce(F.array_contains("bought", F.col("upc")), F.lit(False))
        return df.join(test_purchases, "client_id", "left").select(
            *df.columns, is_hit.alias("hit")
        )

    predictions = checkpoint(
        with_hit_flag(
            recommendations.recommend(model, store_purchases, customer_purchases)
        )
    )
    baseline = with_hit_flag(
        recommendations.recommend_most_popular(model, customer_purchases)
    )
    hits = predictions.agg(F.count_if("hit").alias("model")).withColumn(
        "baseline", baseline.agg(F.count_if("hit")).scalar()
    )
    folder.commit({"recommendation_hits": hits})
    return predictions
