"""Predict customer lapse (churn) risk with logistic regression on purchase history.

The training period is split again by time: features come from the earlier part, and the label is
whether the customer had no transactions in the later part.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.times import day_literal
from stockloop.models import UNBOUNDED_MAX_ITER
from stockloop.models.holdout import Period
from stockloop.operators.shoppers import cast_shopper_columns
from stockloop.session import checkpoint

HORIZON_DAYS = 14
FEATURES = ("basket_rate", "day_rate", "absence", "tenure", "has_card")


def build_customer_features(period: Period, shoppers: DataFrame) -> DataFrame:
    """Compute each customer's ``baskets`` count and ``FEATURES``, normalized for period length."""
    num_days = (period.days[-1] - period.days[0]).days + 1 if period.days else 1
    as_of_date = day_literal(max(period.days, default=None))
    customer_stats = (
        period.log.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count_distinct("txn_id").alias("baskets"),
            F.size(F.collect_set("business_day")).alias("days"),
            F.datediff(as_of_date, F.max("business_day")).alias("since_last"),
            F.datediff(as_of_date, F.min("business_day")).alias("since_first"),
        )
    )
    features = {
        "basket_rate": F.ln(F.col("baskets") / num_days),
        "day_rate": F.ln(F.col("days") / num_days),
        "absence": F.col("since_last") / num_days,
        "tenure": F.col("since_first") / num_days,
        "has_card": F.coalesce(F.col("loyalty_card").cast("double"), F.lit(0.0)),
    }
    return customer_stats.join(
        cast_shopper_columns(shoppers), "client_id", "left"
    ).select("client_id", "baskets", *(features[name].alias(name) for name in FEATURES))


def with_lapse_label(customers: DataFrame, label_period: Period) -> DataFrame:
    """Add a ``lapsed`` flag, true for customers with no transactions in ``label_period``."""
    retained = (
        label_period.log.select("client_id")
        .distinct()
        .withColumn("lapsed", F.lit(False))
    )
    return customers.join(retained, "client_id", "left").fillna(True, "lapsed")


def fit(
    history: Period, shoppers: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Fit the model and return one row with the ``intercept`` and log-odds feature coefficients.

    The label window is ``horizon_days`` long, capped at half of the days in ``history``.
    """
    feature_period, label_period = history.split(
        min(horizon_days, len(history.days) // 2)
    )
    examples = with_lapse_label(
        build_customer_features(feature_period, shoppers), label_period
    ).select(
        F.array(*FEATURES).alias("features"), F.col("lapsed").cast("int").alias("label")
    )
    # A weak, balanced prior keeps the fit well defined for empty or single-class training data.
    one_row = shoppers.sparkSession.range(1, numPartitions=1)
    prior = one_row.select(
        F.lit([0.0] * len(FEATURES)), F.explode(F.lit([0, 1])), F.lit(0.01)
    )
    training = checkpoint(examples.withColumn("weight", F.lit(1.0)).union(prior))
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=UNBOUNDED_MAX_ITER
    )
    model = regression.fit(training.withColumn("features", array_to_vector("features")))
    weights = dict(
        zip(FEATURES, model.coefficients.toArray()), intercept=model.intercept
    )
    return one_row.select(
        *(F.lit(weight).alias(name) for name, weight in weights.items())
    )


def score(model: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace the features from ``build_customer_features`` with the predicted lapse ``risk``."""
    weights = model.first()
    log_odds = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights.intercept)
    )
    return customers.withColumn("risk", 1 / (1 + F.exp(-log_odds))).drop(*FEATURES)


def compute_roc_auc(scored: DataFrame) -> float:
    """Return the ROC AUC: the probability that a lapsed customer scores above a retained one."""
    labelled = scored.withColumn("label", F.col("lapsed").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
