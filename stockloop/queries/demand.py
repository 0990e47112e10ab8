"""Demand queries: daily trends, intraday store traffic and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloop.operators import affinity, demand, turnout
from stockloop.operators.orders import requests
from stockloop.queries.common import LINES_CTE, cast_decimals_to_double
from stockloop.sources.tables import read_table

_SERIES_CTE = f"""
{LINES_CTE},
series AS (
    SELECT upc, business_day, coalesce(sum(quantity), 0) AS units,
        coalesce(sum(price * quantity), 0) AS takings
    FROM (SELECT * FROM (SELECT DISTINCT upc FROM sold WHERE ts IS NOT NULL), log_days)
    LEFT JOIN sold USING (upc, business_day) GROUP BY ALL
)
"""

_SLOTS_CTE = """
trading AS (
    SELECT retail_id, ts::DATE AS business_day, ((hour(ts) - 8) * 60 + minute(ts)) // 6 AS slot
    FROM transaction_log WHERE hour(ts) BETWEEN 8 AND 19
),
slots AS (
    SELECT retail_id, slot, days_open, 8 + slot / 10 - 2 AS angle, count(business_day) AS observed
    FROM (
        SELECT retail_id, count(DISTINCT business_day) AS days_open, unnest(range(120)) AS slot
        FROM trading GROUP BY retail_id
    ) LEFT JOIN trading USING (retail_id, slot) GROUP BY ALL
)
"""

_BASKETS_CTE = f"""
{LINES_CTE},
contents AS (SELECT DISTINCT txn_id, upc FROM sold WHERE quantity > 0),
basket_count AS (SELECT count(DISTINCT txn_id) FROM contents)
"""


def _read_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_log")


ROLLING_VELOCITY_SQL = f"""
WITH {_SERIES_CTE}
SELECT upc, s.business_day, s.units,
    sum(e.units) FILTER (s.business_day - e.business_day BETWEEN 0 AND 6) AS units_7d,
    coalesce(sum(e.units) FILTER (s.business_day - e.business_day BETWEEN 7 AND 13), 0)
        AS previous_7d,
    units_7d / 7 AS velocity,
    CASE WHEN previous_7d > 0 THEN (units_7d - previous_7d) / previous_7d END AS growth
FROM series s JOIN series e USING (upc) GROUP BY upc, s.business_day, s.units
"""


def rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day sales velocity and week-over-week growth per product and day."""
    return demand.rolling_velocity(_read_transaction_log(spark, data_dir))


ABC_XYZ_CLASSES_SQL = f"""
WITH {_SERIES_CTE},
earners AS (
    SELECT upc, sum(takings) AS revenue,
        CASE WHEN avg(units) > 0 THEN stddev_pop(units) / avg(units) END AS variation
    FROM series GROUP BY upc HAVING revenue > 0
)
SELECT *,
    (sum(revenue) OVER (ORDER BY revenue DESC, upc) - revenue) / sum(revenue) OVER ()
        AS share_before,
    CASE WHEN round(share_before, 12) < 0.8 THEN 'A' WHEN round(share_before, 12) < 0.95 THEN 'B'
         ELSE 'C' END AS abc,
    CASE WHEN round(variation, 12) < 0.5 THEN 'X' WHEN round(variation, 12) < 1 THEN 'Y'
         ELSE 'Z' END AS xyz
FROM earners
"""


def abc_xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by revenue share (ABC) and demand variability (XYZ)."""
    return cast_decimals_to_double(
        demand.abc_xyz_classes(_read_transaction_log(spark, data_dir))
    )


BULLWHIP_RATIO_SQL = f"""
WITH {_SERIES_CTE},
asked AS (
    SELECT upc, ts::DATE AS business_day, sum(quantity) AS ordered
    FROM order_messages WHERE kind = 'request' GROUP BY ALL
)
SELECT upc, var_pop(units) AS sales_variance, var_pop(coalesce(ordered, 0)) AS order_variance,
    CASE WHEN min(units) < max(units) THEN order_variance / sales_variance END AS ratio
FROM series LEFT JOIN asked USING (upc, business_day) GROUP BY upc
"""


def bullwhip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of daily store order variance to daily sales variance per product."""
    requests_df = requests(read_table(spark, data_dir, "order_messages"))
    return demand.bullwhip_ratio(_read_transaction_log(spark, data_dir), requests_df)


PRICE_ELASTICITY_SQL = f"""
WITH {LINES_CTE}
SELECT upc, count(*) AS observations, regr_slope(y, x) AS elasticity,
    regr_intercept(y, x) AS intercept
FROM (
    SELECT upc, ln(max(price)) AS x, ln(sum(quantity)) AS y FROM sold
    WHERE ts IS NOT NULL AND price > 0 AND quantity > 0 GROUP BY upc, business_day
)
GROUP BY upc HAVING observations >= 10 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from daily sales."""
    return demand.price_elasticity(_read_transaction_log(spark, data_dir))


TURNOUT_PROFILE_SQL = f"""
WITH {_SLOTS_CTE}
SELECT retail_id, slot, observed, observed / days_open AS per_day,
    floor(100 * (sin(angle) + 2))::INT AS expected
FROM slots
"""


def turnout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts and expected traffic per store and six-minute slot."""
    return turnout.turnout_profile(_read_transaction_log(spark, data_dir))


def turnout_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline, amplitude and phase of each store's intraday traffic curve."""
    return turnout.fit_turnout_curve(_read_transaction_log(spark, data_dir))


SALES_ANOMALIES_SQL = f"""
WITH {LINES_CTE},
dated AS (SELECT *, ts::DATE AS business_day FROM transaction_log WHERE ts IS NOT NULL),
counts AS (
    SELECT retail_id, business_day, count(DISTINCT txn_id) AS transactions,
        median(transactions) OVER (PARTITION BY retail_id, isodow(business_day)) AS usual
    FROM (SELECT * FROM (SELECT DISTINCT retail_id FROM dated), log_days)
    LEFT JOIN dated USING (retail_id, business_day) GROUP BY retail_id, business_day
)
SELECT *, median(abs(transactions - usual)) OVER (PARTITION BY retail_id) AS spread,
    CASE WHEN transactions > usual THEN 'high' ELSE 'low' END AS direction
FROM counts QUALIFY abs(transactions - usual) > 5 * greatest(spread, 1)
"""


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a store's transaction count is an outlier for that weekday."""
    return turnout.sales_anomalies(_read_transaction_log(spark, data_dir))


PRODUCT_PAIRS_SQL = f"""
WITH {_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY upc) AS holding FROM contents)
SELECT a.upc AS upc_a, b.upc AS upc_b, count(*) AS baskets, baskets / a.holding AS confidence_a,
    baskets / b.holding AS confidence_b,
    baskets * (FROM basket_count) / (a.holding * b.holding) AS lift
FROM counted a JOIN counted b ON a.txn_id = b.txn_id AND a.upc < b.upc
GROUP BY a.upc, b.upc, a.holding, b.holding HAVING baskets >= 5
"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return affinity.product_pairs(_read_transaction_log(spark, data_dir))


FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
held AS (
    SELECT txn_id, [upc] AS items FROM contents
    UNION ALL
    SELECT txn_id, list_append(items, upc) FROM held JOIN contents USING (txn_id)
    WHERE upc > items[-1] AND len(items) < 4
    QUALIFY count(*) OVER (PARTITION BY items, upc) >= greatest(5, (FROM basket_count) / 2000)
)
SELECT array_to_string(items, ',') AS itemset, len(items) AS set_size, count(*) AS baskets,
    count(*) / (FROM basket_count) AS support
FROM held WHERE len(items) > 1 GROUP BY items
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four products."""
    return affinity.frequent_itemsets(_read_transaction_log(spark, data_dir))
