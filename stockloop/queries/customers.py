"""Customer analytics and store trade area queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloop.operators import affinity, shoppers
from stockloop.plans import sales_log
from stockloop.queries.common import cast_decimals_to_double
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables

_PURCHASES_CTE = """
purchases AS (
    SELECT client_id, ts::DATE AS day, coalesce(total_cost, 0) AS amount
    FROM (FROM transaction_log QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1)
    WHERE client_id IS NOT NULL AND ts IS NOT NULL
)
"""

SHOPPER_RFM_SQL = f"""
WITH {_PURCHASES_CTE}
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS m_score
FROM (
    SELECT client_id, (SELECT max(day) FROM purchases) - max(day) AS recency_days,
        count(*) AS frequency, sum(amount) AS spend
    FROM purchases GROUP BY client_id
)
"""


def shopper_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        shoppers.shopper_rfm(read_table(spark, data_dir, "transaction_log"))
    )


LOYALTY_RETENTION_SQL = f"""
WITH {_PURCHASES_CTE},
weekly AS (
    SELECT *, date_trunc('week', day)::DATE AS week,
        min(week) OVER (PARTITION BY client_id) AS cohort_week,
        CASE lower(trim(loyalty_card, ' ')) WHEN 'true' THEN 'yes' WHEN 'false' THEN 'no'
             ELSE 'unknown' END AS card
    FROM purchases LEFT JOIN shoppers USING (client_id)
)
SELECT card, cohort_week, (week - cohort_week) // 7 AS week_no, sum(amount) AS spend,
    count(DISTINCT client_id) AS active_clients,
    active_clients / first(active_clients) OVER (PARTITION BY card, cohort_week ORDER BY week)
        AS retention
FROM weekly GROUP BY card, cohort_week, week
"""


def loyalty_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention and spend by loyalty card status."""
    transactions_df, shoppers_df = read_tables(
        spark, data_dir, "transaction_log", "shoppers"
    )
    return cast_decimals_to_double(
        shoppers.compute_loyalty_retention(transactions_df, shoppers_df)
    )


STORE_TRADE_AREAS_SQL = """
WITH RECURSIVE seen AS (
    SELECT *, count(client_id) OVER (PARTITION BY retail_id) AS clients
    FROM (SELECT DISTINCT retail_id, client_id FROM transaction_log)
),
linked AS (
    SELECT a.retail_id, b.retail_id AS other FROM seen a JOIN seen b USING (client_id)
    WHERE a.retail_id <> b.retail_id GROUP BY a.retail_id, b.retail_id, a.clients, b.clients
    HAVING count(*) >= 2 AND count(*) * 10 >= greatest(a.clients, b.clients)
),
reached AS (
    SELECT retail_id AS origin, retail_id FROM seen
    UNION SELECT origin, other FROM reached JOIN linked USING (retail_id)
)
SELECT origin AS retail_id, min(r.retail_id) AS area_id, count(*) AS area_size,
    (SELECT count(*) FROM linked WHERE linked.retail_id = origin) AS links
FROM reached r GROUP BY origin
"""


def store_trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into trade areas based on shared customers."""
    return affinity.store_trade_areas(read_table(spark, data_dir, "transaction_log"))


def approx_distinct_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per city and week, with totals, from persisted daily sketches."""
    folder = JobFolder.scratch(spark, "approx_distinct_shoppers")
    return sales_log.count_shoppers(
        folder, read_table(spark, data_dir, "transaction_log")
    )
