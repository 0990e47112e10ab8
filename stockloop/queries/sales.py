"""Sales reports by product, customer and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.operators import sales, sketches
from stockloop.operators.calendar import with_business_day
from stockloop.plans import sales_log, statistics
from stockloop.queries.common import LINES_CTE, cast_decimals_to_double
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table


def _read_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_log")


SALES_VELOCITY_SQL = (
    f"WITH {LINES_CTE} SELECT upc, sum(quantity) AS velocity FROM sold GROUP BY 1"
)


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product across the full transaction log."""
    return sales.sales_velocity(_read_transaction_log(spark, data_dir))


CUSTOMER_MAX_BASKET_SQL = """
SELECT client_id, max(total_cost) AS max_basket
FROM transaction_log WHERE client_id IS NOT NULL GROUP BY 1
"""


def customer_max_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum basket value for each customer."""
    return cast_decimals_to_double(
        sales.compute_customer_max_basket(_read_transaction_log(spark, data_dir))
    )


PRODUCT_UNITS_SQL = f"""
WITH {LINES_CTE} SELECT upc, description, price, sum(quantity) AS units FROM sold GROUP BY ALL
"""


def product_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold by product, description and selling price."""
    return cast_decimals_to_double(
        sales.compute_product_units(_read_transaction_log(spark, data_dir))
    )


PRODUCT_REVENUE_SQL = f"SELECT *, price * units AS revenue FROM ({PRODUCT_UNITS_SQL})"


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue by product, description and selling price."""
    return cast_decimals_to_double(
        sales.compute_product_revenue(_read_transaction_log(spark, data_dir))
    )


BEST_CUSTOMER_SQL = f"""
SELECT client_id, max_basket AS amount FROM ({CUSTOMER_MAX_BASKET_SQL})
WHERE amount IS NOT NULL ORDER BY amount DESC, client_id LIMIT 1
"""


def best_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the highest basket value across all stores."""
    return cast_decimals_to_double(
        sales.get_top_customers(_read_transaction_log(spark, data_dir)),
        "client_id",
        "amount",
    )


BEST_SELLER_SQL = (
    f"SELECT upc, units FROM ({PRODUCT_UNITS_SQL}) ORDER BY units DESC, upc LIMIT 1"
)


def best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the most units sold at a single price."""
    return sales.get_top_products_by_units(
        _read_transaction_log(spark, data_dir)
    ).select("upc", "units")


TOP_REVENUE_PRODUCT_SQL = f"""
SELECT upc, revenue FROM ({PRODUCT_REVENUE_SQL})
WHERE revenue IS NOT NULL ORDER BY revenue DESC, upc LIMIT 1
"""


def top_revenue_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest revenue at a single price."""
    return cast_decimals_to_double(
        sales.get_top_products_by_revenue(_read_transaction_log(spark, data_dir)),
        "upc",
        "revenue",
    )


BEST_CUSTOMERS_BY_STORE_SQL = """
SELECT retail_id, client_id, max(total_cost) AS amount,
    row_number() OVER (PARTITION BY retail_id ORDER BY amount DESC, client_id) AS place
FROM transaction_log WHERE client_id IS NOT NULL AND total_cost IS NOT NULL
GROUP BY retail_id, client_id QUALIFY place <= 3
"""


def best_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers per store by maximum basket value."""
    top_customers = sales.get_top_customers(
        _read_transaction_log(spark, data_dir), k=3, by=["retail_id"]
    )
    return cast_decimals_to_double(
        top_customers, "retail_id", "place", "client_id", "amount"
    )


BEST_SELLER_BY_STORE_DAY_SQL = f"""
WITH {LINES_CTE}
SELECT retail_id, business_day, upc, sum(quantity) AS units FROM sold WHERE ts IS NOT NULL
GROUP BY retail_id, business_day, upc, description, price
QUALIFY row_number() OVER (PARTITION BY retail_id, business_day ORDER BY units DESC, upc) = 1
"""


def best_seller_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product by units sold for each store and business day."""
    group_cols = ["retail_id", "business_day"]
    top_products = sales.get_top_products_by_units(
        with_business_day(_read_transaction_log(spark, data_dir)), by=group_cols
    )
    return top_products.select(*group_cols, "upc", "units")


TOP_REVENUE_BY_CITY_SQL = f"""
WITH {LINES_CTE}
SELECT *, row_number() OVER (
    PARTITION BY city ORDER BY revenue DESC, upc, description NULLS LAST, price) AS place
FROM (
    SELECT lower(city) AS city, upc, description, price, sum(price * quantity) AS revenue
    FROM sold WHERE price IS NOT NULL GROUP BY ALL
) QUALIFY place <= 5
"""


def top_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each city."""
    transactions = _read_transaction_log(spark, data_dir).withColumn(
        "city", F.lower("city")
    )
    top_products = sales.get_top_products_by_revenue(transactions, k=5, by=["city"])
    return cast_decimals_to_double(
        top_products, "city", "place", *sales.OFFER_KEY, "revenue"
    )


SALES_STATISTICS_SQL = f"""
WITH {LINES_CTE}, customer AS ({BEST_CUSTOMER_SQL}), seller AS ({BEST_SELLER_SQL}),
earner AS ({TOP_REVENUE_PRODUCT_SQL})
SELECT 0 AS trial_number, count(*) AS transactions,
    (SELECT count(DISTINCT upc) FROM sold) AS products_sold,
    (SELECT coalesce(sum(quantity), 0) FROM sold) AS units,
    (SELECT client_id FROM customer) AS best_client_id,
    (SELECT amount FROM customer) AS best_amount,
    (SELECT upc FROM seller) AS best_seller_upc, (SELECT units FROM seller) AS best_seller_units,
    (SELECT upc FROM earner) AS top_revenue_upc, (SELECT revenue FROM earner) AS top_revenue
FROM transaction_log HAVING count(*) > 0
"""


def sales_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job on the full transaction log and return the saved summary metrics."""
    folder = JobFolder.scratch(spark, "sales_statistics")
    return cast_decimals_to_double(
        statistics.sales_statistics(
            folder, _read_transaction_log(spark, data_dir)
        ).drop("computed_at")
    )


SAVE_STATS_SQL = f"SELECT 0 AS trial_number, * FROM ({SALES_VELOCITY_SQL})"


def save_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job and return the sales velocity table saved under its trial number."""
    folder = JobFolder.scratch(spark, "save_stats")
    statistics.sales_statistics(folder, _read_transaction_log(spark, data_dir))
    return folder.latest_partitions("trial_velocity").select(
        "trial_number", "upc", "velocity"
    )


RESTATE_LATE_SALES_SQL = """
SELECT retail_id, business_day, sum(sales) AS transactions, sum(takings) AS revenue,
    arg_min(takings, run_day) AS first_revenue, count(*) - 1 AS restatements,
    max(run_day) AS last_run_day
FROM (
    SELECT retail_id, ts::DATE AS business_day, logged_at::DATE AS run_day, count(*) AS sales,
        coalesce(sum(total_cost), 0) AS takings
    FROM transaction_log WHERE ts IS NOT NULL GROUP BY ALL
) GROUP BY ALL
"""


def restate_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store totals with first-reported revenue and late-arrival restatement counts."""
    folder = JobFolder.scratch(spark, "restate_late_sales")
    totals = sales_log.restate_late_sales(
        folder, _read_transaction_log(spark, data_dir)
    )
    metric_cols = (
        "transactions",
        "revenue",
        "first_revenue",
        "restatements",
        "last_run_day",
    )
    return cast_decimals_to_double(totals, "retail_id", "business_day", *metric_cols)


SALES_ROLLUP_SQL = f"""
WITH {LINES_CTE}
SELECT ['category', 'store', 'city', 'chain'][bit_count(grouping(city, retail_id, category)) + 1]
        AS grain,
    city, retail_id, category, sum(quantity) AS units,
    sum(coalesce(price, 0) * quantity) AS revenue, count(DISTINCT txn_id) AS baskets
FROM (
    SELECT sold.* REPLACE (lower(city) AS city), category FROM sold LEFT JOIN products USING (upc)
)
GROUP BY ROLLUP (city, retail_id, category) HAVING count(*) > 0
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue and basket counts by city, store and category, with subtotals."""
    return cast_decimals_to_double(
        sales.compute_sales_rollup(
            _read_transaction_log(spark, data_dir),
            read_table(spark, data_dir, "products"),
        )
    )


PRICE_HISTORY_SQL = f"""
WITH {LINES_CTE},
daily AS (
    SELECT upc, business_day AS valid_from, price FROM lines
    WHERE upc IS NOT NULL AND price > 0 AND ts IS NOT NULL GROUP BY upc, business_day, price
    QUALIFY row_number() OVER (
        PARTITION BY upc, business_day ORDER BY count(*) DESC, price DESC) = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY upc ORDER BY valid_from) AS valid_to
FROM (
    SELECT *, lag(price) OVER (PARTITION BY upc ORDER BY valid_from) AS previous_price FROM daily
    QUALIFY price IS DISTINCT FROM previous_price
)
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each product from point-of-sale prices."""
    return cast_decimals_to_double(
        sales.price_history(_read_transaction_log(spark, data_dir))
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value, per store and chain-wide."""
    return sketches.estimate_basket_quantiles(_read_transaction_log(spark, data_dir))


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 1% of a city's units sold."""
    return sketches.find_heavy_hitters(_read_transaction_log(spark, data_dir))
