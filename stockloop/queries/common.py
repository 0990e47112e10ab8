"""Shared helpers and CTEs for the reports and their reference SQL queries."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamp of the ``store_stock`` snapshot, which already includes earlier deliveries.
STOCK_COUNTED_AT = datetime(2024, 2, 15)


def cast_decimals_to_double(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` (default: all) and cast decimals to double, including nested fields."""
    df = df.select(*columns) if columns else df
    return df.withColumns(
        {
            name: F.col(name).cast(re.sub(r"decimal\(\d+,\d+\)", "double", dtype))
            for name, dtype in df.dtypes
            if "decimal(" in dtype
        }
    )


def line_count() -> Column:
    """Return the number of line items in each row's basket."""
    return F.array_size("shopping_list").alias("line_count")


LINES_CTE = """
lines AS (
    SELECT * EXCLUDE (line), ts::DATE AS business_day, line.*
    FROM (SELECT * EXCLUDE (shopping_list), unnest(shopping_list) AS line FROM transaction_log)
),
sold AS (SELECT * FROM lines WHERE upc IS NOT NULL AND quantity IS NOT NULL),
log_days AS (SELECT DISTINCT ts::DATE AS business_day FROM transaction_log WHERE ts IS NOT NULL)
"""

ORDERS_CTE = """
firsts AS (
    SELECT * FROM order_messages
    QUALIFY row_number() OVER (PARTITION BY order_id, kind ORDER BY ts, seq) = 1
),
first_requests AS (SELECT * FROM firsts WHERE kind = 'request'),
first_deliveries AS (SELECT * FROM firsts WHERE kind = 'delivery'),
queued AS (
    SELECT * FROM order_messages
    WHERE kind = 'request' AND quantity <> 0 AND upc IN (SELECT upc FROM warehouse_stock)
)
"""

MESSAGES_CTE = r"""
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(topic, '[^.]+\.requestorder') THEN 'request'
             WHEN regexp_full_match(topic, '[^.]+\.receiveorder') THEN 'delivery'
             WHEN regexp_full_match(topic, '[^.]+\.[^.]+') THEN 'till'
             WHEN regexp_full_match(topic, '[^.]+\.[^.]+\.validtxns') THEN 'valid'
             ELSE 'other' END AS feed,
        CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS doc
    FROM broker_messages
),
checked AS (
    SELECT *, coalesce(
        (doc ->> '$.txn_id') IS NOT NULL
        AND regexp_full_match(
            doc ->> '$.date', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
        AND try_cast(doc ->> '$.date' AS TIMESTAMP) IS NOT NULL
        AND json_type(doc, '$.shopping_list') = 'ARRAY'
        AND coalesce(json_type(doc, '$.total_cost'), 'NULL')
            IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND NOT list_contains(list_transform(json_extract(doc, '$.shopping_list[*]'), lambda l:
            coalesce(json_type(l), 'NULL') = 'OBJECT'
            AND coalesce(json_type(l, '$.price'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            AND coalesce(json_type(l, '$.quantity'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        ), false), false) AS well_formed
    FROM parsed
),
messages AS (
    SELECT seq, topic, payload, received_at, feed, well_formed,
        CASE WHEN feed IN ('till', 'valid') THEN split_part(topic, '.', 1) END AS city,
        CASE WHEN feed IN ('till', 'valid') THEN split_part(topic, '.', 2)
             WHEN feed <> 'other' THEN split_part(topic, '.', 1) END AS retail_id,
        sale.txn_id, sale.date AS ts, sale.date::DATE AS business_day, sale.client_id,
        sale.shopping_list, sale.total_cost
    FROM (
        SELECT *, from_json(CASE WHEN well_formed THEN doc END, '{
            "txn_id": "VARCHAR", "date": "TIMESTAMP", "client_id": "VARCHAR",
            "shopping_list": [{"upc": "VARCHAR", "description": "VARCHAR",
                               "price": "DECIMAL(24,6)", "quantity": "BIGINT"}],
            "total_cost": "DECIMAL(24,6)"}') AS sale
        FROM checked
    )
)
"""
