"""Reports on the web-shop crawl and the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.operators import catalogue, ordered
from stockloop.plans import master_data
from stockloop.queries.common import cast_decimals_to_double
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables

_CRAWL_CTE = r"""
entries AS (
    SELECT file_path, unnest(listed) ->> '$.response.content.text' AS text,
        generate_subscripts(listed, 1) - 1 AS entry_no
    FROM (
        SELECT file_path, json_extract(try_cast(body AS JSON), '$.log.entries[*]') AS listed
        FROM shop_captures
    )
),
entities AS (
    SELECT file_path, entry_no, entity_no, e ->> 'id' AS product_id,
        e ->> 'description' AS description, e ->> 'label' AS label,
        try_cast(e ->> 'price' AS DECIMAL(30,12)) AS price,
        e ->> 'unitValue' AS unit_value, e ->> 'unitText' AS unit_text
    FROM (
        SELECT *, unnest(listed) AS e, generate_subscripts(listed, 1) - 1 AS entity_no
        FROM (
            SELECT *, json_extract(try_cast(text AS JSON), '$.entities[*]') AS listed FROM entries
        )
    )
),
cleaned AS (
    SELECT file_path, entry_no, entity_no, product_id,
        regexp_replace(description, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS description,
        regexp_extract(file_path, '([^/]*?)(\.[^./]*)?$', 1) AS category, price,
        unit_value || ' ' || unit_text AS qty,
        nullif(regexp_extract(label, '^Euro \d+,\d+ / ([a-z]+)', 1), '') AS unit,
        CASE WHEN unit <> 'pz' THEN round(
            replace(regexp_extract(label, '\d+,\d+'), ',', '.')::DECIMAL(30,15)
            * CASE WHEN unit IN ('g', 'ml') THEN 1000 WHEN unit = 'hg' THEN 10 ELSE 1 END, 4)
        END AS price_per_kg
    FROM entities
),
priced AS (SELECT * EXCLUDE (unit) FROM cleaned WHERE price_per_kg > 0 AND product_id IS NOT NULL),
crawled AS (
    SELECT first(file_path) OVER w AS file_path, first(entry_no) OVER w AS entry_no,
        first(entity_no) OVER w AS entity_no, * EXCLUDE (file_path, entry_no, entity_no)
    FROM priced p
    WINDOW w AS (PARTITION BY product_id ORDER BY p.file_path, p.entry_no, p.entity_no)
    QUALIFY lead(product_id) OVER w IS NULL
)
"""


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.parse_capture_responses(
        read_table(spark, data_dir, "shop_captures")
    )


def _read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.explode_entities(_read_responses(spark, data_dir))


READ_CAPTURE_ENTITIES_SQL = f"WITH {_CRAWL_CTE} SELECT * FROM entities"


def read_capture_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw entities from all captured responses."""
    return cast_decimals_to_double(_read_entities(spark, data_dir))


UNIT_PRICES_SQL = f"""
WITH {_CRAWL_CTE}
SELECT file_path, entry_no, entity_no, product_id, unit, price_per_kg,
    CASE WHEN unit IS NULL THEN 'no_match' WHEN unit = 'pz' THEN 'per_piece'
         WHEN price_per_kg = 0 THEN 'zero' ELSE 'priced' END AS status
FROM cleaned
"""


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured entity's price per kilogram, or the reason it is missing."""
    priced = catalogue.with_unit_prices(_read_entities(spark, data_dir))
    return cast_decimals_to_double(
        priced, *catalogue.CRAWL_ORDER, "product_id", "unit", "price_per_kg", "status"
    )


CLEAN_PRODUCTS_SQL = f"""
WITH {_CRAWL_CTE}
SELECT file_path, entry_no, entity_no, product_id, description, category, qty FROM cleaned
"""


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured entity's cleaned description, category and pack size."""
    cleaned = catalogue.clean_products(_read_entities(spark, data_dir))
    return cleaned.select(
        *catalogue.CRAWL_ORDER, "product_id", "description", "category", "qty"
    )


PRICED_PRODUCTS_SQL = f"WITH {_CRAWL_CTE} SELECT * FROM priced"


def priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured entities that qualify for the catalogue, including duplicates."""
    return cast_decimals_to_double(
        catalogue.filter_priced_products(_read_entities(spark, data_dir))
    )


DEDUPE_PRODUCTS_SQL = f"WITH {_CRAWL_CTE} SELECT * FROM crawled"


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate crawled products, keeping the first crawl position and the latest values."""
    return cast_decimals_to_double(
        catalogue.extract_crawled_products(_read_responses(spark, data_dir))
    )


BUILD_CATALOGUE_SQL = f"""
WITH {_CRAWL_CTE}
SELECT row_number() OVER (ORDER BY file_path, entry_no, entity_no) - 1 AS catalogue_position,
    * EXCLUDE (file_path, entry_no, entity_no)
FROM crawled
"""


def build_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product table from the crawl, with unit prices and UPCs."""
    folder = JobFolder.scratch(spark, "build_catalogue")
    return cast_decimals_to_double(
        master_data.build_catalogue(
            folder, read_table(spark, data_dir, "shop_captures")
        )
    )


ASSIGN_UPC_SQL = f"SELECT product_id, catalogue_position FROM ({BUILD_CATALOGUE_SQL})"


def assign_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UPC assigned to each web-shop product ID."""
    products = catalogue.assign_upc(
        catalogue.extract_crawled_products(_read_responses(spark, data_dir))
    )
    return products.select("product_id", "catalogue_position", "upc")


REFRESH_CATALOGUE_SQL = f"""
WITH {_CRAWL_CTE},
fresh AS (SELECT * REPLACE (round(price, 2) AS price) FROM crawled)
SELECT product_id, p.upc AS stored_upc, f.description, f.category, f.price, f.qty, f.price_per_kg,
    CASE WHEN p.upc IS NULL THEN 'inserted'
         WHEN (f.description, f.category, f.price, f.qty, f.price_per_kg) IS NOT DISTINCT FROM
              (p.description, p.category, p.price, p.qty, p.price_per_kg) THEN 'unchanged'
         ELSE 'updated' END AS outcome
FROM fresh f LEFT JOIN products p USING (product_id)
UNION ALL
SELECT product_id, upc, description, category, price, qty, price_per_kg, 'not_seen'
FROM products ANTI JOIN fresh USING (product_id)
"""


def refresh_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's outcome from upserting the crawl into the stored catalogue."""
    folder = JobFolder.scratch(spark, "refresh_catalogue")
    captures, products = read_tables(spark, data_dir, "shop_captures", "products")
    return cast_decimals_to_double(
        master_data.refresh_catalogue(folder, captures, products)
    )


DISTINCT_CATEGORIES_SQL = """
SELECT category, count(*) AS product_count, lo IS NOT NULL AS has_band, lo, hi
FROM products LEFT JOIN category_bands USING (category) GROUP BY ALL
"""


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's categories and whether each has an opening-stock band."""
    products, bands = read_tables(spark, data_dir, "products", "category_bands")
    return catalogue.summarize_categories(products, bands)


FIRST_ROWS_SQL = """
SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY row_id) AS place
FROM (
    SELECT 'products' AS source_table, upc AS row_id, description AS label FROM products
    UNION ALL SELECT 'shoppers', client_id, surname FROM shoppers
)
QUALIFY place <= 10
"""


def first_rows(spark: SparkSession, data_dir: str, limit: int | None = 10) -> DataFrame:
    """Return the first ``limit`` products and customers in key order; 0 returns all rows."""

    def preview_table(table: str, key_col: str, label_col: str) -> DataFrame:
        df = (
            read_table(spark, data_dir, table)
            .select(key_col, label_col)
            .toDF("row_id", "label")
        )
        preview = ordered.first_rows(df, ["row_id"], limit)
        return preview.select(
            F.lit(table).alias("source_table"), "place", "row_id", "label"
        )

    return preview_table("products", "upc", "description").union(
        preview_table("shoppers", "client_id", "surname")
    )
