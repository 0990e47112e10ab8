"""Queries over the saved store-finder pages and the store directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockloop.operators import directory
from stockloop.plans import master_data
from stockloop.sources.job_folder import JobFolder
from stockloop.sources.tables import read_table, read_tables

_PAGES_CTE = r"""
decoded AS (
    SELECT file_name, coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(body), '..'), lambda b: chr(('0x' || b)::INT)), ''), '') AS html
    FROM store_pages
),
links AS (
    SELECT DISTINCT
        unnest(regexp_extract_all(html, '<a href="outlet-([^"\r\n]+)\.htm">', 1)) AS city
    FROM decoded WHERE starts_with(file_name, 'index')
),
blocks AS (
    SELECT city, unnest(parts) AS block, generate_subscripts(parts, 1) - 1 AS store_no
    FROM (
        SELECT city, string_split(html, '<strong>')[2:] AS parts
        FROM (SELECT DISTINCT lower(city) AS city FROM links)
        JOIN decoded ON file_name = 'outlet-' || city || '.htm'
    )
),
listed AS (
    SELECT city, store_no,
        nullif(regexp_replace(COLUMNS('name|address|phone'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
    FROM (
        SELECT city, store_no,
            CASE WHEN contains(block, '</strong>') THEN split_part(block, '</strong>', 1)
            END AS store_name,
            regexp_extract(regexp_extract(block, 'Mappa.*\n(.*)', 1), '(.*)<br />', 1) AS address,
            regexp_extract(regexp_extract(block, 'Telefono:(.*)', 1), '.*\d') AS phone
        FROM blocks
    )
),
unloaded AS (SELECT lower(city) AS city FROM links EXCEPT SELECT lower(city) FROM stores)
"""

READ_PAGES_SQL = f"WITH {_PAGES_CTE} SELECT * FROM decoded"


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTML of each saved page, decoded with the site's character encoding."""
    pages_df = read_table(spark, data_dir, "store_pages")
    return pages_df.select("file_name", directory.Site().html().alias("html"))


EXTRACT_CITIES_SQL = f"""
WITH {_PAGES_CTE}
SELECT city, 'https://stores.example/outlet-' || city || '.htm' AS url FROM links
"""


def extract_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cities linked from the index pages."""
    return directory.extract_city_links(read_table(spark, data_dir, "store_pages"))


BUILD_CITY_INDEX_SQL = EXTRACT_CITIES_SQL


def build_city_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the index of cities and their page URLs."""
    folder = JobFolder.scratch(spark, "build_city_index")
    return master_data.build_city_index(
        folder, read_table(spark, data_dir, "store_pages")
    )


CITIES_TO_LOAD_SQL = f"WITH {_PAGES_CTE} SELECT * FROM unloaded"


def cities_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed cities that have no stores in the directory yet."""
    pages_df, stores_df = read_tables(spark, data_dir, "store_pages", "stores")
    return directory.cities_to_load(directory.extract_city_links(pages_df), stores_df)


EXTRACT_STORES_SQL = f"WITH {_PAGES_CTE} SELECT * FROM listed"


def extract_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stores from the pages of all indexed cities, including those already loaded."""
    pages_df = read_table(spark, data_dir, "store_pages")
    cities_df = directory.distinct_cities(directory.extract_city_links(pages_df))
    return directory.extract_stores(directory.join_city_pages(cities_df, pages_df))


BUILD_STORE_DIRECTORY_SQL = (
    f"WITH {_PAGES_CTE} SELECT * FROM listed JOIN unloaded USING (city)"
)


def build_store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all remaining cities into the directory and return the newly added stores."""
    folder = JobFolder.scratch(spark, "build_store_directory")
    pages_df, stores_df = read_tables(spark, data_dir, "store_pages", "stores")
    return master_data.build_store_directory(folder, pages_df, stores_df)


SEED_TABLE_SQL = "SELECT * FROM stores"


def seed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the store master table if it is empty and return its contents."""
    folder = JobFolder.scratch(spark, "seed_table")
    return folder.seed(
        "stores", lambda: {"stores": read_table(spark, data_dir, "stores")}
    )


STORES_IN_CITY_SQL = "SELECT * FROM stores WHERE lower(city) = 'velmora'"


def stores_in_city(
    spark: SparkSession, data_dir: str, city: str | None = "Velmora"
) -> DataFrame:
    """Return the stores in ``city``, or all stores if ``city`` is None."""
    return directory.filter_stores_by_city(read_table(spark, data_dir, "stores"), city)


NEST_CITY_STORES_SQL = """
SELECT lower(city) AS city, count(*) AS store_count,
    list(struct_pack(retail_id, store_name, address, phone) ORDER BY retail_id) AS retails
FROM stores GROUP BY 1
"""


def nest_city_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per city, with its stores nested in an array."""
    return directory.nest_city_stores(read_table(spark, data_dir, "stores"))
