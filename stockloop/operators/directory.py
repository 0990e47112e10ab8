"""Build the store directory from saved store finder pages."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.hashing import stable_id
from stockloop.functions.text import null_if_empty, strip_space
from stockloop.schemas import STORE_ATTRIBUTES

_BLOCK_START = "<strong>"


@dataclass(frozen=True)
class Site:
    """Store finder settings. City page URLs have the form ``<base_url><prefix><city>.htm``."""

    base_url: str = "https://stores.example/"
    prefix: str = "outlet-"
    index_prefix: str = "index"
    charset: str = "ISO-8859-1"

    def page_name(self, city_col: str) -> Column:
        """Build the page file name from a column of city slugs."""
        return F.concat(F.lit(self.prefix), city_col, F.lit(".htm"))

    def html(self) -> Column:
        """Decode the page ``body`` using the site's charset."""
        return F.decode("body", self.charset)


def extract_city_links(pages: DataFrame, site: Site = Site()) -> DataFrame:
    """Extract distinct city slugs and their URLs from the index pages, preserving case."""
    link_pattern = rf'<a href="{re.escape(site.prefix)}([^"\r\n]+)\.htm">'
    return (
        pages.filter(F.col("file_name").startswith(site.index_prefix))
        .select(
            F.explode(F.regexp_extract_all(site.html(), F.lit(link_pattern))).alias(
                "city"
            )
        )
        .distinct()
        .withColumn("url", F.concat(F.lit(site.base_url), site.page_name("city")))
    )


def distinct_cities(df: DataFrame) -> DataFrame:
    """Return the distinct lowercased cities of an index or a directory."""
    return df.select(F.lower("city").alias("city")).distinct()


def cities_to_load(
    index: DataFrame, stores: DataFrame, cities: Sequence[str] = ()
) -> DataFrame:
    """Return lowercased indexed cities with no stores yet, optionally limited to ``cities``."""
    if cities:
        index = index.filter(F.lower("city").isin([name.lower() for name in cities]))
    return distinct_cities(index).join(distinct_cities(stores), "city", "left_anti")


def join_city_pages(
    cities: DataFrame, pages: DataFrame, site: Site = Site()
) -> DataFrame:
    """Join each city to its page's ``html``, which is null if the page was not saved."""
    city_files = cities.select("city", site.page_name("city").alias("file_name"))
    return city_files.join(pages, "file_name", "left").select(
        "city", site.html().alias("html")
    )


def extract_stores(pages: DataFrame) -> DataFrame:
    """Parse one store per HTML block from ``join_city_pages`` output; missing fields are null."""
    parts = F.split("html", _BLOCK_START)
    blocks = pages.filter(F.col("html").isNotNull()).select(
        "city",
        F.posexplode(F.slice(parts, 2, F.size(parts))).alias("store_no", "block"),
    )
    address_line = F.regexp_extract("block", r"Mappa[^\n]*\n([^\n]*)", 1)
    phone_line = F.regexp_extract("block", r"Telefono:([^\n]*)", 1)
    fields = {
        "store_name": F.regexp_extract("block", r"(?s)\A(.*?)</strong>", 1),
        "address": F.regexp_extract(address_line, r"(?s)\A(.*)<br />", 1),
        "phone": F.regexp_extract(phone_line, r"(?s)\A(.*\d)", 1),
    }
    return blocks.select(
        "city",
        "store_no",
        stable_id("store", "city", "store_no").alias("retail_id"),
        *(
            null_if_empty(strip_space(text)).alias(name)
            for name, text in fields.items()
        ),
    )


def cities_without_stores(pages: DataFrame) -> DataFrame:
    """Return the cities in ``join_city_pages`` output that have no stores.

    The ``problem`` column is either ``no_page`` or ``no_stores``.
    """
    html = F.col("html")
    error_code = F.when(html.isNull(), "no_page").when(
        ~html.contains(_BLOCK_START), "no_stores"
    )
    return pages.select("city", error_code.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def filter_stores_by_city(stores: DataFrame, city: str | None = None) -> DataFrame:
    """Filter stores by ``city`` (case-insensitive), or return all stores if no city is given."""
    return stores.filter(F.lower("city") == F.lower(F.lit(city))) if city else stores


def nest_city_stores(stores: DataFrame) -> DataFrame:
    """Return one record per city with its stores in an array, ordered by id."""
    sorted_stores = F.sort_array(
        F.collect_list(F.struct("retail_id", *STORE_ATTRIBUTES))
    )
    return stores.groupBy(F.lower("city").alias("city")).agg(
        F.count("*").cast("int").alias("store_count"), sorted_stores.alias("retails")
    )
