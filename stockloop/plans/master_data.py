"""Jobs that load the retail chain's master data: catalogue, stores, customers and opening stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloop.operators import catalogue, directory, opening_stock
from stockloop.operators.directory import Site
from stockloop.operators.shoppers import cast_shopper_columns
from stockloop.schemas import PRODUCT_ATTRIBUTES
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder, Tables, retried_on_conflict


def build_catalogue(folder: JobFolder, captures: DataFrame) -> DataFrame:
    """Seed ``products`` from a crawl if the table is empty; quarantine ``unusable_responses``."""

    def build_tables() -> Tables:
        responses = checkpoint(catalogue.parse_capture_responses(captures))
        return {
            "products": catalogue.assign_upc(
                catalogue.extract_crawled_products(responses)
            ),
            "unusable_responses": catalogue.unusable_responses(responses),
        }

    return folder.seed("products", build_tables)


def refresh_catalogue(
    folder: JobFolder, captures: DataFrame, products: DataFrame
) -> DataFrame:
    """Upsert a crawl into the stored catalogue, starting from ``products`` on the first run.

    Returns ``catalogue_changes``: every product with its merge outcome.
    """
    responses = checkpoint(catalogue.parse_capture_responses(captures))
    stored = folder.latest("products", products)
    changes = catalogue.merge_catalogue(
        stored, catalogue.extract_crawled_products(responses)
    )
    folder.commit(
        {
            "products": changes.select("upc", "product_id", *PRODUCT_ATTRIBUTES),
            "catalogue_changes": changes,
            "unusable_responses": catalogue.unusable_responses(responses),
        }
    )
    return folder.latest("catalogue_changes")


def build_city_index(
    folder: JobFolder, pages: DataFrame, site: Site = Site()
) -> DataFrame:
    """Seed ``city_index`` from saved index pages if the table is empty."""
    return folder.seed(
        "city_index", lambda: {"city_index": directory.extract_city_links(pages, site)}
    )


def build_store_directory(
    folder: JobFolder,
    pages: DataFrame,
    stores: DataFrame,
    cities: Sequence[str] = (),
    site: Site = Site(),
) -> DataFrame:
    """Append to ``stores`` for the indexed ``cities`` (default: all) that are not yet loaded.

    Returns ``new_stores`` and also commits ``cities_without_stores``.
    """
    stores = folder.latest("stores", stores)
    pending_cities = directory.cities_to_load(
        directory.extract_city_links(pages, site), stores, cities
    )
    city_pages = checkpoint(directory.join_city_pages(pending_cities, pages, site))
    new_stores = directory.extract_stores(city_pages)
    folder.commit(
        {
            "stores": stores.unionByName(new_stores.drop("store_no")),
            "new_stores": new_stores,
            "cities_without_stores": directory.cities_without_stores(city_pages),
        }
    )
    return folder.latest("new_stores")


@retried_on_conflict
def build_store_inventories(
    folder: JobFolder,
    stores: DataFrame,
    stock: DataFrame,
    products: DataFrame,
    bands: DataFrame,
    size: int = opening_stock.ASSORTMENT_SIZE,
    at_random: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` items to ``store_stock`` for each store without inventory; 0 means all products.

    Returns ``new_items`` and also commits ``products_without_band``.
    """
    stock = folder.latest("store_stock", stock)
    unstocked_stores = opening_stock.find_stores_without_inventory(stores, stock)
    new_items = opening_stock.build_opening_store_stock(
        unstocked_stores, products, bands, size, at_random, seed
    )
    folder.commit(
        {
            "store_stock": stock.unionByName(new_items),
            "new_items": new_items,
            "products_without_band": opening_stock.products_without_band(
                products, bands
            ),
        }
    )
    return folder.latest("new_items")


def build_warehouse_inventory(
    folder: JobFolder,
    products: DataFrame,
    bands: DataFrame,
    scale: int = opening_stock.WAREHOUSE_SCALE,
    seed: int = 0,
) -> DataFrame:
    """Seed ``warehouse_stock`` if the table is empty, and report ``products_without_band``."""

    def build_tables() -> Tables:
        return {
            "warehouse_stock": opening_stock.build_opening_warehouse_stock(
                products, bands, scale, seed
            ),
            "products_without_band": opening_stock.products_without_band(
                products, bands
            ),
        }

    return folder.seed("warehouse_stock", build_tables)


def load_shoppers(folder: JobFolder, shoppers: DataFrame) -> DataFrame:
    """Seed the customer master table ``shoppers`` if it is empty."""
    return folder.seed("shoppers", lambda: {"shoppers": cast_shopper_columns(shoppers)})
