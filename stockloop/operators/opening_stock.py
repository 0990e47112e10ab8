"""Assortments, opening stock and reorder policies for new stores and for the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.hashing import catalogue_position, draw
from stockloop.operators.ordered import with_row_number
from stockloop.schemas import (
    MONEY_TYPE,
    ITEM_KEY,
    PRODUCT_ATTRIBUTES,
    STOCK_POLICY_COLUMNS,
)

ASSORTMENT_SIZE = 10
WAREHOUSE_SCALE = 100


def products_without_band(products: DataFrame, bands: DataFrame) -> DataFrame:
    """Return products that cannot be stocked because their category has no valid quantity band."""
    return products.join(_filter_valid_bands(bands), "category", "left_anti").select(
        "upc", "category"
    )


def find_stores_without_inventory(stores: DataFrame, stock: DataFrame) -> DataFrame:
    """Return stores that have no rows in ``stock``."""
    return stores.join(stock.select("retail_id").distinct(), "retail_id", "left_anti")


def category_quantities(
    items: DataFrame,
    bands: DataFrame,
    key_cols: Sequence[str] = ("upc",),
    seed: int = 0,
) -> DataFrame:
    """Add a ``base_quantity`` sampled per key from the quantity band of the item's category.

    Items without a valid band get a null quantity and have ``problem`` set to ``no_band``.
    """
    quantity = draw(F.col("lo"), F.col("hi"), seed, *key_cols).alias("base_quantity")
    problem = F.when(F.col("lo").isNull(), "no_band").alias("problem")
    return items.join(_filter_valid_bands(bands), "category", "left").select(
        *items.columns, quantity, problem
    )


def stock_policy(items: DataFrame, scale: int = 1) -> DataFrame:
    """Add the opening stock level and reorder policy columns.

    The stock level and reorder quantity are both ``scale`` times the base quantity. The reorder
    point is half of that.
    """
    units = F.col("base_quantity") * scale
    return items.withColumns(
        {
            "stock_level": units,
            "reorder_quantity": units,
            "rop": units / 2,
            "in_restock": F.lit(False),
            "lead_time": F.lit(1),
        }
    ).drop("base_quantity")


def store_assortment(
    stores: DataFrame,
    products: DataFrame,
    size: int = ASSORTMENT_SIZE,
    randomize: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Select ``size`` distinct products per store (0 for all), randomly or in catalogue order.

    Catalogue positions are sampled per store, so the cost scales with the number of selected items
    instead of the cross join of stores and products.
    """
    catalogue = with_row_number(
        products, "pick", [catalogue_position("upc").asc_nulls_last(), "upc"]
    )
    product_count = products.count()
    size = size if 0 < size < product_count else product_count
    if randomize and size < product_count:
        positions = _sample_without_replacement(size, product_count, seed)
    else:
        positions = F.sequence(F.lit(1), F.lit(size))
    store_positions = stores.select("retail_id", F.explode(positions).alias("pick"))
    return store_positions.join(catalogue, "pick").drop("pick")


def build_opening_store_stock(
    stores: DataFrame,
    products: DataFrame,
    bands: DataFrame,
    size: int = ASSORTMENT_SIZE,
    randomize: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Build ``store_stock`` rows for ``stores`` from products with a valid quantity band."""
    eligible = products.join(_filter_valid_bands(bands), "category", "left_semi")
    items = store_assortment(stores, eligible, size, randomize, seed)
    stock = stock_policy(category_quantities(items, bands, ITEM_KEY, seed))
    return _to_stock_rows(stock, *ITEM_KEY)


def build_opening_warehouse_stock(
    products: DataFrame, bands: DataFrame, scale: int = WAREHOUSE_SCALE, seed: int = 0
) -> DataFrame:
    """Build ``warehouse_stock`` rows for all products with a valid quantity band."""
    stock = stock_policy(category_quantities(products, bands, seed=seed), scale)
    return _to_stock_rows(stock.filter(F.col("problem").isNull()), "upc")


def _to_stock_rows(items: DataFrame, *key_cols: str) -> DataFrame:
    typed_items = items.withColumn("price", F.col("price").try_cast(MONEY_TYPE))
    return typed_items.select(*key_cols, *PRODUCT_ATTRIBUTES, *STOCK_POLICY_COLUMNS)


def _filter_valid_bands(bands: DataFrame) -> DataFrame:
    return bands.filter(F.col("lo") <= F.col("hi"))


def _sample_without_replacement(size: int, population_size: int, seed: int) -> Column:
    """Uniformly sample ``size`` distinct integers in 1..``population_size`` (Floyd's algorithm)."""

    def append_sample(acc: Column, upper_bound: Column) -> Column:
        value = draw(F.lit(1), upper_bound, seed, "retail_id", upper_bound)
        return F.array_append(
            acc, F.when(F.array_contains(acc, value), upper_bound).otherwise(value)
        )

    upper_bounds = F.sequence(F.lit(population_size - size + 1), F.lit(population_size))
    return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), append_sample)
