import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stockloop.operators import opening_stock
from stockloop.plans import master_data
from stockloop.queries import stock as reports
from stockloop.sources.tables import read_table, read_tables
from tests.building import read_rows, table
from tests.comparing import assert_same_rows, rows, collect_sorted_tuples

STOCK_INPUTS = ("stores", "store_stock", "products", "category_bands")


def assert_opening_policy(items, data_dir, scale=1):
    bands = {row["category"]: row for row in read_rows(data_dir, "category_bands")}
    assert items
    for row in items:
        base, remainder = divmod(row["stock_level"], scale)
        assert (
            remainder == 0
            and bands[row["category"]]["lo"] <= base <= bands[row["category"]]["hi"]
        )
        assert row["reorder_quantity"] == row["stock_level"] == 2 * row["rop"]
        assert (row["in_restock"], row["lead_time"]) == (False, 1)


def test_catalogue_is_built_only_once(spark, awkward_dir, folder):
    captures = read_table(spark, awkward_dir, "shop_captures")
    assert master_data.build_catalogue(folder, captures.limit(0)).isEmpty()
    catalogue = rows(master_data.build_catalogue(folder, captures))
    assert all(
        re.fullmatch(rf"{row['catalogue_position']}-\d{{12}}", row["upc"])
        for row in catalogue
    )
    assert_same_rows(master_data.build_catalogue(folder, captures.limit(3)), catalogue)

    rejects = {
        row.problem: row for row in folder.latest("unusable_responses").collect()
    }
    assert rejects.keys() == {
        "unparsable_file",
        "unparsable_response",
        "no_text",
        "no_entities",
    }
    assert (
        rejects["unparsable_file"].text
        == read_rows(awkward_dir, "shop_captures")[8]["body"]
    )


def test_catalogue_refresh_preserves_upcs_and_is_idempotent(spark, awkward_dir, folder):
    captures, products = read_tables(spark, awkward_dir, "shop_captures", "products")
    changes = master_data.refresh_catalogue(folder, captures, products).collect()
    assert len({row.upc for row in changes}) == len(changes)
    for row in changes:
        is_new = row.outcome == "inserted"
        assert (
            re.fullmatch(r"\d+-\d{12}", row.upc)
            if is_new
            else row.upc == row.stored_upc
        )

    first_run_rows = rows(folder.latest("products"))
    rerun_changes = master_data.refresh_catalogue(folder, captures, products)
    assert {row.outcome for row in rerun_changes.collect()} == {"unchanged", "not_seen"}
    assert_same_rows(folder.latest("products"), first_run_rows)
    assert folder.latest("products").dtypes == products.dtypes


def test_city_index_is_built_only_once(spark, awkward_dir, folder):
    pages = read_table(spark, awkward_dir, "store_pages")
    index = rows(master_data.build_city_index(folder, pages))
    assert_same_rows(master_data.build_city_index(folder, pages.limit(0)), index)


def test_store_directory_loads_incrementally_by_city(spark, awkward_dir, folder):
    pages, stores = read_tables(spark, awkward_dir, "store_pages", "stores")

    def load_cities(*cities):
        new_stores = master_data.build_store_directory(folder, pages, stores, cities)
        return Counter(row.city for row in new_stores.collect())

    assert load_cities("NORD", "unlinked", "velmora") == {"nord": 25}
    assert load_cities() == {"città-alta": 25}
    assert load_cities() == {}
    directory = folder.latest("stores")
    assert directory.select("retail_id").distinct().count() == stores.count() + 50
    assert stores.exceptAll(directory).isEmpty()
    skipped_cities = collect_sorted_tuples(folder.latest("cities_without_stores"))
    assert skipped_cities == [("empty", "no_stores"), ("unsaved", "no_page")]


def test_shoppers_are_loaded_only_once(spark, folder):
    def load_shopper(loyalty_card):
        shoppers = table(
            spark, "shoppers", [{"client_id": "c", "loyalty_card": loyalty_card}]
        )
        return collect_sorted_tuples(
            master_data.load_shoppers(folder, shoppers), "loyalty_card"
        )

    assert load_shopper(" TRUE ") == load_shopper("False") == [(True,)]


def test_new_stores_get_ten_distinct_products(spark, data_dir):
    new_stock = rows(reports.build_store_inventories(spark, data_dir))
    assert_opening_policy(new_stock, data_dir)
    slots_by_store = defaultdict(dict)
    for row in new_stock:
        slots_by_store[row["retail_id"]][row["slot"]] = row["upc"]
    stocked_ids = {row["retail_id"] for row in read_rows(data_dir, "store_stock")}
    assert (
        slots_by_store.keys()
        == {row["retail_id"] for row in read_rows(data_dir, "stores")} - stocked_ids
    )
    for slots in slots_by_store.values():
        assert [slots[slot] for slot in range(1, 11)] == sorted(set(slots.values()))


def test_store_stock_preserves_existing_rows_and_appends_new_rows_once(
    spark, awkward_dir, folder
):
    inputs = stores, stock, products, _ = read_tables(spark, awkward_dir, *STOCK_INPUTS)
    new_stock = master_data.build_store_inventories(folder, *inputs, size=3)
    assert new_stock.count() == 6
    assert master_data.build_store_inventories(folder, *inputs).isEmpty()
    assert_same_rows(folder.latest("store_stock"), stock.union(new_stock))
    assert folder.latest("store_stock").dtypes == stock.dtypes
    without_band = products.filter(
        F.col("category").isin("Deli", "reversed", "unbanded")
    )
    assert_same_rows(
        folder.latest("products_without_band"), without_band.select("upc", "category")
    )


@pytest.mark.parametrize(
    "size, at_random, expected",
    [
        (2, False, ["1-x", "2-x"]),
        (0, True, ["1-x", "10-x", "2-x"]),
        (9, True, ["1-x", "10-x", "2-x"]),
    ],
)
def test_assortment_sizes(spark, size, at_random, expected):
    stores = table(spark, "retail_id string", [("s",)])
    products = table(spark, "upc string", [("10-x",), ("2-x",), ("1-x",)])
    assortment = opening_stock.store_assortment(stores, products, size, at_random)
    assert [upc for (upc,) in collect_sorted_tuples(assortment, "upc")] == expected


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    stores = spark.range(6000).select(F.col("id").cast("string").alias("retail_id"))
    products = table(
        spark, "products", [{"upc": upc, "category": "c"} for upc in "abcde"]
    )
    bands = table(spark, "category_bands", [("c", 4, 6)])
    stock = opening_stock.build_opening_store_stock(stores, products, bands, size=2)
    reordered_stock = opening_stock.build_opening_store_stock(
        stores.repartition(5), products.orderBy(F.desc("upc")), bands, size=2
    )
    samples = collect_sorted_tuples(stock, "retail_id", "upc", "stock_level")
    assert samples == collect_sorted_tuples(
        reordered_stock, "retail_id", "upc", "stock_level"
    )

    samples_per_store = list(zip(samples[::2], samples[1::2]))
    pair_counts = Counter((first[1], second[1]) for first, second in samples_per_store)
    assert pair_counts == pytest.approx(
        dict.fromkeys(combinations("abcde", 2), 600), rel=0.15
    )
    level_counts = Counter((first[2], second[2]) for first, second in samples_per_store)
    assert list(level_counts.values()) == pytest.approx([6000 / 9] * 9, rel=0.15)


def test_stock_policy_and_store_assortment_reports(spark, data_dir):
    items = rows(reports.stock_policy(spark, data_dir))
    bands = read_rows(data_dir, "category_bands")
    valid_categories = {band["category"] for band in bands if band["lo"] <= band["hi"]}
    assert len(items) == len(read_rows(data_dir, "store_stock"))
    assert all(
        (row["problem"] is None) == (row["category"] in valid_categories)
        for row in items
    )
    assert_opening_policy(
        [row for row in items if row["category"] in valid_categories], data_dir
    )
    assortment_rows = set(
        collect_sorted_tuples(reports.store_assortment(spark, data_dir))
    )
    assortment_sizes = Counter(store for store, *_ in assortment_rows)
    assert assortment_sizes == {
        row["retail_id"]: 10 for row in read_rows(data_dir, "stores")
    }


@pytest.mark.parametrize("scale", [100, 3])
def test_warehouse_inventory_is_scaled_and_built_only_once(
    spark, awkward_dir, folder, scale
):
    inputs = read_tables(spark, awkward_dir, "products", "category_bands")
    inventory = rows(
        master_data.build_warehouse_inventory(folder, *inputs, scale=scale)
    )
    assert_opening_policy(inventory, awkward_dir, scale)
    assert_same_rows(
        master_data.build_warehouse_inventory(folder, *inputs, scale=7), inventory
    )
    assert (
        len(inventory) + folder.latest("products_without_band").count()
        == inputs[0].count()
    )


def test_lookup_reports_apply_filter_parameters(spark, awkward_dir):
    def get_store_ids(**filters):
        inventories = reports.city_inventories(spark, awkward_dir, **filters)
        return {row.retail_id for row in inventories.collect()}

    assert get_store_ids(store_ids=["s1", "new1"]) == {"s1", "new1"}
    assert get_store_ids(city="nowhere") == set()
    assert get_store_ids(city=None) == {
        row["retail_id"] for row in read_rows(awkward_dir, "stores")
    }
    missing_item = reports.find_stock_item(spark, awkward_dir, upc="recalled")
    assert set(collect_sorted_tuples(missing_item, "upc", "listed", "stock_level")) == {
        ("recalled", False, None)
    }
