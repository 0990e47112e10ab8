"""Build the product catalogue from HTTP archives (HAR) of the web shop's listing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.hashing import catalogue_position, product_code
from stockloop.functions.labels import PIECE_UNIT, label_unit, price_per_kg
from stockloop.functions.payloads import parse_json_object
from stockloop.functions.text import file_stem, strip_space
from stockloop.operators.ordered import with_row_number
from stockloop.schemas import MONEY_TYPE, PRODUCT_ATTRIBUTES, STATED_AMOUNT_TYPE
from stockloop.session import checkpoint

_ARCHIVE_FIELDS = """
    log: struct<entries: array<struct<response: struct<content: struct<text: string>>>>>
"""
# Read every value as a string so that one type mismatch does not invalidate the whole response.
_RESPONSE_FIELDS = """
    entities: array<struct<
        id: string, description: string, label: string, price: string, unitValue: string,
        unitText: string
    >>
"""
CRAWL_ORDER = ("file_path", "entry_no", "entity_no")


def parse_capture_responses(captures: DataFrame) -> DataFrame:
    """Parse HTTP archives into one row per response with its ``entities``.

    Invalid responses have an error code in ``problem`` and the raw payload in ``text``.
    A file that cannot be parsed produces a single row with a null ``entry_no``.
    """
    entries = F.col("archive.log.entries")
    responses = (
        captures.withColumn("archive", parse_json_object("body", _ARCHIVE_FIELDS))
        .select(
            "file_path",
            F.when(entries.isNull(), F.col("body")).alias("broken_body"),
            F.posexplode_outer(entries["response"]["content"]["text"]).alias(
                "entry_no", "text"
            ),
        )
        .filter(F.col("entry_no").isNotNull() | F.col("broken_body").isNotNull())
        .withColumn("response", parse_json_object("text", _RESPONSE_FIELDS))
    )
    error_code = (
        F.when(F.col("broken_body").isNotNull(), "unparsable_file")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("response").isNull(), "unparsable_response")
        .when(F.col("response.entities").isNull(), "no_entities")
    )
    return responses.select(
        "file_path",
        "entry_no",
        "response.entities",
        error_code.alias("problem"),
        F.when(error_code.isNotNull(), F.coalesce("broken_body", "text")).alias("text"),
    )


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid files and responses to quarantine."""
    return responses.filter(F.col("problem").isNotNull()).drop("entities")


def explode_entities(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per entity, including the ``CRAWL_ORDER`` columns."""
    exploded = responses.select(
        "*", F.posexplode("entities").alias("entity_no", "entity")
    )
    return exploded.select(
        *CRAWL_ORDER,
        F.col("entity.id").alias("product_id"),
        "entity.description",
        "entity.label",
        F.col("entity.price").try_cast(STATED_AMOUNT_TYPE).alias("price"),
        F.col("entity.unitValue").alias("unit_value"),
        F.col("entity.unitText").alias("unit_text"),
    )


def with_unit_prices(entities: DataFrame) -> DataFrame:
    """Parse ``unit`` and ``price_per_kg`` from the label and add a validation ``status``.

    The label may show an offer that ``price`` does not, so one is never derived from the other.
    """
    status = (
        F.when(F.col("unit") == PIECE_UNIT, "per_piece")
        .when(F.col("price_per_kg") == 0, "zero")
        .when(F.col("price_per_kg") > 0, "priced")
        .otherwise("no_match")
    )
    return entities.withColumns(
        {"unit": label_unit("label"), "price_per_kg": price_per_kg("label")}
    ).withColumn("status", status)


def clean_products(entities: DataFrame) -> DataFrame:
    """Trim the description, add the pack size ``qty`` and take ``category`` from the file name."""
    return entities.withColumns(
        {
            "description": strip_space("description"),
            "qty": F.concat("unit_value", F.lit(" "), "unit_text"),
            "category": file_stem("file_path"),
        }
    )


def filter_priced_products(entities: DataFrame) -> DataFrame:
    """Return the cleaned entities that have a product id and a positive unit price."""
    is_valid = F.col("product_id").isNotNull() & (F.col("price_per_kg") > 0)
    products = clean_products(with_unit_prices(entities).filter(is_valid))
    return products.select(*CRAWL_ORDER, "product_id", *PRODUCT_ATTRIBUTES)


def dedupe_products(products: DataFrame) -> DataFrame:
    """Deduplicate by ``product_id``, keeping the first crawl position and the latest attributes."""
    crawl_position = F.struct(*CRAWL_ORDER)
    return (
        products.groupBy("product_id")
        .agg(
            F.min(crawl_position).alias("first"),
            F.max_by(F.struct(*PRODUCT_ATTRIBUTES), crawl_position).alias("last"),
        )
        .select("first.*", "product_id", "last.*")
    )


def extract_crawled_products(responses: DataFrame) -> DataFrame:
    """Extract the valid, deduplicated products of a crawl, without assigning UPCs."""
    return dedupe_products(filter_priced_products(explode_entities(responses)))


def assign_upc(products: DataFrame, start: int = 0) -> DataFrame:
    """Assign ``catalogue_position`` in crawl order from ``start`` and derive ``upc`` from it."""
    position = F.col("catalogue_position")
    return (
        with_row_number(products, "catalogue_position", CRAWL_ORDER)
        .withColumn("catalogue_position", position + (start - 1))
        .withColumn("upc", product_code(position, "product_id"))
        .select("product_id", "catalogue_position", "upc", *PRODUCT_ATTRIBUTES)
    )


def merge_catalogue(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """Upsert crawled products into the catalogue, adding ``outcome`` and ``stored_upc``.

    Existing products keep their UPC. New products are numbered after the highest position in use.
    """
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    rounded_price = F.col("price").try_cast(MONEY_TYPE)
    target = stored.withColumn("price", rounded_price).select(
        "product_id", F.col("upc").alias("stored_upc"), attributes.alias("old")
    )
    source = crawled.withColumn("price", rounded_price).select(
        "product_id", *CRAWL_ORDER, attributes.alias("new")
    )
    joined = checkpoint(target.join(source, "product_id", "full"))

    outcome = (
        F.when(F.col("new").isNull(), "not_seen")
        .when(F.col("new") == F.col("old"), "unchanged")
        .otherwise("updated")
    )
    existing = (
        joined.filter(F.col("old").isNotNull())
        .withColumns({"outcome": outcome, "kept": F.coalesce("new", "old")})
        .select(
            "product_id",
            "outcome",
            "stored_upc",
            F.col("stored_upc").alias("upc"),
            "kept.*",
        )
    )
    next_position = F.coalesce(F.max(catalogue_position("upc")) + 1, F.lit(0))
    inserted = assign_upc(
        joined.filter(F.col("old").isNull()).select(
            *CRAWL_ORDER, "product_id", "new.*"
        ),
        start=stored.agg(next_position).first()[0],
    )
    inserted = inserted.drop("catalogue_position").withColumn(
        "outcome", F.lit("inserted")
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def summarize_categories(products: DataFrame, bands: DataFrame) -> DataFrame:
    """Count products per category and join each category's opening-stock band, if any."""
    product_counts = products.groupBy("category").agg(
        F.count("*").alias("product_count")
    )
    return product_counts.join(bands, "category", "left").select(
        "category",
        "product_count",
        F.col("lo").isNotNull().alias("has_band"),
        "lo",
        "hi",
    )
