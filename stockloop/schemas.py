"""Table and message schemas. Timestamps are wall-clock times without a time zone."""

MONEY_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(18,2)"
UNIT_PRICE_TYPE = "decimal(18,4)"
# JSON amounts may have more than two decimal places; preserve them until the value is stored.
STATED_AMOUNT_TYPE = "decimal(30,12)"


def shopping_list(price_type: str = MONEY_TYPE) -> str:
    """Return the DDL type for a basket's line items, using ``price_type`` for prices."""
    return f"array<struct<upc: string, description: string, price: {price_type}, quantity: bigint>>"


TRANSACTION_LOG_SCHEMA = f"""
    txn_id string, ts timestamp_ntz, client_id string, city string, retail_id string,
    shopping_list {shopping_list()}, total_cost {TOTAL_TYPE}, seq bigint, logged_at timestamp_ntz
"""
# Raw point-of-sale values, stored with a sale whose amounts do not fit the log's decimal types.
STATED_FIELDS_SCHEMA = "stated_total double, stated_payload string"

# Message schemas for consumers (feed) and producers (outbox).
FEED_SCHEMA = "seq bigint, topic string, payload string, received_at timestamp_ntz"
OUTBOX_SCHEMA = (
    "seq bigint, topic string, key string, value string, sent_at timestamp_ntz"
)

ORDER_MESSAGES_SCHEMA = """
    seq bigint, kind string, ts timestamp_ntz, order_id string, retail_id string, upc string,
    quantity bigint
"""

PRODUCT_ATTRIBUTES = ("description", "category", "price", "qty", "price_per_kg")
STOCK_POLICY_COLUMNS = (
    "stock_level",
    "reorder_quantity",
    "rop",
    "in_restock",
    "lead_time",
)
STORE_ATTRIBUTES = ("store_name", "address", "phone")
ITEM_KEY = ["retail_id", "upc"]

_PRODUCT_SCHEMA = f"""
    description string, category string, price {MONEY_TYPE}, qty string, price_per_kg {UNIT_PRICE_TYPE}
"""
_STOCK_ITEM_SCHEMA = f"""
    upc string, {_PRODUCT_SCHEMA}, stock_level bigint, reorder_quantity bigint, rop double,
    in_restock boolean, lead_time int
"""

TABLE_SCHEMAS = {
    "transaction_log": TRANSACTION_LOG_SCHEMA,
    "broker_messages": FEED_SCHEMA,
    "order_messages": ORDER_MESSAGES_SCHEMA,
    "store_stock": f"retail_id string, {_STOCK_ITEM_SCHEMA}",
    "warehouse_stock": _STOCK_ITEM_SCHEMA,
    "stock_overrides": (
        "seq bigint, ts timestamp_ntz, retail_id string, upc string, quantity bigint"
    ),
    "shelf_days": (
        "retail_id string, upc string, ts timestamp_ntz, available_units bigint, sold_units bigint"
    ),
    "products": f"upc string, product_id string, {_PRODUCT_SCHEMA}",
    "category_bands": "category string, lo int, hi int",
    "stores": "retail_id string, city string, store_name string, address string, phone string",
    "shoppers": "client_id string, first_name string, surname string, loyalty_card string",
    "shop_captures": "file_path string, body string",
    "store_pages": "file_name string, body binary",
}
