"""Parse and serialise the JSON payloads exchanged by tills, stores and the warehouse."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloop.functions.times import format_iso
from stockloop.schemas import shopping_list

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Random, so a payload cannot forge the sentinel and close its envelope early.
_SENTINEL = secrets.token_hex(8)
_KEEP_NULLS = {"ignoreNullFields": "false"}

# Amounts are read as doubles because Spark's decimal parser would also accept quoted strings.
_SALE_FIELDS = f"""
    txn_id: string, date: string, client_id: string, shopping_list: {shopping_list("double")},
    total_cost: double
"""
_ORDER_FIELDS = "order_id: string, retail_id: string, upc: string, quantity: bigint"


def parse_json_object(payload: Column | str, fields: str) -> Column:
    """Parse ``payload`` to a struct; null unless it is exactly one JSON object matching ``fields``.

    ``from_json`` ignores trailing content, so the payload is wrapped in an array between two
    sentinels, both of which must be present after parsing. The result is a single-row generator
    and must be selected as a top-level column. This blocks predicate pushdown, which would
    otherwise re-parse the payload for each filter.
    """
    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"content":[{sentinel_json},'),
            payload,
            F.lit(f",{sentinel_json}]}}"),
        ),
        f"content array<struct<{fields}, _seal: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        content = parsed["content"]
        has_sentinels = (F.get(content, 0)["_seal"] == _SENTINEL) & (
            F.get(content, 2)["_seal"] == _SENTINEL
        )
        return F.when(
            has_sentinels & parsed["corrupt"].isNull(),
            F.get(content, 1).dropFields("_seal"),
        )

    return F.explode(F.transform(F.array(envelope), unwrap))


def parse_sale(payload: Column | str) -> Column:
    """Parse a payload written by ``sale_json``. See ``parse_json_object`` for caveats."""
    return parse_json_object(payload, _SALE_FIELDS)


def parse_order(payload: Column | str) -> Column:
    """Parse a payload written by ``order_json``. See ``parse_json_object`` for caveats."""
    return parse_json_object(payload, _ORDER_FIELDS)


def sale_json() -> Column:
    """Serialise the current row's transaction in the JSON format used by tills."""
    date = format_iso("ts").alias("date")
    sale = F.struct("txn_id", date, "client_id", "shopping_list", "total_cost")
    return F.to_json(sale, _KEEP_NULLS)


def order_json() -> Column:
    """Serialise the current row's restock order; a request and its delivery share one payload."""
    return F.to_json(F.struct("order_id", "retail_id", "upc", "quantity"), _KEEP_NULLS)
