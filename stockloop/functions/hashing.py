"""Hash-based IDs and pseudorandom values that are deterministic across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BARCODE_DIGITS = 12


def stable_id(namespace: str, *keys: Column | str) -> Column:
    """Hash ``namespace`` and ``keys`` into a deterministic 128-bit identifier."""
    return F.md5(F.concat_ws("\x1f", F.lit(namespace), *keys))


def draw(low: Column, high: Column, seed: int, *keys: Column | str) -> Column:
    """Sample an integer uniformly from ``low`` to ``high`` inclusive, independently per key."""
    return low + F.pmod(F.xxhash64(F.lit(seed), *keys), high.cast("bigint") - low + 1)


def product_code(position: Column, product_id: Column | str) -> Column:
    """Build a product's UPC from its catalogue position, a dash and a 12-digit barcode."""
    barcode = F.pmod(F.xxhash64(product_id), F.lit(10**_BARCODE_DIGITS)).cast("string")
    return F.concat(
        position.cast("string"), F.lit("-"), F.lpad(barcode, _BARCODE_DIGITS, "0")
    )


def catalogue_position(upc: Column | str) -> Column:
    """Extract the catalogue position from a ``product_code`` UPC, or null if it is unparseable."""
    return F.substring_index(upc, "-", 1).try_cast("bigint")
