"""Parse unit prices from shelf labels such as ``Euro 1,25 / hg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloop.functions.text import null_if_empty
from stockloop.schemas import UNIT_PRICE_TYPE

# Digits past 12 decimal places cannot change a result that is rounded half up to four places.
_LABEL_PATTERN = r"\AEuro (\d+,\d{1,12})\d* / ([a-z]+)"

# Unit conversion factors. Litres and any other unlisted units are treated as kilograms.
UNITS_PER_KG = {"g": 1000, "ml": 1000, "hg": 10}
PIECE_UNIT = "pz"


def label_unit(label: Column | str) -> Column:
    """Extract the label's unit of measure, or null if the label format is not recognised."""
    return null_if_empty(F.regexp_extract(label, _LABEL_PATTERN, 2))


def price_per_kg(label: Column | str) -> Column:
    """Return the price per kilogram, or null for per-piece prices and unrecognised labels."""
    amount = F.translate(F.regexp_extract(label, _LABEL_PATTERN, 1), ",", ".").try_cast(
        "decimal(26,12)"
    )
    unit = F.regexp_extract(label, _LABEL_PATTERN, 2)
    factors = F.create_map(
        *(F.lit(part) for entry in UNITS_PER_KG.items() for part in entry)
    )
    per_kg = amount * F.coalesce(F.try_element_at(factors, unit), F.lit(1))
    return F.when(unit != PIECE_UNIT, per_kg.try_cast(UNIT_PRICE_TYPE))
