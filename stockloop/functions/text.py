"""String cleaning and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and no-break spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def null_if_empty(text: Column) -> Column:
    """Convert an empty string, which ``regexp_extract`` returns when nothing matches, to null."""
    return F.nullif(text, F.lit(""))


def parse_flag(text: Column | str) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case and space padding; otherwise null."""
    normalised = F.lower(F.trim(text))
    return F.when(normalised == "true", True).when(normalised == "false", False)


def file_stem(path: Column | str) -> Column:
    """Return the base name of ``path`` without its last extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")
