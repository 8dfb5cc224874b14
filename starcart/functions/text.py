"""String normalization for names and labels. All whitespace handling is Unicode-aware."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName, as_column

# Default label for products without a brand.
NO_BRAND = "Sem marca"

# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_WHITESPACE_PATTERN = r"(?U)\s++"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def is_padded(text: ColumnOrName) -> Column:
    """Return whether the text has leading or trailing whitespace."""
    return as_column(text).rlike(_OUTER_WHITESPACE_PATTERN)


def collapse_spaces(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, " ")


def match_key(text: ColumnOrName) -> Column:
    """Trim and lowercase the text for matching; return null if the result is empty."""
    return F.nullif(F.lower(strip(text)), F.lit(""))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the names with a space and trim; return an empty string if both are missing."""
    return strip(F.concat_ws(" ", first_name, last_name))


def default_brand(brand: ColumnOrName) -> Column:
    """Replace a null brand with ``NO_BRAND``. Empty strings are left unchanged."""
    return F.coalesce(brand, F.lit(NO_BRAND))
