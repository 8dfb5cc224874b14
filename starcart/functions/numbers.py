"""Numeric parsing and arithmetic that return null on invalid input instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName, as_column

# Stricter than a cast, which would also accept "12d", "0x1p3", "NaN" and "Infinity".
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_ZERO_FRACTION_PATTERN = r"\.0*+\s*+\z"


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinity with null, and normalize negative zero to zero."""
    number = as_column(number)
    # x - x is 0 for a finite x and NaN otherwise. Without a branch, Spark evaluates x only once.
    return F.nanvl(number - number + number, F.lit(None).cast("double"))


def is_finite(number: ColumnOrName) -> Column:
    """Return whether the number is not null, NaN or infinite. The result is never null."""
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))


def sum_finite(values: ColumnOrName) -> Column:
    """Sum an array's finite elements, exactly for integers up to 2^53; 0 for a null array."""

    def add_if_finite(acc: Column, x: Column) -> Column:
        return F.when(is_finite(x), acc + x).otherwise(acc)

    return F.coalesce(F.aggregate(values, F.lit(0.0), add_if_finite), F.lit(0.0))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal with optional sign, point, exponent and ASCII padding; else null."""
    text = as_column(text).cast("string")
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, accepting spreadsheet-style values like ``3.0``; null if invalid."""
    text = as_column(text)
    without_fraction = F.regexp_replace(text, _ZERO_FRACTION_PATTERN, "")
    return F.coalesce(text.try_cast("long"), without_fraction.try_cast("long"))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, unrounded; null if the denominator is zero."""
    return F.try_divide(100 * as_column(numerator), as_column(denominator))


def total(count: ColumnOrName) -> Column:
    """Sum a count or quantity column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def deterministic_uniform(key: ColumnOrName, *seeds: int) -> Column:
    """Hash an integer key and the seeds to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across task retries, repartitioning and added rows.
    """
    hash_inputs = [*map(F.lit, seeds), as_column(key)]
    digest = F.xxhash64(*(column.cast("long") for column in hash_inputs))
    return F.shiftrightunsigned(digest, 32) / float(2**32)
