"""Validation and typing of the manifest's ``size_bytes`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sizes must fit a signed 32-bit integer.
INT32_MIN = -2147483648
INT32_MAX = 2147483647

# An optional minus sign then ASCII digits, nothing else (no spaces, no '+').
SIZE_PATTERN = r"\A-?[0-9]+\z"


def _without_leading_zeros(size: Column) -> Column:
    return F.regexp_replace(size, r"\A(-?)0+(?=[0-9])", "$1")


def size_value(size: Column) -> Column:
    """The integer value of a valid size text, NULL for NULL or anything unparsable."""
    return F.when(size.rlike(SIZE_PATTERN), _without_leading_zeros(size).try_cast("bigint"))


def size_is_valid(size: Column) -> Column:
    """True when the text is NULL or a decimal integer within the signed 32-bit range."""
    in_range = size_value(size).between(F.lit(INT32_MIN), F.lit(INT32_MAX))
    return size.isNull() | F.coalesce(in_range, F.lit(False))
