"""Lenient number parsing for columns that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip

# A plain decimal number with an optional exponent: 34, -1, 34.0, .5, 1e6.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parse_number(c: Column) -> Column:
    """The stripped text as a double, or null when it is not a decimal number.

    ``NaN``, ``Infinity`` and type suffixes such as ``1d`` are rejected, which a
    bare cast would accept.
    """
    s = strip(c.cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_integer(c: Column) -> Column:
    """An integer from text such as ``2020`` or ``2020.0``; null otherwise."""
    d = parse_number(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def zfill(c: Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` characters, never truncating."""
    s = c.cast("string")
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)
