"""String expressions: stripping, cleaning, slugs and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.strip() and str.split() see it.
_WS = r"(?U)\s"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True when the value is null or only white space."""
    return c.isNull() | (strip(c) == "")


def is_null_or_empty(c: Column) -> Column:
    """True for null or the empty string (a string of spaces is not empty)."""
    return c.isNull() | (c == "")


def clean_text(c: Column) -> Column:
    """Delete U+200B and carriage returns, turn newlines and tabs into spaces,
    collapse every white-space run to one space and strip both ends.

    Idempotent: cleaning twice gives the same text as cleaning once.
    """
    no_zw = F.regexp_replace(c, "[​\r]", "")
    spaced = F.regexp_replace(no_zw, "[\n\t]", " ")
    collapsed = F.regexp_replace(spaced, _WS + "+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def slugify(c: Column) -> Column:
    """Storefront handle: lower-case; space and ``/`` to ``-``; ``&`` to ``and``;
    then delete everything that is not a Unicode letter, digit or ``-``.
    Repeated hyphens are kept."""
    s = F.lower(c)
    s = F.translate(s, " /", "--")
    s = F.replace(s, F.lit("&"), F.lit("and"))
    return F.regexp_replace(s, r"[^\p{L}\p{N}-]", "")


def split_camel_case(c: Column) -> Column:
    """``MedianHouseholdIncome`` -> ``Median Household Income``."""
    return F.regexp_replace(c, r"(?<=[a-z0-9])(?=[A-Z])", " ")


def title_from_stem(c: Column) -> Column:
    """A display title from a file stem: separators to spaces, the word ``map``
    removed, each word capitalised (``wv_income_map`` -> ``Wv Income``)."""
    spaced = F.regexp_replace(c, "[_-]+", " ")
    no_map = F.regexp_replace(spaced, r"(?i)\bmap\b", "")
    words = F.filter(F.split(F.trim(F.regexp_replace(no_map, " +", " ")), " "), lambda w: w != "")
    cap = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    return F.array_join(cap, " ")
