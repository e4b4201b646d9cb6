"""Lenient date parsing for hand-made spreadsheets and feeds.

Accepted forms, after surrounding white space is removed:

* ``YYYY-MM-DD``, optionally followed by a time after a space or ``T`` and an
  optional zone; the wall-clock date and time are kept and the zone dropped;
* ``MM/DD/YYYY``.

Anything else, and impossible calendar dates, give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip

ISO_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
               r"(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?"
               r" ?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$")
US_PATTERN = r"^\d{2}/\d{2}/\d{4}$"


def lenient_date(c: Column) -> Column:
    """The calendar date of a lenient date text, or null."""
    s = strip(c.cast("string"))
    return (F.when(s.rlike(ISO_PATTERN), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
            .when(s.rlike(US_PATTERN), F.try_to_date(s, "MM/dd/yyyy")))


def seconds_of_day(c: Column) -> Column:
    """Seconds since midnight of the wall-clock time in the text (0 when the text
    has no time); null when the time is impossible or the date does not parse."""
    s = strip(c.cast("string"))
    # a text with a date has its time at fixed places, and seconds only after a second colon
    h, m, sec = (F.coalesce(part.try_cast("int"), F.lit(0)) for part in (
        F.substring(s, 12, 2), F.substring(s, 15, 2), F.when(F.substring(s, 17, 1) == ":", F.substring(s, 18, 2))))
    return F.when(lenient_date(c).isNotNull() & (h < 24) & (m < 60) & (sec < 60), h * 3600 + m * 60 + sec)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` text timestamps, rounded toward zero.

    Worked out from calendar dates and wall-clock seconds, so the result does
    not depend on the session time zone.
    """
    d0, d1 = lenient_date(start), lenient_date(end)
    s0, s1 = seconds_of_day(start), seconds_of_day(end)
    secs = F.datediff(d1, d0).cast("bigint") * 86400 + (s1 - s0)
    # Spark's remainder keeps the sign of the dividend, so this truncates toward zero.
    return ((secs - secs % 86400) / 86400).cast("bigint")


def lenient_timestamp(c: Column) -> Column:
    """The wall-clock timestamp (``timestamp_ntz``) of a lenient date text."""
    date = lenient_date(c)
    sod = seconds_of_day(c)
    return F.when(sod.isNotNull(),
                  F.timestamp_add("SECOND", sod, date.cast("timestamp_ntz")))
