"""Column expressions on small rows built here, odd values included."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.dates import lenient_date, whole_days_between
from quarry.functions.numbers import parse_integer, parse_number, zfill
from quarry.functions.text import clean_text, slugify, split_camel_case


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_dates(spark):
    vals = ["2024-01-05", " 2024-01-31T23:30:00-05:00 ", "01/31/2024", "2024-02-29 10:11:12", "2024-13-45",
            "02/30/2024", "not a date", "", None, "#VALUE!", "2024-1-5", "1/5/2024"]
    got = one_col(spark, vals, lenient_date)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29),
                   None, None, None, None, None, None, None, None]


def test_whole_days_round_toward_zero(spark):
    df = spark.createDataFrame([("2024-01-01", "2024-06-29 23:00:00"), ("2024-01-01", "2024-06-30"),
                                ("2024-01-02", "2024-01-01 12:00:00"), ("2024-01-01", None)], "a string, b string")
    got = [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()]
    assert got == [180, 181, 0, None]


def test_numbers(spark):
    vals = ["34.0", "-1", " 7 ", "abc", "", None, "NaN", "1d", ".5", "1e3", "2020.0"]
    assert one_col(spark, vals, parse_number) == [34.0, -1.0, 7.0, None, None, None, None, None, 0.5, 1000.0, 2020.0]
    assert one_col(spark, ["2020", "2020.0", "2020.5", "x"], parse_integer) == [2020, 2020, None, None]
    assert one_col(spark, ["123", "123456", "01", None], lambda c: zfill(c, 5)) == ["00123", "123456", "00001", None]


def test_slug_and_labels(spark):
    assert one_col(spark, ["Pad & Stick / Café!"], slugify) == ["pad-and-stick---café"]
    assert one_col(spark, ["MedianHouseholdIncome", "Population"], split_camel_case) == [
        "Median Household Income", "Population"]


def test_clean_text_example(spark):
    # Made-up narrative text with zero-width spaces and Windows line ends.
    raw = "  Hello​\r\n\tworld  \n\nagain  done "
    assert one_col(spark, [raw, None], clean_text) == ["Hello world again done", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab .\t\n\r​ é")), max_size=30), min_size=1,
                max_size=5))
def test_clean_text_laws(spark, texts):
    once = one_col(spark, texts, clean_text)
    twice = one_col(spark, once, clean_text)
    assert once == twice
    for t in once:
        assert "  " not in t and "\t" not in t and "\n" not in t and "​" not in t
        assert t == t.strip()
