"""Timelines, rates, forecasts, filled series and searches over the odd tables, against plain Python."""

import csv
import datetime as dt
import glob
import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from quarry.operators import catalog, profile, search
from quarry.plans import census, text
from quarry.sources.tables import read_table

STAGES = ["arrest", "detainer", "detention", "removal"]


def test_county_series_are_filled_between_known_years(spark, odd_dir, scratch):
    metrics = ["MedianHouseholdIncome", "Population"]
    known = defaultdict(lambda: defaultdict(lambda: (set(), set())))
    for r in census.county_panel_export(spark, odd_dir).collect():
        if r.Year is not None and 1000 <= r.Year <= 9999:
            for values, m in zip(known[r.CountyFIPS][r.Year], metrics):
                if r[m] is not None and r[m] >= 0:
                    values.add(r[m])
    want = {}
    for county, years in known.items():
        for year in range(min(years), max(years) + 1):
            row = []
            for i in (0, 1):
                points = {y: sum(v[i]) / len(v[i]) for y, v in years.items() if v[i]}
                before, after = [y for y in points if y <= year], [y for y in points if y >= year]
                if year in points or not before or not after:
                    row.append((points.get(year), False))
                else:
                    a, b = max(before), min(after)
                    row.append((pytest.approx(points[a] + (points[b] - points[a]) * (year - a) / (b - a)), True))
            want[county, year] = (row[0][0], row[1][0], row[0][1], row[1][1])
    found = census.write_filled_series(spark, odd_dir, f"{scratch}/series").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == want and len(found) == len(want)
    for folder in glob.glob(f"{scratch}/series/state=*"):
        assert len(glob.glob(f"{folder}/*.parquet")) == 1
        rows = [(r.CountyFIPS, r.Year) for r in spark.read.parquet(folder).collect()]
        assert rows == sorted(rows)


def test_case_search_ranks_by_rare_words(spark, odd_dir):
    cut = lambda t: re.findall(r"[^\W_]+", t.lower())
    docs = {r.doc_id: Counter(cut(r.clean_text)) for r in text.narrative_text_clean(spark, odd_dir).collect() if r.clean_text and cut(r.clean_text)}
    mean = sum(map(Counter.total, docs.values())) / len(docs)
    queries = ["harassed by my manager", "Complaint, the retaliated AFTER the complaint", "zzz", ""]
    want = []
    for no, query in enumerate(queries, 1):
        scores = Counter()
        for word in set(cut(query)):
            n = sum(word in d for d in docs.values())
            for i, d in docs.items():
                if f := d[word]:
                    scores[i] += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d.total() / mean)
        best = sorted((-round(s, 6), i) for i, s in scores.items())[:20]
        want += [(no, rank, i, pytest.approx(-s, abs=2e-6)) for rank, (s, i) in enumerate(best, 1)]
    found = sorted(tuple(r) for r in text.case_search(spark, odd_dir, queries=tuple(queries)).collect())
    assert found == want


def test_a_search_reads_only_the_parts_of_its_words(spark, scratch):
    docs = spark.createDataFrame([(str(i), f"w{i} common") for i in range(300)], "doc_id string, text string")
    search.write_word_index(docs, "text", scratch + "/index")
    found = search.search_word_index(spark, scratch + "/index", ["w7"])
    assert [r.doc_id for r in found.collect()] == ["7"]
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ (=|IN)", found._jdf.queryExecution().toString())


def test_supplier_numbers_are_given_as_written(spark):
    payloads = ['{"sku": 1e2, "price": 12.50, "stock": 7.0}', '{"sku": "a", "old": {"price": 4.10}, "price": 3.100, "inventory": -0.50}',
                '{"id": 10000000000000000001, "price": "5.0"}']
    rows = spark.createDataFrame([(p, dt.datetime(2024, 1, 1)) for p in payloads], "payload string, retrieved_at timestamp")
    found = catalog.supplier_products(rows).select("sku", "price", "inventory").collect()
    assert [tuple(r) for r in found] == [("1e2", "12.50", "7.0"), ("a", "3.100", "-0.50"), ("10000000000000000001", "5.0", "0")]


def test_profile_time_is_universal(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        document = json.loads(profile.profile_document(spark.createDataFrame([("1",)], "a string"), ["a"], ["a"]).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    made = dt.datetime.fromisoformat(document["generated_at"])
    assert abs((dt.datetime.now(dt.timezone.utc) - made).total_seconds()) < 600


def test_county_panel_files_are_in_order(spark, odd_dir, scratch):
    census.write_county_panel(spark, odd_dir, scratch + "/panel")
    folders = glob.glob(f"{scratch}/panel/county/state_abbr=*")
    assert len(folders) > 5
    for folder in folders:
        rows = []
        for path in sorted(glob.glob(f"{folder}/*.csv")):
            with open(path, newline="") as file:
                rows += [(r["CountyFIPS"], r["Year"] or "9999") for r in csv.DictReader(file)]
        assert rows == sorted(rows)
    assert os.path.isdir(f"{scratch}/panel/state")
