"""Gauges in alert areas, the current alert table, price periods, category counts and trained
embeddings against plain Python."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import catalog, hazards, vectors
from quarry.operators.spatial import points_in_areas
from quarry.plans import hazards as hazard_plans
from quarry.streaming import incremental


def plain_in_ring(ring, x, y):
    odd = False
    for (x1, y1, *_), (x2, y2, *_) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            odd = not odd
    return odd


def plain_inside(geometry, x, y):
    try:
        shape = json.loads(geometry)
        parts = {"Polygon": [shape["coordinates"]], "MultiPolygon": shape["coordinates"]}[shape["type"]]
    except (TypeError, KeyError, ValueError):
        return False
    return any(plain_in_ring(p[0], x, y) and not any(plain_in_ring(h, x, y) for h in p[1:]) for p in parts)


def test_points_in_polygons_with_holes(spark):
    rng = random.Random(7)

    def ring(x, y, size):
        corners = [[round(x + rng.uniform(-size, size), 3), round(y + rng.uniform(-size, size), 3)] for _ in range(rng.randrange(3, 9))]
        return corners + corners[:1] if rng.random() < 0.7 else corners

    def polygon():
        x, y, size = rng.uniform(-100, -80), rng.uniform(-5, 20), rng.choice([0.01, 0.5, 8, 60])
        return [ring(x, y, size), *(ring(x, y, size / 3) for _ in range(rng.randrange(3)))]

    shapes = [json.dumps({"type": "Polygon", "coordinates": polygon()}) for _ in range(60)]
    shapes += [json.dumps({"type": "MultiPolygon", "coordinates": [polygon() for _ in range(3)]}) for _ in range(30)]
    shapes += [None, "", "{", "[]", '{"type": "Point", "coordinates": [1, 2]}', '{"type": "Polygon", "coordinates": []}',
               '{"type": "Polygon"}', '{"type": "MultiPolygon", "coordinates": [[]]}', '{"type": "Polygon", "coordinates": [[]]}']
    points = [(i, rng.uniform(-110, -70), rng.uniform(-20, 30)) for i in range(400)]
    found = points_in_areas(spark.createDataFrame(points, "site int, lon double, lat double"),
                            spark.createDataFrame(list(enumerate(shapes)), "area int, geometry string"))
    want = {(i, a) for i, x, y in points for a, g in enumerate(shapes[:90]) if plain_inside(g, x, y)}
    assert len(want) > 500
    assert {tuple(r) for r in found.collect()} == want


def test_few_points_in_many_areas_are_spread_over_tasks(spark):
    points = spark.range(200).coalesce(1).selectExpr("id", "id / 100 lon", "id % 7 / 7D lat").distinct()
    square = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]})
    found = points_in_areas(points, spark.range(50).select(F.col("id").alias("area"), F.lit(square).alias("geometry")))
    per_task = [r[1] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 4 and max(per_task) < sum(per_task) / 2


def test_gauges_under_alerts_match_every_pair(spark, odd_dir):
    alerts = hazard_plans.alert_geojson_export(spark, odd_dir).collect()
    want = defaultdict(set)
    for g in hazard_plans.gauge_point_export(spark, odd_dir).collect():
        for a in alerts:
            if plain_inside(a.geometry, g.lon, g.lat):
                want[g.site_no, a.id or None].update({a.event} - {None})
    found = hazard_plans.gauges_under_alerts(spark, odd_dir).collect()
    assert want and {(r.site_no, r.alert_id): r.events for r in found} == {k: sorted(v) for k, v in want.items()}
    assert len(found) == len(want)


def version(alert):
    sent = None
    if alert.sent and alert.sent[:4].isdigit():
        try:
            sent = dt.datetime.fromisoformat(alert.sent).timestamp()
        except ValueError:
            pass
    return sent is not None, sent or 0, alert.slice_start, alert.page_no, alert.location, alert.feature_no, alert.payload


@pytest.mark.parametrize("files", [1, 5])
def test_alert_table_holds_the_newest_versions_in_any_order(spark, odd_dir, scratch, files):
    pages = spark.read.parquet(f"{odd_dir}/alert_pages.parquet")
    newest, without_id = {}, 0
    for a in hazards.flatten_alerts(pages, keep_payload=True).collect():
        if not a.id:
            without_id += 1
        elif a.id not in newest or version(a) > version(newest[a.id]):
            newest[a.id] = a
    landed, state = os.path.join(scratch, "landed"), os.path.join(scratch, "state")
    pages.orderBy(F.desc("slice_start")).repartition(files, F.rand(3)).write.parquet(landed)
    for _ in range(2):  # the second run finds nothing new
        found = incremental.current_alerts(spark, landed, f"{state}/table", f"{state}/checkpoint", f"{state}/aside",
                                           pages.schema, max_files_per_trigger=1)
        rows = {r.id: tuple(r) for r in found.collect()}
        assert rows == {i: tuple(a[c] for c in found.columns) for i, a in newest.items()}
    assert spark.read.parquet(f"{state}/aside").count() == without_id


def test_price_periods(spark):
    rng = random.Random(8)
    start, rows, seen = dt.datetime(2024, 1, 1), [], defaultdict(dict)
    for _ in range(600):
        at = start + dt.timedelta(days=rng.randrange(90))
        key, price = rng.choice(["a", "b", " b", "", None]), rng.choice([1, 2.5, "2.50", "0", 0, None, "n/a", True])
        payload = {"sku": key, "price": price} if rng.random() < 0.5 else {"pid": key, "sellPrice": price}
        rows.append((json.dumps(payload), at))
        if key and not isinstance(price, bool) and price not in (None, "n/a"):
            times = seen["supplier" if "sku" in payload else "listing", key]
            times[at] = min(float(price), times.get(at, 1e9))
    want = set()
    for (source, key), times in seen.items():
        periods = []
        for at, price in sorted(times.items()):
            if not periods or periods[-1][1] != price:
                periods.append((at, price))
        ends = [at for at, _ in periods[1:]] + [None]
        want |= {(source, key, at, end, price) for (at, price), end in zip(periods, ends)}
    rows += [("{}", start), ("no json", start), (None, start), *rows[:50]]
    found = catalog.price_history(spark.createDataFrame(rows, "payload string, retrieved_at timestamp_ntz")).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_category_counts_cover_all_branches_below(spark):
    terms = [("A > B > x", "x"), ("A>C > y", "y"), (" A > B > x ", "x"), ("A", "A"), ("D > > z", "z"), ("D > x", "x"), (">", ""), ("E > q", "q")]
    products = [("x", "1"), ("x", "2"), ("x", "1"), ("y", "2"), ("y", "3"), ("A", "4"), ("z", None), ("other", "9"), ("", "8")]
    found = catalog.category_counts(spark.createDataFrame(terms, "category string, term string"),
                                    spark.createDataFrame(products, "keyword string, product_id string"))
    assert {r.category: (r.depth, r.n_products) for r in found.collect()} == {
        "A": (1, 4), "A > B": (2, 2), "A > B > x": (3, 2), "A > C": (2, 2), "A > C > y": (3, 2), "D": (1, 2), "D > z": (2, 0),
        "D > x": (2, 2), "E": (1, 0), "E > q": (2, 0)}


def test_texts_on_one_subject_are_close_without_a_common_word(spark):
    rng = random.Random(9)
    subjects = [[f"{name}{i}" for i in range(16)] for name in ("river", "market")]
    rows = [(i, " ".join(rng.choices(subjects[i % 2], k=12))) for i in range(600)]
    probes = [" ".join(subject[half:half + 8]) for subject in subjects for half in (0, 8)]
    rows += [(1000 + i, text) for i, text in enumerate(probes)] + [(2000, "unheard"), (2001, ""), (2002, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r.embedding for r in vectors.trained_embeddings(docs, dims=32, most_words=32).collect()}
    assert found.pop(2001) is None and found.pop(2002) is None
    assert all(abs(sum(x * x for x in e) - 1) < 1e-3 for e in found.values())

    def score(a, b):
        return sum(x * y for x, y in zip(found[1000 + a], found[1000 + b]))

    assert min(score(0, 1), score(2, 3)) > max(score(0, 2), score(0, 3), score(1, 2), score(1, 3)) + 0.5
    assert vectors.trained_embeddings(docs.filter("doc_id > 2000")).filter("embedding IS NOT NULL").count() == 0
