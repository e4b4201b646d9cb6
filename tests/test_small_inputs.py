"""Operators on small rows built here, covering odd cases."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import catalog, census, vectors
from quarry.operators.ranking import global_rank


def listing(spark, paths):
    rows = [(p, p.rsplit("/", 1)[-1], 100 * (i + 1), dt.datetime(2024, 1, 1)) for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, "path string, name string, size_bytes bigint, modified_at timestamp")


def test_global_rank_matches_sorted_order(spark):
    df = spark.range(500).select(((F.col("id") * 7919) % 500).alias("v"))
    for parts in (1, 3, 17):
        got = [(r.rank, r.v) for r in global_rank(df.repartition(parts), [F.desc("v")]).orderBy("rank").collect()]
        assert got == list(zip(range(1, 501), range(499, -1, -1)))


def test_max_similarity_example(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.6, 0.8]), (4, None), (5, [1.0, 0.0, 0.0])],
                               "vec_id bigint, embedding array<float>")
    got = {r.vec_id: (r.score, r.rank) for r in vectors.max_similarity(df, [1, 2]).collect()}
    assert abs(got[3][0] - 0.8) < 1e-6 and got[3][1] == 1
    assert got[4] == (None, 2) and got[5] == (None, 3)


def test_supplier_truthiness(spark):
    # Made-up supplier payloads with shifting types.
    payloads = [{"sku": "A", "price": "0", "sale_price": 5, "images": [], "image_urls": ["u1", {"url": "u2"}],
                 "inventory": 0, "stock": 7},
                {"product_id": 0, "id": 12, "title": "", "name": "N", "price": 0, "sale_price": None}]
    df = spark.createDataFrame([(json.dumps(p), dt.datetime(2024, 1, 1)) for p in payloads],
                               "payload string, retrieved_at timestamp")
    got = catalog.supplier_products(df).collect()
    assert (got[0].sku, got[0].price, got[0].images, got[0].inventory) == ("A", "0", ["u1", '{"url":"u2"}'], "7")
    assert (got[1].sku, got[1].title, got[1].price, got[1].images) == ("12", "N", "0", [])


def test_image_urls_and_fingerprint(spark):
    # Made-up product payloads.
    payloads = [{"image": "http://a/1.jpg", "images": ["http://a/1.jpg", {"src": "http://a/2.jpg"}, "ftp://x", 5]},
                {"title": " Lamp ", "gallery": [{"imageUrl": "https://b/1.png"}]},
                {"title": "Lamp", "productImageSet": ["https://b/1.png"]}]
    df = spark.createDataFrame([(json.dumps(p),) for p in payloads], "payload string").withColumn(
        "_v", F.try_parse_json("payload"))
    from quarry.functions.json import image_urls
    urls = [r[0] for r in df.select(image_urls(F.col("_v"))).collect()]
    assert urls == [["http://a/1.jpg", "http://a/2.jpg"], ["https://b/1.png"], ["https://b/1.png"]]
    from quarry.functions.json import with_key_texts
    staged = with_key_texts(df.drop("_v"), catalog.FINGERPRINT_KEYS)
    fps = [r[0] for r in staged.select(catalog.fingerprint(F.col("_v"))).collect()]
    import hashlib
    assert fps[1] == fps[2] == hashlib.sha1("Lamp|https://b/1.png".encode()).hexdigest()


def test_region_frames_grid(spark):
    panel = spark.createDataFrame([("1001", 2020, 1.0), ("1001", 2020, 3.0), ("01002", 2021, 5.0), ("9", None, 7.0)],
                                  "CountyFIPS string, Year int, MedianHouseholdIncome double")
    regions = spark.createDataFrame([("01001",), ("01002",), ("01003",)], "region_id string")
    got = sorted(tuple(r) for r in census.region_frames(panel, regions).collect())
    assert got == [(2020, "01001", 2.0), (2020, "01002", None), (2020, "01003", None),
                   (2021, "01001", None), (2021, "01002", 5.0), (2021, "01003", None)]


def test_importances_do_not_depend_on_how_training_rows_are_spread(spark, monkeypatch):
    from quarry.operators import ml
    # made-up stays: the label follows the colour
    rows = spark.createDataFrame([(i, "red" if i % 3 else "blue", str(i % 5), float(i % 3 > 0)) for i in range(400)],
                                 "row_no bigint, colour string, size string, label double").coalesce(1)
    whole = ml.feature_importance(rows, ["colour", "size"]).collect()
    monkeypatch.setattr(ml, "ROWS_PER_TASK", 100)
    assert ml.spread(rows, 400).rdd.getNumPartitions() == 4 and ml.spread(rows, 100).rdd.getNumPartitions() == 1
    parts = ml.feature_importance(rows, ["colour", "size"]).collect()
    # sums of fractions depend on their order in the last digits, and so does the rank of features without weight
    assert {r.feature: r.importance for r in parts} == pytest.approx({r.feature: r.importance for r in whole}, abs=1e-12)
    assert (parts[0].feature, parts[0].auc, parts[0].n_train) == (whole[0].feature, whole[0].auc, whole[0].n_train)
    assert whole[0].auc == 1.0 and whole[0].n_train + whole[0].n_valid == 400
