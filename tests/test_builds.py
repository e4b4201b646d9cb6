"""Jobs that write their results: what is read back must be what was computed."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from helpers import rows_of
from quarry.operators import catalog as catalog_ops
from quarry.plans import  catalog, hazards, text


def truthy_text(payload, keys, default=None):
    """The JSON text of the first truthy value among ``keys``."""
    for key in keys:
        value = payload.get(key)
        if value:
            return value if isinstance(value, str) else json.dumps(value)
    return default


def test_storefront_build(spark, sf001, scratch):
    rows = rows_of(catalog.write_storefront_catalog(spark, sf001, scratch))
    assert rows == rows_of(catalog.storefront_rows(spark, sf001))
    assert spark.read.parquet(f"{scratch}/canonical_parquet").count() == len(rows)
    assert spark.read.json(f"{scratch}/canonical_jsonl").count() == len(rows)
    csv = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/storefront_csv")
    assert Counter(r[0] for r in csv.select("Variant SKU").collect()) == Counter(r[9] for r in rows)


def test_alert_collections_hold_every_alert(spark, sf001, scratch):
    alerts = hazards.write_alert_geojson(spark, sf001, scratch)
    shards = [json.loads(r[0]) for r in spark.read.text(scratch).select("value").collect()]
    assert len(shards) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(len(s["features"]) for s in shards) == alerts.count() > 0


def test_supplier_fields(spark, sf001):
    rows = pq.read_table(f"{sf001}/catalog_pages.parquet", columns=["payload"]).column(0).to_pylist()
    want = []
    for raw in rows:
        p = json.loads(raw)
        want.append((raw, truthy_text(p, ["sku", "product_id", "id"]), truthy_text(p, ["price", "sale_price"], "0"),
                     truthy_text(p, ["compare_at_price", "market_price"]), truthy_text(p, ["inventory", "stock"], "0")))
    got = catalog.supplier_products(spark, sf001).select("raw", "sku", "price", "compare_at_price", "inventory")
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_score_filter_keeps_the_margin(spark):
    payloads = [{"id": "a", "market_price": 10, "price": 9}, {"id": "b", "market_price": 10, "price": 9.9},
                {"id": "c", "price": 3}, {"id": "d", "market_price": "20", "price": "5"}]
    rows = spark.createDataFrame([(json.dumps(p), "k") for p in payloads], "payload string, keyword string")
    got = {r["id"]: r["_score"] for r in catalog_ops.score_filter(rows).collect()}
    assert got == {"a": 10.0, "d": 75.0}


def test_keyword_corpus(spark, odd_dir):
    def clean(value):
        return " ".join(value.replace("​", "").replace("\r", "").split())

    docs = pq.read_table(f"{odd_dir}/documents.parquet").column("text").to_pylist()
    chats = pq.read_table(f"{odd_dir}/conversations.parquet")
    want = [("documents", clean(line)) for t in docs if t is not None for line in t.split("\n")]
    if "text" in chats.column_names:
        want += [("conversations", clean(t)) for t in chats.column("text").to_pylist() if t is not None]
    assert Counter(map(tuple, text.keyword_corpus(spark, odd_dir).collect())) == Counter(w for w in want if w[1])
