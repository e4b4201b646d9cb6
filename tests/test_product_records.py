"""Product and media records from small rows made up for the tests."""

import datetime as dt
import json

from quarry.operators import catalog


def pages(spark, payloads):
    rows = [(json.dumps(p), "lamp", 1, 1, i, dt.datetime(2024, 1, 1)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "payload string, keyword string, keyword_no int, page int, pos int, retrieved_at timestamp")


def test_canonical_products_fall_back_by_alias(spark):
    first = {"productId": 7, "name": " Lamp ", "desc": "d", "pricing": {"price": 4.5}, "sellPrice": 9, "sellerName": "S",
             "images": ["http://i/1.png", {"src": "http://i/2.png"}, "ftp://i/3"]}
    got = catalog.canonical_products(pages(spark, [first, {"title": "", "price": 0}])).orderBy("title").collect()
    empty, full = got
    assert (full["id"], full["raw_id"], full["title"], full["description"]) == ("7", "7", "Lamp", "d")
    assert (full["price"], full["vendor"], full["category"], full["currency"]) == ("4.5", "S", "uncategorised", "USD")
    assert full["image_urls"] == ["http://i/1.png", "http://i/2.png"] and full["tags"] == ["lamp"]
    assert (empty["title"], empty["price"], empty["vendor"], empty["raw_id"]) == ("", None, "unknown", None)


def test_listing_products_keep_zeros_and_order(spark):
    listed = [{"id": "a", "nameEn": "A", "sellPrice": 0, "discountPrice": 0, "nowPrice": 3, "twoCategoryName": "two"},
              {"id": "b", "nameEn": "B", "currency": None}]
    response = {"data": {"content": [{"productList": listed[:1]}, {}, {"productList": listed[1:]}]}}
    got = catalog.listing_products(pages(spark, [response, {"pid": "c", "productNameEn": "C"}, {"sku": "no listing"}]))
    rows = {r["id"]: r for r in got.collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert (rows["a"]["price"], rows["a"]["discount_price"], rows["a"]["category"]) == ("0", "3", "two")
    assert [rows[i]["product_no"] for i in "abc"] == [1, 2, 1]
    assert [rows[i]["currency"] for i in "abc"] == ["USD", None, "USD"]
