"""Odd values that once failed a job or changed its result. All rows here are made up for the tests."""

import json

import pytest

from quarry.operators import books, catalog, census, hazards, text
from quarry.plans import text as text_jobs
from quarry.plans.catalog import url_fetch
from quarry.sinks.geojson import write_collections
from quarry.sources.tables import read_table


def test_limit_of_zero_and_backslash(spark):
    rows = spark.createDataFrame([(1, "a\\b", "x", ["s"]), (2, "ab", "y", ["s"])], "id int, title string, author string, subjects array<string>")
    assert books.catalog_query(rows, limit=0).count() == 0 and books.distinct_values(rows, limit=0).count() == 0
    assert [r["id"] for r in books.catalog_query(rows, keyword="a\\b").collect()] == [1]


def test_malformed_link_has_no_absolute_url(spark):
    pages = spark.createDataFrame([(1, "http://a.b/", '<a href="http://[bad"><a href="c.zip">')], "page_id int, url string, html string")
    assert [r["abs_url"] for r in text.page_links(pages).orderBy("link_no").collect()] == [None, "http://a.b/c.zip"]


def test_listing_without_station_name(spark):
    lines = ["site_no\tdec_lat_va\tdec_long_va", "5s\t9n\t9n", "1\t40.5\t-90.5"]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no long, line string")
    found = hazards.gauge_sites(rows).collect()
    assert [(r["site_no"], r["station_nm"], r["lat"]) for r in found] == [("1", None, 40.5)]


def test_years_of_a_listing(spark):
    assert spark.range(1).select(census.listed_years(" 2012-2010, 2015,,2011 ")).first()[0] == [2010, 2011, 2012, 2015]


def test_zero_is_a_price_but_no_discount(spark):
    payload = json.dumps({"pid": "p", "sellPrice": 0, "discountPrice": 0, "nowPrice": 3, "listedNum": 0})
    rows = spark.createDataFrame([("k", None, payload)], "keyword string, retrieved_at string, payload string")
    found = catalog.listing_products(rows).first()
    assert (found["price"], found["discount_price"], found["listed_count"]) == ("0", "3", "0")


def test_no_features_give_an_empty_collection(spark, tmp_path):
    write_collections(spark.createDataFrame([], "feature string"), str(tmp_path / "out"), shards=1)
    assert [json.loads(r["value"])["features"] for r in spark.read.text(str(tmp_path / "out")).collect()] == [[]]


def test_all_images_are_fetched_but_the_cached(spark, tmp_path):
    urls = [f"http://img/{i}.jpg" for i in range(4)]
    row = json.dumps({"id": "p", "title": "t", "images": urls})
    spark.createDataFrame([("k", 1, 1, 1, row, None)], "keyword string, keyword_no int, page int, pos int, payload string, retrieved_at string"
                          ).write.parquet(str(tmp_path / "catalog_pages.parquet"))

    def fetcher(url):
        if url == urls[2]:
            raise OSError("gone")
        return 200, "image/png", b"x"

    found = url_fetch(spark, str(tmp_path), cached=spark.createDataFrame([(urls[0],)], "url string"), fetcher=fetcher)
    assert [r["status"] for r in found.orderBy("url").collect()] == ["cached", "ok", "failed", "ok"]


def test_union_keeps_every_row_and_column(spark, odd_dir):
    found = text_jobs.union_inputs(spark, odd_dir)
    inputs = {n: read_table(spark, odd_dir, n) for n in ("narratives", "documents", "conversations")}
    assert {r["input"]: r["count"] for r in found.groupBy("input").count().collect()} == {n: t.count() for n, t in inputs.items()}
    assert set(found.columns) == {"input"}.union(*(t.columns for t in inputs.values())) and dict(found.dtypes)["doc_id"] == "string"


def test_sql_tables_hold_the_records_twice(spark, odd_dir):
    records = text_jobs.narrative_text_clean(spark, odd_dir)
    wanted = sorted(map(str, records.select("doc_id", "clean_text", "clean_text").collect()))
    unique = records.groupBy("doc_id").count().filter("count > 1").isEmpty()
    for _ in range(2):
        found = text_jobs.sql_table_sink(spark, odd_dir, "kept_narratives")
        assert not unique or len(found.collect()) == len(wanted)
        assert found.filter("not clean_text <=> document_text").isEmpty() or not unique
    with pytest.raises(ValueError):
        text_jobs.sql_table_sink(spark, odd_dir, "kept_narratives", "fail")
    text_jobs.sql_table_sink(spark, odd_dir, "kept_narratives", "append")
    assert spark.table("kept_narratives").count() == 2 * len(wanted)
    spark.sql("drop table kept_narratives")
    spark.sql("drop table kept_narratives_documents")
