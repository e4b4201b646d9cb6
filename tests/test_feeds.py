"""Crawling paged feeds whose links fail, lead in circles or are followed by two runs."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.sources.feeds import crawl_feed

# made-up pages: two feeds that end in circles, one page that links to itself, one without a link
LINKS = {"a1": "a2", "a2": "a3", "a3": "a4", "a4": "a1", "b1": "b2", "b2": "a3", "c1": "c1", "d1": None}
STEPS = {"a1": 1, "a2": 2, "a3": 3, "a4": 4, "b1": 1, "b2": 2, "c1": 1, "d1": 1}


class Server:
    """Answers from LINKS and refuses the first ``refusals`` requests of each page."""

    def __init__(self, refusals=0, down_after=None):
        self.asked, self.refusals, self.down_after = [], refusals, down_after

    def fetch(self, urls):
        rows = []
        for (url,) in urls.collect():
            if self.down_after is not None and len(self.asked) >= self.down_after:
                raise ConnectionError("stopped for the test")
            self.asked.append(url)
            ok = self.asked.count(url) > self.refusals
            rows.append((url, "ok" if ok else "failed", LINKS[url] if ok else None, url.upper() if ok else None))
        return urls.sparkSession.createDataFrame(rows, "url string, status string, link string, body string").cache()


def first_pages(spark):
    return spark.createDataFrame([("a1",), ("b1",), ("c1",), ("d1",), ("a1",), (None,)], "url string")


def steps(found):
    rows = [(r.url, r.step) for r in found.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize("refusals", [0, 2])
def test_all_pages_are_found_once(spark, scratch, refusals):
    server = Server(refusals)
    found = crawl_feed(first_pages(spark), server.fetch, F.col("link"), os.path.join(scratch, "pages"))
    assert steps(found) == STEPS
    assert sorted(server.asked) == sorted(list(LINKS) * (refusals + 1))


def test_a_stopped_crawl_goes_on_without_fetching_saved_pages(spark, scratch):
    folder = os.path.join(scratch, "pages")
    first, second = Server(down_after=6), Server()
    with pytest.raises(ConnectionError):
        crawl_feed(first_pages(spark), first.fetch, F.col("link"), folder)
    saved = set(steps(spark.read.parquet(folder)))
    assert saved and saved < set(LINKS)
    assert steps(crawl_feed(first_pages(spark), second.fetch, F.col("link"), folder)) == STEPS
    assert set(second.asked) == set(LINKS) - saved


def test_links_that_always_fail_end_the_crawl(spark, scratch):
    folder = os.path.join(scratch, "pages")
    with pytest.raises(RuntimeError, match="4 links failed 3 times"):
        crawl_feed(first_pages(spark), Server(99).fetch, F.col("link"), folder, attempts=3)
    assert steps(crawl_feed(first_pages(spark), Server().fetch, F.col("link"), folder)) == STEPS


def test_no_first_page(spark, scratch):
    nothing = first_pages(spark).filter("url = 'x'")
    assert crawl_feed(nothing, Server().fetch, F.col("link"), os.path.join(scratch, "pages")).collect() == []


def test_a_fetch_that_follows_links_needs_few_rounds(spark, scratch):
    folder, asked = os.path.join(scratch, "pages"), []
    # made-up feed: 40 pages in a circle, entered at two places, with at most 15 followed from each
    links = {f"p{i}": f"p{(i + 1) % 40}" for i in range(40)}

    def fetch(urls, saved):
        known, rows = {r.url for r in saved.collect()}, []
        for (origin,) in urls.collect():
            url = origin
            for ahead in range(15):
                if url in known:
                    break
                asked.append(url)
                rows.append((url, "ok", links[url], origin, ahead))
                url = links[url]
        return spark.createDataFrame(rows, "url string, status string, link string, origin string, ahead int").cache()

    first = spark.createDataFrame([("p0",), ("p10",)], "url string")
    found = crawl_feed(first, fetch, F.col("link"), folder, follows=True)
    assert found.agg(F.max("round")).first()[0] == 2
    assert steps(found) == {f"p{i}": i + 1 if i < 10 else i - 9 for i in range(40)}
    before = len(asked)
    assert steps(crawl_feed(first, fetch, F.col("link"), folder, follows=True)) == steps(found) and len(asked) == before
