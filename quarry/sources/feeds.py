"""Paged feeds: follow each page's link to the next until every page found is saved."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators.ranking import top_n_per_group


def _saved(frame: DataFrame, folder: str) -> DataFrame | None:
    try:
        return frame.sparkSession.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def crawl_feed(first: DataFrame, fetch: Callable[..., DataFrame], next_link: Column, folder: str,
               attempts: int = 5, follows: bool = False) -> DataFrame:
    """All pages that links lead to from the ``url`` column of ``first``, saved below ``folder``.

    ``fetch`` takes a table of URLs and returns a row for each with ``url``, ``status`` (``ok``
    or anything else) and its own columns, as :func:`quarry.sources.fetch.fetch_urls` does;
    ``next_link`` reads the next page's URL from such a row.  Every round fetches all links
    that lead to pages not saved yet, in parallel, and writes what it got.  A link that fails
    stays open and is tried again in the next round.  When ``attempts`` rounds in a row bring
    nothing new, the crawl stops with an error.  Links may lead in circles.

    A round has a fixed cost, and long feeds need many.  With ``follows``, ``fetch`` may go on
    from page to page by itself.  It then gets the URLs of all saved pages as a second table, so
    that it asks for none of them, and names for each page the URL it set out from (``origin``)
    and the number of links it followed from there (``ahead``).

    A crawl that was stopped goes on from the pages in ``folder`` and fetches none of them
    again.  Returns one row per page: what ``fetch`` gave, ``next_url``, ``round``, and ``step``,
    one more than that of the page that linked to it.
    """
    first = first.select("url", F.lit(1).alias("step")).filter("url IS NOT NULL")
    pages = _saved(first, folder)
    done = 0 if pages is None else pages.agg(F.max("round")).first()[0] or 0
    failed = 0

    def fetched(links: DataFrame) -> DataFrame:
        asked = links.select("url")
        if not follows:
            return _page_rows(fetch(asked).withColumns({"origin": F.col("url"), "ahead": F.lit(0)}), links, next_link, done)
        return _page_rows(fetch(asked, asked.limit(0) if pages is None else pages.select("url")), links, next_link, done)

    while True:
        links = first
        if pages is not None:
            onward = pages.select(F.col("next_url").alias("url"), (F.col("step") + 1).alias("step"))
            links = first.union(onward.filter("url IS NOT NULL")).join(pages.select("url"), "url", "left_anti")
        links = links.groupBy("url").agg(F.min("step").alias("step")).persist()
        try:
            if links.isEmpty():
                return pages if pages is not None else fetched(links)
            if failed == attempts:
                raise RuntimeError(f"{links.count()} links failed {attempts} times, such as {links.first()['url']}")
            done += 1
            fetched(links).write.mode("append").parquet(folder)
        finally:
            links.unpersist()
        pages = _saved(first, folder)
        more = pages is not None and not pages.filter(F.col("round") == done).isEmpty()
        failed = 0 if more else failed + 1


def _page_rows(fetched: DataFrame, links: DataFrame, next_link: Column, number: int) -> DataFrame:
    found = fetched.filter("status = 'ok'").withColumn("next_url", next_link)
    found = found.join(links.withColumnRenamed("url", "origin"), "origin").withColumn("step", F.col("step") + F.col("ahead"))
    # two ways may lead to a page: the shorter one counts
    return top_n_per_group(found, ["url"], [F.col("step")], 1, "_way").drop("_way", "origin", "ahead").withColumn("round", F.lit(number))
