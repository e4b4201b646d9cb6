"""Fetching tables of URLs on executors, surviving failures.

Fetches repeat on task retries and on every action, so they must be
read-only; land the responses (write them) before fanning out.  With
``partitions``, that number times the threads per task caps the load on the servers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, status string, http_status int, content_type string, content binary, error string"


def http_fetch(url: str, timeout: float = 10.0) -> tuple[int, str | None, bytes]:
    """GET ``url``; returns (HTTP status, content type, body)."""
    import urllib.request
    req = urllib.request.Request(url, headers={"User-Agent": "quarry-fetch/1"})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.status, resp.headers.get("Content-Type"), resp.read()


def fetch_urls(urls: DataFrame, url_col: str = "url", cached: DataFrame | None = None, fetcher=None,
               partitions: int | None = None, threads: int = 8) -> DataFrame:
    """Fetch every distinct URL not in ``cached`` (a table with ``url_col``).

    Each row gets ``status`` ok or failed, the HTTP status, content type,
    body and error text; a failing URL never fails the job.
    """
    fetch = fetcher or http_fetch
    todo = urls.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    if cached is not None:
        todo = todo.join(cached.select(F.col(url_col).alias("url")), "url", "left_anti")

    def one(url: str):
        try:
            code, ctype, body = fetch(url)
            return (url, "ok", int(code), ctype, body, None)
        except Exception as exc:
            return (url, "failed", None, None, None, f"{type(exc).__name__}: {exc}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for b in batches:
                for at in range(0, len(b), 4 * threads):  # few bodies in memory at a time
                    rows = list(pool.map(one, b["url"].iloc[at:at + 4 * threads]))
                    yield pd.DataFrame(rows, columns=["url", "status", "http_status", "content_type", "content", "error"])

    if partitions is not None:
        todo = todo.repartition(partitions, "url")
    return todo.mapInPandas(run, FETCH_SCHEMA)


def image_targets(products: DataFrame, id_col: str, urls_col: str, per_product: int | None = None) -> DataFrame:
    """The image URLs of each product, or the first ``per_product`` of them, with the
    file name they are saved under (``{id}_{i}.jpg``)."""
    urls = F.col(urls_col) if per_product is None else F.slice(urls_col, 1, per_product)
    return products.select(id_col, F.posexplode(urls).alias("i", "url")).select(
        id_col, "url", F.concat(F.col(id_col), F.lit("_"), F.col("i").cast("string"), F.lit(".jpg")).alias("file"))


def with_extension(fetched: DataFrame, targets: DataFrame) -> DataFrame:
    """Save names with ``.png`` when the server says the image is PNG."""
    out = targets.join(fetched, "url", "left")
    png = F.coalesce(F.lower(F.col("content_type")), F.lit("")).contains("png")
    return out.withColumn("file", F.when(png, F.regexp_replace("file", r"\.jpg$", ".png")).otherwise(F.col("file")))
