"""Jobs over landed product search results (``catalog_pages``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.operators import catalog as ops
from quarry.session import work_path
from quarry.sinks import files
from quarry.sources import fetch, texts
from quarry.sources.tables import read_table
from quarry.streaming.incremental import product_id


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_pages")


def supplier_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier results normalised to nine fields."""
    return ops.supplier_products(_pages(spark, base_dir))


def listing_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace listing responses unnested to one row per product."""
    return ops.listing_products(_pages(spark, base_dir))


def listing_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide attribute row of every listing product."""
    return ops.listing_attributes(_pages(spark, base_dir))


def canonical_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed product as the common product record."""
    return ops.canonical_products(_pages(spark, base_dir))


def storefront_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storefront import rows of the deduplicated canonical products."""
    firsts = ops.dedupe_fingerprint(_pages(spark, base_dir))
    return ops.storefront_rows(ops.canonical_products(firsts))


def image_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image URLs of every landed product row."""
    return ops.image_url_rows(_pages(spark, base_dir))


def product_handles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slug handles of every landed product title."""
    return ops.product_handles(_pages(spark, base_dir))


def dedupe_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first landed row per product id."""
    return ops.dedupe_first(_pages(spark, base_dir))


def dedupe_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first landed row per canonical id or fingerprint."""
    return ops.dedupe_fingerprint(_pages(spark, base_dir))


def merge_catalogs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier-shaped rows, then listing-shaped rows, merged first-wins."""
    pages = J.with_key_texts(_pages(spark, base_dir), ["sku", "pid"])
    supplier = pages.filter(J.staged_has_key("sku")).select(*_pages(spark, base_dir).columns)
    listing = pages.filter(J.staged_has_key("pid")).select(*_pages(spark, base_dir).columns)
    return ops.merge_catalogs([("supplier", supplier, "sku"), ("listing", listing, "pid")])


def score_filter(spark: SparkSession, base_dir: str, min_score: float = 5.0) -> DataFrame:
    """Products with a discount margin of at least ``min_score`` percent, canonicalised."""
    return ops.score_filter(_pages(spark, base_dir), min_score)


def detail_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One detail record per distinct listing product id, tagged with the first
    keyword that found it.

    The detail records are the landed listing payloads: for each ``pid`` the
    most recently retrieved payload stands in for the detail response, and
    ids without one are dropped, as failed lookups are.
    """
    pages = _pages(spark, base_dir)
    firsts = ops.dedupe_first(pages).select(F.col("id").alias("pid"), "keyword")
    keyed = J.with_key_texts(pages, ["pid"]).select(J.staged_first_present(["pid"]).alias("pid"),
                                                    "retrieved_at", "keyword_no", "page", "pos", "payload")
    latest = ops.top_n_per_group(keyed.filter(F.col("pid").isNotNull()), ["pid"],
                                 [F.desc("retrieved_at"), F.asc("keyword_no"), F.asc("page"), F.asc("pos"),
                                  F.asc("payload")], 1, name="_r")
    details = latest.select("pid", F.col("payload").alias("detail"), F.col("retrieved_at").alias("fetched_at"))
    return ops.detail_lookup(firsts, details)


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of constant price of every product."""
    return ops.price_history(_pages(spark, base_dir))


def category_tree_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products found under every branch of the category taxonomy."""
    terms = texts.listed_terms(read_table(spark, base_dir, "term_files")).filter(F.col("category").isNotNull())
    return ops.category_counts(terms, _pages(spark, base_dir).select("keyword", product_id().alias("product_id")))


def write_storefront_catalog(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Landed results -> canonical products without repeats -> canonical Parquet
    (nested fields flattened to dotted columns) and JSONL, and the storefront
    CSV, whose rows are returned."""
    firsts = ops.dedupe_fingerprint(_pages(spark, base_dir))
    files.write_parquet(ops.flatten_structs(ops.canonical_products(firsts)), f"{out_dir}/canonical_parquet")
    products = spark.read.parquet(f"{out_dir}/canonical_parquet")
    files.write_jsonl(products, f"{out_dir}/canonical_jsonl")
    rows = ops.storefront_rows(products)
    files.write_csv(rows, f"{out_dir}/storefront_csv")
    return rows


def storefront_catalog_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the catalog in a new folder of the session's work folder; returns its storefront rows."""
    return write_storefront_catalog(spark, base_dir, work_path(spark, f"storefront-{uuid.uuid4().hex}"))


def url_fetch(spark: SparkSession, base_dir: str, cached: DataFrame | None = None, fetcher=None,
              threads: int = 16) -> DataFrame:
    """Fetch the image URLs of every deduplicated product, surviving failures; one
    row per product image with its status and content type.  URLs in ``cached`` (an
    earlier result) are not fetched again and have the status ``cached``."""
    products = ops.canonical_products(ops.dedupe_fingerprint(_pages(spark, base_dir)))
    targets = fetch.image_targets(products, "id", "image_urls")
    fetched = fetch.fetch_urls(targets, "url", cached, fetcher, threads=threads)
    out = fetch.with_extension(fetched, targets)
    return out.select("id", "url", "file", F.coalesce("status", F.lit("cached")).alias("status"), "http_status", "content_type", "error")
