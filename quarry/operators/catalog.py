"""Product catalogs: normalising landed search results, fingerprints,
first-wins dedupe, merges and storefront import rows.

Payloads stay JSON text at rest and are parsed once per row into a VARIANT
(``_v``).  "First" always means an explicit order, by default
``retrieved_at, keyword_no, page, pos, payload``, never arrival order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import json as J
from quarry.functions.numbers import parse_number
from quarry.functions.text import slugify, strip
from quarry.operators.ranking import top_n_per_group

CRAWL_ORDER = ["retrieved_at", "keyword_no", "page", "pos", "payload"]

# Supplier result fields: output name, aliases in priority order, default.
SUPPLIER_FIELDS = [
    ("sku", ["sku", "product_id", "id"], None),
    ("title", ["title", "name"], None),
    ("price", ["price", "sale_price"], "0"),
    ("compare_at_price", ["compare_at_price", "market_price"], None),
    ("vendor", ["vendor", "supplier", "store_name"], None),
    ("inventory", ["inventory", "stock"], "0"),
]
SUPPLIER_IMAGE_KEYS = ["images", "image_urls"]

# Marketplace listing fields (ten): output name and aliases in priority order;
# the landed listing shape names some fields differently from the live API.
LISTING_FIELDS = [
    ("id", ["id", "pid"]),
    ("name", ["nameEn", "productNameEn"]),
    ("sku", ["sku", "productSku"]),
    ("image", ["bigImage", "productImage"]),
    ("price", ["sellPrice"]),
    ("discount_price", ["discountPrice", "nowPrice"]),
    ("category", ["threeCategoryName", "twoCategoryName"]),
    ("listed_count", ["listedNum"]),
    ("inventory", ["warehouseInventoryNum"]),
]

# Payload keys of a listing that its attribute row shows, each as a column in snake case.
LISTING_KEYS = """
    id spu sku nameEn description bigImage productType customization isPersonalized hasCECertification
    categoryId oneCategoryId oneCategoryName twoCategoryId twoCategoryName threeCategoryName
    sellPrice nowPrice discountPrice discountPriceRate
    warehouseInventoryNum totalVerifiedInventory totalUnVerifiedInventory verifiedWarehouse
    supplierName listedNum saleStatus authorityStatus deliveryCycle createAt
""".split()
# Landed rows name some keys differently.
LANDED_KEYS = {"id": "pid", "sku": "productSku", "nameEn": "productNameEn", "bigImage": "productImage"}

# Canonical product defaults.
DEFAULT_CURRENCY = "USD"

# Constant storefront import columns.
STOREFRONT_COLUMNS = ["Handle", "Title", "Body (HTML)", "Vendor", "Type", "Tags", "Published", "Option1 Name",
                      "Option1 Value", "Variant SKU", "Variant Price", "Variant Inventory Qty",
                      "Variant Requires Shipping", "Variant Taxable", "Image Src"]


def with_payload(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_v``, the payload parsed once as VARIANT."""
    return df.withColumn("_v", J.parse(F.col(payload_col)))


def _k(key: str) -> str:
    return f"$['{key}']"


def snake_case(key: str) -> str:
    """``categoryId`` as ``category_id``."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", key).lower()


def supplier_products(df: DataFrame) -> DataFrame:
    """Nine supplier product fields, each the first truthy alias (else its
    default), plus ``raw`` and ``retrieved_at``."""
    keys = [k for _, aliases, _ in SUPPLIER_FIELDS for k in aliases] + SUPPLIER_IMAGE_KEYS
    staged = J.with_written_numbers(J.with_key_texts(df, keys), keys)
    cols = [J.staged_first_truthy(aliases, default).alias(name) for name, aliases, default in SUPPLIER_FIELDS]
    lists = [F.when(J.js_truthy(f"_j_{k}") & F.col(f"_j_{k}").startswith("["),
                    F.from_json(F.col(f"_j_{k}"), "array<string>")) for k in SUPPLIER_IMAGE_KEYS]
    images = F.coalesce(*lists, F.array().cast("array<string>"))
    out = staged.select(*cols, images.alias("images"), F.col("payload").alias("raw"), "retrieved_at")
    return out.select("sku", "title", "price", "compare_at_price", "images", "vendor", "inventory", "raw",
                      "retrieved_at")


def listing_products(df: DataFrame) -> DataFrame:
    """One row per listed product of marketplace listing responses.

    A response with ``data.content[].productList[]`` is unnested in order; a
    landed row that is already one listing product (it has ``pid``) gives
    itself.  Ten fields; discount falls back to ``nowPrice``, category level 3
    to level 2, and currency is USD when the key is absent.
    """
    v = F.col("_v")
    blocks = J.elements(v, "$.data.content")
    nested = F.flatten(F.transform(blocks, lambda b: F.coalesce(J.elements(b, "$.productList"),
                                                                F.array().cast("array<variant>"))))
    products = F.when(blocks.isNotNull(), nested).when(J.has_key(v, "pid"), F.array(v))
    exploded = with_payload(df).select("keyword", "retrieved_at",
                                       F.posexplode(products).alias("product_no", "p"))
    keys = sorted({k for _, aliases in LISTING_FIELDS for k in aliases} | {"currency"})
    staged = exploded.select("keyword", "retrieved_at", "product_no",
                             *[F.to_json(J.field(F.col("p"), _k(k))).alias(f"_j_{k}") for k in keys])
    staged = J.with_text_layers(staged, keys)
    # a price or count of 0 is a value; only a discount or category of nothing gives way
    pick = lambda name, keys: (J.staged_first_truthy(keys) if name in ("discount_price", "category") else
                               F.coalesce(*(J.staged_text(k) for k in keys)))
    cols = [pick(name, aliases).alias(name) for name, aliases in LISTING_FIELDS]
    currency = F.when(J.staged_has_key("currency"), J.staged_text("currency")).otherwise(DEFAULT_CURRENCY)
    return staged.select("keyword", "retrieved_at", (F.col("product_no") + 1).alias("product_no"), *cols,
                         currency.alias("currency"))


def listing_attributes(df: DataFrame) -> DataFrame:
    """The wide 35-field listing attribute row of every listing-shaped row."""
    keys = sorted({*LISTING_KEYS, *LANDED_KEYS.values()}
                  | {"pid", "videoList", "isVideo", "addMarkStatus", "currency"})
    staged = J.with_key_texts(df, keys)
    rows = staged.filter(J.staged_has_key("pid") | J.staged_has_key("id"))
    cols = [F.coalesce(*(J.staged_text(k) for k in (key, LANDED_KEYS.get(key)) if k)).alias(snake_case(key))
            for key in LISTING_KEYS]
    video = F.when(J.js_truthy("_j_videoList") & F.col("_j_videoList").startswith("["),
                   F.from_json(F.col("_j_videoList"), "array<string>"))
    video_list = F.coalesce(video, F.array().cast("array<string>"))
    has_video = J.js_truthy("_j_isVideo")
    free = F.coalesce(F.col("_j_addMarkStatus").try_cast("double") == 1, F.lit(False))
    currency = F.when(J.staged_has_key("currency"), J.staged_text("currency")).otherwise(DEFAULT_CURRENCY)
    out = rows.select("keyword", "retrieved_at", *cols, video_list.alias("video_list"), has_video.alias("has_video"),
                      free.alias("is_free_shipping"), currency.alias("currency"))
    return out


FINGERPRINT_KEYS = ["id", "productId", "product_id", "title", "name"]


def fingerprint(v: Column | str) -> Column:
    """Canonical product id: the first present id field, else the SHA-1 of
    ``title|first image URL``, so products without ids still dedupe.

    Reads the staged key texts of :data:`FINGERPRINT_KEYS` and the parsed
    payload ``v``, a VARIANT column or its name (for the images)."""
    ids = J.staged_first_present(["id", "productId", "product_id"])
    title = strip(J.staged_first_truthy(["title", "name"], ""))
    img = F.coalesce(F.get(J.image_urls(v), 0), F.lit(""))
    return F.coalesce(ids, F.sha1(F.encode(F.concat(title, F.lit("|"), img), "UTF-8")))


def first_per_key(df: DataFrame, key: str, order: list[str] = CRAWL_ORDER) -> DataFrame:
    """The first row per key in ``order`` (ties broken by every order column).

    Planned as ``row_number() <= 1`` with a group limit, so each task keeps a
    single row per key before the shuffle, however hot the key.
    """
    return top_n_per_group(df, [key], [F.col(c) for c in order], 1, name="_first").drop("_first")


def dedupe_first(df: DataFrame) -> DataFrame:
    """The first row per product id (``pid`` else ``sku``), rows without one dropped."""
    staged = J.with_key_texts(df, ["pid", "sku", "categoryName", "category"])
    keyed = staged.select(
        J.staged_first_present(["pid", "sku"]).alias("id"), "keyword",
        J.staged_first_present(["categoryName", "category"]).alias("category"), *CRAWL_ORDER)
    keyed = keyed.filter(F.col("id").isNotNull())
    return first_per_key(keyed, "id").select("id", "keyword", "category", "payload")


def dedupe_fingerprint(df: DataFrame) -> DataFrame:
    """The first row per canonical id (see :func:`fingerprint`)."""
    staged = J.with_key_texts(df, FINGERPRINT_KEYS)
    keyed = staged.select(fingerprint("_v").alias("canonical_id"), "keyword", *CRAWL_ORDER)
    return first_per_key(keyed, "canonical_id").select("canonical_id", "keyword", "retrieved_at", "payload")


def price_history(pages: DataFrame) -> DataFrame:
    """Periods of constant price per ``source`` and ``product_id``.

    ``valid_from`` is the first time a price was seen after another one, ``valid_to`` that of
    the next period, null for the current one.  The source is ``supplier`` for payloads with a
    ``sku``, else ``listing`` for those with a ``pid``.  Of several prices seen at one time the
    lowest counts.  Rows without id or numeric price are left out.

    Unchanged prices are dropped within each month before a product's months meet, so that a
    product seen very often is spread over tasks.
    """
    staged = J.with_key_texts(pages, ["sku", "pid", "price", "sellPrice"])
    supplier, listing = J.staged_has_key("sku"), J.staged_has_key("pid")

    def either(first: str, second: str) -> Column:
        return F.when(supplier, J.staged_text(first)).when(listing, J.staged_text(second))

    seen = staged.select(F.when(supplier, "supplier").when(listing, "listing").alias("source"),
                         either("sku", "pid").alias("product_id"), F.col("retrieved_at").alias("valid_from"),
                         parse_number(either("price", "sellPrice")).alias("price"))
    seen = (seen.filter((F.col("product_id") != "") & F.col("price").isNotNull())
            .groupBy("source", "product_id", "valid_from").agg(F.min("price").alias("price")))
    product = ["source", "product_id"]
    for group in ([*product, F.trunc("valid_from", "month")], product):
        before = F.lag("price").over(Window.partitionBy(*group).orderBy("valid_from"))
        seen = seen.withColumn("_before", before).filter(~F.col("price").eqNullSafe(F.col("_before"))).drop("_before")
    until = F.lead("valid_from").over(Window.partitionBy(*product).orderBy("valid_from"))
    return seen.select(*product, "valid_from", until.alias("valid_to"), "price")


def category_counts(terms: DataFrame, products: DataFrame) -> DataFrame:
    """``category``, ``depth`` and ``n_products`` for every branch of a category tree.

    ``terms`` has the ``category`` path of each search ``term``, with ``>`` between segments;
    ``products`` the ``keyword`` and ``product_id`` of what was found.  A branch counts the
    distinct products found by the terms of its own path and of all paths below it.
    """
    segments = F.filter(F.transform(F.split("category", ">"), strip), lambda s: s != "")
    paths = terms.select("term", segments.alias("path")).filter(F.size("path") > 0).distinct()
    branches = paths.select("term", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("path")), lambda n: F.struct(
            F.array_join(F.slice("path", 1, n), " > ").alias("category"), n.alias("depth")))).alias("b")).select("term", "b.*")
    branches = branches.distinct()
    found = products.filter(F.col("product_id").isNotNull()).select("keyword", "product_id").distinct()
    counts = (branches.join(found, branches["term"] == found["keyword"]).select("category", "product_id").distinct()
              .groupBy("category").agg(F.count(F.lit(1)).alias("n_products")))
    return (branches.select("category", "depth").distinct().join(counts, "category", "left")
            .select("category", "depth", F.coalesce("n_products", F.lit(0)).alias("n_products")))


def merge_catalogs(inputs: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Union catalogs and keep the first row per ``(source, raw_id or id)``.

    ``inputs`` lists ``(source, rows, raw_id_key)`` in priority order: an
    earlier input wins, then crawl order.  Rows whose key is null are each kept.
    """
    parts = []
    for no, (source, rows, raw_key) in enumerate(inputs):
        staged = J.with_key_texts(rows, sorted({raw_key, "id"}))
        parts.append(staged.select(
            F.lit(source).alias("source"), J.staged_text(raw_key).alias("raw_id"), J.staged_text("id").alias("_id"),
            F.lit(no).alias("_input"), "keyword", *CRAWL_ORDER))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    part_key = F.when(F.col("raw_id").isNotNull() & (F.col("raw_id") != ""), F.col("raw_id")).otherwise(F.col("_id"))
    keyed = allrows.withColumn("_key", part_key)
    with_key = keyed.filter(F.col("_key").isNotNull()).withColumn("_mk", F.concat_ws("\u0000", "source", "_key"))
    firsts = first_per_key(with_key, "_mk", ["_input", *CRAWL_ORDER])
    unkeyed = keyed.filter(F.col("_key").isNull())
    cols = ["source", "raw_id", "keyword", "retrieved_at", "payload"]
    return firsts.select(*cols).unionByName(unkeyed.select(*cols))


def image_url_rows(df: DataFrame) -> DataFrame:
    """Each row's image URLs, distinct and in order."""
    return with_payload(df).select("keyword", "page", "pos", "retrieved_at",
                                   J.image_urls("_v").alias("urls"))


def product_handles(df: DataFrame) -> DataFrame:
    """Storefront slug handle of every row's product title."""
    title = J.staged_first_truthy(["title", "productNameEn"], "")
    return J.with_key_texts(df, ["title", "productNameEn"]).select("keyword", "page", "pos", "retrieved_at",
                                                                    slugify(title).alias("handle"))


CANONICAL_KEYS = sorted(set(FINGERPRINT_KEYS) | {"sku", "pid", "productNameEn", "description", "desc", "price",
                                                  "salePrice", "minPrice", "sellPrice", "storeName", "sellerName",
                                                  "vendor", "categoryName", "category", "currency", "url",
                                                  "productUrl"})


def canonical_products(df: DataFrame, source: str = "dsers", keep: list[str] | None = None,
                       vendor: str = "unknown", category: str = "uncategorised") -> DataFrame:
    """Map any product payload to the common 14-field product record.

    Fallbacks: title from title, name, productNameEn; description from
    description, desc; price from price, salePrice, minPrice, pricing.price,
    sellPrice; vendor from storeName, sellerName, vendor (else ``vendor``);
    category from categoryName, category (else ``category``); URL from url,
    productUrl.  The search keyword becomes the only tag.
    """
    v = F.col("_v")

    def t(keys: list[str]) -> Column:
        return J.staged_first_truthy(keys)

    rows = J.with_key_texts(df, CANONICAL_KEYS).withColumn("_j_pricing_price", F.to_json(J.field(v, "$.pricing.price")))
    nested_price = F.when(J.js_truthy("_j_pricing_price"), J.js_text("_j_pricing_price"))
    price = F.coalesce(t(["price", "salePrice", "minPrice"]), nested_price, t(["sellPrice"]))
    return rows.select(
        fingerprint("_v").alias("id"),
        t(["id", "productId", "product_id", "sku", "pid"]).alias("raw_id"),
        F.lit(source).alias("source"),
        strip(F.coalesce(t(["title", "name", "productNameEn"]), F.lit(""))).alias("title"),
        strip(F.coalesce(t(["description", "desc"]), F.lit(""))).alias("description"),
        F.coalesce(t(["storeName", "sellerName", "vendor"]), F.lit(vendor)).alias("vendor"),
        F.coalesce(t(["categoryName", "category"]), F.lit(category)).alias("category"),
        F.when(F.col("keyword") != "", F.array("keyword")).otherwise(F.array().cast("array<string>")).alias("tags"),
        price.alias("price"),
        F.coalesce(t(["currency"]), F.lit(DEFAULT_CURRENCY)).alias("currency"),
        t(["url", "productUrl"]).alias("url"),
        J.image_urls("_v").alias("image_urls"),
        F.array().cast("array<string>").alias("local_images"),
        F.col("payload").alias("raw"),
        *[F.col(c) for c in (keep or [])])


def storefront_rows(products: DataFrame) -> DataFrame:
    """15-column storefront import rows from canonical products: slug handle,
    sorted distinct tags, first local image or else first image URL."""
    img = F.coalesce(F.get("local_images", 0), F.get("image_urls", 0), F.lit(""))
    return products.select(
        slugify(F.col("title")).alias("Handle"), F.col("title").alias("Title"),
        F.col("description").alias("Body (HTML)"), F.col("vendor").alias("Vendor"),
        F.col("category").alias("Type"),
        F.array_join(F.array_sort(F.array_distinct(F.coalesce("tags", F.array().cast("array<string>")))), ",")
        .alias("Tags"),
        F.lit("TRUE").alias("Published"), F.lit("Title").alias("Option1 Name"),
        F.lit("Default Title").alias("Option1 Value"), F.col("id").alias("Variant SKU"),
        F.coalesce(F.col("price"), F.lit("")).alias("Variant Price"), F.lit(0).alias("Variant Inventory Qty"),
        F.lit("TRUE").alias("Variant Requires Shipping"), F.lit("TRUE").alias("Variant Taxable"),
        img.alias("Image Src"))


SCORE_KEYS = ["compare_at_price", "market_price", "sellPrice", "price", "salePrice", "discountPrice", "nowPrice"]


def margin_score() -> Column:
    """Default product score: the discount margin in percent,
    ``100 * (list price - price) / list price``; 0 when either is unknown.
    Reads the staged key texts of :data:`SCORE_KEYS`."""
    def num(keys: list[str]) -> Column:
        return J.staged_first_truthy(keys).try_cast("double")
    list_price = num(["compare_at_price", "market_price", "sellPrice"])
    price = num(["price", "salePrice", "discountPrice", "nowPrice"])
    return F.coalesce(F.when(list_price > 0, F.lit(100.0) * (list_price - price) / list_price), F.lit(0.0))


def score_filter(df: DataFrame, min_score: float = 5.0, score: Column | None = None,
                 source: str = "dsers") -> DataFrame:
    """Score each product (``score`` over the staged key texts ``_j_<key>`` of
    :data:`SCORE_KEYS` and the parsed payload ``_v``; by default
    :func:`margin_score`), keep ``_score >= min_score``, then canonicalise."""
    expr = score if score is not None else margin_score()
    staged = J.with_key_texts(df, SCORE_KEYS)
    # A filter on the score would be pushed below the parse and repeat it; one inside an array is not.
    enough = F.filter(F.array(expr), lambda s: s >= float(min_score))
    scored = staged.select(*df.columns, F.explode(enough).alias("_score"))
    return canonical_products(scored, source, keep=["_score"])


def detail_lookup(products: DataFrame, details: DataFrame, key: str = "pid") -> DataFrame:
    """Inner lookup of one detail record per product; products whose lookup
    failed (no detail row) are dropped."""
    return products.join(details, key, "inner")


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named with dotted paths;
    arrays and maps stay as they are."""
    from pyspark.sql.types import StructType

    def walk(schema: StructType, prefix: list[str]):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                yield from walk(f.dataType, path)
            else:
                yield F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path))

    return df.select(*walk(df.schema, []))
