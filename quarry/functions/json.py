"""Expressions over open JSON payloads held as text.

Payloads are parsed once with ``try_parse_json`` into a VARIANT column and
read with ``try_variant_get``, so shifting types (a price as ``"0"`` here and
``0`` there) never fail a job.  Every helper reads each alias with a leaf
``try_variant_get`` and combines them with ``coalesce``, so expression trees
stay linear in the number of aliases.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMPTY_VARIANTS = "array<variant>"


def parse(c: Column) -> Column:
    """Text to VARIANT; malformed JSON gives null instead of an error."""
    return F.try_parse_json(c)


def key_path(key: str) -> str:
    """The variant path of one object key."""
    return f"$['{key}']"


def field(v: Column, path: str) -> Column:
    """A sub-value as VARIANT (``path`` like ``$.a.b``); null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT: string, number, boolean, array, object,
    null (JSON null), or SQL NULL when the value is absent."""
    t = F.schema_of_variant(v)
    return (F.when(t == "VOID", "null")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t.startswith("ARRAY"), "array")
            .when(t.startswith("OBJECT"), "object")
            .when(t.isNotNull(), "number"))


def text(v: Column) -> Column:
    """A value as JSON text with strings unquoted; null for JSON null or absent."""
    js = F.to_json(v)
    return (F.when(js.isNull() | (js == "null"), F.lit(None).cast("string"))
            .when(js.startswith('"'), F.try_variant_get(v, "$", "string"))
            .otherwise(js))


def string_field(v: Column, path: str) -> Column:
    """``text`` of the value at ``path``."""
    return text(field(v, path))


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: false for null, ``""``, 0, false, an
    empty list and an empty object; the text ``"0"`` is truthy."""
    js = F.to_json(v)
    return (F.when(js.isNull() | (js == "null") | (js == '""') | (js == "false") | (js == "[]") | (js == "{}"),
                   F.lit(False))
            .when(js.startswith('"') | js.startswith("[") | js.startswith("{") | (js == "true"), F.lit(True))
            .otherwise(F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True))))


def first_truthy_text(payload: Column, keys: list[str], default: str | None = None) -> Column:
    """``text`` of the first truthy value among ``keys``, else ``default``."""
    picks = [F.when(truthy(field(payload, key_path(k))), string_field(payload, key_path(k))) for k in keys]
    if default is not None:
        picks.append(F.lit(default))
    return F.coalesce(*picks) if len(picks) > 1 else picks[0]


def first_truthy_elements(payload: Column, keys: list[str]) -> Column:
    """The elements of the first truthy list among ``keys`` (ARRAY<VARIANT>),
    or null when none of them is a non-empty list."""
    picks = [F.when(truthy(field(payload, key_path(k))),
                    F.try_variant_get(payload, key_path(k), _EMPTY_VARIANTS)) for k in keys]
    return F.coalesce(*picks) if len(picks) > 1 else picks[0]


def first_present(payload: Column, keys: list[str]) -> Column:
    """The first of ``keys`` whose text is not null and not ``""``."""
    picks = []
    for k in keys:
        t = string_field(payload, key_path(k))
        picks.append(F.when(t != "", t))
    return F.coalesce(*picks) if len(picks) > 1 else picks[0]


def has_key(v: Column, key: str) -> Column:
    """True when the object has ``key`` (its value may be JSON null)."""
    return field(v, key_path(key)).isNotNull()


def elements(v: Column, path: str = "$") -> Column:
    """The elements of the JSON array at ``path`` as ARRAY<VARIANT>; null for
    other kinds."""
    return F.try_variant_get(v, path, _EMPTY_VARIANTS)


IMAGE_FLAT_KEYS = ["image", "imageUrl", "productImage", "mainImage"]
IMAGE_LIST_KEYS = ["images", "gallery", "productImageSet"]
IMAGE_OBJECT_KEYS = ["url", "src", "image", "imageUrl"]

# The rules below are written as Spark SQL text and turned into a Column
# with a single ``F.expr`` call.  The plan is the same as with the Column
# builders, but a product record with dozens of alias rules is then built
# with a handful of JVM calls instead of thousands.


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _path_sql(key: str) -> str:
    """SQL literal of the variant path of one top-level key."""
    return "'$[\\'" + key.replace("\\", "\\\\").replace("'", "\\\\\\'") + "\\']'"


def _variant_text_sql(v: str) -> str:
    """SQL of :func:`text` over the VARIANT expression ``v``."""
    js = f"to_json({v})"
    return (f"CASE WHEN {js} IS NULL OR {js} = 'null' THEN NULL "
            f"WHEN startswith({js}, '\"') THEN try_variant_get({v}, '$', 'string') ELSE {js} END")


def _json_text_sql(js: str) -> str:
    """SQL of :func:`js_text` over the JSON-text expression ``js``."""
    return (f"CASE WHEN {js} IS NULL OR {js} = 'null' THEN NULL "
            f"WHEN startswith({js}, '\"') THEN "
            f"CASE WHEN contains({js}, '\\\\') THEN get_json_object(concat('{{\"a\":', {js}, '}}'), '$.a') "
            f"ELSE regexp_replace({js}, '^\"|\"$', '') END "
            f"ELSE {js} END")


def _json_truthy_sql(js: str) -> str:
    """SQL of :func:`js_truthy` over the JSON-text expression ``js``."""
    return (f"NOT ({js} IS NULL OR {js} IN ('null', '\"\"', 'false', '[]', '{{}}') "
            f"OR coalesce(NOT startswith({js}, '\"') AND try_cast({js} AS DOUBLE) = 0, false))")


def image_urls_sql(v: str) -> str:
    """SQL of :func:`image_urls` over the VARIANT expression ``v``."""
    flat = [_variant_text_sql(f"try_variant_get({v}, {_path_sql(k)}, 'variant')") for k in IMAGE_FLAT_KEYS]
    lists = [f"try_variant_get({v}, {_path_sql(k)}, 'array<variant>')" for k in IMAGE_LIST_KEYS]
    obj = ", ".join(_variant_text_sql(f"try_variant_get(x, {_path_sql(k)}, 'variant')") for k in IMAGE_OBJECT_KEYS)
    element = (f"CASE WHEN startswith(to_json(x), '\"') THEN try_variant_get(x, '$', 'string') "
               f"WHEN startswith(to_json(x), '{{') THEN coalesce({obj}) END")
    cands = (f"concat(array({', '.join(flat)}), "
             f"transform(coalesce({', '.join(lists)}, CAST(array() AS array<variant>)), x -> {element}))")
    return f"array_distinct(filter({cands}, u -> u IS NOT NULL AND startswith(u, 'http')))"


def image_urls(payload: Column | str) -> Column:
    """Image URLs of a product payload, distinct and in first-seen order.

    Candidates are the flat keys first, then the elements of the first list
    key present; a list element is either a URL string or an object whose
    first present key among url, src, image, imageUrl holds the URL.  Only
    text starting with ``http`` is kept.  ``payload`` is a parsed VARIANT
    column or the name of one.
    """
    if isinstance(payload, str):
        return F.expr(image_urls_sql(_ident(payload)))
    flat = [string_field(payload, key_path(k)) for k in IMAGE_FLAT_KEYS]
    lst = F.coalesce(*[elements(payload, key_path(k)) for k in IMAGE_LIST_KEYS],
                     F.array().cast(_EMPTY_VARIANTS))

    def element_url(x: Column) -> Column:
        js = F.to_json(x)
        obj = F.coalesce(*[string_field(x, key_path(k)) for k in IMAGE_OBJECT_KEYS])
        return F.when(js.startswith('"'), F.try_variant_get(x, "$", "string")).when(js.startswith("{"), obj)

    cands = F.concat(F.array(*flat), F.transform(lst, element_url))
    return F.array_distinct(F.filter(cands, lambda u: u.isNotNull() & u.startswith("http")))


# Staged access: each needed key is turned into its JSON text once, in one
# projection, and every later rule is cheap string logic on those texts.  A
# filter that Spark pushes below the projection then repeats only the small
# per-key extraction, never a parse of the whole payload per reference.

def with_key_texts(df, keys: list[str], payload_col: str = "payload", prefix: str = "_j_"):
    """Add ``_v`` (the parsed payload) and, for each top-level ``key``:
    ``{prefix}{key}``, its JSON text (``null`` when absent; JSON null stays
    the text ``null``); ``_t{prefix}{key}``, its :func:`js_text`; and
    ``_b{prefix}{key}``, its :func:`js_truthy`.

    The three layers are separate projections so that every rule built on
    them stays a small expression over ready columns."""
    parsed = df.withColumn("_v", parse(F.col(payload_col)))
    texts = parsed.selectExpr("*", *[f"to_json(try_variant_get(`_v`, {_path_sql(k)}, 'variant')) AS {_ident(prefix + k)}"
                                     for k in keys])
    return with_text_layers(texts, keys, prefix)


def with_text_layers(df, keys: list[str], prefix: str = "_j_"):
    """Add ``_t{prefix}{key}`` and ``_b{prefix}{key}`` (text and truthiness)
    for JSON-text columns ``{prefix}{key}`` that are already present."""
    return df.selectExpr("*", *[f"{_json_text_sql(_ident(prefix + k))} AS {_ident('_t' + prefix + k)}" for k in keys],
                         *[f"{_json_truthy_sql(_ident(prefix + k))} AS {_ident('_b' + prefix + k)}" for k in keys])


def with_written_numbers(df, keys: list[str], payload_col: str = "payload", prefix: str = "_j_"):
    """Give the staged texts of numbers back as the payload writes them: ``12.50`` and ``1e2``,
    which a VARIANT reads as ``12.5`` and ``100``.

    The text is the first one after the key that has the value read; the same key in a
    nested object may come earlier."""
    def written(key: str):
        found = F.regexp_extract_all(payload_col, F.lit(f'"{re.escape(key)}"\\s*:\\s*(-?[0-9][-+.0-9eE]*)'), F.lit(1))
        value = F.col(prefix + key).try_cast("double")
        return F.coalesce(F.get(F.filter(found, lambda t: t.try_cast("double") == value), F.lit(0)), staged_text(key, prefix))

    return df.withColumns({f"_t{prefix}{k}": F.when(F.col(prefix + k).rlike("^[-0-9]"), written(k))
                           .otherwise(staged_text(k, prefix)) for k in keys})


def js_text(js: Column | str) -> Column:
    """``text`` from a JSON text (a column or a column name): strings
    unquoted, JSON null as null."""
    if isinstance(js, str):
        return F.expr(_json_text_sql(_ident(js)))
    plain = F.regexp_replace(js, '^"|"$', "")
    escaped = F.get_json_object(F.concat(F.lit('{"a":'), js, F.lit("}")), "$.a")
    return (F.when(js.isNull() | (js == "null"), F.lit(None).cast("string"))
            .when(js.startswith('"'), F.when(js.contains("\\"), escaped).otherwise(plain))
            .otherwise(js))


def js_truthy(js: Column | str) -> Column:
    """Python truthiness from a JSON text (a column or a column name); the
    text ``"0"`` is truthy, 0 is not."""
    if isinstance(js, str):
        return F.expr(_json_truthy_sql(_ident(js)))
    falsy = (js.isNull() | js.isin("null", '""', "false", "[]", "{}")
             | F.coalesce(~js.startswith('"') & (js.try_cast("double") == 0), F.lit(False)))
    return ~falsy


def _string_sql(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def staged_first_truthy_sql(keys: list[str], default: str | None = None, prefix: str = "_j_") -> str:
    picks = [f"CASE WHEN {_ident('_b' + prefix + k)} THEN {_ident('_t' + prefix + k)} END" for k in keys]
    if default is not None:
        picks.append(_string_sql(default))
    return f"coalesce({', '.join(picks)})"


def staged_first_truthy(keys: list[str], default: str | None = None, prefix: str = "_j_") -> Column:
    """``text`` of the first truthy staged key, else ``default``."""
    return F.expr(staged_first_truthy_sql(keys, default, prefix))


def staged_first_present(keys: list[str], prefix: str = "_j_") -> Column:
    """The first staged key whose text is not null and not ``""``."""
    picks = [f"CASE WHEN {_ident('_t' + prefix + k)} <> '' THEN {_ident('_t' + prefix + k)} END" for k in keys]
    return F.expr(f"coalesce({', '.join(picks)})")


def staged_has_key(key: str, prefix: str = "_j_") -> Column:
    """True when the payload has ``key`` (even with a JSON null value)."""
    return F.col(prefix + key).isNotNull()


def staged_text(key: str, prefix: str = "_j_") -> Column:
    return F.col("_t" + prefix + key)
