"""Text jobs: narrative cleaning and structuring, keyword evidence lines,
speech chunks, keyword corpora and link extraction.

Everything is a per-row higher-order expression (``split``, ``transform``,
``filter``, ``posexplode``), so whole texts of any length are processed in
place without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.text import clean_text, strip

# Issue rules: substring of the lower-cased event text, label, confidence.
ISSUE_RULES = [("harass", "Harassment", 0.70), ("retaliat", "Retaliation", 0.65)]
# Elements checked for every issue label, in order.
ISSUE_ELEMENTS = ["unwelcome_conduct", "causation"]

# Speech chunks: split after sentence punctuation followed by white space, or
# at two or more newlines; each chunk is capped at this many characters.
CHUNK_SPLIT = r"(?U)(?<=[.!?])\s+|\n{2,}"
CHUNK_MAX_CHARS = 5000


def narrative_clean(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``clean_text`` of every narrative; null stays null."""
    return df.select("doc_id", clean_text(F.col(text_col)).alias("clean_text"))


def sentence_events(text: Column) -> Column:
    """Events of a text: pieces between periods, stripped, blanks dropped,
    numbered ``E1``, ``E2``, ... with actor ``unknown`` and action ``unknown_action``."""
    pieces = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"\.", -1), strip), lambda p: p != "")
    return F.transform(pieces, lambda p, i: F.struct(
        F.concat(F.lit("E"), (i + 1).cast("string")).alias("event_id"),
        F.lit("unknown").alias("actor"), F.lit("unknown_action").alias("action"),
        F.struct(p.alias("content_text")).alias("details")))


def issue_labels(events: Column, rules: list[tuple[str, str, float]] = ISSUE_RULES) -> Column:
    """Labels whose substring occurs in the lower-cased event texts joined by spaces."""
    joined = F.lower(F.array_join(F.transform(events, lambda e: e["details"]["content_text"]), " "))
    hits = [F.when(joined.contains(sub), F.struct(F.lit(label).alias("label"), F.lit(conf).alias("confidence")))
            for sub, label, conf in rules]
    return F.filter(F.array(*hits), lambda h: h.isNotNull())


def element_support(labels: Column, elements: list[str] = ISSUE_ELEMENTS) -> Column:
    """Per label, its elements with status ``unknown`` and no evidence yet."""
    entry = F.array(*[F.struct(F.lit(e).alias("name"), F.lit("unknown").alias("status"),
                               F.array().cast("array<string>").alias("evidence_event_ids")) for e in elements])
    return F.map_from_entries(F.transform(labels, lambda lab: F.struct(lab["label"], entry)))


def narrative_documents(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One nested narrative document per input row (one ``select``, no shuffle)."""
    events = sentence_events(F.col(text_col))
    staged = df.select("doc_id", events.alias("events"))
    staged = staged.withColumn("issue_hypotheses", issue_labels(F.col("events")))
    actors = F.array(F.struct(F.lit("A1").alias("actor_id"), F.lit("unknown").alias("role")))
    return staged.select("doc_id", actors.alias("actors"), "events", "issue_hypotheses",
                         element_support(F.col("issue_hypotheses")).alias("element_support"))


def flatten_events(docs: DataFrame) -> DataFrame:
    """One row per event of each document, with its ``doc_id``."""
    return docs.select("doc_id", F.inline("events")).select(
        "doc_id", "event_id", "actor", "action", F.col("details.content_text").alias("content_text"))


def document_json(docs: DataFrame) -> DataFrame:
    """``(doc_id, document)``: the whole document as JSON text, keyed by id."""
    return docs.select("doc_id", F.to_json(F.struct(*docs.columns)).alias("document"))


def keyword_lines(df: DataFrame, keywords: list[str], text_col: str = "text") -> DataFrame:
    """Stripped lines whose lower-cased text contains some keyword as given.

    ``line_no`` numbers every line of the document from 1, kept or not.
    """
    lines = df.select("doc_id", F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("pos", "raw"))
    line = strip(F.col("raw"))
    low = F.lower(line)
    hit = F.lit(False)
    for k in keywords:
        hit = hit | low.contains(k)
    return lines.select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), line.alias("line")).filter(hit)


def sentence_chunks(df: DataFrame, text_col: str = "text", prefix: tuple[str, str] | None = None,
                    max_chars: int = CHUNK_MAX_CHARS) -> DataFrame:
    """Speech chunks of each text, numbered from 1.  With ``prefix`` =
    ``(title, author)`` the text is preceded by ``{title} by {author}`` and a newline."""
    text = F.col(text_col)
    if prefix is not None:
        text = F.concat(F.lit(f"{prefix[0]} by {prefix[1]}\n"), text)
    pieces = F.filter(F.transform(F.split(text, CHUNK_SPLIT, -1), strip), lambda p: p != "")
    capped = F.transform(pieces, lambda p: F.substring(p, 1, max_chars))
    return (df.filter(F.col(text_col).isNotNull())
            .select("doc_id", F.posexplode(capped).alias("pos", "chunk"))
            .select("doc_id", (F.col("pos") + 1).cast("int").alias("chunk_no"), "chunk"))


def keyword_corpus(inputs: list[tuple[str, DataFrame, list[str], bool]]) -> DataFrame:
    """Stack text columns of several inputs into one cleaned ``(source, text)``
    corpus; repeats are kept.

    ``inputs`` holds ``(source, table, columns, split_lines)``; listed columns
    that a table lacks are skipped, and ``split_lines`` makes every line of a
    value its own entry.  Nulls and values empty after cleaning are dropped.
    """
    parts = []
    for source, table, columns, split_lines in inputs:
        for c in columns:
            if c not in table.columns:
                continue
            v = F.col(c).cast("string")
            # cleaned and filtered inside the array, so that each value is cleaned once
            cleaned = F.transform(F.split(v, "\n", -1) if split_lines else F.array(v), clean_text)
            parts.append(table.select(F.lit(source).alias("source"),
                                      F.explode(F.filter(cleaned, lambda t: t != "")).alias("text")))
    if not parts:
        raise ValueError("none of the listed text columns exists")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _resolve_batch(base, href):
    import pandas as pd
    from urllib.parse import urljoin

    def resolve(b: str | None, h: str | None) -> str | None:
        try:
            return None if h is None else urljoin(b or "", h)
        except ValueError:  # such as an open bracket in the host
            return None

    return pd.Series([resolve(b, h) for b, h in zip(base, href)])


def page_links(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Every ``href="..."`` of each page in document order (except ``../``
    and ``./``), resolved against the page URL and classed by suffix.  A malformed link has a null
    ``abs_url``.

    Extraction and classification are native; only the relative-reference
    resolution (RFC 3986 dot segments) is a small vectorised pandas helper.
    """
    from pyspark.sql.functions import pandas_udf
    resolve = pandas_udf(_resolve_batch, StringType())
    hrefs = F.filter(F.regexp_extract_all(F.col(html_col), F.lit(r'href="([^"]*)"'), 1),
                     lambda h: (h != "../") & (h != "./"))
    links = (pages.filter(F.col(html_col).isNotNull())
             .select("page_id", url_col, F.posexplode(hrefs).alias("pos", "href")))
    resolved = links.withColumn("abs_url", resolve(F.col(url_col), F.col("href")))
    bare = F.lower(F.substring_index(F.col("abs_url"), "?", 1))
    kind = (F.when(bare.endswith(".sf2"), "sf2").when(bare.endswith(".zip"), "zip")
            .when(bare.endswith(".tar") | bare.endswith(".tar.gz") | bare.endswith(".tgz"), "tar"))
    return resolved.select("page_id", (F.col("pos") + 1).cast("int").alias("link_no"), "href", "abs_url",
                           kind.alias("kind"))
