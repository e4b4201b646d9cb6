"""The keyed book index: filters, insert-if-absent updates and searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_rank, top_n_per_group

BOOK_COLUMNS = ["id", "title", "author", "subjects", "languages", "rights"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def language_topic_filter(books: DataFrame, language: str | None = "en", topic: str | None = None) -> DataFrame:
    """Books with some language containing ``language`` (case-sensitive) and,
    when ``topic`` is given, some subject containing it in any case."""
    out = books
    if language:
        out = out.filter(F.exists("languages", lambda x: x.contains(language)))
    if topic:
        out = out.filter(F.exists("subjects", lambda x: F.lower(x).contains(topic.lower())))
    return out


def rights_filter(books: DataFrame) -> DataFrame:
    """Books whose lower-cased rights mention public domain."""
    return books.filter(F.col("rights").rlike("public[ -]domain"))


def book_index(parsed: DataFrame, language: str | None = "en", topic: str | None = None) -> DataFrame:
    """English public-domain books, one row per id: the smallest file name wins."""
    ok = parsed.filter(F.col("status") == "ok")
    kept = rights_filter(language_topic_filter(ok, language, topic))
    firsts = top_n_per_group(kept, ["id"], [F.col("file_name")], 1, name="_r")
    return firsts.select(*BOOK_COLUMNS)


def insert_if_absent(new_rows: DataFrame, existing: DataFrame | None, key: str = "id") -> DataFrame:
    """The rows of ``new_rows`` whose key is not yet in ``existing``; existing
    rows are never updated."""
    if existing is None:
        return new_rows
    return new_rows.join(existing.select(key), key, "left_anti")


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only, as SQL LIKE folds case."""
    return F.translate(c, _UPPER, _LOWER)


def subjects_json(c: Column) -> Column:
    """The subject list as JSON text, items separated by ``", "``."""
    return F.regexp_replace(F.to_json(c), '","', '", "')


def catalog_query(books: DataFrame, author: str | None = None, keyword: str | None = None,
                  topic: str | None = None, limit: int | None = None) -> DataFrame:
    """AND of optional LIKE ``%x%`` tests (ASCII case folded; ``%`` and ``_``
    in a parameter stay wildcards): author; keyword in title or subjects;
    topic in subjects.  Ordered by id and cut to ``limit``."""
    subj = ascii_lower(subjects_json(F.col("subjects")))

    def like(c: Column, p: str) -> Column:
        folded = p.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
        return c.like(f"%{folded}%")

    cond = F.lit(True)
    if author:
        cond = cond & like(ascii_lower(F.col("author")), author)
    if keyword:
        cond = cond & (like(ascii_lower(F.col("title")), keyword) | like(subj, keyword))
    if topic:
        cond = cond & like(subj, topic)
    out = books.filter(cond).select("id", "title", "author").orderBy("id")
    return out if limit is None else out.limit(limit)


def distinct_values(books: DataFrame, col: str = "author", limit: int | None = None) -> DataFrame:
    """Distinct non-blank values (exact, case-sensitive), ranked by their
    lower-cased text then the text itself."""
    vals = (books.select(F.col(col).alias(col))
            .filter(F.col(col).isNotNull() & (F.regexp_replace(F.col(col), r"(?U)\s", "") != ""))
            .distinct())
    ranked = global_rank(vals, [F.lower(F.col(col)), F.col(col)])
    out = ranked.select(F.col("rank").cast("int"), col)
    return out if limit is None else out.filter(F.col("rank") <= limit)
