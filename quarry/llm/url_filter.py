"""Filter URLs by rules and, where none fits, by two character models.

The URLs that rules allow and block train one smoothed Markov model each.  A URL is
judged by the difference of its two log-likelihoods per character, against a threshold
that separates URLs left out of training best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import text_bytes
from quarry.session import computed_once

SYMBOLS = 32
CONTEXT = 3
GRAMS = SYMBOLS ** (CONTEXT + 1)
BINS = 2000
WIDEST = 10.0

# 0 is the edge of a URL, then a-z, digits, three separators and all else
_SYMBOL = np.full(256, 31, np.uint32)
_SYMBOL[list(range(97, 123))] = _SYMBOL[list(range(65, 91))] = range(1, 27)
_SYMBOL[list(range(48, 58))] = 27
_SYMBOL[list(b"/.-")] = 28, 29, 30


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths with a given start."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def parse_rules(text: str) -> list[Rule]:
    """Rules from lines such as ``allow org/`` or ``block com/de/``."""
    found = []
    for line in filter(None, map(str.strip, text.splitlines())):
        verdict, place = line.split(None, 1)
        host, slash, path = place.partition("/")
        found.append(Rule(verdict, host.lower(), slash + path))
    return found


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path`` (up to a query
    or fragment). Both are empty for a null or a URL without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), r"^[\s\S]*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("host", F.translate(part(1), upper, upper.lower())).withColumn("path", part(2))


def fitting_rule(rules: list[Rule]) -> Column:
    """A struct of ``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, or null."""
    longest = sorted(rules, key=lambda r: (-len(str(r)), -len(r.host)))
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _grams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each character with the three before it, and the first code of each URL.

    A URL's end counts as a character, so every URL has at least one code.
    """
    data, offsets = text_bytes(urls)
    n = len(offsets) - 1
    symbols = np.zeros(len(data) + CONTEXT * (n + 1), np.uint32)
    symbols[np.arange(len(data)) + np.repeat(np.arange(1, n + 1) * CONTEXT, np.diff(offsets))] = _SYMBOL[data]
    codes = symbols[CONTEXT:].copy()
    for k in range(1, CONTEXT + 1):
        codes += symbols[CONTEXT - k:len(symbols) - k] << np.uint32(5 * k)
    first = offsets[:-1] + np.arange(n) * CONTEXT
    inside = np.zeros(len(codes) + 1, np.int64)
    np.add.at(inside, first, 1)
    np.add.at(inside, offsets[1:] + np.arange(n) * CONTEXT + 1, -1)
    return codes[np.cumsum(inside[:-1]) > 0], offsets + np.arange(n + 1)


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Natural log of each character's probability after its three predecessors.

    Every context leans on the next shorter one, the more so the more different
    characters followed it for its size.
    """
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(CONTEXT + 1):
        seen = counts.reshape(-1, SYMBOLS ** order, SYMBOLS).sum(0)
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        shorter = np.tile(chance.reshape(-1, SYMBOLS), (SYMBOLS if order else 1, 1))
        chance = (seen + kinds * shorter) / np.maximum(total + kinds, 1) + np.where(total == 0, shorter, 0)
    return np.log(chance).ravel()


def _scores(urls: pa.Array, ratios: np.ndarray) -> np.ndarray:
    codes, first = _grams(urls)
    return np.add.reduceat(ratios[codes], first[:-1]) / np.diff(first) if len(urls) else np.empty(0)


class UrlModel(NamedTuple):
    """Log-likelihood ratio of every character in context, and the calibrated threshold."""

    ratios: np.ndarray
    threshold: float


def fit_url_model(labelled: DataFrame) -> UrlModel:
    """Train on all rows of ``url`` and ``allowed``.

    Counts have at most ``GRAMS`` entries for each label and half.  Each half of the URLs
    is scored by the models of the other half to find the threshold.  If a label has no
    URL, every URL passes.
    """
    half = F.pmod(F.xxhash64("url"), F.lit(2)).cast("int")
    rows = labelled.select("url", F.col("allowed").cast("int").alias("allowed"), half.alias("half"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2, GRAMS), np.int64)
        for batch in batches:
            allowed, halves = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("allowed", "half"))
            for a in (0, 1):
                for h in (0, 1):
                    own = pa.array((allowed == a) & (halves == h))
                    codes = _grams(batch.column("url").filter(own))[0]
                    np.add.at(sums[a, h], codes, 1)
        at = np.flatnonzero(sums)
        yield pa.record_batch({"gram": at, "n": sums.ravel()[at]})

    totals = rows.mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(4 * GRAMS)
    sums[totals["gram"].to_numpy(np.int64)] = totals["n"]
    sums = sums.reshape(2, 2, GRAMS)
    if not sums.any(axis=(1, 2)).all():
        return UrlModel(np.zeros(GRAMS, np.float32), 0.0)
    ratio = lambda c: (log_probabilities(c[1]) - log_probabilities(c[0])).astype(np.float32)
    other = labelled.sparkSession.sparkContext.broadcast([ratio(sums[:, 1]), ratio(sums[:, 0])])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch.column("half").to_numpy(zero_copy_only=False)
            both = [_scores(batch.column("url"), r) for r in other.value]
            at = (np.where(halves, both[1], both[0]).clip(-WIDEST, WIDEST) + WIDEST) * BINS / (2 * WIDEST)
            yield pa.record_batch({"allowed": batch.column("allowed"), "bin": at.round().astype(np.int64)})

    bins = rows.mapInArrow(judge, "allowed int, bin bigint").groupBy("allowed", "bin").count().collect()
    shares = np.zeros((2, BINS + 2))
    for r in bins:
        shares[r["allowed"], r["bin"] + 1] = r["count"]
    shares = np.cumsum(shares / shares.sum(1, keepdims=True), axis=1)
    errors = shares[1] + 1 - shares[0]     # allowed URLs below, blocked URLs above
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    threshold = (best[len(best) // 2] - 0.5) * 2 * WIDEST / BINS - WIDEST
    return UrlModel(ratio(sums.sum(1)), float(threshold))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides.  Without one, ``rule`` is null and the models
    decide: ``score`` is the difference of log-likelihoods per character less the
    threshold, and 0 or more passes.  A null url counts as empty.  Input columns with
    these names are replaced; all others, and repeated rows, are kept.
    """
    pages = pages.drop("host", "path", "rule", "score", "verdict")
    parts = with_host_and_path(pages, url).withColumn("_ruled", fitting_rule(rules))
    labelled = computed_once(parts.filter("_ruled is not null")
                             .select(F.col(url).alias("url"), (F.col("_ruled.verdict") == "allow").alias("allowed")))
    model = pages.sparkSession.sparkContext.broadcast(fit_url_model(labelled))

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        scores = _scores(pa.array(urls, pa.string(), from_pandas=True), model.value.ratios)
        return pd.Series(scores - model.value.threshold)

    return (parts.withColumn("score", score(F.col(url)))
            .withColumn("rule", F.col("_ruled.rule"))
            .withColumn("verdict", F.coalesce("_ruled.verdict", F.when(F.col("score") >= 0, "allow").otherwise("block")))
            .drop("_ruled"))
