"""Jobs without a SQL statement, against straightforward Python versions of
their definitions, on the shared tables and on the odd copy."""

import math
import re
import xml.etree.ElementTree as ET
from urllib.parse import urljoin

import pandas as pd
import pyarrow.parquet as pq
import pytest

import brute_feeds
import brute_midi
from quarry.plans import catalog, text


@pytest.fixture(params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) == (b is None or (isinstance(b, float) and math.isnan(b)))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= 1e-9
    return a == b


def same_rows(got, want):
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=repr), sorted(want, key=repr)):
        assert all(close(x, y) for x, y in zip(g, w)), (g, w)


def test_text_jobs(spark, base):
    docs = pq.read_table(f"{base}/documents.parquet").to_pandas()
    want = []
    for d, t in zip(docs.doc_id, docs.text):
        if t is None:
            continue
        for i, line in enumerate(t.split("\n"), start=1):
            if "license" in line.strip().lower():
                want.append((int(d), i, line.strip()))
    assert sorted(tuple(r) for r in text.keyword_lines(spark, base).collect()) == sorted(want)
    chunks = []
    for d, t in zip(docs.doc_id, docs.text):
        if t is None:
            continue
        kept = [c.strip()[:5000] for c in re.split(r"(?<=[.!?])\s+|\n{2,}", t) if c.strip()]
        chunks += [(int(d), i, c) for i, c in enumerate(kept, start=1)]
    assert sorted(tuple(r) for r in text.sentence_chunks(spark, base).collect()) == sorted(chunks)
    pages = pq.read_table(f"{base}/pages.parquet").to_pandas()
    links = []
    for pid, url, html in zip(pages.page_id, pages.url, pages.html):
        if html is None:
            continue
        hrefs = [h for h in re.findall(r'href="([^"]*)"', html) if h not in ("../", "./")]
        for i, h in enumerate(hrefs, start=1):
            a = urljoin(url, h)
            bare = a.lower().split("?", 1)[0]
            kind = ("sf2" if bare.endswith(".sf2") else "zip" if bare.endswith(".zip") else
                    "tar" if bare.endswith((".tar", ".tar.gz", ".tgz")) else None)
            links.append((int(pid), i, h, a, kind))
    assert sorted([tuple(r) for r in text.page_links(spark, base).collect()], key=repr) == sorted(links, key=repr)


def test_narrative_documents(spark, base):
    nar = pq.read_table(f"{base}/narratives.parquet").to_pandas()
    docs = {r.doc_id: r for r in text.narrative_document_build(spark, base).collect()}
    assert len(docs) == len(nar)
    for d, t in zip(nar.doc_id, nar.text):
        pieces = [p.strip() for p in (t or "").split(".") if p.strip()]
        doc = docs[d]
        assert [e.details.content_text for e in doc.events] == pieces
        assert [e.event_id for e in doc.events] == [f"E{i}" for i in range(1, len(pieces) + 1)]
        joined = " ".join(p.lower() for p in pieces)
        labels = [lab for sub, lab in (("harass", "Harassment"), ("retaliat", "Retaliation")) if sub in joined]
        assert [h.label for h in doc.issue_hypotheses] == labels
        assert sorted(doc.element_support) == sorted(labels)


def test_catalog_dedupe(spark, base):
    import json
    pages = pq.read_table(f"{base}/catalog_pages.parquet").to_pylist()
    order = sorted(pages, key=lambda p: (p["retrieved_at"], p["keyword_no"], p["page"], p["pos"], p["payload"]))
    firsts = {}
    for p in order:
        d = json.loads(p["payload"])
        ident = None
        for k in ("pid", "sku"):
            v = d.get(k)
            if v is not None and str(v) != "":
                ident = v if isinstance(v, str) else json.dumps(v)
                break
        if ident is not None and ident not in firsts:
            firsts[ident] = (p["keyword"], p["payload"])
    got = {r.id: (r.keyword, r.payload) for r in catalog.dedupe_first(spark, base).collect()}
    assert got == firsts
