"""Toxicity, URLs, vectors and web archive records. All rows here are made up for the tests."""

import gzip
import math
import random
import re
import zlib
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.neighbours import TABLES, WIDTH, Hashing, _names, buckets_to_visit, hashes_for, nearest_neighbours
from quarry.llm.toxicity import _terms, fit_examples, score_toxicity
from quarry.llm.url_filter import judge_urls, log_probabilities, parse_rules
from quarry.llm.web_archive import derive, derived_records, digest, write_records


def labelled_texts(spark, n=600):
    rng = random.Random(2)
    rude = ["grumbly", "blockhead", "nitwit", "buffoon"]
    rows, labels = [], []
    for i in range(n):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 60))]
        if i % 5 == 0:
            words += rng.choices(rude, k=3)
        rng.shuffle(words)
        rows.append((i, " ".join(words), "old"))
        labels.append((i, int(i % 5 == 0)))
    rows += [(n, None, "old"), (n + 1, "", None), rows[0]]
    labels += [(None, 1), (3, None), (7, 0), (7, 1)]
    return (spark.createDataFrame(rows, "doc_id bigint, text string, score string"),
            spark.createDataFrame(labels, "doc_id bigint, toxic int"))


def test_toxicity_of_texts_left_out(spark):
    docs, labels = labelled_texts(spark)
    index = fit_examples(docs, labels.filter("doc_id % 3 != 1"))
    found = score_toxicity(docs, index).collect()
    assert len(found) == docs.count() and all(0 <= r["score"] <= 1 for r in found)
    left_out = [r for r in found if r["doc_id"] < 600 and r["doc_id"] % 3 == 1]
    right = [(r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in left_out]
    assert np.mean(right) > 0.97
    assert all(r["score"] < 0.5 for r in found if r["doc_id"] >= 600)


def test_search_finds_the_largest_cosines_over_all_words(spark):
    docs, labels = labelled_texts(spark)
    index = fit_examples(docs, labels)
    counts = {r["doc_id"]: Counter(re.findall("[a-z0-9]+", (r["text"] or "").lower())) for r in docs.collect()}
    used = Counter(w for i in index.ids for w in counts[i])
    n, toxic = len(index.ids), [i for i, own in zip(index.ids, index.toxic) if own]
    rude = Counter(w for i in toxic for w in counts[i])

    def weight(word):
        telling = math.log((1000 * rude[word] / len(toxic) + 5) / (1000 * (used[word] - rude[word]) / (n - len(toxic)) + 5))
        return (math.log((n + 1) / (used[word] + 1)) + 1) * (telling ** 2 + 1e-3)

    def vector(words):
        weights = {w: (1 + math.log(k)) * weight(w) for w, k in words.items() if used[w]}
        length = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / length for w, x in weights.items()}

    examples = [vector(counts[i]) for i in index.ids]
    for text in ["w1", "W2 w3, w4! nitwit", "w5 unknown w5 w6", *(" ".join(f"w{i * k % 397}" for i in range(40)) for k in range(1, 40))]:
        asked = vector(Counter(re.findall("[a-z0-9]+", text.lower())))
        cosines = np.array([sum(x * e.get(w, 0) for w, x in asked.items()) for e in examples])
        found, near = index.nearest(*index.vector(*_terms(pa.array([text]))[0]))
        assert np.allclose(near, np.sort(cosines)[::-1][:len(near)]) and np.allclose(cosines[found], near)
        assert len(near) == min(15, (cosines > 0).sum())


def test_toxicity_without_labels_or_rows(spark):
    docs, labels = labelled_texts(spark, 20)
    index = fit_examples(docs, labels.limit(0))
    assert {r["score"] for r in score_toxicity(docs, index).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), index).count() == 0


RULES = parse_rules("""
    allow org/
    block example.org/es/
    allow com/fr/
    block com/de/
""")


def test_longest_rule_decides(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en", "http://xexample.org/es/", "http://b.com/fr/#a",
            "http://org/", "no scheme", None, "", "x://h", "http://b.net/?u=http://c.org/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [r["rule"] for r in found] == ["example.org/es/", "org/", "org/", "com/fr/", "org/", None, None, None, None, None]
    assert [(r["host"], r["path"]) for r in found[:1] + found[5:]] == [
        ("a.example.org", "/es/1"), ("", ""), ("", ""), ("", ""), ("h", ""), ("b.net", "/")]
    assert {r["verdict"] for r in found} <= {"allow", "block"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_models_carry_over_to_hosts_without_rule(spark):
    rng = random.Random(4)
    urls = [f"http://{rng.choice(['good', 'fine'])}{rng.randrange(99)}.{end}/{path}/{rng.randrange(10**5)}"
            for end, path in [("com", "fr"), ("com", "de"), ("net", "fr"), ("net", "de")] for _ in range(200)]
    found = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), RULES).collect()
    assert np.mean([(r["verdict"] == "allow") == urlsplit(r["url"]).path.startswith("/fr") for r in found]) > 0.97


def test_probabilities_of_characters_sum_to_one():
    counts = np.random.default_rng(1).integers(0, 2, 32 ** 4).astype(float)
    assert np.allclose(np.exp(log_probabilities(counts)).reshape(-1, 32).sum(1), 1)


@pytest.mark.parametrize("size", [10 ** 5, 10 ** 7, 10 ** 9])
@pytest.mark.parametrize("distance", [0.3, 0.81, 1.15])
def test_visited_buckets_hold_a_neighbour_with_the_promised_chance(size, distance):
    rng = np.random.default_rng(7)
    hashes = hashes_for(size, distance)
    hashing = Hashing(rng.normal(size=(TABLES, 64, hashes)), rng.uniform(0, WIDTH, (TABLES, hashes)), distance)
    found = 0
    for _ in range(300):
        query, other = (x / np.linalg.norm(x) for x in rng.normal(size=(2, 64)))
        aside = other - (other @ query) * query
        cosine = 1 - distance ** 2 / 2
        near = cosine * query + math.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside)
        found += any(_names(np.floor(hashing.slots(near[None], t)))[0] in buckets_to_visit(hashing, query, t) for t in range(TABLES))
    assert hashes > 0 and found >= 0.94 * 300


def test_neighbours_match_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = []
    for q in range(0, 3000, 50):
        cosines = (exact @ exact[q]).round(12)
        cosines[q] = -2
        best = np.lexsort((np.arange(3000), -cosines))[:5]
        own = found[found["query_id"] == q]
        assert len(own) == 5 and np.allclose(own["score"], cosines[own["vec_id"]])
        hits += [v in best for v in own["vec_id"]]
    assert np.mean(hits) >= 0.9 and found["query_id"].max() < 3000


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors_give_all_others(spark, n):
    rows = [(i * 50, [1.0, float(i)]) for i in range(n)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert nearest_neighbours(table, F.col("vec_id") % 50 == 0).count() == n * max(n - 1, 0)


BODY = "<html><head><title>A &amp; B</title><script>x<1</script></head><body><p>One  two</p><!-- no -->three</body></html>".encode()
RESPONSE = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.b/\r\n"
            b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: %d\r\n\r\n" % (len(BODY) + 44)
            + b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + BODY + b"\r\n\r\n")


def test_derived_records_refer_to_their_response():
    metadata, conversion = derive(RESPONSE)
    assert conversion["content"] == "A & B\nOne two\nthree"
    assert metadata["refers_to"] == conversion["refers_to"] == "<urn:uuid:1>"
    assert "source-content-type: text/html\r\n" in metadata["content"] and "sha1:ABC" in metadata["content"]
    assert conversion["block_digest"] == digest(conversion["content"].encode()) and "title: A & B" in metadata["content"]
    assert metadata["record_id"] != conversion["record_id"] and derive(RESPONSE) == [metadata, conversion]


def encoded_response(headers, body):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n\r\n" + body
    return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: %d\r\n\r\n" % len(block)
            + block + b"\r\n\r\n")


def test_encoded_bodies_are_decoded_or_named():
    chunked = lambda data: b"".join(b"%x;a=b\r\n%s\r\n" % (len(data[i:i + 50]), data[i:i + 50]) for i in range(0, len(data), 50)) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    for headers, body in [
            (b"Transfer-Encoding: chunked", chunked(BODY)), (b"Transfer-Encoding: chunked", BODY),
            (b"Content-Encoding: gzip", gzip.compress(BODY)), (b"Content-Encoding: gzip", BODY),
            (b"Content-Encoding: deflate", zlib.compress(BODY)), (b"Content-Encoding: deflate", raw.compress(BODY) + raw.flush()),
            (b"Content-Encoding: GZIP\r\nTransfer-Encoding: chunked", chunked(gzip.compress(BODY))),
            (b"Transfer-Encoding: gzip, chunked", chunked(gzip.compress(BODY)))]:
        metadata, conversion = derive(encoded_response(headers, body))
        assert conversion["content"] == "A & B\nOne two\nthree" and "title: A & B" in metadata["content"], headers
    # bodies that are damaged on purpose
    for headers, body, problem in [(b"Content-Encoding: br", b"\x0b\x02", "unknown encoding br"),
                                   (b"Content-Encoding: gzip", b"\x1f\x8bjunk", "damaged gzip body"),
                                   (b"Transfer-Encoding: chunked", b"2\r\nabcdef", "damaged chunked body")]:
        metadata, conversion = derive(encoded_response(headers, body))
        assert metadata["problem"] is None and conversion["problem"] == problem and conversion["record"] is None


def test_broken_records_are_named_and_files_hold_the_rest(spark, tmp_path):
    rows = [(1, RESPONSE), (2, None), (3, b""), (4, b"junk"), (5, RESPONSE.replace(b"response", b"request"))]
    found = derived_records(spark.createDataFrame(rows, "id int, record binary"), keep=("id",))
    assert [(r["id"], r["problem"]) for r in found.orderBy("id", "record_type").collect()] == [
        (1, None), (1, None), (2, "no WARC header"), (3, "no WARC header"), (4, "no WARC header"), (5, "not a response")]
    write_records(found, str(tmp_path / "out"))
    written = "".join(r["value"] for r in spark.read.text(str(tmp_path / "out"), wholetext=True).collect())
    assert written.count("WARC/1.0\r\n") == 2 and written.endswith("\r\n\r\n")
