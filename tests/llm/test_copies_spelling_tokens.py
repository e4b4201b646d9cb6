"""Exact copies, spelling variants and aligned tokens against plain Python.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import quotient_filter, token_alignment
from quarry.llm.exact_copies import copy_groups, drop_copies
from quarry.llm.spelling import one_edit_apart, spelling_variants

SCHEMA = "doc_id bigint, text string, id string, n int, kept string"
LONG = "langer Text " * 20_000


def frame(spark, texts, partitions=3):
    rows = [(i, t, "own", 1, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


@pytest.mark.parametrize("width", [64, 61, 33])
def test_merged_quotient_filters_count_every_fingerprint(width):
    rng = np.random.default_rng(width)
    parts = []
    for n in (0, 1, 2, 700, 9000):
        values = rng.integers(0, 1 << min(width, 63), n, dtype=np.uint64)
        parts.append(np.concatenate([values, values[:n // 2], values[:n // 5]]))
    packed = [quotient_filter.pack(*quotient_filter.count(p), width) for p in parts]
    found, counts = quotient_filter.merge(packed, width)
    assert dict(zip(found.tolist(), counts.tolist())) == Counter(np.concatenate(parts).tolist())


def test_copies_are_texts_equal_without_white_space(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab \n\t") for _ in range(rng.randrange(7))) for _ in range(200)]
    texts += [None, "", " \r\n", "x y", "x y", LONG, LONG + "\x0b", LONG[1:], "é", "é"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(bare.encode()).hexdigest())
            for bare, g in groups.items() for _, i in g}
    docs = frame(spark, texts)
    assert {r[0]: tuple(r[1:]) for r in copy_groups(docs).collect()} == want
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == sorted((i, texts[i]) for i in want if want[i][2])


def test_copies_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "abc"), (None, "x"), (None, "x"), (7, "abc")], "doc_id int, text string")
    found = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in copy_groups(docs).collect())
    assert found == [(0, 0, 2, True), (0, 0, 2, True), (0, 0, 3, True), (7, 0, 3, False), (7, 0, 3, False)]
    assert copy_groups(docs.limit(0)).collect() == []


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_list_scan_finds_all_words_one_edit_apart(letters):
    rng = random.Random(2)
    for _ in range(60):
        words = sorted({"x" + "".join(rng.choice(letters) for _ in range(rng.randrange(8))) for _ in range(50)})
        want = [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and near(a, b)]
        assert sorted(one_edit_apart(words, 1)) == want


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(3)
    stems = ["abÀabab"]
    while len(stems) < 60:  # each an edit of an earlier one
        word, at = rng.choice(stems), rng.randrange(7)
        stems.append(word[:at] + rng.choice(["", "a", "À", "bb", word[at:at + 1] + "a"]) + word[at + 1:])
    texts = [" ".join(rng.choice(stems[:1 + 59 // rng.randrange(1, 60)]) for _ in range(60)) + "." for _ in range(40)]
    texts += [None, "", "1234 _", "ÀBAbabab×a-ABABABābababa"] + ["q" * 5000, "q" * 5001] * 5
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    forms, want = {}, {}
    for w, n in counts.items():
        others = sorted((-m, v) for v, m in counts.items() if near(w, v))
        forms[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
        want[w] = n, len(others), forms[w], counts.get(forms[w])
    for w in counts:
        end = w
        while forms[end]:
            end = forms[end]
        want[w] += (end,)
    assert len({r[4] for r in want.values()}) < len(want) and any(forms[f] for f in forms.values() if f)
    found = spelling_variants(frame(spark, texts), times=2).select("word", "n", "n_near", "form", "form_n", "root")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want
    assert spelling_variants(frame(spark, [None])).collect() == []


def plain_alignment(text):
    """Encode the whole text at once and cut both token lists where they end together."""
    tools = token_alignment.aligner(os.environ["TOKENIZER_DIR"])
    first = tools._first.encode(" " + text, add_special_tokens=False).ids if text else []
    second = tools._second.encode(text) if text else []
    first_bytes = [tools._first_bytes[i] for i in first]
    second_bytes = [tools._second_bytes[i] for i in second]
    if not text or not b"".join(first_bytes) == b"".join(second_bytes) == (" " + text).encode():
        return 0, 0, [], ""
    groups, links, a, b, gone, ahead = [], [], [], [], 0, 0
    second_left = list(zip(second, second_bytes))
    for i, data in zip(first, first_bytes):
        a.append(i)
        gone += len(data)
        while ahead < gone:
            token, data = second_left.pop(0)
            b.append(token)
            ahead += len(data)
        if ahead == gone:
            groups.append(",".join(map(str, a)) + "|" + ",".join(map(str, b)))
            links.append((a[-1], b[-1]))
            a, b = [], []
    return len(first), len(second), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("frequent", [5, 1 << 20])
def test_alignment_matches_whole_texts(spark, frequent):
    rng = random.Random(4)
    parts = [" ", "  ", "\n", " \n ", "the", "Straße", "'s", "中文", "😀", " ", "　", "é", "12345", "<|endoftext|>", "</s>", "\t"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(150)]
    texts += [None, "", " ", "a ", " a", "▁", "a▁b", "\0", "a\x1c b", LONG, "x" * 50_000]
    plain = [plain_alignment(t) for t in texts]
    counts = Counter(link for p in plain for link in p[2])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {i: (a, b, len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for i, (a, b, links, digest) in enumerate(plain)}
    found = token_alignment.token_alignment(frame(spark, texts), frequent=frequent).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want


def test_alignment_of_no_documents(spark):
    assert token_alignment.token_alignment(frame(spark, ["a"]).limit(0)).collect() == []
