"""Most similar vectors against full search.  All vectors are made up for the tests."""

import numpy as np
import pytest

from quarry.operators.similar import most_similar


def full_search(rows, k):
    found = {}
    for i, v in rows.items():
        others = [(-float(np.dot(v, w)), j) for j, w in rows.items() if j != i and len(w) == len(v)]
        found[i] = [(j, -s) for s, j in sorted(others)[:k]]
    return found


@pytest.mark.parametrize("cell", [40, 2000])
def test_most_similar_matches_full_search(spark, cell):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = {i: (centres[i % 12] + 0.3 * rng.normal(size=8)) * rng.uniform(0.5, 3) for i in range(600)}
    rows |= {i: rows[0] for i in range(600, 640)}
    rows |= {700: np.ones(3), 701: np.arange(3.0), 702: np.ones(5)}
    odd = [(800, None), (801, []), (802, [1.0, None]), (803, [float("nan")] * 8), (None, [1.0] * 8)]
    data = [(i, [float(x) for x in v]) for i, v in rows.items()] + odd
    found = {}
    for r in most_similar(spark.createDataFrame([*data, data[5]], "vec_id bigint, embedding array<double>"), 5, cell=cell).collect():
        found.setdefault(r["vec_id"], {})[r["rank"]] = (r["neighbor_id"], r["score"])
    true = full_search(rows, 5)
    assert {i: len(x) for i, x in found.items()} == {i: len(x) for i, x in true.items() if x}
    hits = 0
    for i, near in found.items():
        ordered = [near[rank] for rank in sorted(near)]
        assert sorted(near) == list(range(1, len(near) + 1))
        assert ordered == sorted(ordered, key=lambda x: (-x[1], x[0]))
        assert all(abs(score - np.dot(rows[i], rows[j])) < 1e-9 for j, score in ordered)
        hits += len({j for j, _ in ordered} & {j for j, _ in true[i]})
    assert hits >= 0.95 * sum(len(x) for x in true.values())


def test_no_vectors(spark):
    assert most_similar(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []


def test_single_precision_vectors_travel_as_such(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)]) for i in range(90)]
    single, double = (most_similar(spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>"), 3, cell=30)
                      for kind in ("float", "double"))
    plan = single._jdf.queryExecution().analyzed().toJSON()
    assert '"elementType":"float"' in plan
    assert sorted(single.collect()) == sorted(double.collect())
