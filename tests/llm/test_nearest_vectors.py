"""Nearest vectors of made-up clusters against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from thermoload.llm.nearest_vectors import nearest


def by_all_products(rows, queries, k):
    sound = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    want = {}
    for i, v in sound:
        if i in queries:
            near = sorted((-float((w * v).sum()), j) for j, w in sound if j != i and len(w) == len(v))
            want[i] = near[:k]
    return want


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(2)
    centres = r.normal(size=(24, 16))
    found = [(k, [float(x) for x in (centres[k % 24] + r.normal(size=16) * 0.4) * r.uniform(0.7, 1.3)]) for k in range(3000)]
    found += [(5000 + k, found[7][1]) for k in range(40)]
    nan, inf = float("nan"), float("inf")
    return found + [(6000, None), (6010, []), (6020, [0.0] * 16), (6030, [nan] * 16), (6040, [inf] + [1.0] * 15), (6050, [None, 1.0]),
                    (6060, [1.0, 2.0]), (6061, [3.0, 1.0]), (None, found[0][1])]


@pytest.mark.parametrize("parts, block", [(1, 16384), (1, 300), (None, 16384), (8, 500)])
def test_nearest(spark, rows, parts, block):
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, score int").repartition(4)
    got = {}
    for r in nearest(table, table.where("vec_id % 10 = 0"), parts=parts, block=block).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    want = by_all_products(rows, {i for i, _ in rows if i is not None and i % 10 == 0}, 20)
    assert got.keys() == want.keys()
    assert got[6060] == [(-5.0, 6061)]
    if parts == 1:
        for i, near in want.items():
            assert [j for _, j in got[i]] == [j for _, j in near]
            assert [s for s, _ in got[i]] == pytest.approx([s for s, _ in near], rel=1e-12)
    else:
        shared = sum(len({j for _, j in got[i]} & {j for _, j in near}) for i, near in want.items())
        assert shared >= 0.93 * sum(map(len, want.values()))
        assert all(near == sorted(near) for near in got.values())


def test_no_vectors(spark, rows):
    table = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    assert nearest(table.limit(0), table).count() == nearest(table, table.limit(0)).count() == 0
    assert sorted((r["query_id"], r["vec_id"]) for r in nearest(table, table).collect()) == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
