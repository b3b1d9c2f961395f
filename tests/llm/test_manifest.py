"""Merkle manifests against trees built one level at a time. All rows are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from thermoload.llm.manifest import folded, leaf_digest, proof_digest, with_proofs


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """Root, and for each leaf the digests beside it, level by level."""
    level, at, beside = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for k, place in enumerate(at):
            run = level[place // 16 * 16 :][:16]
            beside[k] += [x for j, x in enumerate(run) if j != place % 16]
            at[k] = place // 16
        level = [digest(*level[k : k + 16]) for k in range(0, len(level), 16)]
    return level[0], beside


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [{"b": 4100, None: 3, "é": 17, "a": 1, "B": 256, "": 16}, {"a": 1}, {None: 40}, {f"s{k}": 1 for k in range(300)}])
def test_manifest_equals_a_tree_built_level_by_level(spark, sizes):
    rows = [(k * 7 % 5003, source, f"text {k} ü" if k % 9 else None) for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "id long, source string, text string, root string").repartition(5)
    got = with_proofs(docs.withColumn("leaf", leaf_digest("id", "source", "text")), "leaf", "source", "id")
    assert got.columns == ["id", "source", "text", "leaf", "subroot", "root", "proof"]
    by_source = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r) for r in by_source[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    want = {
        (s, r[0]): (leaf(*r), trees[s][0], root, digest(*trees[s][1][k], *above[n]))
        for n, s in enumerate(order)
        for k, r in enumerate(by_source[s])
    }
    changed = leaf_digest("id", "source", F.upper("text"))
    found = got.select("*", proof_digest(F.col("proof")).alias("p"), folded(F.col("leaf"), F.col("proof")).alias("same"), folded(changed, F.col("proof")).alias("other"))
    found = found.collect()
    assert {(r["source"], r["id"]): (r["leaf"], r["subroot"], r["root"], r["p"]) for r in found} == want
    assert len(found) == len(rows)
    assert all(r["same"] == root and (r["other"] == root) == (r["text"] is None) for r in found)


def test_repeated_rows_and_missing_ids_are_leaves_too(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (2, None), (None, None)]
    docs = spark.createDataFrame(rows, "id long, source string").withColumn("leaf", leaf_digest("id", "source"))
    got = with_proofs(docs, "leaf", "source", "id").withColumn("back", folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == 6 and all(r["back"] == r["root"] for r in got)
    subroots = {r["source"]: r["subroot"] for r in got}
    assert subroots["a"] == digest(leaf(None, "a"), leaf(1, "a"), leaf(1, "a"))
    assert with_proofs(docs.limit(0), "leaf", "source", "id").count() == 0
