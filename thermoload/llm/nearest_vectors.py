"""Nearest vectors by inner product, searched in learned partitions.

1. A bounded sample of the vectors is joined to its nearest neighbours, and
   that graph is cut into balanced parts: halves along main directions first,
   then every vector moves to the part of most of its neighbours while there
   is room.
2. A small network learns in which parts the neighbours of a vector lie. It
   puts every vector of the table into one part and sends every query to its
   most probable ones. How many it takes is measured on vectors that it was
   not trained on.
3. A query is compared with all vectors of its parts, in blocks of bounded
   size, in double precision, and the best of all blocks are its result.

Equal vectors are one vector with several ids throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.llm.shared import stored

#: Vectors that the partition is learned from, about, and the fewest of them for a part.
SAMPLE, LEAST_IN_PART = 8192, 128
HIDDEN = 256


def neighbours(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` vectors with the largest inner product, in any order."""
    rows = [np.argpartition(-(queries[a : a + 1024] @ vectors.T), k - 1, axis=1)[:, :k] for a in range(0, len(queries), 1024)]
    return np.concatenate(rows)


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, random: np.random.Generator) -> np.ndarray:
    """Cut the graph that joins each vector to those in its row of ``near`` into ``parts`` (a power of two) of like size."""
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        halves = []
        for group in groups:
            centred = vectors[group] - vectors[group].mean(axis=0)
            axis = random.normal(size=vectors.shape[1])
            for _ in range(10):
                axis = centred.T @ (centred @ axis)
                axis /= max(np.linalg.norm(axis), 1e-300)
            halves += np.array_split(group[np.argsort(centred @ axis, kind="stable")], 2)
        groups = halves
    part = np.empty(len(vectors), np.int64)
    for number, group in enumerate(groups):
        part[group] = number

    ends = np.stack((np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()))
    ends = np.concatenate((ends, ends[::-1]), axis=1)
    ends = ends[:, np.argsort(ends[0], kind="stable")]
    first = np.searchsorted(ends[0], np.arange(len(near) + 1))
    size, room = np.bincount(part, minlength=parts), int(np.ceil(1.05 * len(vectors) / parts))
    for _ in range(10):
        moved = 0
        for k in random.permutation(len(vectors)):
            there = np.bincount(part[ends[1, first[k] : first[k + 1]]], minlength=parts)
            best = np.where(size < room, there, -1).argmax()
            if there[best] > there[part[k]] and size[best] < room:
                size[part[k]] -= 1
                size[best] += 1
                part[k] = best
                moved += 1
        if moved < len(vectors) / 100:
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer: the probability of each part to hold a vector's neighbours."""

    weights: list[np.ndarray]
    scale: float
    probes: int = 1

    def layers(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = (vectors * self.scale).astype(np.float32)
        hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        score = hidden @ self.weights[2] + self.weights[3]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return x, hidden, score / score.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, the most probable first."""
        return np.argsort(-self.layers(vectors)[2], axis=1, kind="stable")


def learned(sample: np.ndarray, parts: int, k: int, recall: float, passes: int = 30, seed: int = 5) -> Router:
    """A router over ``parts`` that finds a share of ``recall`` of the ``k`` nearest, as measured on an eighth of the sample."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(sample))
    held, known = sample[order[: len(sample) // 8]], sample[order[len(sample) // 8 :]]
    k = min(k, len(known) - 1)
    near = neighbours(known, known, k + 1)
    part = balanced_parts(known, near, parts, random)
    target = np.zeros((len(known), parts), np.float32)
    np.add.at(target, (np.repeat(np.arange(len(known)), k + 1), part[near].ravel()), 0.8 / (k + 1))
    target[np.arange(len(known)), part] += 0.2

    width = known.shape[1]
    shapes = (random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, (HIDDEN, parts)), np.zeros(parts))
    scale = 1 / max(float(np.sqrt(np.mean(known**2))), 1e-300)
    router = Router([w.astype(np.float32) for w in shapes], scale)
    means, squares, step = [np.zeros_like(w) for w in router.weights], [np.zeros_like(w) for w in router.weights], 0
    for turn in range(passes):
        for rows in np.array_split(random.permutation(len(known)), max(1, len(known) // 128)):
            x, hidden, chance = router.layers(known[rows])
            error = (chance - target[rows]) / len(rows)
            back = (error @ router.weights[2].T) * (hidden > 0)
            step += 1
            for w, g, m, s in zip(router.weights, (x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)), means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.003 * (1 - turn / passes) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    home = router.ranked(known)[:, 0][neighbours(held, known, k)]
    place = np.argsort(router.ranked(held), axis=1)
    found = np.bincount(np.take_along_axis(place, home, axis=1).ravel(), minlength=parts).cumsum() / home.size
    router.probes = min(parts, int(np.searchsorted(found, recall)) + 1)
    return router


def _parts_of(router: Router | None, width: int, vector: Column, probes: int) -> Column:
    """The ``probes`` likeliest parts of a vector. Those of another length than ``width`` have a part of their own, -length."""

    @F.arrow_udf("array<int>")
    def found(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        parts = [[-int(size)] for size in sizes]
        usual = np.flatnonzero(sizes == width)
        if len(usual):
            ranked = router.ranked(_matrix(vectors.take(pa.array(usual))))[:, :probes] if router else np.zeros((len(usual), 1), int)
            for k, own in zip(usual.tolist(), ranked.tolist()):
                parts[k] = own
        return pa.array(parts, pa.list_(pa.int32()))

    return found(vector)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def _best_of_block(k: int):
    def run(asked: pa.Table, block: pa.Table) -> pa.Table:
        queries, vectors = (_matrix(t["vector"].combine_chunks()) for t in (asked, block)) if len(asked) and len(block) else ([], [])
        names = block["ids"].combine_chunks().to_pylist() if len(queries) else []
        found: list[tuple[np.ndarray, ...]] = []
        for a in range(0, len(queries), 256):
            near = queries[a : a + 256] @ vectors.T
            least = np.partition(near, -min(k + 1, len(vectors)), axis=1)[:, -min(k + 1, len(vectors))]
            for query, own, line, low in zip(queries[a : a + 256], asked["query_id"][a : a + 256].to_pylist(), near, least):
                some = np.flatnonzero(line >= low - 1e-9 * max(1.0, abs(low)))
                # Summed row by row, so that equal vectors score the same in every block.
                score = (vectors[some] * query).sum(axis=1)
                ids = np.array([i for j in some.tolist() for i in names[j]], np.int64)
                score = np.repeat(score, [len(names[j]) for j in some.tolist()])
                ids, score = ids[ids != own], score[ids != own]
                best = np.lexsort((ids, -score))[:k]
                found.append((np.full(len(best), own), ids[best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    recall: float = 0.95,
    parts: int | None = None,
    block: int = 16384,
) -> DataFrame:
    """The ``k`` vectors of the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1, equal scores by smaller id),
    ``vec_id`` and ``score``. A query with the id of a vector doesn't find
    it. ``recall`` is the share of the true nearest to aim at; the fewer
    vectors there are, the fewer parts, and a small table is searched whole.
    ``parts`` sets their number, a power of two.

    Rows without an id, and vectors that are null, empty or zero or hold a
    null or non-finite component, take no part. Vectors of different lengths
    are never near. Of queries that share an id, the one with the smallest
    vector counts; vectors that share an id are all found. Other columns are
    not read.
    """

    def sound(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(F.col("id").isNotNull() & finite)

    alike = ["digest_a", "digest_b"]
    keyed = sound(vectors).select("*", F.xxhash64("vector").alias("digest_a"), F.xxhash64(F.lit("b"), "vector").alias("digest_b"))
    # No query needs more than its k nearest ids, and its own, of one vector.
    nth = F.row_number().over(Window.partitionBy(*alike).orderBy("id"))
    few = keyed.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    distinct = stored(few.groupBy(*alike).agg(F.first("vector").alias("vector"), F.collect_list("id").alias("ids")))
    count, width = distinct.agg(F.count("*"), F.mode(F.size("vector"))).first()
    if parts is None:
        parts = 1 << max(0, min(count, SAMPLE) // LEAST_IN_PART).bit_length() - 1 if count >= 2 * LEAST_IN_PART else 1
    router = None
    if parts > 1:
        share = min(1.0, SAMPLE / count)
        drawn = distinct.where((F.size("vector") == width) & (F.pmod("digest_a", F.lit(1 << 30)) < share * (1 << 30)))
        sample = np.array([row[0] for row in sorted(drawn.select("vector").collect())], float)
        router = learned(sample, parts, k, recall) if len(sample) >= 2 * parts else None

    placed = stored(distinct.select("digest_a", "vector", "ids", _parts_of(router, width, F.col("vector"), 1)[0].alias("part")))
    asked = sound(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.select(F.col("id").alias("query_id"), "vector", F.explode(_parts_of(router, width, F.col("vector"), router.probes if router else 1)).alias("part"))
    asked = stored(asked)
    blocks = (
        placed.groupBy("part").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
        .join(asked.groupBy("part").agg(F.ceil(F.count("*") * 4 / block).cast("int").alias("turns")), "part")
    )

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Rows dealt over the blocks of their own side, each sent to every block of the other side."""
        counts = blocks.select(F.col("part").alias("at"), F.col(f"{own}s").alias("own"), F.col(f"{other}s").alias("others"))
        every = F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias(other)
        return rows.join(counts, F.col("part") == F.col("at")).select(*rows.columns, F.pmod(F.xxhash64(key), "own").cast("int").alias(own), every)

    keys = ["part", "block", "turn"]
    pairs = dealt(asked, "query_id", "turn", "block").groupBy(*keys).cogroup(dealt(placed, "digest_a", "block", "turn").groupBy(*keys))
    found = pairs.applyInArrow(_best_of_block(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
