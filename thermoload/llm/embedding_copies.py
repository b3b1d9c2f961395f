"""Near-duplicate embeddings: cross-polytope hashing with verified pairs.

A fast Hadamard rotation with random signs turns a vector, and the axis it
then lies closest to is its hash. Several such hashes make a table's key;
each vector also probes the key with its least certain hash replaced by the
runner-up. Vectors that share a key are linked to the key's smallest one, and
connected components give candidate groups. Within a group all pairs are
verified by cosine, in blocks of bounded size that return counts and spanning
links, never pairs. Equal vectors are one vector with a weight throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.components import components
from thermoload.llm.shared import stored
from thermoload.llm.words import mixed


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Each row after one Hadamard transform for every row of ``signs``."""
    for row in signs:
        vectors = vectors * row
        half = 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), axis=2)
            vectors = vectors.reshape(len(vectors), -1)
            half *= 2
        vectors = vectors / np.sqrt(vectors.shape[1])
    return vectors


def keys(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Two keys a table for each vector: its own, and the likeliest neighbour's."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    unit = np.zeros((len(vectors), width))
    unit[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random = np.random.default_rng(width)
    every, found = np.arange(len(vectors)), []
    for table in range(tables):
        own, other, loss = [], [], []
        for _ in range(hashes):
            turned = rotated(unit, random.choice([-1.0, 1.0], (3, width)))
            size = np.abs(turned)
            best, second = np.argpartition(-size, 1, axis=1)[:, :2].T
            swap = size[every, second] > size[every, best]
            best, second = np.where(swap, second, best), np.where(swap, best, second)
            own.append(2 * best + (turned[every, best] < 0))
            other.append(2 * second + (turned[every, second] < 0))
            loss.append(size[every, best] - size[every, second])
        unsure = np.argmin(loss, axis=0)
        for probe in (False, True):
            key = np.full(len(vectors), table * 2654435761 + width, np.uint64)
            for k in range(hashes):
                part = np.where(probe & (unsure == k), other[k], own[k])
                key = mixed(key ^ part.astype(np.uint64))
            found.append(key.view(np.int64))
    return np.stack(found, axis=1)


def _hashed(tables: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), batch.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                found = keys(_matrix(vectors.take(pa.array(own))), tables, hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own]), pa.array(list(found), pa.list_(pa.int64()))], ["id", "keys"]
                )

    return run


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)


def _verified(least: float):
    def run(block: pa.Table) -> pa.Table:
        ids, weight = block.column("id").to_numpy(), block.column("weight").to_numpy()
        part = block.column("part").to_numpy()
        vectors = _matrix(block.column("vector").combine_chunks())
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        near = vectors @ vectors.T >= least
        np.fill_diagonal(near, True)
        if block.column("i")[0] != block.column("j")[0]:  # pairs inside one part are counted in that part's own block
            near &= part[:, None] != part
        links = near @ weight.astype(float)
        root = np.full(len(ids), -1)
        for k in range(len(ids)):
            if root[k] < 0:
                root[k], front = k, np.array([k])
                while len(front):
                    front = np.flatnonzero(near[front].any(axis=0) & (root < 0))
                    root[front] = k
        return pa.table({"id": ids, "links": links.astype(np.int64), "to": ids[root]})

    return run


def near_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    least: float = 0.98,
    tables: int = 12,
    block: int = 1024,
) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least`` or more.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable over links,
    itself included) and ``kept`` (the row's id is its component's). Null,
    empty and zero vectors, vectors with a null or non-finite component, rows
    without a label and vectors of different lengths link with nothing. Ids
    should be unique; a row without an id links with nothing, has no component
    and is kept. Other columns are not read.

    The number of hashes in a key grows with the logarithm of the number of
    vectors, so that vectors share keys by chance equally seldom at any size.
    """
    vector = F.col(vector_col).cast("array<double>")
    number = F.col(id_col).cast("long")
    sound = (
        number.isNotNull()
        & F.col(label_col).isNotNull()
        & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(number.alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), sound.alias("sound"))
    same = [F.xxhash64("vector").alias("digest_a"), F.xxhash64(F.lit("b"), "vector").alias("digest_b")]
    alike = ["label", "digest_a", "digest_b"]
    distinct = stored(
        rows.where("sound")
        .select("id", "label", "vector", *same)
        .groupBy(*alike)
        .agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))
    )
    most, width = distinct.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("w")).agg(F.max("n"), F.max("w")).first()
    hashes, axes = 1, 2 * max(2, 1 << ((width or 1) - 1).bit_length())
    while hashes < 12 and (most or 0) * 4 * tables > axes**hashes / 4:
        hashes += 1

    keyed = distinct.select("id", "vector").mapInArrow(_hashed(tables, hashes), "id long, keys array<long>")
    shared = stored(keyed.join(distinct.select("id", "label"), "id").select("id", "label", F.explode("keys").alias("key")))
    lowest = shared.groupBy("label", "key").agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
    groups = components(shared.join(lowest.where("lowest < highest"), ["label", "key"]), "id", "lowest")

    members = distinct.join(groups.withColumnRenamed("node", "id"), "id")
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") * 2 / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    blocks = members.join(parts, "component").withColumn("part", own).withColumn("other", F.explode(others))
    length = F.size("vector").alias("length")
    verified = stored(
        blocks.select(
            "component", length, F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "id", "weight", "vector"
        )
        .groupBy("component", "length", "i", "j")
        .applyInArrow(_verified(least), "id long, links long, to long")
    )
    linked = components(verified, "id", "to").withColumnRenamed("node", "id")
    counts = verified.groupBy("id").agg(F.sum("links").alias("links"))
    answers = distinct.drop("vector").join(counts, "id", "left").join(linked, "id", "left")
    answers = answers.select(
        *alike, (F.coalesce("links", "weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    asked = rows.select("id", F.when(F.col("sound"), F.col("label")).alias("label"), *same)
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return asked.join(answers, alike, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
