"""Near-duplicate documents: MinHash banding, verification, connected components.

1. One pass over the texts takes each document's distinct word shingles, their
   count, a 128-bit digest of the set and the minima of many universal hash
   functions. Documents with equal sets become one class at once, so a group
   of a million exact copies costs what a single document costs.
2. Classes that share a band of minima are linked to the band's smallest
   class, and connected components give candidate groups. A pair at the
   wanted similarity of 0.75 shares no band with a chance of 0.0002.
3. Within a candidate group, signatures pick the pairs worth checking and the
   full shingle sets confirm them. A task holds a bounded number of shingles:
   larger groups are dealt over several blocks that share a few anchors. What
   is then still apart from the main component of its group is compared with
   the whole group if it is little, and otherwise with the documents that it
   shares a band with, so that documents chained together by chance cost
   little. Both are dealt over pairs of bounded parts. Each block returns a
   spanning forest, not pairs.
4. Connected components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.components import components
from thermoload.llm.shared import slices, stored
from thermoload.llm.words import mixed, shingle_sets

BANDS, ROWS = 32, 5
#: Signatures agree in a smaller share than this with a chance under 1e-8 when sets are 0.75 similar.
LEAST_AGREEMENT = 0.55
_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_BAND_SEEDS = _random.integers(0, 2**63, BANDS, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every universal hash function over a non-empty set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for k in range(0, len(x), 4096):
        np.minimum(least, (_FACTORS * x[k : k + 4096] + _OFFSETS).min(axis=1), out=least)
    return least


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = _BAND_SEEDS.copy()
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mixed(keys ^ column)
    return keys.view(np.int64)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 18):
            counts, one, two, bands = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                one.append(shingles.sum(dtype=np.uint64))
                two.append(mixed(shingles ^ _BAND_SEEDS[0]).sum(dtype=np.uint64))
                bands.append(_band_keys(minima(shingles)) if len(shingles) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(one, np.uint64).view(np.int64)),
                    pa.array(np.array(two, np.uint64).view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "digest_a", "digest_b", "bands"],
            )

    return run


def forest(sets: list[np.ndarray], label: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all documents whose sets are ``percent`` similar or more.

    ``label`` holds components already known. Documents in ``asked`` are
    compared with all others, except those in the main component: a link
    between two components always has an end outside the main one.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    signatures = np.stack([minima(s) for s in sets])
    present = np.zeros(shingle.max() + 1, bool)
    done, links, fixed = ~asked, [], np.flatnonzero(~asked)
    while True:
        main = label[fixed[0]] if len(fixed) else np.bincount(label).argmax()
        left = np.flatnonzero(~done & (label != main))
        if not len(left):
            return links
        x = left[0]
        done[x] = True
        likely = (signatures == signatures[x]).mean(axis=1) >= LEAST_AGREEMENT
        if not (likely & (label != label[x])).any():
            continue
        own = shingle[starts[x] : starts[x] + sizes[x]]
        present[own] = True
        common = np.add.reduceat(present[shingle], starts, dtype=np.int64)
        present[own] = False
        for y in np.flatnonzero(likely & (100 * common >= percent * (sizes + sizes[x] - common))):
            if label[y] != label[x]:
                label[label == label[y]] = label[x]
                links.append((x, y))


def _confirm(size: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        texts = block.column("text").combine_chunks()
        sets = list(shingle_sets(texts, size))
        full = np.flatnonzero([len(s) > 0 for s in sets])
        ids = block.column("id").to_numpy()[full]
        links = []
        if len(full) > 1:
            _, label = np.unique(block.column("part").to_numpy()[full], return_inverse=True)
            asked = block.column("asked").to_numpy()[full]
            links = forest([sets[k] for k in full], label, asked, percent)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(ids[ends[:, 0]], pa.int64()), "b": pa.array(ids[ends[:, 1]], pa.int64())})

    return run


def _main_part(members: DataFrame, cell: list[str]) -> DataFrame:
    """For each cell its largest part, ``main``, and the weight ``inside`` and ``outside`` of it."""
    largest = F.struct("count", "part")
    return (
        members.groupBy(*cell, "part")
        .agg(F.count("*").alias("count"), F.sum("weight").alias("weight"))
        .groupBy(*cell)
        .agg(
            F.max_by("part", largest).alias("main"),
            F.max_by("weight", largest).alias("inside"),
            (F.sum("weight") - F.max_by("weight", largest)).alias("outside"),
        )
    )


def _paired(cells: DataFrame, block_shingles: int) -> DataFrame:
    """Deal the documents of each cell over blocks in which all links between its components can be found.

    ``cells`` has (component, band, id, weight, part). The documents outside
    a cell's largest part, and those in it, are cut into pieces of half a
    block; each piece from outside meets every other piece in one block.
    """
    cell = ["component", "band"]
    outer, inner = (F.ceil(2 * F.col(side) / block_shingles).cast("int") for side in ("outside", "inside"))
    main = _main_part(cells, cell).where("outside > 0")
    main = main.select(*cell, "main", outer.alias("outer"), inner.alias("inner"))
    asked, place = F.col("part") != F.col("main"), F.xxhash64(F.lit(2), "id")
    piece = F.when(asked, F.pmod(place, "outer")).otherwise(F.col("outer") + F.pmod(place, "inner")).cast("int")
    others = F.sequence(F.lit(0), F.when(asked, F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1)
    return (
        cells.join(main, cell)
        .select(*cell, "id", "part", asked.alias("asked"), piece.alias("piece"), F.explode(others).alias("other"))
        .where("piece != other")
        .withColumn("block", F.array("band", F.least("piece", "other"), F.greatest("piece", "other")))
        .select("component", "block", "id", "part", "asked")
    )


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 75,
    block_shingles: int = 2_000_000,
    anchors: int = 32,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of the set
    of distinct ``size``-word shingles; a shorter text is one shingle),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (the row's id is its component's). Null, empty and blank texts
    have no shingles and link with nothing. Rows that share an id are one
    document. A row without an id links with nothing, has no component and is
    kept. Other columns are not read. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(
        rows.mapInArrow(_sketch(size), "id long, n_shingles long, digest_a long, digest_b long, bands array<long>")
    )
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = stored(
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*digest)
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    )
    in_band = classes.select("id", F.explode("bands").alias("band"))
    least = in_band.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = components(in_band.join(least, "band"), "id", "least").withColumnRenamed("node", "id")

    weighed = classes.groupBy("id").agg(F.sum("n_shingles").alias("weight")).join(groups, "id")
    blocks = weighed.groupBy("component").agg(
        F.ceil(F.sum("weight") / block_shingles).cast("int").alias("blocks"), F.count("*").alias("members")
    )
    place = F.xxhash64("id")
    members = stored(
        weighed.join(blocks, "component").select(
            "component",
            "id",
            "weight",
            "blocks",
            F.pmod(place, "blocks").cast("int").alias("block"),
            (F.pmod(F.xxhash64(F.lit(1), "id"), "members") < anchors).alias("anchor"),
        )
    )
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = members.select(
        "component",
        "id",
        F.explode(F.when(F.col("anchor"), every).otherwise(F.array("block"))).alias("block"),
        F.col("id").alias("part"),
        F.lit(True).alias("asked"),
    )

    def confirmed(placed: DataFrame) -> DataFrame:
        return stored(
            placed.join(rows, "id")
            .select("component", "block", "id", "part", "asked", "text")
            .groupBy("component", "block")
            .applyInArrow(_confirm(size, percent), "a long, b long")
        )

    links = confirmed(first)
    linked = components(links, "a", "b")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        parted = stored(
            large.join(linked.withColumnsRenamed({"node": "id", "component": "part"}), "id", "left").select(
                "component", "id", "weight", F.coalesce("part", "id").alias("part")
            )
        )
        parted = parted.join(_main_part(parted, ["component"]), "component")
        little = F.col("outside") <= block_shingles / 2
        whole = parted.where(little).select("component", F.lit(0).cast("long").alias("band"), "id", "weight", "part")
        banded = parted.where(~little).join(in_band, "id").select("component", "band", "id", "weight", "part")
        # Copies share many bands: of bands with the same documents, one is enough.
        once = (
            banded.groupBy("component", "band")
            .agg(
                F.min("part").alias("a"),
                F.max("part").alias("b"),
                F.count("*").alias("n"),
                F.bit_xor(F.xxhash64("id")).alias("ids"),
            )
            .where("a < b")
            .groupBy("component", "a", "b", "n", "ids")
            .agg(F.min("band").alias("band"))
            .select("component", "band")
        )
        second = _paired(whole.unionByName(banded.join(once, ["component", "band"])), block_shingles)
        linked = components(links.unionByName(confirmed(second)), "a", "b")

    named = classes.select(*digest, F.col("id").alias("least")).join(
        linked.withColumnRenamed("node", "least"), "least", "left"
    )
    named = named.select(*digest, F.coalesce("component", "least").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.drop("bands").join(named, digest, "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
