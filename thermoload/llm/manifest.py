"""A Merkle manifest: one digest for a whole table, and a proof for every row.

The rows of a group are the leaves of a tree in which each digest covers up to
``FAN`` others, and the groups' own digests are the leaves of a last tree. So
anyone who holds the root can check a single row with a few digests.

Digests travel by time-forward processing. A node's label is the last leaf
below it and its level, so that children come before their parent. A priority
queue ordered by label hands digests to the node that is due next, and a second
sweep, in the reverse order, hands every leaf its proof. Spark's sort is the
external part of that queue: it brings the nodes of a block to one task by
label, and takes what a block's top sends on to the next sweep. A block has a
fixed size, so a group of any size is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.llm.shared import stored

#: Digests under one node, a power of two.
FAN = 16
#: Levels that one sweep climbs, and the nodes at the foot of such a block.
LEVELS = 3
BLOCK = FAN**LEVELS

PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row's values: each as its length in UTF-8 bytes, a colon and its text, null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; another one than the table's if the row was changed."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run["left"], digest, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof, from the leaf's neighbours up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def height(leaves: int) -> int:
    """Levels above ``leaves`` nodes."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def swept_up(leaves: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest ``levels`` above a block's leaves, and the digests that each node received."""
    last, top, received = len(leaves) - 1, leaves[-1], {}
    queue: list[tuple[int, int, int, str]] = []

    def send(place: int, level: int, digest: str) -> None:
        if level < levels:
            heappush(queue, (min(place | FAN ** (level + 1) - 1, last), level + 1, place, digest))

    for place, leaf in enumerate(leaves):
        send(place, 0, leaf)
        while queue and queue[0][0] == place:
            label, digests = queue[0][:2], []
            while queue and queue[0][:2] == label:
                digests.append(heappop(queue)[3])
            received[label] = digests
            top = hashlib.sha256("".join(digests).encode()).hexdigest()
            send(*label, top)
    return top, received


def swept_down(received: dict[tuple[int, int], list[str]], leaves: int, levels: int, above: tuple) -> list[tuple]:
    """The proof of each leaf of a block: (left, right) neighbours level by level, then the proof ``above`` the block."""
    last, proofs = leaves - 1, [()] * leaves
    queue = [(-last, -levels, above)]
    while queue:
        place, level, proof = heappop(queue)
        place, level = -place, -level
        if not level:
            proofs[place] = proof
            continue
        digests, width = received[place, level], FAN ** (level - 1)
        together, first = "".join(digests), place - place % (FAN * width)
        size = len(together) // len(digests)
        for k in range(len(digests)):
            run = (together[: k * size], together[(k + 1) * size :])
            heappush(queue, (-min(first + (k + 1) * width - 1, last), 1 - level, (run, *proof)))
    return proofs


def _block_top(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    size, place = block["size"][0].as_py(), block["place"][0].as_py()
    levels = min(LEVELS, height(size))
    top, _ = swept_up(block["digest"].to_pylist(), levels)
    return pa.table(
        {"tree": block["tree"][:1], "size": [-(-size // FAN**levels)], "place": [place // BLOCK], "digest": [top], "block": [place // BLOCK**2]}
    )


def _block_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    levels = min(LEVELS, height(block["size"][0].as_py()))
    _, received = swept_up(block["digest"].to_pylist(), levels)
    over = tuple((run["left"], run["right"]) for run in above["proof"][0].as_py())
    proofs = swept_down(received, len(block), levels, over)
    runs = [run for proof in proofs for run in proof]
    starts = [0]
    for proof in proofs:
        starts.append(starts[-1] + len(proof))
    pairs = pa.StructArray.from_arrays([pa.array([run[k] for run in runs], pa.string()) for k in (0, 1)], ["left", "right"])
    same = pa.array([0] * len(block), pa.int64())
    return pa.table(
        {
            "tree": block["tree"],
            "place": block["place"],
            "top": above["top"].take(same),
            "proof": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pairs),
            "row": block["row"],
        }
    )


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``place``, a row's position in its ``tree`` by ``order``, the tree's ``size`` and the ``block``.

    All rows are sorted together and numbered by the part that they fall in, so
    that a tree with most of the rows is dealt over many tasks.
    """
    keys = ["tree", "order", "digest", "nth"]
    by_label = rows.withColumn("nth", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(by_label.drop("nth").withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    shift = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    parts = parts.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), shift.alias("shift"), F.sum("rows").over(tree).alias("size"))
    same = placed["tree"].eqNullSafe(parts["_tree"]) & (placed["part"] == parts["_part"])
    place = F.col("at") + F.col("shift")
    return placed.join(parts, same).select("tree", "size", place.alias("place"), "digest", F.floor(place / BLOCK).alias("block"), "row")


def _floors(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, and after each sweep the tops of their blocks, until each tree has a single one."""
    kind = leaves.schema["tree"].dataType.simpleString()
    floors = [leaves]
    while (floors[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = floors[-1].select("tree", "size", "place", "digest", "block").groupBy("tree", "block")
        floors.append(stored(nodes.applyInArrow(_block_top, f"tree {kind}, size long, place long, digest string, block long")))
    return floors


def _proofs(floors: list[DataFrame], above: DataFrame) -> DataFrame:
    """The proof of every leaf; ``above`` has that of each tree's top, with anything in ``top`` handed down to its leaves."""
    for floor in reversed(floors[:1] if len(floors) == 1 else floors[:-1]):
        if "row" not in floor.columns:
            floor = floor.withColumn("row", F.lit(None).cast("int"))
        tree, row = (floor.schema[c].dataType.simpleString() for c in ("tree", "row"))
        top = above.schema["top"].dataType.simpleString()
        over = above.select(F.col("tree").alias("owner"), F.col("place").alias("block"), "top", "proof").groupBy("owner", "block")
        blocks = floor.groupBy("tree", "block").cogroup(over)
        above = blocks.applyInArrow(_block_proofs, f"tree {tree}, place long, top {top}, proof {PROOF}, row {row}")
    return above


def with_proofs(rows: DataFrame, digest_col: str, group_col: str, order_col: str) -> DataFrame:
    """``rows`` with ``subroot`` (their group's digest), ``root`` (the table's) and ``proof``.

    Leaves are the digests in ``digest_col``. In a group they ascend by
    ``order_col``; groups are taken in ascending order, null first, text by
    its bytes. ``proof`` lists, from the leaf up to the root, the digests to
    its left and right that one node covers with it; see ``folded``.

    Rows that share an order value are ordered by digest, and equal rows are
    leaves of their own. Rows without an order value come first. An empty
    table has no root and gives no rows. Columns of ``rows`` named like an
    added one are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = stored(
        rows.select(F.col(group_col).alias("tree"), F.col(order_col).alias("order"), F.col(digest_col).alias("digest"), F.struct(*kept).alias("row"))
    )
    floors = _floors(_numbered(leaves))
    tops = floors[-1].select("tree", "digest")
    groups = _floors(
        _numbered(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree", "digest").alias("row")))
    )
    root = groups[-1].select("tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof"))
    over = _proofs(groups, root).select(
        "row.tree", F.lit(0).cast("long").alias("place"), F.struct(F.col("row.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof"
    )
    return _proofs(floors, stored(over)).select("row.*", "top.*", "proof")
