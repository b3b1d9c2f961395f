"""Helpers the operators of this package share."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.sources.tables import checkpoint_root

#: Words in each of the two generations of a worker's lookup, and the length from which they are not kept.
WORDS_HELD, LONG_WORD = 120_000, 64


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Cuts the lineage, so that a lost executor costs a reread and not a
    recomputation. The files go when Spark's cleaner finds them unused.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_row_numbers(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows (``row``, ``doc``): every row of ``docs`` as a struct, with a number that no other row has.

    The number is the row's id. Only rows without an id, or with one that
    others have too, are stored with new numbers, which come before all ids.
    """
    number = F.col(id_col).cast("long")
    counts = docs.groupBy(number.alias("id")).agg(F.count("*").alias("n"))
    shared = counts.where("n > 1 OR id IS NULL").select("id")
    rows = docs.select(number.alias("row"), F.struct("*").alias("doc"))
    if shared.isEmpty():
        return rows
    least = min(0, docs.agg(F.min(number)).first()[0] or 0)
    same = F.col("row").eqNullSafe(F.col("id"))
    new = rows.join(shared, same, "left_semi").select((F.lit(least - 1) - F.monotonically_increasing_id()).alias("row"), "doc")
    return rows.join(shared, same, "left_anti").unionByName(stored(new))


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about ``max_bytes`` of text at most.

    A single longer text is a batch of its own. No text is cut.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


_model: dict = {}


def worker_model(key: object, make: Callable[[], object]) -> object:
    """What ``make()`` gives, kept by this Python worker until it needs another model.

    A worker serves many tasks and stages, so a model is made once for them;
    holding only the last keeps memory from adding up over a pipeline.
    """
    if key not in _model:
        _model.clear()
        gc.collect()
        _model[key] = make()
    return _model[key]


class Lookup(dict):
    """A dictionary that computes absent values.

    When full it keeps its entries as a second generation, from which those
    still in use come back, so that frequent words outlive rare ones. Long
    keys are not kept, so its size has a bound in bytes too.
    """

    def __init__(self, compute, held: int = WORDS_HELD):
        super().__init__()
        self.compute, self.held, self.older = compute, held, {}

    def __missing__(self, key):
        if len(key) >= LONG_WORD:
            return self.compute(key)
        if len(self) >= self.held:
            self.older = dict(self)
            self.clear()
        value = self[key] = self.older[key] if key in self.older else self.compute(key)
        return value
