"""Importance resampling: draw the documents that look most like a target.

Two bag-of-features models, one of the target and one of the raw corpus, count
hashed words and word pairs. The logarithm of their ratio, summed over a text, says how
much likelier the target is to hold it. That sum grows with length, and much
good text makes up for a bad passage. So the draw goes by the ratio of a
document's worst stretch, measured against the target itself: the weight is the
share of target texts of the same length whose worst stretch is no better.
Adding Gumbel noise to the log weights and taking the largest sums draws without
replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.shared import slices, stored
from thermoload.llm.words import mixed, word_hashes

#: Features share this many counters, whatever the size of the corpus.
COUNTERS = 1 << 17
STRETCH = 16


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counters of every word and of the pair it ends, and each text's first word; a text's first word makes no pair."""
    words, first = word_hashes(texts)
    pairs = mixed(np.roll(words, 1) * np.uint64(3) + words) % np.uint64(COUNTERS)
    pairs[first[:-1][np.diff(first) > 0]] = COUNTERS
    return (words % np.uint64(COUNTERS)).astype(np.int64), pairs.astype(np.int64), first


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each counter is hit in column ``text``: words, then word pairs. The array has a fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * COUNTERS + 1, np.int64)
        for batch in slices(batches, "text"):
            words, pairs, _ = _features(batch.column("text"))
            total += np.bincount(words, minlength=len(total)) + np.bincount(pairs + COUNTERS, minlength=len(total))
        hit = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], ["counter", "n"])

    total = np.zeros(2 * COUNTERS + 1)
    sums = texts.mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    total[sums["counter"].to_numpy(dtype=int)] = sums["n"].to_numpy(dtype=float)
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray, prior: float = 5.0) -> np.ndarray:
    """Log ratio of target to raw probability; ``prior`` hits in proportion keep rare features near zero."""
    share = max(target.sum(), 1.0) / max(raw.sum(), 1.0)
    ratios = np.log((target + prior * share) / ((raw + prior) * share))
    ratios[-1] = 0.0
    return ratios


def _ratios_of(texts: pa.Array, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log ratio of every stretch, and for each text its first stretch's place, how many it has, and the sum of all."""
    words, pairs, first = _features(texts)
    each, sizes = ratios[words] + ratios[pairs + COUNTERS], np.diff(first)
    count = -(-sizes // STRETCH)
    begin, owner = np.cumsum(count) - count, np.repeat(np.arange(len(sizes)), count)
    starts = first[owner] + (np.arange(len(owner)) - begin[owner]) * STRETCH
    sums = np.add.reduceat(each, starts) if len(starts) else np.zeros(0)
    return sums, begin, count, np.bincount(owner, sums, len(sizes))


def stretch_shares(texts: DataFrame, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log ratios of stretches of column ``text``, rounded up to halves and ascending, and the share of stretches up to each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, n = np.unique(np.ceil(2 * _ratios_of(batch.column("text"), ratios)[0]) / 2, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["ratio", "n"])

    rows = texts.mapInArrow(run, "ratio double, n long").groupBy("ratio").agg(F.sum("n").alias("n")).orderBy("ratio").toPandas()
    total = rows["n"].to_numpy(dtype=float).cumsum()
    return rows["ratio"].to_numpy(dtype=float), total / (total[-1] + 1) if len(total) else total


def log_weights(worst: np.ndarray, count: np.ndarray, ratio: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Log of the chance that the worst of ``count`` target stretches is no better than ``worst``.

    Below anything that the target holds, the weight falls on with the ratio.
    """
    if not len(ratio):
        return np.zeros(len(worst))
    at = np.minimum(np.searchsorted(ratio, worst), len(ratio) - 1)
    return np.log(-np.expm1(np.maximum(count, 1) * np.log1p(-share[at]))) - np.maximum(ratio[0] - 0.5 - worst, 0)


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of column ``key``, found by counting in ever finer bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = (high - low) / 2000
        inside = keys.where(F.col("key").between(low, high))
        bins = inside.groupBy(F.floor((F.col("key") - low) / width).alias("bin")).agg(F.count("*"), F.min("key"), F.max("key"))
        for _, n, least, most in sorted(bins.collect(), reverse=True):
            if k <= n:
                low, high = least, most
                break
            k -= n
    return low


def resample(
    docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text", seed: int = 1
) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` by their likeness to the texts of ``target``.

    Returns one row per document: ``id_col``, ``log_ratio`` (of the whole
    text), ``log_weight`` (see above), ``draw`` (that plus noise) and ``kept``
    (among the largest draws; equal draws are kept or left together). A text
    without words has a ratio and a weight of log 1 = 0: it has no worst
    stretch to speak against it. Null texts are empty, ids may be null or
    repeated, and other columns are not read. Without target texts all
    documents weigh the same. One half of the target texts, by a hash, makes
    the model, the other half the measure for it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = target.select(F.col(text_col).cast("string").alias("text"))
    half = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(2)) == 0
    wanted = feature_counts(texts.where(half))
    ratios = log_ratios(wanted, feature_counts(rows.select("text"))) if wanted.any() else np.zeros(2 * COUNTERS + 1)
    measure = stretch_shares(texts.where(~half), ratios) if wanted.any() else (np.zeros(0), np.zeros(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sums, begin, count, total = _ratios_of(batch.column("text"), ratios)
            weights, full = np.zeros(batch.num_rows), np.flatnonzero(count)
            if len(full):
                weights[full] = log_weights(np.minimum.reduceat(sums, begin[full]), count[full], *measure)
            columns = [batch.column("id"), batch.column("place"), pa.array(total), pa.array(weights)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "place", "log_ratio", "log_weight"])

    kind = rows.schema["id"].dataType.simpleString()
    placed = rows.withColumn("place", F.xxhash64(F.lit(seed), "id", "text"))
    weighed = placed.mapInArrow(run, f"id {kind}, place long, log_ratio double, log_weight double")
    uniform = (F.pmod("place", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = stored(weighed.select("id", "log_ratio", "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("key")))
    k = round(share * drawn.count())
    least = _kth_largest(drawn, k) if k else float("inf")
    return drawn.select(F.col("id").alias(id_col), "log_ratio", "log_weight", F.col("key").alias("draw"), (F.col("key") >= least).alias("kept"))
