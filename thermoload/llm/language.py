"""Language identification with a small convolutional network over bytes.

The network reads fixed-length windows of UTF-8 bytes. Filters of several
widths slide over a window, each keeps its largest response, and a softmax
layer turns those into language probabilities. A filter over bytes is a sum of
table rows, one for each offset, so that applying it needs no multiplication.
It is trained in NumPy on a bounded sample of labelled windows and then
applied to every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoload.llm.shared import slices, worker_model
from thermoload.llm.words import column_bytes

WIDTHS = (2, 3, 4)
WINDOW = 192
#: Zero bytes after a window, so that every filter sees its last byte.
PAD = max(WIDTHS) - 1


@dataclass
class ByteNetwork:
    """Weights: for each width one table [offset, byte, filter]; then [filter, language] and a bias."""

    languages: list[str]
    tables: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def __post_init__(self):
        self._pairs = None

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of every filter over each padded row of bytes, cut at zero, and all responses."""
        length, most, every = windows.shape[1] - PAD, [], []
        for table in self.tables:
            total = sum(row[windows[:, k : length + k]] for k, row in enumerate(table))
            most.append(total.max(axis=1))
            every.append(total)
        return np.maximum(np.concatenate(most, axis=1), 0), every

    def _by_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters' sums for every pair of bytes: the first two offsets of all widths, the others of widths 3 and 4."""
        if self._pairs is None:
            two, three, four = self.tables
            first = np.concatenate([t[0][:, None] + t[1][None] for t in self.tables], axis=2)
            rest = np.concatenate([three[2][:, None] + 0 * three[2][None], four[2][:, None] + four[3][None]], axis=2)
            self._pairs = first.reshape(1 << 16, -1), rest.reshape(1 << 16, -1)
        return self._pairs

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each padded row of bytes, by two lookups a byte."""
        first, rest = self._by_pairs()
        pairs = windows[:, :-1].astype(np.intp) << 8 | windows[:, 1:]
        length = windows.shape[1] - PAD
        total = first.take(pairs[:, :length], axis=0)
        total[:, :, -rest.shape[1] :] += rest.take(pairs[:, 2 : length + 2], axis=0)
        score = np.maximum(total.max(axis=1), 0) @ self.out + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def fit(windows: np.ndarray, labels: list[str], filters: int = 16, passes: int = 12, seed: int = 3) -> ByteNetwork:
    """Train on rows of bytes with Adam; the result is the same for the same rows in the same order."""
    languages = sorted(set(labels))
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    random = np.random.default_rng(seed)
    tables = [random.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    for table in tables:
        table[:, 0] = 0
    out = random.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32)
    net = ByteNetwork(languages, tables, out, np.zeros(len(languages), np.float32))
    weights = [*tables, net.out, net.bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        order = random.permutation(len(windows))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            x = windows[rows]
            most, totals = net.responses(x)
            score = most @ net.out + net.bias
            score = np.exp(score - score.max(axis=1, keepdims=True))
            error = (score / score.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ net.out.T) * (most > 0)
            slopes = []
            for k, (table, total) in enumerate(zip(tables, totals)):
                place, slope = total.argmax(axis=1), np.zeros_like(table)
                part = back[:, k * filters : (k + 1) * filters]
                for offset in range(len(table)):
                    seen = np.take_along_axis(x, place + offset, axis=1)
                    np.add.at(slope[offset], (seen, np.arange(filters)), part)
                slope[:, 0] = 0
                slopes.append(slope)
            slopes += [most.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, s in zip(weights, slopes, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def _windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of each text, and the text each belongs to; the last window of a text reaches back, a short text is padded."""
    sizes = np.diff(at)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(place * WINDOW, np.maximum(sizes[text] - WINDOW, 0)) + at[:-1][text]
    padded = np.concatenate((data, np.zeros(WINDOW + PAD, np.uint8)))
    windows = padded[start[:, None] + np.arange(WINDOW + PAD)]
    windows[np.arange(WINDOW + PAD) >= np.minimum(sizes[text], WINDOW)[:, None]] = 0
    return windows, text


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 6000) -> ByteNetwork | None:
    """Fit the network on one window of about ``sample`` texts, as many of each language.

    Rows without a text or a language are left out. Texts and the windows in
    them are chosen by hashes of the text, with a chance inverse to their
    language's number of rows, so rare languages are learned too and a copied
    text counts once. Without any usable row the result is None.
    """
    data = F.encode(F.col(text_col), "UTF-8")
    rows = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    counts = {r["lang"]: r["n"] for r in rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    chance = F.lit(0.0)
    for name, count in counts.items():
        chance = F.when(F.col(lang_col) == name, F.lit(min(1.0, 2 * sample / len(counts) / count))).otherwise(chance)
    place = F.xxhash64(text_col)
    start = F.pmod(F.xxhash64(F.lit(1), text_col), F.greatest(F.length(data) - WINDOW + 1, F.lit(1)))
    drawn = (
        rows.where(F.pmod(place, F.lit(1 << 30)) < chance * (1 << 30))
        .select(F.col(lang_col).alias("lang"), place.alias("place"), F.substring(data, start.cast("int") + 1, F.lit(WINDOW)).alias("bytes"))
        .distinct()
        .orderBy("place", "lang")
        .limit(2 * sample)
        .collect()
    )
    windows = np.array([np.frombuffer(bytes(r["bytes"]).ljust(WINDOW + PAD, b"\0"), np.uint8) for r in drawn])
    return fit(windows, [r["lang"] for r in drawn])


def language_of(network: ByteNetwork | None, text: Column) -> Column:
    """Struct (``lang_pred``, ``score``) of a whole text, as ``identify`` describes it.

    Only the text goes to Python; the other columns of its row stay in Spark.
    """
    key = ("language", network and hash(network.out.tobytes()))

    @F.arrow_udf("lang_pred string, score double")
    def found(texts: pa.Array, letters: pa.Array) -> pa.Array:
        held = worker_model(key, lambda: network)
        names, scores = [], []
        for batch in slices([pa.RecordBatch.from_arrays([texts, letters], ["text", "letters"])], "text", 1 << 18):
            if not held:
                names += ["und"] * batch.num_rows
                scores += [0.0] * batch.num_rows
                continue
            data, at = column_bytes(batch.column("text"))
            windows, owner = _windows(data, at)
            total = np.zeros((batch.num_rows, len(held.languages)))
            for k in range(0, len(windows), 32):
                np.add.at(total, owner[k : k + 32], held.probabilities(windows[k : k + 32]))
            total /= np.maximum(np.bincount(owner, minlength=batch.num_rows), 1)[:, None]
            known = np.array(batch.column("letters").to_pylist(), bool)
            scores += np.where(known, np.minimum(total.max(axis=1), 1.0), 0.0).tolist()
            names += [held.languages[k] if ok else "und" for k, ok in zip(total.argmax(axis=1), known)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    text = text.cast("string")
    return found(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def identify(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id_col``, ``lang_pred``, ``score``): the language of each whole text.

    The score is the mean probability of that language over all windows of the
    text. Null texts, texts without a letter, and all texts when there was
    nothing to learn from are ``und`` with score 0. Ids may be null or
    repeated; each row is answered for itself. Other columns are not read.
    """
    return docs.select(F.col(id_col), language_of(network, F.col(text_col)).alias("found")).select(id_col, "found.*")
