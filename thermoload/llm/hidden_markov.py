"""A hidden Markov language model over words, trained and applied on Spark.

A latent state emits word classes: frequent words have a class of their own,
all others share classes by their last letters. Baum-Welch runs where the
texts are: each task returns its expected counts, and their sum gives the next
model. The probability of a word in its class comes from counts over the
whole training corpus. The scaled forward recursion then gives the exact
probability of each whole text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.shared import Lookup, slices, stored

STATES = 8
OWN_CLASSES, SHARED_CLASSES = 1500, 2500
#: Class 0 is the end of a text; own classes follow, then shared ones.
CLASSES = 1 + OWN_CLASSES + SHARED_CLASSES
#: Frequent words whose counts every task knows; the counts of others are joined.
FREQUENT = 100_000
#: Tokens in a row that Baum-Welch takes at once.
STRETCH = 64
#: Tokens after which the forward recursion takes a logarithm; the product of so many chances is far from underflow.
LOG_EVERY = 8


@dataclass
class Words:
    """What tasks know of the training words: counts of the frequent ones and totals."""

    counts: dict[bytes, int]
    places: dict[bytes, int]
    tokens: int
    distinct: int
    texts: int

    def code(self, word: bytes) -> int:
        """The word's place among the frequent ones, or its class, negative and minus one."""
        place = self.places.get(word)
        return place if place is not None else -1 - self.shared(word)

    @staticmethod
    def shared(word: bytes) -> int:
        """The class of a word that has none of its own."""
        return 1 + OWN_CLASSES + zlib.crc32(word[-3:]) % SHARED_CLASSES

    def classes(self) -> np.ndarray:
        """Classes of the frequent words by place, and of the end of a text at the very end."""
        return np.array([k + 1 if k < OWN_CLASSES else self.shared(w) for k, w in enumerate(self.counts)] + [0])


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of classes by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each sequence of classes, by the scaled forward recursion."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        begins = (np.cumsum(sizes) - sizes)[order]
        flat, total = np.concatenate(texts), np.zeros(len(texts))
        live = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
        # States are rows: numpy then works along the texts, of which there are many.
        emit, move = np.ascontiguousarray(self.emit.T), self.move.T
        state, product = self.start[:, None] * emit[:, flat[begins]], np.ones(len(texts))
        for t, n in enumerate(live.tolist()):
            if t:
                state = (move @ state[:, :n]) * np.take(emit, flat[begins[:n] + t], axis=1)
            scale = state.sum(axis=0)
            state /= scale
            product[:n] *= scale
            if t % LOG_EVERY == LOG_EVERY - 1:
                total[:n] += np.log10(product[:n])
                product[:n] = 1
        total += np.log10(product)
        result = np.empty(len(texts))
        result[order] = total
        return result

    def expected(self, texts: list[np.ndarray]) -> np.ndarray:
        """Baum-Welch counts [class, state], then [state, next state], then one row for first states."""
        pieces = [t[k : k + STRETCH] for t in texts for k in range(0, len(t), STRETCH)]
        x = np.full((STRETCH, len(pieces)), CLASSES)
        for k, piece in enumerate(pieces):
            x[: len(piece), k] = piece
        emit = np.hstack((self.emit.T, np.ones((STATES, 1))))
        state, scale = np.empty((STRETCH, STATES, len(pieces))), np.empty(x.shape)
        for t in range(STRETCH):
            before = self.move.T @ state[t - 1] if t else self.start[:, None]
            np.multiply(before, np.take(emit, x[t], axis=1), out=state[t])
            scale[t] = state[t].sum(axis=0)
            state[t] /= scale[t]
        after, moves = np.ones(state.shape[1:]), np.zeros((STATES, STATES))
        for t in range(STRETCH - 1, -1, -1):
            seen = np.take(emit, x[t], axis=1) * after / scale[t]
            state[t] *= after
            if t:
                moves += state[t - 1] @ (seen * (x[t] < CLASSES)).T * self.move
                after = self.move @ seen
        by_class = [np.bincount(x.ravel(), state[:, k].ravel(), CLASSES + 1)[:CLASSES] for k in range(STATES)]
        return np.vstack((np.stack(by_class, axis=1), moves, state[0].sum(axis=1)))

    @staticmethod
    def of(counts: np.ndarray) -> Model:
        """The model of summed counts; every class keeps a share in every state."""
        classes = counts[:CLASSES]
        share = classes.sum(axis=1, keepdims=True) + 0.5
        emit = classes + 20 * share / share.sum()
        move, start = counts[CLASSES:-1] + 1, counts[-1] + 1
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _split(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def word_counts(texts: DataFrame) -> DataFrame:
    """Rows (word, n): how often each word occurs in column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in slices(batches, "text"):
            for text in _texts(batch):
                counts.update(_split(text))
            if len(counts) > 300_000:
                yield out(counts)
                counts = Counter()
        yield out(counts)

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sequences(texts: list[list[bytes]], look: Lookup) -> list[np.ndarray]:
    """Codes of the words of each text."""
    return [np.fromiter(map(look.__getitem__, words), np.int64, len(words)) for words in texts]


def _classes(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Classes of coded words, and the end."""
    return np.append(np.where(codes < 0, -1 - codes, frequent[np.maximum(codes, 0)]), 0)


def fit(texts: DataFrame, words: Words, passes: int = 2, sample: int = 2000) -> Model:
    """Train on column ``text``: first on a sample of about ``sample`` stretches, then ``passes`` times on all texts.

    The sample only finds a starting point, which a model without one would
    need many passes for. Without texts all states are alike.
    """
    place = F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - 2000, F.lit(1))).cast("int") + 1
    chance = min(1.0, sample / max(words.texts, 1))
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < chance * (1 << 30)).select(F.substring("text", place, F.lit(2000)).alias("text"))
    some = sorted({row["text"].encode() for row in some.distinct().collect() if row["text"]})
    frequent = words.classes()
    codes = [_classes(c, frequent) for c in _sequences([_split(text) for text in some], Lookup(words.code))]
    model = Model.of(np.random.default_rng(5).random((CLASSES + STATES + 1, STATES)))
    for _ in range(30 if codes else 0):
        model = Model.of(model.expected(codes))

    names = [f"s{k}" for k in range(STATES)]
    for _ in range(passes if codes else 0):

        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            look, total = Lookup(words.code), np.zeros((CLASSES + STATES + 1, STATES))
            for batch in slices(batches, "text"):
                total += model.expected([_classes(c, frequent) for c in _sequences([_split(t) for t in _texts(batch)], look)])
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T.copy())], ["row", *names])

        sums = texts.mapInArrow(run, ", ".join(["row int", *(f"{n} double" for n in names)]))
        rows = sums.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).collect()
        model = Model.of(np.array([row[1:] for row in sorted(rows)]))
    return model


def _least_count(counts: DataFrame) -> int:
    """The smallest count that at most ``FREQUENT`` words reach. Equal counts are summed up first, so few rows reach the driver."""
    least, held = 1 << 62, 0
    for n, words in sorted(map(tuple, counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True):
        held += words
        if held > FREQUENT:
            break
        least = n
    return least


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score each whole text of ``docs`` by a model of the texts of ``training``.

    Words are what stands between blanks, with A-Z in lower case; each text
    has one more token, its end. Returns one row per document: ``id_col``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under word frequencies alone, with half
    a count added to each word and to one unknown word) and ``score`` (log10
    probability under the hidden Markov model).

    Null texts are empty ones. Ids may be null or repeated. Other columns are
    not read. With nothing to train on, every word is unknown.
    """
    corpus = training.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = stored(word_counts(corpus))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = corpus.count()
    frequent = {bytes(row["word"]): row["n"] for row in counts.where(F.col("n") >= _least_count(counts)).collect()}
    frequent = dict(sorted(frequent.items(), key=lambda entry: (-entry[1], entry[0])))
    words = Words(frequent, {word: k for k, word in enumerate(frequent)}, tokens + texts, distinct + bool(texts), texts)
    model = fit(corpus, words)

    by_place = words.classes()
    logs = np.log10(np.array([*frequent.values(), 0]) + 0.5)

    def class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CLASSES, 2), np.int64)
        for batch in batches:
            codes = np.array([words.code(word) for word in batch.column("word").to_pylist()], np.int64)
            np.add.at(total, _classes(codes, by_place)[:-1], np.stack((batch.column("n").to_numpy(), np.ones(len(codes), np.int64)), axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), *map(pa.array, total.T.copy())], ["class", "n", "v"])

    sizes = np.zeros((CLASSES, 2))
    for row in counts.mapInArrow(class_sizes, "class int, n long, v long").groupBy("class").agg(F.sum("n"), F.sum("v")).collect():
        sizes[row[0]] = row[1:]
    in_class = np.log10(sizes[:, 0] + 0.5 * (sizes[:, 1] + 1))
    alone = np.arange(CLASSES) <= OWN_CLASSES  # a word that is all of its class, and the end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = Lookup(words.code)
        for batch in slices(batches, "text", 8 << 20):
            texts = _texts(batch)
            split = [_split(text) for text in texts]
            sequences = _sequences(split, look)
            classes = [_classes(codes, by_place) for codes in sequences]
            chance = model.log10(classes)
            columns: list[list] = [[] for _ in range(8)]
            for number, text, every, codes, kinds, log in zip(batch.column("id").to_pylist(), texts, split, sequences, classes, chance):
                known = codes[codes >= 0]
                rare = Counter(map(every.__getitem__, np.flatnonzero(codes < 0).tolist()))
                rest = log - logs[known[known < OWN_CLASSES]].sum() - in_class[kinds[~alone[kinds]]].sum()
                whole = (len(kinds), len(known), float(logs[known].sum()), float(rest))
                digest = xxhash.xxh3_64_intdigest(text or b"") - (1 << 63)
                # A text without rare words still has a row; its key holds a blank, as no word does.
                for k, (word, n) in enumerate((rare or {b" %d" % digest: 0}).items()):
                    for column, value in zip(columns, (number, digest, word, n, *(whole if k == 0 else (None,) * 4))):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "digest", "word", "times", "size", "known", "weights", "rest"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    parts = rows.mapInArrow(run, "id long, digest long, word binary, times long, size long, known long, weights double, rest double")
    weight = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    end_weight, end_known = float(np.log10(texts + 0.5)), int(texts > 0)
    base = float(np.log10(words.tokens + 0.5 * (words.distinct + 1)))
    copies = F.count("size")
    whole = (
        parts.join(counts, "word", "left")
        .groupBy("id", "digest")
        .agg(
            copies.alias("copies"),
            F.max("size").alias("n_tokens"),
            (F.max("known") + F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)) / copies + end_known).cast("long").alias("n_known"),
            (F.sum(weight) / copies + F.max("weights")).alias("weights"),
            F.max("rest").alias("rest"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    )
    return whole.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("weights") + end_weight - F.col("n_tokens") * base).alias("base_score"),
        (F.col("weights") + F.col("rest")).alias("score"),
    )
