"""Passages that repeat across documents, cut from all but their first place.

Every run of several consecutive sentences is hashed. A hash that occurs again
marks its later places, in the order of document id and position, and the
sentences under any such run are cut. Runs slide by one sentence, so repeated
sentences are covered whole wherever their passage begins and ends.

Passages in long sentences, or without any punctuation, are found by stretches
of ``STRETCH`` words. Their starts are chosen by content: the smallest hash of
every ``CHOICE`` neighbouring stretches counts. So any two copies of a passage
of ``STRETCH + CHOICE - 1`` words have a stretch in common, and no more than
``CHOICE - 1`` words at either end of it stay uncut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.shared import slices, with_row_numbers
from thermoload.llm.words import mixed

_END = re.compile(r"[.!?][\"')\]]*\s+|\n\s*")
_CLAUSE = re.compile(r"[,;:]\s+")
#: Sentences longer than this are cut at their clauses too.
LONG_SENTENCE = 120
_STEP = 0x9E3779B97F4A7C15
STRETCH, CHOICE = 26, 25
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in map(chr, range(0x10000))], np.uint32)
_BLANK = np.array([chr(k).isspace() for k in range(0x10000)])
#: Scripts written without blanks between words; each of their characters counts as a word.
_UNSPACED = np.zeros(0x10000, bool)
for _first, _last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3001, 0xA4CF), (0xF900, 0xFAFF), (0xFF01, 0xFF9F)):
    _UNSPACED[_first : _last + 1] = True


def sentences(text: str) -> list[int]:
    """Where sentences begin, and the text's length at the end; blanks belong to the sentence before them."""
    ends = [0, *(m.end() for m in _END.finditer(text))]
    if ends[-1] < len(text):
        ends.append(len(text))
    cuts = []
    for a, b in zip(ends, ends[1:]):
        cuts.append(a)
        if b - a > LONG_SENTENCE:
            cuts.extend(m.end() for m in _CLAUSE.finditer(text, a, b) if m.end() < b)
    return [*cuts, len(text)]


def runs(text: str, cuts: list[int], span: int, least_words: int) -> list[tuple[int, int, int]]:
    """(hash, first sentence, end) of the shortest run from each sentence on that is long enough.

    ``cuts`` are the text's ``sentences``. A run has at least ``span`` of them
    and ``least_words`` words. Case and the kind of white space make no
    difference.
    """
    parts = [text[a:b].lower().split() for a, b in zip(cuts, cuts[1:])]
    hashes = [xxhash.xxh3_64_intdigest(" ".join(words)) for words in parts]
    words = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
    ends = np.maximum(np.searchsorted(words, words[:-1] + least_words), np.arange(len(parts)) + span).tolist()
    found = []
    for k, end in enumerate(ends):
        if end > len(parts):
            break
        value = 0
        for h in hashes[k:end]:
            value = (value * _STEP + h) % (1 << 64)
        found.append((value - (1 << 63), k, end))
    return found


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbouring values."""
    held = 1
    while held < width:
        step = min(held, width - held)
        values = choose(values[:-step], values[step:])
        held += step
    return values


def stretches(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, index of the text, first character, end) of the chosen stretches of all texts."""
    starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    chars = np.frombuffer("".join(f"{t}\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.minimum(chars, 0xFFFF)
    blank, alone = _BLANK[low], _UNSPACED[low] | (chars >= 0x20000)
    border = blank | alone
    begins = np.flatnonzero(~blank & (alone | np.concatenate(([True], border[:-1]))))
    none = np.zeros(0, np.int64)
    if len(begins) < STRETCH:
        return none, none, none, none
    follows = np.concatenate((border[1:], [True]))
    ends = np.flatnonzero(~blank & (alone | follows)) + 1
    letters = np.where(chars < 0x10000, _LOWER[low], chars).astype(np.uint64)
    place = np.arange(len(chars)) - np.repeat(np.concatenate(([0], begins)), np.diff(np.concatenate(([0], begins, [len(chars)]))))
    letters = np.where(blank, np.uint64(0), mixed((letters << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1)))
    words = mixed(np.add.reduceat(letters, begins))
    count = len(words) - STRETCH + 1
    value = np.zeros(count, np.uint64)
    for k in range(STRETCH):
        value = value * np.uint64(_STEP) + words[k : k + count]
    value = mixed(value)
    text = np.searchsorted(starts, begins, side="right") - 1
    whole = text[:count] == text[STRETCH - 1 :]
    # Padding lets the stretches at both ends be chosen as well.
    rank = np.pad(np.where(whole, value, np.uint64(2**64 - 1)), CHOICE - 1, constant_values=np.uint64(2**64 - 1))
    chosen = np.flatnonzero(whole & (_sliding(np.maximum, _sliding(np.minimum, rank, CHOICE), CHOICE) == value))
    own = text[chosen]
    return value[chosen].view(np.int64), own, begins[chosen] - starts[own], ends[chosen + STRETCH - 1] - starts[own]


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 3, least_words: int = 12
) -> DataFrame:
    """Rows (``id``, ``spans``): the repeated passages of each document that has some.

    ``spans`` lists [first character, end) for every run or stretch that another
    document with a smaller id, or an earlier place of the same one, has too. Null and
    empty texts and rows without an id have none; rows that share an id count
    as one document.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 18):
            ids, texts = batch.column("id").to_numpy(), batch.column("text").to_pylist()
            found = []
            for k, text in enumerate(texts):
                cuts = sentences(text)
                found.extend((run, k, cuts[first], cuts[end]) for run, first, end in runs(text, cuts, span, least_words))
            sentence_runs = np.array(found, np.int64).reshape(-1, 4).T
            run, text, first, end = (np.concatenate(both) for both in zip(sentence_runs, stretches(texts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(run), pa.array(ids[text]), pa.array(first.astype(np.int32)), pa.array(end.astype(np.int32))],
                ["run", "id", "first", "end"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    placed = rows.dropna().mapInArrow(hashed, "run long, id long, first int, end int")
    origin = (
        placed.groupBy("run")
        .agg(F.min(F.struct("id", "first")).alias("origin"), F.max(F.struct("id", "first")).alias("last"))
        .where("origin != last")
    )
    later = placed.join(origin, "run").where("struct(id, first) != origin")
    return later.groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def cut_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    span: int = 3,
    least_words: int = 12,
    spans_col: str | None = None,
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col`` everywhere but in their first place.

    All rows and columns stay, whatever their names; a text that repeats as a
    whole becomes empty, and a text without repeats is returned as it was.
    Null texts stay null. Rows that share an id, or have none, are documents
    of their own and come before all others. ``spans_col`` names a column to add with the spans
    that were cut, empty where there are none. See ``repeated_spans`` for what
    counts.
    """

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.string())]
        for batch in slices([pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])], "text"):
            kept = batch.column("text").to_pylist()
            for k, own in enumerate(batch.column("spans").to_pylist()):
                if kept[k] and own:
                    left, at = [], 0
                    for first, end in sorted((s["first"], s["end"]) for s in own):
                        left.append(kept[k][at:first])
                        at = max(at, end)
                    kept[k] = "".join([*left, kept[k][at:]])
            parts.append(pa.array(kept, pa.string()))
        return pa.concat_arrays(parts)

    whole = with_row_numbers(docs, id_col)
    text = F.col("doc").getField(text_col).cast("string")
    spans = repeated_spans(whole.select("row", text.alias("text")), "row", "text", span, least_words).withColumnRenamed("id", "row")
    joined = whole.join(spans, "row", "left")
    added = [] if spans_col is None else [F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias(spans_col)]
    return joined.withColumn("text", F.when(F.col("spans").isNull(), text).otherwise(without(text, F.col("spans")))).select(
        *[(F.col("text") if c == text_col else F.col("doc").getField(c)).alias(c) for c in docs.columns], *added
    )
