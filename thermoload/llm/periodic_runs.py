"""Stretches of text that repeat themselves, and texts without the repetitions.

A run is a stretch of words with a period that fits into it at least twice and
that no neighbouring word continues. By the runs theorem, one period of every
run is the longest Lyndon word that begins at some place, under one of two
opposite orders of the words. So each text is handled in three steps:

1. Baier's grouping, the first phase of his suffix sorter, moves suffixes into
   ever finer groups, from the highest down. The prefix that a group shares
   when its turn comes is the Lyndon word of all its suffixes. It runs once for
   each order.
2. Each Lyndon word is extended to both sides as far as the text agrees with
   itself one word length further on. The longest common extensions come from
   prefix sums of word hashes; what they find equal is then compared in full.
3. Extended words that are long enough are runs.

A run of 12 words or more holds six words in a row twice. Only places that lie
under such a repetition are grouped, which spares most of an ordinary text.
"""

from __future__ import annotations

from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoload.llm.shared import slices
from thermoload.llm.words import mixed, word_hashes

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word at every place of a sequence of ranks 0, 1, ... that all occur."""
    n, groups = len(ranks), max(ranks) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for place, rank in enumerate(ranks):
        members[rank].append(place)
    held, shared, group = [len(m) for m in members], [1] * groups, list(ranks)
    lower, upper = list(range(-1, groups - 1)), [*range(1, groups), -1]
    # The places whose group has not had its turn, as a chain.
    before, after = list(range(-1, n)), list(range(1, n + 2))
    lengths, turn = [0] * n, groups - 1

    def move(place: int, old: int, new: int | None, length: int) -> int:
        """Put a place into a group of its own right above its old one, or into ``new``."""
        if new is None:
            if held[old] == 1:
                shared[old] += length
                return old
            new, above = len(members), upper[old]
            members.append([])
            held.append(0)
            shared.append(shared[old] + length)
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
        members[new].append(place)
        group[place] = new
        held[old] -= 1
        held[new] += 1
        return new

    while turn >= 0:
        length, reached = shared[turn], []
        for place in members[turn]:
            if group[place] == turn:
                lengths[place] = length
                left, right = before[place], after[place]
                before[right] = left
                if left >= 0:
                    after[left] = right
                    reached.append(left)
        if len(reached) == 1:
            move(reached[0], group[reached[0]], None, length)
        elif reached:
            times: dict[int, list[int]] = {}
            for place, same in groupby(reached):
                times.setdefault(len(list(same)), []).append(place)
            for count in sorted(times, reverse=True):
                made: dict[int, int] = {}
                for place in times[count]:
                    old = group[place]
                    made[old] = move(place, old, made.get(old), count * length)
        turn = lower[turn]
    return lengths


class _Sums:
    """Hashes of any stretch of words from prefix sums."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        inverse = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * np.cumprod(powers, dtype=np.uint64)[:-1], out=self.sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        sums, inverse = self.sums, self.inverse
        return (sums[a + length] - sums[a]) * inverse[a] == (sums[b + length] - sums[b]) * inverse[b]

    def extension(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """Words that agree from a and b on, or before them, up to ``most``."""
        found, step = np.zeros(len(a), np.int64), 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = found + step
            fits = np.flatnonzero(longer <= most)
            shift = longer[fits] if back else found[fits]
            length = longer[fits] if back else np.full(len(fits), step)
            sign = -1 if back else 1
            agree = self.same(a[fits] + sign * shift, b[fits] + sign * shift, length)
            found[fits[agree]] += step
        return found


def _repeated(words: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """Whether each place lies under ``size`` words in a row that its owner has twice."""
    whole = len(words) - size + 1
    if whole < 2:
        return np.zeros(len(words), bool)
    value = owner[:whole].astype(np.uint64)
    for k in range(size):
        value = value * _STEP + words[k : k + whole]
    inside = np.flatnonzero(owner[:whole] == owner[size - 1 :])
    value = mixed(value[inside])
    order = np.argsort(value)
    equal = np.flatnonzero(value[order[1:]] == value[order[:-1]])
    edge = np.zeros(len(words) + 1, np.int64)
    starts = inside[np.unique(np.concatenate((order[equal], order[equal + 1])))]
    edge[starts] += 1
    edge[starts + size] -= 1
    return np.cumsum(edge[:-1]) > 0


def _candidates(words: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places where runs can lie, and where the stretch of each begins and ends."""
    places = np.arange(len(words))
    for _ in range(3):  # repetitions far apart leave stretches that repeat nothing themselves
        under = _repeated(words[places], owner, max(1, least // 2))
        places, owner = places[under], owner[under]
        if not len(places):
            break
        cut = np.concatenate(([True], (np.diff(places) > 1) | (np.diff(owner) != 0)))
        owner = np.cumsum(cut)
        if under.all():
            break
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    return places, starts, np.append(starts[1:], len(places))


def runs_of(words: np.ndarray, first: np.ndarray, least: int = 12) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of at least ``least`` words, in this order.

    ``words`` holds one number for each word of all texts, and ``first`` the
    place of each text's first word and the end.
    """
    none = np.zeros((0, 4), np.int64)
    places, starts, ends = _candidates(words, np.repeat(np.arange(len(first) - 1), np.diff(first)), least)
    if not len(places):
        return none
    kept, lyndon = words[places], np.zeros((2, len(places)), np.int64)
    for a, b in zip(starts.tolist(), ends.tolist()):
        if b - a >= least:
            ranks = np.unique(kept[a:b], return_inverse=True)[1]
            lyndon[0, a:b] = lyndon_lengths(ranks.tolist())
            lyndon[1, a:b] = lyndon_lengths((ranks.max() - ranks).tolist())
    low, high = np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)
    at = np.tile(np.arange(len(places)), 2)
    period = lyndon.ravel()
    root = np.flatnonzero((period > 0) & (at + period < high[at]))
    root = root[kept[at[root]] == kept[at[root] + period[root]]]
    at, period = at[root], period[root]
    sums = _Sums(mixed(kept))
    end = at + period + sums.extension(at, at + period, high[at] - at - period, back=False)
    start = at - sums.extension(at, at + period, at - low[at], back=True)
    enough = end - start >= np.maximum(least, 2 * period)
    found, seed = np.unique(np.stack((start, end, period), axis=1)[enough], axis=0, return_index=True)
    seed = at[enough][seed]
    for k, (a, b, p) in enumerate(found.tolist()):
        if not np.array_equal(kept[a : b - p], kept[a + p : b]):  # equal hashes of different words
            a, b = low[seed[k]], high[seed[k]]
            differ = np.flatnonzero(kept[a : b - p] != kept[a + p : b]) + a
            left, right = differ[differ < seed[k]], differ[differ >= seed[k]]
            found[k, :2] = left[-1] + 1 if len(left) else a, right[0] + p if len(right) else b
    found = np.unique(found[found[:, 1] - found[:, 0] >= np.maximum(least, 2 * found[:, 2])], axis=0)
    begin, length = places[found[:, 0]], found[:, 1] - found[:, 0]
    text = np.searchsorted(first, begin, side="right") - 1
    rows = np.stack((text, begin - first[text], length, found[:, 2]), axis=1)
    return rows[np.lexsort(rows.T[[3, 1, 0]])] if len(rows) else none


def _without(text: bytes, runs: np.ndarray) -> bytes:
    """The text's words with one blank between them, each run cut after its first period."""
    words = text.split()
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 1] + runs[:, 3], 1)
        np.add.at(edge, runs[:, 1] + runs[:, 2], -1)
        words = compress(words, (np.cumsum(edge[:-1]) == 0).tolist())
    return b" ".join(words)


def without_runs(text: Column, least: int = 12) -> Column:
    """Struct (``runs``, ``text``) of a text: its runs, and what is left when each is cut after its first period.

    ``runs`` lists (start, length, period) in words, counted from 0, by start
    and then period. Words are what stands between blanks; case counts. In
    the text that is left, one blank stands between words. A null text has no
    runs and leaves an empty text, as one without words does. Each text is
    handled for itself, whatever else its row holds.
    """

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, text string")
    def found(texts: pa.Array) -> pa.Array:
        parts = []
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            words, first = word_hashes(batch.column("text"), cased=True)
            runs = runs_of(words, first, least)
            own = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1))
            every = batch.column("text").cast(pa.binary()).to_pylist()
            left = [_without(text or b"", runs[a:b]) for text, a, b in zip(every, own[:-1].tolist(), own[1:].tolist())]
            items = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(own, pa.int32()), items)
            parts.append(pa.StructArray.from_arrays([lists, pa.array(left, pa.string())], ["runs", "text"]))
        return pa.concat_arrays(parts)

    return found(F.coalesce(text.cast("string"), F.lit("")))
