"""Benchmark items inside documents, found although a few characters differ.

An item that may differ in k characters is cut into k + 1 pieces. At least one
piece of every copy is then free of errors, so an automaton over all pieces
finds every candidate in one pass over a text, and Myers' bit-parallel edit
distance, with one integer as its column, checks the text around each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.shared import slices, worker_model

_APART = re.compile(r"[\W_]+")


def normalized(text: str | None) -> str:
    """Lower case, with one blank for every run of anything but letters and digits."""
    return _APART.sub(" ", (text or "").lower()).strip()


def least_distance(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any substring of ``text``."""
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for k, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << k
    plus, minus, score, best = full, 0, len(item), len(item)
    for char in text:
        equal = where.get(char, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        best = min(best, score)
    return best


class Finder:
    """All pieces of a set of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [(number, text, int(len(text) * error_share)) for number, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((k, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def found(self, text: str) -> Iterator[tuple[int, int]]:
        """(item id, edit distance) of each item that the text holds within its budget."""
        spans: dict[int, list[list[int]]] = {}
        for end, places in self.automaton.iter(text):
            for k, reached in places:
                _, item, budget = self.items[k]
                start = end + 1 - reached - budget
                stop = start + len(item) + 2 * budget
                own = spans.setdefault(k, [])
                if own and own[-1][0] <= start <= own[-1][1]:
                    own[-1][1] = max(stop, own[-1][1])
                else:
                    own.append([start, stop])
        for k, windows in spans.items():
            number, item, budget = self.items[k]
            distance = min(least_distance(item, text[max(0, a) : b]) for a, b in windows)
            if distance <= budget:
                yield number, distance


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    error_share: float = 0.06,
    least_chars: int = 24,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Rows (``id_col``, ``item_id``, ``distance``): a document holds a benchmark item.

    Both texts are compared in lower case and by letters and digits only. An
    item of n such characters may differ by up to ``error_share`` * n edits
    from its copy; ``distance`` counts them. Items without an id or with fewer
    than ``least_chars`` characters match nothing, as everyday phrases would.
    Null and empty texts hold nothing. A row without an id gives rows without
    one, repeated rows give repeated results, and other columns are not read.

    Items are shipped to the tasks in blocks of about ``block_bytes`` of text,
    and every block is compared with all documents, so a benchmark of any size
    is searched whole.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("item IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        texts = sorted((row["item"], text) for row in own if len(text := normalized(row["text"])) >= least_chars)
        hits = rows.mapInArrow(_search(texts, error_share), "id long, item_id long, distance int")
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("id", id_col)


def _search(texts: list[tuple[int, str]], error_share: float):
    key = ("benchmark", hash(tuple(texts)), error_share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = worker_model(key, lambda: Finder(texts, error_share))
        for batch in slices(batches, "text") if texts else ():
            hits = [
                (number, item, distance)
                for number, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())
                for item, distance in finder.found(normalized(text))
            ]
            kinds = (pa.int64(), pa.int64(), pa.int32())
            columns = zip(*hits) if hits else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "item_id", "distance"])

    return run
