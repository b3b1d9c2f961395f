"""Byte-pair encoding as a streaming transducer, and its decoder.

Merges never reach across pre-tokens, and a long pre-token is not held whole:
the merge list itself tells how many bytes after a token's start can still
change that token (its sufficient lookahead). The encoder merges a window,
emits every token with that much text behind its start, and goes on from the
next one, so memory stays constant however long a text runs. Frequent words
are looked up instead of merged again.

The decoder turns ids into bytes and feeds them to an incremental UTF-8
decoder, which holds back an unfinished character until its last byte comes.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoload.llm.shared import Lookup, slices, worker_model

#: How byte-level vocabularies cut text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of one byte-level vocabulary file in JSON form."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, to_byte = spec["model"], _printed_bytes()
        kind = spec["pre_tokenizer"]
        if model["type"] != "BPE" or spec["normalizer"] or kind["type"] != "ByteLevel" or kind["add_prefix_space"]:
            raise ValueError("only byte-level BPE without a normalizer or a prefix space is supported")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        raw = {token: bytes(map(to_byte.__getitem__, token)) for token in model["vocab"]}
        ids = {raw[token]: number for token, number in model["vocab"].items()}
        self.token_bytes = {number: token for token, number in ids.items()}
        self.byte_ids = [ids[bytes([b])] for b in range(256)]
        self.made = [ids[raw[a] + raw[b]] for a, b in pairs]
        self.rank = {ids[raw[a]] << 32 | ids[raw[b]]: k for k, (a, b) in reversed(list(enumerate(pairs)))}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {number: content.encode() for content, number in self.special.items()}
        self.lookahead = self._sufficient_lookahead([(raw[a], raw[b]) for a, b in pairs])
        self._cut = regex.compile(PRE_TOKENS)
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._pre_token = Lookup(self._tokens)
        self._after_blank = Lookup(self._word)

    @staticmethod
    def _sufficient_lookahead(pairs: list[tuple[bytes, bytes]]) -> int:
        """Bytes from a token's start that settle it, whatever follows them.

        ``reach[t]`` is that number for token t under the merges so far. The
        merge of a and b needs b settled, which begins len(a) bytes later; it
        decides both whether a stays alone and whether the merged token is
        there. Merges must come after those that make their parts.
        """
        reach = {bytes([b]): 1 for b in range(256)}
        for a, b in pairs:
            if a not in reach or b not in reach:
                raise ValueError("a merge uses a token that no earlier merge makes")
            reach[a] = max(reach[a], len(a) + reach[b])
            reach[a + b] = max(reach.get(a + b, 0), reach[a])
        return max(reach.values())

    def _merged(self, data: bytes) -> list[int]:
        """Ids after all merges of a window: the earliest rule first, from left to right."""
        rank, none = self.rank.get, len(self.made)
        ids = [self.byte_ids[b] for b in data]
        ranks = [rank(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while ranks:
            least = min(ranks)
            if least == none:
                break
            k = ranks.index(least)
            del ids[k + 1], ranks[k]
            ids[k] = self.made[least]
            if k:
                ranks[k - 1] = rank(ids[k - 1] << 32 | ids[k], none)
            if k < len(ranks):
                ranks[k] = rank(ids[k] << 32 | ids[k + 1], none)
        return ids

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Ids of one pre-token that arrives in chunks, each as soon as it is stable."""
        held = b""
        for chunk in chunks:
            for k in range(0, len(chunk), 512):
                held += chunk[k : k + 512]
                if len(held) >= 2 * self.lookahead + 512:
                    done = 0
                    for token in self._merged(held):
                        if done + self.lookahead > len(held):
                            break
                        done += len(self.token_bytes[token])
                        yield token
                    held = held[done:]
        yield from self._merged(held)

    def _tokens(self, pre_token: str) -> bytes:
        """Ids as packed 32-bit numbers, which take less memory in a lookup than objects do."""
        return array("i", self.stream([pre_token.encode()])).tobytes()

    def _word(self, word: str):
        """Ids of a word after a blank; None if white space at its ends belongs to more than this word."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        if word.isalpha():
            return self._tokens(" " + word)
        return self._cut_up(" " + word)

    def _cut_up(self, text: str) -> bytes:
        return b"".join(map(self._pre_token.__getitem__, self._cut.findall(text)))

    def _plain(self, text: str) -> bytes:
        first, _, rest = text.partition(" ")
        if first and rest and not first[-1].isspace():
            words = list(map(self._after_blank.__getitem__, rest.split(" ")))
            if None not in words:
                return self._cut_up(first) + b"".join(words)
        return self._cut_up(text)

    def packed(self, text: str) -> bytes:
        """Token ids of a text as 32-bit numbers in a row. Strings of special tokens become those tokens."""
        if not any(map(text.__contains__, self.special)):
            return self._plain(text)
        parts = self._special.split(text)
        return b"".join(array("i", [self.special[part]]).tobytes() if part in self.special else self._plain(part) for part in parts)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, as ``packed`` finds them."""
        return array("i", self.packed(text)).tolist()

    def decode(self, ids: list[int], step: int = 4096) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        take = self.token_bytes.__getitem__
        parts = [state.decode(b"".join(map(take, ids[k : k + step]))) for k in range(0, len(ids), step)]
        return "".join(parts) + state.decode(b"", True)


def vocabulary(path: str) -> BytePairs:
    """The coder of a vocabulary file, made once in each Python worker."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    key = hashlib.sha256(text.encode()).hexdigest()
    return worker_model(("byte pairs", key), lambda: BytePairs(text))


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``ids``, the token ids of its whole text.

    Null and empty texts give an empty list. Ids may be null or repeated; each
    row is encoded for itself. Other columns are not read. The file at
    ``vocabulary_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = vocabulary(vocabulary_path)
        for batch in slices(batches, "text"):
            rows = [np.frombuffer(coder.packed(text or ""), np.int32) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.int32()))], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, vocabulary_path: str, ids_col: str = "ids") -> DataFrame:
    """The rows of ``tokens`` with a column ``decoded``, the text of their ids; null ids give null.

    A column of that name is replaced.
    """

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        coder = vocabulary(vocabulary_path)
        parts = [[None if row is None else coder.decode(row.tolist()) for row in _rows(ids.slice(k, 256))] for k in range(0, len(ids), 256)]
        return pa.concat_arrays([pa.array(part, pa.string()) for part in [*parts, []]])

    return tokens.withColumn("decoded", decoded(ids_col))


def _rows(lists: pa.Array) -> Iterator[np.ndarray | None]:
    for row in lists:
        yield row.values.to_numpy() if row.is_valid else None
