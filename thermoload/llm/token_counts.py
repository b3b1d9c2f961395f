"""Token counts through a cache of content digests.

A count depends only on the text and the tokenizer, so counts are stored in a
table keyed by the digest of both. A run looks its documents up, encodes each
distinct text that is missing once, and appends those counts to the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermoload.llm.shared import Lookup, slices, worker_model
from thermoload.sources.tables import path_exists

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"

def _word_counts(path: str, version: str) -> Lookup:
    """Token counts of single words, kept by each Python worker."""

    def make() -> Lookup:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return Lookup(lambda word: len(tokenizer.encode(word.decode(), add_special_tokens=False).ids))

    return worker_model(("token counts", version), make)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048
) -> DataFrame:
    """Token counts of whole texts: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than ``limit``).

    The tokenizer must drop white space, so that a text has as many tokens as
    its blank-separated words together and runs of blanks change nothing;
    digests are taken after such runs are made one blank. Null and empty
    texts have no bytes and no tokens. Ids may be null or repeated: each row
    is answered for itself. Other columns are not read.

    ``cache_path`` is a Parquet table in shared storage that is created when
    absent and appended to. Concurrent runs may store a text twice, which
    changes no result.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _word_counts(tokenizer_path, version).__getitem__
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            totals = pa.array([sum(map(count, text.split())) for text in texts], pa.int64())
            names = pa.array([version] * batch.num_rows, pa.string())
            yield pa.RecordBatch.from_arrays([names, batch.column("content"), totals], ["tokenizer", "content", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    content = F.unhex(F.sha2(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "), 256))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), content.alias("content"))
    if path_exists(spark, cache_path):
        held = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        missing = rows.join(held, "content", "left_anti")
    else:
        missing = rows
    distinct = missing.groupBy("content").agg(F.first("text").alias("text"))
    distinct.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return (
        rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
        .join(counts, "content")
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
