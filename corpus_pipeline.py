"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns token ids. ``run`` applies
all of them to the table ``documents`` of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm import bpe, language
from thermoload.llm.benchmark_matches import benchmark_matches
from thermoload.llm.near_copies import near_copies
from thermoload.llm.queries import tokenizer_file
from thermoload.llm.repeated_spans import cut_repeats
from thermoload.llm.shared import with_row_numbers
from thermoload.sources.tables import checkpoint_root, raw_table


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` whose number is not in ``gone``."""
    numbers = gone.select(F.col("row").alias("gone")).distinct()
    return rows.join(numbers, rows["row"] == numbers["gone"], "left_anti").select("doc.*")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select("row", F.col("doc.text").alias("text"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: no text, no letters, or no language with a third of the evidence.

    Where no document has a language label to learn from, those with letters
    stay. Each row is judged for itself, so repeated rows share their fate. An
    empty table stays empty, as in every stage.
    """
    network = language.train(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(network, F.col("text"))
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return judged.where("found.lang_pred != 'und' AND found.score >= 0.34").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id, or have none, count as documents of their own: of
    equal rows one stays, of different texts under one id all do. Documents
    without words stay.
    """
    rows = with_row_numbers(docs)
    return _without(rows, near_copies(_texts(rows), id_col="row").where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too, and drop documents of which nothing is left.

    Null, empty and blank texts go as well. Rows that share an id are cut each
    by its own passages.
    """
    cut = cut_repeats(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``.

    Other rows with the same id stay, and so do documents without a text.
    """
    rows = with_row_numbers(docs)
    return _without(rows, benchmark_matches(_texts(rows), raw_table(spark, data_dir, "benchmark"), id_col="row"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: one row for every row, with an empty list where there is no text."""
    return bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_copy),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the checkpoint folder and read by the next stage."""
    docs, folder = raw_table(spark, data_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
