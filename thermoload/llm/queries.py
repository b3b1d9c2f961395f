"""The operators of this package as jobs over a folder of raw tables.

Each function takes ``(spark, data_dir)`` and reads its tables whole.
Tokenizer files come from the folder named by the TOKENIZER_DIR environment
variable.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoload.llm import bpe, hidden_markov, importance, language
from thermoload.llm.benchmark_matches import benchmark_matches
from thermoload.llm.embedding_copies import near_vectors
from thermoload.llm.near_copies import near_copies
from thermoload.llm.nearest_vectors import nearest
from thermoload.llm.repeated_spans import cut_repeats
from thermoload.llm.token_counts import count_tokens
from thermoload.sources.tables import checkpoint_root, raw_table


def _fold() -> F.Column:
    """One of five parts of the documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their edit distances."""
    return benchmark_matches(raw_table(spark, data_dir, "documents"), raw_table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, the repeated passages cut from it, if any, and what is left of its text."""
    docs = raw_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, spans_col="spans").select("doc_id", "spans", "text")


def sampled_documents(spark: SparkSession, data_dir: str, examples: int = 20_000) -> DataFrame:
    """Documents drawn by likeness to those labelled good and not toxic, in the labels' share of such documents.

    The target is learned from about ``examples`` labelled documents, chosen
    by a hash of their ids, which are few enough to broadcast.
    """
    docs, labels = raw_table(spark, data_dir, "documents"), raw_table(spark, data_dir, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share, count = labels.agg(F.avg(good.cast("int")), F.count_if(good)).first()
    chance = min(1.0, examples / max(count, 1))
    chosen = labels.where(good & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < chance * (1 << 30))).select("doc_id")
    return importance.resample(docs, docs.join(F.broadcast(chosen), "doc_id", "left_semi"), share or 0.0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = raw_table(spark, data_dir, "documents")
    network = language.train(docs.where(_fold() != 0))
    fold = docs.select("doc_id", (_fold() == 0).alias("held_out"), "text")
    found = language.identify(fold.select(F.struct("doc_id", "held_out").alias("doc_id"), "text"), network)
    return found.select("doc_id.*", "lang_pred", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of four fifths of them."""
    docs = raw_table(spark, data_dir, "documents")
    scored = hidden_markov.score_texts(docs, docs.where(_fold() != 1))
    return scored.select("doc_id", (_fold() == 1).alias("held_out"), *scored.columns[1:])


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and nearly the same direction."""
    return near_vectors(raw_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one, among all others."""
    vectors = raw_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document, and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    tokens = bpe.decode_ids(bpe.encode_texts(raw_table(spark, data_dir, "documents"), path), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_copies(raw_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, through a cache that starts empty in the checkpoint folder."""
    cache = f"{checkpoint_root(spark)}/token-counts-{uuid.uuid4().hex}"
    return count_tokens(raw_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), cache)
