"""Corpus jobs over the tables of a data folder: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import (alignment, exact_dedup, filter_audit, katz, language, mixing, near_text, near_vectors, pieces,
                           sharding, surrogates, url_filter, vector_search)
from salesmart.llm.shared import SPACES, SharedTables

SHARDS = 24
# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def bucket(modulus: int) -> Column:
    """A stable remainder of a document, by which rows are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; null has none."""
    words = F.size(F.split(F.regexp_replace(text, f"^[{SPACES}]+|[{SPACES}]+$", ""), f"[{SPACES}]+"))
    return F.when(F.coalesce(text, F.lit("")).rlike(f"[^{SPACES}]"), words).otherwise(0).cast("long")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by sharing at least 85% of their five-word shingles."""
    return near_text.near_duplicates(read(spark, source_dir, "documents"), threshold=85).drop("text_hash")


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    return surrogates.pseudonymise(read(spark, source_dir, "documents"), key="corpus")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page, by rule or else by a classifier learned from the pages with a rule."""
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_chance")


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose texts are equal but for white space, and which of each group stays."""
    return exact_dedup.exact_duplicates(read(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = read(spark, source_dir, "documents")
    held_out = bucket(4) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.classifier(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.col("found.accepted").alias("accepted"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of at least 0.98."""
    return near_vectors.near_duplicates(read(spark, source_dir, "embeddings"), threshold=0.98)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores the text."""
    return encode(read(spark, source_dir, "documents"))


def encode(docs: DataFrame) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, restored`` of every row of ``docs(doc_id, text)``."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode_texts(docs, model).select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a Katz bigram model of nine tenths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", (bucket(10) == 0).alias("held_out"))
    return katz.score(docs)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and place of every document, and its shard if there were one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Every source once, weighed by its place in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return docs.select("source").distinct().select(
        "source", F.array(*map(F.lit, SOURCE_WEIGHTS))[place % len(SOURCE_WEIGHTS)].alias("weight"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = SharedTables(spark).keep(read(spark, source_dir, "documents")
                                    .select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(docs, source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, at every step of every order."""
    labels = read(spark, source_dir, "labels")
    return filter_audit.audit(read(spark, source_dir, "documents"), labels).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product, for every fiftieth embedding."""
    return vector_search.top_k(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.alignment_counts(read(spark, source_dir, "documents"),
                                      alignment.BytePairs.load(os.path.join(folder, BYTE_PAIR_MODEL)),
                                      alignment.Pieces.load(os.path.join(folder, PIECE_MODEL)))
