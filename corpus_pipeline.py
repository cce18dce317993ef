"""The corpus pipeline: from raw documents to the piece ids a language model is trained on.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import exact_dedup, language, mixing, near_text, queries
from salesmart.llm.shared import SharedTables, may_be_among, may_be_in


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text is near enough to a language that the labelled ones teach."""
    found = language.classifier(language.train(docs))("text")
    return docs.withColumn("_found", found).where("_found.accepted").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    digest = F.sha2(exact_dedup.without_spaces(F.col("text")), 256)
    return _only_kept(docs, exact_dedup.exact_duplicates(docs).withColumnRenamed("text_sha256", "_hash"), digest)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    found = near_text.near_duplicates(docs).withColumnRenamed("text_hash", "_hash")
    return _only_kept(docs, found, near_text.text_hash(F.col("text")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    tables = SharedTables(spark)
    sizes = tables.keep(docs.select("doc_id", "source", queries.word_count(F.col("text")).alias("size")))
    return repeat(docs, tables.keep(mixing.mix_sources(sizes, queries.source_weights(sizes))
                                    .groupBy("doc_id", "source").agg(F.max("repeats").alias("repeats"))))


def repeat(docs: DataFrame, taken: DataFrame) -> DataFrame:
    """Every document as often as ``taken(doc_id, source, repeats)``, a stored table with all of them, says.

    Most documents can only be in the set of one number of repeats, so their texts are not shuffled; the others are joined.
    """
    sets = {f"_taken_{n}": F.col("repeats") == n for n in range(3)}
    marked = may_be_in(docs, "doc_id", taken, sets)
    sure = sum(F.col(name).cast("int") for name in sets) == 1
    known = marked.where(sure).withColumn("_repeats", F.when(F.col("_taken_2"), 2).when(F.col("_taken_1"), 1).otherwise(0).cast("long"))
    pair = taken.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("repeats").alias("_repeats"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    joined = marked.where(~sure).join(pair, same)
    return (known.select(*docs.columns, "_repeats").union(joined.select(*docs.columns, "_repeats")).where("_repeats > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_repeats"))).select(*docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return queries.encode(docs)


def _only_kept(docs: DataFrame, found: DataFrame, text_hash: Column) -> DataFrame:
    """The documents that ``found(doc_id, _hash, kept)`` keeps; ``text_hash`` gives a document's ``_hash``.

    Of rows with one doc_id and one text, one stays.
    Rows without a doc_id can't be named as copies, so all of them stay.
    Only documents that may have to go are shuffled, not the whole corpus.
    """
    doubted = (found.where("doc_id is not null").groupBy("doc_id", "_hash")
               .agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("rows > 1 or not kept"))
    doubted = SharedTables(docs.sparkSession).keep(doubted)
    marked = may_be_among(docs, "doc_id", doubted)
    left = (marked.where("among").withColumn("_hash", text_hash)
            .join(doubted.where("not kept"), ["doc_id", "_hash"], "left_anti").dropDuplicates(["doc_id", "_hash"]))
    return marked.where("not among").select(*docs.columns).union(left.select(*docs.columns))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = queries.read(spark, source_dir, "documents")
    tables = SharedTables(spark)
    for _, stage in STAGES[:-1]:
        docs = tables.keep(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
