"""The corpus pipeline: which documents its stages keep, and a run over a whole folder."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import queries
from salesmart.llm.shared import SharedTables, may_be_in


def ids(docs):
    return sorted((r["doc_id"] for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_copies_go_and_clean_rows_stay(spark, odd_docs, make_docs, odd_dir):
    exact = SharedTables(spark).keep(corpus_pipeline.drop_exact_copies(spark, odd_docs, odd_dir))
    assert exact.columns == odd_docs.columns and ids(exact) == [3, 4, 5, 6, 7, 8, 9, None]
    near = corpus_pipeline.drop_near_copies(spark, exact, odd_dir)
    assert near.columns == odd_docs.columns and ids(near) == [3, 4, 6, 8, 9, None]
    # one doc_id with a copy and with a text of its own, made up for the test
    twice = make_docs([(1, "one two three", None, None), (2, "one  two three", None, None), (2, "something else", None, None)])
    assert sorted(r["text"] for r in corpus_pipeline.drop_exact_copies(spark, twice, odd_dir).collect()) == [
        "one  two three", "something else"]
    assert corpus_pipeline.drop_near_copies(spark, make_docs([]), odd_dir).count() == 0


def test_the_whole_pipeline_encodes_what_is_left(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir).collect()
    given = {r["doc_id"] for r in queries.read(spark, odd_dir, "documents").select("doc_id").collect()}
    assert 0 < len({r["doc_id"] for r in found}) < len(given) and {r["doc_id"] for r in found} <= given
    assert all(r["restored"] for r in found)


def test_documents_are_repeated_without_shuffling_their_texts(spark, make_docs):
    docs = SharedTables(spark).keep(make_docs([(i, f"text {i}", None, "a") for i in range(60)] + [
        (7, "other source", None, None), (None, "no id", None, "a"), (None, "no id, no source", None, None), (3, "text 3", None, "a")]))
    taken = SharedTables(spark).keep(docs.select("doc_id", "source").distinct().selectExpr(
        "doc_id", "source", "case when source is null then 2 when doc_id is null then 4 else doc_id % 3 end as repeats"))
    found = sorted(r["text"] for r in corpus_pipeline.repeat(docs, taken).collect())
    assert found == sorted([f"text {i}" for i in [*range(60), 3] for _ in range(i % 3)]
                           + ["other source"] * 2 + ["no id"] * 4 + ["no id, no source"] * 2)
    # with slots for all, only the documents without an id or with two sources are joined
    sets = {"once": F.col("repeats") == 1, "twice": F.col("repeats") == 2}
    marked = may_be_in(docs, "doc_id", taken, sets).where("once and twice or doc_id is null")
    assert sorted(r["text"] for r in marked.collect()) == ["no id", "no id, no source", "other source", "text 7"]
