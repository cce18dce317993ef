"""How text filters interact: what each one removes, in every order they can be applied in."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables, text_slices

# A: few words. B: few distinct words. C: many capitals. D: a sign of markup. E: copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS, DISTINCT_PERCENT, CAPITALS_PERCENT = 200, 50, 3
# Words that a task remembers to have sent, about.
REMEMBERED = 500_000
_MARKUP = re.compile(rb"[#$%&*|]")
_SECOND_KEY = "fedcba9876543210"


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts, case kept, and the number of words in each text."""
    found = [text.split() for text in texts]
    words = np.empty(sum(map(len, found)), object)
    words[:] = [word for text in found for word in text]
    return words, np.array([len(text) for text in found], np.int64)


def _hashes(words: np.ndarray, **key) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False, **key).view(np.int64) if len(words) else np.empty(0, np.int64)


def dictionary(docs: DataFrame) -> DataFrame:
    """``code, low, high``: the code of every distinct word of ``docs(text)``, with the range of its second hash.

    A word's code is a hash. Where ``low`` and ``high`` differ, words share a code, which then isn't used:
    these words are coded by their second hash.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, their_second = np.empty(0, np.int64), np.empty(0, np.int64)
        for part in text_slices(frames):
            words, _ = _words([text or b"" for text in part["text"]])
            code, second = _hashes(words), _hashes(words, hash_key=_SECOND_KEY)
            distinct, first, place = np.unique(code, return_index=True, return_inverse=True)
            # what this task has sent isn't sent again, but another word of the same code is
            at = np.searchsorted(known, distinct)
            sent = np.isin(distinct, known, assume_unique=True)
            sent[sent] = their_second[at[sent]] == second[first[sent]]
            send = np.concatenate([first[~sent], np.nonzero(second[first][place] != second)[0]])
            yield pd.DataFrame({"code": code[send], "second": second[send]})
            if len(known) < REMEMBERED:
                known, index = np.unique(np.concatenate([known, distinct]), return_index=True)
                their_second = np.concatenate([their_second, second[first]])[index]

    sent = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(run, "code long, second long")
    return sent.groupBy("code").agg(F.min("second").alias("low"), F.max("second").alias("high"))


def term_matrix(texts: list[bytes], shared_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document-term matrix of the texts in compressed rows: where each row starts, its word codes, and their counts."""
    words, lengths = _words(texts)
    code = _hashes(words)
    if len(shared_codes):
        clash = np.isin(code, shared_codes)
        code[clash] = _hashes(words[clash], hash_key=_SECOND_KEY)
    row = np.repeat(np.arange(len(texts)), lengths)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    first = np.ones(len(code), bool)
    first[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    start = np.nonzero(first)[0]
    return np.searchsorted(row[start], np.arange(len(texts) + 1)), code[start], np.diff(np.append(start, len(code)))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails``: the filters that each of ``docs(doc_id, text, lang)`` fails, as bits from A on.

    Null texts count as empty, so they are copies of each other. Rows without a doc_id are copies of any equal text
    that has one. Repeated rows with one doc_id aren't copies of each other. Texts are read whole, whatever their length.
    """
    tables = SharedTables(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    codes = tables.keep(dictionary(docs))
    # among ten billion words, five codes at most are expected to be shared
    shared_codes = np.array([r["code"] for r in codes.where("low != high").select("code").collect()], np.int64)

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_slices(frames):
            texts = rows["text"].tolist()
            starts, _, counts = term_matrix(texts, shared_codes)
            distinct = np.diff(starts)
            words = np.diff(np.append(0, np.cumsum(counts))[starts])
            letters = [np.frombuffer(text, np.uint8) for text in texts]
            capitals = np.array([np.count_nonzero((x - 65).astype(np.uint8) < 26) for x in letters])
            points = np.array([np.count_nonzero((x & 0xC0) != 0x80) for x in letters])
            markup = np.array([_MARKUP.search(text) is not None for text in texts])
            fails = ((words < LEAST_WORDS) + 2 * (100 * distinct < DISTINCT_PERCENT * words)
                     + 4 * (100 * capitals > CAPITALS_PERCENT * points) + 8 * markup)
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "part": rows["part"], "fails": fails,
                                "digest": [hashlib.sha256(text).digest() for text in texts]})

    judged = tables.keep(docs.mapInPandas(judge, "doc_id long, part string, fails int, digest binary"))
    repeated = tables.keep(judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"))
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.col("doc_id").isNull() & F.col("first").isNotNull())
    return judged.join(repeated, "digest", "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from ``docs`` at each step of every order, by part (the language, or an empty string).

    ``labels(doc_id, quality, toxic)`` says which documents are good or toxic; of several rows for one
    document the highest values count. Documents are counted once for each set of filters they fail; the orders are worked out on these
    few counts. An empty table gives no rows.
    """
    tables = SharedTables(docs.sparkSession)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    counts = tables.keep(
        failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "fails")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    steps = [("".join(order), step + 1, 1 << FILTERS.index(order[step]), sum(1 << FILTERS.index(f) for f in order[:step]))
             for order in permutations(FILTERS) for step in range(len(FILTERS))]
    steps = docs.sparkSession.createDataFrame([(i, *row) for i, row in enumerate(steps)],
                                              "place int, filter_order string, step int, own int, before int")
    every = counts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(599)))).join(F.broadcast(steps), "place")
    fails, earlier = F.col("fails").bitwiseAND(F.col("own")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0
    total = lambda condition, name="n": F.sum(F.when(condition, F.col(name)).otherwise(0)).cast("long")
    table = every.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"), total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(fails & ~earlier, "good").alias("good_lost"), total(fails & ~earlier, "toxic").alias("toxic_lost"))
    shares = table.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return tables.finish(table.join(shares, ["part", "own"]).drop("own"))
