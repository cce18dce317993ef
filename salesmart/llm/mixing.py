"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables

# Bits of a document's seeded place that name a step of its source's order.
STEP_BITS = 16
# A source that is off its target by more than this share has documents exchanged.
TOLERANCE = 0.005


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """``sources(source, weight, source_size)`` with ``target``.

    ``total`` (an expression over ``source_size`` summed as ``size``) is shared by
    weight. Sources that would exceed ``max_epochs`` times their size are
    clamped there, and the excess is shared among the rest by weight until no
    source is above. Sums are exact, so reruns agree to the last digit.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    weight = F.col("weight").cast("decimal(18,6)")
    size = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("size"))
    share = float(size.select(total.alias("t")).first()["t"])
    level = None
    while True:
        full = F.lit(False) if level is None else cap < weight.cast("double") * F.lit(level)
        spent, left = sources.agg(F.sum(F.when(full, F.col("source_size"))), F.sum(F.when(~full, weight))).first()
        if not left:
            return sources.withColumn("target", cap.cast("double"))
        before, level = level, (share - (spent or 0) * max_epochs) / float(left)
        if level == before:
            return sources.withColumn("target", F.least(cap.cast("double"), weight.cast("double") * F.lit(level)))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs(doc_id, source, size)``; ``weights(source, weight)`` has each source
    once, null included. The mix holds ``share`` times all sizes. A source whose
    target is 1.3 times its size gives every document once, and again those
    that fill the other 0.3 in a seeded random order. Where the next document
    would be too long and the gap matters, as in small sources, documents are exchanged until
    the source is near its target or no exchange brings it nearer. Returns ``doc_id, source, size,
    source_size, target, repeats``. Documents of size 0 or without a doc_id are taken with the whole
    repetitions only; null sizes count as 0; repeated rows are
    taken alike.
    """
    tables = SharedTables(docs.sparkSession)
    rows = tables.keep(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    pair = weights.select(F.col("source").alias("_source"), "weight")
    sources = tables.keep(sizes.join(pair, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    targets = tables.keep(
        water_fill(sources, F.col("size") * F.lit(share), max_epochs)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(1))
        .withColumn("open", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    order = F.xxhash64("doc_id", F.lit(seed))
    name = F.struct(F.col("source"))  # a struct is never null, so documents without a source form one too
    left = targets.select(name.alias("of"), "open", (F.col("target") * TOLERANCE).alias("slack"))
    single = (rows.where("size > 0 and doc_id is not null")
              .select("doc_id", "size", name.alias("of"), order.alias("at"),
                      F.shiftrightunsigned(order, 64 - STEP_BITS).alias("step")))
    chosen = tables.keep(_fill(single.join(left, "of").where("size <= open")))
    used = chosen.groupBy("of").agg(F.sum("size").alias("used"))
    gaps = tables.keep(left.join(used, "of", "left")
                       .select("of", (F.col("open") - F.coalesce("used", F.lit(0))).alias("gap"), "slack")
                       .where("gap > slack"))
    picked = chosen.select("of", "doc_id").distinct().withColumn("picked", F.lit(True))
    docs = (single.join(gaps, "of", "left_semi").groupBy("of", "doc_id").agg(F.sum("size").alias("size"))
            .join(picked, ["of", "doc_id"], "left").select("of", "doc_id", "size", F.coalesce("picked", F.lit(False)).alias("picked")))
    exchanged = _exchange(tables, docs, gaps)
    extra = chosen.join(gaps, "of", "left_anti").select("of", "doc_id").union(exchanged.where("picked").select("of", "doc_id"))
    again = extra.groupBy("doc_id", "of").agg(F.count("*").alias("more"))
    out = (rows.withColumn("of", name).join(targets.select(name.alias("of"), "source_size", "target", "whole"), "of")
           .join(again, ["doc_id", "of"], "left"))
    return tables.finish(out.select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.when(F.col("more") > 0, 1).otherwise(0)).cast("long").alias("repeats")))


def _fill(rows: DataFrame) -> DataFrame:
    """The rows of each source, in seeded order, that fit into what is open.

    Sizes are summed by step along the order; only rows of the one step in
    which a source fills up are looked at one by one.
    """
    steps = rows.groupBy("of", "step").agg(F.sum("size").alias("sum"))
    run = Window.partitionBy("of").orderBy("step")
    steps = steps.select("of", "step", F.sum("sum").over(run).alias("upto"), "sum")
    rows = rows.join(steps, ["of", "step"]).where(F.col("upto") - F.col("sum") < F.col("open"))
    whole = rows.where("upto <= open")
    single = Window.partitionBy("of").orderBy("at", "doc_id")
    part = (rows.where("upto > open").withColumn("cum", F.sum("size").over(single) + F.col("upto") - F.col("sum"))
            .where("cum <= open"))
    return whole.select("of", "at", "doc_id", "size").union(part.select("of", "at", "doc_id", "size"))


def _exchange(tables: SharedTables, docs: DataFrame, gaps: DataFrame) -> DataFrame:
    """``docs(of, doc_id, size, picked)`` with documents exchanged so that each source's ``gap`` gets small.

    In each step, one picked document of every source leaves for another one, or one only leaves or comes. The
    best pair differs in size by about the gap. With the gap added to the picked sizes, the two stand side by side in
    the order of sizes, so no pairs are formed. One document stands for all of its size.
    """
    docs = tables.keep(docs)
    while True:
        nobody = gaps.select("of", F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.lit(0).cast("long").alias("size"),
                             F.explode(F.array(F.lit(True), F.lit(False))).alias("picked"))
        sizes = docs.groupBy("of", "size", "picked").agg(F.min("doc_id").alias("doc_id"))
        line = sizes.unionByName(nobody).join(gaps, "of").withColumn(
            "at", F.col("size") + F.when(F.col("picked"), F.col("gap")).otherwise(0.0))
        earlier = Window.partitionBy("of").orderBy("at", "picked", "size").rowsBetween(Window.unboundedPreceding, -1)
        before = [F.last(F.when(F.col("picked") == side, F.struct("at", "size", "doc_id")), True).over(earlier) for side in (False, True)]
        pairs = line.withColumn("other", F.when(F.col("picked"), before[0]).otherwise(before[1])).where("other is not null")
        change = F.when(F.col("picked"), F.col("other.size") - F.col("size")).otherwise(F.col("size") - F.col("other.size"))
        pairs = pairs.select("of", "gap", "slack", F.struct(
            F.abs(F.col("gap") - change).alias("off"), change.alias("change"), F.col("doc_id").alias("one"),
            F.col("other.doc_id").alias("two")).alias("pair"))
        best = tables.keep(pairs.groupBy("of", "gap", "slack").agg(F.min("pair").alias("pair"))
                           .where("pair.off < abs(gap) - 0.5"))  # sizes are whole, so an exchange gains a word at least
        if not best.head(1):
            return docs
        moved = F.coalesce(F.col("doc_id") == F.col("pair.one"), F.lit(False)) | F.coalesce(
            F.col("doc_id") == F.col("pair.two"), F.lit(False))
        docs = tables.keep(docs.join(best.select("of", "pair"), "of", "left")
                           .select("of", "doc_id", "size", (F.col("picked") != moved).alias("picked")))
        gaps = tables.keep(best.select("of", (F.col("gap") - F.col("pair.change")).alias("gap"), "slack").where("abs(gap) > slack"))
