"""Sharding by rendezvous hashing over weighted shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables

# Rows numbered together when a shard's rows get their places.
ROWS_A_BLOCK = 100_000


def rendezvous_shard(key: Column, weights: list[float], seed: int = 0) -> Column:
    """The shard (0-based) that wins ``key``.

    Every shard draws a number from the key and its own index alone and scales
    it by its weight; the highest draw wins. A new shard therefore takes keys
    only into itself, and each shard wins keys in proportion to its weight. A
    null key is one key like any other. Equal draws go to the lower index.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard), F.lit(seed)), 11)
        draws.append(F.struct((F.lit(float(weight)) / -F.log((bits + F.lit(0.5)) / F.lit(2.0 ** 53))).alias("draw"),
                              F.lit(-shard).alias("place")))
    return (-(F.greatest(*draws) if len(draws) > 1 else draws[0])["place"]).cast("int")


def assign_shards(rows: DataFrame, key: str, weights: list[float], seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    Shards are numbered in blocks of keys: block sizes are summed first, then
    rows are numbered within each block, so no task orders a whole shard.
    Repeated rows get places of their own; an empty table gives an empty
    result; columns named ``shard`` or ``slot`` are replaced. Give only the
    columns that the result needs, as the rows are written once.
    """
    tables = SharedTables(rows.sparkSession)
    placed = tables.keep(rows.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col(key), weights, seed)))
    blocks = max(1, placed.count() // (ROWS_A_BLOCK * len(weights)))
    placed = placed.withColumn("_block", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(blocks)))
    sizes = placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    ties = [c for c in rows.columns if c not in (key, "shard", "slot")]
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key, *ties))
    slots = (placed.withColumn("_place", place).join(starts, ["shard", "_block"])
             .withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long")))
    return tables.finish(slots.drop("_block", "_start", "_place"))
