"""Join operators of a star schema.

* :func:`sized_broadcast` broadcasts a side only after checking its row count.
* :func:`lookup_or_unknown` resolves a surrogate key and sends NULL and
  unmatched natural keys to the dimension's unknown member.
* :func:`left_join_skip_nulls` keeps rows with a NULL key out of the shuffle,
  where they would all land in one task.
* :func:`point_in_time_join` matches each fact row to the version of an entity
  valid on the row's date, and splits hot keys off to a broadcast join so one
  busy customer cannot stall a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side ever broadcast to every executor: a row-count bound and an estimated-size bound.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Conservative per-value widths, in bytes, for estimating a broadcast side from its schema.
_WIDTH = {"string": 48, "binary": 64, "decimal": 16, "timestamp": 8, "timestamp_ntz": 8, "date": 4,
          "boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8}


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row of ``df`` from its column types (strings counted generously)."""
    total = 16
    for f in df.schema.fields:
        name = f.dataType.simpleString()
        total += _WIDTH.get(name.split("(")[0], 32)
    return total


def sized_broadcast(df: DataFrame, rows: int | None = None, max_rows: int | None = None,
                    max_bytes: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its known row count and estimated size are both under the bounds.

    ``rows`` is a count recorded when the table was written; the size is that
    count times the estimated width of the projected columns. Without a
    count, no hint is given and Catalyst decides from the scan's size
    statistics (``spark.sql.autoBroadcastJoinThreshold``), falling back to a
    shuffled join for large sides; no extra job is run to count.
    """
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    max_bytes = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    if rows is not None and rows <= max_rows and rows * row_width(df) <= max_bytes:
        return F.broadcast(df)
    return df


def lookup_or_unknown(facts: DataFrame, dim: DataFrame, fact_col: str, nat_col: str, key_col: str,
                      out_col: str, unknown_nat: int = -1, dim_rows: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``dim.key_col`` of the row whose ``nat_col`` equals ``facts.fact_col``.

    NULL and unmatched values both get the key of the member whose natural key
    is ``unknown_nat``, read once through a scalar subquery.
    """
    unknown = dim.where(F.col(nat_col) == unknown_nat).select(F.max(key_col)).scalar()
    lookup = dim.where(F.col(nat_col) != unknown_nat).select(
        F.col(nat_col).alias("__nat"), F.col(key_col).alias("__key"))
    joined = facts.join(sized_broadcast(lookup, dim_rows), F.col(fact_col) == F.col("__nat"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("__key"), unknown).cast("int")).drop("__nat", "__key")


def left_join_skip_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                         extra: Column | None = None) -> DataFrame:
    """Left join in which rows with a NULL ``left_key`` skip the shuffle.

    Such rows can never match; in a shuffled join they would all hash to one
    partition. They are unioned back with NULL right-hand columns.
    ``extra`` is an additional equality condition (e.g. the snapshot date).
    """
    cond = F.col(left_key) == F.col(right_key)
    if extra is not None:
        cond = cond & extra
    keyed = left.where(F.col(left_key).isNotNull()).join(right, cond, "left")
    right_cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
    unkeyed = left.where(F.col(left_key).isNull()).select("*", *right_cols)
    return keyed.unionByName(unkeyed)


def hot_keys(df: DataFrame, key: str, total: int, partitions: int | None = None) -> list:
    """Keys holding more of the ``total`` rows than an average shuffle partition would.

    At most ``partitions`` keys can qualify, so the result is bounded and the
    candidates are found with one distributed top-k over partial counts.
    """
    spark = df.sparkSession
    p = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    if total <= 0:
        return []
    top = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
           .orderBy(F.col("__n").desc()).limit(p).collect())
    return [r[0] for r in top if r[1] * p > total and r[1] > 1]


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, on_date: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       hot: list | None = None) -> DataFrame:
    """Inner join of each fact row to the version of ``key`` valid on ``on_date``.

    Both ends of the validity range are inclusive. Rows of the ``hot`` keys are
    joined to a broadcast of just those keys' versions (a few rows per key);
    the rest use an ordinary shuffled equi-join with the range as a residual
    condition, which never produces all pairs of a group.
    """
    v = versions.withColumnRenamed(key, "__vkey")

    def cond() -> Column:
        return ((F.col(key) == F.col("__vkey"))
                & (F.col(on_date) >= F.col(valid_from)) & (F.col(on_date) <= F.col(valid_to)))

    if not hot:
        return facts.join(v, cond(), "inner").drop("__vkey")
    is_hot = F.col(key).isin(hot)
    cold = facts.where(~is_hot).join(v.where(~F.col("__vkey").isin(hot)), cond(), "inner")
    hot_rows = facts.where(is_hot).join(F.broadcast(v.where(F.col("__vkey").isin(hot))), cond(), "inner")
    return cold.unionByName(hot_rows).drop("__vkey")
