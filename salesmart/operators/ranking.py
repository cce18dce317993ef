"""Exact global row numbers and tiles without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Here rows
are range-partitioned on the sort key instead, numbered within each partition,
and shifted by the sizes of the partitions before them. The offset table has
one row per partition, so broadcasting it has a proven size bound. The
numbered rows are checkpointed to the shared checkpoint folder, which also
cuts the lineage when several rankings are chained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.store import checkpoint_root

# Below this many rows a single ordered window is cheaper than range partitioning.
SMALL_ROWS = 1_000_000

_PART = "__part"
_SEQ = "__seq"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def global_row_number(df: DataFrame, order_by: list[Column], name: str = "row_number",
                      num_partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key) so that the
    numbering is the same on every recomputation, including task retries.
    With ``total_name`` the total row count is added as well.
    """
    n = _partitions(df, num_partitions)
    checkpoint_root(df.sparkSession)
    # materialised once in the shared checkpoint folder: the partition sizes and
    # the rows are then read from the same files, so a recomputed or re-sampled
    # range partitioning can never give the two sides different boundaries
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_SEQ, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # monotonically_increasing_id keeps the partition id in the upper 31 bits
    # and the position inside the partition in the lower 33 bits
    local = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding,
                                                            Window.unboundedFollowing)).alias("__total"),
    )
    out = (ranged.join(F.broadcast(offsets), _PART)
           .withColumn(name, (F.col("__offset") + local + 1).cast("long")))
    if total_name:
        out = out.withColumn(total_name, F.col("__total").cast("long"))
    return out.drop(_PART, _SEQ, "__offset", "__total")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """``NTILE(tiles)`` of a 1-based position among ``total`` rows.

    The first ``total % tiles`` tiles hold one row more than the others.
    """
    q = (total / tiles).cast("long")
    rem = total % tiles
    big = rem * (q + 1)
    return (F.when(position <= big, ((position - 1) / (q + 1)).cast("long") + 1)
            .otherwise(rem + ((position - big - 1) / F.greatest(q, F.lit(1))).cast("long") + 1)).cast("int")


def ntile(df: DataFrame, tiles: int, order_by: list[Column], name: str,
          num_partitions: int | None = None, rows: int | None = None) -> DataFrame:
    """``NTILE(tiles) OVER (ORDER BY order_by)`` without a single-partition window for large inputs.

    With ``rows`` known to be at most ``SMALL_ROWS`` the built-in window is
    used; otherwise tiles come from exact distributed row numbers.
    """
    if rows is not None and rows <= SMALL_ROWS:
        return df.withColumn(name, F.ntile(tiles).over(Window.orderBy(*order_by)).cast("int"))
    pos, tot = f"__{name}_pos", f"__{name}_tot"
    ranked = global_row_number(df, order_by, pos, num_partitions, total_name=tot)
    return ranked.withColumn(name, tile_of(F.col(pos), F.col(tot), tiles)).drop(pos, tot)


def assign_keys(df: DataFrame, order_by: list[Column], name: str, rows: int | None = None) -> DataFrame:
    """Surrogate keys 1..N in ``order_by`` order (a total order).

    A table known to be small is numbered with one ordered window; anything
    larger, or of unknown size, is numbered with :func:`global_row_number`.
    """
    if rows is not None and rows <= SMALL_ROWS:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
    return global_row_number(df, order_by, name)
