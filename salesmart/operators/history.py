"""Type 2 history: replay nightly extracts into versioned rows.

Each extract row carries a fingerprint of the tracked attributes. Per key, in
extract-date order:

* a key never seen before opens a version valid from ``initial_from``;
* a fingerprint different from the active version's closes that version the
  day before the extract and opens a new one from the extract date;
* the same fingerprint changes nothing;
* a key missing from an extract is left as it is, active included.

All extracts of a run are applied in one pass: the active versions and the new
extract rows are shuffled once by key and walked with window functions, so
the work per key is bounded by the number of extracts in the run. Closed
versions are carried over untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.scalar import OPEN_END

# Surrogate keys are key * VERSION_SPAN + version number, so they stay distinct
# and are never reused for another version.
VERSION_SPAN = 1 << 20


def apply_extracts(history: DataFrame | None, staged: DataFrame, key: str = "customer_id",
                   date_col: str = "snapshot_date", hash_col: str = "attribute_hash",
                   initial_from: dt.date = dt.date(2000, 1, 1), sk_col: str = "silver_customer_sk") -> DataFrame:
    """Advance ``history`` by the extracts in ``staged`` (one row per key and date).

    ``history`` holds the staged columns (without ``date_col``) plus ``sk_col``,
    ``is_active``, ``valid_from`` and ``valid_to``; ``None`` means empty.
    Only extracts dated after everything already applied should be passed.
    """
    attrs = [c for c in staged.columns if c != date_col]
    meta = [sk_col, "is_active", "valid_from", "valid_to"]
    new_rows = staged.select(
        *attrs, F.col(date_col).alias("__date"), F.lit(False).alias("__seed"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          ((sk_col, "long"), ("is_active", "boolean"), ("valid_from", "date"), ("valid_to", "date"))])
    if history is None:
        closed = None
        events = new_rows
    else:
        closed = history.where(~F.col("is_active")).select(*attrs, *meta)
        seeds = history.where(F.col("is_active")).select(
            *attrs, F.col("valid_from").alias("__date"), F.lit(True).alias("__seed"), *meta)
        events = seeds.unionByName(new_rows)

    walk = Window.partitionBy(key).orderBy(F.col("__seed").desc(), F.col("__date"))
    everything = walk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = walk.rowsBetween(Window.unboundedPreceding, 0)
    after = walk.rowsBetween(1, Window.unboundedFollowing)

    prev_hash = F.lag(hash_col).over(walk)
    stepped = events.withColumn("__prev", prev_hash).withColumn(
        "__new", ~F.col("__seed") & (F.col("__prev").isNull() | (F.col("__prev") != F.col(hash_col))))
    opened = F.when(F.col("__prev").isNull(), F.lit(initial_from)).otherwise(F.col("__date"))
    stepped = stepped.withColumn("__from", F.when(F.col("__new"), opened))
    stepped = stepped.select(
        "*",
        F.first("__from", ignorenulls=True).over(after).alias("__next_from"),
        F.min("__from").over(everything).alias("__first_new"),
        F.coalesce(F.max(F.when(F.col("__seed"), F.col(sk_col) % VERSION_SPAN)).over(everything),
                   F.lit(0)).alias("__base_no"),
        F.sum(F.col("__new").cast("int")).over(upto).alias("__n_new"),
    )

    fresh = stepped.where(F.col("__new")).select(
        *attrs,
        (F.col(key) * VERSION_SPAN + F.col("__base_no") + F.col("__n_new")).cast("long").alias(sk_col),
        F.col("__next_from").isNull().alias("is_active"),
        F.col("__from").alias("valid_from"),
        F.coalesce(F.date_sub(F.col("__next_from"), 1), F.lit(OPEN_END)).alias("valid_to"),
    )
    result = fresh
    if history is not None:
        carried = stepped.where(F.col("__seed")).select(
            *attrs, sk_col,
            F.when(F.col("__first_new").isNotNull(), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
            "valid_from",
            F.when(F.col("__first_new").isNotNull(), F.date_sub(F.col("__first_new"), 1))
            .otherwise(F.col("valid_to")).alias("valid_to"),
        )
        result = closed.unionByName(carried).unionByName(fresh)
    return result


def as_of(history: DataFrame, when: dt.date, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions valid on ``when``, both ends of the range inclusive."""
    d = F.lit(when)
    return history.where((F.col(valid_from) <= d) & (d <= F.col(valid_to)))
