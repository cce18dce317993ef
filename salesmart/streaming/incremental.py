"""Incremental maintenance of the silver order lines.

Each run reads the header and line rows modified after the high-water mark of
the last successful run, takes every order they touch, and recomputes those
orders as a whole (all their distinct lines, allocation over all of them) from
the full source. The new table is the previous one without the touched orders
plus the recomputed rows; it is written to a fresh batch folder and published
with its new high-water mark only after the write succeeds, so a stopped run
is simply run again and neither loses nor repeats orders.

After runs that together cover the input, the table equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.scalar import ntz
from salesmart.operators.joins import sized_broadcast
from salesmart.plans import runlog, silver
from salesmart.sources.store import Warehouse, new_batch_id, read_table, write_table

STAGE = "incremental_orders"


def touched_orders(header: DataFrame, detail: DataFrame, after: dt.datetime | None,
                   up_to: dt.datetime | None) -> DataFrame:
    """Distinct order IDs with a header or line modified in (after, up_to]."""
    def window(df: DataFrame) -> DataFrame:
        if after is not None:
            df = df.where(F.col("modified_date") > ntz(after))
        if up_to is not None:
            df = df.where(F.col("modified_date") <= ntz(up_to))
        return df.select("sales_order_id")
    return window(header).unionByName(window(detail)).distinct()


def refresh_order_lines(previous: DataFrame | None, header: DataFrame, detail: DataFrame, touched: DataFrame,
                        touched_rows: int, load_time: dt.datetime,
                        as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """``previous`` without the touched orders, plus those orders recomputed from the full source.

    Source rows modified after the run's upper bound are left out, so each
    run sees the source as it stood at that bound. Without a previous table
    every order is touched, so none has to be looked up.
    """
    if previous is None:
        return silver.silver_sales_order(header, detail, load_time, as_of)
    ids = sized_broadcast(touched, touched_rows)
    h = header.join(ids, "sales_order_id", "left_semi")
    d = detail.join(ids, "sales_order_id", "left_semi")
    fresh = silver.silver_sales_order(h, d, load_time, as_of)
    kept = previous.join(ids, "sales_order_id", "left_anti")
    return kept.unionByName(fresh)


def run_incremental(spark: SparkSession, wh: Warehouse, header: DataFrame, detail: DataFrame,
                    up_to: dt.datetime | None = None, load_time: dt.datetime | None = None) -> dict:
    """One incremental run up to ``up_to`` (all available rows when None); returns what it published."""
    state = runlog.latest_successes(spark, wh).get(STAGE)
    prev_out = state["outputs"] if state else None
    after = dt.datetime.fromisoformat(prev_out["high_water_mark"]) if prev_out and prev_out.get(
        "high_water_mark") else None
    if up_to is not None:
        header = header.where(F.col("modified_date") <= ntz(up_to))
        detail = detail.where(F.col("modified_date") <= ntz(up_to))
    batch_id = new_batch_id()
    start = runlog.utc_now()
    load_time = load_time or start
    runlog.append_event(spark, wh, batch_id, STAGE, "Running", start)
    try:
        marks = header.select("modified_date").unionByName(detail.select("modified_date")).agg(
            F.max("modified_date")).first()[0]
        touched = touched_orders(header, detail, after, None)
        path = wh.table_path("incremental", batch_id, "touched_orders")
        n_touched = write_table(touched, path)
        touched = read_table(spark, path)
        previous = read_table(spark, prev_out["tables"]["sales_order"]) if prev_out else None
        if n_touched == 0 and previous is not None:
            table_path, rows = prev_out["tables"]["sales_order"], prev_out["rows"]["sales_order"]
        else:
            table = refresh_order_lines(previous, header, detail, touched, n_touched, load_time)
            table_path = wh.table_path("incremental", batch_id, "sales_order")
            rows = write_table(table, table_path)
            dup = (read_table(spark, table_path).groupBy("sales_order_detail_id").count()
                   .where(F.col("count") > 1).limit(1).collect())
            if dup:
                raise RuntimeError(f"sales_order_detail_id {dup[0][0]} carries two different rows")
        mark = max([m for m in (marks, after) if m is not None], default=None)
        out = {"tables": {"sales_order": table_path}, "rows": {"sales_order": rows},
               "high_water_mark": mark.isoformat() if mark else None, "touched_orders": n_touched}
    except Exception as exc:
        runlog.append_event(spark, wh, batch_id, STAGE, "Failed", start, runlog.utc_now(), error=str(exc))
        raise
    runlog.append_event(spark, wh, batch_id, STAGE, "Success", start, runlog.utc_now(), rows=rows, outputs=out,
                        note=f"touched_orders={n_touched}")
    return out
