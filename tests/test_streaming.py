"""Incremental and streaming order lines end equal to a full rebuild of the silver order lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from salesmart.plans import silver
from salesmart.sources.reader import read_source
from salesmart.sources.store import Warehouse
from salesmart.streaming import incremental, ingest

COLS = [c for c in silver.SALES_ORDER_COLUMNS]


def _same(a, b) -> None:
    a, b = a.select(*COLS), b.select(*COLS)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_runs_cover_input_like_a_rebuild(spark, odd_dir):
    header = read_source(spark, odd_dir, "order_header")
    detail = read_source(spark, odd_dir, "order_detail")
    full = silver.silver_sales_order(header, detail, dt.datetime(2025, 1, 1))
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-inc-"))
    cuts = [dt.datetime(2021, 6, 1), dt.datetime(2023, 1, 1), None]
    for cut in cuts:
        out = incremental.run_incremental(spark, wh, header, detail, up_to=cut)
    table = spark.read.parquet(out["tables"]["sales_order"])
    _same(table, full)
    again = incremental.run_incremental(spark, wh, header, detail)
    assert again["touched_orders"] == 0
    _same(spark.read.parquet(again["tables"]["sales_order"]), full)


def test_first_incremental_run_looks_up_no_orders(spark, odd_dir):
    header, detail = (read_source(spark, odd_dir, name) for name in ("order_header", "order_detail"))
    touched = incremental.touched_orders(header, detail, None, None)
    first = incremental.refresh_order_lines(None, header, detail, touched, touched.count(), dt.datetime(2025, 1, 1))
    assert "LeftSemi" not in first._jdf.queryExecution().optimizedPlan().toString()
    _same(first, silver.silver_sales_order(header, detail, dt.datetime(2025, 1, 1)))


def test_stream_lines_before_headers_late_lines_and_restart(spark, odd_dir):
    header = read_source(spark, odd_dir, "order_header")
    detail = read_source(spark, odd_dir, "order_detail")
    full = silver.silver_sales_order(header, detail, dt.datetime(2025, 1, 1))
    base = tempfile.mkdtemp(prefix="salesmart-stream-")
    hdir, ddir, root = (os.path.join(base, n) for n in ("headers", "lines", "out"))
    # lines arrive in two files before any header; headers follow in two files
    parts = detail.withColumn("__p", F.abs(F.hash("sales_order_detail_id")) % 2)
    parts.where("__p = 0").drop("__p").write.parquet(os.path.join(ddir, "part0"))
    q = ingest.start_ingest(spark, f"{hdir}/*/*.parquet", f"{ddir}/*/*.parquet", root, max_files=1)
    os.makedirs(hdir, exist_ok=True)
    q.awaitTermination()
    assert ingest.current_order_lines(spark, root).count() == 0
    early = header.where(F.col("sales_order_id") % 2 == 0)
    early.write.parquet(os.path.join(hdir, "part0"))
    q = ingest.start_ingest(spark, f"{hdir}/*/*.parquet", f"{ddir}/*/*.parquet", root, max_files=1)
    q.awaitTermination()
    header.exceptAll(early).write.parquet(os.path.join(hdir, "part1"))
    parts.where("__p = 1").drop("__p").write.parquet(os.path.join(ddir, "part1"))
    # a repeated file adds nothing
    header.limit(50).write.parquet(os.path.join(hdir, "part2"))
    q = ingest.start_ingest(spark, f"{hdir}/*/*.parquet", f"{ddir}/*/*.parquet", root, max_files=1)
    q.awaitTermination()
    _same(ingest.current_order_lines(spark, root), full)


def _start(spark, base):
    return ingest.start_ingest(spark, f"{base}/headers/*/*.parquet", f"{base}/lines/*/*.parquet", f"{base}/out")


def test_stream_keeps_microseconds_and_refuses_a_second_version_of_a_line(spark, odd_dir):
    later = F.expr("modified_date + interval 123 microseconds")
    header = read_source(spark, odd_dir, "order_header")
    detail = read_source(spark, odd_dir, "order_detail").withColumn("modified_date", later)
    base = tempfile.mkdtemp(prefix="salesmart-stream-")
    header.write.parquet(f"{base}/headers/0")
    detail.write.parquet(f"{base}/lines/0")
    _start(spark, base).awaitTermination()
    _same(ingest.current_order_lines(spark, f"{base}/out"), silver.silver_sales_order(header, detail, dt.datetime(2025, 1, 1)))
    # a changed copy of one line that has a header, made up for the test
    line = detail.join(header.select("sales_order_id"), "sales_order_id", "left_semi").select(detail.columns).limit(1)
    line.withColumn("order_qty", (F.col("order_qty") + 1).cast("smallint")).write.parquet(f"{base}/lines/1")
    with pytest.raises(StreamingQueryException, match="two different rows"):
        _start(spark, base).awaitTermination()


def test_stream_recomputes_only_touched_orders_and_keeps_no_state_per_order(spark, odd_dir):
    header = read_source(spark, odd_dir, "order_header").dropDuplicates(["sales_order_id"])
    detail = read_source(spark, odd_dir, "order_detail").dropDuplicates(["sales_order_detail_id"])
    several = detail.join(header, "sales_order_id", "left_semi").groupBy("sales_order_id").count().where("count > 1")
    one, two = [r[0] for r in several.orderBy("sales_order_id").limit(2).collect()]
    header = header.where(F.col("sales_order_id").isin(one, two))
    detail = detail.where(F.col("sales_order_id").isin(one, two))
    late = detail.where(F.col("sales_order_id") == one).agg(F.max("sales_order_detail_id")).first()[0]
    base = tempfile.mkdtemp(prefix="salesmart-stream-")
    header.write.parquet(f"{base}/headers/0")
    detail.where(F.col("sales_order_detail_id") != late).write.parquet(f"{base}/lines/0")
    _start(spark, base).awaitTermination()
    detail.where(F.col("sales_order_detail_id") == late).write.parquet(f"{base}/lines/1")
    query = _start(spark, base)
    query.awaitTermination()
    assert all(not progress["stateOperators"] for progress in query.recentProgress)
    last = spark.read.parquet(f"{base}/out/emitted/batch_id=1")
    assert [r[0] for r in last.select("sales_order_id").distinct().collect()] == [one]
    header, detail = spark.read.parquet(f"{base}/headers/0"), spark.read.parquet(f"{base}/lines/0", f"{base}/lines/1")
    _same(ingest.current_order_lines(spark, f"{base}/out"), silver.silver_sales_order(header, detail, dt.datetime(2025, 1, 1)))
    # a second version of a header, made up for the test
    header.limit(1).withColumn("comment", F.lit("changed")).write.parquet(f"{base}/headers/1")
    with pytest.raises(StreamingQueryException, match="two different headers"):
        _start(spark, base).awaitTermination()


def test_unreadable_batches_are_not_taken_for_an_empty_table(spark, tmp_path):
    assert ingest.current_order_lines(spark, str(tmp_path)).count() == 0
    (tmp_path / "emitted").mkdir()
    (tmp_path / "emitted" / "part-0.parquet").write_text("no Parquet file, made up for the test")
    with pytest.raises(Exception, match="part-0"):
        ingest.current_order_lines(spark, str(tmp_path))
