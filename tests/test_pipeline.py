"""Write path of the nightly load: batches, failures, resume and reruns."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from salesmart.plans import pipeline, runlog
from salesmart.sources.reader import SourceError, read_source
from salesmart.sources.store import Warehouse


def _copy_source(src: str) -> str:
    dst = tempfile.mkdtemp(prefix="salesmart-src-")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src, name), os.path.join(dst, name))
    return dst


@pytest.fixture()
def fresh(spark, odd_dir):
    src = _copy_source(odd_dir)
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-wh-"))
    return src, wh


def _history(spark, wh):
    state = runlog.latest_successes(spark, wh)
    path = state["silver"]["outputs"]["tables"]["customer"]
    return sorted(tuple(r) for r in spark.read.parquet(path).select(
        "customer_id", "valid_from", "valid_to", "is_active", "silver_customer_sk").collect())


def test_full_run_then_rerun_adds_no_versions(spark, fresh):
    src, wh = fresh
    first = pipeline.run_pipeline(spark, src, wh)
    assert first.statuses == {"bronze": "Success", "silver": "Success", "gold": "Success"}
    before = _history(spark, wh)
    again = pipeline.run_pipeline(spark, src, wh, stages=("silver", "gold"))
    assert again.error is None
    assert _history(spark, wh) == before
    log = runlog.run_log(spark, wh).collect()
    assert {(r["batch_id"], r["package_name"]) for r in log} >= {(first.batch_id, "gold"), (again.batch_id, "gold")}


def test_failed_stage_keeps_last_good_tables_and_resume_finishes(spark, fresh):
    src, wh = fresh
    assert pipeline.run_pipeline(spark, src, wh).error is None
    good = _history(spark, wh)
    published_gold = runlog.latest_successes(spark, wh)["gold"]["batch_id"]
    # a source table disappears: bronze fails before writing, nothing downstream runs
    moved = os.path.join(src, "product.parquet")
    hidden = moved + ".away"
    os.rename(moved, hidden)
    failed = pipeline.run_pipeline(spark, src, wh)
    assert failed.statuses == {"bronze": "Failed"}
    assert "product" in failed.error
    assert _history(spark, wh) == good
    assert runlog.latest_successes(spark, wh)["gold"]["batch_id"] == published_gold
    os.rename(hidden, moved)
    resumed = pipeline.resume(spark, src, wh)
    assert resumed.batch_id == failed.batch_id
    assert resumed.statuses == {"bronze": "Success", "silver": "Success", "gold": "Success"}
    assert _history(spark, wh) == good


def test_conflicting_rows_fail_the_load_and_publish_nothing(spark, fresh):
    src, wh = fresh
    assert pipeline.run_pipeline(spark, src, wh).error is None
    before = {s: v["batch_id"] for s, v in runlog.latest_successes(spark, wh).items()}
    # two different rows for one line ID, made up for the test
    detail = spark.read.parquet(os.path.join(src, "order_detail.parquet"))
    first = detail.limit(1).withColumn("order_qty", (F.col("order_qty") + 1).cast("smallint"))
    broken = tempfile.mkdtemp(prefix="salesmart-src-")
    for name in os.listdir(src):
        if name.endswith(".parquet") and name != "order_detail.parquet":
            shutil.copy(os.path.join(src, name), os.path.join(broken, name))
    detail.unionByName(first).write.parquet(os.path.join(broken, "order_detail.parquet"))
    result = pipeline.run_pipeline(spark, broken, wh)
    assert result.statuses == {"bronze": "Failed"}
    assert "order_detail" in result.error
    after = {s: v["batch_id"] for s, v in runlog.latest_successes(spark, wh).items()}
    assert after == before


def test_conflicting_silver_rows_fail_silver(spark, fresh):
    src, wh = fresh
    assert pipeline.run_pipeline(spark, src, wh).error is None
    state = runlog.latest_successes(spark, wh)
    before = state["silver"]["batch_id"]
    # a landed header copy whose order carries a second, different header row, made up for the test
    bronze = state["bronze"]["outputs"]
    header = spark.read.parquet(bronze["tables"]["order_header"])
    changed = header.limit(1).withColumn("freight", F.col("freight") + 1)
    path = os.path.join(tempfile.mkdtemp(prefix="salesmart-landed-"), "order_header")
    header.unionByName(changed).write.parquet(path)
    patched = {**bronze, "tables": {**bronze["tables"], "order_header": path}}
    with pytest.raises(pipeline.StageFailed):
        pipeline.silver_stage(spark, wh, "trial", patched, pipeline.RunSettings(), state.get("silver"))
    assert runlog.latest_successes(spark, wh)["silver"]["batch_id"] == before


def test_missing_column_is_refused_before_writing(spark, fresh):
    src, _ = fresh
    path = os.path.join(src, "country_region.parquet")
    narrow = tempfile.mkdtemp(prefix="salesmart-src-")
    spark.read.parquet(path).drop("name").write.parquet(os.path.join(narrow, "country_region.parquet"))
    with pytest.raises(SourceError):
        read_source(spark, narrow, "country_region")


def test_shared_warehouse_is_seen_by_a_later_reader(spark, odd_dir):
    from salesmart.plans.star import forget, open_warehouse
    from salesmart.sources.store import WAREHOUSE_SETTING
    shared = tempfile.mkdtemp(prefix="salesmart-shared-")
    spark.conf.set(WAREHOUSE_SETTING, shared)
    try:
        wh = Warehouse.for_source(spark, odd_dir)
        assert wh.root.startswith(shared)
        first = open_warehouse(spark, odd_dir)
        forget(spark, odd_dir)
        again = open_warehouse(spark, odd_dir)
        assert again.gold == first.gold
    finally:
        spark.conf.unset(WAREHOUSE_SETTING)
        forget(spark, odd_dir)


@pytest.mark.parametrize("stage", ["bronze", "silver", "gold"])
def test_a_stage_that_fails_after_writing_is_resumed(spark, fresh, monkeypatch, stage):
    """The first load ever fails when its tables are already written; a job of one stage runs in between."""
    from salesmart import jobs
    src, _ = fresh
    wh = Warehouse.for_source(spark, src)
    text = "disk lost " * 1000 + "root cause"
    good = getattr(pipeline, f"{stage}_stage")

    def bad(*args):
        good(*args)
        raise OSError(text)

    monkeypatch.setattr(pipeline, f"{stage}_stage", bad)
    failed = pipeline.run_pipeline(spark, src, wh)
    assert failed.statuses[stage] == "Failed"
    monkeypatch.undo()
    log = {r["package_name"]: r for r in runlog.run_log(spark, wh).collect()}
    assert text in log[stage]["error_message"]
    if stage != "bronze":
        pipeline.run_stage(spark, wh, "single", "bronze", src, pipeline.RunSettings())
    rows = {r["package_name"]: r for r in jobs.rerun_after_failure(spark, src).collect()}
    assert {r["batch_id"] for r in rows.values()} == {failed.batch_id}
    assert {name: r["status"] for name, r in rows.items()} == {"bronze": "Success", "silver": "Success", "gold": "Success"}


def test_a_failing_audit_fails_the_stage(spark, fresh, monkeypatch):
    src, wh = fresh

    def full(*args):
        raise OSError("no space left")

    monkeypatch.setattr(pipeline, "_append_gold_audit", full)
    assert pipeline.run_pipeline(spark, src, wh).statuses["gold"] == "Failed"
    assert {r["status"] for r in runlog.run_log(spark, wh).collect()} == {"Success", "Failed"}
    assert "gold" not in runlog.latest_successes(spark, wh)


def test_an_unreadable_log_is_not_taken_for_an_empty_one(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-wh-"))
    assert runlog.latest_successes(spark, wh) == {}
    os.makedirs(wh.log_path("etl_log"))
    with open(os.path.join(wh.log_path("etl_log"), "part-0.parquet"), "w") as file:
        file.write("no Parquet file, made up for the test")
    with pytest.raises(Exception, match="part-0"):
        runlog.latest_successes(spark, wh)


def test_stored_fact_is_in_order_of_the_day(spark, fresh):
    src, wh = fresh
    assert pipeline.run_pipeline(spark, src, wh).error is None
    outputs = runlog.latest_successes(spark, wh)
    assert all(r["most_copies"] >= 1 for r in outputs["bronze"]["outputs"]["key_check"])
    lines = spark.read.parquet(outputs["gold"]["outputs"]["tables"]["fact_sales"]).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("place"), "order_date_key")
    days = {}
    for row in lines.orderBy("place").collect():
        days.setdefault(row["file"], []).append(row["order_date_key"])
    assert len(days) > 1 and all(found == sorted(found) for found in days.values())
