"""Loads that build on earlier ones: changed years only, night by night, and answers from the stored summary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import pipeline, retention, runlog
from salesmart.plans.star import open_warehouse
from salesmart.sources.store import Warehouse, folders, read_table


def _files(spark, place, year):
    """The stored files of one year of the fact; their names are never used twice."""
    return {file for file in read_table(spark, place).inputFiles() if f"order_year={year}" in file}


def test_only_changed_years_of_the_fact_are_replaced(spark, odd_dir, tmp_path):
    wh = Warehouse(str(tmp_path))

    def load(**settings):
        result = pipeline.run_pipeline(spark, odd_dir, wh, settings=pipeline.RunSettings(**settings))
        assert result.error is None, result.error
        return runlog.latest_success(spark, wh, "gold")["outputs"]

    first = load(source_rows={"order_header": "order_date < DATE'2024-01-01' OR sales_order_id % 7 > 0"})
    second = load(changed_years_only=True)
    assert second["replaced_years"] == [2024]
    place = second["tables"]["fact_sales"]
    assert len(folders(place)) == 2
    assert _files(spark, place, 2023) == _files(spark, first["tables"]["fact_sales"], 2023)
    full = jobs.fact_sales(spark, odd_dir)
    now = read_table(spark, place).select(full.columns)
    assert now.exceptAll(full).count() == full.exceptAll(now).count() == 0
    assert second["rows"]["fact_sales"] == full.count()
    third = load(changed_years_only=True)
    assert third["replaced_years"] == [] and third["tables"]["fact_sales"] == place
    retention.retire(spark, wh)
    assert read_table(spark, place).count() == full.count()


def test_refresh_job_reports_each_year(spark, odd_dir):
    found = {r["calendar_year"]: r for r in jobs.refresh_changed_years(spark, odd_dir).collect()}
    stored = {r["calendar_year"]: r for r in jobs.fact_by_year_files(spark, odd_dir).collect()}
    assert {y: (r["fact_lines"], r["revenue"]) for y, r in found.items()} == {
        y: (r["fact_rows"], r["revenue"]) for y, r in stored.items()}
    assert found[2024]["replaced"]


def test_backfill_ends_like_one_load_and_goes_on_after_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    wh, run, loads = Warehouse(str(tmp_path)), pipeline.run_stage, []

    def stage(spark, wh, batch, name, *rest):
        loads.append((batch, name))
        if len(loads) == 5:
            raise RuntimeError("stopped")
        return run(spark, wh, batch, name, *rest)

    monkeypatch.setattr(pipeline, "run_stage", stage)
    with pytest.raises(pipeline.StageFailed):
        pipeline.backfill(spark, odd_dir, wh)
    rows = pipeline.backfill(spark, odd_dir, wh).orderBy("snapshot_date").collect()
    assert len(loads) == 3 * len(rows) + 1 and len(set(loads)) == len(loads) - 1
    pub = open_warehouse(spark, odd_dir)
    total = pub.table(spark, "gold", "fact_sales").agg(F.sum("line_total").cast("decimal(38,4)")).first()[0]
    assert rows[-1][1:] == (pub.rows["customer"], pub.rows["sales_order"], pub.rows["fact_sales"], total)
    assert [r["snapshot_date"] for r in rows][-1] == dt.date(2025, 1, 1)
    assert all(a["fact_lines"] <= b["fact_lines"] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_customers_from_the_summary_are_near_the_exact_count(spark, data, request):
    source = request.getfixturevalue(data)
    found = {tuple(r)[:4]: r["approx_customers"] for r in jobs.customers_from_summary(spark, source).collect()}
    pub = open_warehouse(spark, source)
    products = pub.table(spark, "gold", "dim_product").select("product_key", "category_name")
    buyers = pub.table(spark, "gold", "fact_sales").join(products, "product_key").select(
        "order_year", "category_name", "customer_id").distinct().collect()
    years, exact = {r["order_year"] for r in buyers}, {}
    for year, category, customer in buyers:
        for span in ((a, b) for a in years for b in years if a <= year <= b):
            exact.setdefault((*span, 0, None), set()).add(customer)
            exact.setdefault((*span, 1, category), set()).add(customer)
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - len(customers)) <= 0.05 * len(customers) for key, customers in exact.items())
