"""Physical plans: no Python in the hot path, pruned scans, no all-pairs joins."""

from __future__ import annotations

import pytest

from salesmart import jobs
from salesmart.plans import quality, silver
from salesmart.sources.reader import read_source
from salesmart.sources.schemas import ORDER_DETAIL


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = ["revenue_by_year_region", "customer_rfm", "calendar_rollup", "revenue_breakdown", "sales_matrix",
           "top_customers", "new_vs_returning", "measure_grid", "fact_sales"]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udf_and_no_cartesian_product(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_year_filter_prunes_fact_partitions(spark, small_dir):
    plan = _plan(jobs.year_vs_prior(spark, small_dir))
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert "order_year#" in plan and ">= 2023" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.revenue_by_year_region(spark, small_dir))
    fact_scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "line_total" in line][0]
    assert "gross_margin" not in fact_scan and "unit_price" not in fact_scan


def test_order_lines_leave_free_text_unread(spark, small_dir):
    lines = silver.order_lines(read_source(spark, small_dir, "order_header"), read_source(spark, small_dir, "order_detail"))
    plan = _plan(lines)
    assert "comment" not in plan and "rowguid" not in plan


def test_customer_estimate_needs_no_join(spark, small_dir):
    assert "Join" not in _plan(jobs.approx_monthly_customers(spark, small_dir))


def test_orders_with_few_copies_are_shuffled_once(spark, small_dir):
    header, detail = (t.union(t.where("sales_order_id % 7 = 0")) for t in (
        read_source(spark, small_dir, "order_header"), read_source(spark, small_dir, "order_detail")))
    copies = quality.key_constraints(detail, ORDER_DETAIL).first()["most_copies"]
    assert copies == detail.groupBy("sales_order_detail_id").count().agg({"count": "max"}).first()[0] > 1
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few, many = silver.order_lines(header, detail, most_copies=copies), silver.order_lines(header, detail)
        shuffles = [_plan(df).count("Exchange hashpartitioning") for df in (few, many)]
        assert shuffles == [2, 4]
        assert few.count() == many.count() and few.exceptAll(many).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
