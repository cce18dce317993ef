"""Measure layer, time intelligence, estimates and SQL views on the published star."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import analytics, cube
from salesmart.plans.star import open_star


def test_december_ytd_equals_year_revenue_and_growth(spark, small_dir):
    star = open_star(spark, small_dir)
    t = cube.time_measures(star, ["region_group"]).collect()
    yearly = {(r["calendar_year"], r["region_group"]): r["revenue"]
              for r in analytics.revenue_by_year_region(star).collect()}
    dec = {(r["calendar_year"], r["region_group"]): r["ytd_revenue"] for r in t if r["calendar_month"] == 12}
    for k, v in yearly.items():
        assert dec[k] == v
    by = {(r["region_group"], r["calendar_year"], r["calendar_month"]): r for r in t}
    for (g, y, m), r in by.items():
        prior = by.get((g, y - 1, m))
        assert r["pytd_revenue"] == (prior["revenue"] if prior else 0)
        if r["pytd_revenue"]:
            assert abs(r["revenue_growth_pct"] - float((r["revenue"] - r["pytd_revenue"]) / r["pytd_revenue"])) < 1e-12
        else:
            assert r["revenue_growth_pct"] == 0.0


def test_year_filter_applies_after_prior_year_values(spark, small_dir):
    star = open_star(spark, small_dir)
    all_years = {(r["region_group"], r["calendar_year"], r["calendar_month"]): r["pytd_revenue"]
                 for r in cube.time_measures(star, ["region_group"]).collect()}
    one = cube.time_measures(star, ["region_group"], years=(2024, 2024)).collect()
    assert one and all(r["calendar_year"] == 2024 for r in one)
    for r in one:
        assert r["pytd_revenue"] == all_years[(r["region_group"], 2024, r["calendar_month"])]


def test_evaluate_with_slicer_equals_filtered_grouping(spark, small_dir):
    star = open_star(spark, small_dir)
    sliced = cube.evaluate(star, ["total_revenue", "order_count"], ["calendar_year"],
                           where=F.col("region_group") == "Boreal", slicers=("region_group",))
    grid = cube.measure_grid(star).where(F.col("region_group") == "Boreal")
    got = sorted((r[0], r[1], r[2]) for r in sliced.collect())
    want = sorted((r["calendar_year"], r["total_revenue"], r["order_count"]) for r in grid.collect())
    assert got == want


def test_quota_total_counts_each_rep_once(spark, small_dir):
    star = open_star(spark, small_dir)
    total = cube.sales_quota_total(star).first()[0]
    reps = star.dim_sales_person.where("business_entity_id <> -1").agg(F.sum("sales_quota")).first()[0]
    assert total == reps


def test_approx_monthly_customers_within_five_percent(spark, small_dir):
    star = open_star(spark, small_dir)
    approx = {(r[0], r[1]): r[2] for r in cube.approx_monthly_customers(star).collect()}
    lines = star.fact.select("order_date_key", "customer_key").join(
        star.dim_customer.select("customer_key", "customer_id"), "customer_key")
    exact = (lines.groupBy((F.col("order_date_key") / 10000).cast("int").alias("y"),
                           ((F.col("order_date_key") / 100).cast("int") % 100).alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect())
    assert len(exact) == len(approx)
    for y, m, n in exact:
        assert abs(approx[(y, m)] - n) <= 0.05 * n


def test_registered_views_answer_sql(spark, small_dir):
    found = {r["view_name"]: r for r in jobs.publish_sql_views(spark, small_dir).collect()}
    total = open_star(spark, small_dir).fact.agg(F.sum("line_total")).first()[0]
    for view in ("vw_SalesByRegion", "vw_CustomerSegmentation", "vw_MonthlySalesTrend"):
        assert found[view]["revenue"] == total
    assert found["vw_TopProducts"]["row_count"] <= 100 and len(found) == 5
    assert spark.sql("SELECT count(*) FROM VW_SALESREPPERFORMANCE").first()[0] == found["vw_SalesRepPerformance"]["row_count"]
    stored = spark.table("vw_customersegmentation")
    assert stored.exceptAll(jobs.customer_rfm(spark, small_dir)).isEmpty()
