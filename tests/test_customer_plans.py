"""Baskets, churn, report pages under filters, and removal of old copies."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import baskets, churn, pipeline, reports, retention, runlog
from salesmart.plans.star import open_star
from salesmart.sources.store import Warehouse, remove_table
from tests.test_star_cases import star_of


def test_baskets_by_hand(spark):
    """Two products share a name, one line is a return, and one order repeats a product; made up for the test."""
    products = [(1, "Bell", "Cat", "Sub"), (2, "Lamp", "Cat", "Sub"), (3, "Bell", "Cat", "Sub"), (4, "lamp", "Cat", "Sub")]
    star = star_of(spark, [(o, 20240101, 1, p, 2, "1") for o, p in
                           [(1, 1), (1, 2), (1, 2), (2, 3), (2, 2), (3, 1), (3, 3), (4, 4), (4, 2), (5, 1), (5, 4)]], products)
    returned = (F.col("sales_order_id") == 5) & (F.col("product_key") == 4)
    star = replace(star, fact=star.fact.withColumn("order_quantity", F.when(returned, -1).otherwise(1)))
    found = {(r["product_a"], r["product_b"]): r for r in baskets.products_bought_together(star).collect()}
    assert found.keys() == {("Bell", "Lamp"), ("Lamp", "lamp")}
    row = found["Bell", "Lamp"]
    assert tuple(row)[2:5] == (2, 4, 3)
    assert (row["support"], row["confidence_a_to_b"], row["lift"]) == (2 / 5, 2 / 4, 2 * 5 / 12)


def test_churn_is_ranked_and_blind_to_later_orders(spark, small_dir):
    star = open_star(spark, small_dir)
    found = churn.churn_scoring(star).collect()
    stays = {r[0] for r in star.fact.where("order_year = 2024").select("customer_id").distinct().collect()}
    left = [r["churn_probability"] for r in found if r["customer_id"] not in stays]
    kept = [r["churn_probability"] for r in found if r["customer_id"] in stays]
    assert len(left) >= 50 and len(kept) >= 50 and all(0 <= p <= 1 for p in left + kept)
    right = sum((a > b) + (a == b) / 2 for a in left for b in kept) / len(left) / len(kept)
    assert right >= 0.65, right
    before = replace(star, fact=star.fact.where("order_date_key <= 20231231"))
    assert sorted(churn.churn_scoring(before).collect()) == sorted(found)


def test_churn_without_anything_to_learn_from(spark):
    star = star_of(spark, [(1, 20230105, 1, 1, 2, "10")])
    assert [tuple(r) for r in churn.churn_scoring(star).collect()] == [(101, dt.date(2023, 1, 5), 0.5)]
    assert churn.churn_scoring(replace(star, fact=star.fact.limit(0))).count() == 0


@pytest.fixture()
def page_star(spark):
    """Customer A buys bikes from 2023 on and caps earlier, B starts in May 2024; made up for the test."""
    products = [(1, "Road", "Bikes", "Sub"), (2, "Cap", "Clothing", "Sub")]
    return star_of(spark, [(1, 20230510, 1, 1, 2, "1"), (2, 20240110, 1, 1, 2, "2"), (3, 20240510, 1, 1, 2, "4"),
                           (4, 20240511, 2, 1, 2, "8"), (5, 20240702, 2, 1, 2, "16"), (6, 20221231, 2, 2, 2, "32")], products)


def test_report_pages_apply_dates_last(page_star):
    pages = reports.report_pages(page_star, dt.date(2024, 5, 1), dt.date(2024, 6, 30), ["Bikes"])
    months = {r["calendar_month"]: tuple(r)[2:] for r in pages["ytd_vs_prior_by_month"].collect()}
    assert months == {5: (D(12), D(14), D(1), D(1)), 6: (D(0), D(14), D(0), D(1))}
    assert [tuple(r) for r in pages["category_waterfall"].collect()] == [("Bikes", D(14), 1, D(14))]
    # B's first purchase was a cap, so none of the buyers of bikes is new
    assert [tuple(r) for r in pages["new_vs_returning"].collect()] == [("2024-05", 0, 2)]
    assert pages["executive_kpis"].first()[0] == D(12)
    assert {r["product_name"]: r["revenue"] for r in pages["product_scatter"].collect()} == {"Road": D(12)}


def test_unfiltered_pages_equal_the_reports(page_star):
    pages = reports.report_pages(page_star)
    assert len(pages) == 12
    for name in ("ytd_vs_prior_by_month", "new_vs_returning", "category_waterfall", "top_customers"):
        assert sorted(pages[name].collect()) == sorted(getattr(reports, name)(page_star).collect())


def test_exported_pages(spark, small_dir):
    found = {r["report_name"]: r for r in jobs.export_report_pages(spark, small_dir).collect()}
    assert len(found) == 12 and found["ytd_vs_prior_by_month"]["row_count"] == 6 == found["new_vs_returning"]["row_count"]
    assert found["revenue_histogram"]["revenue"] is None and found["executive_kpis"]["row_count"] == 1
    total = found["executive_kpis"]["revenue"]
    assert total > 0 and found["product_scatter"]["revenue"] == total and found["revenue_breakdown"]["revenue"] == 4 * total


def test_old_copies_are_removed_once(spark, odd_dir):
    wh = Warehouse(tempfile.mkdtemp(prefix="salesmart-wh-"))
    for stages in (pipeline.STAGES, pipeline.STAGES, ("bronze",)):
        assert pipeline.run_pipeline(spark, odd_dir, wh, stages).error is None
    log = runlog.run_log(spark, wh).count()
    copies = retention.published_copies(spark, wh)
    assert len(copies["bronze", "product"]) == 3
    removed = retention.retire(spark, wh)
    # gold was built from the second landing, which stays beside the third
    assert copies["bronze", "product"][2] in removed and copies["bronze", "product"][1] not in removed
    assert all(not os.path.exists(path.removeprefix("file:")) for path in removed)
    assert retention.retire(spark, wh) == [] and runlog.run_log(spark, wh).count() == log
    left = {(r["layer"], r["table_name"]): r for r in retention.stored_copies(
        spark, wh, {"bronze": ["product"], "silver": ["customer"], "gold": ["fact_sales"]}).collect()}
    assert [left[key]["copies"] for key in sorted(left)] == [2, 1, 1]
    with pytest.raises(ValueError):
        remove_table(spark, odd_dir)
    with pytest.raises(ValueError):
        retention.retire(spark, wh, keep=0)
