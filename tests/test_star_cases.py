"""Queries on a tiny star built here, checked against hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.plans import analytics, cube, reports
from salesmart.plans.star import Star

D = Decimal
FACT = ("sales_order_detail_id bigint, sales_order_id bigint, order_date_key int, customer_key int, product_key int, "
        "territory_key int, sales_person_key int, order_quantity int, unit_price decimal(19,4), "
        "unit_price_discount decimal(19,4), line_total decimal(19,4), standard_cost decimal(19,4), "
        "tax_amt decimal(19,4), freight decimal(19,4), gross_margin decimal(19,4), order_year int")


def star_of(spark, lines, products=None) -> Star:
    """lines: (order_id, day_key, customer_key, product_key, rep_key, line_total); made up for the test."""
    rows = [(i + 1, o, k, c, p, 1, r, 1, D(t), D(0), D(t), D(0), D(0), D(0), D(t), k // 10000)
            for i, (o, k, c, p, r, t) in enumerate(lines)]
    fact = spark.createDataFrame(rows, FACT)
    customers = spark.createDataFrame(
        [(1, 101, "A", "Land", "North", True), (2, 102, "B", "Land", "North", True)],
        "customer_key int, customer_id bigint, customer_name string, country_name string, territory_name string, "
        "is_current boolean")
    products = products or [(i, f"P{i:02d}", "Cat", "Sub") for i in range(1, 13)]
    prod = spark.createDataFrame(products, "product_key int, product_name string, category_name string, "
                                           "subcategory_name string")
    terr = spark.createDataFrame([(1, "North", "Land", "Group")],
                                 "territory_key int, territory_name string, country_name string, region_group string")
    reps = spark.createDataFrame([(1, -1, None, None), (2, 7, D("100"), "North"), (3, 8, D("50"), "North")],
                                 "sales_person_key int, business_entity_id bigint, sales_quota decimal(19,4), "
                                 "territory_name string")
    dates = spark.createDataFrame([], "date_key int")
    return Star(fact, dates, customers, prod, terr, reps,
                {"dim_customer": 2, "dim_product": len(products), "dim_territory": 1, "dim_sales_person": 3})


def test_year_gap_has_no_prior(spark):
    star = star_of(spark, [(1, 20110105, 1, 1, 2, "10"), (2, 20130105, 1, 1, 2, "30")])
    got = {r["year"]: (r["revenue_prior_year"], r["yoy_growth_pct"]) for r in analytics.category_yoy(star).collect()}
    assert got == {2011: (None, None), 2013: (None, None)}


def test_retention_example(spark):
    # customer A buys in 2011 and 2012, customer B in 2011 and 2013
    star = star_of(spark, [(1, 20110105, 1, 1, 2, "1"), (2, 20120105, 1, 1, 2, "1"),
                           (3, 20110105, 2, 1, 2, "1"), (4, 20130105, 2, 1, 2, "1")])
    got = {r["cohort_year"]: r["retention_rate"] for r in analytics.customer_retention(star).collect()}
    assert got == {2011: 0.5, 2012: 0.0, 2013: 0.0}


def test_idle_rep(spark):
    star = star_of(spark, [(1, 20240105, 1, 1, 2, "10")])
    got = {r["business_entity_id"]: r for r in analytics.rep_performance(star, dt.date(2024, 12, 31)).collect()}
    idle = got[8]
    assert (idle["revenue_ytd"], idle["orders"], idle["revenue_all"], idle["margin_pct"]) == (D(0), 0, None, None)
    assert got[7]["revenue_ytd"] == D("10")


def test_ytd_over_a_gap(spark):
    star = star_of(spark, [(1, 20240110, 1, 1, 2, "10"), (2, 20240305, 1, 1, 2, "5")])
    rows = {r["calendar_month"]: r["ytd_revenue"] for r in cube.running_revenue_ytd(star, 2024).collect()}
    assert (rows[1], rows[2], rows[3], rows[12]) == (D(10), D(10), D(15), D(15))


def test_tie_for_tenth_flags_eleven(spark):
    lines = [(i, 20240105, 1, i, 2, str(100 - i)) for i in range(1, 10)]
    lines += [(10, 20240105, 1, 10, 2, "50"), (11, 20240105, 1, 11, 2, "50"), (12, 20240105, 1, 12, 2, "1")]
    star = star_of(spark, lines)
    flags = [r["flag"] for r in cube.top_product_flag(star).collect()]
    assert flags.count("Top 10") == 11


@pytest.mark.parametrize("share", ["category_contribution", "territory_share_of_group"])
def test_shares_sum_to_one(spark, share):
    star = star_of(spark, [(1, 20240105, 1, 1, 2, "3"), (2, 20240105, 1, 2, 2, "7")],
                   products=[(1, "P1", "A", "S"), (2, "P2", "B", "S")])
    col = "pct_of_total" if share == "category_contribution" else "share_of_group"
    assert abs(getattr(analytics if share.startswith("cat") else cube, share)(star).agg(F.sum(col)).first()[0] - 1) < 1e-12


def test_calendar_days_weekdays_and_iso_weeks(spark):
    from salesmart.plans.gold import calendar
    cal = calendar(spark)
    assert cal.count() == 7670
    r = cal.where(F.col("date_key") == 20100103).first()
    assert (r["day_name"], r["day_of_week"], r["week_of_year"], r["is_weekend"], r["month_name"]) == (
        "Sunday", 7, 53, True, "January")
    # a rerun over a wider range adds only the missing days
    wider = calendar(spark, 2009, 2030, existing=cal)
    assert wider.count() == 7670 + 365
    assert wider.select("date_key").distinct().count() == wider.count()


def test_stage_store_customer_without_person(spark):
    import hashlib

    from salesmart.plans.silver import stage_customers
    night = dt.date(2025, 1, 1)
    # customers, people, territories and countries are made up for the test
    customers = spark.createDataFrame(
        [(night, 1, 11, None, 5, "AC1"), (night, 2, None, 77, 5, "AC2"), (night, 2, None, 77, 5, "AC2")],
        "snapshot_date date, customer_id bigint, person_id bigint, store_id bigint, territory_id bigint, "
        "account_number string")
    persons = spark.createDataFrame([(11, night, "IN", None, "Ann", None, "Lee", None, 2)],
                                    "business_entity_id bigint, snapshot_date date, person_type string, title string, "
                                    "first_name string, middle_name string, last_name string, suffix string, "
                                    "email_promotion int")
    territories = spark.createDataFrame([(5, "QV")], "territory_id bigint, country_region_code string")
    countries = spark.createDataFrame([("QV", "Zalen")], "country_region_code string, name string")
    rows = {r["customer_id"]: r for r in stage_customers(customers, persons, territories, countries).collect()}
    assert len(rows) == 2
    store = rows[2]
    assert (store["first_name"], store["last_name"], store["email_promotion"], store["person_type"]) == ("", "", 0, None)
    assert (store["country_region_code"], store["country_name"]) == ("QV", "Zalen")
    assert store["attribute_hash"] == hashlib.sha256("2|AC2|5|||0|QV".encode("utf-8")).hexdigest()
    assert rows[1]["attribute_hash"] == hashlib.sha256("1|AC1|5|Ann|Lee|2|QV".encode("utf-8")).hexdigest()


def test_page_filters(spark):
    star = star_of(spark, [(1, 20231231, 1, 1, 2, "1"), (2, 20240101, 1, 1, 2, "2"), (3, 20240131, 1, 2, 2, "4"),
                           (4, 20240201, 1, 1, 2, "8")], [(1, "Road", "Bikes", "Sub"), (2, "Cap", "Clothing", "Sub")])

    def revenue(**filters):
        return {r["product_name"]: r["revenue"] for r in
                reports.product_scatter(reports.page_filter(star, **filters)).collect()}

    assert revenue() == {"Road": D(11), "Cap": D(4)}
    assert revenue(first=dt.date(2024, 1, 1), last=dt.date(2024, 1, 31)) == {"Road": D(2), "Cap": D(4)}
    assert revenue(categories=["Bikes"], last=dt.date(2024, 1, 1)) == {"Road": D(3)}
    assert revenue(region_groups=["Group"]) == revenue()
    assert revenue(region_groups=["Elsewhere"]) == {} == revenue(categories=[])


def test_rollups_count_each_order_once(spark):
    star = star_of(spark, [(1, 20240101, 1, 1, 2, "1"), (1, 20240101, 1, 2, 2, "2"), (2, 20240201, 2, 1, 2, "4")])
    for rollup, last in ((cube.calendar_rollup, 4), (cube.customer_geo_rollup, 3), (cube.territory_rollup, 3)):
        rows = rollup(star).collect()
        assert [(r["revenue"], r["order_count"]) for r in rows if r["level"] == 0] == [(D(7), 2)]
        assert sum(r["order_count"] for r in rows if r["level"] == last) == 2
