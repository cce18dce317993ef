"""Datasets behind the sales report pages.

Each function returns the table one visual plots. Ranked lists and running
totals are computed over aggregates whose size is bounded by the reference
tables (categories, territories, product names) or by the number of months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.scalar import MONEY_SUM, month_label, ratio
from salesmart.operators.rollup import rollup_levels
from salesmart.plans.analytics import REPORT_AS_OF, by_customer, current_customers, orders, rev
from salesmart.plans.cube import executive_kpis
from salesmart.plans.star import Star, fact_in_days, fact_lines
from salesmart.sources.store import read_table, write_table


def page_filter(star: Star, first: dt.date | None = None, last: dt.date | None = None,
                categories: Collection[str] | None = None, region_groups: Collection[str] | None = None) -> Star:
    """The star as a report page sees it with its filters set; pass it to a report instead of ``star``.

    Year-to-date, prior-year and earlier-purchase figures need the lines outside the dates: give
    ``ytd_vs_prior_by_month``, ``category_waterfall`` and ``new_vs_returning`` a star filtered without dates and
    let them apply the dates. ``report_pages`` does so for all reports.

    Keeps order lines from ``first`` to ``last`` (both included) whose product category and order
    territory's region group are among those given. A filter left out keeps everything; an empty list keeps nothing.
    """
    key = lambda day: day and int(day.strftime("%Y%m%d"))
    fact = fact_in_days(star, key(first), key(last))
    if categories is not None:
        chosen = star.dim_product.where(F.col("category_name").isin(*categories)).select("product_key")
        fact = fact.join(star.small("dim_product", chosen), "product_key", "left_semi")
    if region_groups is not None:
        chosen = star.dim_territory.where(F.col("region_group").isin(*region_groups)).select("territory_key")
        fact = fact.join(star.small("dim_territory", chosen), "territory_key", "left_semi")
    return replace(star, fact=fact)


def _shown(first: dt.date | None, last: dt.date | None) -> Column:
    """Whether any day of a month lies between both days."""
    month = F.col("calendar_year") * 12 + F.col("calendar_month")
    number = lambda day: F.lit(day.year * 12 + day.month)
    return (month >= number(first) if first else F.lit(True)) & (month <= number(last) if last else F.lit(True))


def ytd_vs_prior_by_month(star: Star, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Every month from the first to the last year with lines: revenue, YTD, same month last year, prior YTD.

    ``first`` and ``last`` only choose the months shown; the figures count all lines of ``star``.

    Months are matched by (year, month). The month spine is generated by Spark
    from the first and last year of the monthly aggregate.
    """
    f = fact_lines(star, "calendar_year", "calendar_month")
    monthly = f.groupBy("calendar_year", "calendar_month").agg(rev().alias("__rev"))
    years = monthly.agg(F.min("calendar_year").alias("__lo"), F.max("calendar_year").alias("__hi"))
    spine = years.where(F.col("__lo").isNotNull()).select(
        F.explode(F.sequence("__lo", "__hi")).alias("calendar_year")).select(
        "calendar_year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("calendar_month"))
    m = spine.join(monthly, ["calendar_year", "calendar_month"], "left").select(
        F.col("calendar_year").cast("int").alias("calendar_year"),
        F.col("calendar_month").cast("int").alias("calendar_month"),
        F.coalesce("__rev", F.lit(0).cast(MONEY_SUM)).alias("revenue"))
    in_year = Window.partitionBy("calendar_year").orderBy("calendar_month").rowsBetween(
        Window.unboundedPreceding, 0)
    m = m.withColumn("ytd_revenue", F.sum("revenue").over(in_year).cast(MONEY_SUM))
    same_month = Window.partitionBy("calendar_month").orderBy("calendar_year")
    zero = F.lit(0).cast(MONEY_SUM)
    return m.select(
        "calendar_year", "calendar_month", "revenue", "ytd_revenue",
        F.coalesce(F.lag("revenue").over(same_month), zero).alias("pytd_revenue"),
        F.coalesce(F.lag("ytd_revenue").over(same_month), zero).alias("prior_ytd_revenue")).where(_shown(first, last))


def revenue_breakdown(star: Star) -> DataFrame:
    """Revenue by region group, by category, by country, and by category and subcategory, in long form.

    All four breakdowns come from one scan through grouping sets.
    """
    f = fact_lines(star, "region_group", "country_name", "category_name", "subcategory_name")
    g = f.groupingSets(
        [["region_group"], ["category_name"], ["country_name"], ["category_name", "subcategory_name"]],
        "region_group", "category_name", "country_name", "subcategory_name",
    ).agg(rev().alias("revenue"), F.grouping_id().alias("__gid"))
    # grouping_id bits, high to low: region_group, category_name, country_name, subcategory_name
    kind = (F.when(F.col("__gid") == 0b0111, "region_group")
            .when(F.col("__gid") == 0b1011, "category")
            .when(F.col("__gid") == 0b1101, "country")
            .when(F.col("__gid") == 0b1010, "category_subcategory"))
    member_1 = (F.when(F.col("__gid") == 0b0111, F.col("region_group"))
                .when(F.col("__gid") == 0b1101, F.col("country_name"))
                .otherwise(F.col("category_name")))
    member_2 = F.when(F.col("__gid") == 0b1010, F.col("subcategory_name"))
    return g.select(kind.alias("breakdown"), member_1.alias("member_1"), member_2.alias("member_2"), "revenue")


def sales_matrix(star: Star) -> DataFrame:
    """Territory > country > rep matrix of revenue, margin ratio and distinct orders, with subtotals."""
    f = fact_lines(star, "territory_name", "country_name", "business_entity_id",
                   measures=("line_total", "gross_margin", "sales_order_id"))
    r = rollup_levels(f, ["territory_name", "country_name", "business_entity_id"],
                      {"revenue": F.sum("line_total").cast(MONEY_SUM),
                       "__margin": F.sum("gross_margin").cast(MONEY_SUM)},
                      {"order_count": "sales_order_id"})
    return r.select("level", "territory_name", "country_name", "business_entity_id", "revenue",
                    ratio("__margin", "revenue", on_zero=0.0).alias("gross_margin_pct"), "order_count")


def product_scatter(star: Star, rep: int | None = None) -> DataFrame:
    """Units, margin ratio and revenue per product name, for all lines or for one rep's lines."""
    attrs = ["product_name"] + (["business_entity_id"] if rep is not None else [])
    f = fact_lines(star, *attrs, measures=("line_total", "gross_margin", "order_quantity"))
    if rep is not None:
        f = f.where(F.col("business_entity_id") == rep)
    g = f.groupBy("product_name").agg(F.sum("order_quantity").cast("long").alias("units_sold"),
                                      rev("gross_margin").alias("__margin"), rev().alias("revenue"))
    return g.select("product_name", "units_sold", ratio("__margin", "revenue", on_zero=0.0).alias("gross_margin_pct"),
                    "revenue")


def category_waterfall(star: Star, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Year-to-date revenue per category, ordered, with the running total across categories."""
    first = as_of.year * 10000 + 101
    last = as_of.year * 10000 + as_of.month * 100 + as_of.day
    g = fact_lines(star, "category_name", days=(first, last)).groupBy("category_name").agg(
        rev().alias("ytd_revenue"))
    # one row per category: a single window partition stays small
    order = Window.orderBy(F.col("ytd_revenue").desc(), F.col("category_name").asc_nulls_last())
    g = g.withColumn("step", F.row_number().over(order).cast("int"))
    running = F.sum("ytd_revenue").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return g.select("category_name", "ytd_revenue", "step", running.cast(MONEY_SUM).alias("running_total"))


def revenue_leaders(star: Star, territories: int = 10, products: int = 20) -> DataFrame:
    """The top territory names and top product names by revenue, each list ranked from 1."""
    f = fact_lines(star, "territory_name", "product_name")
    g = f.groupingSets([["territory_name"], ["product_name"]], "territory_name", "product_name").agg(
        rev().alias("revenue"), F.grouping_id().alias("__gid"))
    # grouping_id bits, high to low: territory_name, product_name; one scan feeds both lists
    by_territory = F.col("__gid") == 0b01
    both = g.select(F.when(by_territory, "territory").otherwise("product").alias("kind"),
                    F.when(by_territory, F.col("territory_name")).otherwise(F.col("product_name")).alias("name"),
                    "revenue")
    # one row per territory or product name: the two window partitions stay small
    pos = F.row_number().over(Window.partitionBy("kind").orderBy(F.col("revenue").desc(),
                                                                   F.col("name").asc_nulls_first()))
    ranked = both.withColumn("position", pos.cast("int"))
    keep = ((F.col("kind") == "territory") & (F.col("position") <= territories)) | (
        (F.col("kind") == "product") & (F.col("position") <= products))
    return ranked.where(keep)


def geography_table(star: Star) -> DataFrame:
    """Revenue, average order value, margin ratio and distinct customer versions by country and territory."""
    f = fact_lines(star, "country_name", "territory_name",
                   measures=("line_total", "gross_margin", "sales_order_id", "customer_key"))
    g = f.groupBy("country_name", "territory_name").agg(
        rev().alias("revenue"), orders().alias("__orders"), rev("gross_margin").alias("__margin"),
        F.count_distinct("customer_key").cast("long").alias("customer_count"))
    return g.select("country_name", "territory_name", "revenue", ratio("revenue", "__orders").alias("avg_order_value"),
                    ratio("__margin", "revenue", on_zero=0.0).alias("gross_margin_pct"), "customer_count")


def product_matrix(star: Star) -> DataFrame:
    """Category > subcategory > product name matrix of revenue, units, margin and margin ratio."""
    f = fact_lines(star, "category_name", "subcategory_name", "product_name",
                   measures=("line_total", "order_quantity", "gross_margin"))
    r = rollup_levels(f, ["category_name", "subcategory_name", "product_name"],
                      {"revenue": F.sum("line_total").cast(MONEY_SUM),
                       "units_sold": F.sum("order_quantity").cast("long"),
                       "gross_margin": F.sum("gross_margin").cast(MONEY_SUM)})
    return r.withColumn("gross_margin_pct", ratio("gross_margin", "revenue", on_zero=0.0))


def revenue_histogram(star: Star, width: int = 500) -> DataFrame:
    """Customers per bin of lifetime revenue; a bin starts at floor(revenue / width) x width."""
    per_version = by_customer(star, "customer_id", aggs={"revenue": rev()})
    spend = per_version.groupBy("customer_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("spend"))
    w = F.lit(width).cast("decimal(20,4)")
    bins = spend.select((F.floor(F.col("spend") / w) * w).cast(MONEY_SUM).alias("bin_start"))
    return bins.groupBy("bin_start").agg(F.count(F.lit(1)).cast("long").alias("customers"))


def customer_months(star: Star) -> DataFrame:
    """Distinct (customer ID, year, month) purchase months."""
    f = fact_lines(star, "calendar_year", "calendar_month", measures=("customer_key",))
    per_key = f.select("customer_key", "calendar_year", "calendar_month").distinct()
    dim = star.small("dim_customer", star.dim_customer.select("customer_key", "customer_id"))
    return per_key.join(dim, "customer_key").select("customer_id", "calendar_year", "calendar_month").distinct()


def new_vs_returning(star: Star, first: dt.date | None = None, last: dt.date | None = None,
                     history: Star | None = None) -> DataFrame:
    """Per month: customers buying for the first time, and customers who also bought in an earlier month.

    ``first`` and ``last`` only choose the months shown. Whether a purchase is a customer's first is judged by
    all lines of ``history``, which is ``star`` itself if left out.
    """
    number = F.col("calendar_year") * 12 + F.col("calendar_month")
    cm = customer_months(star).withColumn("__m", number)
    if history is None:
        cm = cm.withColumn("__first", F.min("__m").over(Window.partitionBy("customer_id")))
    else:
        begun = customer_months(history).groupBy("customer_id").agg(F.min(number).alias("__first"))
        cm = cm.join(begun, "customer_id")
    g = cm.where(_shown(first, last)).groupBy("calendar_year", "calendar_month").agg(
        F.count_if(F.col("__m") == F.col("__first")).cast("long").alias("new_customers"),
        F.count_if(F.col("__m") > F.col("__first")).cast("long").alias("returning_customers"))
    return g.select(month_label("calendar_year", "calendar_month").alias("month_label"), "new_customers",
                    "returning_customers")


def top_customers(star: Star, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue, with current name and country, orders and margin ratio."""
    per_version = by_customer(star, "customer_id", measures=("line_total", "gross_margin", "sales_order_id"),
                              aggs={"revenue": rev(), "margin": rev("gross_margin"), "orders": orders()})
    per_customer = per_version.groupBy("customer_id").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("margin").alias("__margin"),
        F.sum("orders").cast("long").alias("order_count"))
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(n)
    cur = current_customers(star).select("customer_id", "customer_name", "country_name")
    out = top.join(cur, "customer_id", "left")
    return out.select("customer_id", "customer_name", "country_name", "revenue", "order_count",
                      ratio("__margin", "revenue", on_zero=0.0).alias("gross_margin_pct"))


def report_pages(star: Star, first: dt.date | None = None, last: dt.date | None = None,
                 categories: Collection[str] | None = None, region_groups: Collection[str] | None = None) -> dict[str, DataFrame]:
    """The tables of all report pages under one choice of filters, by report name.

    The dates remove no lines from year-to-date, prior-year and earlier-purchase figures: they only choose the months shown,
    and the last day is the as-of day of the waterfall.
    """
    chosen = page_filter(star, None, None, categories, region_groups)
    page = page_filter(chosen, first, last)
    return {
        "executive_kpis": executive_kpis(page),
        "ytd_vs_prior_by_month": ytd_vs_prior_by_month(chosen, first, last),
        "revenue_breakdown": revenue_breakdown(page),
        "sales_matrix": sales_matrix(page),
        "product_scatter": product_scatter(page),
        "category_waterfall": category_waterfall(chosen, last or REPORT_AS_OF),
        "revenue_leaders": revenue_leaders(page),
        "geography_table": geography_table(page),
        "product_matrix": product_matrix(page),
        "revenue_histogram": revenue_histogram(page),
        "new_vs_returning": new_vs_returning(chosen, first, last, history=star),
        "top_customers": top_customers(page),
    }


def export_pages(pages: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each page's table below ``folder``; one row per table with its rows and the sum of its revenue column."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = dict(zip(pages, pool.map(lambda name: write_table(pages[name], f"{folder}/{name}"), pages)))
    out = None
    for name, page in pages.items():
        column = next((c for c in ("revenue", "total_revenue", "ytd_revenue") if c in page.columns), None)
        revenue = F.sum(column) if column else F.lit(None)
        row = read_table(page.sparkSession, f"{folder}/{name}").agg(revenue.cast(MONEY_SUM).alias("revenue")).select(
            F.lit(name).alias("report_name"), F.lit(rows[name]).cast("long").alias("row_count"), "revenue")
        out = row if out is None else out.union(row)
    return out
