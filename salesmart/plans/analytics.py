"""Analytical views and queries over the gold star.

Revenue is the sum of ``line_total`` (tax and freight excluded); ratios are
fractions returned as doubles. Per-customer results first aggregate the fact
by customer version key, which combines partial sums map-side, and only then
join the (much smaller) aggregate to the customer dimension, so a customer
with a large share of all lines never sends its lines to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.scalar import MONEY_SUM, month_label, ratio
from salesmart.operators.ranking import ntile
from salesmart.plans.star import Star, fact_lines
from salesmart.sources.store import checkpoint_root

REPORT_AS_OF = dt.date(2024, 12, 31)


def rev(c: str = "line_total") -> Column:
    return F.sum(c).cast(MONEY_SUM)


def orders() -> Column:
    return F.count_distinct("sales_order_id").cast("long")


def nulls_first(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def by_customer(star: Star, *attrs: str, measures: tuple[str, ...] = ("line_total",),
                aggs: dict[str, Column] | None = None, days: tuple = (None, None)) -> DataFrame:
    """Aggregate fact rows per customer version, then attach version attributes.

    ``aggs`` are additive aggregates computed per version key; the result has
    one row per version with ``attrs`` from the customer dimension.
    """
    f = fact_lines(star, "customer_key", measures=tuple(set(measures) | {"customer_key"}), days=days)
    per_key = f.groupBy("customer_key").agg(*[e.alias(n) for n, e in (aggs or {}).items()])
    cols = {"customer_id": "customer_id", "customer_name": "customer_name", "customer_country": "country_name",
            "customer_territory": "territory_name"}
    dim = star.dim_customer.select("customer_key", *[F.col(cols[a]).alias(a) for a in attrs])
    return per_key.join(star.small("dim_customer", dim), "customer_key")


def current_customers(star: Star) -> DataFrame:
    """The current version of every customer."""
    return star.dim_customer.where(F.col("is_current")).select(
        "customer_id", "customer_key", "customer_name", "country_name")


def sales_by_region(star: Star) -> DataFrame:
    """Revenue, units, margin and line count by region group, country and territory."""
    f = fact_lines(star, "region_group", "country_name", "territory_name",
                   measures=("line_total", "order_quantity", "gross_margin"))
    return f.groupBy("region_group", "country_name", "territory_name").agg(
        rev().alias("revenue"), F.sum("order_quantity").cast("long").alias("units_sold"),
        rev("gross_margin").alias("gross_margin"), F.count(F.lit(1)).cast("long").alias("line_count"))


def top_products(star: Star, n: int = 100) -> DataFrame:
    """The ``n`` (category, subcategory, product name) groups with the highest revenue."""
    f = fact_lines(star, "category_name", "subcategory_name", "product_name",
                   measures=("line_total", "order_quantity", "gross_margin"))
    g = f.groupBy("category_name", "subcategory_name", "product_name").agg(
        rev().alias("revenue"), F.sum("order_quantity").cast("long").alias("units_sold"),
        rev("gross_margin").alias("gross_margin"))
    return g.orderBy(F.col("revenue").desc(), *nulls_first("category_name", "subcategory_name", "product_name")).limit(n)


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment label from recency, frequency and monetary scores; the first matching rule wins."""
    return (F.when((r >= 4) & (f >= 4), "Champions")
            .when((r >= 3) & (f >= 3), "Loyal")
            .when((r >= 4) & (m <= 2), "At risk")
            .when((r <= 2) & (m >= 4), "Cannot lose them")
            .otherwise("Standard"))


def customer_rfm(star: Star, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintiles and a segment for every buying customer.

    Score 1 goes to the most recent, most frequent and highest-spending
    fifth; ties are broken by customer ID. Quintiles are exact global tiles
    computed without moving all customers into one partition.
    """
    per_version = by_customer(star, "customer_id", measures=("line_total", "order_date_key", "sales_order_id"),
                              aggs={"last_key": F.max("order_date_key"), "orders": orders(), "revenue": rev()})
    per_customer = per_version.groupBy("customer_id").agg(
        F.max("last_key").alias("last_key"), F.sum("orders").cast("long").alias("frequency"),
        F.sum("revenue").cast(MONEY_SUM).alias("monetary"))
    last_day = F.to_date(F.col("last_key").cast("string"), "yyyyMMdd")
    scored = per_customer.withColumn("recency_days", F.datediff(F.lit(as_of), last_day).cast("int"))
    # one customer row each: materialised once in the shared checkpoint folder and counted,
    # so the three rankings read it instead of re-aggregating the fact
    checkpoint_root(scored.sparkSession)
    scored = scored.checkpoint(eager=True)
    n = scored.count()
    scored = ntile(scored, 5, [F.col("recency_days").asc(), F.col("customer_id").asc()], "r_score", rows=n)
    scored = ntile(scored, 5, [F.col("frequency").desc(), F.col("customer_id").asc()], "f_score", rows=n)
    scored = ntile(scored, 5, [F.col("monetary").desc(), F.col("customer_id").asc()], "m_score", rows=n)
    cur = current_customers(star)
    out = scored.join(cur, "customer_id", "left")
    return out.select(
        "customer_key", "customer_id", "customer_name", "country_name", "recency_days", "frequency", "monetary",
        "r_score", "f_score", "m_score",
        rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"))


def _reps(star: Star) -> DataFrame:
    return star.dim_sales_person.where(F.col("business_entity_id") != -1)


def rep_performance(star: Star, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Every rep but the unknown member: quota, revenue this year and all time, orders, margin ratio."""
    year = as_of.year
    f = fact_lines(star, "sales_person_key", measures=("line_total", "gross_margin", "order_date_key",
                                                      "sales_order_id", "sales_person_key"))
    per_rep = f.groupBy("sales_person_key").agg(
        F.sum(F.when((F.col("order_date_key") / 10000).cast("int") == year, F.col("line_total")))
        .cast(MONEY_SUM).alias("__ytd"),
        rev().alias("revenue_all"), orders().alias("__orders"), rev("gross_margin").alias("__margin"))
    out = _reps(star).join(per_rep, "sales_person_key", "left")
    return out.select(
        "sales_person_key", "business_entity_id", "territory_name", "sales_quota",
        F.coalesce("__ytd", F.lit(0).cast(MONEY_SUM)).alias("revenue_ytd"), "revenue_all",
        F.coalesce("__orders", F.lit(0).cast("long")).alias("orders"),
        ratio("__margin", "revenue_all").alias("margin_pct"))


def monthly_sales_trend(star: Star) -> DataFrame:
    """Monthly revenue, margin, distinct orders and distinct customer versions; empty months omitted."""
    f = fact_lines(star, "calendar_year", "calendar_month",
                   measures=("line_total", "gross_margin", "sales_order_id", "customer_key"))
    g = f.groupBy("calendar_year", "calendar_month").agg(
        rev().alias("revenue"), rev("gross_margin").alias("gross_margin"), orders().alias("order_count"),
        F.count_distinct("customer_key").cast("long").alias("customer_count"))
    return g.select("calendar_year", "calendar_month", month_label("calendar_year", "calendar_month")
                    .alias("month_label"), "revenue", "gross_margin", "order_count", "customer_count")


def revenue_by_year_region(star: Star) -> DataFrame:
    """Revenue by calendar year and region group."""
    f = fact_lines(star, "calendar_year", "region_group")
    return f.groupBy("calendar_year", "region_group").agg(rev().alias("revenue"))


def top_products_by_revenue(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` (product name, category) groups with the highest revenue, with units."""
    f = fact_lines(star, "product_name", "category_name", measures=("line_total", "order_quantity"))
    g = f.groupBy("product_name", "category_name").agg(
        rev().alias("revenue"), F.sum("order_quantity").cast("long").alias("units"))
    return g.orderBy(F.col("revenue").desc(), *nulls_first("product_name", "category_name")).limit(n)


def recent_monthly_trend(star: Star, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Monthly revenue and margin from 1 January of the year before ``as_of`` to the end of its year."""
    days = ((as_of.year - 1) * 10000 + 101, as_of.year * 10000 + 1231)
    f = fact_lines(star, "calendar_year", "calendar_month", measures=("line_total", "gross_margin"), days=days)
    return f.groupBy(month_label("calendar_year", "calendar_month").alias("month_label")).agg(
        rev().alias("revenue"), rev("gross_margin").alias("gross_margin"))


SPEND_TIERS = ((100000, "Platinum"), (25000, "Gold"), (5000, "Silver"))


def spend_tier(spend: Column, tiers: tuple = SPEND_TIERS, floor_name: str = "Bronze") -> Column:
    """First tier whose lower bound the spend reaches, else ``floor_name``."""
    expr = None
    for bound, name in tiers:
        expr = F.when(spend >= bound, name) if expr is None else expr.when(spend >= bound, name)
    return expr.otherwise(floor_name)


def customer_spend(star: Star) -> DataFrame:
    """Lifetime revenue per customer ID, all versions together."""
    per_version = by_customer(star, "customer_id", aggs={"revenue": rev()})
    return per_version.groupBy("customer_id").agg(F.sum("revenue").cast(MONEY_SUM).alias("spend"))


def spend_tiers(star: Star, tiers: tuple = SPEND_TIERS) -> DataFrame:
    """Customers and their revenue per lifetime-spend tier."""
    s = customer_spend(star).withColumn("spend_tier", spend_tier(F.col("spend"), tiers))
    return s.groupBy("spend_tier").agg(F.count(F.lit(1)).cast("long").alias("customers"),
                                       F.sum("spend").cast(MONEY_SUM).alias("tier_revenue"))


def quota_attainment(star: Star) -> DataFrame:
    """All-time revenue of each rep but the unknown member against its quota."""
    f = fact_lines(star, measures=("line_total", "sales_person_key"))
    per_rep = f.groupBy("sales_person_key").agg(rev().alias("revenue"))
    out = _reps(star).join(per_rep, "sales_person_key", "left")
    return out.select("business_entity_id", "territory_name", "sales_quota", "revenue",
                      ratio("revenue", "sales_quota").alias("attainment_pct"))


def category_contribution(star: Star) -> DataFrame:
    """Category revenue and its share of total revenue."""
    g = fact_lines(star, "category_name").groupBy("category_name").agg(rev().alias("revenue"))
    # one row per category: a single window partition stays small
    total = F.sum("revenue").over(Window.partitionBy())
    return g.select("category_name", "revenue", ratio(F.col("revenue"), total).alias("pct_of_total"))


def order_value_by_territory(star: Star) -> DataFrame:
    """Distinct orders, revenue and average order value by territory and region group."""
    f = fact_lines(star, "territory_name", "region_group", measures=("line_total", "sales_order_id"))
    g = f.groupBy("territory_name", "region_group").agg(orders().alias("order_count"), rev().alias("revenue"))
    return g.withColumn("avg_order_value", ratio("revenue", "order_count"))


def yearly_category_revenue(star: Star) -> DataFrame:
    f = fact_lines(star, "category_name", "calendar_year")
    return f.groupBy("category_name", F.col("calendar_year").alias("year")).agg(rev().alias("revenue"))


def category_yoy(star: Star) -> DataFrame:
    """Revenue per category and year beside the same category's revenue in exactly the year before.

    A NULL category never matches itself, so its prior year is always NULL.
    """
    cur = yearly_category_revenue(star)
    prior = cur.select(F.col("category_name").alias("__cat"), (F.col("year") + 1).alias("__year"),
                       F.col("revenue").alias("revenue_prior_year"))
    j = cur.join(prior, (F.col("category_name") == F.col("__cat")) & (F.col("year") == F.col("__year")), "left")
    growth = ratio(F.col("revenue") - F.col("revenue_prior_year"), F.col("revenue_prior_year"))
    return j.select("category_name", F.col("year").cast("int").alias("year"),
                    F.col("revenue").alias("revenue_current_year"), "revenue_prior_year",
                    growth.alias("yoy_growth_pct"))


def customer_years(star: Star) -> DataFrame:
    """Distinct (customer ID, calendar year) pairs with lines."""
    f = fact_lines(star, "calendar_year", measures=("customer_key",))
    per_key = f.select("customer_key", "calendar_year").distinct()
    dim = star.small("dim_customer", star.dim_customer.select("customer_key", "customer_id"))
    return per_key.join(dim, "customer_key").select("customer_id", "calendar_year").distinct()


def customer_retention(star: Star) -> DataFrame:
    """Per calendar year: buying customers and those of them who also buy the next year."""
    cy = customer_years(star)
    nxt = F.lead("calendar_year").over(Window.partitionBy("customer_id").orderBy("calendar_year"))
    flagged = cy.withColumn("__retained", nxt == F.col("calendar_year") + 1)
    g = flagged.groupBy(F.col("calendar_year").alias("cohort_year")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("__retained")).cast("long").alias("retained_customers"))
    return g.withColumn("retention_rate", ratio("retained_customers", "customers"))


def subcategory_margin(star: Star) -> DataFrame:
    """Revenue, gross margin and margin ratio by category and subcategory."""
    f = fact_lines(star, "category_name", "subcategory_name", measures=("line_total", "gross_margin"))
    g = f.groupBy("category_name", "subcategory_name").agg(rev().alias("revenue"),
                                                          rev("gross_margin").alias("gross_margin"))
    return g.withColumn("margin_pct", ratio("gross_margin", "revenue"))


def register_views(star: Star, segments: DataFrame) -> dict[str, str]:
    """Expose the star and the five analytical views to SQL users of the session.

    Returns each analytical view's name with that of its revenue column. ``segments`` is the stored result of
    ``customer_rfm``. No view is computed here: Catalyst plans each SQL query together with the plan of the view.
    """
    tables = {"fact_sales": star.fact, "dim_date": star.dim_date, "dim_customer": star.dim_customer,
              "dim_product": star.dim_product, "dim_territory": star.dim_territory, "dim_sales_person": star.dim_sales_person}
    views = {
        "vw_SalesByRegion": (sales_by_region(star), "revenue"),
        "vw_TopProducts": (top_products(star), "revenue"),
        "vw_CustomerSegmentation": (segments, "monetary"),
        "vw_SalesRepPerformance": (rep_performance(star), "revenue_all"),
        "vw_MonthlySalesTrend": (monthly_sales_trend(star), "revenue"),
    }
    for name, df in {**tables, **{name: df for name, (df, _) in views.items()}}.items():
        df.createOrReplaceTempView(name)
    return {name: revenue for name, (_, revenue) in views.items()}
