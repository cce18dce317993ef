"""Measures at any grain, hierarchy rollups, KPIs and the cube's named calculations.

The sales measures are named aggregate expressions over fact lines
(:mod:`salesmart.functions.measures`); every query here is an ordinary
grouped aggregation, rollup or window over the gold star.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.functions.scalar import MONEY_SUM, ratio
from salesmart.operators.rollup import rollup_levels
from salesmart.plans.analytics import by_customer, rev
from salesmart.plans.star import DATE_ATTRS, Star, fact_in_days, fact_lines

MARGIN_GOAL = 0.30
MARGIN_WARNING = 0.20
TARGET_WARNING = 0.9


def evaluate(star: Star, names: list[str], by: list[str], days: tuple = (None, None),
             where: Column | None = None, slicers: tuple[str, ...] = ()) -> DataFrame:
    """The named measures, grouped by dimension attributes ``by`` (none for one total row).

    ``where`` is a filter over dimension attributes (for example a category or
    a region group); attributes it uses that are not in ``by`` go in
    ``slicers``. ``days`` bounds the order day key.
    """
    base = fact_lines(star, *by, *slicers, measures=M.FACT_COLUMNS, days=days)
    if where is not None:
        base = base.where(where)
    base_aggs = M.base_aggregates(names)
    g = base.groupBy(*by).agg(*[e.alias(n) for n, e in base_aggs.items()])
    return g.select(*by, *[M.finish(n).alias(n) for n in names])


MEASURE_GRID = ["total_revenue", "total_cost", "gross_margin", "gross_margin_pct", "order_count",
                "avg_order_value", "customer_count", "revenue_per_customer", "units_sold", "margin_per_unit"]


def measure_grid(star: Star) -> DataFrame:
    """The named sales measures by calendar year and region group."""
    return evaluate(star, MEASURE_GRID, ["calendar_year", "region_group"])


def rollup_sums() -> dict[str, Column]:
    return {
        "revenue": F.sum("line_total").cast(MONEY_SUM),
        "units_sold": F.sum("order_quantity").cast("long"),
        "gross_margin": F.sum("gross_margin").cast(MONEY_SUM),
    }


def order_totals(star: Star, key: str) -> DataFrame:
    """Sums and the number of orders by a fact key that all lines of an order share (day, customer version, territory).

    Each order counts under one key only, so these counts add up to those of any
    subtotal. An order's lines meet first, so a key with very many orders is spread over tasks.
    """
    lines = fact_lines(star, measures=(key, "sales_order_id", "line_total", "order_quantity", "gross_margin"))
    per_order = lines.groupBy(key, "sales_order_id").agg(*[e.alias(n) for n, e in rollup_sums().items()])
    return per_order.groupBy(key).agg(*[F.sum(n).cast(per_order.schema[n].dataType).alias(n) for n in rollup_sums()],
                                      F.count("sales_order_id").alias("order_count"))


def _rollup_orders(totals: DataFrame, levels: list[str]) -> DataFrame:
    sums = {n: F.sum(n).cast(totals.schema[n].dataType) for n in (*rollup_sums(), "order_count")}
    return rollup_levels(totals, levels, sums)


def calendar_rollup(star: Star) -> DataFrame:
    """Revenue, units, margin and distinct orders at year, quarter, month and day, with subtotals."""
    levels = ["calendar_year", "calendar_quarter", "calendar_month", "full_date"]
    totals = order_totals(star, "order_date_key")
    return _rollup_orders(totals.withColumns({a: DATE_ATTRS[a]("order_date_key") for a in levels}), levels)


def product_rollup(star: Star) -> DataFrame:
    """Revenue, units, margin and distinct orders at category, subcategory and product name, with subtotals."""
    lines = fact_lines(star, "category_name", "subcategory_name", "product_name",
                       measures=("line_total", "order_quantity", "gross_margin", "sales_order_id"))
    return rollup_levels(lines, ["category_name", "subcategory_name", "product_name"], rollup_sums(),
                         {"order_count": "sales_order_id"})


def customer_geo_rollup(star: Star) -> DataFrame:
    """Measures by country, territory and customer as of each order (the version's attributes), with subtotals.

    Version attributes are joined to one row per customer version, not to lines or orders.
    """
    levels = ["country_name", "territory_name", "customer_id"]
    dim = star.small("dim_customer", star.dim_customer.select("customer_key", *levels))
    return _rollup_orders(order_totals(star, "customer_key").join(dim, "customer_key"), levels)


def territory_rollup(star: Star) -> DataFrame:
    """Measures by region group, country and territory of the order's territory, with subtotals."""
    levels = ["region_group", "country_name", "territory_name"]
    dim = star.small("dim_territory", star.dim_territory.select("territory_key", *levels))
    return _rollup_orders(order_totals(star, "territory_key").join(dim, "territory_key"), levels)


def kpi_status(value: Column, goal: Column, warning: float) -> Column:
    """1 at or above the goal, 0 at or above ``warning`` times the goal, exactly, else -1; NULL without a goal."""
    return (F.when(goal.isNull() | value.isNull(), F.lit(None))
            .when(value >= goal, 1).when(value >= goal * F.lit(warning).cast("decimal(10,4)"), 0).otherwise(-1)).cast("int")


def revenue_target_kpi(star: Star) -> DataFrame:
    """Yearly revenue of each rep against its quota, with status and trend against the prior year.

    The goal is the rep's quota, taken once from the rep dimension and never
    summed over fact rows.
    """
    f = fact_lines(star, "calendar_year", "business_entity_id")
    f = f.where(F.col("business_entity_id") != -1)
    per_year = f.groupBy("business_entity_id", "calendar_year").agg(rev().alias("revenue"))
    prior = per_year.select(F.col("business_entity_id").alias("__rep"), (F.col("calendar_year") + 1).alias("__y"),
                            F.col("revenue").alias("prior_revenue"))
    goals = star.dim_sales_person.select(F.col("business_entity_id").alias("__goal_rep"),
                                         F.col("sales_quota").alias("goal"))
    j = (per_year
         .join(prior, (F.col("business_entity_id") == F.col("__rep")) & (F.col("calendar_year") == F.col("__y")),
               "left")
         .join(star.small("dim_sales_person", goals), F.col("business_entity_id") == F.col("__goal_rep"), "left"))
    return j.select(
        "business_entity_id", "calendar_year", "revenue", "goal",
        kpi_status(F.col("revenue"), F.col("goal"), TARGET_WARNING).alias("status"), "prior_revenue",
        F.signum(F.col("revenue") - F.col("prior_revenue")).cast("int").alias("trend"))


def _ratio_at_least(num: Column, den: Column, bound: float) -> Column:
    """Exact ``num / den >= bound`` on decimals, for a non-zero ``den``."""
    b = F.lit(bound).cast("decimal(10,4)")
    return F.when(den > 0, num >= den * b).otherwise(num <= den * b)


def _margin_status(margin: str, revenue: str) -> Column:
    """1 for a margin ratio of at least 30%, 0 for one of at least 20%, else -1; NULL without revenue."""
    return (F.when(F.col(revenue) == 0, F.lit(None))
            .when(_ratio_at_least(F.col(margin), F.col(revenue), MARGIN_GOAL), 1)
            .when(_ratio_at_least(F.col(margin), F.col(revenue), MARGIN_WARNING), 0)
            .otherwise(-1)).cast("int")


def margin_kpi(star: Star) -> DataFrame:
    """Gross margin ratio per category against a fixed 30% goal, with a three-state status.

    The thresholds are compared exactly on the decimal sums, so a ratio of
    exactly 0.30 or 0.20 takes the higher status.
    """
    f = fact_lines(star, "category_name", measures=("line_total", "gross_margin"))
    g = f.groupBy("category_name").agg(rev().alias("revenue"), rev("gross_margin").alias("__margin"))
    return g.select("category_name", "revenue", ratio("__margin", "revenue").alias("margin_pct"),
                    F.lit(MARGIN_GOAL).alias("goal"), _margin_status("__margin", "revenue").alias("status"))


def kpi_scorecard(star: Star) -> DataFrame:
    """Revenue against quota and margin against 30%, for the company and each rep territory, by year and quarter.

    Lines are summed by rep and quarter once; all levels and periods come from these sums. Quotas are summed over
    the reps of a territory, each once. A quarter has its year's quota.
    """
    f = fact_lines(star, "calendar_year", "calendar_quarter", measures=("line_total", "gross_margin", "sales_person_key"))
    per_rep = f.groupBy("sales_person_key", "calendar_year", "calendar_quarter").agg(
        F.sum("line_total").alias("revenue"), F.sum("gross_margin").alias("margin"))
    reps = star.dim_sales_person.select("sales_person_key", "territory_name", "sales_quota")
    periods = per_rep.join(star.small("dim_sales_person", reps.drop("sales_quota")), "sales_person_key").groupingSets(
        [["calendar_year"], ["calendar_year", "calendar_quarter"], ["territory_name", "calendar_year"],
         ["territory_name", "calendar_year", "calendar_quarter"]],
        "territory_name", "calendar_year", "calendar_quarter").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("margin").cast(MONEY_SUM).alias("margin"),
        (1 - F.grouping("territory_name")).cast("int").alias("level"))
    quotas = reps.groupingSets([[], ["territory_name"]], "territory_name").agg(
        F.sum("sales_quota").cast(MONEY_SUM).alias("quota_total"), (1 - F.grouping("territory_name")).cast("int").alias("of_level"))
    same = (F.col("level") == F.col("of_level")) & F.col("territory_name").eqNullSafe(F.col("member"))
    table = periods.join(star.small("dim_sales_person", quotas.withColumnRenamed("territory_name", "member")), same, "left")
    year_before = (Window.partitionBy("level", "territory_name", "calendar_quarter").orderBy("calendar_year")
                   .rangeBetween(-1, -1))
    trend = F.signum(F.col("revenue") - F.max("revenue").over(year_before)).cast("int")
    return table.select(
        "level", "territory_name", F.col("calendar_year").cast("int").alias("calendar_year"),
        F.col("calendar_quarter").cast("int").alias("calendar_quarter"), "revenue", "quota_total",
        kpi_status(F.col("revenue"), F.col("quota_total"), TARGET_WARNING).alias("target_status"), trend.alias("trend"),
        ratio("margin", "revenue").alias("margin_pct"), _margin_status("margin", "revenue").alias("margin_status"))


def year_vs_prior(star: Star, year: int = 2024) -> DataFrame:
    """One row: revenue of ``year`` and of the year before; 0 for a year without lines."""
    f = fact_in_days(star, (year - 1) * 10000 + 101, year * 10000 + 1231)
    y = (F.col("order_date_key") / 10000).cast("int")
    zero = F.lit(0).cast(MONEY_SUM)
    return f.agg(
        F.coalesce(F.sum(F.when(y == year, F.col("line_total"))).cast(MONEY_SUM), zero).alias("revenue"),
        F.coalesce(F.sum(F.when(y == year - 1, F.col("line_total"))).cast(MONEY_SUM), zero).alias("prior_revenue"),
    ).select(F.lit(year).alias("year"), "revenue", "prior_revenue")


def top_products_in_quarter(star: Star, year: int = 2024, quarter: int = 4, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue in one calendar quarter."""
    first = year * 10000 + (3 * quarter - 2) * 100 + 1
    last = year * 10000 + (3 * quarter) * 100 + 31
    f = fact_lines(star, "product_name", days=(first, last))
    g = f.groupBy("product_name").agg(rev().alias("revenue"))
    return g.orderBy(F.col("revenue").desc(), F.col("product_name").asc_nulls_first()).limit(n)


def territory_share_of_group(star: Star) -> DataFrame:
    """Territory revenue as a share of its region group's revenue."""
    f = fact_lines(star, "region_group", "territory_name")
    g = f.groupBy("region_group", "territory_name").agg(rev().alias("revenue"))
    group_total = F.sum("revenue").over(Window.partitionBy("region_group"))
    return g.withColumn("share_of_group", ratio(F.col("revenue"), group_total))


def running_revenue_ytd(star: Star, year: int = 2024) -> DataFrame:
    """Twelve rows: each month's revenue of ``year`` (0 when none) and its running year-to-date total."""
    f = fact_lines(star, "calendar_month", days=(year * 10000 + 101, year * 10000 + 1231))
    monthly = f.groupBy("calendar_month").agg(rev().alias("__rev"))
    spine = star.fact.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("calendar_month"))
    # at most twelve monthly rows
    m = spine.join(F.broadcast(monthly), "calendar_month", "left").select(
        "calendar_month", F.coalesce("__rev", F.lit(0).cast(MONEY_SUM)).alias("revenue"))
    # twelve rows
    ytd = F.sum("revenue").over(Window.orderBy("calendar_month").rowsBetween(Window.unboundedPreceding, 0))
    return m.select("calendar_month", "revenue", ytd.cast(MONEY_SUM).alias("ytd_revenue"))


def customers_over_threshold(star: Star, threshold: float = 10000) -> DataFrame:
    """One row: customer names (of the versions bought under) whose revenue is strictly above ``threshold``."""
    per_version = by_customer(star, "customer_name", aggs={"revenue": rev()})
    per_name = per_version.groupBy("customer_name").agg(F.sum("revenue").alias("revenue"))
    return per_name.agg(F.count_if(F.col("revenue") > F.lit(threshold).cast(MONEY_SUM)).cast("long").alias("customers"))


DEFAULT_GRANTS = (("analyst_a", "Boreal"), ("analyst_a", "Orient"), ("analyst_b", "Meridian"))


def region_row_filter(star: Star, grants: DataFrame, user: str) -> DataFrame:
    """Fact lines whose territory's region group is granted to ``user``.

    ``grants`` has columns ``user`` and ``region_group``; matching is exact.
    This is a row filter for reporting, not a security boundary.
    """
    g = grants.where(F.col("user") == user).select(F.col("region_group").alias("__granted")).distinct()
    f = fact_lines(star, "region_group", measures=("sales_order_detail_id", "line_total"))
    # the region groups granted to one user: at most the number of region groups
    return f.join(F.broadcast(g), F.col("region_group") == F.col("__granted"), "left_semi").select(
        "sales_order_detail_id", "region_group", "line_total")


def top_product_flag(star: Star, top: int = 10) -> DataFrame:
    """Product names ranked by revenue (ties share a rank) and flagged 'Top 10' or 'Other'."""
    g = fact_lines(star, "product_name").groupBy("product_name").agg(rev().alias("revenue"))
    # one row per product name of the product reference table
    r = F.rank().over(Window.orderBy(F.col("revenue").desc()))
    ranked = g.withColumn("revenue_rank", r.cast("int"))
    return ranked.withColumn("flag", F.when(F.col("revenue_rank") <= top, "Top 10").otherwise("Other"))


def executive_kpis(star: Star) -> DataFrame:
    """One row: total revenue, margin ratio, distinct orders and distinct customer versions."""
    return evaluate(star, ["total_revenue", "gross_margin_pct", "order_count", "customer_count"], [])


def approx_monthly_customers(star: Star, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customer IDs per month, with a HyperLogLog++ sketch.

    The fact stores each line's customer ID, so one scan fills the sketches
    and only these are shuffled.
    """
    f = fact_lines(star, "calendar_year", "calendar_month", measures=("customer_id",))
    return f.groupBy("calendar_year", "calendar_month").agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("approx_customers"))


def time_measures(star: Star, by: list[str] | None = None, where: Column | None = None,
                  years: tuple[int, int] | None = None) -> DataFrame:
    """Monthly revenue with year-to-date, same month a year earlier, prior YTD and growth, per member of ``by``.

    Filters on dimension attributes (``where``) apply first. Each member gets
    every month from its first to its last year with lines, so empty months
    still carry a YTD and a prior-year value; months are matched by (year,
    month). The year range ``years`` applies last, after the prior-year
    values are computed. Growth is (revenue - prior) / prior, 0 without a
    prior value.
    """
    by = list(by or [])
    f = fact_lines(star, "calendar_year", "calendar_month", *by)
    if where is not None:
        f = f.where(where)
    monthly = f.groupBy(*by, "calendar_year", "calendar_month").agg(rev().alias("__rev"))
    span = monthly.groupBy(*by).agg(F.min("calendar_year").alias("__lo"), F.max("calendar_year").alias("__hi"))
    grid = (span.select(*by, F.explode(F.sequence("__lo", "__hi")).alias("calendar_year"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("calendar_month")))
    cols = by + ["calendar_year", "calendar_month"]
    right = monthly.select(*[F.col(c).alias(f"__m_{c}") for c in cols], "__rev")
    keys = [F.col(c).eqNullSafe(F.col(f"__m_{c}")) for c in cols]
    dense = grid.join(right, keys, "left").select(
        *cols, F.coalesce(F.col("__rev"), F.lit(0).cast(MONEY_SUM)).alias("revenue"))
    in_year = Window.partitionBy(*by, "calendar_year").orderBy("calendar_month").rowsBetween(
        Window.unboundedPreceding, 0)
    dense = dense.withColumn("ytd_revenue", F.sum("revenue").over(in_year).cast(MONEY_SUM))
    same_month = Window.partitionBy(*by, "calendar_month").orderBy("calendar_year")
    zero = F.lit(0).cast(MONEY_SUM)
    out = dense.select(
        *by, "calendar_year", "calendar_month", "revenue", "ytd_revenue",
        F.coalesce(F.lag("revenue").over(same_month), zero).alias("pytd_revenue"),
        F.coalesce(F.lag("ytd_revenue").over(same_month), zero).alias("prior_ytd_revenue"))
    out = out.withColumn("revenue_growth_pct",
                         ratio(F.col("revenue") - F.col("pytd_revenue"), F.col("pytd_revenue"), on_zero=0.0))
    if years is not None:
        out = out.where(F.col("calendar_year").between(*years))
    return out


def sales_quota_total(star: Star, by: list[str] | None = None) -> DataFrame:
    """Sum of rep quotas per rep attribute group, counted once per rep and never per fact row."""
    reps = star.dim_sales_person.where(F.col("business_entity_id") != -1)
    return reps.groupBy(*(by or [])).agg(F.sum("sales_quota").cast(MONEY_SUM).alias("sales_quota_total"))


def customers_by_span(summary: DataFrame) -> DataFrame:
    """Estimated distinct customers of every span of years, in all (level 0) and by category (level 1).

    Only the stored summary is read. Each of its rows joins the spans that its year lies in, and the customer
    sketches of a span are united, so a customer found in several years or categories counts once.
    """
    cells = summary.select("calendar_year", "category_name", "customer_sketch",
                           summary.agg(F.min("calendar_year")).scalar().alias("from_year"),
                           summary.agg(F.max("calendar_year")).scalar().alias("to_year"))
    for name, span in (("first_year", F.sequence("from_year", "calendar_year")), ("last_year", F.sequence("calendar_year", "to_year"))):
        sold = summary.select(F.col("calendar_year").alias(name)).distinct()
        cells = cells.withColumn(name, F.explode(span)).join(sold, name, "left_semi")
    united = F.hll_union_agg("customer_sketch").alias("customer_sketch")
    by_category = cells.groupBy("first_year", "last_year", "category_name").agg(united)
    overall = by_category.groupBy("first_year", "last_year").agg(united)
    estimate = F.hll_sketch_estimate("customer_sketch").cast("double").alias("approx_customers")
    span = [F.col(c).cast("int").alias(c) for c in ("first_year", "last_year")]
    return overall.select(*span, F.lit(0).alias("level"), F.lit(None).cast("string").alias("category_name"), estimate).union(
        by_category.select(*span, F.lit(1).alias("level"), "category_name", estimate))


def roll_up_summary(summary: DataFrame, by: list[str]) -> DataFrame:
    """Additive measures of the stored year-by-category summary, re-aggregated to coarser ``by`` columns.

    Reading the summary instead of the fact touches one row per year and
    category. Distinct counts (``order_count``) are not additive across
    cells and are left out; they need the fact.
    """
    return summary.groupBy(*by).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("total_cost").cast(MONEY_SUM).alias("total_cost"),
        F.sum("gross_margin").cast(MONEY_SUM).alias("gross_margin"),
        F.sum("units_sold").cast("long").alias("units_sold"), F.sum("line_count").cast("long").alias("line_count"))
