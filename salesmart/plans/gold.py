"""Gold layer: calendar, four dimensions with unknown members, and the sales fact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import measures
from salesmart.functions.scalar import MONEY, MONEY_SUM, date_key, full_name, key_year
from salesmart.operators.joins import hot_keys, lookup_or_unknown, point_in_time_join, sized_broadcast
from salesmart.operators.ranking import assign_keys

CALENDAR_START = 2010
CALENDAR_END = 2030
# Customer sketches have 2^14 registers (16 KB at most): united ones are off by about 0.8%.
SKETCH_BITS = 14


def calendar(spark: SparkSession, start_year: int = CALENDAR_START, end_year: int = CALENDAR_END,
             existing: DataFrame | None = None) -> DataFrame:
    """One row per day of ``start_year``..``end_year``; with ``existing``, only missing days are added.

    Weeks are ISO weeks, day of week runs Monday = 1 to Sunday = 7, names are
    English. No day is a holiday.
    """
    first = dt.date(start_year, 1, 1)
    days = (dt.date(end_year, 12, 31) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    cal = spark.range(days).select(d.alias("full_date")).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.col("full_date").alias("date"),
        F.year("full_date").cast("smallint").alias("calendar_year"),
        F.quarter("full_date").cast("smallint").alias("calendar_quarter"),
        F.month("full_date").cast("smallint").alias("calendar_month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").cast("smallint").alias("week_of_year"),
        F.dayofmonth("full_date").cast("smallint").alias("day_of_month"),
        (F.weekday("full_date") + 1).cast("smallint").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        (F.weekday("full_date") >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )
    if existing is None:
        return cal
    missing = cal.join(existing.select("date_key"), "date_key", "left_anti")
    return existing.select(*cal.columns).unionByName(missing)


def _keyed(df: DataFrame, order: list[str], key: str, rows: int | None) -> DataFrame:
    ranked = assign_keys(df, [F.col(c).asc_nulls_first() for c in order], "__k", rows)
    return ranked.select(F.col("__k").cast("int").alias(key), *df.columns)


def dim_territory(territory: DataFrame, countries: DataFrame, rows: dict[str, int] | None = None) -> DataFrame:
    """Unknown member (-1) first, then every silver territory with its country name."""
    k = countries.distinct().select(F.col("country_region_code").alias("__code"), F.col("name").alias("country_name"))
    rows = rows or {}
    known = territory.join(sized_broadcast(k, rows.get("country_region")), F.col("country_region_code") == F.col("__code"), "left").select(
        "territory_id", "territory_name", "country_region_code", "country_name", "region_group")
    spark = territory.sparkSession
    unknown = spark.createDataFrame(
        [(-1, "Unknown", "UNK", "Unknown", "Unknown")],
        "territory_id bigint, territory_name string, country_region_code string, country_name string, "
        "region_group string")
    n = rows.get("territory")
    return _keyed(unknown.unionByName(known), ["territory_id"], "territory_key", None if n is None else n + 1)


def dim_sales_person(reps: DataFrame, employees: DataFrame, territories: DataFrame,
                     rows: dict[str, int] | None = None) -> DataFrame:
    """Unknown member (-1) first, then every silver rep with hire date and territory name."""
    e = employees.select(F.col("business_entity_id").alias("__emp"), "hire_date").distinct()
    t = territories.select(F.col("territory_id").alias("__terr"), F.col("name").alias("territory_name")).distinct()
    rows = rows or {}
    known = (reps
             .join(sized_broadcast(e, rows.get("employee")), F.col("business_entity_id") == F.col("__emp"), "left")
             .join(sized_broadcast(t, rows.get("sales_territory")), F.col("territory_id") == F.col("__terr"), "left")
             .select("business_entity_id", "sales_quota", "bonus", "commission_pct", "hire_date", "territory_id",
                     "territory_name"))
    spark = reps.sparkSession
    unknown = spark.createDataFrame(
        [(-1, None, Decimal(0), Decimal(0), None, None, "Unknown / Not assigned")],
        "business_entity_id bigint, sales_quota decimal(19,4), bonus decimal(19,4), commission_pct decimal(10,4), "
        "hire_date date, territory_id bigint, territory_name string")
    n = rows.get("sales_person")
    return _keyed(unknown.unionByName(known), ["business_entity_id"], "sales_person_key",
                  None if n is None else n + 1)


def dim_product(products: DataFrame, rows: dict[str, int] | None = None) -> DataFrame:
    """Current silver products; products keep no history, so every row is current."""
    p = products.select(
        "product_id", "product_name", "product_number", "color", "product_category_id", "category_name",
        "product_subcategory_id", "subcategory_name", "list_price", "standard_cost", "valid_from", "valid_to",
        F.lit(True).alias("is_current"))
    return _keyed(p, ["product_id"], "product_key", (rows or {}).get("product"))


def dim_customer(history: DataFrame, territories: DataFrame, rows: dict[str, int] | None = None) -> DataFrame:
    """One row per customer version with its trimmed full name and its territory's current name."""
    t = territories.select(F.col("territory_id").alias("__terr"), F.col("name").alias("territory_name")).distinct()
    rows = rows or {}
    c = history.join(sized_broadcast(t, rows.get("sales_territory")), F.col("territory_id") == F.col("__terr"), "left").select(
        "customer_id", "account_number", "person_type", full_name("first_name", "last_name").alias("customer_name"),
        "email_promotion", "territory_id", "territory_name", "country_region_code", "country_name",
        "silver_customer_sk", "valid_from", "valid_to", F.col("is_active").alias("is_current"))
    return _keyed(c, ["customer_id", "valid_from", "silver_customer_sk"], "customer_key", rows.get("customer"))


def resolve_lines(lines: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame,
                  territories: DataFrame, reps: DataFrame, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Silver lines with their five dimension keys; lines without a day, customer version or product drop out.

    The calendar, products, territories and reps are small reference
    dimensions and are broadcast after a size check. Customers grow with the
    data, so the point-in-time join is shuffled by customer ID, with the
    busiest customers split off to a broadcast join.
    """
    rows = dim_rows or {}
    l = lines.select(
        "sales_order_detail_id", "sales_order_id", "customer_id", "product_id", "territory_id", "sales_person_id",
        F.to_date("order_date").alias("__day"), "order_qty", "unit_price", "unit_price_discount", "line_total",
        "allocated_tax_amt", "allocated_freight")
    l = l.withColumn("order_date_key", date_key("__day"))
    l = l.join(sized_broadcast(dates.select(F.col("date_key").alias("order_date_key")), rows.get("dim_date")),
               "order_date_key", "left_semi")
    p = products.select(F.col("product_id").alias("__prod"), "product_key", "standard_cost")
    l = l.join(sized_broadcast(p, rows.get("dim_product")), F.col("product_id") == F.col("__prod"), "inner")
    l = lookup_or_unknown(l, territories, "territory_id", "territory_id", "territory_key", "territory_key",
                          dim_rows=rows.get("dim_territory"))
    l = lookup_or_unknown(l, reps, "sales_person_id", "business_entity_id", "sales_person_key",
                          "sales_person_key", dim_rows=rows.get("dim_sales_person"))
    versions = customers.select("customer_id", "customer_key", "valid_from", "valid_to")
    total = rows.get("sales_order")
    hot = hot_keys(lines.select("customer_id"), "customer_id", total) if total else []
    return point_in_time_join(l, versions, "customer_id", "__day", hot=hot)


def fact_sales(lines: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame,
               territories: DataFrame, reps: DataFrame, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """One fact row per resolved order line, with today's product cost and the gross margin.

    The customer ID is stored beside the key of the customer's version, so customers are counted without a join.
    """
    r = resolve_lines(lines, dates, customers, products, territories, reps, dim_rows)
    return r.select(
        "sales_order_detail_id", "sales_order_id", "order_date_key",
        F.col("customer_key").cast("int").alias("customer_key"), F.col("product_key").cast("int").alias("product_key"),
        "territory_key", "sales_person_key",
        F.col("order_qty").cast("int").alias("order_quantity"), "unit_price", "unit_price_discount", "line_total",
        "standard_cost", F.col("allocated_tax_amt").alias("tax_amt"), F.col("allocated_freight").alias("freight"),
        (F.col("line_total") - F.col("standard_cost") * F.col("order_qty")).cast(MONEY).alias("gross_margin"),
        "customer_id",
    )


def summary_year_category(fact: DataFrame, products: DataFrame, dim_rows: dict[str, int] | None = None) -> DataFrame:
    """Year-by-category aggregate of the fact, with a sketch of the customers behind each row.

    Sums and counts of lines may be added up further, and the sketches united; ``order_count`` may not, as
    an order can have lines of several categories. Lines are first reduced to one row per order and
    category, so that orders are counted, and their customers sketched, without a distinct aggregate.
    """
    p = products.select("product_key", "category_name")
    lines = fact.join(sized_broadcast(p, (dim_rows or {}).get("dim_product")), "product_key")
    orders = lines.groupBy(key_year("order_date_key").alias("calendar_year"), "category_name", "sales_order_id").agg(
        F.sum("line_total").alias("revenue"), F.sum(measures.line_cost()).alias("total_cost"),
        F.sum("gross_margin").alias("gross_margin"), F.sum("order_quantity").alias("units_sold"),
        F.count(F.lit(1)).alias("line_count"), F.min("customer_id").alias("customer_id"))
    return orders.groupBy("calendar_year", "category_name").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("total_cost").cast(MONEY_SUM).alias("total_cost"),
        F.sum("gross_margin").cast(MONEY_SUM).alias("gross_margin"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.count(F.lit(1)).cast("long").alias("order_count"),
        F.sum("line_count").cast("long").alias("line_count"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customer_sketch"))


def year_fingerprints(fact: DataFrame, year: str) -> dict[int, tuple[int, Decimal]]:
    """Lines and a sum of row hashes for each ``year`` of the fact: equal for the same lines in any order."""
    columns = sorted(fact.columns)
    row = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    found = fact.groupBy(year).agg(F.count(F.lit(1)).alias("lines"), F.sum(row.cast("decimal(20,0)")).alias("hashes"))
    return {r[year]: (r["lines"], r["hashes"]) for r in found.collect()}  # one row per calendar year
