"""Silver layer: conformed territories, reps, products, order lines and customer history.

Every function takes landed (bronze) DataFrames and returns the silver
DataFrame; writing and publishing is done by :mod:`salesmart.plans.pipeline`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.scalar import OPEN_END, attribute_hash, ntz, prorate
from salesmart.operators.history import apply_extracts
from salesmart.operators.joins import left_join_skip_nulls, sized_broadcast

DEFAULT_AS_OF = dt.date(2025, 1, 1)
HISTORY_START = dt.date(2000, 1, 1)


def _audit(df: DataFrame, load_time: dt.datetime, as_of: dt.date) -> DataFrame:
    return df.select(
        "*",
        ntz(load_time).alias("silver_load_date"),
        F.lit(True).alias("is_active"),
        F.lit(as_of).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
    )


def silver_territory(territory: DataFrame, load_time: dt.datetime, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per territory with names copied verbatim; cost columns are dropped."""
    t = territory.distinct().select(
        "territory_id", F.col("name").alias("territory_name"), "country_region_code",
        F.col("`group`").alias("region_group"), "sales_ytd", "sales_last_year")
    return _audit(t, load_time, as_of)


def silver_sales_person(reps: DataFrame, load_time: dt.datetime, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per rep; a NULL quota stays NULL and a zero quota stays 0."""
    r = reps.distinct().select(
        "business_entity_id", "territory_id", "sales_quota", "bonus", "commission_pct", "sales_ytd",
        "sales_last_year")
    return _audit(r, load_time, as_of)


def silver_product(product: DataFrame, subcategory: DataFrame, category: DataFrame, load_time: dt.datetime,
                   as_of: dt.date = DEFAULT_AS_OF, rows: dict[str, int] | None = None) -> DataFrame:
    """Products flattened with their subcategory and category; uncategorised products are kept."""
    sub = subcategory.distinct().select(
        F.col("product_subcategory_id").alias("__sub_id"), F.col("product_category_id").alias("__cat_ref"),
        F.col("name").alias("subcategory_name"))
    cat = category.distinct().select(
        F.col("product_category_id").alias("__cat_id"), F.col("name").alias("category_name"))
    rows = rows or {}
    p = (product.distinct()
         .join(sized_broadcast(sub, rows.get("product_subcategory")),
               F.col("product_subcategory_id") == F.col("__sub_id"), "left")
         .join(sized_broadcast(cat, rows.get("product_category")), F.col("__cat_ref") == F.col("__cat_id"), "left"))
    out = p.select(
        "product_id", F.col("name").alias("product_name"), "product_number", "color", "standard_cost",
        "list_price", "product_subcategory_id",
        F.when(F.col("__sub_id").isNotNull(), F.col("subcategory_name")).alias("subcategory_name"),
        F.col("__cat_id").alias("product_category_id"), "category_name",
        F.to_date("sell_start_date").alias("sell_start_date"), F.to_date("sell_end_date").alias("sell_end_date"),
        "finished_goods_flag")
    return _audit(out, load_time, as_of)


SALES_ORDER_COLUMNS = [
    "sales_order_id", "sales_order_detail_id", "order_date", "due_date", "ship_date", "status",
    "online_order_flag", "customer_id", "sales_person_id", "territory_id", "bill_to_address_id",
    "ship_to_address_id", "product_id", "special_offer_id", "order_qty", "unit_price", "unit_price_discount",
    "line_total", "header_sub_total", "header_tax_amt", "header_freight", "allocated_tax_amt",
    "allocated_freight", "carrier_tracking_number", "currency_rate_id", "modified_date",
]


# Copies of one row up to which repeats are collapsed after the shuffle by order ID instead of before it.
FEW_COPIES = 1000


def order_lines(header: DataFrame, detail: DataFrame, most_copies: int | None = None) -> DataFrame:
    """Distinct lines joined to their distinct header, with tax and freight allocated.

    Repeats count once; lines without a header are dropped. Only the columns
    that lines carry are read and compared, so comments and GUIDs are never
    shuffled; rows that differ in those alone are found by the key check of the
    landed tables. Both sides are shuffled by order ID once: the join and the
    per-order window share that partitioning. An order's lines are bounded in
    number, so the window never holds a hot group.

    ``most_copies`` is the highest number of rows that share a key, as the key
    check of the landed tables found it. When it is low, repeats are collapsed
    in that same partitioning. When it is high or not known, an aggregation
    combines them map-side before a shuffle of its own, so even a huge group
    of identical rows never reaches one task whole.
    """
    few = most_copies is not None and most_copies <= FEW_COPIES

    def collapsed(rows: DataFrame, order_id: str) -> DataFrame:
        return (rows.repartition(order_id) if few else rows).distinct()

    h = collapsed(header.select(
        F.col("sales_order_id").alias("__order_id"), "order_date", "due_date", "ship_date", "status",
        "online_order_flag", "customer_id", "sales_person_id", "territory_id", "bill_to_address_id",
        "ship_to_address_id", F.col("sub_total").alias("header_sub_total"),
        F.col("tax_amt").alias("header_tax_amt"), F.col("freight").alias("header_freight"), "currency_rate_id"), "__order_id")
    d = collapsed(detail.select(
        "sales_order_id", "sales_order_detail_id", "carrier_tracking_number", "order_qty", "product_id",
        "special_offer_id", "unit_price", "unit_price_discount", "line_total", "modified_date"), "sales_order_id")
    lines = d.join(h, F.col("sales_order_id") == F.col("__order_id"), "inner").drop("__order_id")
    order_total = F.sum("line_total").over(Window.partitionBy("sales_order_id"))
    lines = lines.withColumn("__order_total", order_total)
    return lines.select(
        *[c for c in SALES_ORDER_COLUMNS if c not in ("allocated_tax_amt", "allocated_freight")],
        prorate("header_tax_amt", "line_total", "__order_total").alias("allocated_tax_amt"),
        prorate("header_freight", "line_total", "__order_total").alias("allocated_freight"),
    ).select(*SALES_ORDER_COLUMNS)


def silver_sales_order(header: DataFrame, detail: DataFrame, load_time: dt.datetime,
                       as_of: dt.date = DEFAULT_AS_OF, most_copies: int | None = None) -> DataFrame:
    """Order lines with header columns and pro-rata tax and freight, plus audit columns."""
    return _audit(order_lines(header, detail, most_copies), load_time, as_of)


STAGE_COLUMNS = [
    "customer_id", "person_id", "store_id", "territory_id", "account_number", "person_type", "title",
    "first_name", "middle_name", "last_name", "suffix", "email_promotion", "country_region_code",
    "country_name", "attribute_hash",
]


def stage_customers(customers: DataFrame, persons: DataFrame, territories: DataFrame,
                    countries: DataFrame, rows: dict[str, int] | None = None) -> DataFrame:
    """Every night's customer extract with person, territory and country, fingerprinted.

    One row per (snapshot_date, customer_id). Exact repeats count once. The
    fingerprint covers customer ID, account number, territory, first and last
    name, e-mail promotion and country code; other columns are carried but
    not tracked.
    """
    # only the columns used are kept before repeats are collapsed, so long untracked
    # text (demographics XML, contact info) never enters the shuffle
    c = customers.select(
        "snapshot_date", "customer_id", "person_id", "store_id", "territory_id", "account_number").distinct()
    p = persons.select(
        F.col("business_entity_id").alias("__person"), F.col("snapshot_date").alias("__person_night"),
        "person_type", "title", "first_name", "middle_name", "last_name", "suffix", "email_promotion").distinct()
    t = territories.select(
        F.col("territory_id").alias("__territory"), F.col("country_region_code").alias("country_region_code")).distinct()
    k = countries.select(
        F.col("country_region_code").alias("__country"), F.col("name").alias("country_name")).distinct()
    staged = left_join_skip_nulls(c, p, "person_id", "__person",
                                  extra=F.col("snapshot_date") == F.col("__person_night"))
    rows = rows or {}
    staged = (staged
              .join(sized_broadcast(t, rows.get("sales_territory")), F.col("territory_id") == F.col("__territory"),
                    "left")
              .join(sized_broadcast(k, rows.get("country_region")), F.col("country_region_code") == F.col("__country"),
                    "left"))
    staged = staged.select(
        "snapshot_date", "customer_id", "person_id", "store_id", "territory_id", "account_number",
        "person_type", "title",
        F.coalesce("first_name", F.lit("")).alias("first_name"), "middle_name",
        F.coalesce("last_name", F.lit("")).alias("last_name"), "suffix",
        F.coalesce("email_promotion", F.lit(0)).cast("int").alias("email_promotion"),
        "country_region_code", "country_name")
    return staged.withColumn("attribute_hash", attribute_hash(
        "customer_id", "account_number", "territory_id", "first_name", "last_name", "email_promotion",
        "country_region_code"))


def stage_customer(customers: DataFrame, persons: DataFrame, territories: DataFrame, countries: DataFrame,
                   snapshot_date: dt.date | None = None, rows: dict[str, int] | None = None) -> DataFrame:
    """One night's staged extract; the latest night when ``snapshot_date`` is None."""
    if snapshot_date is None:
        snapshot_date = customers.agg(F.max("snapshot_date")).first()[0]
    night = F.lit(snapshot_date)
    staged = stage_customers(customers.where(F.col("snapshot_date") == night),
                             persons.where(F.col("snapshot_date") == night), territories, countries, rows)
    return staged.select(*STAGE_COLUMNS)


HISTORY_COLUMNS = STAGE_COLUMNS + ["silver_customer_sk", "is_active", "valid_from", "valid_to"]


def customer_history(history: DataFrame | None, customers: DataFrame, persons: DataFrame,
                     territories: DataFrame, countries: DataFrame, after: dt.date | None = None,
                     initial_from: dt.date = HISTORY_START, rows: dict[str, int] | None = None) -> DataFrame:
    """Advance customer history by every extract dated after ``after`` (all when None), in date order."""
    if after is not None:
        customers = customers.where(F.col("snapshot_date") > F.lit(after))
        persons = persons.where(F.col("snapshot_date") > F.lit(after))
    staged = stage_customers(customers, persons, territories, countries, rows)
    return apply_extracts(history, staged, initial_from=initial_from).select(*HISTORY_COLUMNS)
