"""Runnable jobs: one function of ``(spark, source_dir)`` per warehouse table, check or report.

``source_dir`` is the folder holding the source extracts (one Parquet file per
table). Queries read the warehouse published from that folder; the nightly
load runs first when nothing is published yet in this Spark application.
Stage jobs (``load_bronze``, ``load_silver``, ``load_gold``, the nightly run
and reruns) run their stage and report what they wrote.

Report parameters take the defaults the reports are defined with (as-of date
2024-12-31, year 2024, and so on); the library functions they call accept
other values.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.scalar import MONEY_SUM
from salesmart.operators.history import as_of as versions_as_of
from salesmart.plans import analytics as A
from salesmart.plans import cube as C
from salesmart.plans import pipeline as P
from salesmart.plans import quality as Q
from salesmart.plans import baskets, churn, forecast, retention
from salesmart.plans import reports as R
from salesmart.plans import runlog, silver
from salesmart.plans.star import Published, forget, open_star, open_warehouse
from salesmart.sources.reader import read_source
from salesmart.sources.schemas import BY_NAME, SOURCE_TABLES
from salesmart.sources.store import Warehouse, checkpoint_root, new_batch_id, read_table, write_table
from salesmart.streaming import incremental, ingest

SILVER_COLUMNS = {
    "territory": ["territory_id", "territory_name", "country_region_code", "region_group", "sales_ytd",
                  "sales_last_year", "silver_load_date", "is_active", "valid_from", "valid_to"],
    "sales_person": ["business_entity_id", "territory_id", "sales_quota", "bonus", "commission_pct", "sales_ytd",
                     "sales_last_year", "silver_load_date", "is_active", "valid_from", "valid_to"],
    "product": ["product_id", "product_name", "product_number", "color", "standard_cost", "list_price",
                "product_subcategory_id", "subcategory_name", "product_category_id", "category_name",
                "sell_start_date", "sell_end_date", "finished_goods_flag", "silver_load_date", "is_active",
                "valid_from", "valid_to"],
    "sales_order": silver.SALES_ORDER_COLUMNS + ["silver_load_date", "is_active", "valid_from", "valid_to"],
    "customer": silver.HISTORY_COLUMNS,
}
GOLD_COLUMNS = {
    "dim_territory": ["territory_key", "territory_id", "territory_name", "country_region_code", "country_name",
                      "region_group"],
    "dim_sales_person": ["sales_person_key", "business_entity_id", "sales_quota", "bonus", "commission_pct",
                         "hire_date", "territory_id", "territory_name"],
    "dim_product": ["product_key", "product_id", "product_name", "product_number", "color", "product_category_id",
                    "category_name", "product_subcategory_id", "subcategory_name", "list_price", "standard_cost",
                    "valid_from", "valid_to", "is_current"],
    "dim_customer": ["customer_key", "customer_id", "account_number", "person_type", "customer_name",
                     "email_promotion", "territory_id", "territory_name", "country_region_code", "country_name",
                     "silver_customer_sk", "valid_from", "valid_to", "is_current"],
    "fact_sales": ["sales_order_detail_id", "sales_order_id", "order_date_key", "customer_key", "product_key",
                   "territory_key", "sales_person_key", "order_quantity", "unit_price", "unit_price_discount",
                   "line_total", "standard_cost", "tax_amt", "freight", "gross_margin"],
}


def _pub(spark: SparkSession, source_dir: str) -> Published:
    return open_warehouse(spark, source_dir)


def _export_path(pub: Published, name: str) -> str:
    return f"{pub.warehouse.root}/exports/{uuid.uuid4().hex}/{name}"


def table_counts(spark: SparkSession, tables: dict[str, str], order: list[str], count_name: str) -> DataFrame:
    """Row count of each written table, computed by Spark over the written files."""
    out = None
    for name in order:
        c = read_table(spark, tables[name]).agg(F.count(F.lit(1)).cast("long").alias(count_name)).select(
            F.lit(name).alias("table_name"), count_name)
        out = c if out is None else out.unionByName(c)
    return out


def _run_stage(spark: SparkSession, source_dir: str, stage: str) -> tuple[Warehouse, dict]:
    if stage != "bronze":
        _pub(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir)
    out = P.run_stage(spark, wh, new_batch_id(), stage, source_dir, P.RunSettings())
    forget(spark, source_dir)
    return wh, out


# Pipeline stages and their tables

def _new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse beside the published one, for jobs that show how a warehouse develops."""
    return Warehouse(f"{checkpoint_root(spark)}/salesmart-{uuid.uuid4().hex}")


def _load(spark: SparkSession, source_dir: str, wh: Warehouse, settings: P.RunSettings | None = None) -> None:
    result = P.run_pipeline(spark, source_dir, wh, settings=settings)
    if result.error:
        raise P.StageFailed(f"nightly load failed: {result.error}")


def backfill_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a new warehouse night by night from its whole past; the state after each night's load."""
    return P.backfill(spark, source_dir, _new_warehouse(spark))


def refresh_changed_years(spark: SparkSession, source_dir: str,
                          cutoff: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Load a new warehouse as of ``cutoff``, then bring it up to date by replacing only the years that changed."""
    wh, known = _new_warehouse(spark), f"modified_date < TIMESTAMP_NTZ'{cutoff}'"
    _load(spark, source_dir, wh, P.RunSettings(source_rows={"order_header": known, "order_detail": known}))
    _load(spark, source_dir, wh, P.RunSettings(changed_years_only=True))
    gold = runlog.latest_success(spark, wh, "gold")["outputs"]
    replaced, year = gold["replaced_years"], F.col(P.FACT_PARTITION)
    return read_table(spark, gold["tables"]["fact_sales"]).groupBy(year.alias("calendar_year")).agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("line_total").cast("decimal(38,4)").alias("revenue")).withColumn(
        "replaced", F.lit(True) if replaced is None else F.col("calendar_year").isin(replaced))


def retire_old_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a new warehouse twice and remove the superseded copies; copies and rows left of each table."""
    wh = _new_warehouse(spark)
    for _ in range(2):
        _load(spark, source_dir, wh)
    retention.retire(spark, wh)
    return retention.stored_copies(spark, wh, {"bronze": [t.name for t in SOURCE_TABLES], "silver": list(P.SILVER_TABLES),
                                               "gold": list(P.GOLD_TABLES)})


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the twelve source tables unchanged and stamped; rows landed per table."""
    _, out = _run_stage(spark, source_dir, "bronze")
    return table_counts(spark, out["tables"], [t.name for t in SOURCE_TABLES], "rows_landed")


def silver_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed sales territories with audit columns (silver)."""
    return _pub(spark, source_dir).table(spark, "silver", "territory").select(*SILVER_COLUMNS["territory"])


def silver_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed sales reps with audit columns (silver)."""
    return _pub(spark, source_dir).table(spark, "silver", "sales_person").select(*SILVER_COLUMNS["sales_person"])


def silver_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products flattened with subcategory and category (silver)."""
    return _pub(spark, source_dir).table(spark, "silver", "product").select(*SILVER_COLUMNS["product"])


def silver_sales_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined to their headers with header tax and freight spread pro rata (silver)."""
    return _pub(spark, source_dir).table(spark, "silver", "sales_order").select(*SILVER_COLUMNS["sales_order"])


def stage_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest night's customer extract, assembled and fingerprinted."""
    pub = _pub(spark, source_dir)
    t = {n: pub.table(spark, "bronze", n) for n in ("customer_snapshot", "person_snapshot", "sales_territory",
                                                    "country_region")}
    return silver.stage_customer(t["customer_snapshot"], t["person_snapshot"], t["sales_territory"],
                                 t["country_region"], rows=pub.rows)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 customer history: one row per version, replayed from the nightly extracts (silver)."""
    return _pub(spark, source_dir).table(spark, "silver", "customer").select(*SILVER_COLUMNS["customer"])


def customer_history_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract night: customers present, new, changed, unchanged, and missing but kept active."""
    pub = _pub(spark, source_dir)
    t = {n: pub.table(spark, "bronze", n) for n in ("customer_snapshot", "person_snapshot", "sales_territory",
                                                    "country_region")}
    staged = silver.stage_customers(t["customer_snapshot"], t["person_snapshot"], t["sales_territory"],
                                    t["country_region"], pub.rows)
    return Q.history_changes(staged)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver tables and advance customer history; rows per silver table."""
    _, out = _run_stage(spark, source_dir, "silver")
    return table_counts(spark, out["tables"], list(P.SILVER_TABLES), "rows_written")


def customer_as_of(spark: SparkSession, source_dir: str, as_of_date: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Every customer's tracked attributes as they stood on ``as_of_date``."""
    h = _pub(spark, source_dir).table(spark, "silver", "customer")
    return versions_as_of(h, as_of_date).select(
        "customer_id", "valid_from", "valid_to", "territory_id", "account_number", "first_name", "last_name",
        "email_promotion", "country_region_code")


def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _pub(spark, source_dir).table(spark, "gold", name).select(*GOLD_COLUMNS[name])


def dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory dimension with country names and an unknown member."""
    return _gold(spark, source_dir, "dim_territory")


def dim_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rep dimension with hire date, territory name and an unknown member."""
    return _gold(spark, source_dir, "dim_sales_person")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension built from the current silver products."""
    return _gold(spark, source_dir, "dim_product")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one row per customer history version."""
    return _gold(spark, source_dir, "dim_customer")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per order line with point-in-time customer and four other dimension keys."""
    return _gold(spark, source_dir, "fact_sales")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar: one row per day of the covered years."""
    return _pub(spark, source_dir).table(spark, "gold", "dim_date")


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ensure the calendar, rebuild the dimensions and reload the fact; rows per gold table."""
    _, out = _run_stage(spark, source_dir, "gold")
    return table_counts(spark, out["tables"], list(P.GOLD_TABLES), "rows_written")


def _batch_log(spark: SparkSession, wh: Warehouse, batch_id: str) -> DataFrame:
    return runlog.run_log(spark, wh).where(F.col("batch_id") == batch_id).select(
        "batch_id", "package_name", "start_time", "end_time", "rows_processed", "status", "error_message", "note")


def nightly_warehouse_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run bronze, silver and gold under one batch; the run log rows of that batch."""
    wh = Warehouse.for_source(spark, source_dir)
    result = P.run_pipeline(spark, source_dir, wh)
    forget(spark, source_dir)
    return _batch_log(spark, wh, result.batch_id)


def rerun_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the latest nightly batch from its failed stage; with nothing failed, rerun silver and gold.

    Customer history only advances by extracts it has not applied yet, so a
    rerun never adds versions twice.
    """
    wh = Warehouse.for_source(spark, source_dir)
    batch = runlog.last_nightly_batch(spark, wh)
    states = runlog.stage_states(spark, wh, batch) if batch else {}
    if batch and any(states.get(stage) != "Success" for stage in P.STAGES):
        result = P.resume(spark, source_dir, wh)
    else:
        _pub(spark, source_dir)
        result = P.run_pipeline(spark, source_dir, wh, stages=("silver", "gold"))
    forget(spark, source_dir)
    return _batch_log(spark, wh, result.batch_id)


def run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start, end, rows, status and error of every stage of every batch."""
    pub = _pub(spark, source_dir)
    return runlog.run_log(spark, pub.warehouse)


def gold_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a gold load and return the audit row it appended."""
    wh, _ = _run_stage(spark, source_dir, "gold")
    audit = spark.read.parquet(wh.log_path("gold_audit"))
    last = audit.agg(F.max("audit_id").alias("__last"))
    return audit.join(last, audit["audit_id"] == last["__last"], "left_semi").select(
        "run_time", "duration_ms", "fact_rows", "ri_violations")


def fact_by_year_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue in each of the year folders that the published fact is split into."""
    fact = _pub(spark, source_dir).table(spark, "gold", "fact_sales")
    return fact.groupBy(F.col(P.FACT_PARTITION).alias("calendar_year")).agg(F.count(F.lit(1)).cast("long").alias("fact_rows"),
                                                F.sum("line_total").cast("decimal(38,4)").alias("revenue"))


def summary_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The year-by-category aggregate that each gold load stores."""
    return _pub(spark, source_dir).table(spark, "gold", P.SUMMARY).drop("customer_sketch")


def customers_from_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers of every span of years and category, from the stored summary alone."""
    return C.customers_by_span(_pub(spark, source_dir).table(spark, "gold", P.SUMMARY))


def yearly_summary_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue, cost, margin, units and lines read from the stored year-by-category summary."""
    return C.roll_up_summary(summary_year_category(spark, source_dir), ["calendar_year"])


# Data quality

def _landed(pub: Published, spark: SparkSession, name: str) -> DataFrame:
    return pub.table(spark, "bronze", name).select(*BY_NAME[name].column_names)


def key_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and NOT NULL violations of every landed table."""
    pub = _pub(spark, source_dir)
    tables = {t.name: _landed(pub, spark, t.name) for t in SOURCE_TABLES}
    return Q.key_constraint_check(tables, list(SOURCE_TABLES)).drop("most_copies")


def volume_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver line volume against landed volume, flagged PASS or INVESTIGATE without failing the load."""
    pub = _pub(spark, source_dir)
    return Q.volume_check(pub.table(spark, "bronze", "order_detail"), pub.table(spark, "bronze", "customer_snapshot"),
                          pub.table(spark, "silver", "sales_order"))


def _integrity(pub: Published, spark: SparkSession) -> DataFrame:
    s = pub.star(spark)
    return Q.referential_integrity(s.fact, s.dim_date, s.dim_customer, s.dim_product, s.dim_territory,
                                   s.dim_sales_person, pub.rows)


def referential_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose keys miss any of the five dimensions."""
    return _integrity(_pub(spark, source_dir), spark)


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts from source through bronze and silver to the fact, one row per check."""
    pub = _pub(spark, source_dir)
    return Q.reconcile_counts(read_source(spark, source_dir, "order_detail"), pub.table(spark, "bronze", "order_detail"),
                              pub.table(spark, "silver", "sales_order"), pub.table(spark, "gold", "fact_sales"),
                              _integrity(pub, spark))


def subtotal_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header subtotal differs from the sum of their line totals."""
    return Q.subtotal_mismatch(_pub(spark, source_dir).table(spark, "silver", "sales_order"))


def allocation_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose allocated tax or freight does not add up to the header amount."""
    return Q.allocation_drift(_pub(spark, source_dir).table(spark, "silver", "sales_order"))


def late_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header or a line was changed more than 30 days after the order day."""
    pub = _pub(spark, source_dir)
    return Q.late_corrections(pub.table(spark, "bronze", "order_header"), pub.table(spark, "bronze", "order_detail"))


def dropped_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that never reach the fact, with the reason; written as a quarantine table."""
    pub = _pub(spark, source_dir)
    s = pub.star(spark)
    dropped = Q.dropped_lines(pub.table(spark, "bronze", "order_detail"), pub.table(spark, "bronze", "order_header"),
                              s.fact, s.dim_date, s.dim_customer, s.dim_product)
    path = _export_path(pub, "dropped_lines")
    write_table(dropped, path)
    return read_table(spark, path)


# Analytical views and queries

def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.sales_by_region(open_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_products(open_star(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_rfm(open_star(spark, source_dir))


def rep_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rep_performance(open_star(spark, source_dir))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_sales_trend(open_star(spark, source_dir))


def revenue_by_year_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.revenue_by_year_region(open_star(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_products_by_revenue(open_star(spark, source_dir))


def recent_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.recent_monthly_trend(open_star(spark, source_dir))


def spend_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.spend_tiers(open_star(spark, source_dir))


def quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.quota_attainment(open_star(spark, source_dir))


def category_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.category_contribution(open_star(spark, source_dir))


def order_value_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.order_value_by_territory(open_star(spark, source_dir))


def category_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.category_yoy(open_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than chance."""
    return baskets.products_bought_together(open_star(spark, source_dir))


def churn_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each buying customer of 2023 buys nothing in the year after."""
    return churn.churn_scoring(open_star(spark, source_dir))


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue expected in each month of 2024 per product category, from sales up to the end of 2023."""
    return forecast.revenue_forecast(open_star(spark, source_dir))


def publish_sql_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the five analytical views for SQL users; rows and revenue that each answers."""
    pub = _pub(spark, source_dir)
    views = A.register_views(pub.star(spark), pub.table(spark, "gold", P.SEGMENTS))
    return spark.sql("\nUNION ALL\n".join(
        f"SELECT '{view}' AS view_name, count(*) AS row_count, CAST(sum({revenue}) AS {MONEY_SUM}) AS revenue FROM {view}"
        for view, revenue in views.items()))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.customer_retention(open_star(spark, source_dir))


def subcategory_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.subcategory_margin(open_star(spark, source_dir))


# Measures, rollups and KPIs

def measure_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.measure_grid(open_star(spark, source_dir))


def calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.calendar_rollup(open_star(spark, source_dir))


def product_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.product_rollup(open_star(spark, source_dir))


def customer_geo_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.customer_geo_rollup(open_star(spark, source_dir))


def territory_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.territory_rollup(open_star(spark, source_dir))


def sales_quota_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of the reps' quotas by their territory."""
    return C.sales_quota_total(open_star(spark, source_dir), ["territory_name"])


def revenue_target_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.revenue_target_kpi(open_star(spark, source_dir))


def kpi_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue against quota and margin against 30%, for the company and each rep territory, by year and quarter."""
    return C.kpi_scorecard(open_star(spark, source_dir))


def margin_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.margin_kpi(open_star(spark, source_dir))


def year_vs_prior(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.year_vs_prior(open_star(spark, source_dir))


def top_products_in_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.top_products_in_quarter(open_star(spark, source_dir))


def territory_share_of_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.territory_share_of_group(open_star(spark, source_dir))


def running_revenue_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.running_revenue_ytd(open_star(spark, source_dir))


def customers_over_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.customers_over_threshold(open_star(spark, source_dir))


def region_row_filter(spark: SparkSession, source_dir: str, user: str = "analyst_a") -> DataFrame:
    """Fact lines of the region groups granted to ``user`` under the default grants."""
    grants = spark.createDataFrame(list(C.DEFAULT_GRANTS), "user string, region_group string")
    return C.region_row_filter(open_star(spark, source_dir), grants, user)


def top_product_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.top_product_flag(open_star(spark, source_dir))


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.executive_kpis(open_star(spark, source_dir))


def monthly_time_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region group and month: revenue, YTD, same month last year, prior YTD and growth."""
    return C.time_measures(open_star(spark, source_dir), ["region_group"])


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.approx_monthly_customers(open_star(spark, source_dir))


# Report datasets

def ytd_vs_prior_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.ytd_vs_prior_by_month(open_star(spark, source_dir))


def revenue_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_breakdown(open_star(spark, source_dir))


def sales_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sales_matrix(open_star(spark, source_dir))


def product_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_scatter(open_star(spark, source_dir))


def category_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.category_waterfall(open_star(spark, source_dir))


def revenue_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_leaders(open_star(spark, source_dir))


def geography_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.geography_table(open_star(spark, source_dir))


def product_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_matrix(open_star(spark, source_dir))


def revenue_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.revenue_histogram(open_star(spark, source_dir))


def new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.new_vs_returning(open_star(spark, source_dir))


def export_report_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the tables of all report pages for April to September 2024, two categories and two region groups."""
    pub = _pub(spark, source_dir)
    pages = R.report_pages(pub.star(spark), dt.date(2024, 4, 1), dt.date(2024, 9, 30), ["Cycles", "Wear"], ["Boreal", "Orient"])
    return R.export_pages(pages, _export_path(pub, "pages"))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_customers(open_star(spark, source_dir))


# Incremental and streaming order lines

def incremental_order_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the incrementally kept silver order lines up to date with the source; the current table."""
    wh = Warehouse.for_source(spark, source_dir)
    out = incremental.run_incremental(spark, wh, read_source(spark, source_dir, "order_header"),
                                      read_source(spark, source_dir, "order_detail"))
    return read_table(spark, out["tables"]["sales_order"]).select(*SILVER_COLUMNS["sales_order"])


def _exact_glob(path: str) -> str:
    # a streaming file source reads a folder or a glob; bracketing the last letter makes a glob of one file
    head, tail = path[:-len(".parquet") - 1], path[-len(".parquet") - 1:-len(".parquet")]
    return f"{head}[{tail}].parquet"


def streaming_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest headers and lines as streams until all available input is processed; the current table.

    Progress is kept in a checkpoint under the warehouse, so calling it again
    resumes where it stopped and adds nothing for input already processed.
    """
    wh = Warehouse.for_source(spark, source_dir)
    root = f"{wh.root}/streams/order_lines"
    base = source_dir.rstrip("/")
    query = ingest.start_ingest(spark, _exact_glob(f"{base}/order_header.parquet"),
                                _exact_glob(f"{base}/order_detail.parquet"), root)
    query.awaitTermination()
    return ingest.current_order_lines(spark, root)
