"""Job entry points: year-split files, stored summaries and the command line."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesmart import __main__ as cli
from salesmart import jobs
from salesmart.plans.star import open_warehouse
from salesmart.sources.reader import read_source
from salesmart.sources.schemas import SOURCE_TABLES


def test_fact_by_year_files_one_folder_per_year(spark, small_dir):
    per_year = jobs.fact_by_year_files(spark, small_dir).collect()
    fact = jobs.fact_sales(spark, small_dir)
    assert sum(r["fact_rows"] for r in per_year) == fact.count()
    years = {r["calendar_year"] for r in per_year}
    assert years == {r[0] for r in fact.select((F.col("order_date_key") / 10000).cast("int")).distinct().collect()}


def test_stored_fact_is_split_by_year(spark, small_dir):
    pub = open_warehouse(spark, small_dir)
    path = pub.gold["fact_sales"]
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isdir(local):
        folders = sorted(d for d in os.listdir(local) if d.startswith("order_year="))
        years = {r[0] for r in spark.read.parquet(path).select("order_year").distinct().collect()}
        assert folders == sorted(f"order_year={y}" for y in years)
    one = spark.read.parquet(path).where(F.col("order_year") == 2024)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_year" in plan


def test_summary_adds_up_to_fact(spark, small_dir):
    summary = jobs.summary_year_category(spark, small_dir)
    total = summary.agg(F.sum("revenue"), F.sum("line_count")).first()
    fact = jobs.fact_sales(spark, small_dir).agg(F.sum("line_total"), F.count(F.lit(1))).first()
    assert (total[0], total[1]) == (fact[0], fact[1])


def test_command_line_runs_a_job(spark, small_dir, capsys):
    assert "revenue_by_year_region" in cli.job_names()
    assert cli.main(["year_vs_prior", small_dir, "--show", "5"]) == 0
    assert "prior_revenue" in capsys.readouterr().out


def test_stage_jobs_report_the_rows_they_wrote(spark, odd_dir):
    source = {t.name: read_source(spark, odd_dir, t.name) for t in SOURCE_TABLES}
    counts = {name: df.count() for name, df in source.items()}
    assert {r["table_name"]: r["rows_landed"] for r in jobs.load_bronze(spark, odd_dir).collect()} == counts
    silver = {r["table_name"]: r["rows_written"] for r in jobs.load_silver(spark, odd_dir).collect()}
    gold = {r["table_name"]: r["rows_written"] for r in jobs.load_gold(spark, odd_dir).collect()}
    for name, table, key in (("territory", "sales_territory", "territory_id"), ("product", "product", "product_id"),
                             ("sales_person", "sales_rep", "business_entity_id")):
        assert silver[name] == source[table].select(key).distinct().count()
    assert gold["fact_sales"] == jobs.fact_sales(spark, odd_dir).count() <= silver["sales_order"]
    audit = jobs.gold_audit(spark, odd_dir).collect()
    assert len(audit) == 1 and audit[0]["fact_rows"] == gold["fact_sales"] and audit[0]["ri_violations"] == 0


def test_silver_reference_tables_keep_source_values(spark, odd_dir):
    reps = {r["business_entity_id"]: r["sales_quota"] for r in read_source(spark, odd_dir, "sales_rep").collect()}
    assert {r["business_entity_id"]: r["sales_quota"] for r in jobs.silver_sales_person(spark, odd_dir).collect()} == reps
    names = {r["territory_id"]: r["name"] for r in read_source(spark, odd_dir, "sales_territory").collect()}
    assert {r["territory_id"]: r["territory_name"] for r in jobs.silver_territory(spark, odd_dir).collect()} == names
    products = {r["product_id"]: r for r in read_source(spark, odd_dir, "product").collect()}
    found = {r["product_id"]: r for r in jobs.silver_product(spark, odd_dir).collect()}
    assert found.keys() == products.keys()
    for i, r in found.items():
        assert r["product_name"] == products[i]["name"]
        assert r["product_subcategory_id"] == products[i]["product_subcategory_id"]
        assert r["subcategory_name"] is None or r["product_subcategory_id"] is not None
