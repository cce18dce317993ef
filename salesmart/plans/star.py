"""The published warehouse, as DataFrames, for queries.

:func:`open_warehouse` returns the tables the latest successful run published
for a source folder, running the nightly load first if nothing is published
yet in this Spark application. The load runs once per application and source
folder; queries then read the stored gold tables.

:func:`fact_lines` gives fact rows with the dimension attributes a query asks
for, joining only the dimensions those attributes live in and projecting only
the columns used, so scans read just those columns.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.scalar import key_date, key_month, key_quarter, key_year
from salesmart.operators.joins import sized_broadcast
from salesmart.plans import pipeline, runlog
from salesmart.sources.store import LazyTables, Warehouse, read_table


@dataclass
class Published:
    """Tables of the latest published bronze, silver and gold batches."""

    warehouse: Warehouse
    source_dir: str
    bronze: dict[str, str]
    silver: dict[str, str]
    gold: dict[str, str]
    rows: dict[str, int]
    ri_violations: int

    def table(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return read_table(spark, getattr(self, layer)[name])

    def star(self, spark: SparkSession) -> "Star":
        g = LazyTables(spark, self.gold)
        return Star(g["fact_sales"], g["dim_date"], g["dim_customer"], g["dim_product"], g["dim_territory"],
                    g["dim_sales_person"], dict(self.rows))


@dataclass
class Star:
    """The gold star: the sales fact and its five dimensions, with row counts."""

    fact: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_territory: DataFrame
    dim_sales_person: DataFrame
    rows: dict[str, int]

    def small(self, name: str, df: DataFrame) -> DataFrame:
        """A dimension for the build side of a join: broadcast only when its row count allows."""
        return sized_broadcast(df, self.rows.get(name))


_LOCK = threading.Lock()
_OPEN: dict[tuple[str, str, str], Published] = {}


def _app_id(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return str(id(spark))


def _normal(source_dir):
    """A local folder as an absolute path; URLs and JDBC sources as they are."""
    if isinstance(source_dir, str) and "://" not in source_dir:
        return os.path.abspath(source_dir)
    return source_dir


def load_published(spark: SparkSession, wh: Warehouse, source_dir: str) -> Published | None:
    state = runlog.latest_successes(spark, wh)
    b, s, g = state.get("bronze"), state.get("silver"), state.get("gold")
    if not (b and s and g):
        return None
    # the layers that gold was built from, not newer ones that it hasn't taken in yet
    built_from = g["outputs"].get("built_from") or {"bronze": b["outputs"], "silver": s["outputs"]}
    bronze, silver = built_from["bronze"], built_from["silver"]
    rows = {**bronze["rows"], **silver["rows"], **g["outputs"]["rows"]}
    return Published(wh, source_dir, bronze["tables"], silver["tables"], g["outputs"]["tables"], rows,
                     int(g["outputs"].get("ri_violations", 0)))


def open_warehouse(spark: SparkSession, source_dir: str, refresh: bool = False) -> Published:
    """Published warehouse of ``source_dir``; loads it once per application when needed."""
    source_dir = _normal(source_dir)
    wh = Warehouse.for_source(spark, source_dir)
    key = (_app_id(spark), str(source_dir), wh.root)
    with _LOCK:
        if not refresh and key in _OPEN:
            return _OPEN[key]
        pub = None if refresh else load_published(spark, wh, source_dir)
        if pub is None:
            result = pipeline.run_pipeline(spark, source_dir, wh)
            if result.error:
                raise pipeline.StageFailed(f"nightly load failed: {result.error}")
            pub = load_published(spark, wh, source_dir)
        _OPEN[key] = pub
        return pub


def forget(spark: SparkSession, source_dir: str) -> None:
    """Drop the cached handle so the next call re-reads the run log."""
    source_dir = _normal(source_dir)
    root = Warehouse.for_source(spark, source_dir).root
    with _LOCK:
        _OPEN.pop((_app_id(spark), str(source_dir), root), None)


def open_star(spark: SparkSession, source_dir: str) -> Star:
    return open_warehouse(spark, source_dir).star(spark)


TERRITORY_ATTRS = {"region_group", "country_name", "territory_name"}
PRODUCT_ATTRS = {"category_name", "subcategory_name", "product_name", "product_id"}
REP_ATTRS = {"business_entity_id"}
CUSTOMER_ATTRS = {"customer_id": "customer_id", "customer_name": "customer_name",
                  "customer_country": "country_name", "customer_territory": "territory_name"}
DATE_ATTRS = {
    "calendar_year": key_year, "calendar_quarter": key_quarter, "calendar_month": key_month, "full_date": key_date,
}


def fact_in_days(star: Star, first_key: int | None = None, last_key: int | None = None) -> DataFrame:
    """Fact rows whose ``yyyymmdd`` day key lies in [first_key, last_key].

    The fact is stored partitioned by order year, so the year bounds prune
    whole folders before the day bounds filter rows.
    """
    f = star.fact
    if first_key is not None:
        f = f.where((F.col("order_year") >= first_key // 10000) & (F.col("order_date_key") >= first_key))
    if last_key is not None:
        f = f.where((F.col("order_year") <= last_key // 10000) & (F.col("order_date_key") <= last_key))
    return f


def fact_lines(star: Star, *attrs: str, measures: tuple[str, ...] = ("line_total",),
               days: tuple[int | None, int | None] = (None, None)) -> DataFrame:
    """Fact rows with the requested dimension attributes and fact columns.

    Calendar attributes come from the ``yyyymmdd`` day key, without a join.
    Territory, product and rep attributes come from broadcast (size-checked)
    dimensions. Customer attributes come from the customer version the row
    points to, joined on its key. ``days`` bounds the day key (inclusive).
    """
    wanted = set(attrs)
    fact_cols = set(measures) | ({"order_date_key"} & wanted)
    need_t, need_p = wanted & TERRITORY_ATTRS, wanted & PRODUCT_ATTRS
    need_r, need_c = wanted & REP_ATTRS, wanted & set(CUSTOMER_ATTRS)
    need_d = wanted & set(DATE_ATTRS)
    keys = (["territory_key"] if need_t else []) + (["product_key"] if need_p else []) + (
        ["sales_person_key"] if need_r else []) + (["customer_key"] if need_c else []) + (
        ["order_date_key"] if need_d else [])
    f = fact_in_days(star, *days).select(*sorted(fact_cols | set(keys)))
    if need_t:
        t = star.dim_territory.select("territory_key", *sorted(need_t))
        f = f.join(star.small("dim_territory", t), "territory_key")
    if need_p:
        p = star.dim_product.select("product_key", *sorted(need_p))
        f = f.join(star.small("dim_product", p), "product_key")
    if need_r:
        r = star.dim_sales_person.select("sales_person_key", *sorted(need_r))
        f = f.join(star.small("dim_sales_person", r), "sales_person_key")
    if need_c:
        c = star.dim_customer.select("customer_key", *[F.col(CUSTOMER_ATTRS[a]).alias(a) for a in sorted(need_c)])
        f = f.join(star.small("dim_customer", c), "customer_key")
    for a in sorted(need_d):
        f = f.withColumn(a, DATE_ATTRS[a]("order_date_key"))
    keep = [c for c in f.columns if c in wanted or c in measures]
    return f.select(*keep)
