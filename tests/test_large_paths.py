"""The join and ranking paths taken at large scale give the same results as the small-scale shortcuts.

Broadcast hints, automatic broadcasts and single-window shortcuts are all
switched off, so dimensions are joined by shuffle, unknown members are
looked up by shuffle, and surrogate keys and quintiles use distributed
numbering.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from salesmart import jobs
from salesmart.operators import joins, ranking
from salesmart.plans import sql
from tests.compare import assert_same, duck

NAMES = ["fact_sales", "dim_customer", "dim_territory", "sales_by_region", "customer_rfm", "top_customers",
         "customer_geo_rollup", "monthly_sales_trend", "dropped_lines_report", "rep_performance"]


@pytest.fixture(scope="module")
def large_mode(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="salesmart-large-")
    for name in os.listdir(odd_dir):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(odd_dir, name), os.path.join(src, name))
    saved = (joins.MAX_BROADCAST_ROWS, ranking.SMALL_ROWS, spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    joins.MAX_BROADCAST_ROWS = -1
    ranking.SMALL_ROWS = -1
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield src
    joins.MAX_BROADCAST_ROWS, ranking.SMALL_ROWS = saved[0], saved[1]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved[2])


def test_no_broadcast_in_large_mode(spark, large_mode):
    plan = jobs.sales_by_region(spark, large_mode)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan


@pytest.mark.parametrize("name", NAMES)
def test_large_paths_match_sql(spark, large_mode, name):
    df = getattr(jobs, name)(spark, large_mode)
    assert_same(df, duck(large_mode), getattr(sql, f"{name.upper()}_SQL"))
