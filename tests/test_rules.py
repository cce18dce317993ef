"""Business rules on hand-computed cases, with rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.operators.history import apply_extracts
from salesmart.plans import analytics, cube, quality

D = Decimal


def test_rfm_labels_follow_first_matching_rule(spark):
    rows = [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4), (5, 5, 5), (4, 1, 2), (2, 1, 4), (5, 3, 1)]
    df = spark.createDataFrame(rows, "r int, f int, m int")
    got = [r[0] for r in df.select(analytics.rfm_segment(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == ["Standard", "Standard", "Loyal", "Champions", "Champions", "At risk", "Cannot lose them", "Loyal"]


def test_spend_tier_edges(spark):
    df = spark.createDataFrame([(D("100000"),), (D("25000"),), (D("5000"),), (D("4999.9999"),)], "s decimal(38,4)")
    got = [r[0] for r in df.select(analytics.spend_tier(F.col("s"))).collect()]
    assert got == ["Platinum", "Gold", "Silver", "Bronze"]


def test_kpi_status_edges(spark):
    df = spark.createDataFrame([(D("100"), D("100")), (D("90"), D("100")), (D("89.99"), D("100")),
                                (D("5"), None)], "v decimal(38,4), g decimal(19,4)")
    got = [r[0] for r in df.select(cube.kpi_status(F.col("v"), F.col("g"), cube.TARGET_WARNING)).collect()]
    assert got == [1, 0, -1, None]


def test_margin_ratio_edges_exact(spark):
    df = spark.createDataFrame([(D("30"), D("100")), (D("20"), D("100")), (D("19.99"), D("100"))],
                               "m decimal(38,4), r decimal(38,4)")
    at = cube._ratio_at_least
    got = [(r[0], r[1]) for r in df.select(at(F.col("m"), F.col("r"), 0.30), at(F.col("m"), F.col("r"), 0.20))
           .collect()]
    assert got == [(True, True), (False, True), (False, False)]


def test_volume_guard(spark):
    lines = spark.createDataFrame([(1,)] * 6, "x int")
    customers = spark.createDataFrame([(dt.date(2025, 1, 1),)] * 4 + [(dt.date(2024, 1, 1),)] * 9,
                                      "snapshot_date date")
    for silver_rows, status in ((0, "INVESTIGATE"), (20, "PASS"), (21, "INVESTIGATE")):
        s = spark.createDataFrame([(1,)] * silver_rows, "x int")
        row = quality.volume_check(lines, customers, s).first()
        assert (row["bronze_lines"], row["bronze_customers"], row["silver_lines"], row["status"]) == (
            6, 4, silver_rows, status)


def test_history_changes_counts_per_night(spark):
    d1, d2, d3 = dt.date(2021, 1, 1), dt.date(2022, 7, 1), dt.date(2023, 10, 1)
    staged = spark.createDataFrame(
        [(d1, 1, "a"), (d1, 2, "b"), (d2, 1, "a2"), (d2, 3, "c"), (d3, 1, "a2"), (d3, 2, "b")],
        "snapshot_date date, customer_id bigint, attribute_hash string")
    got = sorted(tuple(r) for r in quality.history_changes(staged).collect())
    assert got == [(d1, 2, 2, 0, 0, 0), (d2, 2, 1, 1, 0, 1), (d3, 2, 0, 0, 2, 1)]


nights = st.lists(st.dates(dt.date(2001, 1, 1), dt.date(2030, 1, 1)), min_size=1, max_size=5, unique=True)
extract = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", "c"])), min_size=1, max_size=6)


@settings(max_examples=8, deadline=None)
@given(nights=nights, extracts=st.lists(extract, min_size=5, max_size=5))
def test_history_laws(spark, nights, extracts):
    rows = {}
    for night, ex in zip(sorted(nights), extracts):
        for cid, h in ex:
            rows[(cid, night)] = h
    staged = spark.createDataFrame([(c, n, h) for (c, n), h in rows.items()],
                                   "customer_id bigint, snapshot_date date, attribute_hash string")
    hist = apply_extracts(None, staged)
    versions = hist.collect()
    by = {}
    for v in versions:
        by.setdefault(v["customer_id"], []).append(v)
    for cid, vs in by.items():
        assert sum(v["is_active"] for v in vs) == 1
        vs.sort(key=lambda v: v["valid_from"])
        for a, b in zip(vs, vs[1:]):
            assert a["valid_to"] == b["valid_from"] - dt.timedelta(days=1)
            assert a["attribute_hash"] != b["attribute_hash"]
    # applying the newest extract again changes nothing
    last = max(n for (_, n) in rows)
    again = apply_extracts(hist, staged.where(F.col("snapshot_date") == F.lit(last)))
    key = ("customer_id", "valid_from", "valid_to", "is_active", "silver_customer_sk")
    assert sorted(tuple(r[k] for k in key) for r in again.collect()) == sorted(
        tuple(v[k] for k in key) for v in versions)


def test_kpi_status_at_exactly_nine_tenths_of_the_goal(spark):
    rows = [(Decimal("295235.7300"), Decimal("328039.7000")), (Decimal("295235.7299"), Decimal("328039.7000"))]
    df = spark.createDataFrame(rows, "revenue decimal(38,4), goal decimal(19,4)")
    found = df.select(cube.kpi_status(F.col("revenue"), F.col("goal"), 0.9).alias("s")).collect()
    assert [r["s"] for r in found] == [0, -1]
