"""Operators on small rows built here, checked by hand or against a brute-force version."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.functions.scalar import attribute_hash, full_name, month_label, prorate, ratio
from salesmart.operators.history import VERSION_SPAN, apply_extracts, as_of
from salesmart.operators.joins import hot_keys, left_join_skip_nulls, lookup_or_unknown, point_in_time_join
from salesmart.operators.ranking import assign_keys, global_row_number, ntile, tile_of
from salesmart.operators.rollup import rollup_levels

D = Decimal


def _alloc(spark, amount, lines):
    rows = [(i, D(str(amount)), D(str(w))) for i, w in enumerate(lines)]
    df = spark.createDataFrame(rows, "i int, amount decimal(19,4), w decimal(19,4)")
    total = F.sum("w").over(Window.partitionBy(F.lit(1)))
    out = df.withColumn("t", total).select("i", prorate("amount", "w", "t").alias("a")).orderBy("i")
    return [r["a"] for r in out.collect()]


def test_prorate_exact_shares(spark):
    assert _alloc(spark, 100, [10, 30, 60]) == [D("10.0000"), D("30.0000"), D("60.0000")]


def test_prorate_rounds_once(spark):
    assert _alloc(spark, 100, [1, 1, 1]) == [D("33.3333")] * 3
    assert _alloc(spark, 2, [1, 1, 1]) == [D("0.6667")] * 3


def test_prorate_zero_total_and_negative_lines(spark):
    assert _alloc(spark, 5, [10, -10]) == [D("0.0000"), D("0.0000")]
    assert _alloc(spark, 10, [30, -10]) == [D("15.0000"), D("-5.0000")]


def test_prorate_half_away_from_zero(spark):
    # 0.0001 * 1 / 2 = 0.00005 rounds to 0.0001, and -0.00005 to -0.0001
    assert _alloc(spark, D("0.0001"), [1, 1]) == [D("0.0001"), D("0.0001")]
    assert _alloc(spark, D("-0.0001"), [1, 1]) == [D("-0.0001"), D("-0.0001")]


def test_prorate_matches_python_decimal(spark):
    rng = random.Random(7)
    for _ in range(5):
        lines = [D(rng.randint(-5000000, 90000000)) / 10000 for _ in range(rng.randint(1, 9))]
        amount = D(rng.randint(0, 9000000)) / 10000
        total = sum(lines)
        got = _alloc(spark, amount, lines)
        for w, a in zip(lines, got):
            exact = amount * w / total if total else D(0)
            want = exact.quantize(D("0.0001"), rounding="ROUND_HALF_UP") if exact >= 0 else -(
                (-exact).quantize(D("0.0001"), rounding="ROUND_HALF_UP"))
            assert a == want


def test_attribute_hash_is_sha256_of_pipe_text(spark):
    import hashlib
    # names and account number are made up for the test
    df = spark.createDataFrame([(7, "AC1", None, "Ann", "Lee ", 2, "QV")],
                               "id bigint, acct string, terr bigint, f string, l string, p int, c string")
    got = df.select(attribute_hash("id", "acct", "terr", "f", "l", "p", "c")).first()[0]
    assert got == hashlib.sha256("7|AC1||Ann|Lee |2|QV".encode("utf-8")).hexdigest()


def test_names_labels_and_ratios(spark):
    df = spark.createDataFrame([(" Ann", None, 2024, 3, D("1"), D("0"))],
                               "f string, l string, y int, m int, n decimal(19,4), d decimal(19,4)")
    row = df.select(full_name("f", "l"), month_label("y", "m"), ratio("n", "d"), ratio("n", "d", 0.0)).first()
    assert tuple(row) == ("Ann", "2024-03", None, 0.0)


def test_global_row_number_equals_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_row_number(df, order, "rn", num_partitions=7).select("id", "rn").collect()
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).select("id", "rn").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_assign_keys_both_paths_agree(spark):
    df = spark.createDataFrame([(i,) for i in (5, -1, 3, 9)], "nat bigint")
    small = assign_keys(df, [F.col("nat")], "k", rows=4).collect()
    large = assign_keys(df, [F.col("nat")], "k", rows=None).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, large)) == [(-1, 1), (3, 2), (5, 3), (9, 4)]


def test_ntile_equals_spark_ntile(spark):
    for n in (1, 4, 7, 23, 101):
        df = spark.createDataFrame([(i, i % 3) for i in range(n)], "id int, v int")
        order = [F.col("v").asc(), F.col("id").asc()]
        got = ntile(df, 5, order, "t", num_partitions=3).select("id", "t").collect()
        want = df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("t")).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_tile_of_seven_rows(spark):
    df = spark.range(1, 8).select(tile_of(F.col("id"), F.lit(7), 5).alias("t"))
    assert [r[0] for r in df.collect()] == [1, 1, 2, 2, 3, 4, 5]


STAGE = "customer_id bigint, snapshot_date date, name string, attribute_hash string"


def _extract(spark, rows):
    return spark.createDataFrame(rows, STAGE)


def _versions(df):
    return sorted((r["customer_id"], r["name"], r["valid_from"], r["valid_to"], r["is_active"]) for r in df.collect())


def test_history_change_close_and_open(spark):
    # customers and names are made up for the test
    d1, d2 = dt.date(2014, 3, 1), dt.date(2014, 3, 10)
    h1 = apply_extracts(None, _extract(spark, [(1, d1, "Ann", "a"), (2, d1, "Bob", "b")]))
    assert _versions(h1) == [(1, "Ann", dt.date(2000, 1, 1), dt.date(9999, 12, 31), True),
                             (2, "Bob", dt.date(2000, 1, 1), dt.date(9999, 12, 31), True)]
    # customer 1 changes, customer 2 is missing from the second extract and stays active
    h2 = apply_extracts(h1, _extract(spark, [(1, d2, "Anne", "a2"), (3, d2, "Cy", "c")]))
    assert _versions(h2) == [(1, "Ann", dt.date(2000, 1, 1), dt.date(2014, 3, 9), False),
                             (1, "Anne", d2, dt.date(9999, 12, 31), True),
                             (2, "Bob", dt.date(2000, 1, 1), dt.date(9999, 12, 31), True),
                             (3, "Cy", dt.date(2000, 1, 1), dt.date(9999, 12, 31), True)]
    keys = [r["silver_customer_sk"] for r in h2.collect()]
    assert len(set(keys)) == len(keys)
    assert sorted(k for k in keys if k // VERSION_SPAN == 1) == [VERSION_SPAN + 1, VERSION_SPAN + 2]


def test_history_same_hash_changes_nothing_and_replay_equals_steps(spark):
    d1, d2, d3 = dt.date(2021, 1, 1), dt.date(2022, 7, 1), dt.date(2023, 10, 1)
    e1 = [(1, d1, "Ann", "a"), (2, d1, "Bob", "b")]
    e2 = [(1, d2, "Ann", "a"), (2, d2, "Bo", "b2")]
    e3 = [(2, d3, "Bob", "b")]
    stepwise = apply_extracts(apply_extracts(apply_extracts(None, _extract(spark, e1)), _extract(spark, e2)),
                              _extract(spark, e3))
    at_once = apply_extracts(None, _extract(spark, e1 + e2 + e3))
    assert _versions(stepwise) == _versions(at_once)
    assert len([v for v in _versions(at_once) if v[0] == 1]) == 1
    assert [v[1] for v in _versions(at_once) if v[0] == 2] == ["Bo", "Bob", "Bob"]
    # one active version per customer, and versions never overlap
    on = as_of(at_once, dt.date(2022, 7, 1)).collect()
    assert sorted((r["customer_id"], r["name"]) for r in on) == [(1, "Ann"), (2, "Bo")]


def test_point_in_time_join_with_hot_keys_equals_brute_force(spark):
    rng = random.Random(11)
    versions = [(1, dt.date(2000, 1, 1), dt.date(2014, 3, 9), 10), (1, dt.date(2014, 3, 10), dt.date(9999, 12, 31), 11),
                (2, dt.date(2000, 1, 1), dt.date(9999, 12, 31), 20), (3, dt.date(2020, 1, 1), dt.date(9999, 12, 31), 30)]
    facts = [(i, rng.choice([1, 1, 1, 2, 3, 4]), dt.date(2014, 3, 1) + dt.timedelta(days=rng.randint(0, 20)))
             for i in range(300)]
    v = spark.createDataFrame(versions, "cid bigint, valid_from date, valid_to date, vkey int")
    f = spark.createDataFrame(facts, "line int, cid bigint, day date")
    hot = hot_keys(f, "cid", total=len(facts), partitions=4)
    assert hot == [1]
    got = sorted(tuple(r) for r in point_in_time_join(f, v, "cid", "day", hot=hot).select("line", "vkey").collect())
    want = sorted((line, vk) for line, cid, day in facts for c, a, b, vk in versions if c == cid and a <= day <= b)
    assert got == want


def test_left_join_skip_nulls_keeps_null_keys(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, pid bigint")
    right = spark.createDataFrame([(10, "x")], "rid bigint, name string")
    got = sorted(tuple(r) for r in left_join_skip_nulls(left, right, "pid", "rid").select("id", "name").collect())
    assert got == [(1, "x"), (2, None), (3, None)]


def test_lookup_or_unknown(spark):
    dim = spark.createDataFrame([(1, -1), (2, 5), (3, 7)], "k int, nat bigint")
    facts = spark.createDataFrame([(1, 5), (2, None), (3, 8)], "line int, ref bigint")
    got = lookup_or_unknown(facts, dim, "ref", "nat", "k", "key", dim_rows=3).select("line", "key").collect()
    assert sorted(map(tuple, got)) == [(1, 2), (2, 1), (3, 1)]


def test_rollup_levels_tell_subtotals_from_null_members(spark):
    rows = [("A", "x", 1, 10), ("A", None, 2, 5), ("B", "y", 1, 1), ("A", "x", 3, 2)]
    df = spark.createDataFrame(rows, "a string, b string, o int, v int")
    r = rollup_levels(df, ["a", "b"], {"v": F.sum("v")}, {"orders": "o"})
    got = sorted((x["level"], x["a"] or "", x["b"] or "", x["v"], x["orders"]) for x in r.collect())
    assert got == sorted([(0, "", "", 18, 3), (1, "A", "", 17, 3), (1, "B", "", 1, 1), (2, "A", "x", 12, 2),
                          (2, "A", "", 5, 1), (2, "B", "y", 1, 1)])


def test_rollup_counts_items_of_several_members_without_repeating_rows(spark):
    rows = [(a, b, o) for o in range(40) for a, b in (("A", "x"), ("A", "x"), ("A", None), (None, "x"))[:o % 4 + 1]]
    df = spark.createDataFrame([*rows, ("B", "x", None)], "a string, b string, o int")
    r = rollup_levels(df, ["a", "b"], {"n": F.count("*")}, {"orders": "o"})
    assert {(x["level"], x["a"], x["b"]): (x["n"], x["orders"]) for x in r.collect()} == {
        (0, None, None): (101, 40), (1, "A", None): (90, 40), (1, None, None): (10, 10), (1, "B", None): (1, 0),
        (2, "A", "x"): (70, 40), (2, "A", None): (20, 20), (2, None, "x"): (10, 10), (2, "B", "x"): (1, 0)}
    # rows are expanded to all levels only after they were added up by member
    plan = r._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Window") and "Aggregate" in plan[plan.index("Expand"):plan.index("Window")]


def test_referential_integrity_counts_each_bad_row_once(spark):
    from salesmart.plans.quality import referential_integrity
    fact = spark.createDataFrame(
        [(20240101, 1, 1, 1, 1), (20240101, 9, 1, 1, 1), (20240101, 9, 9, 1, 1), (19990101, 1, 1, 1, 1),
         (20240101, 1, 2, 1, 1), (20240101, 1, 1, 1, 1)],
        "order_date_key int, customer_key int, product_key int, territory_key int, sales_person_key int")
    dates = spark.createDataFrame([(20240101,)], "date_key int")
    customers = spark.createDataFrame([(1,)], "customer_key int")
    products = spark.createDataFrame([(1, True), (2, False)], "product_key int, is_current boolean")
    territories = spark.createDataFrame([(1,)], "territory_key int")
    reps = spark.createDataFrame([(1,)], "sales_person_key int")
    # unknown customer, unknown customer and product, date outside the calendar, product not current
    assert referential_integrity(fact, dates, customers, products, territories, reps).first()[0] == 4


def test_jdbc_source_selects_declared_columns_and_splits_large_tables():
    from salesmart.sources.reader import JdbcSource
    from salesmart.sources.schemas import COUNTRY_REGION
    # connection details are made up for the test; nothing connects
    src = JdbcSource("jdbc:sqlserver://db.example:1433;databaseName=sales", {"user": "loader"},
                     {"order_detail": ("sales_order_detail_id", 1, 10_000_000, 64)})
    assert src.table_query(COUNTRY_REGION) == (
        '(SELECT "country_region_code", "name", "modified_date" FROM country_region) src')
    assert src.partition_columns["order_detail"][3] == 64
