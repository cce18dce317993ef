"""Data-quality checks of the warehouse load.

Every check is a DataFrame computed with Spark aggregations over the tables it
inspects; only the one-row results are ever brought to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import sized_broadcast
from salesmart.sources.schemas import SourceTable

def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(f"`{c}`").isNull()
    return cond


def row_fingerprints(df: DataFrame, key: list[str], required: list[str]) -> DataFrame:
    """Key columns plus a fingerprint of the whole row, instead of the row itself.

    A 64-bit hash of all columns and of a mask of which are NULL (the hash
    skips NULLs) tells different rows of one key apart; the shuffle then
    carries a few bytes per row instead of long text.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    mask = F.lit(0).cast("long")
    for i, c in enumerate(cols[:63]):
        mask = mask + F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    if len(cols) > 63:
        mask = F.xxhash64(mask, *[c.isNull() for c in cols[63:]])
    return df.select(*[F.col(f"`{c}`") for c in key], F.xxhash64(mask, *cols).alias("__print"),
                     _any_null(key).alias("__null_key"), _any_null(required).alias("__null_req"))


def key_constraints(df: DataFrame, spec: SourceTable) -> DataFrame:
    """One row of key and NOT NULL violations of one table.

    ``null_keys`` counts rows with a NULL key part; ``repeated_keys`` counts key
    values held by more than one row; ``conflicting_keys`` counts key values
    held by rows that differ in some column; ``null_required`` counts rows
    with a NULL in a NOT NULL column; ``most_copies`` is the highest number of
    rows that share a key. One shuffle by key does it all: rows of a
    key differ if the smallest and the largest of their fingerprints do. Counts,
    minima and maxima are combined map-side, so hot repeated rows never reach
    one task whole.
    """
    key = list(spec.key)
    per_key = row_fingerprints(df, key, spec.required).groupBy(*key, "__null_key").agg(
        F.count(F.lit(1)).alias("__rows"), F.count_if("__null_req").alias("__req"),
        F.min("__print").alias("__least"), F.max("__print").alias("__most"))
    differ = F.col("__least") < F.col("__most")
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("__null_key"), F.col("__rows"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(~F.col("__null_key") & (F.col("__rows") > 1)).cast("long").alias("repeated_keys"),
        F.count_if(~F.col("__null_key") & differ).cast("long").alias("conflicting_keys"),
        F.coalesce(F.sum("__req"), F.lit(0)).cast("long").alias("null_required"),
        F.max("__rows").alias("most_copies"),
    ).select(F.lit(spec.name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
             "null_keys", "repeated_keys", "conflicting_keys", "null_required", "most_copies")


def key_constraint_check(tables: dict[str, DataFrame], specs: list[SourceTable]) -> DataFrame:
    """Key and NOT NULL violations of every landed table, one row per table."""
    out = None
    for spec in specs:
        row = key_constraints(tables[spec.name], spec)
        out = row if out is None else out.unionByName(row)
    return out


def volume_check(bronze_lines: DataFrame, bronze_customers: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """Silver line volume against landed volume; 'PASS' when 0 < silver <= 2 x landed, else 'INVESTIGATE'.

    Landed customers are the rows of the latest extract night, repeats
    included. The status is reported, never raised.
    """
    lines = bronze_lines.select(F.lit("lines").alias("__kind"), F.lit(None).cast("date").alias("__night"))
    nights = bronze_customers.select(F.lit("customers").alias("__kind"), F.col("snapshot_date").alias("__night"))
    silver = silver_lines.select(F.lit("silver").alias("__kind"), F.lit(None).cast("date").alias("__night"))
    counts = lines.unionByName(nights).unionByName(silver).groupBy("__kind", "__night").agg(
        F.count(F.lit(1)).alias("__n"))
    row = counts.agg(
        F.coalesce(F.sum(F.when(F.col("__kind") == "lines", F.col("__n"))), F.lit(0)).cast("long")
        .alias("bronze_lines"),
        F.coalesce(F.max_by(F.when(F.col("__kind") == "customers", F.col("__n")),
                            F.when(F.col("__kind") == "customers", F.col("__night"))), F.lit(0)).cast("long")
        .alias("bronze_customers"),
        F.coalesce(F.sum(F.when(F.col("__kind") == "silver", F.col("__n"))), F.lit(0)).cast("long")
        .alias("silver_lines"),
    )
    b = F.col("bronze_lines") + F.col("bronze_customers")
    return row.withColumn("status", F.when((F.col("silver_lines") > 0) & (F.col("silver_lines") <= b * 2),
                                           F.lit("PASS")).otherwise(F.lit("INVESTIGATE")))


def referential_integrity(fact: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame,
                          territories: DataFrame, reps: DataFrame, rows: dict[str, int] | None = None) -> DataFrame:
    """One row: fact rows whose keys miss any of the five dimensions (a row counts once).

    The calendar, product, territory and rep keys are checked against
    broadcast key sets (size-checked with the dimensions' recorded row
    counts ``rows``), with no shuffle of the fact. Rows are then reduced to
    counts per (customer key, other checks passed), combined map-side, so the
    join to the customer dimension moves one row per key rather than the
    lines of a busy customer.
    """
    def keys(dim: DataFrame, dim_key: str, flag: str, cond: Column | None = None) -> DataFrame:
        d = dim if cond is None else dim.where(cond)
        return d.select(F.col(dim_key).alias(f"__k_{flag}")).distinct().withColumn(flag, F.lit(True))

    f = fact.select("order_date_key", "customer_key", "product_key", "territory_key", "sales_person_key")
    rows = rows or {}
    for dim, name, fact_key, dim_key, flag, cond in (
            (dates, "dim_date", "order_date_key", "date_key", "__ok_date", None),
            (products, "dim_product", "product_key", "product_key", "__ok_product", F.col("is_current")),
            (territories, "dim_territory", "territory_key", "territory_key", "__ok_territory", None),
            (reps, "dim_sales_person", "sales_person_key", "sales_person_key", "__ok_rep", None)):
        k = sized_broadcast(keys(dim, dim_key, flag, cond), rows.get(name))
        f = f.join(k, F.col(fact_key) == F.col(f"__k_{flag}"), "left")
    others_ok = (F.col("__ok_date").isNotNull() & F.col("__ok_product").isNotNull()
                 & F.col("__ok_territory").isNotNull() & F.col("__ok_rep").isNotNull())
    per_key = f.groupBy("customer_key", others_ok.alias("__others_ok")).agg(F.count(F.lit(1)).alias("__n"))
    c = keys(customers, "customer_key", "__ok_customer")
    j = per_key.join(c, F.col("customer_key") == F.col("__k___ok_customer"), "left")
    bad = ~(F.col("__others_ok") & F.col("__ok_customer").isNotNull())
    return j.agg(F.coalesce(F.sum(F.when(bad, F.col("__n"))), F.lit(0)).cast("long").alias("violations"))


def reconcile_counts(source_lines: DataFrame, bronze_lines: DataFrame, silver_lines: DataFrame, fact: DataFrame,
                     violations: DataFrame) -> DataFrame:
    """Line counts from source through bronze and silver to the fact, one row per check."""
    tagged = (source_lines.select(F.lit("source").alias("__k"))
              .unionByName(bronze_lines.select(F.lit("bronze").alias("__k")))
              .unionByName(silver_lines.select(F.lit("silver").alias("__k")))
              .unionByName(fact.select(F.lit("fact").alias("__k"))))
    counts = tagged.groupBy("__k").agg(F.count(F.lit(1)).alias("__n"))
    c = counts.agg(*[F.coalesce(F.sum(F.when(F.col("__k") == k, F.col("__n"))), F.lit(0)).cast("long").alias(k)
                     for k in ("source", "bronze", "silver", "fact")])
    v = violations.select(F.col("violations").alias("__violations"))
    both = c.unionByName(v, allowMissingColumns=True).agg(
        *[F.max(k).alias(k) for k in ("source", "bronze", "silver", "fact", "__violations")])
    checks = both.select(F.explode(F.array(
        F.struct(F.lit("bronze_lines").alias("check_name"), F.col("source").alias("expected"),
                 F.col("bronze").alias("actual")),
        F.struct(F.lit("silver_lines").alias("check_name"), F.col("bronze").alias("expected"),
                 F.col("silver").alias("actual")),
        F.struct(F.lit("fact_not_empty").alias("check_name"), F.lit(1).cast("long").alias("expected"),
                 (F.col("fact") > 0).cast("long").alias("actual")),
        F.struct(F.lit("ri_violations").alias("check_name"), F.lit(0).cast("long").alias("expected"),
                 F.col("__violations").alias("actual")),
        F.struct(F.lit("dropped_lines").alias("check_name"), F.lit(0).cast("long").alias("expected"),
                 (F.col("silver") - F.col("fact")).alias("actual")),
    )).alias("c")).select("c.*")
    return checks.withColumn("passed", F.col("expected") == F.col("actual"))


def dropped_lines(detail: DataFrame, header: DataFrame, fact: DataFrame, dates: DataFrame,
                  customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every distinct order line missing from the fact, with the first reason that applies.

    Reasons in order: 'no_header', 'date_outside_calendar',
    'no_customer_version', 'unknown_product'.
    """
    lines = detail.select("sales_order_detail_id", "sales_order_id", "product_id").distinct()
    missing = lines.join(fact.select("sales_order_detail_id"), "sales_order_detail_id", "left_anti")
    h = header.select(F.col("sales_order_id").alias("__order"), "customer_id",
                      F.to_date("order_date").alias("__day")).distinct()
    m = missing.join(h, F.col("sales_order_id") == F.col("__order"), "left")
    cal = dates.select(F.col("full_date").alias("__cal_day"), F.lit(True).alias("__in_calendar"))
    m = m.join(sized_broadcast(cal), F.col("__day") == F.col("__cal_day"), "left")
    prod = products.select(F.col("product_id").alias("__prod"), F.lit(True).alias("__known_product")).distinct()
    m = m.join(sized_broadcast(prod), F.col("product_id") == F.col("__prod"), "left")
    versions = customers.select(F.col("customer_id").alias("__cust"), "valid_from", "valid_to")
    valid = (m.join(versions, (F.col("customer_id") == F.col("__cust")) & (F.col("__day") >= F.col("valid_from"))
                    & (F.col("__day") <= F.col("valid_to")), "left_semi")
             .select(F.col("sales_order_detail_id").alias("__valid_id"), F.lit(True).alias("__has_version")))
    m = m.join(valid, F.col("sales_order_detail_id") == F.col("__valid_id"), "left")
    reason = (F.when(F.col("__order").isNull(), "no_header")
              .when(F.col("__in_calendar").isNull(), "date_outside_calendar")
              .when(F.col("__has_version").isNull(), "no_customer_version")
              .when(F.col("__known_product").isNull(), "unknown_product")
              .otherwise("unresolved"))
    return m.select("sales_order_detail_id", "sales_order_id", reason.alias("reason"))


def history_changes(staged: DataFrame) -> DataFrame:
    """Per extract night: customers present, new, changed, unchanged, and missing but still active.

    ``staged`` is every night's staged extract (one row per night and
    customer, with its fingerprint). A customer is new on its first night,
    changed when its fingerprint differs from its previous night present,
    and missing on a night after its first when it is absent. Counts per
    customer walk a window bounded by the number of nights; the running count
    of customers seen walks the per-night totals.
    """
    walk = Window.partitionBy("customer_id").orderBy("snapshot_date")
    s = staged.select("snapshot_date", "customer_id", "attribute_hash").withColumn(
        "__prev", F.lag("attribute_hash").over(walk))
    per_night = s.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("customers_present"),
        F.count_if(F.col("__prev").isNull()).cast("long").alias("new_customers"),
        F.count_if(F.col("__prev").isNotNull() & (F.col("__prev") != F.col("attribute_hash"))).cast("long")
        .alias("changed_customers"),
        F.count_if(F.col("__prev") == F.col("attribute_hash")).cast("long").alias("unchanged_customers"))
    # one row per extract night
    seen = F.sum("new_customers").over(Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0))
    return per_night.select(
        "snapshot_date", "customers_present", "new_customers", "changed_customers", "unchanged_customers",
        (seen - F.col("customers_present")).cast("long").alias("missing_customers"))


def subtotal_mismatch(order_lines: DataFrame) -> DataFrame:
    """Orders whose header subtotal differs from the sum of their distinct line totals.

    Reads silver order lines (one row per distinct line with its header's
    amounts); aggregates per order, combining partial sums map-side.
    """
    per_order = order_lines.groupBy("sales_order_id").agg(
        F.first("header_sub_total").alias("header_sub_total"),
        F.sum("line_total").cast("decimal(38,4)").alias("lines_total"))
    return per_order.withColumn(
        "difference", (F.col("header_sub_total") - F.col("lines_total")).cast("decimal(38,4)")).where(
        F.col("difference") != 0)


def allocation_drift(order_lines: DataFrame) -> DataFrame:
    """Orders whose allocated tax or freight does not add up to the header amount, with the rounding drift.

    Each line's share is rounded once to four decimals, so an order drifts by
    at most half a ten-thousandth per line; orders whose lines total 0 carry
    no allocation at all and show the whole header amount.
    """
    per_order = order_lines.groupBy("sales_order_id").agg(
        F.first("header_tax_amt").alias("header_tax_amt"),
        F.sum("allocated_tax_amt").cast("decimal(38,4)").alias("allocated_tax_amt"),
        F.first("header_freight").alias("header_freight"),
        F.sum("allocated_freight").cast("decimal(38,4)").alias("allocated_freight"),
        F.count(F.lit(1)).cast("long").alias("lines"))
    out = per_order.select(
        "sales_order_id", "lines", "header_tax_amt", "allocated_tax_amt",
        (F.col("header_tax_amt") - F.col("allocated_tax_amt")).cast("decimal(38,4)").alias("tax_drift"),
        "header_freight", "allocated_freight",
        (F.col("header_freight") - F.col("allocated_freight")).cast("decimal(38,4)").alias("freight_drift"))
    return out.where((F.col("tax_drift") != 0) | (F.col("freight_drift") != 0))


def late_corrections(header: DataFrame, detail: DataFrame, min_days: int = 30) -> DataFrame:
    """Orders whose header or any line was modified more than ``min_days`` after the order day.

    Such corrections change periods that reports may already have closed.
    Lines are reduced to their latest change per order before the join.
    """
    h = header.groupBy("sales_order_id").agg(F.min("order_date").alias("order_date"),
                                             F.max("modified_date").alias("__header_changed"))
    lines = detail.groupBy(F.col("sales_order_id").alias("__order")).agg(
        F.max("modified_date").alias("__lines_changed"))
    j = h.join(lines, F.col("sales_order_id") == F.col("__order"), "left")
    last = F.greatest("__header_changed", F.coalesce("__lines_changed", "__header_changed"))
    out = j.select("sales_order_id", "order_date", last.alias("last_modified"))
    out = out.withColumn("days_after_order",
                         F.datediff(F.to_date("last_modified"), F.to_date("order_date")).cast("int"))
    return out.where(F.col("days_after_order") > min_days)
