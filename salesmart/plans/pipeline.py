"""Nightly warehouse run: bronze, silver and gold under one batch.

Each stage reads the tables the previous stage published, writes its own
tables into a fresh batch folder, validates them, and only then records
``Success`` in the run log, which publishes the batch. A failing stage records
``Failed`` with the error and stops the run; the previously published tables,
customer history included, stay as they were. A stopped run can be resumed
from the failed stage, and any subset of stages can be rerun.

Independent tables of a stage are written by concurrent Spark jobs, and each
stage validates all of its keys in one job over the written files.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.scalar import ntz
from salesmart.plans import gold, quality, runlog, silver
from salesmart.sources.reader import read_source, read_sources
from salesmart.sources.schemas import SOURCE_TABLES
from salesmart.sources.store import LazyTables, Warehouse, new_batch_id, read_table, write_table

STAGES = ("bronze", "silver", "gold")
SILVER_TABLES = ("territory", "sales_person", "product", "sales_order", "customer")
GOLD_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_territory", "dim_sales_person", "fact_sales")
FACT_PARTITION = "order_year"
SUMMARY = "summary_year_category"  # published with the gold tables, for reports that need no fact rows
SEGMENTS = "customer_segments"  # published with them too, so that SQL users needn't wait for the ranking
WRITERS = 8


class StageFailed(RuntimeError):
    """A stage's input or output broke a rule; nothing of it was published."""


@dataclass
class RunSettings:
    """Parameters of one run; the clock is read once, at the start."""

    load_time: dt.datetime = field(default_factory=runlog.utc_now)
    source_name: str = "sales_source"
    as_of: dt.date = silver.DEFAULT_AS_OF
    history_start: dt.date = silver.HISTORY_START
    calendar_start: int = gold.CALENDAR_START
    calendar_end: int = gold.CALENDAR_END
    # SQL conditions by source table: the run sees only the rows that meet them, as on an earlier night.
    source_rows: dict[str, str] = field(default_factory=dict)
    # Write only those years of the fact whose lines changed since the last gold load.
    changed_years_only: bool = False


@dataclass
class RunResult:
    batch_id: str
    statuses: dict[str, str]
    error: str | None = None


def published(spark: SparkSession, wh: Warehouse, stage: str) -> dict | None:
    return runlog.latest_success(spark, wh, stage)


def _read_layer(spark: SparkSession, outputs: dict) -> dict[str, DataFrame]:
    return LazyTables(spark, outputs["tables"])


def _write_all(wh: Warehouse, layer: str, batch_id: str, frames: dict[str, DataFrame],
               partition_by: dict[str, list[str]] | None = None) -> tuple[dict[str, str], dict[str, int]]:
    """Write independent tables with concurrent jobs; returns their paths and row counts."""
    parts = partition_by or {}
    paths = {name: wh.table_path(layer, batch_id, name) for name in frames}
    with ThreadPoolExecutor(max_workers=min(WRITERS, max(1, len(frames)))) as pool:
        futures = {name: pool.submit(write_table, df, paths[name], parts.get(name)) for name, df in frames.items()}
        rows = {name: f.result() for name, f in futures.items()}
    return paths, rows


def assert_unique(spark: SparkSession, checks: list[tuple[str, DataFrame, list[str]]]) -> None:
    """Fail when any table carries a key on more than one row; one job checks every table."""
    found = None
    for name, df, key in checks:
        dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
               .select(F.lit(name).alias("table_name"), F.to_json(F.struct(*key)).alias("key")))
        found = dup if found is None else found.unionByName(dup)
    hits = found.limit(5).collect() if found is not None else []
    if hits:
        raise StageFailed(f"{found.count()} keys carried by more than one row, among them: "
                          + "; ".join(f"{r[0]} {r[1]}" for r in hits))


def bronze_stage(spark: SparkSession, wh: Warehouse, batch_id: str, source_dir: str,
                 settings: RunSettings) -> dict:
    """Land every source table unchanged, stamped with the load time and source name.

    Every table and declared column is checked before the first write. After
    landing, the declared keys of every table are checked; a key carried by
    rows that differ fails the stage, so the landed batch is never published.
    Exact repeats are kept as they are and reported.
    """
    stamp = [ntz(settings.load_time).alias("bronze_load_date"),
             F.lit(settings.source_name).alias("bronze_source")]
    sources = read_sources(spark, source_dir, SOURCE_TABLES)
    sources |= {name: sources[name].where(seen) for name, seen in settings.source_rows.items()}
    frames = {name: df.select("*", *stamp) for name, df in sources.items()}
    # the key check reads the same rows as the landing writes, so both run as concurrent jobs;
    # the stage publishes only after both have finished
    with ThreadPoolExecutor(max_workers=1) as pool:
        check = pool.submit(lambda: quality.key_constraint_check(sources, list(SOURCE_TABLES)).collect())
        tables, rows = _write_all(wh, "bronze", batch_id, frames)
        report = check.result()
    conflicts = [r for r in report if r["conflicting_keys"] > 0]
    if conflicts:
        raise StageFailed("rows that differ share a key: " + ", ".join(
            f"{r['table_name']} ({r['conflicting_keys']} keys)" for r in conflicts))
    return {"tables": tables, "rows": rows, "key_check": [r.asDict() for r in report]}


def silver_stage(spark: SparkSession, wh: Warehouse, batch_id: str, bronze: dict, settings: RunSettings,
                 previous: dict | None) -> dict:
    """Rebuild territories, reps, products and order lines; advance customer history.

    Exact repeats are collapsed; two different rows with one key survive the
    collapse and fail the key validation, so nothing is dropped silently.
    """
    b = _read_layer(spark, bronze)
    brows = bronze["rows"]
    history, applied = None, None
    if previous is not None:
        history = read_table(spark, previous["outputs"]["tables"]["customer"])
        through = previous["outputs"].get("applied_through")
        applied = dt.date.fromisoformat(through) if through else None
    copies = [r.get("most_copies") for r in bronze.get("key_check", ()) if r["table_name"] in ("order_header", "order_detail")]
    most_copies = max(copies) if copies and None not in copies else None
    T = settings.load_time
    frames = {
        "territory": silver.silver_territory(b["sales_territory"], T, settings.as_of),
        "sales_person": silver.silver_sales_person(b["sales_rep"], T, settings.as_of),
        "product": silver.silver_product(b["product"], b["product_subcategory"], b["product_category"], T,
                                         settings.as_of, brows),
        "sales_order": silver.silver_sales_order(b["order_header"], b["order_detail"], T, settings.as_of,
                                                 most_copies),
        "customer": silver.customer_history(history, b["customer_snapshot"], b["person_snapshot"],
                                            b["sales_territory"], b["country_region"], after=applied,
                                            initial_from=settings.history_start, rows=brows),
    }
    tables, rows = _write_all(wh, "silver", batch_id, frames)
    w = LazyTables(spark, tables)
    assert_unique(spark, [
        ("territory", w["territory"], ["territory_id"]),
        ("sales_person", w["sales_person"], ["business_entity_id"]),
        ("product", w["product"], ["product_id"]),
        ("sales_order", w["sales_order"], ["sales_order_detail_id"]),
        ("customer", w["customer"], ["customer_id", "valid_from"]),
        ("customer (active)", w["customer"].where(F.col("is_active")), ["customer_id"]),
    ])
    last = b["customer_snapshot"].agg(F.max("snapshot_date")).first()[0]
    through = max([d for d in (last, applied) if d is not None], default=None)
    return {"tables": tables, "rows": rows, "applied_through": through.isoformat() if through else None}


def gold_stage(spark: SparkSession, wh: Warehouse, batch_id: str, bronze: dict, silver_out: dict,
               settings: RunSettings, previous: dict | None) -> dict:
    """Ensure the calendar, rebuild the four dimensions, reload the fact, check integrity."""
    from salesmart.plans.analytics import customer_rfm  # these build on this module
    from salesmart.plans.star import Star

    b = _read_layer(spark, bronze)
    s = _read_layer(spark, silver_out)
    known = {**bronze["rows"], **silver_out["rows"]}
    existing = read_table(spark, previous["outputs"]["tables"]["dim_date"]) if previous else None
    dims = {
        "dim_date": gold.calendar(spark, settings.calendar_start, settings.calendar_end, existing),
        "dim_territory": gold.dim_territory(s["territory"], b["country_region"], known),
        "dim_sales_person": gold.dim_sales_person(s["sales_person"], b["employee"], b["sales_territory"], known),
        "dim_product": gold.dim_product(s["product"], known),
        "dim_customer": gold.dim_customer(s["customer"], b["sales_territory"], known),
    }
    tables, rows = _write_all(wh, "gold", batch_id, dims)
    d = LazyTables(spark, tables)
    fact = gold.fact_sales(s["sales_order"], d["dim_date"], d["dim_customer"], d["dim_product"],
                           d["dim_territory"], d["dim_sales_person"], dim_rows={**known, **rows})
    fact = fact.withColumn(FACT_PARTITION, (F.col("order_date_key") / 10000).cast("int"))
    stored = previous["outputs"]["tables"]["fact_sales"] if previous and settings.changed_years_only else None
    tables["fact_sales"], rows["fact_sales"], replaced = _write_fact(spark, wh, batch_id, fact, stored)
    written = read_table(spark, tables["fact_sales"])
    star = Star(written, *(d[name] for name in ("dim_date", "dim_customer", "dim_product", "dim_territory",
                                                "dim_sales_person")), rows)
    # what follows only reads the written tables, so it runs at once; the stage publishes after all of it
    with ThreadPoolExecutor(max_workers=4) as pool:
        more = [pool.submit(lambda: _write_all(wh, "gold", batch_id, {SUMMARY: gold.summary_year_category(written, d["dim_product"], rows)})),
                pool.submit(lambda: _write_all(wh, "gold", batch_id, {SEGMENTS: customer_rfm(star)}))]
        unique = pool.submit(assert_unique, spark, [
            ("dim_territory", d["dim_territory"], ["territory_id"]),
            ("dim_sales_person", d["dim_sales_person"], ["business_entity_id"]),
            ("dim_product", d["dim_product"], ["product_id"]),
            ("dim_date", d["dim_date"], ["date_key"]),
            ("dim_customer", d["dim_customer"], ["customer_key"]),
        ])
        violations = quality.referential_integrity(written, d["dim_date"], d["dim_customer"], d["dim_product"],
                                                   d["dim_territory"], d["dim_sales_person"], rows).first()[0]
        unique.result()
        for table in more:
            tables.update(table.result()[0])
    return {"tables": tables, "rows": rows, "ri_violations": int(violations), "replaced_years": replaced}


def _write_fact(spark: SparkSession, wh: Warehouse, batch_id: str, fact: DataFrame,
                stored: str | dict | None) -> tuple[str | dict, int, list[int] | None]:
    """Write the fact by order year; returns where it lies, its rows, and the years written (None: all).

    With a ``stored`` fact, each year's lines are compared with the stored ones by their fingerprint. Years that
    are the same stay in the files they have, in whatever batch wrote them. Dimension keys are part of the
    comparison, so a year is also written when the keys of its members moved.
    """
    changed, kept, lines = None, {}, 0
    if stored is not None:
        old = read_table(spark, stored)
        if set(old.columns) == set(fact.columns):
            now, before = gold.year_fingerprints(fact, FACT_PARTITION), gold.year_fingerprints(old, FACT_PARTITION)
            changed = sorted(year for year in now if now[year] != before.get(year))
            same = sorted(now.keys() - set(changed))
            lines = sum(now[year][0] for year in same)
            places = stored if isinstance(stored, dict) else {stored: same}
            kept = {folder: [y for y in years if y in same] for folder, years in places.items()}
            kept = {folder: years for folder, years in kept.items() if years}
            if kept and not changed:
                return kept, lines, changed
            fact = fact.where(F.col(FACT_PARTITION).isin(changed))
    # each task writes its lines to the year folders in order of the day, so every page of a file covers a narrow
    # day range that date filters can skip by, and the lines need no shuffle
    fact = fact.sortWithinPartitions(FACT_PARTITION, "order_date_key")
    path, rows = _write_all(wh, "gold", batch_id, {"fact_sales": fact}, {"fact_sales": [FACT_PARTITION]})
    place = {path["fact_sales"]: changed, **kept} if kept else path["fact_sales"]
    return place, lines + rows["fact_sales"], changed


def _append_gold_audit(spark: SparkSession, wh: Warehouse, started: dt.datetime, duration_ms: int,
                       fact_rows: int, violations: int) -> None:
    row = (started, max(0, duration_ms), fact_rows, violations, time.time_ns())
    (spark.createDataFrame([row], "run_time timestamp_ntz, duration_ms bigint, fact_rows bigint, "
                                  "ri_violations bigint, audit_id bigint")
     .coalesce(1).write.mode("append").parquet(wh.log_path("gold_audit")))


def run_stage(spark: SparkSession, wh: Warehouse, batch_id: str, stage: str, source_dir: str,
              settings: RunSettings, state: dict[str, dict] | None = None) -> dict:
    """Run one stage on the latest published inputs, log it, and publish it on success.

    ``state`` maps each stage to its latest successful run; it is read from
    the run log when not given and updated when this stage succeeds. Each
    attempt writes to a folder of its own, so what a failed one left behind
    never stands in the way of the next.
    """
    state = runlog.latest_successes(spark, wh) if state is None else state
    start = runlog.utc_now()
    t0 = time.monotonic()
    runlog.append_event(spark, wh, batch_id, stage, "Running", start)
    folder = f"{batch_id}/{new_batch_id()}"
    note = None
    try:
        if stage == "bronze":
            out = bronze_stage(spark, wh, folder, source_dir, settings)
        else:
            if "bronze" not in state:
                raise StageFailed("no published bronze tables")
            bronze = state["bronze"]["outputs"]
            if stage == "silver":
                out = silver_stage(spark, wh, folder, bronze, settings, state.get("silver"))
                vol = quality.volume_check(read_table(spark, bronze["tables"]["order_detail"]),
                                           read_table(spark, bronze["tables"]["customer_snapshot"]),
                                           read_table(spark, out["tables"]["sales_order"])).first()
                note = vol["status"]
            else:
                if "silver" not in state:
                    raise StageFailed("no published silver tables")
                out = gold_stage(spark, wh, folder, bronze, state["silver"]["outputs"], settings,
                                 state.get("gold"))
                out["built_from"] = {"bronze": bronze, "silver": state["silver"]["outputs"]}
                note = f"ri_violations={out['ri_violations']}"
                _append_gold_audit(spark, wh, start, int((time.monotonic() - t0) * 1000), out["rows"]["fact_sales"],
                                   out["ri_violations"])
        runlog.append_event(spark, wh, batch_id, stage, "Success", start, runlog.utc_now(),
                            rows=sum(out["rows"].values()), outputs=out, note=note)
    except Exception as exc:
        runlog.append_event(spark, wh, batch_id, stage, "Failed", start, runlog.utc_now(),
                            error=f"{type(exc).__name__}: {exc}\n{traceback.format_exc()}")
        raise
    state[stage] = {"batch_id": batch_id, "outputs": out, "note": note}
    return out


def run_pipeline(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
                 stages: tuple[str, ...] = STAGES, settings: RunSettings | None = None,
                 batch_id: str | None = None) -> RunResult:
    """Run ``stages`` in order under one batch, stopping at the first failure."""
    wh = wh or Warehouse.for_source(spark, source_dir)
    settings = settings or RunSettings()
    nightly = runlog.NIGHTLY if set(stages) == set(STAGES) else ""
    batch_id = batch_id or nightly + new_batch_id()
    state = runlog.latest_successes(spark, wh)
    statuses: dict[str, str] = {}
    for stage in [s for s in STAGES if s in stages]:
        try:
            run_stage(spark, wh, batch_id, stage, source_dir, settings, state)
            statuses[stage] = "Success"
        except Exception as exc:
            statuses[stage] = "Failed"
            return RunResult(batch_id, statuses, f"{type(exc).__name__}: {exc}")
    return RunResult(batch_id, statuses)


def backfill(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Run the nightly load for every customer extract in date order; the state after each night.

    The load of a night sees the extracts up to that night and the orders placed before it. Each night is a batch
    named for its date, so a backfill that was stopped goes on with the first stage that did not succeed.
    """
    snapshots = read_source(spark, source_dir, "customer_snapshot")
    nights = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]  # dates
    out = None
    for night in nights:
        batch = f"{runlog.NIGHTLY}{night}"
        done = runlog.stage_outputs(spark, wh, batch)
        todo = tuple(stage for stage in STAGES if stage not in done)
        if todo:
            seen = {"customer_snapshot": f"snapshot_date <= DATE'{night}'", "person_snapshot": f"snapshot_date <= DATE'{night}'",
                    "order_header": f"order_date < DATE'{night}'"}
            result = run_pipeline(spark, source_dir, wh, todo, RunSettings(source_rows=seen), batch)
            if result.error:
                raise StageFailed(f"load of {night} failed: {result.error}")
            done = runlog.stage_outputs(spark, wh, batch)
        row = read_table(spark, done["gold"]["tables"][SUMMARY]).agg(
            F.coalesce(F.sum("line_count"), F.lit(0)).alias("fact_lines"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue")).select(
            F.lit(night).alias("snapshot_date"), F.lit(done["silver"]["rows"]["customer"]).cast("long").alias("customer_versions"),
            F.lit(done["silver"]["rows"]["sales_order"]).cast("long").alias("silver_lines"), "fact_lines", "revenue")
        out = row if out is None else out.union(row)
    if out is None:
        raise StageFailed("no customer extracts to load")
    return out


def resume(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
           settings: RunSettings | None = None) -> RunResult:
    """Restart the latest nightly batch from its first stage that did not succeed.

    Stages that already succeeded in that batch are not run again; with no
    failed stage a fresh full run starts. Jobs of single stages and
    incremental runs since then make no difference.
    """
    wh = wh or Warehouse.for_source(spark, source_dir)
    batch = runlog.last_nightly_batch(spark, wh)
    if batch is None:
        return run_pipeline(spark, source_dir, wh, settings=settings)
    states = runlog.stage_states(spark, wh, batch)
    todo = [s for s in STAGES if states.get(s) != "Success"]
    if not todo:
        return run_pipeline(spark, source_dir, wh, settings=settings)
    first = STAGES.index(todo[0])
    return run_pipeline(spark, source_dir, wh, stages=STAGES[first:], settings=settings, batch_id=batch)
