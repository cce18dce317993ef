"""Removal of superseded copies of the warehouse tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import runlog
from salesmart.sources.store import Warehouse, folders, made_here, read_table, remove_table


def published_copies(spark: SparkSession, wh: Warehouse) -> dict[tuple[str, str], list[str | dict[str, list]]]:
    """For each layer and table where its published copies lie, latest first, removed ones included.

    Reads the run log only, which has one row per stage and load.
    """
    events = runlog.read_events(spark, wh).where("status = 'Success'").orderBy(F.desc("log_id")).select("package_name", "outputs").collect()
    copies: dict[tuple[str, str], list[str | dict[str, list]]] = {}
    for event in events:
        for table, path in json.loads(event["outputs"])["tables"].items():
            paths = copies.setdefault((event["package_name"], table), [])
            if path not in paths:
                paths.append(path)
    return copies


def retire(spark: SparkSession, wh: Warehouse, keep: int = 1) -> list[str]:
    """Remove all but the latest ``keep`` published copies of each table; returns the folders removed.

    What readers see stays, also where gold was built from an earlier copy of another layer. Only copies that this
    application has written are removed, so run it after the loads of a session. The run log, the gold audit and customer history, whose
    latest copy holds all closed versions, are complete afterwards. A second call finds nothing to remove.
    Readers that opened the warehouse before the latest load have to open it again.
    """
    if keep < 1:
        raise ValueError("the latest copy of a table always stays")
    needed = set()
    gold = runlog.latest_success(spark, wh, "gold")
    for layer in ((gold or {}).get("outputs", {}).get("built_from") or {}).values():
        needed |= set(layer["tables"].values())
    removed = []
    copies = published_copies(spark, wh).values()
    needed |= {folder for paths in copies for path in paths[:keep] for folder in folders(path)}
    for folder in dict.fromkeys(folder for paths in copies for path in paths[keep:] for folder in folders(path)):
        if folder not in needed and made_here(folder):
            remove_table(spark, folder)
            removed.append(folder)
    return removed


def stored_copies(spark: SparkSession, wh: Warehouse, tables: dict[str, list[str]]) -> DataFrame:
    """``layer, table_name, copies, row_count``: complete copies still stored, and the rows of the latest, of ``tables`` by layer."""
    published, out = published_copies(spark, wh), None
    files = spark._jvm.org.apache.hadoop.fs
    for layer, names in tables.items():
        for name in names:
            stored = dict.fromkeys(folder for path in published[layer, name] for folder in folders(path))
            done = [files.Path(f"{folder}/_SUCCESS") for folder in stored]
            copies = sum(path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path) for path in done)
            row = read_table(spark, published[layer, name][0]).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(copies).cast("int").alias("copies"), "row_count")
            out = row if out is None else out.union(row)
    return out
