"""Run one job from the command line.

    python -m salesmart nightly_warehouse_run /data/sales/extracts
    python -m salesmart revenue_by_year_region /data/sales/extracts --show 50
    python -m salesmart sales_by_region /data/sales/extracts --out /data/reports/sales_by_region

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, shuffle partitions) are taken
from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from salesmart import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run a sales warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder with one Parquet file per source table")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmart-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
