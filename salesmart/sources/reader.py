"""Reading source extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.schemas import BY_NAME, SourceTable


class SourceError(RuntimeError):
    """A source table is missing or lacks a declared column."""


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


@dataclass(frozen=True)
class JdbcSource:
    """The operational database itself as the source, read over JDBC.

    ``partition_columns`` maps a table name to (column, lower bound, upper
    bound, partitions) so a large table is read by parallel range queries
    instead of one connection; other tables are read in one query.
    """

    url: str
    properties: dict = field(default_factory=dict)
    partition_columns: dict = field(default_factory=dict)

    def table_query(self, spec: SourceTable) -> str:
        cols = ", ".join(f'"{c}"' for c in spec.column_names)
        return f"(SELECT {cols} FROM {spec.name}) src"

    def read(self, spark: SparkSession, spec: SourceTable) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table_query(spec))
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if spec.name in self.partition_columns:
            column, lower, upper, parts = self.partition_columns[spec.name]
            reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", parts))
        try:
            return reader.load()
        except Exception as exc:
            raise SourceError(f"source table {spec.name} cannot be read over JDBC: {exc}") from exc


def read_source(spark: SparkSession, source_dir, table: SourceTable | str) -> DataFrame:
    """Full scan of one source table with its declared column list.

    ``source_dir`` is a folder with one Parquet file per table, or a
    :class:`JdbcSource`.

    Columns are matched by name and cast to the declared type. A missing table
    or column raises :class:`SourceError` before anything is written.
    """
    spec = BY_NAME[table] if isinstance(table, str) else table
    if isinstance(source_dir, JdbcSource):
        df = source_dir.read(spark, spec)
        present = set(df.columns)
    else:
        path = source_path(source_dir, spec.name)
        try:
            df = spark.read.parquet(path)
            present = set(df.columns)
        except Exception as exc:
            raise SourceError(f"source table {spec.name} cannot be read at {path}: {exc}") from exc
    missing = [c for c in spec.column_names if c not in present]
    if missing:
        raise SourceError(f"source table {spec.name} lacks declared columns {missing}")
    return df.select([F.col(f"`{n}`").cast(t).alias(n) for n, t, _ in spec.columns])


def read_sources(spark: SparkSession, source_dir, tables) -> dict[str, DataFrame]:
    """Read several source tables, checking each; footers are read by concurrent threads."""
    from concurrent.futures import ThreadPoolExecutor

    specs = list(tables)
    with ThreadPoolExecutor(max_workers=8) as pool:
        frames = list(pool.map(lambda t: read_source(spark, source_dir, t), specs))
    return {t.name: df for t, df in zip(specs, frames)}
