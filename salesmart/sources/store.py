"""Warehouse storage: layered Parquet tables published in batches.

Every stage run writes its tables into a fresh batch folder
``<root>/<layer>/<batch_id>/<table>``; nothing is overwritten in place, so a
failed stage leaves the last published batch readable. A batch becomes the
published one when the run log records the stage as successful (see
:mod:`salesmart.plans.runlog`).

The root lives under the cluster's shared ``spark.checkpoint.dir``. Only a
local-mode session without that setting gets a private folder of its own; on
a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Optional session setting: a folder for warehouses other than the one named in spark.checkpoint.dir.
WAREHOUSE_SETTING = "spark.salesmart.warehouse"


class StorageNotConfigured(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and _is_local(spark):
        # a single-machine session has no cluster to share with; give it a private folder
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageNotConfigured(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def new_batch_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Warehouse:
    """Location of one warehouse: its layers, batches and logs."""

    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir) -> "Warehouse":
        """The warehouse loaded from ``source_dir`` (a folder or a JDBC source), under the checkpoint folder."""
        name = source_dir.url if hasattr(source_dir, "url") else source_dir.rstrip("/")
        tag = hashlib.sha1(name.encode("utf-8")).hexdigest()[:16]
        shared = spark.conf.get(WAREHOUSE_SETTING, None)
        if shared:
            return cls(f"{shared.rstrip('/')}/{tag}")
        # the configured folder, not the application's own one below it, so that later applications find the warehouse
        configured = spark.conf.get("spark.checkpoint.dir", None)
        return cls(f"{(configured or checkpoint_root(spark)).rstrip('/')}/salesmart/{tag}")

    def table_path(self, layer: str, batch_id: str, table: str) -> str:
        return f"{self.root}/{layer}/{batch_id}/{table}"

    def log_path(self, name: str) -> str:
        return f"{self.root}/_log/{name}"


# Codec of the stored tables: each is written once and takes a good part less room than with Spark's default.
COMPRESSION = "zstd"

# Schemas of tables this process wrote, so reading them back skips Parquet footer inference.
_WRITTEN_SCHEMAS: dict[str, T.StructType] = {}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count comes from an :class:`Observation` on the write itself, so the
    data is not scanned a second time.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    parts = set(partition_by or [])
    fields = [f for f in df.schema.fields if f.name not in parts] + [f for f in df.schema.fields if f.name in parts]
    _WRITTEN_SCHEMAS[path.rstrip("/")] = T.StructType(fields)
    return int(obs.get["rows"])


def folders(path: str | dict[str, list]) -> list[str]:
    """The folders that hold a table."""
    return list(path) if isinstance(path, dict) else [path]


def read_table(spark: SparkSession, path: str | dict[str, list]) -> DataFrame:
    """Read a warehouse table; a table written by this process is read with its known schema.

    A partitioned table can lie in the folders of several batches. Its ``path`` then
    names the partitions to read from each folder, ``{folder: [value, ...]}``.
    """
    if isinstance(path, dict):
        parts = [read_table(spark, folder) for folder in path]
        parts = [part.where(F.col(part.columns[-1]).isin(values)) for part, values in zip(parts, path.values())]
        return reduce(DataFrame.unionByName, parts)  # the partition column comes last
    schema = _WRITTEN_SCHEMAS.get(path.rstrip("/"))
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def made_here(path: str) -> bool:
    """Whether this process has written the table in that folder and not removed it."""
    return path.rstrip("/") in _WRITTEN_SCHEMAS


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove the folder of a table that this process has written; any other is refused."""
    if not made_here(path):
        raise ValueError(f"not written by this application: {path}")
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
    del _WRITTEN_SCHEMAS[path.rstrip("/")]


class LazyTables(dict):
    """Tables of a layer by name, each read on first use."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        super().__init__()
        self._spark = spark
        self._paths = dict(paths)

    def __missing__(self, name: str) -> DataFrame:
        df = read_table(self._spark, self._paths[name])
        self[name] = df
        return df
