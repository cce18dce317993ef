"""Helpers of the corpus operators: shared tables, connected components and bounded groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.store import checkpoint_root

# Slots of the filter that tells which rows a small share of ids may belong to: 8 MB as a bitmap, however many ids.
FILTER_SLOTS = 2 ** 26
# A task works on texts of so many bytes at once, or on one text.
SLICE_BYTES = 2_000_000
# Links of a node from which on they are spread over tasks.
CENTRE_LINKS = 100_000
# Characters that separate words: the blank and the ASCII controls from tab to carriage return.
SPACES = "\\x20\\x09-\\x0D"


class SharedTables:
    """Intermediate tables of one operator run, written once to the cluster's shared folder.

    A written table cuts the lineage, survives the loss of executors and tells
    the planner its true size. ``finish`` writes the result and removes the
    intermediate tables of this run.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
        self.paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}"
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, count: int | None = None) -> None:
        """Remove the oldest ``count`` tables, or all."""
        gone, self.paths = self.paths[:count], self.paths[count:] if count else []
        for path in gone:
            where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)

    def finish(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/result"
        df.write.parquet(path)
        self.drop()
        return self.spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, centre: int = CENTRE_LINKS) -> DataFrame:
    """``id, component`` for every id in ``links(a, b)`` that is not itself the smallest of its component.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller neighbours do. All steps
    are joins and minima by key, so no component is gathered anywhere. Nodes with more than ``centre`` links are not
    shuffled to one task.
    """
    tables = SharedTables(links.sparkSession)
    edges = tables.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n")).select("a", F.least("a", "m").alias("m"), "n")
        moved = both.join(low.drop("n"), "a")
        if state[0] > centre:
            # the centre of a large component has a great share of all rows, but there are 2,000 such nodes at most
            many = F.col("n") > max(centre, state[0] // 1000)
            marked = both.join(F.broadcast(low.where(many).drop("n")), "a", "left")
            moved = marked.where("m is not null").union(
                marked.where("m is null").drop("m").join(low.where(~many).drop("n"), "a"))
        large = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                            .alias("a"), F.col("m").alias("b"))
        edges = tables.keep(small.where("a != b").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return tables.finish(edges.select(F.col("a").alias("id"), F.col("b").alias("component")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def in_blocks(members: DataFrame, key: str, row: str, size: int) -> DataFrame:
    """Deal the rows of each ``key`` out to groups of at most about ``2 * size`` rows.

    Rows of a key are split into blocks, and every pair of blocks forms a
    ``group``, so any two rows of a key meet in at least one group however
    large the key is. Keys with a single row are left out.
    """
    counts = members.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / size)
    return (members.join(counts, key)
            .withColumn("own", F.pmod(F.xxhash64(row), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("group", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .drop("rows", "own", "other"))


def linked_by_rounds(members: DataFrame, key: str, row: str, size: int, compare) -> DataFrame:
    """``id, component`` of the rows of ``members``, a stored table, that ``compare`` links within one ``key``.

    ``compare`` gets pandas frames that hold whole groups of at most about ``2 * size`` rows and returns
    links ``a, b``. First each block of a key is compared within itself and with one common block. Only rows that
    are not yet linked to the largest part of their key then meet all others, so a key whose rows are all alike
    costs work in proportion to its rows. Rows that are alone or the smallest of their component are left out.
    """
    tables = SharedTables(members.sparkSession)
    counts = members.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1")
    counts = tables.keep(counts.select(key, F.ceil(F.col("rows") / size).alias("blocks")))
    dealt = members.join(counts, key).withColumn("own", F.pmod(F.xxhash64(row), "blocks"))
    met = F.when(F.col("own") == 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))
    near = dealt.withColumn("met", F.explode(met)).withColumn("group", F.xxhash64(key, "met")).drop("blocks", "own", "met")
    found = connected_components(by_group(near, compare, "a long, b long"))
    large = counts.where("blocks > 2")
    if large.isEmpty():
        return found
    label = found.select(F.col("id").alias(row), F.col("component").alias("label"))
    named = (members.select(key, row).distinct().join(large, key).join(label, row, "left")
             .withColumn("label", F.coalesce("label", row)))
    parts = named.groupBy(key, "label").agg(F.count("*").alias("n"))
    main = (parts.groupBy(key).agg(F.max_by("label", "n").alias("main"), (F.sum("n") - F.max("n")).alias("others"))
            .where("others > 0"))
    named = tables.keep(named.join(main, key).select(
        key, row, "blocks", F.pmod(F.xxhash64(row), "blocks").alias("own"), (F.col("label") != F.col("main")).alias("other"),
        F.ceil(F.col("others") / size).alias("chunks")))
    if named.isEmpty():
        return found
    group = lambda block, chunk: F.xxhash64(key, block, chunk)
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda chunk: group(F.col("own"), chunk))
    mine = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                       lambda block: group(block, F.pmod(F.xxhash64(row), "chunks")))
    far = (members.join(named, [key, row])
           .withColumn("group", F.explode(F.when(F.col("other"), F.array_distinct(F.concat(every, mine))).otherwise(every)))
           .drop("blocks", "own", "other", "chunks"))
    return connected_components(found.toDF("a", "b").union(by_group(far, compare, "a long, b long")))


def may_be_among(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``df`` with a boolean ``among``, which is true for every row whose ``key`` is in ``ids`` and for few others."""
    return may_be_in(df, key, ids, {"among": F.lit(True)})


def may_be_in(df: DataFrame, key: str, ids: DataFrame, sets: dict[str, Column]) -> DataFrame:
    """``df`` with a boolean for each of ``sets``, true for every row whose ``key`` is in ``ids`` where the set's condition holds.

    It is true for few other rows. Bitmaps of fixed size go to every task, so rows need no shuffle to be told apart.
    The more ids there are, the more other rows pass; a join has to follow. A null key is in no set.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS))
    bits = [F.bitmap_construct_agg(F.when(F.col(name), F.bitmap_bit_position("slot"))).alias(f"_bits_{name}") for name in sets]
    bitmaps = (ids.where(F.col(key).isNotNull()).select(slot.alias("slot"), *[holds.alias(name) for name, holds in sets.items()])
               .groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(*bits))
    place = F.bitmap_bit_position(slot)

    def found(name: str) -> Column:
        byte = F.conv(F.hex(F.substring(f"_bits_{name}", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
        return F.coalesce(F.col(key).isNotNull() & (F.getbit(byte, (place % 8).cast("int")) == 1), F.lit(False))

    return (df.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmaps), "_bucket", "left")
            .withColumns({name: found(name) for name in sets}).drop("_bucket", *[f"_bits_{name}" for name in sets]))


def by_group(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to pandas frames that hold whole ``group``s, several at a time; it returns a frame or yields some."""

    def results(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        out = function(frame)
        yield from (out,) if isinstance(out, pd.DataFrame) else out

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if len(frame):
                cut = int(frame["group"].searchsorted(frame["group"].iloc[-1]))
                if cut:
                    yield from results(frame.iloc[:cut])
                rest = frame.iloc[cut:]
        if rest is not None and len(rest):
            yield from results(rest)

    return df.repartition("group").sortWithinPartitions("group").mapInPandas(run, schema)


def text_parts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """``start, length`` of consecutive parts of a column of texts with at most about ``size`` bytes each, or one text.

    A task that turns one part at a time into Python objects holds few of them, however large Spark's batches are.
    """
    place = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    ends = [*(np.flatnonzero(np.diff(place)) + 1).tolist(), len(texts)] if len(texts) else []
    for start, end in zip([0, *ends], ends):
        yield start, end - start


def text_slices(frames: Iterator[pd.DataFrame], size: int = SLICE_BYTES) -> Iterator[pd.DataFrame]:
    """The frames cut up into pieces of at most about ``size`` bytes or letters of text."""
    for frame in frames:
        place = np.cumsum([len(text or b"") for text in frame["text"]]) // size
        for _, part in frame.groupby(place, sort=False):
            yield part


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def sum_keys(df: DataFrame, parts_of) -> DataFrame:
    """``key, n``: sums over the arrays ``(keys, n)`` that ``parts_of(frames)`` yields; summed within each task first."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for part in parts_of(frames):
            total = _counted([part] if total is None else [total, part])
            if len(total[0]) > 1_000_000:  # bounds a task's memory; Spark sums the parts
                yield pd.DataFrame({"key": total[0], "n": total[1]})
                total = None
        if total is not None:
            yield pd.DataFrame({"key": total[0], "n": total[1]})

    return df.mapInPandas(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_keys(docs: DataFrame, keys_of) -> DataFrame:
    """``key, n``: how often each of the keys that ``keys_of(text)`` gives occurs."""

    def parts_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in text_slices(frames):
            yield np.unique(np.concatenate([keys_of(text) for text in part["text"]]), return_counts=True)

    return sum_keys(docs.select("text"), parts_of)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the highest counts ``n``, ``most`` of them or fewer, found without ordering any."""
    steps = (counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("rows"), F.min("n").alias("least"))
             .orderBy(F.desc("step")).collect())  # a thousand at most
    rows, least = 0, 2 ** 62
    for step in steps:
        rows += step["rows"]
        if rows > most:
            break
        least = step["least"]
    return counts.where(F.col("n") >= least)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, those of one rank side by side."""
    planes = np.ascontiguousarray(np.asarray(values, np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "big") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(blobs: Iterable[bytes]) -> np.ndarray:
    """The numbers of several ``packed`` arrays."""
    out = [np.empty(0, np.int64)]
    for blob in blobs:
        size = int.from_bytes(blob[:8], "big")
        planes = pa.decompress(blob[8:], decompressed_size=8 * size, codec="zstd", asbytes=True)
        out.append(np.frombuffer(planes, np.uint8).reshape(8, size).T.copy().view(np.int64).ravel())
    return np.concatenate(out)
