"""Near-duplicate texts: SetSketch registers propose pairs, full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables, linked_by_rounds, may_be_among, text_parts

WORDS = 5
# Registers grow by one when the smallest draw of a set shrinks by this factor.
BASE, RATE, TOP = 1.001, 20.0, 2 ** 16 - 1
# A band of registers must agree for two texts to be compared. At a similarity of 0.85, a pair
# agrees in none of the bands with a probability of (1 - 0.85**4)**20, less than one in a million.
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
# A pair is dropped if the threshold explains its registers e**15 times worse than the best estimate.
MARGIN = 15.0
# Texts or sketches in one block of a large group.
BLOCK = 128

_RANDOM = np.random.default_rng(20)
_FLIP = _RANDOM.integers(0, 2 ** 32, REGISTERS, dtype=np.uint32)[:, None]
_FACTOR = _RANDOM.integers(0, 2 ** 32, REGISTERS, dtype=np.uint32)[:, None] | np.uint32(1)


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word sequences of a UTF-8 text, A-Z in lower case.

    A shorter text has its whole sequence as its only shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = min(WORDS, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - n + 1 + i]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ (out >> np.uint64(32)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set: its smallest exponential draws on an exponential scale.

    Register-wise maxima of two sketches are the sketch of the union.
    """
    low = np.full(REGISTERS, 2 ** 32 - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        low = np.minimum(low, ((short[i:i + 4096] ^ _FLIP) * _FACTOR).min(axis=1))
    draw = -np.log1p(-(low + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(draw) / np.log(BASE)), 0, TOP).astype(np.uint16)


def plausible(registers: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets may reach the similarity, by their registers' joint likelihood.

    Given both sizes, the numbers of registers in which the one, the other or
    neither is ahead follow from the similarity; the threshold's likelihood is
    compared with that of the observed share of equal registers.
    """
    a, b = sizes[:, None].astype(float), sizes[None, :].astype(float)
    ahead = (registers[:, None, :] > registers[None, :, :]).sum(axis=2)
    equal = REGISTERS - ahead - ahead.T
    u, v = a / (a + b), b / (a + b)
    most = np.minimum(u / v, v / u)

    def likelihood(similarity):
        chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
        first, second = chance(u - v * similarity), chance(v - u * similarity)
        return (ahead * np.log(first) + ahead.T * np.log(second)
                + equal * np.log(np.clip(1 - first - second, 1e-9, 1)))

    seen = np.minimum(equal / REGISTERS, most)
    near = (seen >= threshold) | (likelihood(seen) - likelihood(np.minimum(threshold, most)) <= MARGIN)
    # in integers, as a quotient of sizes can be rounded to just below the threshold
    return near & (100 * np.minimum(a, b) >= round(100 * threshold) * np.maximum(a, b))


def overlapping(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share at least ``percent`` of their union, exactly."""
    sizes = np.array([len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)[shared[columns]]
    columns = place[columns[shared[columns]]]
    both = np.zeros((len(sets), len(sets)))
    order = np.argsort(columns, kind="stable")
    owner, columns = owner[order], columns[order]
    for start in range(0, int(shared.sum()), 8192):
        first, end = np.searchsorted(columns, [start, start + 8192])
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[first:end], columns[first:end] - start] = 1
        both += has @ has.T
    union = sizes[:, None] + sizes[None, :] - both
    return 100 * both >= percent * union


def tree(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Links that join the same rows as ``linked`` (a matrix over sorted ids), one a row at most."""
    linked = linked | linked.T | np.eye(len(ids), dtype=bool)
    label = np.arange(len(ids))
    while True:
        low = np.where(linked, label[None, :], len(ids)).min(axis=1)
        if (low == label).all():
            break
        label = low
    own = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[own], "b": ids[label[own]]})


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, two sums and sketch of the shingle set of each text of ``doc_id, text_hash, text``."""
    for batch in batches:
        for start, length in text_parts(batch.column(2)):
            part = batch.slice(start, length)
            out = []
            for text in part.column(2):
                found = shingles(text.as_py())
                mixed = found * (found >> np.uint64(7) | np.uint64(1))
                one, two = found.sum(dtype=np.uint64), mixed.sum(dtype=np.uint64)
                out.append((len(found), int(one.astype(np.int64)), int(two.astype(np.int64)),
                            sketch(found).tobytes() if len(found) else None))
            sizes, ones, twos, sketches = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).cast(pa.int64()), part.column(1), *(pa.array(c, pa.int64()) for c in (sizes, ones, twos)),
                 pa.array(sketches, pa.binary())], ["doc_id", "text_hash", "n_shingles", "one", "two", "sketch"])


def _links(frame: pd.DataFrame, compare) -> pd.DataFrame:
    """Trees of the links that ``compare`` finds within each group of the frame."""
    found = []
    for _, rows in frame.groupby("group", sort=False):
        rows = rows.drop_duplicates("set_id").sort_values("set_id")
        if len(rows) > 1:
            found.append(tree(rows["set_id"].to_numpy(), compare(rows)))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def text_hash(text: Column) -> Column:
    """Tells apart the texts of rows with one doc_id."""
    return F.xxhash64(text.cast("binary"))


def near_duplicates(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Components of ``docs(doc_id, text)`` that share at least ``threshold`` percent of their shingles.

    1. Each text becomes a set of hashed shingles and a sketch of 160 bytes;
       texts with equal sets go on as one.
    2. Sketches that agree in a band of registers are compared by likelihood. What may
       be similar forms clusters.
    3. Within each cluster, full shingle sets are compared. Large clusters are split into
       blocks; only a tree of the links found leaves a task, and what is linked already isn't compared again.

    Returns one row per input row: ``doc_id, text_hash, n_shingles, component_id, kept``.
    The component is named by its smallest doc_id, whose text is kept. Different texts of one doc_id are
    compared like any others, so one can be kept without the other.
    Texts without words are linked with nothing. Rows without a doc_id can't be
    named as part of a component and stay alone unless their set equals another's. Repeated rows share one
    result, texts of any length are read whole, other columns are ignored, and an empty table gives an empty result.
    """
    tables = SharedTables(docs.sparkSession)
    texts = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), F.col("text").cast("binary").alias("text"))
    rows = tables.keep(texts.mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, one long, two long, sketch binary"))
    filled = rows.where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    sets = tables.keep(filled.groupBy("one", "two", "n_shingles")
                       .agg(first.alias("first"), F.first("sketch").alias("sketch"))
                       .withColumn("set_id", F.monotonically_increasing_id()))

    bands = F.explode(F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", 1 + 2 * ROWS * i, 2 * ROWS))
                                for i in range(BANDS)]))
    named = sets.where("first.doc_id is not null")
    banded = named.select("set_id", bands.alias("band"))
    # pairs of near copies agree in many bands: of bands with the same rows, one is enough
    alike = banded.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("set_id").cast("decimal(20,0)"))
                                       .alias("who")).where("n > 1")
    single = tables.keep(alike.groupBy("n", "who").agg(F.min("band").alias("band")).select("band"))
    members = tables.keep(banded.join(single, "band").join(named.select("set_id", "n_shingles", "sketch"), "set_id"))

    def estimate(rows: pd.DataFrame) -> np.ndarray:
        registers = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(len(rows), REGISTERS)
        return plausible(registers, rows["n_shingles"].to_numpy(), threshold / 100)

    cluster = linked_by_rounds(members, "band", "set_id", BLOCK, lambda frame: _links(frame, estimate))
    cluster = tables.keep(cluster.union(cluster.select("component", "component").distinct())
                          .withColumnRenamed("id", "set_id")
                          .join(named.select("set_id", "first.doc_id", "first.text_hash"), "set_id"))

    def verify(rows: pd.DataFrame) -> np.ndarray:
        return overlapping([shingles(text) for text in rows["text"]], threshold)

    # most texts are in no cluster and needn't be shuffled
    near = may_be_among(texts, "doc_id", cluster).where("among").drop("among")
    clustered = tables.keep(cluster.join(near, ["doc_id", "text_hash"]).select("set_id", "component", "text"))
    linked = (linked_by_rounds(clustered, "component", "set_id", BLOCK, lambda frame: _links(frame, verify))
              .withColumnRenamed("id", "set_id"))

    sets = tables.keep(sets.drop("sketch").join(linked, "set_id", "left")
                       .withColumn("component", F.coalesce("component", "set_id")))
    best = sets.groupBy("component").agg(F.min("first").alias("best"))
    sets = sets.join(best, "component").select("one", "two", "n_shingles", "best")
    kept = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash"))
    out = filled.join(sets, ["one", "two", "n_shingles"]).select(
        "doc_id", "text_hash", "n_shingles", F.col("best.doc_id").alias("component_id"), kept.alias("kept"))
    own = rows.where("n_shingles = 0").select(
        "doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return tables.finish(out.union(own))
