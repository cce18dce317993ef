"""Near-duplicate embeddings through an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables, by_group, connected_components, in_blocks

# Vectors from which codebooks and reach are fitted, about; every vector is indexed.
SAMPLE = 10_000
ROWS_A_CELL = 50
MOST_CODES = 256
# Share of neighbours at the threshold whose cell a vector must visit. A pair is found from either side.
RECALL = 0.995
BLOCK = 512


@dataclass(frozen=True)
class MultiIndex:
    """A codebook for each half of the vectors; their pairs of codes are the cells."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float  # how much farther than the nearest cell, in squared distance, a vector looks

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each half of each row to each code."""
        half = self.codebooks[0].shape[1]
        return [np.maximum((part ** 2).sum(axis=1)[:, None] - 2 * part @ book.T + (book ** 2).sum(axis=1), 0)
                for part, book in zip((rows[:, :half], rows[:, half:]), self.codebooks)]


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells by growing distance, from the distances of both halves to their codes.

    Multi-sequence traversal: both sequences are sorted, and a pair of places
    is due once the pairs before it in either sequence were visited.
    """
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    nearest = first[one[0]] + second[two[0]]
    heap, seen = [(nearest, 0, 0)], {(0, 0)}
    while heap:
        distance, i, j = heapq.heappop(heap)
        if distance > nearest + reach:
            return
        yield int(one[i]), int(two[j])
        for place in ((i + 1, j), (i, j + 1)):
            if place[0] < len(one) and place[1] < len(two) and place not in seen:
                seen.add(place)
                heapq.heappush(heap, (first[one[place[0]]] + second[two[place[1]]], *place))


def codebook(rows: np.ndarray, codes: int, steps: int = 15) -> np.ndarray:
    """Centres of the rows by k-means, started from rows drawn with a fixed seed."""
    centres = rows[np.random.default_rng(5).choice(len(rows), min(codes, len(rows)), replace=False)]
    for _ in range(steps):
        near = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, rows)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def fit(rows: np.ndarray, codes: int, threshold: float, recall: float = RECALL) -> MultiIndex:
    """Codebooks of unit vectors, and the reach at which the target recall is met.

    The reach is measured: each row gets a neighbour exactly at the threshold in a
    random direction, and we see how far away the neighbour's cell is.
    """
    half = (rows.shape[1] + 1) // 2
    index = MultiIndex((codebook(rows[:, :half], codes), codebook(rows[:, half:], codes)), 0.0)
    aside = np.random.default_rng(6).normal(size=rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = threshold * rows + np.sqrt(max(0.0, 1 - threshold ** 2)) * aside
    own, cells = index.distances(rows), [d.argmin(axis=1) for d in index.distances(near)]
    extra = sum(d[np.arange(len(rows)), c] - d.min(axis=1) for d, c in zip(own, cells))
    return MultiIndex(index.codebooks, float(np.quantile(extra, recall)) + 1e-9)


def _units(vectors: pd.Series, width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, :len(vector)] = vector
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicates(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Vectors of one label linked by a cosine of at least ``threshold``, in double precision.

    ``table(vec_id, embedding, label)``. Equal vectors of a label go on as one,
    so thousands of copies cost no more than one. Each vector is stored in its
    cell of the index and looks into the nearest cells; large cells are split
    into blocks. Returns one row per input row: ``vec_id, n_links,
    component_id, kept``. Vectors without a label, null or zero vectors and
    those with a null or non-finite component are linked with nothing, and
    vectors of different length are never compared.
    """
    tables = SharedTables(table.sparkSession)
    rows = tables.keep(table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & ~broken & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = tables.keep(rows.where(sound & F.col("vec_id").isNotNull()).groupBy("label", "vector")
                          .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    count, width = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return tables.finish(rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                         F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")))
    part = F.pmod(F.xxhash64("first"), F.lit(1_000_000)) <= int(1_000_000 * min(1.0, SAMPLE / count))
    sample = classes.where(part).select("first", "vector").toPandas().sort_values("first")
    codes = int(np.clip((count / ROWS_A_CELL) ** 0.5, 1, MOST_CODES))
    units = _units(sample["vector"], width) if len(sample) else np.eye(1, width)
    index = fit(units, codes, threshold)

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                first, second = index.distances(_units(frame["vector"], width))
                frame["cells"] = [[i * MOST_CODES + j for i, j in nearest_cells(a, b, index.reach)]
                                  for a, b in zip(first, second)]
                yield frame[["first", "label", "vector", "cells"]]

    label = dict(classes.dtypes)["label"]
    looks = tables.keep(classes.select("first", "label", "vector").mapInPandas(
        visits, f"first long, label {label}, vector array<double>, cells array<int>"))
    members = looks.select("first", "vector", F.posexplode("cells").alias("place", "cell"), "label").select(
        "first", "vector", (F.col("place") == 0).alias("home"),
        F.xxhash64("label", F.size("vector"), "cell").alias("cell"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.groupby("group", sort=False):
            group = group.drop_duplicates("first")
            home = group["home"].to_numpy()
            if len(group) > 1 and home.any():
                ids, unit = group["first"].to_numpy(), _units(group["vector"], len(group["vector"].iloc[0]))
                a, b = np.nonzero(unit[home] @ unit.T >= threshold)
                a, b = ids[home][a], ids[b]
                found.append(pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b])
        return pd.concat(found).drop_duplicates() if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    links = tables.keep(by_group(in_blocks(members, "cell", "first", BLOCK), compare, "a long, b long").distinct())
    copies = classes.select(F.col("first").alias("b"), "copies")
    linked = (links.union(links.select("b", "a")).join(copies, "b")
              .groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("others")))
    component = connected_components(links).withColumnRenamed("id", "first")
    classes = classes.join(linked, "first", "left").join(component, "first", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    known = rows.where(sound & F.col("vec_id").isNotNull()).join(classes, ["label", "vector"])
    alone = rows.where(~sound | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    out = known.select("vec_id", "n_links", "component_id").union(alone)
    return tables.finish(out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
