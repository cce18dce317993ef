"""Exact search for the highest inner products, by scanning coarse approximations of the vectors first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables, by_group

# Cells that each dimension is cut into.
CELLS = 64
# Vectors whose bounds are looked at together, vectors and queries that meet in one group, about.
BLOCK, GROUP_ROWS, QUERIES = 2048, 50_000, 4096
# Exact vectors read between two looks at whether the result is certain.
STEP = 16


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of each component, and the start and width of the cells of each dimension."""
    start = vectors.min(axis=0)
    width = (vectors.max(axis=0) - start) // CELLS + 1
    return ((vectors - start) // width).astype(np.uint8), start, width


class Best:
    """The ``k`` best candidates so far of each query: highest score, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries

    def add(self, query: int, score: np.ndarray, ids: np.ndarray) -> None:
        score, ids = np.append(self.score[query], score), np.append(self.ids[query], ids)
        order = np.lexsort((ids, -score))[:self.k]
        self.score[query], self.ids[query] = score[order], ids[order]

    def least(self, query: int) -> float:
        """What a candidate must reach; everything does while there are fewer than ``k``."""
        return float(self.score[query][-1]) if len(self.score[query]) == self.k else -np.inf


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: Best) -> int:
    """Improve ``best`` by a block of vectors; returns how many exact vectors were read.

    The approximations give an upper and a lower bound of each inner product. Exact vectors are read in
    the order of their bounds until no other one can still be among the best.
    """
    cells, start, width = approximate(vectors)
    near = queries.astype(float) @ (cells * width + start).T.astype(float)
    room = (width - 1).astype(float)
    high = near + (np.maximum(queries, 0) @ room)[:, None]
    low = near + (np.minimum(queries, 0) @ room)[:, None]
    error = 1e-9 * (np.abs(queries).astype(float) @ np.abs(vectors).max(axis=0).astype(float) + 1)
    read = 0
    for i in range(len(queries)):
        open_ = ids != own[i]
        least = best.least(i)
        if open_.sum() >= best.k:
            certain = low[i][open_]
            least = max(least, np.partition(certain, len(certain) - best.k)[len(certain) - best.k] - error[i])
        left = np.nonzero(open_ & (high[i] + error[i] >= least))[0]
        left = left[np.argsort(-high[i][left], kind="stable")]
        for first in range(0, len(left), STEP):
            if high[i][left[first]] + error[i] < best.least(i):
                break
            some = left[first:first + STEP]
            best.add(i, (vectors[some] * queries[i]).sum(axis=1), ids[some])
            read += len(some)
    return read


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["vector"]), np.int64).reshape(len(rows), -1)


def top_k(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner product for each query row.

    ``table(vec_id, embedding)``; components are multiplied by ``scale`` and rounded down, scores are exact whole numbers.
    Every row but those with the query's own vec_id is a candidate; of equal scores the smaller vec_id comes first. Groups
    of vectors meet groups of queries, so neither side has to fit into one task, and each group passes on ``k`` rows a query.

    Vectors that are null or empty, hold null or non-finite components or have no vec_id take no part.
    Vectors of different length never meet. Repeated candidates each count; a repeated query row gives one result. An
    empty table gives no rows. Products must stay below 2**63.
    """
    tables = SharedTables(table.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size("vector") > 0)
    rows = (table.select("vec_id", vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .where(F.col("vec_id").isNotNull() & sound))

    def whole(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["width"] = frame["vector"].map(len)
            frame["vector"] = [np.floor(np.asarray(v, float) * scale).astype(np.int64).tobytes() for v in frame["vector"]]
            yield frame[["vec_id", "is_query", "width", "vector"]]

    rows = tables.keep(rows.mapInPandas(whole, "vec_id long, is_query boolean, width int, vector binary"))
    count, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_groups, query_groups = count // GROUP_ROWS + 1, asked // QUERIES + 1
    # enough groups for all tasks even if the table is small
    row_groups = max(row_groups, min(table.sparkSession.sparkContext.defaultParallelism, count // BLOCK + 1))
    place = lambda groups: F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    every = lambda groups: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    candidates = rows.select("vec_id", "width", "vector", F.lit(False).alias("asks"), place(row_groups).alias("part"),
                             every(query_groups).alias("of"))
    queries = rows.where("is_query").dropDuplicates(["vec_id", "width"]).select(
        "vec_id", "width", "vector", F.lit(True), every(row_groups), place(query_groups))
    met = candidates.union(queries).select(F.xxhash64("width", "part", "of").alias("group"), "vec_id", "vector", "asks")

    def search(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for _, group in frame.groupby("group", sort=False):
            asking, others = group[group["asks"]], group[~group["asks"]]
            if len(asking) and len(others):
                asked, own, best = _matrix(asking), asking["vec_id"].to_numpy(), Best(len(asking), k)
                for first in range(0, len(others), BLOCK):
                    block = others.iloc[first:first + BLOCK]
                    search_block(asked, own, _matrix(block), block["vec_id"].to_numpy(), best)
                yield pd.DataFrame({"query_id": np.repeat(own, [len(ids) for ids in best.ids]),
                                    "vec_id": np.concatenate(best.ids), "score": np.concatenate(best.score)})

    found = by_group(met, search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tables.finish(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                         .select("query_id", "rank", "vec_id", "score"))
