"""Hierarchy rollups with a level column.

``level`` is 0 on the grand total and k on rows grouped by the first k
levels, so a subtotal is told apart from a member whose value is NULL.
Distinct counts are exact at every level without repeating the rows for each
one: the rows of an item meet once and are marked where the item is new, and
the marks add up like any other measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _new_from(item: str, levels: list[str]) -> Column:
    """The first level at which a row's ``item`` is new: it counts there and at all deeper ones; NULL if at none."""
    walk = Window.partitionBy(item).orderBy(*levels)
    new = F.when(F.col(item).isNull(), None).when(F.row_number().over(walk) == 1, 0)
    for depth, level in enumerate(levels, start=1):
        new = new.when(~F.col(level).eqNullSafe(F.lag(level).over(walk)), depth)
    return new


def rollup_levels(df: DataFrame, levels: list[str], sums: dict[str, Column],
                  distinct: dict[str, str] | None = None) -> DataFrame:
    """Subtotals of ``sums`` and ``distinct`` counts at every prefix of ``levels``.

    ``sums`` maps an output name to an additive aggregate over ``df``;
    ``distinct`` maps an output name to a column counted distinctly at every
    level, such as the order of a line. Output: ``level``, the level columns, then the aggregates.
    """
    distinct = distinct or {}
    depths = range(len(levels) + 1)
    marked = df
    for name, item in distinct.items():
        marked = marked.withColumn(f"__new_{name}", _new_from(item, levels))
    members = marked.groupBy(*levels).agg(*[e.alias(n) for n, e in sums.items()], *[
        F.count_if(F.col(f"__new_{name}") <= depth).alias(f"__{name}_{depth}") for name in distinct for depth in depths])
    level = (F.lit(len(levels)) - F.bit_count(F.col("__gid"))).cast("int")
    added = [*sums, *[f"__{name}_{depth}" for name in distinct for depth in depths]]
    g = members.rollup(*levels).agg(*[F.sum(n).cast(members.schema[n].dataType).alias(n) for n in added],
                                    F.grouping_id().alias("__gid"))
    counts = [F.element_at(F.array(*[f"__{name}_{depth}" for depth in depths]), level + 1).alias(name) for name in distinct]
    return g.select(level.alias("level"), *levels, *sums.keys(), *counts)
