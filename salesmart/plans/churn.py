"""The chance that a customer buys nothing in the next year."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.scalar import MONEY_SUM, key_date
from salesmart.plans.analytics import by_customer, orders, rev
from salesmart.plans.star import Star
from salesmart.sources.store import checkpoint_root

SCORE_AS_OF = dt.date(2023, 12, 31)
# Earlier years that the model learns from, each with what happened in the year after it.
YEARS = 3


def _key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _back(day: dt.date, years: int) -> dt.date:
    """The same day of an earlier year; 28 February instead of the 29th."""
    return day.replace(year=day.year - years, day=28 if (day.month, day.day) == (2, 29) else day.day)


def buyers(star: Star, as_of: dt.date) -> DataFrame:
    """``customer_id, last_order_day, traits`` of the customers with a line in ``as_of``'s calendar year up to that day.

    The traits are small whole numbers known on that day: months since the last order, orders this year
    and before it, orders of magnitude of the revenue, and years since the first order.
    """
    year = as_of.year * 10000
    this_year = F.when(F.col("order_date_key") > year, F.col("sales_order_id"))
    known = by_customer(star, "customer_id", measures=("order_date_key", "sales_order_id", "line_total"), days=(None, _key(as_of)), aggs={
        "first": F.min("order_date_key"), "last": F.max("order_date_key"), "all_orders": orders(),
        "year_orders": F.count_distinct(this_year), "revenue": rev()})
    known = known.groupBy("customer_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("all_orders").alias("all_orders"),
        F.sum("year_orders").alias("year_orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")).where(F.col("last") > year)
    steps = lambda count, most: F.least(F.floor(F.log2(count + F.lit(1.0)) * 2), F.lit(most))
    last = key_date("last")
    traits = [F.floor(F.datediff(F.lit(as_of), last) / 30), steps(F.col("year_orders"), 14),
              steps(F.col("all_orders") - F.col("year_orders"), 14),
              steps(F.greatest(F.col("revenue").cast("double"), F.lit(0.0)), 50) / 4,
              F.least(F.lit(as_of.year) - F.floor(F.col("first") / 10000), F.lit(10))]
    return known.select("customer_id", last.alias("last_order_day"),
                        F.array(*[F.floor(trait).cast("double") for trait in traits]).alias("traits"))


def _learned(star: Star, as_of: dt.date) -> DataFrame:
    """How many customers with the same traits a year before ``as_of`` bought nothing since, and how many did."""
    since = by_customer(star, "customer_id", days=(_key(as_of) + 1, _key(_back(as_of, -1))), aggs={"lines": F.count(F.lit(1))})
    stays = since.select("customer_id").distinct().withColumn("stays", F.lit(True))
    return buyers(star, as_of).join(stays, "customer_id", "left").select("traits", F.col("stays").isNull().cast("double").alias("label"))


def churn_scoring(star: Star, as_of: dt.date = SCORE_AS_OF, years: int = YEARS) -> DataFrame:
    """``customer_id, last_order_day, churn_probability`` of each customer who bought in ``as_of``'s year up to that day.

    A logistic regression learns from the same day of the ``years`` years before: which traits did the customers have who
    bought nothing in the year after? Lines after ``as_of`` are never read. Customers with equal traits are
    counted together first, so the model is fitted on some thousand rows, in a fixed order, however many customers there are.
    Without customers of both kinds to learn from, the chance is the share of those who left, or a half.
    """
    past = [_learned(star, _back(as_of, back)) for back in range(1, years + 1)]
    rows = past[0]
    for more in past[1:]:
        rows = rows.union(more)
    seen = rows.groupBy("traits", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    checkpoint_root(seen.sparkSession)
    seen = seen.coalesce(1).sortWithinPartitions("traits", "label").checkpoint()
    total, left = seen.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    chance = F.lit(left / total if total else 0.5)
    if total and 0 < left < total:
        model = LogisticRegression(maxIter=50, regParam=1e-3, weightCol="weight").fit(
            seen.withColumn("features", array_to_vector("traits")))
        logit = sum((F.col("traits")[i] * float(weight) for i, weight in enumerate(model.coefficients)), F.lit(model.intercept))
        chance = 1 / (1 + F.exp(-logit))
    return buyers(star, as_of).select("customer_id", "last_order_day", F.round(chance, 9).alias("churn_probability"))
