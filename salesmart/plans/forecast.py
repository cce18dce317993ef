"""Monthly revenue expected in the next year, for the budget."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.scalar import key_month, key_year
from salesmart.plans.star import Star, fact_lines

FORECAST_AS_OF = dt.date(2023, 12, 31)
# Months of sales that the model is fitted to: older ones say little about next year.
PAST_MONTHS = 36
MONTHS_AHEAD = 12


def month_weights(last_month: int, past: int = PAST_MONTHS, skipped: int = 0) -> np.ndarray:
    """What each of the ``past`` months up to ``last_month`` adds to the forecast of each month ahead.

    The model is a yearly wave around a straight line, whose height may grow too, fitted by least squares.
    Such a forecast is a weighted sum of the past months, with weights that depend on the calendar only.
    Months are counted as year * 12 + month - 1; ``skipped`` months lie between the past and those ahead.
    """
    def terms(months: np.ndarray) -> np.ndarray:
        years, angle = (months - last_month) / 12, months * np.pi / 6
        return np.stack([np.ones_like(years), years, np.sin(angle), np.cos(angle), years * np.sin(angle), years * np.cos(angle)], 1)

    ahead = last_month + skipped + 1 + np.arange(MONTHS_AHEAD)
    return terms(ahead) @ np.linalg.pinv(terms(last_month - past + 1 + np.arange(past)))


def revenue_forecast(star: Star, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """``category_name, forecast_month, expected_revenue`` for the twelve months after ``as_of``'s.

    Lines after ``as_of`` are never read, and a month that hasn't ended by then is left out of the fit.
    Months without sales count as 0. Categories add up: the sum of their fits is the fit of their sum, but
    for forecasts below 0, which are raised to 0.
    """
    month = as_of.year * 12 + as_of.month - 1
    skipped = int((as_of + dt.timedelta(days=1)).month == as_of.month)
    last = month - skipped
    weights = star.fact.sparkSession.createDataFrame(
        [(last - PAST_MONTHS + 1 + i, column.tolist()) for i, column in enumerate(month_weights(last, skipped=skipped).T)],
        "month int, weights array<double>")
    lines = fact_lines(star, "category_name", "order_date_key", days=(None, as_of.year * 10000 + as_of.month * 100 + as_of.day))
    sales = lines.groupBy("category_name", (key_year("order_date_key") * 12 + key_month("order_date_key") - 1).cast("int").alias("month")).agg(
        F.sum("line_total").cast("double").alias("revenue"))
    none = F.array_repeat(F.lit(0.0), MONTHS_AHEAD)  # for sales before the fitted months
    parts = sales.join(F.broadcast(weights), "month", "left").select(
        "category_name", "revenue", F.posexplode(F.coalesce("weights", none)).alias("ahead", "weight"))
    first = dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1)
    return parts.groupBy("category_name", "ahead").agg(F.sum(F.col("revenue") * F.col("weight")).alias("expected")).select(
        "category_name", F.add_months(F.lit(first), F.col("ahead")).alias("forecast_month"),
        F.greatest("expected", F.lit(0.0)).alias("expected_revenue"))
