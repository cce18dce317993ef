"""The revenue forecast on sales whose course is known."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from salesmart.plans.forecast import month_weights, revenue_forecast
from tests.test_star_cases import star_of

PRODUCTS = [(1, "Road", "Bikes", "Sub"), (2, "Cap", None, "Sub"), (3, "Old", "Gone", "Sub")]


def test_weights_continue_a_growing_yearly_wave():
    course = lambda month: 100 + month / 6 + (5 + month / 50) * np.sin(month * np.pi / 6)
    past, ahead = np.arange(24240, 24276), np.arange(24276, 24288)
    assert month_weights(24275) @ course(past) == pytest.approx(course(ahead))


def test_forecast_of_steady_sales_ignores_later_ones(spark):
    months = [(year, month) for year in (2021, 2022, 2023) for month in range(1, 13)]
    rows = [(i, year * 10000 + month * 100 + 3, 1, product, 2, amount) for i, (year, month) in enumerate(months)
            for product, amount in ((1, "12"), (2, "7"))] + [(99, 20200103, 1, 3, 2, "50")]
    star = star_of(spark, rows, PRODUCTS)
    found = revenue_forecast(star).collect()
    assert len(found) == 36 and {r["forecast_month"] for r in found} == {dt.date(2024, m, 1) for m in range(1, 13)}
    for row in found:
        assert row["expected_revenue"] == pytest.approx({"Bikes": 12, None: 7, "Gone": 0}[row["category_name"]])
    later = star_of(spark, rows + [(100, 20240101, 1, 1, 2, "900")], PRODUCTS)
    assert {tuple(r)[:2]: r[2] for r in revenue_forecast(later).collect()} == pytest.approx({tuple(r)[:2]: r[2] for r in found})
    # a month that has just begun is not taken for a month of poor sales
    middle = revenue_forecast(later, dt.date(2024, 1, 15)).where("category_name is null").collect()
    assert min(r["forecast_month"] for r in middle) == dt.date(2024, 2, 1)
    assert all(r["expected_revenue"] == pytest.approx(7) for r in middle)
    assert revenue_forecast(star_of(spark, rows[:1], PRODUCTS), dt.date(2020, 12, 31)).count() == 0
