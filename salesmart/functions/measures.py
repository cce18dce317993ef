"""Named sales measures.

Each measure is built from base aggregates over fact lines, so it can be
evaluated at any grain: additive sums are summed, distinct counts are
recounted, and ratios divide after aggregating (0 when the divisor is 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.scalar import MONEY_SUM, ratio

# Fact columns the measures read.
FACT_COLUMNS = ("line_total", "standard_cost", "order_quantity", "gross_margin", "sales_order_id", "customer_key")


def line_cost() -> Column:
    """Cost of a line: today's unit cost times the quantity."""
    return F.col("standard_cost") * F.col("order_quantity")


BASE = {
    "total_revenue": lambda: F.sum("line_total").cast(MONEY_SUM),
    "total_cost": lambda: F.sum(line_cost()).cast(MONEY_SUM),
    "order_count": lambda: F.count_distinct("sales_order_id").cast("long"),
    "customer_count": lambda: F.count_distinct("customer_key").cast("long"),
    "units_sold": lambda: F.sum("order_quantity").cast("long"),
}

# Measure name -> base aggregates it needs.
NEEDS: dict[str, tuple[str, ...]] = {
    "total_revenue": ("total_revenue",),
    "total_cost": ("total_cost",),
    "gross_margin": ("total_revenue", "total_cost"),
    "gross_margin_pct": ("total_revenue", "total_cost"),
    "order_count": ("order_count",),
    "avg_order_value": ("total_revenue", "order_count"),
    "customer_count": ("customer_count",),
    "revenue_per_customer": ("total_revenue", "customer_count"),
    "units_sold": ("units_sold",),
    "margin_per_unit": ("total_revenue", "total_cost", "units_sold"),
}


def base_aggregates(names: list[str]) -> dict[str, Column]:
    """Base aggregates needed by ``names``, each computed once."""
    need: list[str] = []
    for n in names:
        for b in NEEDS[n]:
            if b not in need:
                need.append(b)
    return {f"__{b}": BASE[b]() for b in need}


def _b(name: str) -> Column:
    return F.col(f"__{name}")


def finish(name: str) -> Column:
    """Final value of measure ``name`` from its base aggregates."""
    margin = (_b("total_revenue") - _b("total_cost")).cast(MONEY_SUM)
    return {
        "total_revenue": _b("total_revenue"),
        "total_cost": _b("total_cost"),
        "gross_margin": margin,
        "gross_margin_pct": ratio(margin, _b("total_revenue"), on_zero=0.0),
        "order_count": _b("order_count"),
        "avg_order_value": ratio(_b("total_revenue"), _b("order_count"), on_zero=0.0),
        "customer_count": _b("customer_count"),
        "revenue_per_customer": ratio(_b("total_revenue"), _b("customer_count"), on_zero=0.0),
        "units_sold": _b("units_sold"),
        "margin_per_unit": ratio(margin, _b("units_sold"), on_zero=0.0),
    }[name]
