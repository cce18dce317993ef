"""Scalar column expressions shared by the warehouse and its queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
MONEY = "decimal(19,4)"
MONEY_SUM = "decimal(38,4)"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(moment: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, free of any time-zone conversion."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(d: Column | str) -> Column:
    """``yyyymmdd`` integer key of a calendar day."""
    d = col_or_name(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(k: Column | str) -> Column:
    """Calendar year of a ``yyyymmdd`` key, without a calendar join."""
    return (col_or_name(k) / 10000).cast("int")


def key_month(k: Column | str) -> Column:
    return ((col_or_name(k) / 100).cast("int") % 100).cast("int")


def key_day(k: Column | str) -> Column:
    return (col_or_name(k) % 100).cast("int")


def key_quarter(k: Column | str) -> Column:
    return (((key_month(k) - 1) / 3).cast("int") + 1).cast("int")


def key_date(k: Column | str) -> Column:
    return F.make_date(key_year(k), key_month(k), key_day(k))


def month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` with a zero-padded month."""
    return F.format_string("%04d-%02d", col_or_name(year), col_or_name(month))


def attribute_hash(*parts: Column | str, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text of ``parts`` joined by ``sep``.

    Integers print in plain decimal and NULL parts print as ''. Only equality of
    two hashes matters, so the digest is over UTF-8.
    """
    text = F.concat_ws(sep, *[F.coalesce(col_or_name(p).cast("string"), F.lit("")) for p in parts])
    return F.sha2(text, 256)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space, outer spaces removed; NULL parts read as ''."""
    return F.trim(F.concat(F.coalesce(col_or_name(first), F.lit("")), F.lit(" "),
                           F.coalesce(col_or_name(last), F.lit(""))))


def ratio(num: Column | str, den: Column | str, on_zero: float | None = None) -> Column:
    """``num / den`` as a double; ``on_zero`` when the divisor is 0, NULL when either side is NULL."""
    n, d = col_or_name(num), col_or_name(den)
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d == 0, F.lit(on_zero).cast("double"))
            .otherwise(F.try_divide(n.cast("double"), d.cast("double"))))


def prorate(amount: Column | str, weight: Column | str, total: Column | str) -> Column:
    """``amount * weight / total`` computed exactly, rounded once to four decimals.

    Money values are handled as whole ten-thousandths in ``decimal(38,0)``, the
    product is divided by the total with integer division, and the result is
    rounded half away from zero. It is 0 when ``total`` is 0. Multiplying
    first and rounding once keeps the allocated lines adding up to the header
    amount within rounding.
    """
    scale = F.lit(10000)
    a = (col_or_name(amount) * scale).cast("decimal(38,0)")
    w = (col_or_name(weight) * scale).cast("decimal(38,0)")
    t = (col_or_name(total) * scale).cast("decimal(38,0)")
    num = (a * w).cast("decimal(38,0)")
    sign = F.signum(num) * F.signum(t)
    x = (F.abs(num) * 2 + F.abs(t)).cast("decimal(38,0)")
    y = F.when(t == 0, F.lit(2)).otherwise(F.abs(t) * 2).cast("decimal(38,0)")
    # exact floor division of non-negative decimals: subtract the remainder first
    units = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    return (F.when(t == 0, F.lit(0)).otherwise(sign.cast("decimal(38,0)") * units) / scale).cast(MONEY)
