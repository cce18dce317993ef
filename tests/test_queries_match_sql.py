"""Every query with reference SQL returns the same rows as DuckDB over the same source tables."""

from __future__ import annotations

import re

import pytest

from salesmart import jobs
from salesmart.plans import sql
from tests.compare import assert_same, duck

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(sql) if re.fullmatch(r"[A-Z_]+_SQL", n))


@pytest.fixture(scope="module")
def con_small(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small_dir, con_small, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same(df, con_small, getattr(sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, con_odd, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, con_odd, getattr(sql, f"{name.upper()}_SQL"))
