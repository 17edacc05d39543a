"""Every job that has a DuckDB statement beside it returns the same rows."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import pytest

import hydrofeed.jobs as jobs_pkg
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows, spark_rows

JOBS_DIR = Path(jobs_pkg.__file__).parent


def _jobs():
    found = {}
    for info in pkgutil.iter_modules([str(JOBS_DIR)]):
        module = importlib.import_module(f"hydrofeed.jobs.{info.name}")
        for sql in JOBS_DIR.glob("*.sql"):
            fn = getattr(module, sql.stem, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[sql.stem] = (fn, sql.read_text())
    return found


JOBS = _jobs()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, scale):
    root = data_root() / scale
    fn, sql = JOBS[name]
    actual = spark_rows(fn(spark, str(root)))
    expected = duck_rows(root, sql)
    assert_same_rows(actual, expected)
