"""Check that every deterministic job matches its reference SQL definition."""

import importlib
import pkgutil

import pytest

from slotrank import queries
from slotrank.queries.definitions import list_sql_jobs
from tests.support import assert_same_rows, run_reference_sql

QUERY_MODULES = [
    importlib.import_module(f"{queries.__name__}.{m.name}")
    for m in pkgutil.iter_modules(queries.__path__)
]

pytestmark = pytest.mark.parametrize("job", list_sql_jobs())


def run_job(job, spark, folder):
    return next(
        getattr(module, job) for module in QUERY_MODULES if hasattr(module, job)
    )(spark, folder)


def test_matches_reference_sql_on_sample_tables(spark, small_tables, job):
    expected = run_reference_sql(small_tables, job)
    assert expected
    assert_same_rows(run_job(job, spark, small_tables), expected)


def test_matches_reference_sql_on_empty_tables(spark, empty_tables, job):
    assert_same_rows(
        run_job(job, spark, empty_tables), run_reference_sql(empty_tables, job)
    )
