"""Every job that has a DuckDB statement returns exactly what the statement returns."""

import os

import pytest

from ledgerflow.plans import billing, cash, mart, oracle_names, oracle_sql, quality, receivables, reports, star
from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = (star, receivables, quality, billing, cash, reports, mart)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", oracle_names())
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(name)(spark, data_dir), oracle_sql(name), data_dir)
