"""Every job that has reference SQL returns the same rows and columns as the SQL."""

from __future__ import annotations

import importlib
import os

import pytest

from ladle.operators import sql as reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

JOB_MODULES = ("ladle.plans.loyalty_jobs", "ladle.plans.order_jobs", "ladle.plans.delivery_jobs",
               "ladle.plans.quality_jobs", "ladle.plans.stream_jobs")
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, folder, name):
    result = job(name)(spark, folder)
    con = duck_views(folder)
    try:
        cursor = con.execute(reference_sql.load(name))
        expected_cols = [d[0] for d in cursor.description]
        expected = cursor.fetchall()
    finally:
        con.close()
    assert result.columns == expected_cols
    assert_same_rows([tuple(r) for r in result.collect()], expected)
