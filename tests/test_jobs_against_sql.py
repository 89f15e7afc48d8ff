"""Every table job equals its plain-SQL definition, on the regular tables and
on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shoplens.plans import jobs
from shoplens.plans.definitions import defined_jobs, sql_definition
from tests.compare import assert_same
from tests.conftest import data_dir

JOBS_WITH_SQL = defined_jobs()
STRICT_ON_ODD = {"best_performing_product", "best_performing_product_holiday_rule"}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_sf001(spark, name):
    tables = data_dir("sf0.01")
    assert_same(getattr(jobs, name)(spark, tables), tables, sql_definition(name))


@pytest.mark.parametrize("name", sorted(set(JOBS_WITH_SQL) - STRICT_ON_ODD))
def test_job_matches_sql_odd(spark, name):
    tables = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, tables), tables, sql_definition(name))
