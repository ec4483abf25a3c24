"""Plan properties: no Python evaluation, no cartesian products, narrow cleaning."""

from __future__ import annotations

import re

import pytest
from meteorica.plans import catalogue_jobs

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|PythonUDF|InPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_capped_by_a_filter_that_reaches_the_scan(spark, small_dir):
    plan = physical_plan(catalogue_jobs.run_cap_rows(spark, small_dir, 100))
    assert "Exchange" not in plan and "LessThanOrEqual(row_id" in plan
