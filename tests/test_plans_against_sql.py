"""Check that every plan with a SQL equivalent exactly matches DuckDB's result.

Each plan runs on an unmodified extract and on one with injected nulls, duplicates and hot keys.
The second run uses settings that force the large-table code paths.
"""

import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.plans import (
    enrichment,
    loading,
    persons,
    quality,
    replicas,
    reports,
    rows,
)
from rollbook.session import temporary_settings
from tests import helpers

PLANS = {
    getattr(module, name.removesuffix("_SQL").lower()): sql
    for module in (enrichment, loading, persons, quality, replicas, reports, rows)
    for name, sql in inspect.getmembers(module)
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module", params=["extract", "rough_extract"])
def runs(spark, request):
    """Yield the extract directory and a future for each plan's result.

    Small plans spend most of their time waiting, so they run concurrently.
    """
    extract_dir = request.getfixturevalue(request.param)
    settings = helpers.LARGE_DATA_SETTINGS if request.param == "rough_extract" else {}

    def run_plan(plan):
        result = plan(spark, extract_dir)
        return result, helpers.rows(result)

    with temporary_settings(spark, settings), ThreadPoolExecutor(max_workers=4) as pool:
        yield extract_dir, {plan: pool.submit(run_plan, plan) for plan in PLANS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_plan_matches_duckdb(runs, plan):
    extract_dir, futures = runs
    result, result_rows = futures[plan].result()
    with helpers.connect_duckdb(extract_dir) as connection:
        expected = connection.sql(PLANS[plan])
        assert result.columns == expected.columns
        assert result_rows == Counter(expected.fetchall())
    physical_plan = helpers.get_physical_plan(result)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan
