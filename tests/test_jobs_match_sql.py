"""Tests that jobs match their equivalent SQL on typical, edge-case and empty tables."""

import pytest

from rowtide.catalog import jobs
from rowtide.equivalent_sql import has_equivalent_sql
from tests.support import (
    assert_same_rows,
    expected_rows,
    collect_dicts,
    run_cases_concurrently,
)

JOBS = {name: job for name, job in jobs().items() if has_equivalent_sql(name)}
SESSIONS = {"small_shop": "spark", "awkward_shop": "as_if_large", "empty_shop": "spark"}


@pytest.fixture(scope="module")
def results(request):
    def make_task(shop, name):
        spark, data_dir = map(request.getfixturevalue, (SESSIONS[shop], shop))
        return lambda: (
            collect_dicts(JOBS[name](spark, data_dir)),
            expected_rows(data_dir, name),
        )

    yield from run_cases_concurrently(request, make_task)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("shop", SESSIONS)
def test_job_matches_equivalent_sql(results, shop, name):
    actual, expected = results(shop=shop, name=name)
    assert expected or shop == "empty_shop", "the comparison would prove nothing"
    assert_same_rows(actual, expected)
