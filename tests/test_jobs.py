"""Tests for every job on edge-case rows and empty tables, against reference SQL if available."""

from itertools import product

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.settings import DEFAULTS
from tallyhouse.statements import Statements
from tests.support import get_physical_plan

JOBS_WITH_SQL = [job for job in JOBS if job in Statements()]


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if job not in JOBS_WITH_SQL])
def test_empty_input_returns_no_rows_or_zero_counts(results, job, folder):
    loads = product((1, 2, 3, 4), DEFAULTS.source_names)
    zero_count_rows = {
        "approx_key_cardinality": [("all", "all", 0, 0, 0)],
        "population_gated_load": [(*load, 0, "", True, 0, 0) for load in loads],
    }
    assert sorted(
        tuple(row.values()) for row in results.rows(job, folder)
    ) == zero_count_rows.get(job, [])


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_returns_rows_without_python_udfs_or_cartesian_joins(results, job, folder):
    assert results.rows(job, folder)
    plan = get_physical_plan(results.frame(job, folder))
    assert not [
        operator
        for operator in ("EvalPython", "Cartesian", "NestedLoop")
        if operator in plan
    ]


@pytest.mark.parametrize(
    "job, column, largest_first",
    [
        ("mart_hourly_volume", "hour", False),
        ("mart_success_fail_by_city_card", "total_txns", True),
        ("city_amount_and_debt", "total_amount", True),
        ("card_amount_and_debt", "total_amount", True),
        ("amount_by_status", "total_amount", True),
        ("date_format_profile", "row_count", True),
        ("discount_lift", "lift_percentage", True),
        ("revenue_contribution", "contribution_percentage", False),
    ],
)
def test_reports_are_sorted_with_null_as_the_highest_value(
    results, job, column, largest_first
):
    sort_keys = [(row[column] is None, row[column] or 0) for row in results.rows(job)]
    assert sort_keys == sorted(sort_keys, reverse=largest_first)
