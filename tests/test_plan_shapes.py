"""Tests for the physical plans of report queries on large data."""

import re

import pytest

from loanloom.ingest import queries as ingest
from loanloom.marts.build import build_marts
from loanloom.quality.mart_tests import run_tests
from loanloom.reports import queries as reports
from loanloom.reports.cohort import Cohort
from loanloom.sources.warehouse import Warehouse
from tests.support import get_executed_plan, settings

# The results of these queries grow with the input, so none of their stages may run in a single task.
LARGE_RESULT_QUERIES = [
    ingest.clean_installments,
    reports.payment_behavior,
    reports.borrower_installments,
    reports.loan_distribution,
    reports.income_ntile,
    reports.risk_ranking,
    reports.true_lateness,
    reports.cohort_kpis,
    reports.cohort_leaderboards,
]


@pytest.fixture
def plan_of(spark, awkward_dir, as_if_large):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda query, *args: get_executed_plan(query(spark, awkward_dir, *args))


def get_scanned_columns(plan: str) -> dict[str, list[str]]:
    """Return the columns the plan reads from each table."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*/(\w+)\.parquet", plan)
    return {table: re.findall(r"(\w+)#", columns) for columns, table in scans}


def get_scan_stages(table: str, plan: str) -> list[str]:
    return [stage for stage in plan.split("Exchange") if f"/{table}.parquet" in stage]


@pytest.mark.parametrize("query", LARGE_RESULT_QUERIES)
def test_plan_has_no_python_udf_single_partition_cartesian_or_broadcast(plan_of, query):
    assert not re.search("Python|SinglePartition|Cartesian|Broadcast", plan_of(query))


def test_report_scans_only_required_tables_and_columns(plan_of):
    assert get_scanned_columns(plan_of(reports.portfolio_kpis)) == {
        "loan_applications": ["borrower_id", "loan_amount", "target"],
        "borrowers": ["borrower_id", "income"],
        "employment": ["borrower_id"],
    }


def test_cohort_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(reports.loan_distribution, Cohort("F", income_max=200_000))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
    assert "EqualTo(gender,F)" in pushed_filters
    assert "LessThanOrEqual(income,200000.00)" in pushed_filters
    (scan_stage,) = get_scan_stages("loan_applications", plan)
    assert "isnotnull(loan_amount" in scan_stage


def test_payments_are_reduced_before_first_shuffle(plan_of):
    scan_stages = get_scan_stages("installments", plan_of(reports.payment_behavior))
    assert len(scan_stages) == 2
    assert all(
        re.search(r"WindowGroupLimit.*Partial|partial_sum", stage)
        for stage in scan_stages
    )


def test_payment_plan_uses_partial_group_limit_on_small_data(spark, awkward_dir):
    plan = get_executed_plan(reports.payment_behavior(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit \[previous_loan_id.*Partial", plan)


def test_quartiles_are_assigned_without_sorting_fact_table(plan_of):
    plan = plan_of(reports.income_segments)
    assert (
        "rangepartitioning" not in plan
        and "Window" not in plan
        and plan.count("Exchange") == 2
    )


def test_data_quality_checks_scan_each_column_once(awkward, as_if_large):
    plan = get_executed_plan(run_tests(build_marts(Warehouse.working_copy(awkward))))
    assert len(re.findall(r"FileScan parquet \[application_id", plan)) == 1
    assert plan.count("FileScan") <= 7
