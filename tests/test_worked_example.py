"""Test the pipeline end to end, from raw files to reports, against hand-calculated results."""

from decimal import Decimal

import pytest

from loanloom.ingest.files import ingest_folder, read_raw_files
from loanloom.marts.star import FACT, MEASURES, StarSchema
from loanloom.plans.refresh import build_and_test, refresh, build_report_from_files
from loanloom.quality.mart_tests import TEST_RESULTS
from loanloom.quality.repair import repair_double_load
from loanloom.reports import income, payments, portfolio, watch_lists
from loanloom.reports.cohort import Cohort
from loanloom.schemas import TABLES
from loanloom.sources.warehouse import Warehouse
from tests.support import frame, collect_rows
from tests.worked_example import write_raw_files


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    return write_raw_files(tmp_path_factory.mktemp("input"))


@pytest.fixture(scope="module")
def loaded(spark, input_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    ingest_folder(input_dir, warehouse)
    build_and_test(warehouse)
    return warehouse


@pytest.fixture(params=[StarSchema, StarSchema.published], ids=["derived", "built"])
def star(request, loaded) -> StarSchema:
    return request.param(loaded)


def get_row_counts(warehouse: Warehouse) -> list[int]:
    return [warehouse[name].count() for name in TABLES]


def test_duplicates_and_orphans_are_not_loaded(loaded):
    assert get_row_counts(loaded) == [5, 5, 5, 4, 3, 5]
    assert collect_rows(loaded["borrowers"])[1] == (2, "XNA", 0, "Higher", "Single")
    assert [
        passed for (passed,) in loaded[TEST_RESULTS].select("passed").collect()
    ] == [True] * 12


def test_fact_table_matches_expected_rows(star):
    fact_df = star[FACT]
    assert collect_rows(
        fact_df.select(
            "borrower_id", "income", "target", "occupation_type", "years_employed"
        )
    ) == [
        (1, 100_000, 1, "Drivers", 0),
        (2, 0, 0, "UNKNOWN", 9999),
        (3, 100_000, 0, "Drivers", None),
        (4, 300_000, 0, "Managers", 0),
        (5, 16_777_216, 1, "Managers", 7),
    ]
    assert collect_rows(fact_df.select("application_id", *MEASURES)) == [
        (1, 3, 1000, 50, 1, 2, 50, 100),
        (2, 1, 500, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 1, 200.5, 200.5),
        (4, 0, 0, 0, 0, 0, 0, 0),
        (5, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert fact_df.filter("loan_amount <> income").isEmpty()


def test_income_ties_are_split_between_quartiles(star):
    assert income.quartile_risk(star).collect() == [
        (1, 2, 0.5, 750, 25, 1),
        (2, 1, 0, 0, 0, 1),
        (3, 1, 0, 0, 0, 0),
        (4, 1, 1, 0, 0, 0),
    ]
    assert income.segments(star).first() == ("Q1 — Low Income", 2, 50, 750, 25, 1)


def test_risk_ranking_lists_defaults_first_and_ranks_ties_equally(star):
    ranking = (
        watch_lists.risk_ranking(star)
        .select("target", "borrower_id", "risk_rank")
        .collect()
    )
    assert ranking == [(1, 1, 1), (1, 5, 2), (0, 2, 1), (0, 3, 2), (0, 4, 2)]


def test_payment_behavior(star):
    assert payments.behavior(star).collect() == [
        (1, 11, 20, 0, 0, -33.25, 1),
        (1, 10, 10, 5, -3, -33.25, 2),
        (1, 10, 10, 10, -30, -33.25, 3),
        (1, 11, 20, 20, -100, -33.25, 4),
        (3, 12, 7, 7, 4, 4, 1),
    ]


def test_cohort_avg_days_late_includes_unlisted_payments(star):
    actual = [
        (row.days_late, row.avg_days_late)
        for row in payments.cohort_behavior(star).collect()
    ]
    assert actual == [(4, 4), (0, -33.25), (-3, -33.25), (-30, -33.25)]
    assert payments.cohort_leaderboard(star, Cohort(gender="M")).collect() == [
        (1, "1", -33.25)
    ]


def test_portfolio_metrics(star):
    mean = Decimal("3455443.20")
    assert portfolio.kpis(star).collect() == [(5, 40, mean, mean, 2)]
    by_education = [("Secondary", 2, 100, 8_438_608), ("Higher", 2, 0, 150_000)]
    assert portfolio.risk_by_education(star).collect() == by_education
    assert portfolio.education_options(star).collect() == [
        (0, "All"),
        (1, "Higher"),
        (2, "Secondary"),
    ]


def test_occupation_row_count_threshold_is_exclusive(star):
    assert portfolio.risk_by_occupation(star).isEmpty()
    assert portfolio.risk_by_occupation(star, more_rows_than=2).isEmpty()
    assert portfolio.risk_by_occupation(star, more_rows_than=1, k=1).collect() == [
        ("Drivers", 2, 50)
    ]


def test_both_income_bounds_are_inclusive(star):
    assert [row[0] for row in collect_rows(portfolio.loan_distribution(star))] == [
        0,
        100_000,
        100_000,
        300_000,
    ]
    filtered_df = portfolio.loan_distribution(star, Cohort("F", "Higher"))
    assert filtered_df.collect() == [
        (300_000, 0, 300_000, "Managers", 0, "F", "Higher")
    ]


def test_double_load_fails_mart_tests_until_repaired(input_dir, warehouse):
    for _ in range(2):
        ingest_folder(input_dir, warehouse)
    assert get_row_counts(warehouse) == [5, 10, 10, 8, 3, 10]
    build = build_and_test(warehouse)
    assert build.star[FACT].count() == 20
    assert collect_rows(
        build.test_results.filter("NOT passed").select(
            "model_name", "test_name", "failures"
        )
    ) == [
        ("dim_employment", "unique", 5),
        (FACT, "unique", 10),
    ]

    repair_double_load(warehouse)
    # Filling nulls made borrower 1's two closed card records identical, so the repair deduplicates them.
    assert get_row_counts(warehouse) == [5, 5, 5, 3, 3, 5]
    assert build_and_test(warehouse).test_results.filter("NOT passed").isEmpty()


def test_load_reports_growth_per_table(spark, warehouse, input_dir):
    warehouse.table("borrowers").append(frame(spark, "borrowers", [(1,), (9,)]))
    warehouse.table("employment").append(frame(spark, "employment", [(40, 1)]))
    assert collect_rows(ingest_folder(input_dir, warehouse).growth()) == [
        ("borrowers", 2, 4, 6, 9),
        ("bureau_records", 0, 5, 5, 5),
        ("employment", 1, 5, 6, 45),
        ("installments", 0, 6, 6, 6),
        ("loan_applications", 0, 5, 5, 5),
        ("previous_loans", 0, 4, 4, 13),
    ]


def test_refresh_does_not_use_stale_build_as_baseline(spark, warehouse, input_dir):
    warehouse.table("loan_applications").append(
        frame(spark, "loan_applications", [(98, 1)])
    )
    segments_df = build_report_from_files(input_dir, warehouse).select(
        "total_applications", "default_rate_pct"
    )
    assert [tuple(row) for row in segments_df.collect()] == [
        (2, 50),
        (1, 0),
        (1, 0),
        (1, 100),
    ]

    warehouse.table("loan_applications").append(
        frame(spark, "loan_applications", [(99, 1)])
    )
    kpis_df = refresh(warehouse, read_raw_files(spark, input_dir))
    assert collect_rows(kpis_df.select("stage", "total_applications")) == [
        ("after", 22),
        ("before", 6),
    ]
