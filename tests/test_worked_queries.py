"""Test data quality checks, audits and reports against hand-calculated results. All test data is synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from loanloom.ingest import queries as ingest
from loanloom.marts import queries as marts
from loanloom.models import queries as models
from loanloom.plans import queries as plans
from loanloom.quality import queries as quality
from loanloom.reports import queries as reports
from tests.support import collect_rows, write_tables

LAST_MOMENT = datetime(2025, 3, 9, 23, 59, 59)

STORED_TABLES = {
    "borrowers": [
        (1, "F", 10_000, "Degree"),
        (2, "M", "10000.01", None),
        (3, "F", None, "Degree"),
    ],
    "employment": [(1, 1, 2, "Baker"), (2, 1, 2, "Baker")],
    "loan_applications": [
        (1, 1, 100, None, None, 1),
        (2, 2, 51, None, None, 0),
        (3, 2, None, None, None, None),
        (4, 3, 7, None, None, 0),
    ],
    "bureau_records": [
        (1, 1, "Active", "Card", 10, 1),
        (2, 1, "Active", "Card", -3, None),
        (3, 2, "Active", "Card", 5, 2),
        (4, 2, None, "Card", None, None),
    ],
    "previous_loans": [(10, 1), (11, 1), (12, 2), (13, 3)],
    "installments": [
        *[(1, 10, 10, 9, 30), (2, 10, 10, 10, -9), (3, 11, None, 4, 1)],
        *[(4, 12, 5, 5, 31), (5, 13, 5, None, None), (6, 99, 1, 1, 1)],
    ],
    "cohort_filters": [
        (1, "All", "All", 0, 20_000),
        (2, "All", "All", 0, 10_000),
        (3, "M", "Degree", 0, 20_000),
    ],
}

RAW_TABLES = {
    "raw_applications": [
        (5, "F", "1234567.89", None, -730, None, "Degree", None, "0.005"),
        (5, "F", "+1234567.890", None, -730, None, "Degree", None, "0.005"),
        (6, "M", "12d", 1, 999_999, None, None, None, "-1"),
        (7, "f", "-0.5", 2),
        (
            None,
            "NA",
            "inf",
            0,
            None,
            None,
            None,
            None,
            None,
            "a remark",
            3,
            LAST_MOMENT,
        ),
    ],
    "raw_bureau": [
        *[
            (5, "Active", "Card", "10", "1e13", record_id)
            for record_id in (1, 2, 2, 3, None)
        ],
        *[
            (7, "Active", "Card", "1", "0"),
            (8, "Active", "Card", "1", "0"),
            (1, "Active", "Card", "1", "0"),
        ],
    ],
    "raw_previous": [
        (10, 1, "1"),
        (20, 5, "1"),
        (21, 5, "1"),
        (21, 6, "1"),
        (None, None, "1"),
    ],
    "raw_payments": [
        (20, "5", "5", "-27.9", 1, -30),
        (20, "5.0", "5", "-27.9", 1, -30),
        (20, "5", "5", "-27.9", 2, -1),
        (20, "5", "5", None, 3, 0),
        (21, "5", "5", "-40", 1, -31),
        (22, "16777217", "5", "3e9", 1, 0),
    ],
}

EXPECTED_COHORT_KPIS = [
    (1, 4, Decimal("66.67"), Decimal("10000.01"), Decimal("83.67"), 2),
    (2, 2, 100, 10_000, 100, 2),
    (3, 0, None, None, None, 0),
]

EXPECTED = {
    quality.check_unique: [
        ("dim_employment", "borrower_id", 1, 2),
        ("fact_loan_applications", "application_id", 1, 2),
        ("raw_applications", "sk_id_curr", 5, 2),
        ("raw_previous", "sk_id_prev", 21, 2),
    ],
    quality.check_not_null: [
        ("raw_applications", "sk_id_curr", 3, date(2025, 3, 9)),
        ("raw_previous", "sk_id_curr", 1, None),
        ("raw_previous", "sk_id_prev", 1, None),
    ],
    quality.check_relationship: [
        ("raw_bureau", "sk_id_curr", 8, 1),
        ("raw_payments", "sk_id_prev", 22, 1),
    ],
    quality.check_domain: [
        (7, "gender_in_list", "f"),
        (7, "income_not_negative", "-0.50"),
        (7, "loan_amount_not_negative", "-0.50"),
        (7, "target_in_list", "2"),
    ],
    quality.load_reconciliation: [
        ("raw_applications", 5, 1, 0, 0, 2, 2),
        ("raw_bureau", 8, 4, 0, 2, 1, 1),
        ("raw_payments", 6, 2, 0, 2, 0, 2),
        ("raw_previous", 5, 0, 1, 1, 2, 1),
    ],
    quality.collapsed_records_audit: [(5, 2, 20, 0)],
    quality.money_precision_audit: [
        (
            "raw_applications",
            "amt_income_total",
            3,
            2,
            Decimal("-0.02"),
            Decimal("0.01"),
        ),
        ("raw_bureau", "amt_credit_sum", 8, 0, 0, 0),
        ("raw_bureau", "amt_credit_sum_overdue", 3, 0, 0, 0),
        ("raw_payments", "amt_instalment", 6, 1, -1, 1),
        ("raw_payments", "amt_payment", 6, 0, 0, 0),
        ("raw_previous", "amt_credit", 5, 0, 0, 0),
    ],
    ingest.applications_corrected: [
        (5, Decimal("1234567.89"), Decimal("0.01"), 2, 0),
        (6, None, None, None, 1),
    ],
    reports.true_lateness: [(20, 2, 1, 3, -11.5), (21, 1, 0, -9, -9.0)],
    reports.late_payment_trend: [(-2, 1, 0, 0, None), (-1, 2, 1, 50, 3)],
    reports.credit_exposure_by_type: [
        ("Card", "Active", 3, 2, 12, 3, 7),
        ("Card", None, 1, 1, 0, 0, 0),
    ],
    reports.default_rate_by_lateness: [
        ("1_to_30", 1, 1, 100),
        ("31_to_90", 2, 0, 0),
        ("no_history", 1, 0, 0),
    ],
    reports.cohort_kpis: EXPECTED_COHORT_KPIS,
    reports.cohort_leaderboards: [
        (1, 1, 2, 31),
        (1, 2, 1, Decimal("7.33")),
        (2, 1, 1, Decimal("7.33")),
    ],
    marts.dim_payment_profile: [
        (1, 2, 3, 2, 1, 20, 23, 30, 22 / 3),
        (2, 1, 1, 1, 0, 5, 5, 31, 31.0),
        (3, 1, 1, 0, 0, 5, 0, None, None),
    ],
    plans.cohort_cube: [
        (False, "F", False, "Degree", 10_000, 10_000, 2, 2, 2, 200),
        (False, "F", True, None, 10_000, 10_000, 2, 2, 2, 200),
        (False, "M", False, None, 10_000, 20_000, 2, 1, 0, 51),
        (False, "M", True, None, 10_000, 20_000, 2, 1, 0, 51),
        (True, None, False, "Degree", 10_000, 10_000, 2, 2, 2, 200),
        (True, None, False, None, 10_000, 20_000, 2, 1, 0, 51),
        (True, None, True, None, 10_000, 10_000, 2, 2, 2, 200),
        (True, None, True, None, 10_000, 20_000, 2, 1, 0, 51),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"), **STORED_TABLES, **RAW_TABLES
    )


def compute_divergence(first: list[int], second: list[int]) -> float:
    """Compute the symmetric KL divergence of two lists of per-level counts, smoothed by adding 0.5 to each count."""
    p, q = (
        [(n + 0.5) / (sum(counts) + len(counts) / 2) for n in counts]
        for counts in (first, second)
    )
    return sum((a - b) * math.log(a / b) for a, b in zip(p, q))


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert collect_rows(query(spark, folder)) == EXPECTED[query]


def test_cube_lookup_matches_saved_cohort_kpis(spark, folder):
    result_df = plans.cohort_cube_lookup(spark, folder)
    kpis_df = result_df.select(
        "cohort_id", "total_applications", "default_rate_pct", "total_defaults"
    )
    assert collect_rows(kpis_df) == [
        (*row[:3], row[-1]) for row in EXPECTED_COHORT_KPIS
    ]


def test_value_profile_distinguishes_missing_malformed_and_oversize_values(
    spark, folder
):
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(quality.raw_value_profile(spark, folder))
    }
    assert len(profile) == 22
    assert profile["raw_applications", "amt_income_total"] == (5, 0, 1, 1, 5)
    assert profile["raw_applications", "code_gender"] == (5, 1, 0, 0, 3)
    assert profile["raw_applications", "target"] == (5, 2, 0, 0, 3)
    assert profile["raw_payments", "days_entry_payment"] == (6, 1, 0, 1, 3)


def test_null_key_rows_are_written_with_all_columns(spark, folder, warehouse):
    quality.check_not_null(spark, folder, warehouse)
    assert (
        collect_rows(warehouse["keyless/raw_applications"])
        == RAW_TABLES["raw_applications"][-1:]
    )
    assert collect_rows(warehouse["keyless/raw_previous"]) == [
        (None, None, "1", None, None, 1, None)
    ]
    assert warehouse["keyless/raw_payments"].isEmpty()


def test_payment_profile_overwrites_previous_version(
    spark, folder, warehouse, tmp_path
):
    marts.dim_payment_profile(spark, folder, warehouse)
    updated_dir = write_tables(
        tmp_path / "later", previous_loans=[(10, 8)], installments=[(1, 10)]
    )
    marts.dim_payment_profile(spark, updated_dir, warehouse)
    assert collect_rows(warehouse["dim_payment_profile"]) == [
        (8, 1, 1, 0, 0, 0, 0, None, None)
    ]


def test_information_values_and_drift(spark, folder):
    information = {
        name: metrics
        for name, *metrics in models.attribute_information(spark, folder).collect()
    }
    assert information["gender"] == [
        2,
        pytest.approx(compute_divergence([2, 0], [1, 1])),
    ]
    assert information["family_status"] == [1, pytest.approx(0)]
    drift = {
        name: metrics
        for name, *metrics in models.population_drift(spark, folder).collect()
    }
    assert drift["gender"] == [2, pytest.approx(compute_divergence([2, 1], [1, 1]))]
    assert drift["income"] == [
        3,
        pytest.approx(compute_divergence([2, 1, 0], [1, 0, 1])),
    ]
