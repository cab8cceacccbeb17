import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from loanloom.marts.build import build_marts
from loanloom.marts.star import StarSchema, load_star_schema
from loanloom.plans import dashboard
from loanloom.plans import sql as plans_sql
from loanloom.reports import (
    income,
    payments,
    portfolio,
    queries,
    saved_cohorts,
    sql,
    watch_lists,
)
from loanloom.reports.cohort import Cohort
from loanloom.schemas import TABLES
from loanloom.sources.warehouse import Warehouse, conform_to_schema
from tests.support import assert_matches_sql, frame, collect_rows, run_sql


@pytest.fixture(scope="module")
def built(awkward) -> StarSchema:
    return build_marts(Warehouse.working_copy(awkward))


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (income.quartile_risk, sql.INCOME_QUARTILE_RISK),
        (income.positions, sql.INCOME_NTILE),
        (watch_lists.risk_ranking, sql.RISK_RANKING),
        (portfolio.loan_amount_histogram, sql.LOAN_AMOUNT_HISTOGRAM),
        (payments.cohort_leaderboard, sql.LATE_PAYER_LEADERBOARD),
        (saved_cohorts.cube, plans_sql.COHORT_CUBE),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_on_built_marts_match_reference_sql(
    built, awkward_dir, report, expected
):
    assert_matches_sql(report(built), expected, awkward_dir)


@pytest.mark.parametrize(
    "cohort", [Cohort("F"), Cohort(education="School"), Cohort("M", "Degree", 1)]
)
def test_cohort_filter_matches_prefiltered_borrowers(spark, awkward, built, cohort):
    members = [
        borrower
        for borrower in awkward["borrowers"].collect()
        if cohort.gender in ("All", borrower.gender)
        and cohort.education in ("All", borrower.education)
        and borrower.income is not None
        and cohort.income_min <= borrower.income <= cohort.income_max
    ]
    tables = {name: awkward[name] for name in TABLES} | {
        "borrowers": frame(spark, "borrowers", members)
    }
    for report in (
        portfolio.loan_distribution,
        payments.cohort_behavior,
        payments.cohort_leaderboard,
    ):
        expected = collect_rows(report(StarSchema(tables)))
        assert expected
        assert (
            collect_rows(report(StarSchema(awkward), cohort))
            == collect_rows(report(built, cohort))
            == expected
        )


def test_summaries_avoid_application_employment_join_fanout(spark):
    """Joining one borrower's 100,000 applications and 100,000 jobs gives 10 billion rows, too many to build here."""
    df = spark.range(100_000).selectExpr(
        "id", "1 AS borrower_id", "CAST(id % 2 AS INT) AS target"
    )
    tables = {name: frame(spark, name, []) for name in TABLES} | {
        "borrowers": frame(spark, "borrowers", [(1, "F", 500)]),
        "loan_applications": df.withColumnRenamed("id", "application_id"),
        "employment": df.select("borrower_id", lit("Baker").alias("occupation_type")),
        "previous_loans": frame(spark, "previous_loans", [(9, 1)]),
        "installments": frame(
            spark, "installments", [(1, 9, 1, 1, 30), (2, 9, 1, 1, 10)]
        ),
    }
    star = StarSchema(
        {
            name: conform_to_schema(table, TABLES[name].schema)
            for name, table in tables.items()
        }
    )
    assert portfolio.kpis(star).collect() == [(10**10, 50, 500, None, 5 * 10**9)]
    assert portfolio.risk_by_occupation(star).collect() == [("Baker", 10**10, 50)]
    assert [row[1:3] for row in income.segments(star).collect()] == [
        (25 * 10**8, 50)
    ] * 4
    assert [row[4:] for row in payments.cohort_behavior(star).collect()] == [
        (30, 20, n) for n in (1, 2, 3)
    ]


def test_scatter_sample_is_unbiased_subset_of_most_delayed_payments(spark, data_dir):
    sample_df = queries.due_vs_paid_sample(spark, data_dir)
    population = run_sql(
        f"SELECT {', '.join(sample_df.columns)} FROM ({sql.COHORT_MOST_DELAYED})",
        data_dir,
    )
    sampled_rows = collect_rows(sample_df)
    assert len(sampled_rows) == len(set(sampled_rows)) == min(300, len(population))
    assert set(sampled_rows) <= set(population)
    lower_half = set(
        sorted(population, key=lambda row: row[:2])[: len(population) // 2]
    )
    assert abs(
        len(lower_half.intersection(sampled_rows)) - len(sampled_rows) / 2
    ) <= 0.1 * len(sampled_rows)


def test_publish_dashboard_overwrites_previous_results(built, awkward_dir, warehouse):
    dashboard.publish_dashboard(built, warehouse, Cohort("F"))
    summary_df = dashboard.publish_dashboard(built, warehouse)
    assert_matches_sql(summary_df, plans_sql.DASHBOARD_REFRESH, awkward_dir)
    expected = {
        "portfolio_kpis": sql.PORTFOLIO_KPIS,
        "risk_by_education": sql.RISK_BY_EDUCATION,
        "risk_by_occupation": sql.RISK_BY_OCCUPATION,
        "income_segments": sql.INCOME_SEGMENTS,
        "top_risky_borrowers": plans_sql.TOP_RISKY_BORROWERS,
        "cohort_payment_behavior": sql.COHORT_PAYMENT_BEHAVIOR,
        "loan_distribution": sql.LOAN_DISTRIBUTION,
        "education_options": sql.EDUCATION_OPTIONS,
    }
    for name, statement in expected.items():
        assert_matches_sql(warehouse[f"dashboard/{name}"], statement, awkward_dir)


def test_payment_page_charts_are_consistent_with_records(spark, sample_data, warehouse):
    dashboard.publish_payment_page(
        load_star_schema(spark, str(sample_data / "sf0.01")), warehouse
    )
    records_df = warehouse["payment_page/records"]
    sample_df = warehouse["payment_page/sample"]
    assert (records_df.count(), sample_df.distinct().count()) == (500, 300)
    assert sample_df.exceptAll(records_df.select(*sample_df.columns)).isEmpty()
    bin_stats_df = warehouse["payment_page/histogram"].agg(
        F.sum("payments"), F.min("bin_low"), F.max("bin_high")
    )
    assert (
        bin_stats_df.first()
        == records_df.agg(*(f("days_late") for f in (count, F.min, F.max))).first()
    )


def test_empty_cohort_produces_empty_payment_page(built, warehouse):
    dashboard.publish_payment_page(built, warehouse, Cohort(education="Nobody's"))
    for name in ("records", "histogram", "sample", "leaderboard"):
        assert warehouse[f"payment_page/{name}"].isEmpty()


def test_watch_lists_are_published_as_separate_tables(built, warehouse):
    dashboard.publish_watch_lists(built, warehouse)
    for name in ("defaulted", "non_defaulted"):
        assert collect_rows(
            warehouse[f"watch_lists/{name}"].select("list_name").distinct()
        ) == [(name,)]
