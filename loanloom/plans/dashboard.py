"""Publish small, precomputed tables so that the dashboard never queries the marts directly."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from loanloom.functions.aggregates import sum_money
from loanloom.marts.dimensions import BORROWER_KEY
from loanloom.marts.star import StarSchema
from loanloom.operators.frames import union_with_label, union_all
from loanloom.reports import income, payments, portfolio, watch_lists
from loanloom.reports.cohort import DEFAULT_COHORT, Cohort
from loanloom.schemas import MONEY_TOTAL
from loanloom.scratch import checkpoint
from loanloom.session import run_concurrently_by_name, run_concurrently
from loanloom.sources.warehouse import Warehouse

# Maximum number of applications shown in the dashboard's explorer.
EXPLORER_ROW_LIMIT = 5000

# Result set -> the column summed as its control total, which lets consumers verify completeness.
CONTROL_COLUMNS = {
    "portfolio_kpis": "total_defaults",
    "risk_by_education": "default_rate_pct",
    "risk_by_occupation": "default_rate_pct",
    "income_segments": "avg_credit_exposure",
    "top_risky_borrowers": "total_overdue_amount",
    "cohort_payment_behavior": "days_late",
}


def publish_dashboard(
    star: StarSchema, output: Warehouse, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Overwrite the eight result sets under ``dashboard/`` and return their row counts and control totals.

    The cohort filter applies only to the payments and the explorer; the other sets cover the whole portfolio.
    """
    report_builders = {
        "portfolio_kpis": lambda: portfolio.kpis(star),
        "risk_by_education": lambda: portfolio.risk_by_education(star),
        "risk_by_occupation": lambda: portfolio.risk_by_occupation(star),
        "income_segments": lambda: income.segments(star),
        "top_risky_borrowers": lambda: watch_lists.watch_lists(star),
        "cohort_payment_behavior": lambda: payments.cohort_behavior(star, cohort),
        "loan_distribution": lambda: portfolio.loan_distribution(star, cohort).limit(
            EXPLORER_ROW_LIMIT
        ),
        "education_options": lambda: portfolio.education_options(star),
    }

    def summarize(name: str, df: DataFrame) -> DataFrame:
        control_total = (
            sum_money(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else lit(None)
        )
        return df.agg(
            count("*").alias("row_count"),
            control_total.cast(MONEY_TOTAL).alias("control_total"),
        )

    published = _publish_all(output, "dashboard", report_builders)
    return union_with_label(
        {name: summarize(name, df) for name, df in published.items()}, "dataset"
    )


def publish_payment_page(
    star: StarSchema, output: Warehouse, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Replace the four tables under ``payment_page/``, and return its leaderboard.

    The page is about the cohort's 500 most delayed payments: its charts summarize those records only. For
    the whole cohort, see ``reports.payments``.
    """
    payments_df = output.publish(
        "payment_page/records", payments.cohort_behavior(star, cohort)
    )
    chart_builders = {
        "histogram": lambda: payments.compute_days_late_histogram(payments_df),
        "sample": lambda: payments.due_vs_paid_sample(payments_df),
        "leaderboard": lambda: payments.leaderboard(
            payments_df.select(BORROWER_KEY, "avg_days_late").distinct()
        ),
    }
    return _publish_all(output, "payment_page", chart_builders)["leaderboard"]


def publish_watch_lists(star: StarSchema, output: Warehouse) -> DataFrame:
    """Replace one table per watch list under ``watch_lists/``, and return the rows of both."""
    watch_lists_df = checkpoint(watch_lists.watch_lists(star))

    def publish(name: str) -> DataFrame:
        return output.publish(
            f"watch_lists/{name}", watch_lists_df.filter(col("list_name") == name)
        )

    return union_all(
        run_concurrently(output.spark, publish, watch_lists.LIST_NAMES.values())
    )


def _publish_all(
    output: Warehouse,
    folder: str,
    report_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    return run_concurrently_by_name(
        output.spark,
        lambda name: output.publish(f"{folder}/{name}", report_builders[name]()),
        report_builders,
    )
