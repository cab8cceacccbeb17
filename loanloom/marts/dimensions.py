"""Dimension tables keyed by ``borrower_id``. All except employment have one row per borrower."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loanloom.functions.aggregates import mean, sum_money, ratio

BORROWER_KEY = "borrower_id"
LOAN_KEY = "previous_loan_id"


def borrower_attributes(borrowers: DataFrame) -> DataFrame:
    return borrowers.select(
        BORROWER_KEY, "gender", "education", "family_status", "income"
    )


def jobs(employment: DataFrame) -> DataFrame:
    """Return all jobs, including duplicates. In the fact table, applications fan out to one row per job."""
    return employment.select(BORROWER_KEY, "occupation_type", "years_employed")


def credit_profile(bureau_records: DataFrame) -> DataFrame:
    """Aggregate bureau records by borrower. Totals include closed credits. Supports streaming input."""
    return bureau_records.groupBy(BORROWER_KEY).agg(
        count("*").alias("total_bureau_records"),
        F.sum("credit_amount").alias("total_credit_amount"),
        F.sum("overdue_amount").alias("total_overdue_amount"),
        count_if(col("credit_active") == "Active").alias("active_credit_count"),
    )


def previous_loan_summary(previous_loans: DataFrame) -> DataFrame:
    """Aggregate previous loan applications by borrower, regardless of approval status."""
    return previous_loans.groupBy(BORROWER_KEY).agg(
        count("*").alias("previous_loan_count"),
        mean("loan_amount").alias("avg_previous_loan_amount"),
        F.sum("loan_amount").alias("total_previous_loan_amount"),
    )


def payment_profile(installments: DataFrame, previous_loans: DataFrame) -> DataFrame:
    """Aggregate payment history by borrower. This dimension is optional and not used by the fact table.

    Payments are pre-aggregated by loan before the join. This avoids shuffling every row of the largest
    table and prevents loans with many payments from skewing the join.
    """
    loan_stats = installments.groupBy(LOAN_KEY).agg(
        count("*").alias("payments"),
        count_if(col("days_late") > 0).alias("late_payments"),
        count_if(col("payment_amount") < col("installment_amount")).alias(
            "short_payments"
        ),
        F.sum("installment_amount").alias("total_due"),
        F.sum("payment_amount").alias("total_paid"),
        F.max("days_late").alias("max_days_late"),
        F.sum("days_late").alias("total_days"),
        count("days_late").alias("known_days"),
    )
    return (
        loan_stats.join(previous_loans.select(LOAN_KEY, BORROWER_KEY), LOAN_KEY)
        .groupBy(BORROWER_KEY)
        .agg(
            count("*").alias("loans"),
            *(
                F.sum(name).alias(name)
                for name in ("payments", "late_payments", "short_payments")
            ),
            *(sum_money(name).alias(name) for name in ("total_due", "total_paid")),
            F.max("max_days_late").alias("max_days_late"),
            ratio(F.sum("total_days"), F.sum("known_days")).alias("avg_days_late"),
        )
    )
