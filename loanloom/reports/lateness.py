"""Reports on payment delays relative to the due day.

For loaded files, the warehouse's ``days_late`` column holds only the payment day. These reports read the
raw payments instead, which also include the due day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, when

from loanloom.functions.aggregates import mean, percentage, rounded_mean
from loanloom.functions.parsing import to_day
from loanloom.ingest.cleaning import parse
from loanloom.schemas import RAW_PAYMENTS

DAYS_PER_MONTH = 30


def compute_payment_delays(raw_payments: DataFrame) -> DataFrame:
    """Compute the ``delay`` in days for each payment with a non-null loan ID, due day and payment day.

    Payments are deduplicated, but identical payments toward different installments are kept.
    """
    scheduled_df = raw_payments.dropna(subset=["sk_id_prev", "days_instalment"])
    payments_df = parse(
        scheduled_df, RAW_PAYMENTS, keep=["num_instalment", "days_instalment"]
    ).distinct()
    delay = to_day(col("days_entry_payment")).cast("long") - col("days_instalment")
    return payments_df.select(
        col("sk_id_prev").alias("previous_loan_id"),
        col("days_instalment").alias("due_day"),
        delay.alias("delay"),
    ).filter(col("delay").isNotNull())


def summarize_by_loan(raw_payments: DataFrame) -> DataFrame:
    """Return the total and late payment counts and the maximum and average delay for each loan."""
    return (
        compute_payment_delays(raw_payments)
        .groupBy("previous_loan_id")
        .agg(
            count("*").alias("payments"),
            count_if(col("delay") > 0).alias("late_payments"),
            F.max("delay").alias("max_delay"),
            mean("delay").alias("avg_delay"),
        )
    )


def compute_monthly_trend(raw_payments: DataFrame) -> DataFrame:
    """Compute the percentage and average delay of late payments per due month.

    Month -1 ends at the current application date.
    """
    is_late = col("delay") > 0
    month_no = floor(col("due_day") / DAYS_PER_MONTH).cast("int")
    return (
        compute_payment_delays(raw_payments)
        .groupBy(month_no.alias("month_no"))
        .agg(
            count("*").alias("payments"),
            count_if(is_late).alias("late_payments"),
            percentage(is_late.cast("int")).alias("late_pct"),
            rounded_mean(when(is_late, col("delay"))).alias("avg_late_delay"),
        )
    )
