"""Derive actual application values in place of the warehouse's legacy placeholder values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from loanloom.functions.parsing import exact_money
from loanloom.ingest import screening
from loanloom.ingest.cleaning import clean_values
from loanloom.schemas import MONEY, RAW_APPLICATIONS

DAYS_PER_YEAR = 365


def correct_applications(raw_df: DataFrame) -> DataFrame:
    """Return distinct valid applications with the requested amount, exact cents and full years employed.

    Invalid or negative amounts become null rather than 0. The source records employment as a negative day
    offset from the application date, so a positive value, such as the "unemployed" sentinel, yields null.
    """
    with_raw_values_df = raw_df.withColumns(
        {"income_text": col("amt_income_total"), "days": col("days_employed")}
    )
    cleaned_df = clean_values(
        with_raw_values_df, RAW_APPLICATIONS, keep=["income_text", "amt_credit", "days"]
    )
    days = col("days").cast("long")
    return (
        screening.accepted(screening.validate_applications(cleaned_df))
        .select(
            "borrower_id",
            _parse_valid_amount("income_text").alias("income"),
            _parse_valid_amount("amt_credit").alias("loan_amount"),
            when(days <= 0, floor(-days / DAYS_PER_YEAR))
            .cast("int")
            .alias("years_employed"),
            "target",
        )
        .distinct()
    )


def _parse_valid_amount(column_name: str) -> Column:
    amount = exact_money(col(column_name))
    return when(amount >= 0, amount.try_cast(MONEY))
