"""The three recurring analyses, computed from the bucketed tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from pyspark.sql.types import DecimalType, DoubleType, NumericType, StructField

from loanloom.functions.aggregates import coalesce_zero
from loanloom.marts.arrangement import Arrangement
from loanloom.marts.star import FACT, StarSchema
from loanloom.operators.frames import union_with_label
from loanloom.reports import income, payments, watch_lists
from loanloom.session import run_concurrently_by_name
from loanloom.sources.warehouse import Warehouse

_EXACT_TOTAL_TYPE = DecimalType(38, 2)


def publish_analyses(
    warehouse: Warehouse, num_buckets: int | None = None
) -> dict[str, DataFrame]:
    """Overwrite the ``analyses/`` tables and return them as written, along with the bucketed fact table.

    The warehouse's bucketed layouts are rebuilt first unless they are up to date.
    """
    layouts = Arrangement.current(warehouse, num_buckets)
    star = StarSchema({}, {FACT: layouts.fact()})
    payment_history = layouts.payments()
    report_builders = {
        "income_quartile_risk": lambda: income.quartile_risk(star),
        "risk_ranking": lambda: watch_lists.risk_ranking(star),
        "payment_behavior": lambda: payments.compute_behavior_from_parts(
            payment_history.payment_parts, payment_history.loans
        ),
    }

    def publish(name: str) -> DataFrame:
        return warehouse.publish(f"analyses/{name}", report_builders[name]())

    return {
        FACT: star[FACT],
        **run_concurrently_by_name(warehouse.spark, publish, report_builders),
    }


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, non-null count and exact or floating-point sum per dataset and numeric column."""

    def build_column_totals(field: StructField) -> Column:
        column = col(field.name)
        is_float = field.dataType == DoubleType()
        exact_sum = (
            lit(None)
            if is_float
            else coalesce_zero(F.sum(column.cast(_EXACT_TOTAL_TYPE)))
        )
        float_sum = coalesce_zero(F.sum(column)) if is_float else lit(None)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count(column).alias("known_values"),
            exact_sum.cast(_EXACT_TOTAL_TYPE).alias("exact_total"),
            float_sum.cast("double").alias("float_total"),
        )

    def summarize(df: DataFrame) -> DataFrame:
        numeric_fields = [
            field for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        return df.agg(
            array(*map(build_column_totals, numeric_fields)).alias("totals")
        ).select(inline("totals"))

    return union_with_label(
        {name: summarize(df) for name, df in datasets.items()}, "dataset"
    )
