"""Exact totals, means and rates.

Means are computed from exact sums and counts, so they never depend on partitioning and are rounded only
once. ``weight`` is the number of rows each input row represents, which lets a job aggregate collapsed
duplicates without exploding them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

from loanloom.schemas import MONEY, MONEY_TOTAL

# Conventional name of the weight column for collapsed duplicates.
COPIES_COLUMN = "copies"

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 otherwise, for use in conditional counts."""
    return when(condition, 1).otherwise(0).cast("long")


def count_where(condition: Column, weight: ColumnOrName) -> Column:
    """Return the weighted count of rows matching ``condition``; null only for empty input."""
    return F.sum(when(condition, _to_column(weight)).otherwise(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is 0."""
    return try_divide(_to_column(total).cast("double"), count)


def rounded_ratio(
    total: ColumnOrName, count: ColumnOrName, result_type: DecimalType = MONEY
) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimals, or null if ``count`` is 0.

    Rounding Spark's ``avg`` would cause double rounding, as it keeps only six decimal places. This
    quotient keeps fifteen, enough to round correctly for counts up to 10^13.
    """
    quotient = try_divide(
        _to_column(total).cast(MONEY_TOTAL), _to_column(count).cast("decimal(20,0)")
    )
    return F.round(quotient, 2).cast(result_type)


def _sum_and_count(
    value: ColumnOrName, weight: ColumnOrName | None
) -> tuple[Column, Column]:
    value = _to_column(value)
    if weight is None:
        return F.sum(value), F.count(value)
    return F.sum(value * _to_column(weight)), count_where(value.isNotNull(), weight)


def mean(value: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Return the unrounded mean of the non-null values."""
    return ratio(*_sum_and_count(value, weight))


def rounded_mean(
    value: ColumnOrName,
    weight: ColumnOrName | None = None,
    result_type: DecimalType = MONEY,
) -> Column:
    """Return the mean of the non-null values, rounded to two decimals."""
    return rounded_ratio(*_sum_and_count(value, weight), result_type)


def percentage(flag: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Return the percentage of ones among the non-null values of a 0/1 column, rounded to two decimals."""
    positive_count, count = _sum_and_count(flag, weight)
    return rounded_ratio(positive_count * 100, count)
