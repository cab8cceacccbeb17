"""Parse numeric values from raw strings.

A raw value is *missing* (null or a placeholder such as ``N/A``), *numeric*, or *non-numeric* (any other
text). A number is *out of range* when it would overflow its warehouse column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, lit, split, when

from loanloom.schemas import MONEY, RawColumnType

# The tokens that pandas reads as NA in a CSV file. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Stricter than a cast to double, which would also accept "12d", "NAN" and tabs or line breaks as padding.
NUMBER_PATTERN = r"\A *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)) *\z"

# Exclusive upper bound on the absolute value for each column type.
SIZE_LIMITS = {RawColumnType.AMOUNT: 1e13, RawColumnType.DAY: 2.0**31}


def is_missing(text: Column) -> Column:
    return text.isNull() | _is_missing_token(text)


def null_if_missing(text: Column) -> Column:
    return when(~_is_missing_token(text), text)


def _is_missing_token(text: Column) -> Column:
    """Match ``MISSING_TOKENS`` via one literal, as ``isin`` makes several JVM calls per token and column."""
    return array_contains(split(lit(",".join(MISSING_TOKENS)), ","), text)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null for missing and non-numeric values.

    Adding zero normalizes -0.0 to 0.0; streaming state would otherwise treat them as different keys.
    """
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double") + 0.0)


def fits(number: Column, column_type: RawColumnType) -> Column:
    """Return whether a parsed number is in range for its column type, or null for null input."""
    return F.abs(number) < SIZE_LIMITS[column_type]


def to_money(number: Column) -> Column:
    """Convert an amount as the loader does: narrow to a 32-bit float, then round to cents.

    Narrowing loses precision on large amounts (1234567.89 becomes 1234567.88). It is kept so that new
    rows compare equal to stored ones; ``exact_money`` avoids it. Out-of-range amounts become null.
    """
    return when(
        fits(number, RawColumnType.AMOUNT), number.cast("float").try_cast(MONEY)
    )


def to_day(number: Column) -> Column:
    """Truncate a day count toward zero, returning null if it is out of range."""
    return when(fits(number, RawColumnType.DAY), number.try_cast("int"))


def exact_money(text: Column) -> Column:
    """Parse an amount directly as a decimal, rounded half away from zero to cents.

    Missing, non-numeric and out-of-range values become null. The result has one more digit of precision
    than a money column, because rounding can carry up to 10^13.
    """
    number = parse_number(text)
    # Zero and near-zero amounts may have exponents outside the decimal range, as in "0e999".
    return when(F.abs(number) < 0.001, lit(0).cast("decimal(16,2)")).when(
        fits(number, RawColumnType.AMOUNT), text.try_cast("decimal(16,2)")
    )


def clamp_non_negative(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)
