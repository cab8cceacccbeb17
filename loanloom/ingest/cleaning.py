"""Clean raw rows: deduplicate, then fill missing values and cast amounts and day counts.

Deduplication must come first. Rows that differ only in whether a value is missing, non-numeric or 0 are
distinct records and are all kept, even though they are identical once defaults are filled in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from loanloom.functions.parsing import null_if_missing, parse_number, to_day, to_money
from loanloom.schemas import MONEY, RawColumnType, RawColumn, RawLayout


def clean(
    raw_df: DataFrame,
    layout: RawLayout,
    apart_by: Sequence[str] = (),
    exact_cents: bool = False,
) -> DataFrame:
    """Deduplicate and clean raw rows, returning the layout's loaded columns.

    Extra columns named in ``apart_by`` are kept and included in the deduplication key.
    """
    return fill_and_convert(
        parse(raw_df, layout, apart_by).dropDuplicates(), layout, exact_cents
    )


def clean_values(
    raw_df: DataFrame, layout: RawLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean rows without deduplicating, passing through the extra columns in ``keep``."""
    return fill_and_convert(parse(raw_df, layout, keep), layout)


def parse(raw_df: DataFrame, layout: RawLayout, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize raw rows so that duplicates compare equal.

    Missing values become null and numbers become doubles, regardless of formatting. Non-numeric text moves
    to a separate column, where it stays distinct from other non-numeric text and from missing values.
    """
    numeric_columns = [
        column.name for column in layout.columns if column.is_numeric_text
    ]
    parsed_df = raw_df.select(
        *(_parse_column(column).alias(column.name) for column in layout.columns),
        *(col(name).alias(_junk(name)) for name in numeric_columns),
        *keep,
    )
    return parsed_df.withColumns(
        {
            _junk(name): when(col(name).isNull(), null_if_missing(col(_junk(name))))
            for name in numeric_columns
        }
    )


def fill_and_convert(
    parsed_df: DataFrame, layout: RawLayout, exact_cents: bool = False
) -> DataFrame:
    """Fill defaults and cast to warehouse types. An amount or day count is null only if out of range.

    With ``exact_cents``, amounts are not narrowed to a 32-bit float.
    """

    def convert_column(column: RawColumn) -> Column:
        value = coalesce(column.name, lit(column.default))
        if column.kind is RawColumnType.AMOUNT:
            return value.try_cast(MONEY) if exact_cents else to_money(value)
        return to_day(value) if column.kind is RawColumnType.DAY else value

    unparsed_columns = [
        _junk(column.name) for column in layout.columns if column.is_numeric_text
    ]
    columns_to_convert = [
        column
        for column in layout.columns
        if column.is_numeric_text or column.default is not None
    ]
    return parsed_df.drop(*unparsed_columns).withColumns(
        {column.name: convert_column(column) for column in columns_to_convert}
    )


def _parse_column(column: RawColumn) -> Column:
    value = col(column.name)
    if column.is_numeric_text:
        return parse_number(value)
    return null_if_missing(value) if column.kind is RawColumnType.LABEL else value


def _junk(name: str) -> str:
    return f"{name}_junk"
