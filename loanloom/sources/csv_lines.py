"""Parse CSV files landed in a table as one row per line, where each file has its own column layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    octet_length,
    replace,
    size,
    transform,
    trim,
    try_element_at,
)

from loanloom.functions.parsing import null_if_missing
from loanloom.operators.joins import lookup_join
from loanloom.sources.csv_files import CSV_OPTIONS, RECORD_END

# Spark's parser stops at or drops some characters, so they are escaped before parsing. Escape sequences
# start with U+FFFE, which must therefore be escaped first.
_ESCAPE_SEQUENCES = {
    "\ufffe": "\ufffe0",
    RECORD_END: "\ufffe1",
    "\n": "\ufffe2",
    "\0": "\ufffe3",
}


def _get_max_field_count(lines: DataFrame) -> int:
    """Return an upper bound on the number of fields per line."""
    comma_count = octet_length("line_text") - octet_length(
        replace("line_text", lit(","))
    )
    return (lines.agg(F.max(comma_count)).first()[0] or 0) + 1


def _split_fields(record: Column, count: int, max_fields: int) -> Column:
    """Return the first ``count`` fields of a CSV record, unquoted but still escaped."""
    for char, escape_sequence in _ESCAPE_SEQUENCES.items():
        record = replace(record, lit(char), lit(escape_sequence))
    # Prepend an empty field so the parser doesn't strip a leading U+FEFF (BOM) from the first value.
    schema = ", ".join(f"field_{i} string" for i in range(count + 1))
    parsed = from_csv(
        concat(lit(","), record),
        schema,
        {**CSV_OPTIONS, "maxColumns": str(max_fields + 1)},
    )
    return transform(
        array(parsed), lambda row: array(*(row[f"field_{i + 1}"] for i in range(count)))
    )[0]


def _unescape_field(field: Column) -> Column:
    for char, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
        field = replace(field, lit(escape_sequence), lit(char))
    return field


def read_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check the header (line 1) of each ``file_id`` for the upper-case names of ``columns``.

    Returns each file's 1-based column ``positions`` and its ``missing_columns``. A file without a header
    is missing all columns. For duplicate names, the first occurrence is used.
    """
    header_lines = lines.filter(col("line_no") == 1)
    width = _get_max_field_count(header_lines)
    names = transform(
        _split_fields(coalesce("line_text", lit("")), width, width), _unescape_field
    )
    required = lit([name.upper() for name in columns])
    return (
        lines.select("file_id")
        .distinct()
        .join(header_lines, "file_id", "left")
        .withColumn("names", names)
        .select(
            "file_id",
            transform(
                required, lambda name: array_position("names", name).cast("int")
            ).alias("positions"),
            array_except(required, "names").alias("missing_columns"),
        )
    )


def rejected_files(headers: DataFrame) -> DataFrame:
    """Return the files that failed header validation, with their missing columns."""
    return headers.filter(size("missing_columns") > 0).select(
        "file_id", "missing_columns"
    )


def read_records(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``file_id`` and the string values of ``columns`` for each data line of files with a valid header.

    Blank lines are skipped. Missing-value placeholders and missing trailing fields become null.
    Lines are parsed independently, so a large file is distributed across many tasks.
    """
    valid_headers = headers.filter(size("missing_columns") == 0).select(
        "file_id", "positions"
    )
    data = lines.filter((col("line_no") > 1) & (trim("line_text") != ""))
    max_pos = valid_headers.agg(F.max(array_max("positions"))).first()[0] or 1
    parsed_df = lookup_join(
        data, "file_id", valid_headers, how="inner", keys_from=lines
    ).select(
        "file_id",
        "positions",
        _split_fields(col("line_text"), max_pos, _get_max_field_count(data)).alias(
            "fields"
        ),
    )
    fields = (
        try_element_at("fields", col("positions")[i]) for i in range(len(columns))
    )
    unescaped_df = parsed_df.select("file_id", *map(_unescape_field, fields)).toDF(
        "file_id", *columns
    )
    return unescaped_df.withColumns(
        {name: null_if_missing(col(name)) for name in columns}
    )
