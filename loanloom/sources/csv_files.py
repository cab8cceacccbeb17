"""Read and write CSV files with a header, resolving columns by name.

Spark applies a CSV schema by position and uses the first file's header for all files, so a file with a
different column order would silently populate the wrong columns. This module reads each file's header
first, then scans files in groups that share a layout.
"""

import codecs
import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    lit,
    raise_error,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from loanloom.functions.parsing import null_if_missing
from loanloom.operators.frames import union_all
from loanloom.schemas import TEXT
from loanloom.session import run_concurrently
from loanloom.sources.csv_records import RECORD, MalformedCsvError, parse_records
from loanloom.sources.filesystem import FileSystem

# Quotes in quoted fields are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's from_csv treats this Unicode noncharacter as the record terminator.
RECORD_END = "\uffff"

_HEADER_PATTERN = re.compile(
    rf"[\r\n]*+(?P<header>{RECORD})(?P<line_end>\r\n|\n|\r(?=[^\n]))".encode()
)
_HEADER_READ_SIZES = (4 * 1024, 1024**2)


class MissingColumnsError(ValueError):
    """A file's header is missing required columns."""


@dataclass(frozen=True)
class _Layout:
    """The header and line separator that files must share to be scanned together."""

    header: bytes
    line_end: str

    @property
    def names(self) -> list[str]:
        return [
            name.lower()
            for name in next(csv.reader([self.header.decode(errors="replace")]))
        ]


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a CSV file, or from all files in a directory.

    Files are parsed eagerly, once, and materialized in the shared directory. Header matching is
    case-insensitive and extra columns are ignored. LF, CRLF and CR line endings are supported, even mixed
    in one file. Blank lines and repeated headers are skipped, and an unclosed quote raises an error.

    Missing-value placeholders become null. ``schema`` may contain string and integer columns; any other
    non-integer value in an integer column fails the job.
    """
    fs = FileSystem(spark, path)
    non_empty_files = [file for file, size in fs.data_files(path).items() if size > 0]
    if not non_empty_files:
        raise FileNotFoundError(f"There is no CSV data in {path}.")

    groups = defaultdict(list)
    layouts = run_concurrently(
        spark, lambda file: _read_layout(fs, file), non_empty_files, threads=32
    )
    for file, layout in zip(non_empty_files, layouts, strict=True):
        missing_columns = [
            name for name in schema.names if name.lower() not in layout.names
        ]
        if missing_columns:
            raise MissingColumnsError(f"{file} lacks the columns {missing_columns}.")
        glob_escaped_path = re.sub(r"([\\{}\[\]*?])", r"\\\1", file)
        groups[layout].append(glob_escaped_path)

    scans = run_concurrently(
        spark, lambda layout: _scan(spark, groups[layout], layout, schema.names), groups
    )
    return union_all(scans).select(*(_cast_field(field) for field in schema))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with upper-case headers that round-trip through ``read_csv``."""
    df.toDF(*(name.upper() for name in df.columns)).write.options(
        header=True, **CSV_OPTIONS
    ).csv(path)


def _read_layout(fs: FileSystem, file: str) -> _Layout:
    for size in _HEADER_READ_SIZES:
        head = fs.read_start(file, size)
        eof_newline = b"\n" if len(head) < size else b""
        if match := _HEADER_PATTERN.match(
            head.removeprefix(codecs.BOM_UTF8) + eof_newline
        ):
            return _Layout(match["header"], match["line_end"][-1:].decode())
    raise MalformedCsvError(
        f"{file} has no complete header within its first {_HEADER_READ_SIZES[-1]} bytes."
    )


def _scan(
    spark: SparkSession, files: list[str], layout: _Layout, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings from files that share a layout."""
    ddl_schema = ", ".join(f"field_{i} string" for i in range(len(layout.names)))
    selected_fields = [f"field_{layout.names.index(name.lower())}" for name in columns]

    def is_data_record(record: Column) -> Column:
        return (trim(record) != "") & (record.cast("binary") != lit(layout.header))

    def parse_record(record: Column) -> Column:
        error = raise_error("A CSV record holds the non-character U+FFFF.")
        validated = when(record.contains(RECORD_END), error).otherwise(record)
        return from_csv(validated, ddl_schema, CSV_OPTIONS)

    def parse(records: Column) -> Column:
        rows = transform(F.filter(records, is_data_record), parse_record)
        return transform(
            rows,
            lambda row: struct(*(row[field].alias(field) for field in selected_fields)),
        )

    return parse_records(spark, files, layout.line_end, parse).toDF(*columns)


def _cast_field(field: StructField) -> Column:
    text = null_if_missing(col(field.name))
    if field.dataType == TEXT:
        return text.alias(field.name)
    # Tools that store nullable integer columns as floats write values like "-1187.0".
    without_zero_fraction = regexp_replace(text, r"(?<=[0-9])\.0* *\z", "")
    error_message = concat(
        lit(f"Column {field.name} holds a value that is no integer: "), text
    )
    return coalesce(
        text.try_cast(field.dataType),
        without_zero_fraction.try_cast(field.dataType),
        when(text.isNotNull(), raise_error(error_message)),
    ).alias(field.name)
