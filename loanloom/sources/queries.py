"""Queries for file parsing and database import and export, run against a directory of Parquet tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from loanloom.ingest.loader import Load
from loanloom.schemas import LOAN_APPLICATIONS, RAW_APPLICATIONS
from loanloom.scratch import checkpoint
from loanloom.sources import csv_lines
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import Warehouse


def csv_scan(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Read the application fields from all landed CSV files, regardless of column order.

    Files whose header is missing a column are reported in the ``rejected_files`` table of ``output``.
    """
    output = output or Warehouse.scratch(spark)
    lines = TableFolder(spark, data_dir)["application_lines"]
    columns = RAW_APPLICATIONS.loaded_schema.names
    headers = output.publish("file_headers", csv_lines.read_headers(lines, columns))
    output.publish("rejected_files", csv_lines.rejected_files(headers))
    return csv_lines.read_records(lines, headers, columns)
