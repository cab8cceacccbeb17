"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from loanloom.marts.star import StarSchema
from loanloom.schemas import SCHEMAS
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import PendingWrite

# Disable broadcast joins and partition coalescing so small inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Session settings for each dataset. Every query is tested against all of these datasets.
SETTINGS_BY_DATASET = {"sample": {}, "awkward": LARGE_DATA_SETTINGS, "empty": {}}

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_arrow_table(
    schema: StructType, rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from dicts or sequences of leading column values.

    Omitted columns default to null, except ``delivery_no``, which defaults to 1.
    """
    records = [
        dict(row) if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    for record in records:
        record.setdefault("delivery_no", 1)
        for field in schema:
            if (
                isinstance(field.dataType, DecimalType)
                and record.get(field.name) is not None
            ):
                record[field.name] = Decimal(str(record[field.name]))
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a known table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(build_arrow_table(struct, rows), struct)


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every known table to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def create_star_schema(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence | Mapping]
) -> StarSchema:
    return StarSchema(TableFolder(spark, write_tables(folder, **tables)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, nulls last. Floats are inexact, so they are only used to break ties."""

    def sort_key(row: tuple) -> list:
        exact_values = [None if isinstance(value, float) else value for value in row]
        float_values = [value for value in row if isinstance(value, float)]
        return [[(value is None, value) for value in exact_values], float_values]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)) and len(got) == len(
            wanted
        ), f"{got} instead of {wanted}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(
            zip(expected.columns, types)
        ), f"{actual.dtypes} instead of {types}"
        assert_same_rows(actual.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = dict(
        df.select(spark_partition_id().alias("task")).groupBy("task").count().collect()
    )
    return max(row_counts.values()) / sum(row_counts.values())


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_after_last_batch(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor was lost.")

    return df.mapInArrow(fail_after_last_batch, df.schema)


class Crash(Exception):
    """Simulated crash of the process running a job."""


@contextmanager
def crashing_at(table: str) -> Iterator[None]:
    """Simulate a crash after the files for ``table`` are written but before they are published."""
    original_publish = PendingWrite.publish

    def publish_or_crash(pending_write: PendingWrite) -> None:
        if pending_write.table.location.endswith(f"/{table}"):
            raise Crash(table)
        original_publish(pending_write)

    with patch.object(PendingWrite, "publish", publish_or_crash):
        yield


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
