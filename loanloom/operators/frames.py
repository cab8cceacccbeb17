"""Helpers for building small DataFrames and unioning large ones."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving its name and type."""
    totals = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in df.drop(*keys).schema
    )
    return df.groupBy(*keys).agg(*totals)


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword."""
    tagged_df = union_with_label(
        {name: df.select() for name, df in dfs.items()}, "frame"
    )
    return tagged_df.agg(*(count_if(col("frame") == name).alias(name) for name in dfs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike ``createDataFrame``, reading it starts no Python worker."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return create_literal_df(spark, [], schema).limit(0)
