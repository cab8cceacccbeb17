"""Operators that collapse duplicate rows into weighted rows and expand them again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from loanloom.functions.aggregates import COPIES_COLUMN
from loanloom.operators.sizing import get_shuffle_partitions
from loanloom.scratch import checkpoint

COPY_NO_COL = "copy_no"


def row_weight(df: DataFrame) -> Column:
    """Return the ``copies`` weight column, or a literal 1 if the DataFrame is unweighted."""
    return (
        col(COPIES_COLUMN)
        if COPIES_COLUMN in df.columns
        else lit(1).alias(COPIES_COLUMN)
    )


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's count in ``copies``. Existing weights are summed."""
    return df.groupBy(*df.drop(COPIES_COLUMN).columns).agg(
        F.sum(row_weight(df)).alias(COPIES_COLUMN)
    )


def explode_copies(df: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``copies`` times, at least once, numbering its copies from 1 in ``copy_no``.

    Rows with at most ``chunk`` copies are exploded without a shuffle. The rest are first split into chunks
    and repartitioned across the cluster, so no single task has to generate all of a large group.
    """
    copies = col(COPIES_COLUMN)

    def explode_chunk(chunk_df: DataFrame, start: Column) -> DataFrame:
        return chunk_df.withColumn(
            COPY_NO_COL, explode(sequence(start, least(start + chunk - 1, copies)))
        )

    chunks_df = (
        df.filter(copies > chunk)
        .withColumn(COPY_NO_COL, explode(sequence(lit(1), copies, lit(chunk))))
        .repartition(get_shuffle_partitions(df), *df.columns, COPY_NO_COL)
    )
    small_groups_df = explode_chunk(df.filter(copies <= chunk), lit(1))
    return small_groups_df.unionByName(explode_chunk(chunks_df, col(COPY_NO_COL))).drop(
        COPIES_COLUMN
    )


def except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference: k copies of a row in ``df`` and m in ``other_df`` leave max(k - m, 0).

    Equivalent to ``exceptAll``, but avoids materializing all remaining copies of a row in one task's memory.
    """
    signed_df = df.withColumn(COPIES_COLUMN, lit(1)).unionByName(
        other_df.withColumn(COPIES_COLUMN, lit(-1))
    )
    return explode_copies(
        checkpoint(collapse_duplicates(signed_df).filter(col(COPIES_COLUMN) > 0))
    ).drop(COPY_NO_COL)
