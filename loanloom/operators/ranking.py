"""Global and per-group top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from loanloom.functions.aggregates import COPIES_COLUMN
from loanloom.scratch import checkpoint

_RANK_COL = "_rank"
_PARTITION_COL = "_partition"
_LEVEL_COL = "_level"


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last, as in standard SQL databases. Spark defaults to nulls first."""
    return [asc_nulls_last(name) for name in columns]


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``rank_col``. The window runs over only those rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col`` if provided.

    Spark turns this filter into a window group limit before the shuffle, so each input partition sends at
    most ``k`` rows per group, regardless of group size. That optimization applies only up to a threshold on
    ``k``; above it, each group is prefiltered per input partition.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = _prefilter_partition_top_k(df, group_cols, order_by, row_number(), k)
    top_df = _filter_by_rank(df, group_cols, order_by, row_number(), k)
    return (
        top_df.withColumnRenamed(_RANK_COL, rank_col)
        if rank_col
        else top_df.drop(_RANK_COL)
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Non-key columns break ties, left to right."""
    tiebreakers = ascending_nulls_last(
        *(name for name in df.columns if name not in key_cols)
    )
    return top_k_per_group(df, key_cols, [*order_by, *tiebreakers], 1)


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    score_cols: Sequence[str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return rows ranked ``k`` or better in their group by descending score, weighted by ``copies``.

    Ties share a rank, so any number of rows can qualify, and a plain ``rank`` window would send them all
    to one task. Instead, ranks are computed for at most the top ``k`` distinct scores of each group and
    joined back to the rows.
    """
    order_by = [desc_nulls_first(name) for name in score_cols]
    candidates_df = checkpoint(
        _prefilter_partition_top_k(df, group_cols, order_by, rank(), k)
    )
    score_counts_df = candidates_df.groupBy(*group_cols, *score_cols).agg(
        F.sum(COPIES_COLUMN).alias(COPIES_COLUMN)
    )
    preceding_count = F.sum(COPIES_COLUMN).over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    ) - col(COPIES_COLUMN)
    join_key = struct(*group_cols, *score_cols).alias(_LEVEL_COL)
    ranks_df = (
        top_k_per_group(score_counts_df, group_cols, order_by, k)
        .select(join_key, (preceding_count + 1).alias(rank_col))
        .filter(col(rank_col) <= k)
        .withColumn(rank_col, col(rank_col).cast("int"))
    )
    return (
        candidates_df.select("*", join_key).join(ranks_df, _LEVEL_COL).drop(_LEVEL_COL)
    )


def _filter_by_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    rank_expr: Column,
    k: int,
) -> DataFrame:
    ranked_df = df.withColumn(
        _RANK_COL, rank_expr.over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col(_RANK_COL) <= k)


def _prefilter_partition_top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    rank_expr: Column,
    k: int,
) -> DataFrame:
    """Keep only each group's top ``k`` within each input partition."""
    tagged_df = df.withColumn(_PARTITION_COL, spark_partition_id())
    return _filter_by_rank(
        tagged_df, [*group_cols, _PARTITION_COL], order_by, rank_expr, k
    ).drop(_PARTITION_COL, _RANK_COL)
