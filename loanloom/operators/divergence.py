"""Divergence between two groups' distributions over the levels of a categorical attribute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, when

from loanloom.functions.aggregates import COPIES_COLUMN, count_where
from loanloom.operators.copies import row_weight

# Additive smoothing for every count, so that a level present in only one group contributes a finite term.
_SMOOTHING = 0.5


def compute_divergence(
    df: DataFrame, attributes: Sequence[str], in_first_group: Column, output_col: str
) -> DataFrame:
    """Compute the number of ``levels`` and the symmetric KL divergence (``output_col``) per ``attribute``.

    The divergence is the sum of (p - q) ln(p / q) over the levels, where p is a level's share of the rows
    matching ``in_first_group`` and q is its share of those that don't. Null is a separate level. The
    divergence is null if either group is empty, and empty input gives an empty result. Rows may be
    weighted by ``copies``.

    Since p and q each sum to 1, the log ratio can be computed from counts instead of shares. This avoids
    joining the totals back to the levels, whose cardinality is unbounded.
    """
    levels = (col(attribute).cast("string") for attribute in attributes)
    counts_df = (
        df.select(in_first_group.alias("in_first"), row_weight(df), *levels)
        .unpivot(["in_first", COPIES_COLUMN], list(attributes), "attribute", "level")
        .groupBy("attribute", "level")
        .agg(
            count_where(col("in_first"), COPIES_COLUMN).alias("first"),
            count_where(~col("in_first"), COPIES_COLUMN).alias("second"),
        )
    )
    p_count = col("first") + _SMOOTHING
    q_count = col("second") + _SMOOTHING
    log_ratio = log(p_count / q_count)
    divergence = F.sum(p_count * log_ratio) / F.sum(p_count) - F.sum(
        q_count * log_ratio
    ) / F.sum(q_count)
    has_both_groups = (F.sum("first") > 0) & (F.sum("second") > 0)
    return counts_df.groupBy("attribute").agg(
        count("*").alias("levels"),
        when(has_both_groups, divergence).alias(output_col),
    )
