"""The exact area under the ROC curve."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from loanloom.functions.aggregates import ratio

_RANGE_COL = "_range"
_DECIMAL_COUNT_TYPE = "decimal(19,0)"


def area_under_curve(
    df: DataFrame, group_col: str, score_col: str, label_col: str
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group for a 0/1 label, ignoring null scores.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with ties counted
    as half; it is null if there are no positive-negative pairs. Pairs are never materialized. Rows are counted
    per score and range-partitioned. Cumulative sums then count the concordant pairs within each partition,
    and a second pass over one row per partition adds the concordant pairs across partitions.
    """
    score_counts_df = (
        df.filter(col(score_col).isNotNull())
        .groupBy(group_col, score_col)
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
        .repartitionByRange(group_col, score_col)
        .withColumn(_RANGE_COL, spark_partition_id())
    )
    positives = col("positives").cast(_DECIMAL_COUNT_TYPE)
    negatives = col("negatives")

    def merge_counts(
        counts_df: DataFrame, group_cols: list[str], order_col: str
    ) -> DataFrame:
        """Merge ordered partial counts, adding two points per concordant pair. Ties already count one each."""
        lower_negatives = (
            F.sum(negatives).over(Window.partitionBy(*group_cols).orderBy(order_col))
            - negatives
        )
        scored_df = counts_df.withColumn(
            "points", col("points") + positives * (2 * lower_negatives)
        )
        totals = (
            F.sum(name).alias(name) for name in ("positives", "negatives", "points")
        )
        return scored_df.groupBy(*group_cols).agg(*totals)

    range_counts_df = merge_counts(
        score_counts_df.withColumn("points", positives * negatives),
        [group_col, _RANGE_COL],
        score_col,
    )
    auc = ratio("points", (positives * negatives * 2).cast("double"))
    return merge_counts(range_counts_df, [group_col], _RANGE_COL).select(
        group_col, "positives", "negatives", auc.alias("auc")
    )
