"""Equal-width histograms in exact arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, least, lit, nullif

from loanloom.functions.aggregates import COPIES_COLUMN, rounded_ratio
from loanloom.operators.copies import collapse_duplicates, row_weight
from loanloom.schemas import MONEY
from loanloom.scratch import checkpoint


def histogram(
    df: DataFrame, value_col: str, num_bins: int, count: str, series: Sequence[str] = ()
) -> DataFrame:
    """Count the non-null integers or amounts in ``value_col`` in ``num_bins`` bins spanning its min to max.

    Returns the ``series`` columns, ``bin_no`` (1-based), ``bin_low``, ``bin_high`` and ``count`` for every
    non-empty bin. All series share the same bin edges. The maximum value falls in the last bin, and
    a constant column in the first. Rows may be weighted by ``copies``.

    ``width_bucket`` is not used because it works in doubles and can put an edge value in the wrong bin.
    """
    if num_bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    frequencies_df = checkpoint(
        collapse_duplicates(
            df.select(*series, value_col, row_weight(df)).dropna(subset=value_col)
        )
    )
    low, high = (
        lit(bound).cast(MONEY)
        for bound in frequencies_df.agg(F.min(value_col), F.max(value_col)).first()
    )

    def compute_bin_edge(edge_index: Column) -> Column:
        return rounded_ratio(low * num_bins + (high - low) * edge_index, lit(num_bins))

    bin_index = call_function(
        "div", (col(value_col) - low) * num_bins, nullif(high - low, lit(0))
    )
    bin_no = least(coalesce(bin_index, lit(0)) + 1, lit(num_bins)).cast("int")
    return (
        frequencies_df.groupBy(*series, bin_no.alias("bin_no"))
        .agg(F.sum(COPIES_COLUMN).alias(count))
        .select(
            *series,
            "bin_no",
            compute_bin_edge(col("bin_no") - 1).alias("bin_low"),
            compute_bin_edge(col("bin_no")).alias("bin_high"),
            count,
        )
    )
