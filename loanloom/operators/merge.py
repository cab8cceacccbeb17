"""Operators for merging changed rows into a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from loanloom.operators.joins import lookup_join, with_join_hint

CHANGE_TYPE_COL = "change_type"


def replace_rows_by_key(
    target_df: DataFrame, key: str, keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Replace all rows of ``target_df`` that match the distinct keys in ``keys_df`` with ``updates_df``.

    If ``keys_df`` is small enough to broadcast, the target is not shuffled.
    """
    unchanged_df = lookup_join(target_df, key, keys_df.select(key), how="left_anti")
    return unchanged_df.select(*target_df.columns).unionByName(
        updates_df.select(*target_df.columns)
    )


def with_change_type(
    merged_df: DataFrame, key: str, changes_df: DataFrame
) -> DataFrame:
    """Label each merged row with its key's ``change_type`` from ``changes_df``, defaulting to ``unchanged``."""
    labelled_df = merged_df.join(
        with_join_hint(changes_df.select(key, CHANGE_TYPE_COL)), key, "left"
    )
    return labelled_df.withColumn(
        CHANGE_TYPE_COL, coalesce(CHANGE_TYPE_COL, lit("unchanged"))
    )
