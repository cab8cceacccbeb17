"""Generic data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from loanloom.operators.copies import collapse_duplicates, row_weight
from loanloom.operators.frames import create_literal_df, union_with_label
from loanloom.operators.joins import prefilter_by_keys, with_join_hint
from loanloom.schemas import ID, TEXT, Check, struct


def count_by_key(df: DataFrame, column: str) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``key_value`` in a column. Rows may be weighted."""
    return collapse_duplicates(df.select(column, row_weight(df)).dropna()).toDF(
        "key_value", "occurrences"
    )


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the ``count_by_key`` rows for keys that occur more than once."""
    return count_by_key(df, column).filter(col("occurrences") > 1)


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNull())


def find_orphan_keys(
    child_df: DataFrame, column: str, parent_keys_df: DataFrame
) -> DataFrame:
    """Return the ``count_by_key`` rows for keys missing from the single-column ``parent_keys_df``.

    Both sides are reduced to one row per key before the join, so hot keys cannot skew it.
    """
    distinct_parents_df = (
        prefilter_by_keys(parent_keys_df.toDF(column), column, to=child_df)
        .toDF("key_value")
        .distinct()
    )
    return count_by_key(child_df, column).join(
        with_join_hint(distinct_parents_df), "key_value", "left_anti"
    )


def breaks(check: Check) -> Column:
    """Return a non-null boolean column that is true for rows violating ``check``."""
    return ~coalesce(expr(check.predicate), lit(True))


def find_domain_violations(
    df: DataFrame, key: str, checks: Iterable[Check]
) -> DataFrame:
    """Return ``key``, ``rule_name`` and ``bad_value`` (as a string) for each input row and violated check."""

    def build_violation(check: Check) -> Column:
        bad_value = col(check.column).cast("string").alias("bad_value")
        return when(
            breaks(check), F.struct(lit(check.name).alias("rule_name"), bad_value)
        )

    violations_df = df.select(
        key, explode(array(*map(build_violation, checks))).alias("finding")
    )
    return violations_df.filter(col("finding").isNotNull()).select(key, "finding.*")


def count_failures(violations_by_check: Mapping[str, DataFrame]) -> DataFrame:
    """Run several checks in one job and return ``check_name`` and ``failures`` for each, including those that pass.

    Each violation row counts as one failure, unless it provides a count in a ``failures`` column.
    """
    spark = next(iter(violations_by_check.values())).sparkSession
    failures_by_check = {
        name: df.select(
            "failures" if "failures" in df.columns else lit(1).alias("failures")
        )
        for name, df in violations_by_check.items()
    }
    zero_counts_df = create_literal_df(
        spark,
        ((name, 0) for name in violations_by_check),
        struct(check_name=TEXT, failures=ID),
    )
    failures_df = union_with_label(failures_by_check, "check_name").unionByName(
        zero_counts_df
    )
    return failures_df.groupBy("check_name").agg(F.sum("failures").alias("failures"))
