"""Sample a warehouse for development, preserving each sampled borrower's full history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanloom.functions.aggregates import count_where
from loanloom.operators.frames import union_with_label
from loanloom.operators.joins import lookup_join
from loanloom.operators.sampling import DEFAULT_SEED, is_sampled
from loanloom.schemas import (
    BORROWERS,
    TABLE_LOAD_STAGES,
    INSTALLMENTS,
    PREVIOUS_LOANS,
    TableSpec,
)
from loanloom.session import run_concurrently
from loanloom.sources.folder import TableProvider
from loanloom.sources.warehouse import Warehouse


def sample_borrowers(
    source: TableProvider, target: Warehouse, fraction: float, seed: int = DEFAULT_SEED
) -> None:
    """Populate ``target`` with about ``fraction`` of the borrowers and all their related rows.

    Sampling depends only on the borrower id, so it is applied as a filter during each table's scan. The
    semi joins that exclude orphans then process only the sampled rows.
    """

    def copy_sampled_rows(spec: TableSpec) -> None:
        df = source[spec.name]
        if BORROWERS.key in df.columns:
            df = df.filter(is_sampled([BORROWERS.key], fraction, seed))
        if spec.parent:
            parent_keys_df = target[spec.parent.name].select(spec.parent.key)
            df = lookup_join(df, spec.parent.key, parent_keys_df, how="left_semi")
        target.table(spec.name).replace(df.select(*spec.schema.names))

    for stage in TABLE_LOAD_STAGES:
        list(run_concurrently(target.spark, copy_sampled_rows, stage))


def count_borrower_history(tables: TableProvider) -> DataFrame:
    """Count each borrower's ``jobs``, ``applications``, ``bureau_rows``, ``loans`` and ``payments``."""

    def select_unit_counts(table_name: str) -> DataFrame:
        return tables[table_name].select(BORROWERS.key, lit(1).alias("count"))

    payments_per_loan_df = tables[INSTALLMENTS.name].groupBy(PREVIOUS_LOANS.key).count()
    counts_by_kind = {
        "jobs": select_unit_counts("employment"),
        "applications": select_unit_counts("loan_applications"),
        "bureau_rows": select_unit_counts("bureau_records"),
        "loans": select_unit_counts("previous_loans"),
        "payments": payments_per_loan_df.join(
            tables[PREVIOUS_LOANS.name], PREVIOUS_LOANS.key
        ).select(BORROWERS.key, "count"),
    }
    aggregations = (
        count_where(col("kind") == kind, "count").alias(kind) for kind in counts_by_kind
    )
    return (
        union_with_label(
            {"borrowers": select_unit_counts("borrowers"), **counts_by_kind}, "kind"
        )
        .groupBy(BORROWERS.key)
        .agg(*aggregations)
    )
