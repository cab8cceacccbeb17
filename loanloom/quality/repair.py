"""Remove duplicates created by running a load twice.

Identical rows can be valid: two payments on a loan often differ only by ID. However, a load writes only one
employment row per borrower, so duplicate *employment* rows prove that a borrower was loaded twice. Only
those borrowers' rows are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from loanloom.functions.aggregates import COPIES_COLUMN
from loanloom.operators.copies import collapse_duplicates
from loanloom.operators.frames import union_with_label
from loanloom.operators.joins import lookup_join
from loanloom.schemas import (
    BORROWERS,
    BUREAU_RECORDS,
    EMPLOYMENT,
    INSTALLMENTS,
    LOAN_APPLICATIONS,
    PREVIOUS_LOANS,
    TableSpec,
)
from loanloom.scratch import checkpoint, spool
from loanloom.session import run_concurrently
from loanloom.sources.warehouse import Batch, PendingWrite, Warehouse

_OTHER_TABLES = (LOAN_APPLICATIONS, BUREAU_RECORDS, INSTALLMENTS)


def find_double_loaded_borrowers(employment_df: DataFrame) -> DataFrame:
    """Return the IDs of borrowers with duplicate employment rows."""
    duplicates_df = collapse_duplicates(
        employment_df.select(*EMPLOYMENT.content_columns)
    ).filter(col(COPIES_COLUMN) > 1)
    return duplicates_df.select(BORROWERS.key).distinct()


def find_duplicate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Map each duplicate row's ID (``removed_id``) to the lowest ID with the same content (``kept_id``).

    The join key is a content hash, so a very large duplicate group can be distributed like any other
    skewed key. The content is also compared directly, so a hash collision cannot remove a row.
    """
    content_cols = spec.content_columns
    df = checkpoint(
        df.select(
            col(spec.key).alias("removed_id"),
            xxhash64(*content_cols).alias("fingerprint"),
            struct(*content_cols).alias("content"),
        )
    )
    originals_df = (
        df.groupBy("fingerprint", col("content").alias("kept_content"))
        .agg(F.min("removed_id").alias("kept_id"), count("*").alias(COPIES_COLUMN))
        .filter(col(COPIES_COLUMN) > 1)
    )
    is_duplicate = (col("content") == col("kept_content")) & (
        col("removed_id") > col("kept_id")
    )
    candidates_df = lookup_join(df, "fingerprint", originals_df, how="inner")
    return candidates_df.filter(is_duplicate).select("removed_id", "kept_id")


def repair_double_load(warehouse: Warehouse) -> DataFrame:
    """Remove double-loaded rows from the four tables with serial IDs and return this run's removal log.

    Removals are logged to ``removed/<table>`` before each table is rewritten. Employment identifies the
    affected borrowers and is rewritten last, so an interrupted repair can be completed by rerunning it.
    """
    borrower_ids_df = spool(find_double_loaded_borrowers(warehouse[EMPLOYMENT.name]))

    def log_removals(spec: TableSpec) -> DataFrame:
        parent_ids_df = borrower_ids_df
        if spec.parent is PREVIOUS_LOANS:
            loans_df = warehouse[PREVIOUS_LOANS.name].select(
                PREVIOUS_LOANS.key, BORROWERS.key
            )
            parent_ids_df = spool(
                lookup_join(
                    loans_df, BORROWERS.key, borrower_ids_df, how="left_semi"
                ).drop(BORROWERS.key)
            )
        table = warehouse.table(spec.name)
        log_table = warehouse.table(f"removed/{spec.name}")
        affected_df = lookup_join(
            table.read(), spec.parent.key, parent_ids_df, how="left_semi"
        )
        batch = Batch("repair", table.version)
        log_table.append(find_duplicate_rows(affected_df, spec), batch)
        return log_table.read(batch)

    specs = (*_OTHER_TABLES, EMPLOYMENT)
    logs = dict(
        zip(
            (spec.name for spec in specs),
            run_concurrently(warehouse.spark, log_removals, specs),
            strict=True,
        )
    )

    def stage_rewrite(spec: TableSpec) -> PendingWrite:
        table = warehouse.table(spec.name)
        removed_ids_df = logs[spec.name].select(col("removed_id").alias(spec.key))
        return table.write(
            table.read().join(removed_ids_df, spec.key, "left_anti"), replace=True
        )

    for pending_write in run_concurrently(warehouse.spark, stage_rewrite, specs):
        pending_write.publish()
    return union_with_label(logs, "table_name")
