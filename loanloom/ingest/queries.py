"""Ingest jobs that run on a directory of Parquet tables.

Jobs that modify tables run against a copy in the cluster's shared directory, so they preview a load
without changing ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.ingest import adoption, corrections, strict, subset, upsert
from loanloom.ingest.cleaning import clean
from loanloom.ingest.loader import Load
from loanloom.operators import sampling
from loanloom.operators.frames import count_rows, union_with_label
from loanloom.operators.sampling import DEFAULT_SEED
from loanloom.schemas import (
    RAW_APPLICATIONS,
    RAW_BUREAU,
    RAW_PAYMENTS,
    RAW_PREVIOUS,
    TABLES,
)
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import Batch, Warehouse


def clean_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate applications and fill in missing gender, income and target values."""
    return clean(TableFolder(spark, data_dir)["raw_applications"], RAW_APPLICATIONS)


def clean_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bureau records and fill in missing status, type and amount values."""
    return clean(TableFolder(spark, data_dir)["raw_bureau"], RAW_BUREAU)


def clean_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate previous applications and fill in missing status, type and amount values."""
    return clean(TableFolder(spark, data_dir)["raw_previous"], RAW_PREVIOUS)


def clean_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments, casting amounts to decimals and the payment day to an integer."""
    return clean(TableFolder(spark, data_dir)["raw_payments"], RAW_PAYMENTS)


def _rows_loaded(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Load the given tables and return the rows appended to the last one."""
    folder = TableFolder(spark, data_dir)
    return (
        Load(Warehouse.working_copy(folder, tables), folder)
        .run(tables)
        .added(tables[-1])
    )


def load_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new borrowers loaded from the raw applications."""
    return _rows_loaded(spark, data_dir, "borrowers")


def load_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employment records loaded from the raw applications, one per borrower."""
    return _rows_loaded(spark, data_dir, "employment")


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw applications and return them with their generated ids."""
    return _rows_loaded(spark, data_dir, "loan_applications")


def load_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bureau records appended for existing and new borrowers."""
    return _rows_loaded(spark, data_dir, "borrowers", "bureau_records")


def load_previous_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous loans appended for existing and new borrowers."""
    return _rows_loaded(spark, data_dir, "borrowers", "previous_loans")


def load_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments appended for existing and new loans."""
    return _rows_loaded(spark, data_dir, "borrowers", "previous_loans", "installments")


def ingest_idempotent_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw input twice, skipping existing rows, and count the rows each load adds per table."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.working_copy(folder)
    first_load = Load(warehouse, folder, skip_stored_rows=True).run()
    second_load = Load(warehouse, folder, skip_stored_rows=True).run()
    counts = {
        name: count_rows(
            rows_offered=first_load.offered[name],
            added_first=first_load.added(name),
            added_second=second_load.added(name),
            rows_after=warehouse[name],
        )
        for name in TABLES
    }
    return union_with_label(counts, "table_name")


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the application deliveries with no invalid rows, and return each delivery's validation result."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.working_copy(
        folder, ["borrowers", "employment", "loan_applications"]
    )
    return strict.load_valid_deliveries(
        warehouse, folder["raw_applications"], Batch.new()
    )


def upsert_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert from the latest applications and return all borrowers, marked as inserted, updated or unchanged."""
    folder = TableFolder(spark, data_dir)
    warehouse = Warehouse.working_copy(folder, ["borrowers"])
    return upsert.upsert_borrowers(warehouse, folder["raw_applications"], Batch.new())


def applications_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid applications with the actual requested amount, exact cents and corrected years of employment."""
    return corrections.correct_applications(
        TableFolder(spark, data_dir)["raw_applications"]
    )


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of exactly ``fraction`` of the raw payments."""
    payments_df = TableFolder(spark, data_dir)["raw_payments"].select(
        *RAW_PAYMENTS.loaded_schema.names
    )
    return sampling.sample_fraction(payments_df, fraction, seed)


def sample_by_borrower(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``fraction`` of the borrowers into a scratch warehouse and count each one's related rows."""
    sample_warehouse = Warehouse.scratch(spark)
    subset.sample_borrowers(
        TableFolder(spark, data_dir), sample_warehouse, fraction, seed
    )
    return subset.count_borrower_history(sample_warehouse)


def adopt_warehouse(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Build a valid warehouse in ``output`` from the imported rows and return each row's import status."""
    return adoption.load_imported_rows(
        TableFolder(spark, data_dir), output or Warehouse.scratch(spark)
    )
