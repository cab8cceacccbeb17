"""Data quality jobs that run on a folder of Parquet tables without modifying them."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.marts.build import build_marts
from loanloom.marts.star import DIMENSIONS, FACT, FACT_SOURCES, StarSchema
from loanloom.quality import audits, input_checks, integrity, mart_tests, repair
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five marts and count the failures of each of their twelve data tests."""
    warehouse = Warehouse.working_copy(TableFolder(spark, data_dir), FACT_SOURCES)
    return mart_tests.run_tests(build_marts(warehouse))


def warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every primary key, foreign key and check constraint in the six stored tables."""
    return integrity.check_constraints(TableFolder(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate key values in the marts, raw applications and raw previous loans."""
    folder = TableFolder(spark, data_dir)
    star = StarSchema(folder)
    marts = {name: star[name] for name in DIMENSIONS} | {
        FACT: star.weighted_fact(mart_tests.MART_KEYS[FACT])
    }
    mart_duplicates_df = input_checks.find_duplicate_keys_by_table(
        marts, mart_tests.MART_KEYS
    )
    return mart_duplicates_df.unionByName(
        input_checks.find_duplicate_keys_by_table(folder, input_checks.RAW_KEYS)
    )


def check_not_null(
    spark: SparkSession, data_dir: str, output: Warehouse | None = None
) -> DataFrame:
    """Return one row per null ID in the raw input and quarantine the full rows in ``output``."""
    output = output or Warehouse.scratch(spark)
    return input_checks.quarantine_null_key_rows(TableFolder(spark, data_dir), output)


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borrower and loan IDs in raw child rows that have no stored or raw parent."""
    folder = TableFolder(spark, data_dir)
    return input_checks.unknown_parents(raw=folder, stored=folder)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned application values that violate a warehouse check constraint."""
    return input_checks.find_invalid_application_values(
        TableFolder(spark, data_dir)["raw_applications"]
    )


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable, out-of-range and distinct values per loaded column before cleaning."""
    return audits.profile_values(TableFolder(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows by expected outcome: duplicate, skipped, orphaned, quarantined or loaded."""
    folder = TableFolder(spark, data_dir)
    return audits.reconcile_load(raw=folder, stored=folder)


def collapsed_records_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borrowers whose exposure is understated because separate bureau records look like duplicates."""
    return audits.audit_collapsed_bureau_records(
        TableFolder(spark, data_dir)["raw_bureau"]
    )


def money_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rounding error that loading introduces in each amount column."""
    return audits.audit_money_precision(TableFolder(spark, data_dir))


def repair_double_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by a repeated load from a working copy and return the removal log."""
    tables = [
        "employment",
        "loan_applications",
        "bureau_records",
        "previous_loans",
        "installments",
    ]
    return repair.repair_double_load(
        Warehouse.working_copy(TableFolder(spark, data_dir), tables)
    )
