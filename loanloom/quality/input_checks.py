"""Pre-load checks on raw input. Each returns the issues that the data provider needs to correct."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_date

from loanloom.ingest.cleaning import clean
from loanloom.ingest.screening import APPLICATION_TABLES, validate_applications
from loanloom.operators import checks
from loanloom.operators.frames import union_all
from loanloom.schemas import RAW_APPLICATIONS, RAW_LAYOUTS, RawColumnType, RawLayout
from loanloom.session import run_concurrently
from loanloom.sources.folder import TableProvider
from loanloom.sources.warehouse import Warehouse

# Raw tables that should have one row per ID, mapped to their key column.
RAW_KEYS = {"raw_applications": "sk_id_curr", "raw_previous": "sk_id_prev"}

# Child table -> (foreign key column, stored parent table, raw parent table).
_FOREIGN_KEYS = {
    "raw_bureau": ("sk_id_curr", "borrowers", "raw_applications"),
    "raw_previous": ("sk_id_curr", "borrowers", "raw_applications"),
    "raw_payments": ("sk_id_prev", "previous_loans", "raw_previous"),
}


def find_duplicate_keys_by_table(
    tables: TableProvider, keys: Mapping[str, str]
) -> DataFrame:
    """Return the duplicate key values in each table. ``keys`` maps table names to key columns."""
    return union_all(
        _with_table_and_column(checks.find_duplicate_keys(tables[t], key), t, key)
        for t, key in keys.items()
    )


def quarantine_null_key_rows(raw: TableProvider, output: Warehouse) -> DataFrame:
    """Write full rows with a null ID to ``keyless/<table>`` and return one row per null ID.

    The result includes the delivery number and recorded date so the data provider can trace each row.
    """

    def quarantine_rows(layout: RawLayout) -> DataFrame:
        id_cols = [
            column.name for column in layout.columns if column.kind is RawColumnType.ID
        ]
        has_null_id = " OR ".join(f"{name} IS NULL" for name in id_cols)
        df = output.publish(
            f"keyless/{layout.name}", raw[layout.name].filter(has_null_id)
        )
        audit_cols = ["delivery_no", to_date("recorded_at").alias("recorded_on")]
        return union_all(
            _with_table_and_column(
                checks.find_null_rows(df, c).select(*audit_cols), layout.name, c
            )
            for c in id_cols
        )

    return union_all(
        run_concurrently(output.spark, quarantine_rows, RAW_LAYOUTS.values())
    )


def unknown_parents(raw: TableProvider, stored: TableProvider) -> DataFrame:
    """Return raw foreign key values with no stored or raw parent, with a ``child_rows`` count for each."""

    def find_orphans(
        child: str, column: str, stored_parent: str, raw_parent: str
    ) -> DataFrame:
        stored_ids_df = stored[stored_parent].select(
            RAW_LAYOUTS[child].stored_names[column]
        )
        orphans_df = checks.find_orphan_keys(
            raw[child], column, stored_ids_df.union(raw[raw_parent].select(column))
        )
        return _with_table_and_column(
            orphans_df.withColumnRenamed("occurrences", "child_rows"), child, column
        )

    return union_all(
        find_orphans(child, *foreign_key)
        for child, foreign_key in _FOREIGN_KEYS.items()
    )


def find_invalid_application_values(raw_applications: DataFrame) -> DataFrame:
    """Return the cleaned application values that violate a warehouse check constraint."""
    validated_df = validate_applications(clean(raw_applications, RAW_APPLICATIONS))
    value_checks = [check for spec in APPLICATION_TABLES for check in spec.checks]
    violations_df = checks.find_domain_violations(
        validated_df, "borrower_id", value_checks
    )
    return violations_df.withColumnRenamed("borrower_id", "sk_id_curr")


def _with_table_and_column(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(
        lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
    )
