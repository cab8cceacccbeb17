"""Import another lender's tables from a source system that enforced no constraints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from loanloom.functions.aggregates import COPIES_COLUMN
from loanloom.ingest.constraints import violated_rule_names, assert_row_constraints
from loanloom.ingest.screening import STATUS_COLUMN, REASON_COLUMN
from loanloom.operators import checks
from loanloom.operators.copies import COPY_NO_COL, collapse_duplicates, explode_copies
from loanloom.operators.frames import union_with_label
from loanloom.operators.joins import lookup_join
from loanloom.schemas import TABLE_LOAD_STAGES, TABLES, TableSpec
from loanloom.scratch import spool
from loanloom.session import run_concurrently_by_name
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import QUARANTINE, Batch, Warehouse

IMPORTED = "adopted"
DUPLICATE = "repeat"


class WarehouseNotEmptyError(RuntimeError):
    """Raised when the warehouse already contains rows whose ids could collide with the imported ones."""


def load_imported_rows(source: TableFolder, warehouse: Warehouse) -> DataFrame:
    """Load ``imported_rows`` into an empty warehouse, routing each row by its ``table_name``.

    Ids and values are preserved. Returns each row's ``table_name``, ``row_id``, ``parent_id`` and first
    matching status (``fate``): ``repeat`` (exact duplicate), ``null_key``, ``shared_key`` (primary key
    conflict; all conflicting rows are rejected), ``bad_value``, ``no_parent`` (no imported parent) or
    ``adopted``. Rejected rows are written to ``quarantine/imported_<table>`` with the reason. Rerun an
    interrupted import to resume it.
    """
    batch = Batch(f"adoption of {source.location}")
    warehouse.create_tables()
    if any(
        not warehouse.table(name).has(batch) and not warehouse[name].isEmpty()
        for name in TABLES
    ):
        raise WarehouseNotEmptyError(f"{warehouse.location} holds rows already.")

    def import_table(name: str) -> DataFrame:
        spec = TABLES[name]
        df = (
            source["imported_rows"]
            .filter(col("table_name") == name)
            .select(*spec.schema.names)
        )
        validated_df = spool(_validate_imported_rows(df, spec, warehouse))
        is_valid = col(STATUS_COLUMN) == IMPORTED
        rejected_df = validated_df.filter(~is_valid).drop(COPIES_COLUMN)
        warehouse.table(f"{QUARANTINE}/imported_{name}").replace(rejected_df, batch)
        warehouse.table(name).append(
            assert_row_constraints(
                validated_df.filter(is_valid).select(*df.columns), spec
            ),
            batch,
        )
        return explode_copies(validated_df).select(
            col(spec.key).alias("row_id"),
            (col(spec.parent.key) if spec.parent else lit(None).cast("long")).alias(
                "parent_id"
            ),
            when(col(COPY_NO_COL) > 1, DUPLICATE)
            .otherwise(col(STATUS_COLUMN))
            .alias(STATUS_COLUMN),
        )

    statuses_by_table = {}
    for load_stage in TABLE_LOAD_STAGES:
        statuses_by_table |= run_concurrently_by_name(
            warehouse.spark, import_table, [spec.name for spec in load_stage]
        )
    return union_with_label(statuses_by_table, "table_name")


def _validate_imported_rows(
    df: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> DataFrame:
    """Return distinct rows with their count (``copies``), status (``fate``) and violations (``reason``)."""
    distinct_df = spool(collapse_duplicates(df))
    duplicate_keys = checks.find_duplicate_keys(
        distinct_df.drop(COPIES_COLUMN), spec.key
    ).toDF(spec.key, "_claims")
    flagged_df = lookup_join(distinct_df, spec.key, spool(duplicate_keys))
    rules_by_status = {
        "null_key": {f"{spec.key}_not_null": col(spec.key).isNull()},
        "shared_key": {f"{spec.key}_unique": col("_claims").isNotNull()},
        "bad_value": {check.name: checks.breaks(check) for check in spec.checks},
    }
    if spec.parent:
        parent_keys = warehouse[spec.parent.name].select(
            spec.parent.key, lit(True).alias("_parent")
        )
        flagged_df = lookup_join(
            flagged_df, spec.parent.key, parent_keys, keys_from=distinct_df
        )
        rules_by_status["no_parent"] = {
            f"{spec.parent.key}_has_parent": col("_parent").isNull()
        }
    status_exprs = (
        when(violated_rule_names(rules).isNotNull(), status)
        for status, rules in rules_by_status.items()
    )
    all_rules = {
        name: is_violated
        for rules in rules_by_status.values()
        for name, is_violated in rules.items()
    }
    return flagged_df.select(
        *distinct_df.columns,
        coalesce(*status_exprs, lit(IMPORTED)).alias(STATUS_COLUMN),
        violated_rule_names(all_rules).alias(REASON_COLUMN),
    )
