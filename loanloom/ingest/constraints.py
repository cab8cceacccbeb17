"""Enforce a table's declared constraints, which Parquet does not support natively."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, concat, concat_ws, lit, nullif, when

from loanloom.operators import checks
from loanloom.operators.joins import prefilter_by_keys, with_join_hint
from loanloom.schemas import TableSpec
from loanloom.sources.folder import TableProvider


class ConstraintError(ValueError):
    """Raised when a batch violates table constraints. ``failures`` counts the violations per constraint."""

    def __init__(self, table: str, failures: Mapping[str, int]):
        super().__init__(f"The batch for {table} breaks constraints: {dict(failures)}")
        self.failures = dict(failures)


def build_row_rules(spec: TableSpec) -> dict[str, Column]:
    """Return the row-level constraints as a mapping of rule name to violation condition."""
    required_columns = ([] if spec.serial else [spec.key]) + (
        [spec.parent.key] if spec.parent else []
    )
    return {
        **{f"{name}_not_null": col(name).isNull() for name in required_columns},
        **{check.name: checks.breaks(check) for check in spec.checks},
    }


def violated_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the violated rules, or null if there are none."""
    return nullif(
        concat_ws(
            ",", *(when(is_violated, name) for name, is_violated in rules.items())
        ),
        lit(""),
    )


def assert_row_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a lazy assertion that fails the job on any row-level violation, without an extra scan."""
    violated_rules = violated_rule_names(build_row_rules(spec))
    error_message = concat(lit(f"A row for {spec.name} breaks "), violated_rules)
    return df.filter(assert_true(violated_rules.isNull(), error_message).isNull())


def find_violations(
    df: DataFrame, spec: TableSpec, tables: TableProvider
) -> dict[str, DataFrame]:
    """Return the violations in ``df`` by constraint name. Foreign keys are checked against ``tables``."""
    violations = {
        name: df.filter(is_violated)
        for name, is_violated in build_row_rules(spec).items()
    }
    if spec.key in df.columns:
        violations[f"{spec.key}_not_null"] = checks.find_null_rows(df, spec.key)
        violations[f"{spec.key}_unique"] = checks.find_duplicate_keys(df, spec.key)
    if spec.parent:
        parent_key = spec.parent.key
        orphan_keys = checks.find_orphan_keys(
            df, parent_key, tables[spec.parent.name].select(parent_key)
        )
        violations[f"{parent_key}_has_parent"] = orphan_keys.withColumnRenamed(
            "occurrences", "failures"
        )
    return violations


def enforce_constraints(
    batch_df: DataFrame, spec: TableSpec, tables: TableProvider
) -> None:
    """Raise ``ConstraintError`` if appending would violate a primary key, foreign key or check constraint."""
    violations = find_violations(batch_df, spec, tables)
    if spec.key in batch_df.columns:
        existing_keys = prefilter_by_keys(
            tables[spec.name].select(spec.key), spec.key, to=batch_df
        ).toDF("key_value")
        incoming_keys = checks.count_by_key(batch_df, spec.key)
        violations[f"{spec.key}_not_stored"] = incoming_keys.join(
            with_join_hint(existing_keys), "key_value"
        )
    failures = dict(
        checks.count_failures(violations).filter(col("failures") > 0).collect()
    )
    if failures:
        raise ConstraintError(spec.name, failures)
