"""Validate input rows and assign each a load status.

Each ``validate_`` function takes cleaned rows, renames their columns to the warehouse names and adds a status
(``fate``) and, for quarantined rows, a ``reason``. It modifies no tables and drops no rows, so the loader,
the streaming jobs and the reconciliation report can all share the same rules.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, lit, when

from loanloom.functions.parsing import clamp_non_negative
from loanloom.ingest.constraints import violated_rule_names, build_row_rules
from loanloom.operators.checks import find_duplicate_keys
from loanloom.operators.joins import lookup_join, prefilter_by_keys, with_join_hint
from loanloom.operators.ranking import first_per_key
from loanloom.schemas import (
    BORROWERS,
    EMPLOYMENT,
    LOAN_APPLICATIONS,
    PREVIOUS_LOANS,
    RAW_APPLICATIONS,
    RAW_BUREAU,
    RAW_PAYMENTS,
    RAW_PREVIOUS,
    RawLayout,
)
from loanloom.scratch import spool

STATUS_COLUMN = "fate"
REASON_COLUMN = "reason"

# Row statuses, in order of precedence.
ALREADY_STORED = "already_stored"
ORPHAN = "orphan"
QUARANTINED = "quarantined"
LOADED = "loaded"

# The tables populated from application rows.
APPLICATION_TABLES = (BORROWERS, EMPLOYMENT, LOAN_APPLICATIONS)

_BORROWER_KEY = BORROWERS.key
_LOAN_KEY = PREVIOUS_LOANS.key


def build_application_rules() -> dict[str, Column]:
    """Build the validation rules for applications, which must satisfy the constraints of all three tables."""
    rules = {
        name: is_violated
        for spec in APPLICATION_TABLES
        for name, is_violated in build_row_rules(spec).items()
    }
    return rules | _build_size_rules(RAW_APPLICATIONS)


def validate_applications(cleaned_df: DataFrame) -> DataFrame:
    """Mark invalid applications as quarantined.

    For consistency with existing warehouse rows, two columns don't match their names:
    ``loan_amount`` holds the income, and ``years_employed`` holds a day count with negatives clamped to 0.
    See ``corrections.correct_applications`` for the corrected values.
    """
    df = cleaned_df.withColumnsRenamed(RAW_APPLICATIONS.stored_names).withColumns(
        {
            "loan_amount": col("income"),
            "years_employed": clamp_non_negative(col("years_employed")),
            "occupation_type": coalesce("occupation_type", lit("UNKNOWN")),
        }
    )
    return _assign_status(df, build_application_rules())


def validate_bureau(
    cleaned_df: DataFrame, borrowers_df: DataFrame, raw_df: DataFrame | None = None
) -> DataFrame:
    """Mark records of unknown borrowers as orphans and those with overflowing amounts as quarantined.

    Here and below, joins are planned from the keys in ``raw_df``, if given, to avoid cleaning the input twice.
    """
    return _validate_child_rows(
        cleaned_df, RAW_BUREAU, _BORROWER_KEY, borrowers_df, raw_df
    )


def validate_payments(
    cleaned_df: DataFrame, loans_df: DataFrame, raw_df: DataFrame | None = None
) -> DataFrame:
    """Mark payments of unknown loans as orphans and those with overflowing values as quarantined.

    ``days_late`` holds the payment day itself, without subtracting the due day; see ``reports.lateness``.
    """
    return _validate_child_rows(cleaned_df, RAW_PAYMENTS, _LOAN_KEY, loans_df, raw_df)


def validate_previous_loans(
    cleaned_df: DataFrame,
    borrowers_df: DataFrame,
    existing_loans_df: DataFrame,
    raw_df: DataFrame | None = None,
) -> DataFrame:
    """Mark loans as already stored (existing id), orphaned (unknown borrower) or quarantined (invalid).

    If several new, non-orphan rows share a loan id, the correct one is ambiguous, so all are quarantined.
    """
    key_source_df = (cleaned_df if raw_df is None else raw_df).withColumnsRenamed(
        RAW_PREVIOUS.stored_names
    )
    df = cleaned_df.withColumnsRenamed(RAW_PREVIOUS.stored_names)
    parent_keys_df = _select_keys_with_flag(borrowers_df, _BORROWER_KEY, "_parent")
    df = spool(lookup_join(df, _BORROWER_KEY, parent_keys_df, keys_from=key_source_df))
    duplicate_keys_df = find_duplicate_keys(
        df.filter("_parent"), _LOAN_KEY
    ).withColumnRenamed("key_value", _LOAN_KEY)
    flag_dfs = _select_keys_with_flag(
        existing_loans_df, _LOAN_KEY, "_stored"
    ), _select_keys_with_flag(duplicate_keys_df, _LOAN_KEY, "_contested")
    rules = {
        **build_row_rules(PREVIOUS_LOANS),
        f"{_LOAN_KEY}_unique": col("_contested").isNotNull(),
        **_build_size_rules(RAW_PREVIOUS),
    }
    skip_conditions = {
        ALREADY_STORED: col("_stored").isNotNull(),
        ORPHAN: col("_parent").isNull(),
    }
    validated_df = _assign_status(
        lookup_join(df, _LOAN_KEY, *flag_dfs), rules, skip_conditions
    )
    return validated_df.drop("_parent", "_stored", "_contested")


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col(STATUS_COLUMN) == LOADED).drop(
        STATUS_COLUMN, REASON_COLUMN
    )


def quarantined(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col(STATUS_COLUMN) == QUARANTINED).drop(STATUS_COLUMN)


def select_new_borrowers(
    applications_df: DataFrame, existing_df: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per new borrower in the valid applications, with all values from a single application.

    Selects each borrower's first application by the ``order_by`` columns, breaking ties on the remaining
    values. The ``order_by`` columns are included in the result.
    """
    candidates_df = applications_df.select(*BORROWERS.content_columns, *order_by)
    deduplicated_df = first_per_key(
        candidates_df, [_BORROWER_KEY], [asc(name) for name in order_by]
    )
    existing_keys_df = prefilter_by_keys(
        existing_df.select(_BORROWER_KEY), _BORROWER_KEY, to=candidates_df
    )
    return deduplicated_df.join(
        with_join_hint(existing_keys_df), _BORROWER_KEY, "left_anti"
    )


def build_employment_rows(
    applications_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Build one employment row from the valid applications for each borrower and, if given, ``per`` group."""
    return first_per_key(
        applications_df.select(*EMPLOYMENT.content_columns, *per), [_BORROWER_KEY, *per]
    ).drop(*per)


def build_application_rows(applications_df: DataFrame) -> DataFrame:
    """Select the input columns for ``loan_applications``. Their order is the sort order for assigning ids."""
    return applications_df.select(_BORROWER_KEY, "loan_amount", "target")


def _validate_child_rows(
    cleaned_df: DataFrame,
    layout: RawLayout,
    join_key: str,
    parent_df: DataFrame,
    raw_df: DataFrame | None,
) -> DataFrame:
    key_source_df = (cleaned_df if raw_df is None else raw_df).withColumnsRenamed(
        layout.stored_names
    )
    df = cleaned_df.withColumnsRenamed(layout.stored_names)
    df = lookup_join(
        df,
        join_key,
        _select_keys_with_flag(parent_df, join_key, "_parent"),
        keys_from=key_source_df,
    )
    return _assign_status(
        df, _build_size_rules(layout), {ORPHAN: col("_parent").isNull()}
    ).drop("_parent")


def _build_size_rules(layout: RawLayout) -> dict[str, Column]:
    numeric_columns = [
        column.stored_as for column in layout.columns if column.is_numeric_text
    ]
    return {f"{name}_not_oversize": col(name).isNull() for name in numeric_columns}


def _select_keys_with_flag(
    df: DataFrame, unique_key: str, flag_column: str
) -> DataFrame:
    return df.select(unique_key, lit(True).alias(flag_column))


def _assign_status(
    df: DataFrame,
    rules: Mapping[str, Column],
    skip_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``fate`` and ``reason``. ``skip_conditions``, keyed by status, take precedence over quarantine."""
    conditions = {
        **(skip_conditions or {}),
        QUARANTINED: col(REASON_COLUMN).isNotNull(),
    }
    status = coalesce(
        *(when(condition, name) for name, condition in conditions.items()), lit(LOADED)
    )
    return df.withColumn(REASON_COLUMN, violated_rule_names(rules)).withColumn(
        STATUS_COLUMN, status
    )
