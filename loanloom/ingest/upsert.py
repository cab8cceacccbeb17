"""Upsert borrowers. The regular load is insert-only and never updates an existing borrower."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, struct, when

from loanloom.ingest import screening
from loanloom.ingest.cleaning import clean_values
from loanloom.ingest.loader import quarantine_name, quarantine_rows
from loanloom.operators.joins import prefilter_by_keys, with_join_hint
from loanloom.operators.merge import (
    CHANGE_TYPE_COL,
    replace_rows_by_key,
    with_change_type,
)
from loanloom.operators.ranking import first_per_key
from loanloom.schemas import BORROWERS, RAW_APPLICATIONS
from loanloom.scratch import spool
from loanloom.sources.warehouse import Batch, Warehouse

# Order by event time first, so a late-arriving row never takes precedence over a newer one.
_RECENCY_COLUMNS = ("recorded_at", "delivery_no")


def get_borrower_changes(
    applications_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return each borrower's latest record from the valid applications, keeping only inserts and updates."""
    key, *attributes = BORROWERS.schema.names
    candidates_df = applications_df.select(key, *attributes, *_RECENCY_COLUMNS)
    latest_df = first_per_key(
        candidates_df, [key], [desc_nulls_last(name) for name in _RECENCY_COLUMNS]
    )
    old_values_df = with_join_hint(
        prefilter_by_keys(existing_df, key, to=candidates_df)
    ).select(key, struct(*attributes).alias("before"))
    old_values = col("before")
    change_type = when(old_values.isNull(), "inserted").when(
        old_values != struct(*attributes), "updated"
    )
    return (
        latest_df.join(old_values_df, key, "left")
        .select(key, *attributes, change_type.alias(CHANGE_TYPE_COL))
        .filter(col(CHANGE_TYPE_COL).isNotNull())
    )


def upsert_borrowers(
    warehouse: Warehouse, raw_applications_df: DataFrame, batch: Batch
) -> DataFrame:
    """Insert new borrowers and update changed ones. Returns the merged table with a ``change_type``."""
    validated_df = screening.validate_applications(
        clean_values(raw_applications_df, RAW_APPLICATIONS, _RECENCY_COLUMNS)
    )
    invalid_df = quarantine_rows(validated_df, RAW_APPLICATIONS, batch)
    warehouse.table(quarantine_name(RAW_APPLICATIONS)).append(invalid_df, batch)
    table = warehouse.table(BORROWERS.name)
    existing_df = table.read()
    changes_df = spool(
        get_borrower_changes(screening.accepted(validated_df), existing_df)
    )
    table.replace(
        replace_rows_by_key(existing_df, BORROWERS.key, changes_df, changes_df), batch
    )
    return with_change_type(table.read(), BORROWERS.key, changes_df)
