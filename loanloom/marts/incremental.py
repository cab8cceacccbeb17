"""Incremental refresh of published marts, without reprocessing the full history.

Each mart records its source table versions, and a merge processes the rows appended since then. One merge
can therefore cover any number of loads, and merging twice or after a rebuild is a no-op. Merging after a
compaction is supported. If a table was otherwise rewritten, for example by a repair, the merge raises
``TableRewrittenError`` and the mart must be rebuilt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from loanloom.marts.build import BUILT_FROM, publish_mart
from loanloom.marts.dimensions import BORROWER_KEY, credit_profile
from loanloom.marts.star import (
    CREDIT_MEASURES,
    DIM_CREDIT_PROFILE,
    DIMENSIONS,
    FACT,
    FACT_SOURCES,
    MARTS,
    StarSchema,
)
from loanloom.operators.frames import union_all
from loanloom.operators.joins import lookup_join, prefilter_by_keys, with_join_hint
from loanloom.operators.merge import (
    CHANGE_TYPE_COL,
    replace_rows_by_key,
    with_change_type,
)
from loanloom.scratch import spool
from loanloom.session import run_concurrently_by_name
from loanloom.sources.warehouse import Snapshot, Warehouse


class AffectedBorrowers:
    """The ``borrowers`` with unprocessed source rows for any of ``marts``, and their full ``histories``.

    Each source is filtered to these borrowers once, regardless of the number of borrowers or dependent marts.
    Histories are materialized only for the ``outdated`` marts, whose own sources have new rows.
    """

    def __init__(self, tables: Snapshot, marts: Sequence[str]):
        def is_outdated(mart: str) -> bool:
            return not all(
                _get_unprocessed_rows(tables, name, mart).isEmpty()
                for name in _get_source_tables(mart)
            )

        def get_affected_ids(name: str) -> DataFrame:
            dependent_marts = (
                mart for mart in marts if name in _get_source_tables(mart)
            )
            return _get_unprocessed_rows(tables, name, *dependent_marts).select(
                BORROWER_KEY
            )

        def materialize_history(name: str) -> DataFrame:
            # Materialize the filtered rows so that downstream joins are planned for their actual size.
            return spool(self.rows_in(tables[name]))

        self.tables = tables
        self.borrowers = spool(
            union_all(map(get_affected_ids, _get_source_tables(*marts))).distinct()
        )
        self.outdated = list(filter(is_outdated, marts))
        self.histories = run_concurrently_by_name(
            tables.warehouse.spark,
            materialize_history,
            _get_source_tables(*self.outdated),
        )

    def rows_in(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, BORROWER_KEY, self.borrowers, how="left_semi").select(
            *df.columns
        )


def merge_marts(warehouse: Warehouse) -> StarSchema:
    """Merge newly loaded rows into all five marts."""
    affected = AffectedBorrowers(
        warehouse.snapshot(), [mart for mart in MARTS if mart != DIM_CREDIT_PROFILE]
    )

    def merge_mart(mart: str) -> DataFrame:
        if mart == DIM_CREDIT_PROFILE:
            return merge_credit_profile(warehouse)
        return merge_affected_borrowers(warehouse, mart, affected, return_all=True)

    run_concurrently_by_name(warehouse.spark, merge_mart, MARTS)
    return StarSchema.published(warehouse)


def merge_credit_profile(warehouse: Warehouse) -> DataFrame:
    """Merge new bureau records into the credit profile and return it with each row's ``change_type``."""
    tables = warehouse.snapshot()
    profile = warehouse[DIM_CREDIT_PROFILE]
    changes = spool(
        _compute_credit_profile_changes(
            profile, _get_unprocessed_rows(tables, "bureau_records", DIM_CREDIT_PROFILE)
        )
    )
    if not changes.isEmpty():
        profile = publish_mart(
            DIM_CREDIT_PROFILE,
            replace_rows_by_key(profile, BORROWER_KEY, changes, changes),
            tables,
        )
    return with_change_type(profile, BORROWER_KEY, changes)


def merge_affected_borrowers(
    warehouse: Warehouse,
    mart: str,
    affected: AffectedBorrowers | None = None,
    return_all: bool = False,
) -> DataFrame:
    """Recompute and merge a mart's rows for borrowers with new source data, and return those rows.

    Sources are always filtered to the affected borrowers before any aggregation or join. Other borrowers'
    rows are left unchanged. Several marts can share ``affected`` if it was built for all of them.
    ``return_all`` returns the whole mart, which avoids the cost of filtering it to the merged rows.
    """
    affected = affected or AffectedBorrowers(warehouse.snapshot(), [mart])
    mart_df = warehouse[mart]
    if mart in affected.outdated:
        recomputed = StarSchema(affected.histories)[mart]
        mart_df = publish_mart(
            mart,
            replace_rows_by_key(mart_df, BORROWER_KEY, affected.borrowers, recomputed),
            affected.tables,
        )
    return mart_df if return_all else affected.rows_in(mart_df)


def _compute_credit_profile_changes(
    stored: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Compute profile upserts from ``new_records``. Measures are additive, so old records are not reread."""

    def accumulate_measure(name: str) -> Column:
        previous = col("before")[name]
        delta = col(name)
        return (
            coalesce(previous + delta, previous, delta)
            .cast(stored.schema[name].dataType)
            .alias(name)
        )

    affected_profiles = with_join_hint(
        prefilter_by_keys(stored, BORROWER_KEY, to=new_records)
    )
    previous_measures = affected_profiles.select(
        BORROWER_KEY, struct(*CREDIT_MEASURES).alias("before")
    )
    change_type = when(col("before").isNull(), "inserted").otherwise("updated")
    joined = credit_profile(new_records).join(previous_measures, BORROWER_KEY, "left")
    return joined.select(
        BORROWER_KEY,
        *map(accumulate_measure, CREDIT_MEASURES),
        change_type.alias(CHANGE_TYPE_COL)
    )


def _get_source_tables(*marts: str) -> Sequence[str]:
    """Return the names of the source tables that ``marts`` depend on."""
    return (
        FACT_SOURCES if FACT in marts else [DIMENSIONS[mart].source for mart in marts]
    )


def _get_unprocessed_rows(tables: Snapshot, name: str, *marts: str) -> DataFrame:
    """Return the rows of a source table that at least one of ``marts`` has not processed yet."""
    min_processed_version = min(
        tables.warehouse.table(mart).notes[BUILT_FROM][name] for mart in marts
    )
    return tables.warehouse.table(name).appended_between(
        min_processed_version, tables.versions[name]
    )
