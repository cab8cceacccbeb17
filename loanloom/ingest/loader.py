"""Append raw input to the six warehouse tables with exactly-once semantics."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loanloom.functions.aggregates import sum_money, coalesce_zero
from loanloom.ingest import screening
from loanloom.ingest.cleaning import clean
from loanloom.ingest.constraints import assert_row_constraints
from loanloom.ingest.known_ids import KnownIds
from loanloom.ingest.serial_ids import TableStats, with_serial_ids
from loanloom.operators.copies import except_all
from loanloom.operators.frames import create_literal_df, union_with_label, union_all
from loanloom.operators.joins import prefilter_by_keys
from loanloom.schemas import (
    BORROWERS,
    BUREAU_RECORDS,
    EMPLOYMENT,
    TABLE_LOAD_STAGES,
    INSTALLMENTS,
    LOAN_APPLICATIONS,
    PREVIOUS_LOANS,
    RAW_APPLICATIONS,
    RAW_BUREAU,
    RAW_LAYOUTS,
    RAW_PAYMENTS,
    RAW_PREVIOUS,
    TABLES,
    RawLayout,
    TableSpec,
)
from loanloom.scratch import checkpoint, materialize_partitioned
from loanloom.session import run_concurrently_by_name, run_concurrently
from loanloom.sources.folder import TableProvider
from loanloom.sources.warehouse import QUARANTINE, Batch, PendingWrite, Warehouse

# The raw source of each warehouse table.
SOURCES = {
    BORROWERS.name: RAW_APPLICATIONS,
    EMPLOYMENT.name: RAW_APPLICATIONS,
    LOAN_APPLICATIONS.name: RAW_APPLICATIONS,
    BUREAU_RECORDS.name: RAW_BUREAU,
    PREVIOUS_LOANS.name: RAW_PREVIOUS,
    INSTALLMENTS.name: RAW_PAYMENTS,
}

# The column summed as each table's control total, for reconciliation against the source system.
CONTROL_COLUMNS = {
    BORROWERS.name: "income",
    EMPLOYMENT.name: "years_employed",
    LOAN_APPLICATIONS.name: "loan_amount",
    BUREAU_RECORDS.name: "credit_amount",
    PREVIOUS_LOANS.name: "loan_amount",
    INSTALLMENTS.name: "payment_amount",
}


class Load:
    """A batch load of raw input into a warehouse.

    Each table commits the ``load_id`` atomically with its new rows. Rerunning an interrupted load with
    the same id therefore resumes it, and rerunning a completed load is a no-op.

    With a new id, the same input is appended again, except in ``borrowers`` and ``previous_loans``, which
    skip existing keys. With ``skip_stored_rows``, the other four tables also skip rows they already
    contain. ``exact_cents`` stores amounts without the precision loss described in ``parsing.to_money``.
    Borrower and loan ids are looked up in ``known_ids``, which defaults to the warehouse itself.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw: TableProvider,
        load_id: str | None = None,
        skip_stored_rows: bool = False,
        exact_cents: bool = False,
        known_ids: TableProvider | None = None,
    ):
        self.warehouse = warehouse
        self.raw = raw
        self.batch = Batch(load_id) if load_id else Batch.new()
        self.skip_stored_rows = skip_stored_rows
        self.exact_cents = exact_cents
        self.known_ids = known_ids or warehouse
        # Table name -> this run's incoming rows, before existing rows are skipped.
        self.offered: dict[str, DataFrame] = {}
        self._screened: dict[RawLayout, DataFrame] = {}
        self._stored: dict[str, TableStats | None] = {}

    def run(self, tables: Collection[str] = TABLES) -> "Load":
        """Load the given tables (all six by default). Omit a parent table only in trial runs.

        Independent tables are written concurrently but always published in order, parents first, so the
        warehouse never contains a child row without its parent.
        """
        spark = self.warehouse.spark
        for stage in TABLE_LOAD_STAGES:
            specs = [
                spec
                for spec in stage
                if spec.name in tables and self._is_due(spec.name)
            ]
            new_layouts = list(
                {SOURCES[spec.name] for spec in specs} - self._screened.keys()
            )
            self._screened.update(
                zip(
                    new_layouts,
                    run_concurrently(spark, self._screen, new_layouts),
                    strict=True,
                )
            )
            quarantine_layouts = [
                layout
                for layout in new_layouts
                if self._is_due(quarantine_name(layout))
            ]
            write_tasks = [
                *(
                    partial(self._write_quarantine, layout)
                    for layout in quarantine_layouts
                ),
                *(partial(self._write_table, spec) for spec in specs),
            ]
            for pending_write in run_concurrently(
                spark, lambda task: task(), write_tasks
            ):
                pending_write.publish()
        return self

    def pending_inputs(self, tables: Collection[str] = TABLES) -> list[str]:
        """Return the raw input names for the ``tables`` that this load has not committed yet."""
        return list(
            dict.fromkeys(
                SOURCES[table].name for table in tables if self._is_due(table)
            )
        )

    def added(self, table: str) -> DataFrame:
        """Read back the rows that this load appended to a table."""
        return self.warehouse.table(table).read(self.batch)

    def receipt(self) -> DataFrame:
        """Return ``rows_added`` and their ``control_total`` for each ``table_name``."""

        def summarize_table(table: str) -> DataFrame:
            control_total = sum_money(CONTROL_COLUMNS[table]).alias("control_total")
            return self.added(table).agg(count("*").alias("rows_added"), control_total)

        return union_with_label(
            {table: summarize_table(table) for table in TABLES}, "table_name"
        )

    def growth(self) -> DataFrame:
        """Return ``rows_before``, ``rows_added``, ``rows_after`` and the maximum key for each ``table_name``.

        Added rows are counted from the written data. Other rows are scanned only if this run hasn't counted them.
        """

        def summarize_table(spec: TableSpec) -> DataFrame:
            table = self.warehouse.table(spec.name)
            stats = self._stored.get(spec.name)
            count_and_key_columns = lit(1).cast("long").alias("rows"), spec.key
            added_df = self.added(spec.name).select(*count_and_key_columns)
            # The cached stats are valid only if this load's append is the only write since they were collected.
            if stats and table.version == stats.version + 1 and table.has(self.batch):
                existing_df = create_literal_df(
                    table.spark, [(stats.rows, stats.max_id)], added_df.schema
                )
            else:
                existing_df = table.read_without(self.batch).select(
                    *count_and_key_columns
                )
            parts = {"before": existing_df, "added": added_df}
            rows_before, rows_added = (
                coalesce_zero(F.sum(when(col("part") == part, col("rows"))))
                for part in parts
            )
            return union_with_label(parts, "part").agg(
                rows_before.alias("rows_before"),
                rows_added.alias("rows_added"),
                (rows_before + rows_added).alias("rows_after"),
                F.max(spec.key).alias("max_id"),
            )

        return union_with_label(
            {name: summarize_table(spec) for name, spec in TABLES.items()}, "table_name"
        )

    def _is_due(self, table: str) -> bool:
        return not self.warehouse.table(table).has(self.batch)

    def _screen(self, layout: RawLayout) -> DataFrame:
        """Clean, validate and checkpoint one input so its target tables and quarantine can reuse the result."""
        raw_df = self.raw[layout.name]
        known_ids = self.known_ids
        cleaned_df = clean(raw_df, layout, exact_cents=self.exact_cents)
        if layout is RAW_APPLICATIONS:
            validated_df = screening.validate_applications(cleaned_df)
        elif layout is RAW_BUREAU:
            validated_df = screening.validate_bureau(
                cleaned_df, known_ids[BORROWERS.name], raw_df
            )
        elif layout is RAW_PREVIOUS:
            loans_df = known_ids[PREVIOUS_LOANS.name]
            validated_df = screening.validate_previous_loans(
                cleaned_df, known_ids[BORROWERS.name], loans_df, raw_df
            )
        else:
            validated_df = screening.validate_payments(
                cleaned_df, known_ids[PREVIOUS_LOANS.name], raw_df
            )
        return checkpoint(validated_df)

    def _write_quarantine(self, layout: RawLayout) -> PendingWrite:
        invalid_df = quarantine_rows(self._screened[layout], layout, self.batch)
        return self.warehouse.table(quarantine_name(layout)).write(
            invalid_df, self.batch
        )

    def _write_table(self, spec: TableSpec) -> PendingWrite:
        """Write a table's new rows.

        Primary keys, foreign keys and values are already validated. During the write,
        ``assert_row_constraints`` rechecks the row-level constraints: required ids and value checks.
        """
        table = self.warehouse.table(spec.name)
        metadata = None
        df = self.offered[spec.name] = self._rows_for(spec)
        if spec.serial:
            if self.skip_stored_rows:
                df = self._not_yet_stored(df, spec)
            # Only application ids are used in reports (as tie-breakers), so only they justify a sort.
            order_by = df.columns if spec is LOAN_APPLICATIONS else ()
            df, metadata, self._stored[spec.name] = with_serial_ids(
                df, spec.key, table, order_by
            )
        return table.write(assert_row_constraints(df, spec), self.batch, notes=metadata)

    def _rows_for(self, spec: TableSpec) -> DataFrame:
        """Return a table's incoming rows. Rows that need serial ids are read directly from a checkpoint."""
        valid_df = screening.accepted(self._screened[SOURCES[spec.name]])
        if spec is BORROWERS:
            return screening.select_new_borrowers(valid_df, self.known_ids[spec.name])
        if spec is EMPLOYMENT:
            return checkpoint(screening.build_employment_rows(valid_df))
        return (
            screening.build_application_rows(valid_df)
            if spec is LOAN_APPLICATIONS
            else valid_df
        )

    def _not_yet_stored(self, incoming_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Subtract existing rows as in EXCEPT ALL: k incoming and m existing copies leave max(k - m, 0)."""
        layout = SOURCES[spec.name]
        raw_df = self.raw[layout.name].withColumnsRenamed(layout.stored_names)
        existing_df = prefilter_by_keys(
            self.warehouse[spec.name], spec.parent.key, to=raw_df
        )
        for missing_column in set(spec.content_columns) - set(incoming_df.columns):
            existing_df = existing_df.filter(col(missing_column).isNull())
        return checkpoint(
            except_all(incoming_df, existing_df.select(*incoming_df.columns))
        )


def load_each_delivery(
    warehouse: Warehouse, raw: TableProvider, tables: Collection[str] = TABLES
) -> None:
    """Run one load per ``delivery_no`` in ascending order, skipping deliveries that are already loaded.

    Rows are deduplicated only within a delivery, and a child row that arrives before its parent is not retried.
    Inputs are partitioned and existing ids are looked up in advance to avoid full table scans in each load.
    """
    inputs = {SOURCES[table].name: raw[SOURCES[table].name] for table in tables}
    deliveries_df = union_all(
        df.select("delivery_no") for df in inputs.values()
    ).distinct()
    load_ids = {
        number: f"delivery-{number}"
        for (number,) in deliveries_df.orderBy("delivery_no").collect()
    }
    pending_deliveries = [
        number
        for number in load_ids
        if Load(warehouse, raw, load_ids[number]).pending_inputs(tables)
    ]
    if not pending_deliveries:
        return

    def partition_by_delivery(name: str) -> DataFrame:
        df = inputs[name].select(*RAW_LAYOUTS[name].loaded_schema.names, "delivery_no")
        return materialize_partitioned(
            df.filter(col("delivery_no").isin(pending_deliveries)), "delivery_no"
        )

    partitioned_inputs = run_concurrently_by_name(
        warehouse.spark, partition_by_delivery, inputs
    )
    known_ids = KnownIds(warehouse, partitioned_inputs)
    for number in pending_deliveries:
        delivery_inputs = {
            name: df.filter(col("delivery_no") == number)
            for name, df in partitioned_inputs.items()
        }
        Load(warehouse, delivery_inputs, load_ids[number], known_ids=known_ids).run(
            tables
        )


def quarantine_name(layout: RawLayout) -> str:
    return f"{QUARANTINE}/{layout.name}"


def quarantine_rows(
    validated_df: DataFrame, layout: RawLayout, batch: Batch
) -> DataFrame:
    """Return the rows that violate a constraint, with their ``reason`` and ``load_id``, for later inspection."""
    columns = [
        *layout.stored_names.values(),
        screening.REASON_COLUMN,
        lit(batch.source).alias("load_id"),
    ]
    return screening.quarantined(validated_df).select(*columns)
