"""Join-optimized copies of the warehouse tables, maintained alongside the originals like database indexes.

The fact table's five sources are co-bucketed by borrower, and loans and payments by loan. The fact table is
partitioned by outcome and sorted by income. The ``layouts`` table records their location and source table
versions. It is published last, so an interrupted run leaves the previous layouts active.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.marts.build import BUILT_FROM
from loanloom.marts.dimensions import BORROWER_KEY, LOAN_KEY
from loanloom.marts.layout import (
    Bucketed,
    BucketedTables,
    PaymentLayout,
    estimate_bucket_count,
    read_fact_by_outcome,
    write_fact_by_outcome,
)
from loanloom.marts.star import FACT_SOURCES, StarSchema
from loanloom.operators.frames import create_literal_df
from loanloom.operators.skew import find_hot_keys
from loanloom.schemas import TABLES, TEXT, struct
from loanloom.session import run_concurrently_by_name
from loanloom.sources.warehouse import Snapshot, Warehouse

LAYOUTS_DIR = "layouts"


@dataclass(frozen=True)
class Arrangement:
    """A complete set of table layouts stored under ``<warehouse>/layouts/<name>``."""

    warehouse: Warehouse
    name: str
    buckets: int

    @classmethod
    def current(cls, warehouse: Warehouse, buckets: int | None = None) -> "Arrangement":
        """Return up-to-date layouts, rebuilding only if a table or the requested bucket count has changed."""
        snapshot = warehouse.snapshot()
        metadata = warehouse.table(LAYOUTS_DIR).notes
        if metadata.get(BUILT_FROM) == snapshot.versions and buckets in (
            None,
            metadata["buckets"],
        ):
            return cls(warehouse, metadata["name"], metadata["buckets"])
        buckets = buckets or max(
            estimate_bucket_count(snapshot[name]) for name in TABLES
        )
        arrangement = cls(warehouse, uuid.uuid4().hex, buckets)
        arrangement._write(snapshot)
        manifest_df = create_literal_df(
            warehouse.spark, [[arrangement.location]], struct(folder=TEXT)
        )
        new_metadata = {
            BUILT_FROM: snapshot.versions,
            "name": arrangement.name,
            "buckets": buckets,
        }
        warehouse.publish(LAYOUTS_DIR, manifest_df, new_metadata)
        return arrangement

    @property
    def location(self) -> str:
        return f"{self.warehouse.location}/{LAYOUTS_DIR}/{self.name}"

    def by_borrower(self) -> dict[str, Bucketed]:
        return {
            name: self._buckets_by(BORROWER_KEY).open(name) for name in FACT_SOURCES
        }

    def payments(self) -> PaymentLayout:
        return PaymentLayout.open(self._buckets_by(LOAN_KEY))

    def fact(self) -> DataFrame:
        return read_fact_by_outcome(self.fact_from_buckets(), f"{self.location}/fact")

    def fact_from_buckets(self) -> DataFrame:
        """Build the fact rows with shuffle-free bucketed joins, excluding hot borrower keys."""
        return StarSchema(
            {name: table.in_buckets for name, table in self.by_borrower().items()}
        ).plain_fact()

    def _buckets_by(self, key: str) -> BucketedTables:
        path = f"{self.location}/{key}"
        prefix = f"{key}_{self.name}"
        return BucketedTables(self.warehouse.spark, path, prefix, key, self.buckets)

    def _write(self, snapshot: Snapshot) -> None:
        spark = self.warehouse.spark
        loan_tables = self._buckets_by(LOAN_KEY)
        # A key that is hot in any table goes to overflow in all five, so that its rows still join.
        hot_keys_by_table = run_concurrently_by_name(
            spark,
            lambda name: find_hot_keys(snapshot[name], BORROWER_KEY, self.buckets),
            FACT_SOURCES,
        )
        hot_keys = {
            key: slices
            for table_keys in hot_keys_by_table.values()
            for key, slices in table_keys.items()
        }
        run_concurrently_by_name(
            spark,
            lambda name: self._buckets_by(BORROWER_KEY).write(
                name, snapshot[name], hot_keys
            ),
            FACT_SOURCES,
        )
        loans = snapshot["previous_loans"]
        payments = snapshot["installments"]
        PaymentLayout.write(
            loans, payments, loan_tables.location, loan_tables.prefix, self.buckets
        )

        fact_df = self.fact_from_buckets()
        if hot_keys:
            overflow_star = StarSchema(
                {name: table.overflow for name, table in self.by_borrower().items()}
            )
            fact_df = fact_df.union(overflow_star.fact(*fact_df.columns))
        write_fact_by_outcome(fact_df, f"{self.location}/fact")
