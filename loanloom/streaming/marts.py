"""Incremental mart updates from streams of warehouse table records."""

from functools import cached_property

from pyspark.sql import DataFrame

from loanloom.marts.dimensions import BORROWER_KEY, credit_profile
from loanloom.marts.star import APPLICATION_COLUMNS, DIMENSIONS, StarSchema
from loanloom.session import run_concurrently_by_name
from loanloom.sources.warehouse import Batch
from loanloom.streaming.job import StreamingJob
from loanloom.streaming.upserts import UpsertTable


class CreditProfile(StreamingJob):
    """Maintains a credit profile per borrower. Each micro-batch upserts the profiles that changed."""

    name = "credit_profile"
    inputs = ("bureau_records",)
    keeps_state = True

    def transform(self, bureau_records: DataFrame) -> DataFrame:
        return credit_profile(bureau_records)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        UpsertTable(self.table(), BORROWER_KEY).upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return UpsertTable(self.table(), BORROWER_KEY).read()


class FactEnrichment(StreamingJob):
    """Joins incoming applications to the warehouse's materialised dimensions and appends the fact rows.

    The join runs per micro-batch because skewed borrower keys could not be redistributed in a streaming join.
    """

    name = "fact_enrichment"
    inputs = ("loan_applications",)

    def transform(self, applications: DataFrame) -> DataFrame:
        return applications.select(*APPLICATION_COLUMNS)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self.append("result", self._star.enrich(batch_df), batch)

    @cached_property
    def _star(self) -> StarSchema:
        """A snapshot of the dimensions as of the first micro-batch. Missing dimensions are built at that point."""

        def get_or_build_dimension(name: str) -> DataFrame:
            table = self.warehouse.table(name)
            if not table.exists():
                table.replace(StarSchema(self.warehouse)[name])
            return table.read()

        return StarSchema(
            self.warehouse,
            run_concurrently_by_name(self.spark, get_or_build_dimension, DIMENSIONS),
        )
