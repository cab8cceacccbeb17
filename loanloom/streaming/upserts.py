"""Merge-on-read upserts that write only the changed rows, not the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from loanloom.operators.frames import sum_by_key
from loanloom.operators.ranking import top_k_per_group
from loanloom.scratch import cached
from loanloom.sources.warehouse import Batch, Table

_BATCH_NO = "batch_no"


class UpsertTable:
    """A merge-on-read table with one current row per ``key``.

    Each batch appends its changed rows, and reads return the latest row for each key. Every
    ``compact_every`` batches, compaction removes the superseded rows. Every file is sorted by key, so a
    lookup skips the Parquet pages outside its key range.
    """

    def __init__(self, table: Table, key: str, compact_every: int = 50):
        self.table = table
        self.key = key
        self.compact_every = compact_every

    def upsert(self, updates: DataFrame, batch: Batch) -> None:
        """Insert or replace rows from ``updates``, which must have at most one row per key."""
        updates = updates.withColumn(_BATCH_NO, lit(batch.number).cast("long"))
        if (batch.number + 1) % self.compact_every == 0 and self.table.exists():
            latest_df = self._newest(self.table.read().unionByName(updates))
            self.table.replace(latest_df.sortWithinPartitions(self.key), batch)
        else:
            self.table.append(updates.sortWithinPartitions(self.key), batch)

    def add(self, increments: DataFrame, batch: Batch) -> None:
        """Sum ``increments`` by key and add them to the stored values. All non-key columns must be running totals."""
        with cached(sum_by_key(increments, self.key)) as totals:
            if self.table.exists():
                totals = sum_by_key(
                    totals.unionByName(self.read(keys=totals)), self.key
                )
            self.upsert(totals, batch)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to ``keys``. Note that ``keys`` is evaluated twice."""
        df = self.table.read()
        if keys is not None:
            min_key, max_key = keys.agg(F.min(self.key), F.max(self.key)).first()
            in_range_df = df.filter(col(self.key).between(min_key, max_key))
            df = in_range_df.join(keys.select(self.key), self.key, "left_semi")
        return self._newest(df).drop(_BATCH_NO)

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_k_per_group(df, [self.key], [desc(_BATCH_NO)], 1)
