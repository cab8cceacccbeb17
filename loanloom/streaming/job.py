"""Shared streaming infrastructure: the landing zone, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.operators.frames import create_empty_df
from loanloom.schemas import SCHEMAS
from loanloom.scratch import cached
from loanloom.sources.filesystem import FileSystem
from loanloom.sources.warehouse import Batch, Table, Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming Parquet files, read recursively from ``<location>/<table name>``."""

    location: str
    max_files_per_batch: int | None = None

    def folder(self, table_name: str) -> str:
        return f"{self.location}/{table_name}"

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        FileSystem(spark, self.location).make_folder(self.folder(table_name))
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        # By default, Spark skips a file that was written more than a week before the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder(table_name))


class StreamingJob(ABC):
    """Base class for streaming jobs. Tables and checkpoints are stored in ``<warehouse>/streams/<name>``.

    On restart, Spark replays the last uncommitted micro-batch. Each table records its last committed batch ID
    and ignores replays, which gives exactly-once semantics. No job uses a watermark, so late data is
    never dropped.
    """

    name: str
    # Source tables to read from the landing zone.
    inputs: tuple[str, ...]
    # Whether ``transform`` is a stateful aggregation. If so, each micro-batch contains the updated groups.
    keeps_state = False

    def __init__(self, warehouse: Warehouse, landing_zone: LandingZone):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.inbox = landing_zone

    @abstractmethod
    def transform(self, *input_dfs: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including all stateful operations."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of the stream's output to the job's tables."""

    def read(self) -> DataFrame:
        """Return the results published so far."""
        return self.table().read()

    def table(self, name: str = "result") -> Table:
        return self.warehouse.table(f"streams/{self.name}/{name}")

    def append(
        self, name: str, df: DataFrame, batch: Batch, metadata: dict | None = None
    ) -> None:
        """Idempotently append a micro-batch to one of the job's tables, compacting it periodically.

        Compaction is tiered: the last sixteen directories are merged into one, sixteen of those into one, and
        so on. Both the directory count and write amplification therefore grow only logarithmically.
        """
        table = self.table(name)
        hex_digits = [int(digit, 16) for digit in f"{batch.number:x}"]
        if table.has(batch):
            return
        if batch.number > 0 and hex_digits[-1] == 0:
            table.compact(keep=sum(hex_digits) - 1)
        table.write(df, batch, notes=metadata).publish()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. Trigger every ``interval`` if given, otherwise use ``availableNow``."""
        stream_df = self.transform(
            *(self.inbox.read(self.spark, table_name) for table_name in self.inputs)
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Computing the batch updates the state store, so compute it once even if it is read twice or never.
            with cached(batch_df) if self.keeps_state else nullcontext():
                self.write(batch_df, Batch(self.name, batch_id))

        writer = (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/streams/{self.name}/progress",
            )
            .foreachBatch(write_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _default_to_rocksdb(self.spark):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available files, then stop. Publish an empty result if no file has ever arrived."""
        self.start().awaitTermination()
        if not self.table().exists():
            empty_dfs = (
                create_empty_df(self.spark, SCHEMAS[table_name])
                for table_name in self.inputs
            )
            self.write(self.transform(*empty_dfs), Batch(f"{self.name}-empty"))


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store provider is configured, since state without a watermark outgrows the heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
