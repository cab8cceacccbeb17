"""Read-only access to tables by name."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from loanloom.schemas import SCHEMAS


class TableProvider(Protocol):
    """Table lookup by name, as implemented by ``TableFolder``, ``Warehouse`` or a dict of DataFrames."""

    def __getitem__(self, name: str) -> DataFrame: ...


class TableFolder:
    """A directory with one Parquet file or subdirectory, ``<name>.parquet``, per table.

    Tables are read with their declared schemas, which avoids a Spark job for schema inference.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
