"""Bucketing, partitioning and sorting of Parquet tables by join and filter keys, in place of indexes."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, spark_partition_id, struct

from loanloom.functions.aggregates import coalesce_zero
from loanloom.marts.dimensions import BORROWER_KEY, LOAN_KEY
from loanloom.operators.frames import create_empty_df
from loanloom.operators.sizing import estimate_size_bytes
from loanloom.operators.skew import HotKeys, find_hot_keys, is_hot_key
from loanloom.schemas import MONEY_TOTAL, TABLES
from loanloom.sources.filesystem import FileSystem

BUCKET_BYTES = 256 * 1024**2


class Bucketed(NamedTuple):
    """A table stored as sorted buckets, plus unbucketed overflow files for its hot keys.

    Each bucket is read by a single task, so hot keys are stored separately to avoid skew.
    """

    in_buckets: DataFrame
    overflow: DataFrame


@dataclass(frozen=True)
class BucketedTables:
    """Tables under ``location``, co-bucketed by ``key`` into ``count`` buckets for shuffle-free joins.

    Spark keeps bucketing metadata only in its catalog, so each table is registered as ``<prefix>_<name>``.
    """

    spark: SparkSession
    location: str
    prefix: str
    key: str
    count: int

    def write(self, name: str, df: DataFrame, hot: HotKeys) -> None:
        # Repartition to match the bucketing and write one file per bucket. Overflow rows are not shuffled.
        partitioned_df = df.filter(~is_hot_key(self.key, hot)).repartition(
            self.count, self.key
        )
        writer = partitioned_df.write.bucketBy(self.count, self.key).sortBy(self.key)
        writer.saveAsTable(
            f"{self.prefix}_{name}",
            format="parquet",
            path=self._folder(name, "buckets"),
        )
        if hot:
            df.filter(is_hot_key(self.key, hot)).write.parquet(
                self._folder(name, "overflow")
            )

    def open(self, name: str) -> Bucketed:
        """Open a table written by any session, registering it in this session's catalog if needed."""
        table = f"{self.prefix}_{name}"
        schema = TABLES[name].schema
        overflow_path = self._folder(name, "overflow")
        escaped_path = (
            self._folder(name, "buckets").replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{escaped_path}'
            """)
        if FileSystem(self.spark, self.location).exists(overflow_path):
            return Bucketed(
                self.spark.table(table),
                self.spark.read.schema(schema).parquet(overflow_path),
            )
        return Bucketed(self.spark.table(table), create_empty_df(self.spark, schema))

    def _folder(self, name: str, subdir: str) -> str:
        return FileSystem(self.spark, self.location).absolute(
            f"{self.location}/{name}/{subdir}"
        )


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a bucket count from the size of ``df``: at least one per core, capped at Spark's limit."""
    spark = df.sparkSession
    required_buckets = math.ceil(estimate_size_bytes(df) / BUCKET_BYTES)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(
        max(required_buckets, spark.sparkContext.defaultParallelism), max_buckets
    )


@dataclass(frozen=True)
class PaymentLayout:
    """Loans and payments co-bucketed by loan id. Only payments with a hot loan id go to overflow."""

    loans: DataFrame
    bucketed_payments: DataFrame
    overflow_payments: DataFrame

    @classmethod
    def write(
        cls,
        loans: DataFrame,
        payments: DataFrame,
        location: str,
        prefix: str,
        buckets: int | None = None,
    ) -> "PaymentLayout":
        """Create ``<prefix>_previous_loans`` and ``<prefix>_installments`` in the new directory ``location``."""
        loan_tables = BucketedTables(
            loans.sparkSession,
            location,
            prefix,
            LOAN_KEY,
            buckets or estimate_bucket_count(payments),
        )
        loan_tables.write("previous_loans", loans, hot={})
        loan_tables.write(
            "installments",
            payments,
            find_hot_keys(payments, LOAN_KEY, loan_tables.count),
        )
        return cls.open(loan_tables)

    @classmethod
    def open(cls, loan_tables: BucketedTables) -> "PaymentLayout":
        return cls(
            loan_tables.open("previous_loans").in_buckets,
            *loan_tables.open("installments"),
        )

    @property
    def payment_parts(self) -> list[DataFrame]:
        """All payments, split into DataFrames with disjoint loan ids."""
        return [self.bucketed_payments, self.overflow_payments]

    def loan_totals(self) -> DataFrame:
        """Return each loan with its ``payments`` count, ``total_due`` and ``total_paid``."""

        def aggregate_payments(payments: DataFrame, alias: str) -> DataFrame:
            metrics = struct(
                F.count("*").alias("payments"),
                F.sum("installment_amount").alias("total_due"),
                F.sum("payment_amount").alias("total_paid"),
            )
            return payments.groupBy(LOAN_KEY).agg(metrics.alias(alias))

        # The broadcast size is bounded because there are fewer than four hot keys per bucket.
        overflow_totals = broadcast(
            aggregate_payments(self.overflow_payments, "in_overflow")
        )
        totals = coalesce("in_bucket", "in_overflow")
        return (
            self.loans.join(
                aggregate_payments(self.bucketed_payments, "in_bucket"),
                LOAN_KEY,
                "left",
            )
            .join(overflow_totals, LOAN_KEY, "left")
            .select(
                LOAN_KEY,
                BORROWER_KEY,
                coalesce_zero(totals["payments"]).alias("payments"),
                *(
                    coalesce_zero(totals[name]).cast(MONEY_TOTAL).alias(name)
                    for name in ("total_due", "total_paid")
                ),
            )
        )


def write_fact_by_outcome(fact_df: DataFrame, location: str) -> DataFrame:
    """Write the fact table to the new directory ``location``, partitioned by target and sorted by income.

    Files cover separate income ranges, so their statistics enable data skipping. The application id and
    source partition id break ties, spreading even the most common income across many tasks and files.
    """
    (
        fact_df.withColumn("_source", spark_partition_id())
        .repartitionByRange("target", "income", "application_id", "_source")
        .drop("_source")
        .sortWithinPartitions("target", "income")
        .write.partitionBy("target")
        .parquet(location)
    )
    return read_fact_by_outcome(fact_df, location)


def read_fact_by_outcome(template_df: DataFrame, location: str) -> DataFrame:
    """Read the fact table from ``location`` using the schema and column order of ``template_df``."""
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(location)
        .select(*template_df.columns)
    )


def filter_defaults_by_income(
    fact_df: DataFrame, income_min: int, income_max: int
) -> DataFrame:
    """Return the defaulted applications within an inclusive income range."""
    defaults_df = fact_df.filter(
        (col("target") == 1) & col("income").between(income_min, income_max)
    )
    return defaults_df.select(
        "application_id",
        BORROWER_KEY,
        "income",
        "loan_amount",
        "occupation_type",
        "total_overdue_amount",
    )
