"""Intermediate data stored in the cluster's shared checkpoint directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="loanloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/loanloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Reliably checkpoint ``rows``. Every later read sees the same partitions in the same order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Unlike a checkpoint, this gives the planner accurate size statistics."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spool")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute ``agg_expr`` as an observed metric, avoiding a separate job."""
    observation = Observation()
    return (
        spool(rows.observe(observation, agg_expr.alias("value"))),
        observation.get["value"],
    )


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Materialize ``rows`` partitioned by ``partition_col`` to enable partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spool")
    rows.write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block, leaving no files behind.

    Suitable for streaming micro-batches. Lineage is preserved, so lost partitions are recomputed.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
