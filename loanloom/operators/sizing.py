"""DataFrame size estimation, used to choose between execution strategies for small and large inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from loanloom.operators.frames import union_with_label

# Broadcast memory use per row (including hash table overhead) and per field.
_ROW_BYTES = 40
_FIELD_BYTES = 8
# Skip measuring a DataFrame that would fit the broadcast threshold even at this multiple of its estimated size.
_MAX_EXPANSION_FACTOR = 100


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``, which Spark derives from file sizes without a scan."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it never broadcasts."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto-broadcast threshold."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows)


def detect_oversized_broadcasts(dfs: Sequence[DataFrame]) -> list[bool]:
    """Flag each DataFrame that Spark would broadcast even though its in-memory size exceeds the threshold.

    Spark's estimate is based on compressed file sizes, where an ID can take a byte or two compared with fifty
    in a broadcast. Borderline DataFrames are therefore measured, all in one query.
    """

    def needs_size_check(rows: DataFrame) -> bool:
        return is_small(rows) and estimate_size_bytes(
            rows
        ) * _MAX_EXPANSION_FACTOR > get_broadcast_threshold(rows)

    row_size_dfs = {
        str(i): df.select(_estimate_row_bytes(df))
        for i, df in enumerate(dfs)
        if needs_size_check(df)
    }
    sizes = (
        union_with_label(row_size_dfs, "frame").groupBy("frame").sum("bytes").collect()
        if row_size_dfs
        else []
    )
    oversized_indices = {
        int(i) for i, size in sizes if size > get_broadcast_threshold(dfs[int(i)])
    }
    return [i in oversized_indices for i in range(len(dfs))]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    fixed_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("long")
    string_bytes = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return sum(string_bytes, fixed_bytes).alias("bytes")
