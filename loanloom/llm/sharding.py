"""Partition a corpus into size-bounded shards with extendible hashing, using only DataFrame operations.

A shard is the set of documents whose hashed keys share a bit prefix. Starting from a single bucket, a bucket
is split on its next bit only if it exceeds the byte limit. Shards are therefore random samples of the corpus,
and when documents are added, only the shards that overflow get new ids.

Splits are computed from byte counts, several bits per pass. Text is shuffled only on write.

Rows with the same key cannot be split by hash prefix. If they alone overflow a shard, their keys are salted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from loanloom.llm.batches import unique_column_name, stage, text_or_empty
from loanloom.operators.frames import union_all

_HASH_BITS = 62

# A bucket's id is a 1 followed by its prefix: the root is 1, and bucket n splits into 2n and 2n + 1.
_SHARD_COLUMNS = ("shard_id", "depth", "shard_rows", "shard_bytes")


@dataclass(frozen=True)
class ShardDirectory:
    """Directory of ``shards``: ``shard_id``, ``depth`` (prefix bits), ``shard_rows`` and ``shard_bytes``.

    Lookups index the directory by the first ``global_depth`` bits of the hash. A shallower shard fills
    several slots. The few deeper ones, caused by very large documents, share a slot.
    """

    shards: DataFrame
    global_depth: int

    def slots(self) -> DataFrame:
        shard_id = col("shard_id")
        depth_diff = self.global_depth - col("depth")
        descendant_ids = sequence(
            _shift_left(shard_id, depth_diff), _shift_left(shard_id + 1, depth_diff) - 1
        )
        slot_ids = when(depth_diff >= 0, descendant_ids).otherwise(
            array(_shift_right(shard_id, -depth_diff))
        )
        entries = self.shards.withColumn("slot", explode(slot_ids))
        return entries.groupBy("slot").agg(
            collect_list(struct(*_SHARD_COLUMNS)).alias("shards")
        )

    def look_up(self, documents: DataFrame, address: Column) -> DataFrame:
        """Add the columns of the shard whose prefix matches each row's ``address``."""
        slot_column = unique_column_name(documents, "slot")
        shards_column = unique_column_name(documents, "shards")
        matching_shard = F.filter(
            shards_column,
            lambda shard: _bucket_id(address, shard["depth"]) == shard["shard_id"],
        )[0]
        join_condition = _bucket_id(address, self.global_depth) == col(slot_column)
        return (
            documents.join(
                stage(self.slots().toDF(slot_column, shards_column)), join_condition
            )
            .withColumn(shards_column, matching_shard)
            .withColumns({name: col(shards_column)[name] for name in _SHARD_COLUMNS})
            .drop(slot_column, shards_column)
        )


def build_shard_directory(
    documents: DataFrame, address: Column, size: Column, max_bytes: int
) -> ShardDirectory:
    """Split buckets until each totals at most ``max_bytes`` or contains a single hash address."""
    if max_bytes < 1:
        raise ValueError("The byte limit must be positive.")
    pending = stage(documents.select(address.alias("address"), size.alias("size")))
    largest_bytes = pending.agg(F.sum("size")).first()[0] or 0
    global_depth = _estimate_split_bits(largest_bytes, max_bytes)
    min_depth = 0
    leaves = []
    while largest_bytes is not None:
        max_depth = min(
            min_depth + _estimate_split_bits(largest_bytes, max_bytes) + min_depth // 2,
            _HASH_BITS,
        )
        buckets = stage(_buckets(pending, min_depth, max_depth, max_bytes))
        split_buckets = buckets.filter("splits")
        unsplit_buckets = buckets.filter(~col("splits"))
        parents = split_buckets.select(col("shard_id").alias("parent"))
        leaves += [
            unsplit_buckets.filter(col("depth") == min_depth),
            unsplit_buckets.join(
                parents, shiftright("shard_id", 1) == col("parent"), "left_semi"
            ),
        ]
        oversized_buckets = split_buckets.filter(col("depth") == max_depth)
        largest_bytes = oversized_buckets.agg(F.max("shard_bytes")).first()[0]
        join_condition = _bucket_id(col("address"), max_depth) == col("shard_id")
        pending = pending.join(oversized_buckets, join_condition, "left_semi")
        min_depth = max_depth + 1
    return ShardDirectory(
        stage(union_all(leaves).select(*_SHARD_COLUMNS)), global_depth
    )


def assign_shards(
    documents: DataFrame,
    max_bytes: int = 64 * 1024**2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` and the document's shard: ``shard_id``, ``depth``, ``shard_rows``, ``shard_bytes``.

    The bits of ``shard_id`` after the leading 1 are the shard's hash prefix. Null text counts as zero bytes,
    and no rows are dropped. A shard exceeds the limit only if it consists of a single oversized document.

    Rows with the same id, including null, are co-located if they fit in a shard. Otherwise they are salted
    with their input position and spread over all shards. Only then does the result depend on partitioning.
    """
    id_address = _hash_address(id_column)
    size = col("n_bytes")
    sized = documents.withColumn(
        "n_bytes", octet_length(text_or_empty(text_column)).cast("long")
    )
    directory = build_shard_directory(sized, id_address, size, max_bytes)
    sharded = directory.look_up(sized, id_address)
    is_oversized = (col("shard_bytes") > max_bytes) & (col("shard_rows") > 1)
    if directory.shards.filter(is_oversized).isEmpty():
        return sharded

    address_column = unique_column_name(sharded, "address")
    salted_address = _hash_address(id_address, monotonically_increasing_id())
    # Materialise the salted addresses so retried tasks see the same ones used to build the directory.
    salted = stage(
        sharded.filter(is_oversized).withColumn(address_column, salted_address)
    )
    combined = (
        sharded.filter(~is_oversized)
        .withColumn(address_column, id_address)
        .union(salted)
    )
    return (
        build_shard_directory(combined, col(address_column), size, max_bytes)
        .look_up(combined, col(address_column))
        .drop(address_column)
    )


def write_shards(sharded: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the result of ``assign_shards`` to a new directory: one Parquet file per shard, in hash order."""
    sorted_df = sharded.repartition("shard_id").sortWithinPartitions(
        "shard_id", _hash_address(id_column)
    )
    sorted_df.write.partitionBy("shard_id").parquet(path)


def _hash_address(*key_columns: Column | str) -> Column:
    """Return the key's bucket id at the maximum depth."""
    return shiftrightunsigned(xxhash64(*key_columns), 64 - _HASH_BITS) + 2**_HASH_BITS


def _bucket_id(address: Column, depth: Column | int) -> Column:
    return _shift_right(address, _HASH_BITS - lit(depth))


def _estimate_split_bits(size: int, max_bytes: int) -> int:
    """Return the extra prefix bits needed for uniformly distributed data to fit, plus one for variance."""
    return (size // max_bytes).bit_length() + 1


def _buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return every non-empty bucket from ``min_depth`` to ``max_depth``, rolled up from the deepest level."""
    deepest_buckets = df.groupBy(_bucket_id(col("address"), max_depth)).agg(
        count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.min("address").alias("first"),
        F.max("address").alias("last"),
    )
    return (
        deepest_buckets.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        .groupBy(_bucket_id(col("first"), col("depth")).alias("shard_id"), "depth")
        .agg(
            F.sum("rows").alias("shard_rows"),
            F.sum("size").alias("shard_bytes"),
            ((F.sum("size") > max_bytes) & (F.min("first") < F.max("last"))).alias(
                "splits"
            ),
        )
    )


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value, bits)


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)
