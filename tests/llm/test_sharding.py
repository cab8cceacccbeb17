import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, xxhash64

from loanloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    fail_first_task_attempt,
    frame,
    collect_rows,
)


def compute_reference_shards(
    rows: list, max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if (
        sum(row.n_bytes for row in rows) <= max_bytes
        or len({row.bits for row in rows}) == 1
    ):
        return {row.doc_id: prefix for row in rows}
    left_rows, right_rows = (
        [row for row in rows if row.bits.startswith(prefix + bit)] for bit in "01"
    )
    return compute_reference_shards(
        left_rows, max_bytes, prefix + "0"
    ) | compute_reference_shards(right_rows, max_bytes, prefix + "1")


def test_splits_only_oversized_buckets(spark, as_if_large):
    rng = random.Random(0)
    texts = (
        ["é" * rng.randrange(100) for _ in range(600)]
        + ["same"] * 300
        + [*EDGE_CASE_TEXTS, "x" * 500_000]
    )
    sharded_df = assign_shards(documents(spark, texts), max_bytes=2_000)
    rows = sharded_df.withColumn(
        "bits", lpad(F.bin(xxhash64("doc_id")), 64, "0")
    ).collect()
    assert len(rows) == len(texts) and "Python" not in get_executed_plan(sharded_df)
    assert {
        row.doc_id: f"{row.shard_id:b}"[1:] for row in rows
    } == compute_reference_shards(rows, 2_000)
    for row in rows:
        doc_sizes = [
            len((other.text or "").encode())
            for other in rows
            if other.shard_id == row.shard_id
        ]
        assert (row.shard_rows, row.shard_bytes) == (len(doc_sizes), sum(doc_sizes))
        assert row.shard_bytes <= 2_000 or row.shard_rows == 1


def test_writes_one_file_per_shard(spark, tmp_path):
    rows = (
        [(i, "x" * 10) for i in range(20)]
        + [(3, "x" * 10)] * 9
        + [(None, "y"), (None, None)]
    )
    corpus_df = frame(spark, "doc_id long, text string", rows).repartition(3)
    sharded_df = assign_shards(corpus_df, max_bytes=50)
    assert sharded_df.filter("shard_bytes > 50").isEmpty()
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert {
        len(list(shard_dir.glob("*.parquet")))
        for shard_dir in tmp_path.glob("shards/shard_id=*")
    } == {1}
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    ) == collect_rows(corpus_df)


def test_splits_skewed_ids_across_shards(spark):
    rows = [(i // 2, "x" * 10) for i in range(200)] + [(-1, "same text")] * 200
    rows += [(None, f"text {i}") for i in range(200)] + [(-2, "y" * 400)] * 2
    corpus_df = frame(spark, "doc_id long, text string", rows).repartition(2)
    sharded_df = assign_shards(
        with_conflicting_columns(fail_first_task_attempt(corpus_df)), max_bytes=300
    )
    assert_conflicting_columns_preserved(sharded_df)
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    for row in sharded_rows:
        doc_sizes = [
            other.n_bytes for other in sharded_rows if other.shard_id == row.shard_id
        ]
        assert (row.shard_rows, row.shard_bytes) == (len(doc_sizes), sum(doc_sizes))
        assert row.shard_bytes <= 300 or row.shard_rows == 1
    assert (
        len(
            {(row.doc_id, row.shard_id) for row in sharded_rows if row.text == "x" * 10}
        )
        == 100
    )
    prefixes = sorted({f"{row.shard_id:b}" for row in sharded_rows})
    assert not any(
        next_prefix.startswith(prefix) for prefix, next_prefix in pairwise(prefixes)
    )


def test_empty_table_and_extra_columns(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    assert_conflicting_columns_preserved(
        assign_shards(with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)))
    )
