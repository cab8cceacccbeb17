import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from loanloom import scratch
from loanloom.schemas import TABLES
from loanloom.session import run_concurrently
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import (
    Batch,
    ConcurrentWriteError,
    TableNotFoundError,
    TableRewrittenError,
    Warehouse,
)
from tests.support import fail_first_task_attempt, frame, collect_rows


@pytest.fixture
def table(spark, warehouse):
    """Create a table containing IDs 0 and 1."""
    table = warehouse.table("numbers")
    table.append(spark.range(2))
    return table


def ids(df) -> list[int]:
    return [value for (value,) in collect_rows(df)]


def test_new_tables_are_empty_with_declared_schemas(warehouse):
    for name, spec in TABLES.items():
        assert warehouse[name].schema == spec.schema
        assert warehouse[name].isEmpty()
    with pytest.raises(TableNotFoundError):
        warehouse["fact_loan_applications"]


def test_create_tables_preserves_rows_unless_drop_existing(spark, warehouse):
    warehouse.table("borrowers").append(frame(spark, "borrowers", [(1,)]))
    warehouse.create_tables()
    assert warehouse["borrowers"].count() == 1
    warehouse.create_tables(drop_existing=True)
    assert warehouse["borrowers"].count() == 0


def test_append_resolves_columns_by_name(spark, warehouse):
    borrowers = warehouse.table("borrowers")
    borrowers.append(frame(spark, "education string, borrower_id int", [("School", 4)]))
    assert collect_rows(borrowers.read()) == [(4, None, None, "School", None)]
    with pytest.raises(ValueError, match="shoe_size"):
        borrowers.append(frame(spark, "shoe_size int", [(44,)]))


def test_batch_append_is_idempotent(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.append(
            spark.range(10 + batch_id, 11 + batch_id), Batch("stream", batch_id)
        )
    assert ids(table.read()) == [0, 1, 10, 11]
    assert ids(table.read(Batch("stream", 1))) == [11]
    assert ids(table.read(Batch("another stream"))) == []


def test_task_retries_do_not_duplicate_rows(spark, table):
    table.append(fail_first_task_attempt(spark.range(2, 40, 1, 3)))
    assert ids(table.read()) == list(range(40))


def test_failed_replace_leaves_table_intact(spark, table):
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert ids(table.read()) == [0, 1]


def test_uncommitted_write_is_not_visible(spark, table):
    table.write(spark.range(5, 9))
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    (unused_folder,) = table.unused_folders()
    assert ids(spark.read.parquet(unused_folder)) == [5, 6, 7, 8]


def test_table_can_be_replaced_from_itself(table):
    original_df = table.read()
    table.replace(original_df.select((col("id") + 5).alias("id")))
    assert (ids(original_df), ids(table.read()), ids(table.read(version=1))) == (
        [0, 1],
        [5, 6],
        [0, 1],
    )


def test_conflicting_concurrent_write_is_rejected(spark, table):
    pending_write = table.write(spark.range(5, 6))
    table.append(spark.range(7, 8))
    with pytest.raises(ConcurrentWriteError):
        pending_write.publish()
    assert ids(table.read()) == [0, 1, 7]


def test_incremental_read_works_until_table_is_rewritten(spark, table):
    for n in range(2, 7):
        table.append(spark.range(n, n + 1, 1, 1))
        assert table.version == n
    assert ids(table.appended_between(3, 5)) == [4, 5]
    table.replace(table.read())
    with pytest.raises(TableRewrittenError):
        table.appended_between(3, table.version)


def test_compaction_preserves_rows_and_committed_batch_ids(spark, table):
    table.append(spark.range(2, 3), Batch("stream", 0))
    table.compact()
    table.append(spark.range(2, 3), Batch("stream", 0))
    assert ids(table.read()) == [0, 1, 2]
    assert len(table.unused_folders()) == 2


def test_incremental_read_works_across_compactions(spark, table):
    for n in range(2, 5):
        table.append(spark.range(n, n + 1, 1, 1))
        table.compact(keep=n % 2)
    assert ids(table.read()) == [0, 1, 2, 3, 4]
    assert ids(table.appended_between(1, table.version)) == [2, 3, 4]
    assert ids(table.appended_between(3, 6)) == [3, 4]


def test_incremental_read_uses_only_active_files_after_compaction(spark, table):
    for n in range(2, 5):
        table.append(spark.range(n, n + 1, 1, 1))
    table.compact()
    appended_df = table.appended_between(2, table.version)
    assert ids(appended_df) == [3, 4]
    assert set(appended_df.inputFiles()) <= set(table.read().inputFiles())


def test_version_without_load_numbers_is_treated_as_rewrite(spark, table):
    table.append(spark.range(2, 3))
    path = Path(table.location, "versions", "0000000002.json")
    manifest = json.loads(path.read_text()) | {"version": 3, "compacted_at": 0}
    del manifest["replaced_at"]
    path.with_stem("0000000003").write_text(json.dumps(manifest))
    table.append(spark.range(3, 4))
    assert ids(table.appended_between(3, 4)) == [3]
    with pytest.raises(TableRewrittenError):
        table.appended_between(1, 4)


def test_snapshot_ignores_later_loads(spark, warehouse):
    snapshot = warehouse.snapshot()
    warehouse.table("borrowers").append(frame(spark, "borrowers", [(1,)]))
    assert snapshot["borrowers"].isEmpty()


def test_working_copy_does_not_modify_source(spark, awkward_dir):
    source_path = Path(awkward_dir, "borrowers.parquet")
    original_bytes = source_path.read_bytes()
    borrower_count = TableFolder(spark, awkward_dir)["borrowers"].count()
    working_copy = Warehouse.working_copy(TableFolder(spark, awkward_dir))
    working_copy.table("borrowers").append(frame(spark, "borrowers", [(999,)]))
    assert working_copy["borrowers"].count() == borrower_count + 1
    working_copy.create_tables(drop_existing=True)
    assert source_path.read_bytes() == original_bytes


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_scratch_path_uses_cluster_checkpoint_dir():
    scratch_path = scratch.new_scratch_path(
        mock_cluster_session("hdfs:///shared/"), "spool"
    )
    assert scratch_path.startswith("hdfs:///shared/loanloom/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(mock_cluster_session(None))


def test_cached_dataframe_is_unpersisted_on_exit(spark):
    with scratch.cached(spark.range(31)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_run_concurrently_yields_earlier_results_before_raising(spark):
    results = run_concurrently(spark, lambda n: 6 // n, [3, 2, 0, 1])
    assert (next(results), next(results)) == (2, 3)
    with pytest.raises(ZeroDivisionError):
        next(results)
