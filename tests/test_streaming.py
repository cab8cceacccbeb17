"""Test that streaming jobs match their batch equivalents regardless of micro-batch boundaries or restarts.

All test data is synthetic, including the malformed numbers.
"""

import os
from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from loanloom.ingest import screening
from loanloom.ingest.cleaning import clean
from loanloom.marts.star import DIM_CREDIT_PROFILE, FACT, StarSchema
from loanloom.reports import payments
from loanloom.schemas import RAW_PAYMENTS, SCHEMAS
from loanloom.sources.folder import TableProvider
from loanloom.sources.warehouse import Batch, Warehouse
from loanloom.streaming.job import LandingZone, StreamingJob
from loanloom.streaming.loads import (
    BorrowerRegistry,
    NonAtomicDeliveryError,
    PaymentLoad,
    PaymentMatcher,
)
from loanloom.streaming.marts import CreditProfile, FactEnrichment
from loanloom.streaming.reports import (
    BureauDeliveryQuality,
    DailyPayments,
    IncomingKpis,
    PaymentBehavior,
)
from loanloom.streaming.upserts import UpsertTable
from tests.support import (
    Crash,
    build_arrow_table,
    assert_same_rows,
    crashing_at,
    get_executed_plan,
    frame,
    collect_rows,
)


@pytest.fixture
def inbox(tmp_path) -> LandingZone:
    return LandingZone(str(tmp_path / "inbox"))


def deliver(inbox: LandingZone, table_name: str, rows: list) -> None:
    folder = Path(inbox.folder(table_name))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(SCHEMAS[table_name], rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def stop_before_checkpoint_commit(job: StreamingJob) -> None:
    """Crash the job after it writes a batch to all its tables, so Spark replays the batch on restart."""
    original_write = job.write

    def write_and_crash(df: DataFrame, batch: Batch) -> None:
        original_write(df, batch)
        raise Crash

    job.write = write_and_crash
    with pytest.raises(Exception, match="Crash"):
        job.catch_up()


def collect_job_result(job: StreamingJob) -> list[tuple]:
    job.catch_up()
    return collect_rows(job.read())


def loaded_payments(tables: TableProvider) -> DataFrame:
    cleaned_df = clean(tables["raw_payments"], RAW_PAYMENTS)
    return screening.accepted(
        screening.validate_payments(cleaned_df, tables["previous_loans"])
    )


BATCH_EQUIVALENTS: dict[type[StreamingJob], Callable[[TableProvider], DataFrame]] = {
    PaymentLoad: loaded_payments,
    CreditProfile: lambda tables: StarSchema(tables)[DIM_CREDIT_PROFILE],
    FactEnrichment: lambda tables: StarSchema(tables)[FACT],
    PaymentBehavior: lambda tables: payments.behavior(StarSchema(tables)),
}


@pytest.mark.parametrize("job", BATCH_EQUIVALENTS)
def test_stream_matches_batch_job_after_replay(awkward, tmp_path, job):
    warehouse = Warehouse.working_copy(awkward)
    inbox = LandingZone(str(tmp_path), max_files_per_batch=1)
    (table_name,) = job.inputs
    rows = awkward[table_name].collect()
    assert collect_job_result(job(warehouse, inbox)) == []

    deliver(inbox, table_name, rows[0::3])
    job(warehouse, inbox).catch_up()
    deliver(inbox, table_name, rows[1::3])
    deliver(inbox, table_name, rows[2::3])
    stop_before_checkpoint_commit(job(warehouse, inbox))
    assert_same_rows(
        collect_job_result(job(warehouse, inbox)),
        BATCH_EQUIVALENTS[job](awkward).collect(),
    )


def test_deduplication_uses_partial_aggregation_and_rocksdb_state(
    warehouse, inbox, capsys
):
    deliver(inbox, "raw_payments", [(1, "5", "5", "0")] * 100)
    query = PaymentLoad(warehouse, inbox).start()
    query.awaitTermination()
    query.explain()
    assert "partial_min" in capsys.readouterr().out.partition("Exchange")[2]
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 1
    assert "rocksdbSstFileSize" in state.customMetrics


def test_oversize_payments_are_quarantined_once(spark, warehouse, inbox):
    warehouse.table("previous_loans").append(frame(spark, "previous_loans", [(1, 1)]))
    for raw_amount in ("1e13", "10e12"):
        deliver(
            inbox,
            "raw_payments",
            [(1, raw_amount, "5", "0"), (2, raw_amount, "5", "0")],
        )
        assert collect_job_result(PaymentLoad(warehouse, inbox)) == []
    quarantine_df = PaymentLoad(warehouse, inbox).table("quarantine").read()
    assert collect_rows(quarantine_df) == [
        (1, None, 5, 0, "installment_amount_not_oversize")
    ]


def test_registry_keeps_first_valid_record_per_borrower(spark, warehouse, inbox):
    def make_applications(*rows: tuple) -> list[dict]:
        return [
            dict(zip(("delivery_no", "sk_id_curr", "code_gender"), row)) for row in rows
        ]

    warehouse.table("borrowers").append(frame(spark, "borrowers", [(9,)]))
    deliver(
        inbox,
        "raw_applications",
        make_applications((1, 1, "XNA"), (1, 1, "M"), (2, 1, "F"), (2, 2, "?")),
    )
    stop_before_checkpoint_commit(BorrowerRegistry(warehouse, inbox))
    deliver(
        inbox,
        "raw_applications",
        make_applications((3, 1, "F"), (3, 2, "M"), (3, 9, "M")),
    )
    job = BorrowerRegistry(warehouse, inbox)
    assert collect_job_result(job) == [
        (1, "M", 0, None, None, 1),
        (2, "M", 0, None, None, 3),
    ]
    assert collect_rows(
        job.table("quarantine").read().select("borrower_id", "reason")
    ) == [(2, "gender_in_list")]


def test_unmatched_payments_are_buffered_until_loan_arrives(spark, warehouse, inbox):
    warehouse.table("previous_loans").append(frame(spark, "previous_loans", [(1, 1)]))
    deliver(inbox, "raw_previous", [(1,), (2,), (None,)])
    deliver(
        inbox,
        "raw_payments",
        [(1, "5", "5"), (3, "7", "7"), (4, "1", "1"), (None,), (4, "1", "inf")],
    )
    expected_first = [(1, "stored", 1, 5), (3, "waiting", 1, 7), (4, "waiting", 1, 1)]
    assert collect_job_result(PaymentMatcher(warehouse, inbox)) == expected_first

    deliver(inbox, "raw_previous", [(2,), (3,), (3,)])
    deliver(inbox, "raw_payments", [(2, "2", "2"), (3, "7.0", "7"), (3, "8", "8")])
    stop_before_checkpoint_commit(PaymentMatcher(warehouse, inbox))
    expected_second = [
        (1, "stored", 1, 5),
        (2, "arrived", 1, 2),
        (3, "arrived", 2, 15),
        (4, "waiting", 1, 1),
    ]
    assert collect_job_result(PaymentMatcher(warehouse, inbox)) == expected_second


def test_no_payment_is_lost_if_loan_is_stored_between_crash_and_restart(
    spark, warehouse, inbox
):
    deliver(inbox, "raw_payments", [(1, "5", "5")])
    with crashing_at("waiting"), pytest.raises(Exception, match="Crash"):
        PaymentMatcher(warehouse, inbox).catch_up()
    warehouse.table("previous_loans").append(frame(spark, "previous_loans", [(1, 1)]))
    deliver(inbox, "raw_payments", [(1, "6", "6")])
    assert collect_job_result(PaymentMatcher(warehouse, inbox)) == [
        (1, "stored", 2, 11)
    ]


def test_small_batch_writes_only_new_and_newly_matched_payments(
    spark, warehouse, inbox
):
    def count_rows_on_disk() -> int:
        files = Path(warehouse.location).glob("streams/*/*/data/*/*.parquet")
        return sum(pq.ParquetFile(file).metadata.num_rows for file in files)

    deliver(inbox, "raw_payments", [(loan_id, "5", "5") for loan_id in range(500)])
    PaymentMatcher(warehouse, inbox).catch_up()
    count_before = count_rows_on_disk()
    warehouse.table("previous_loans").replace(frame(spark, "previous_loans", [(0, 1)]))
    deliver(inbox, "raw_previous", [(1,)])
    states = [row[1] for row in collect_job_result(PaymentMatcher(warehouse, inbox))]
    assert states == ["stored", "arrived", *["waiting"] * 498]
    assert count_rows_on_disk() - count_before == 4


def test_compaction_limits_folder_count_of_append_only_table(spark, warehouse, inbox):
    job = PaymentLoad(warehouse, inbox)
    for batch_id in [*range(17), 16, *range(17, 34)]:
        job.append(
            "numbers",
            spark.range(batch_id, batch_id + 1, 1, 1),
            Batch(job.name, batch_id),
        )
    numbers_df = job.table("numbers").read()
    assert collect_rows(numbers_df) == [(batch_id,) for batch_id in range(34)]
    assert len({Path(file).parent for file in numbers_df.inputFiles()}) == 4


def test_borrower_registry_rejects_non_atomic_deliveries(warehouse, tmp_path):
    with pytest.raises(NonAtomicDeliveryError):
        BorrowerRegistry(warehouse, LandingZone(str(tmp_path), max_files_per_batch=1))


def test_incoming_kpis_deduplicate_across_batches(warehouse, inbox):
    assert collect_job_result(IncomingKpis(warehouse, inbox)) == [(0, None, None, None)]
    deliver(inbox, "raw_applications", [(1, "F", "0", 1), (2, "?", "90", 1)])
    assert collect_job_result(IncomingKpis(warehouse, inbox)) == [(1, 100, 0, 1)]
    deliver(inbox, "raw_applications", [(1, "F", "-0.0", 1), (1, "F", "50", None)])
    stop_before_checkpoint_commit(IncomingKpis(warehouse, inbox))
    assert collect_job_result(IncomingKpis(warehouse, inbox)) == [(2, 50, 25, 1)]


def test_late_arriving_payment_updates_totals_for_its_event_date(warehouse, inbox):
    def make_payment(day: int | None, due: str, paid: str) -> tuple:
        return 1, due, paid, "0", None, None, 1, day and datetime(2025, 3, day, 23, 59)

    deliver(
        inbox,
        "raw_payments",
        [
            make_payment(3, "10", "10"),
            make_payment(28, "10", "10"),
            make_payment(None, "1", "1"),
        ],
    )
    stop_before_checkpoint_commit(DailyPayments(warehouse, inbox))
    deliver(
        inbox,
        "raw_payments",
        [
            make_payment(3, "1e1", "10"),
            make_payment(3, "10", "4"),
            make_payment(3, "inf", "1"),
        ],
    )
    expected = [(date(2025, 3, 3), 3, 1, 20, 15), (date(2025, 3, 28), 1, 0, 10, 10)]
    assert collect_job_result(DailyPayments(warehouse, inbox)) == expected


def test_delivery_quality_metrics_accumulate_across_batches(spark, warehouse, inbox):
    make_job = partial(
        BureauDeliveryQuality,
        warehouse,
        inbox,
        spark.range(3),
        first_week=date(2025, 3, 3),
    )
    on_time = datetime(2025, 3, 10)
    late = datetime(2025, 3, 9, 23, 59, 59)

    def make_record(
        delivery_no: int,
        borrower_id: int | None,
        credit: str,
        overdue: str,
        event_time: object,
    ) -> tuple:
        return (
            borrower_id,
            "Active",
            "Card",
            credit,
            overdue,
            None,
            delivery_no,
            event_time,
        )

    deliver(
        inbox,
        "raw_bureau",
        [make_record(2, 1, "1", "0", on_time), make_record(2, None, "NA", "inf", late)],
    )
    stop_before_checkpoint_commit(make_job())
    deliver(
        inbox,
        "raw_bureau",
        [make_record(2, 7, "12d", "1e13", None), make_record(1, 2, "1", "1", late)],
    )
    assert collect_job_result(make_job()) == [
        (1, 1, 0, 0, 0, 0, 0),
        (2, 3, 1, 1, 1, 2, 1),
    ]


def test_file_is_processed_regardless_of_modification_time(warehouse, inbox):
    deliver(inbox, "bureau_records", [(1, 7)])
    CreditProfile(warehouse, inbox).catch_up()
    deliver(inbox, "bureau_records", [(2, 7)])
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(
        Path(inbox.folder("bureau_records"), "1.parquet"),
        (old_timestamp, old_timestamp),
    )
    assert collect_job_result(CreditProfile(warehouse, inbox)) == [
        (7, 2, None, None, 0)
    ]


def test_running_stream_publishes_after_every_batch(warehouse, inbox):
    job = CreditProfile(warehouse, inbox)
    query = job.start(interval="100 milliseconds")
    try:
        for record_count in (1, 2):
            deliver(inbox, "bureau_records", [(record_count, 7, "Active", "Card", 10)])
            query.processAllAvailable()
            assert collect_rows(job.read()) == [
                (7, record_count, 10 * record_count, None, record_count)
            ]
    finally:
        query.stop()


def test_upsert_compaction_removes_superseded_rows(spark, warehouse):
    upsert_table = UpsertTable(warehouse.table("latest"), "key", compact_every=3)
    for batch_id in range(4):
        updates_df = frame(
            spark, "key int, value int", [(-1, batch_id), (batch_id, batch_id)]
        )
        upsert_table.upsert(updates_df, Batch("job", batch_id))
    assert collect_rows(upsert_table.read()) == [
        (-1, 3),
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert upsert_table.table.read().count() == 6


def test_lookup_pushes_key_range_filter_down_to_sorted_files(spark, warehouse):
    upsert_table = UpsertTable(warehouse.table("latest"), "id")
    upsert_table.upsert(spark.range(99, -1, -1, 1), Batch("job"))
    (file,) = Path(warehouse.location).glob("latest/data/*/*.parquet")
    assert pq.read_table(file)["id"].to_pylist() == list(range(100))
    result_df = upsert_table.read(keys=spark.range(40, 43, 2))
    assert collect_rows(result_df) == [(40,), (42,)]
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in get_executed_plan(
        result_df
    )
    assert upsert_table.read(keys=spark.range(0)).count() == 0
