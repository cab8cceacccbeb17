from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from loanloom.ingest import files, loader, queries, sql, strict, subset, upsert
from loanloom.ingest.adoption import WarehouseNotEmptyError
from loanloom.ingest.cleaning import clean
from loanloom.ingest.constraints import (
    ConstraintError,
    enforce_constraints,
    assert_row_constraints,
)
from loanloom.ingest.files import ingest_folder, read_raw_files, sampling_report
from loanloom.ingest.loader import Load
from loanloom.operators.sampling import is_sampled
from loanloom.quality.integrity import check_constraints
from loanloom.schemas import (
    BORROWERS,
    LOAN_APPLICATIONS,
    RAW_LAYOUTS,
    RAW_PAYMENTS,
    TABLES,
)
from loanloom.sources.csv_files import MissingColumnsError, write_csv
from loanloom.sources.folder import TableFolder
from loanloom.sources.warehouse import Batch, Warehouse
from tests.support import (
    Crash,
    assert_matches_sql,
    crashing_at,
    get_executed_plan,
    frame,
    collect_rows,
    settings,
    run_sql,
    write_tables,
)
from tests.worked_example import write_raw_files


def content(warehouse: Warehouse) -> dict:
    """Return each table's keys and non-key values as separately sorted lists."""
    rows_by_table = {name: collect_rows(warehouse[name]) for name in TABLES}
    return {
        name: ([r[0] for r in rows], sorted(repr(r[1:]) for r in rows))
        for name, rows in rows_by_table.items()
    }


def test_clean_deduplicates_before_filling_nulls(spark):
    # The malformed values are synthetic.
    amounts = ["0", "-0", "0e5", None, "NA", "12d", "12d", "12e", "1250", " 12500e-1"]
    raw_df = frame(spark, "raw_payments", [(1, amount, "1", "1") for amount in amounts])
    assert [row[1] for row in collect_rows(clean(raw_df, RAW_PAYMENTS))] == [
        0,
        0,
        0,
        0,
        1250,
    ]


def test_exact_cents_preserves_decimal_precision(spark):
    raw_df = frame(spark, "raw_payments", [(1, "1234567.89", "1e13", "1")])
    assert collect_rows(clean(raw_df, RAW_PAYMENTS, exact_cents=True)) == [
        (1, Decimal("1234567.89"), None, 1)
    ]


@pytest.mark.parametrize(
    ("query", "table", "expected"),
    [
        (queries.load_employment, "employment", sql.LOADED_EMPLOYMENT),
        (queries.load_bureau, "bureau_records", sql.LOADED_BUREAU_RECORDS),
        (queries.load_installments, "installments", sql.LOADED_PAYMENTS),
    ],
    ids=["employment", "bureau", "installments"],
)
def test_appended_rows_get_next_serial_ids(spark, data_dir, query, table, expected):
    appended_df = query(spark, data_dir)
    key = TABLES[table].key
    assert_matches_sql(appended_df.drop(key), expected, data_dir)
    [(max_id,)] = run_sql(f"SELECT coalesce(max({key}), 0) FROM {table}", data_dir)
    new_ids = [new_id for (new_id,) in collect_rows(appended_df.select(key))]
    assert new_ids == list(range(max_id + 1, max_id + 1 + len(new_ids)))


def test_invalid_rows_are_quarantined_with_reason(spark, tmp_path, warehouse):
    raw_dir = write_tables(
        tmp_path / "raw",
        raw_applications=[
            (1, "M", "5"),
            (None, "M", "5"),
            (2, "m", "5", 2),
            (3, "F", "-1"),
            (4, "F", "inf"),
        ],
        raw_bureau=[
            (1, "Active", "Card", "1e13", "0"),
            (2, "Active", "Card", "1e13", "0"),
        ],
        raw_previous=[
            (10, 1, "1"),
            (11, 1, "1"),
            (11, 1, "2"),
            (None, 1, "1"),
            (10, 2, "9"),
        ],
        raw_payments=[(10, "1", "1", "3e9"), (10, "1", "1", "1"), (11, "1", "1", "1")],
    )
    Load(warehouse, TableFolder(spark, raw_dir), "march").run()

    def get_quarantine_reasons(name: str) -> list[tuple]:
        quarantine_df = warehouse[f"quarantine/{name}"].filter("load_id = 'march'")
        return collect_rows(quarantine_df.select(quarantine_df.columns[0], "reason"))

    assert get_quarantine_reasons("raw_applications") == [
        (2, "gender_in_list,target_in_list"),
        (3, "income_not_negative,loan_amount_not_negative"),
        (4, "income_not_oversize"),
        (None, "borrower_id_not_null"),
    ]
    assert get_quarantine_reasons("raw_bureau") == [(1, "credit_amount_not_oversize")]
    assert get_quarantine_reasons("raw_previous") == [
        (11, "previous_loan_id_unique"),
        (11, "previous_loan_id_unique"),
        (None, "previous_loan_id_not_null"),
    ]
    assert get_quarantine_reasons("raw_payments") == [(10, "days_late_not_oversize")]
    assert [warehouse[name].count() for name in TABLES] == [1, 1, 1, 0, 1, 1]


def test_load_resumed_after_crash_at_each_table_matches_uninterrupted_load(awkward):
    uninterrupted = Warehouse.working_copy(awkward)
    resumed = Warehouse.working_copy(awkward)
    Load(uninterrupted, awkward).run()
    for table in TABLES:
        with crashing_at(table), pytest.raises(Crash):
            Load(resumed, awkward, "march").run()
        assert resumed[table].count() == awkward[table].count()
    Load(resumed, awkward, "march").run()
    assert content(resumed) == content(uninterrupted)
    for name in RAW_LAYOUTS:
        assert (
            resumed[f"quarantine/{name}"].count()
            == uninterrupted[f"quarantine/{name}"].count()
        )

    snapshot = resumed.snapshot()
    Load(resumed, awkward, "march").run()
    assert resumed.snapshot() == snapshot


def test_resumed_load_parses_only_files_for_unfinished_tables(tmp_path, awkward):
    for name, layout in RAW_LAYOUTS.items():
        write_csv(awkward[name], f"{tmp_path}/{layout.file_name}")
    warehouse = Warehouse.working_copy(awkward)
    with crashing_at("previous_loans"), pytest.raises(Crash):
        ingest_folder(str(tmp_path), warehouse, load_id="march")

    for pending_files in (
        ["installments_payments.csv", "previous_application.csv"],
        [],
    ):
        with patch.object(files, "read_csv", wraps=files.read_csv) as read_csv_spy:
            load = ingest_folder(str(tmp_path), warehouse, load_id="march")
        assert (
            sorted(Path(call.args[1]).name for call in read_csv_spy.call_args_list)
            == pending_files
        )
    for name, spec in TABLES.items():
        added_df = load.added(name).select(*spec.content_columns)
        assert_matches_sql(added_df, sql.INCOMING_ROWS[name], awkward.location)
    assert load.raw["raw_bureau"].count() == awkward["raw_bureau"].count()


def test_reset_validates_all_files_first_even_for_completed_load(tmp_path, warehouse):
    input_dir = write_raw_files(tmp_path / "input")
    ingest_folder(input_dir, warehouse, load_id="march")
    snapshot = warehouse.snapshot()
    # The invalid file is synthetic.
    Path(input_dir, RAW_PAYMENTS.file_name).write_text("SK_ID_PREV,AMT_PAYMENT\n1,2\n")
    with pytest.raises(MissingColumnsError):
        ingest_folder(input_dir, warehouse, load_id="march", reset=True)
    assert warehouse.snapshot() == snapshot


def test_load_each_delivery_matches_separate_loads_without_full_table_scans(
    spark, tmp_path
):
    def build_delivery_rows(name: str, *deliveries: list[tuple]) -> list[dict]:
        columns = RAW_LAYOUTS[name].schema.names
        return [
            dict(zip(columns, row), delivery_no=n)
            for n, rows in enumerate(deliveries)
            for row in rows
        ]

    # The null and duplicate IDs are synthetic.
    inputs = {
        "raw_applications": (
            [(1, "F"), (3, "M"), (3, "M"), (None, "F")],
            [(3, "F"), (4, "F")],
        ),
        "raw_bureau": ([(2,), (3,), (4,), (None,)], []),
        "raw_previous": (
            [(10, 1), (12, 3), (None, 1)],
            [(12, 3, "9"), (13, 4), (14, None)],
        ),
        "raw_payments": ([], [(11,), (12,), (13,), (14,), (None,)]),
    }
    existing = {
        "borrowers": [(1,), (2,), (2,), (5,), (None,)],
        "previous_loans": [(10, 1), (11, 5), (15, 5)],
    }
    raw_tables = {
        name: build_delivery_rows(name, *rows) for name, rows in inputs.items()
    }
    folder = TableFolder(spark, write_tables(tmp_path, **existing, **raw_tables))
    actual = Warehouse.working_copy(folder)
    expected = Warehouse.working_copy(folder)
    for delivery_no in range(2):
        Load(
            expected,
            {
                name: folder[name].filter(f"delivery_no = {delivery_no}")
                for name in inputs
            },
        ).run()

    with patch.object(loader, "checkpoint", wraps=loader.checkpoint) as checkpoint_spy:
        loader.load_each_delivery(actual, folder)
    assert content(actual) == content(expected)
    scanned_files = [
        file
        for call in checkpoint_spy.call_args_list
        for file in call.args[0].inputFiles()
    ]
    assert scanned_files and not any(folder.location in file for file in scanned_files)

    snapshot = actual.snapshot()
    loader.load_each_delivery(actual, folder)
    assert actual.snapshot() == snapshot


def test_growth_report_does_not_rescan_serial_key_tables(spark, tmp_path):
    # The null and duplicate keys are synthetic.
    location = write_tables(
        tmp_path,
        borrowers=[(1,), (1,), (None,)],
        employment=[(2**60 + 1, 1), (2**60 + 1, 1), (None, 1)],
        bureau_records=[(None, 1)],
        raw_applications=[(1, "F"), (2, "M"), (2, "M"), (None, "M")],
    )
    folder = TableFolder(spark, location)
    load = Load(Warehouse.working_copy(folder), folder).run()
    assert collect_rows(load.growth()) == [
        ("borrowers", 3, 1, 4, 2),
        ("bureau_records", 1, 0, 1, None),
        ("employment", 3, 2, 5, 2**60 + 3),
        ("installments", 0, 0, 0, None),
        ("loan_applications", 0, 2, 2, 2),
        ("previous_loans", 0, 0, 0, None),
    ]
    scanned_tables = {
        Path(file).stem for file in load.growth().inputFiles() if location in file
    }
    assert scanned_tables == {"borrowers", "previous_loans"}

    load.warehouse.table("bureau_records").append(
        frame(spark, "bureau_records", [(7, 1)])
    )
    assert ("bureau_records", 2, 0, 2, 7) in collect_rows(load.growth())


def test_serial_ids_are_contiguous_across_loads(awkward, warehouse):
    for _ in range(2):
        Load(warehouse, awkward).run()
    for name, (keys, _) in content(warehouse).items():
        assert not TABLES[name].serial or keys == list(range(1, len(keys) + 1))
    assert check_constraints(warehouse).filter("NOT passed").isEmpty()


def test_invalid_header_fails_load_before_any_write(tmp_path, warehouse):
    input_dir = write_raw_files(tmp_path / "input")
    snapshot = warehouse.snapshot()
    Path(input_dir, RAW_PAYMENTS.file_name).write_text("SK_ID_PREV,AMT_PAYMENT\n1,2\n")
    with pytest.raises(MissingColumnsError):
        ingest_folder(input_dir, warehouse, reset=True)
    assert warehouse.snapshot() == snapshot


def test_sampled_load_matches_full_load_of_sampled_rows(
    spark, tmp_path, awkward, warehouse
):
    for name, layout in RAW_LAYOUTS.items():
        write_csv(awkward[name], f"{tmp_path}/{layout.file_name}")
    load = ingest_folder(str(tmp_path), warehouse, fraction=0.5)

    sample_dir = write_tables(
        tmp_path / "samples", **{name: load.raw[name].collect() for name in RAW_LAYOUTS}
    )
    for name, spec in TABLES.items():
        assert_matches_sql(
            warehouse[name].select(*spec.content_columns),
            sql.INCOMING_ROWS[name],
            sample_dir,
        )
    report_df = sampling_report(read_raw_files(spark, str(tmp_path)), load)
    for source, read_count, sampled_count, loaded_count in report_df.collect():
        assert (read_count, sampled_count) == (
            awkward[source].count(),
            round(read_count / 2),
        )
        assert 0 < loaded_count <= sampled_count


def test_enforce_constraints_checks_all_constraint_types(spark):
    existing = {
        "borrowers": frame(spark, "borrowers", [(1,)]),
        "loan_applications": frame(spark, "loan_applications", [(5, 1)]),
    }
    enforce_constraints(
        frame(spark, "loan_applications", [(6, 1)]), LOAN_APPLICATIONS, existing
    )

    invalid_rows = [
        (5, 1),
        (6, 2),
        (6, 2),
        (None, 1),
        (7, None),
        (8, 1, -1, None, None, 2),
    ]
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(
            frame(spark, "loan_applications", invalid_rows), LOAN_APPLICATIONS, existing
        )
    assert exc_info.value.failures == {
        "application_id_not_null": 1,
        "application_id_unique": 1,
        "application_id_not_stored": 1,
        "borrower_id_not_null": 1,
        "borrower_id_has_parent": 2,
        "loan_amount_not_negative": 1,
        "target_in_list": 1,
    }


def test_row_constraint_violation_aborts_write(spark, warehouse):
    with pytest.raises(PySparkException, match="gender_in_list"):
        warehouse.table("borrowers").append(
            assert_row_constraints(
                frame(spark, "borrowers", [(1, "M"), (2, "?")]), BORROWERS
            )
        )
    assert warehouse["borrowers"].isEmpty()


def test_rejected_delivery_loads_no_rows(spark, warehouse):
    def make_application(delivery_no: int, borrower_id: int, gender: str) -> dict:
        return {
            "delivery_no": delivery_no,
            "sk_id_curr": borrower_id,
            "code_gender": gender,
        }

    rows = [(1, 1, "F"), (2, 2, "F"), (2, 3, "?"), (3, 1, "M"), (3, 2, "M")]
    raw_df = frame(spark, "raw_applications", [make_application(*row) for row in rows])
    with crashing_at("employment"), pytest.raises(Crash):
        strict.load_valid_deliveries(warehouse, raw_df, Batch("march"))
    assert not warehouse.table(strict.VERDICTS_TABLE).exists()
    verdicts_df = strict.load_valid_deliveries(warehouse, raw_df, Batch("march"))

    outcomes_df = verdicts_df.select("delivery_no", "accepted", "borrowers_added")
    assert collect_rows(outcomes_df) == [(1, True, 1), (2, False, 0), (3, True, 1)]
    assert [row[:2] for row in collect_rows(warehouse["borrowers"])] == [
        (1, "F"),
        (2, "M"),
    ]
    assert [row[:2] for row in collect_rows(warehouse["loan_applications"])] == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert warehouse["employment"].count() == 3


def test_upsert_is_atomic_and_idempotent(awkward):
    warehouse = Warehouse.working_copy(awkward)
    raw_df = awkward["raw_applications"]
    with crashing_at("borrowers"), pytest.raises(Crash):
        upsert.upsert_borrowers(warehouse, raw_df, Batch("march"))
    assert collect_rows(warehouse["borrowers"]) == collect_rows(awkward["borrowers"])

    first_result = collect_rows(
        upsert.upsert_borrowers(warehouse, raw_df, Batch("march"))
    )
    assert {row[-1] for row in first_result} == {"inserted", "updated", "unchanged"}
    second_result = collect_rows(
        upsert.upsert_borrowers(warehouse, raw_df, Batch("april"))
    )
    assert second_result == [(*row[:-1], "unchanged") for row in first_result]


def test_subset_preserves_full_history_of_sampled_borrowers(spark, data_dir):
    counts_sql = ", ".join(
        f"(SELECT count(*) FROM {relation} WHERE borrower_id = b.borrower_id)"
        for relation in (
            *list(TABLES)[1:5],
            "installments JOIN previous_loans USING (previous_loan_id)",
        )
    )
    all_counts = {
        row[0]: row
        for row in run_sql(
            f"SELECT borrower_id, {counts_sql} FROM borrowers b", data_dir
        )
    }
    sampled_df = TableFolder(spark, data_dir)["borrowers"].filter(
        is_sampled(["borrower_id"], 0.4, seed=42)
    )
    sampled_counts = collect_rows(
        queries.sample_by_borrower(spark, data_dir, fraction=0.4)
    )
    assert sampled_counts == [all_counts[row[0]] for row in collect_rows(sampled_df)]
    assert (
        abs(len(sampled_counts) - 0.4 * len(all_counts)) <= 2 * len(all_counts) ** 0.5
    )


def test_subset_has_no_orphan_rows(awkward, warehouse):
    def count_failed_fk_checks(tables) -> int:
        return (
            check_constraints(tables)
            .filter("constraint_name LIKE '%has_parent' AND NOT passed")
            .count()
        )

    subset.sample_borrowers(awkward, warehouse, fraction=1)
    assert count_failed_fk_checks(awkward) > 0
    assert count_failed_fk_checks(warehouse) == 0


def test_reset_clears_quarantine(spark, warehouse):
    for gender in ("old", "new"):
        warehouse.create_tables(drop_existing=True)
        raw_tables = {
            "raw_applications": frame(spark, "raw_applications", [(1, gender)])
        }
        Load(warehouse, raw_tables, "march").run(["borrowers"])
    assert collect_rows(warehouse["quarantine/raw_applications"].select("gender")) == [
        ("new",)
    ]


def test_borrower_rejection_cascades_to_loans_and_payments(spark, warehouse, tmp_path):
    tables = {
        "borrowers": [(1, "F"), (1, "F"), (2, "F"), (2, "f"), (3, "M "), (None, "?")],
        "previous_loans": [(10, 1), (11, 2), (12, None)],
        "installments": [(100, 10), (101, 11), (101, 11)],
    }
    imported_rows = [
        {"table_name": name, **dict(zip(TABLES[name].schema.names, row))}
        for name, rows in tables.items()
        for row in rows
    ]
    source_dir = write_tables(tmp_path / "source", imported_rows=imported_rows)
    with crashing_at("previous_loans"), pytest.raises(Crash):
        queries.adopt_warehouse(spark, source_dir, warehouse)
    assert collect_rows(
        queries.adopt_warehouse(spark, source_dir, warehouse).select("row_id", "fate")
    ) == [
        *[
            (1, "adopted"),
            (1, "repeat"),
            (2, "shared_key"),
            (2, "shared_key"),
            (3, "bad_value"),
        ],
        *[(10, "adopted"), (11, "no_parent"), (12, "no_parent")],
        *[(100, "adopted"), (101, "no_parent"), (101, "repeat"), (None, "null_key")],
    ]
    assert [[row[0] for row in warehouse[name].collect()] for name in tables] == [
        [1],
        [10],
        [100],
    ]
    assert collect_rows(
        warehouse["quarantine/imported_borrowers"].select("gender", "reason")
    ) == [
        ("?", "borrower_id_not_null,gender_in_list"),
        ("F", "borrower_id_unique"),
        ("M ", "gender_in_list"),
        ("f", "borrower_id_unique,gender_in_list"),
    ]
    with pytest.raises(WarehouseNotEmptyError):
        queries.adopt_warehouse(spark, write_tables(tmp_path / "other"), warehouse)


def test_load_does_not_broadcast_stored_tables_with_underestimated_size(
    spark, warehouse
):
    ids_df = spark.range(20_000).selectExpr(
        "id AS previous_loan_id", "id AS borrower_id"
    )
    warehouse.table("borrowers").append(ids_df.select("borrower_id"))
    warehouse.table("previous_loans").append(ids_df)
    inputs = {
        "raw_applications": [(1, "F"), (20_000, "M")],
        "raw_bureau": [(1,), (20_000,), (20_001,)],
        "raw_previous": [(1, 1), (20_000, 20_000), (20_001, 20_001)],
        "raw_payments": [(1,), (20_000,), (20_001,)],
    }
    raw_tables = {name: frame(spark, name, rows) for name, rows in inputs.items()}
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}),
        patch.object(loader, "checkpoint", wraps=loader.checkpoint) as checkpoint_spy,
    ):
        load = Load(warehouse, raw_tables).run()
        intermediate_dfs = [
            load.offered["borrowers"],
            *(call.args[0] for call in checkpoint_spy.call_args_list),
        ]
        assert not any(
            "BroadcastExchange" in get_executed_plan(df) for df in intermediate_dfs
        )
    assert [load.added(name).count() for name in TABLES] == [1, 2, 2, 2, 1, 2]
