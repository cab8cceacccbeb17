import json

import pytest

from loanloom import commands
from loanloom.cli import main
from loanloom.marts.star import FACT
from loanloom.sources.warehouse import Warehouse
from tests.support import frame, collect_rows
from tests.worked_example import write_raw_files


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    return write_raw_files(tmp_path_factory.mktemp("input"))


@pytest.fixture(scope="module")
def built(spark, input_dir, tmp_path_factory) -> Warehouse:
    """Return a warehouse loaded and built through the CLI. Tests must not modify its six tables."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    assert run(warehouse, "ingest", input_dir) == 0
    assert run(warehouse, "build") == 0
    return warehouse


def run(warehouse: Warehouse, *args: object) -> int:
    return main([warehouse.location, *map(str, args)])


@pytest.mark.parametrize("name", [*commands.REPORTS, *commands.COHORT_REPORTS])
def test_report_prints_table(built, capsys, name):
    assert run(built, "report", name) == 0
    assert capsys.readouterr().out.startswith("+--")


@pytest.mark.parametrize("name", commands.AUDITS)
def test_audit_is_read_only(built, input_dir, name):
    snapshot_before = built.snapshot()
    assert run(built, "audit", input_dir, name) == 0
    assert built.snapshot() == snapshot_before


def test_cohort_report_saves_to_parquet(spark, built, tmp_path):
    cohort_args = "--gender", "F", "--income-min", 200_000
    run(built, "report", "loan_distribution", *cohort_args, "--save", tmp_path / "out")
    assert collect_rows(spark.read.parquet(str(tmp_path / "out")).select("income")) == [
        (300_000,)
    ]


def test_sql_can_query_views_and_marts(built, capsys):
    run(
        built,
        "sql",
        f"SELECT sum(income) FROM {FACT} JOIN stg_previous_loans USING (borrower_id)",
    )
    assert "300000.00" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("dashboard", "dashboard/income_segments", 4),
        ("score", "default_scores", 5),
        ("segment", "segment_means", 4),
        ("payment-profile", "dim_payment_profile", 2),
        ("analyse", "analyses/payment_behavior", 5),
    ],
)
def test_jobs_publish_output_tables(built, command, table, rows):
    assert run(built, command) == 0
    assert built[table].count() == rows


def test_duplicate_load_fails_build_until_repaired(warehouse, input_dir):
    for _ in range(2):
        run(warehouse, "refresh", input_dir, "--load-id", "march")
    run(warehouse, "ingest", input_dir, "--skip-stored-rows")
    run(warehouse, "merge")
    assert warehouse[FACT].count() == 5

    run(warehouse, "ingest", input_dir)
    run(warehouse, "merge")
    assert warehouse[FACT].count() == 20
    assert [run(warehouse, command) for command in ("build", "repair", "build")] == [
        1,
        0,
        0,
    ]


def test_verify_detects_invalid_adopted_tables(built, warehouse, awkward_dir):
    run(warehouse, "adopt", awkward_dir)
    assert (run(warehouse, "verify"), run(built, "verify")) == (1, 0)


def test_adopt_rows_produces_valid_warehouse(built, warehouse, awkward_dir):
    assert (run(warehouse, "adopt-rows", awkward_dir), run(warehouse, "verify")) == (
        0,
        0,
    )
    assert run(built, "adopt-rows", awkward_dir) == 2


def test_subset_writes_to_target_warehouse(built, warehouse):
    run(built, "subset", warehouse.location, "--fraction", 1)
    assert collect_rows(warehouse["installments"]) == collect_rows(
        built["installments"]
    )


def test_stream_processes_available_data_and_stops(spark, warehouse, tmp_path, capsys):
    bureau_df = frame(spark, "bureau_records", [(1, 7, "Active", "Card", 12.5)])
    bureau_df.write.parquet(str(tmp_path / "inbox" / "bureau_records" / "monday"))
    run(warehouse, "stream", tmp_path / "inbox", "credit_profile")
    assert "12.50" in capsys.readouterr().out


def test_lists_directories_of_superseded_versions(spark, warehouse, capsys):
    for _ in range(3):
        warehouse.publish("numbers", spark.range(1))
    run(warehouse, "unused", "numbers")
    assert capsys.readouterr().out.count("/numbers/data/") == 2
    run(warehouse, "compact", "numbers")
    assert capsys.readouterr().out.count("/numbers/data/") == 3


def test_failed_command_logs_reason(warehouse, tmp_path, caplog):
    assert run(warehouse, "report", "portfolio_kpis") == 2
    assert "dim_borrowers has not been written yet" in caplog.text
    assert run(warehouse, "ingest", tmp_path / "nowhere") == 2
    assert "There is no CSV data" in caplog.text
