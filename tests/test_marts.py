from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from loanloom.ingest.loader import Load
from loanloom.marts import incremental, layout, queries, sql
from loanloom.marts.arrangement import Arrangement
from loanloom.marts.build import build_marts
from loanloom.marts.star import (
    DIM_CREDIT_PROFILE,
    FACT,
    FACT_SOURCES,
    MARTS,
    StarSchema,
)
from loanloom.plans.analyses import publish_analyses
from loanloom.quality.repair import repair_double_load
from loanloom.reports.payments import behavior, compute_behavior_from_parts
from loanloom.schemas import TABLES
from loanloom.sources.warehouse import TableRewrittenError, Warehouse
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_same_rows,
    crashing_at,
    get_executed_plan,
    frame,
    collect_rows,
    settings,
    create_star_schema,
    write_tables,
)


@pytest.fixture
def built(awkward) -> Warehouse:
    warehouse = Warehouse.working_copy(awkward)
    build_marts(warehouse)
    return warehouse


def test_employment_join_fans_out_applications_without_inflating_measures(
    spark, tmp_path
):
    star = create_star_schema(
        spark,
        tmp_path,
        borrowers=[(1, "F", 900)],
        employment=[(1, 1, 3, "Baker"), (2, 1, 3, "Baker")],
        loan_applications=[(1, 1), (2, 2)],
        bureau_records=[(1, 1, "Active", "Card", 10), (2, 1, "Active ", "Card", -4)],
        previous_loans=[(1, 1, None)],
    )
    row_with_history = (
        1,
        1,
        None,
        None,
        900,
        None,
        None,
        "Baker",
        3,
        2,
        6,
        0,
        1,
        1,
        0,
        0,
    )
    orphan_row = (2, 2, *[None] * 7, *[0] * 7)
    assert collect_rows(star[FACT]) == [row_with_history, row_with_history, orphan_row]


def test_failed_build_leaves_previous_version_readable(spark, built):
    rows_before = collect_rows(built[FACT])
    built.table("loan_applications").append(
        frame(spark, "loan_applications", [(1, 999)])
    )
    with crashing_at(FACT), pytest.raises(Crash):
        build_marts(built)
    assert collect_rows(built[FACT]) == rows_before
    assert collect_rows(build_marts(built)[FACT])[1:] == rows_before


def test_merge_after_multiple_loads_matches_full_rebuild(awkward, built):
    for _ in range(2):
        Load(built, awkward).run()
    merged = incremental.merge_marts(built)
    for mart in MARTS:
        assert merged[mart].dtypes == StarSchema(built)[mart].dtypes
        assert_same_rows(merged[mart].collect(), StarSchema(built)[mart].collect())

    versions = [built.table(mart).version for mart in MARTS]
    incremental.merge_marts(built)
    assert [built.table(mart).version for mart in MARTS] == versions


def test_merge_filters_each_source_once_for_all_marts(spark, built):
    built.table("employment").append(
        frame(spark, "employment", [(9001, 2, 3, "Baker")])
    )
    # Merge only the fact table, so the employment dimension still has to catch up.
    incremental.merge_affected_borrowers(built, FACT)
    built.table("previous_loans").append(frame(spark, "previous_loans", [(9001, 3, 5)]))
    with patch.object(
        incremental, "lookup_join", wraps=incremental.lookup_join
    ) as lookup_join_spy:
        merged = incremental.merge_marts(built)
    scanned_files = sorted(
        sorted(call.args[0].inputFiles()) for call in lookup_join_spy.call_args_list
    )
    assert scanned_files == sorted(
        sorted(built[name].inputFiles()) for name in FACT_SOURCES
    )
    assert [built.table(mart).version for mart in MARTS] == [1, 2, 1, 2, 3]
    for mart in MARTS:
        assert_same_rows(merged[mart].collect(), StarSchema(built)[mart].collect())


def test_credit_profile_merge_reads_only_new_records(spark, warehouse):
    bureau_table = warehouse.table("bureau_records")
    bureau_table.append(
        frame(spark, "bureau_records", [(1, 1, "Active", "Card", 10), (2, 2)])
    )
    build_marts(warehouse)
    for old_file in Path(bureau_table.location).rglob("*.parquet"):
        old_file.write_text("Deliberately made unreadable for the test.")
    bureau_table.append(
        frame(spark, "bureau_records", [(3, 1, "Closed", "Card", 5, 2), (4, 3)])
    )
    assert collect_rows(incremental.merge_credit_profile(warehouse)) == [
        (1, 2, 15, 2, 1, "updated"),
        (2, 1, None, None, 0, "unchanged"),
        (3, 1, None, None, 0, "inserted"),
    ]


def test_only_affected_borrowers_are_recomputed_with_broadcast_disabled(
    spark, built, as_if_large
):
    built.table("bureau_records").append(
        frame(spark, "bureau_records", [(1, 2, "Active", "Card", 10)])
    )
    built.table("bureau_records").compact()
    with patch.object(incremental, "StarSchema", wraps=StarSchema) as star_schema_spy:
        incremental.merge_affected_borrowers(built, FACT)
    (sources,) = star_schema_spy.call_args.args
    assert sources.keys() == set(FACT_SOURCES)
    assert all(df.filter("borrower_id != 2").isEmpty() for df in sources.values())
    assert_same_rows(built[FACT].collect(), StarSchema(built)[FACT].collect())


def test_merge_does_not_broadcast_tables_with_underestimated_size(spark, warehouse):
    def append_row_per_borrower(table: str, first_key: int) -> None:
        id_exprs = {"borrower_id": "id", TABLES[table].key: f"id + {first_key}"}
        warehouse.table(table).append(
            spark.range(0, 10_000, 1, 1).selectExpr(*id_exprs.values()).toDF(*id_exprs)
        )

    for table in FACT_SOURCES:
        append_row_per_borrower(table, 0)
    build_marts(warehouse)
    append_row_per_borrower("bureau_records", 10_000)
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}),
        patch.object(incremental, "spool", wraps=incremental.spool) as spool_spy,
        patch.object(
            incremental, "publish_mart", wraps=incremental.publish_mart
        ) as publish_mart_spy,
    ):
        step_dfs = [
            incremental.merge_credit_profile(warehouse),
            incremental.merge_affected_borrowers(warehouse, FACT),
            *(call.args[0] for call in spool_spy.call_args_list),
            *(call.args[1] for call in publish_mart_spy.call_args_list),
        ]
        assert not any("BroadcastExchange" in get_executed_plan(df) for df in step_dfs)
    for mart in (DIM_CREDIT_PROFILE, FACT):
        assert_same_rows(
            warehouse[mart].collect(), StarSchema(warehouse)[mart].collect()
        )


def test_each_delivery_is_loaded_separately(spark, tmp_path):
    def make_application(delivery_no: int, borrower_id: int, income: str) -> dict:
        return {
            "delivery_no": delivery_no,
            "sk_id_curr": borrower_id,
            "amt_income_total": income,
        }

    def make_bureau_row(delivery_no: int, borrower_id: int) -> tuple:
        return borrower_id, "Active", "Card", "10", "1", None, delivery_no

    source_dir = write_tables(
        tmp_path,
        borrowers=[(1, "F", 900, None, "Single"), (4,)],
        loan_applications=[(7, 1)],
        previous_loans=[(20, 3, 5)],
        raw_applications=[
            make_application(2, 2, "100"),
            make_application(3, 2, "200"),
            make_application(3, 1, "1"),
        ],
        raw_bureau=[
            make_bureau_row(1, 2),
            make_bureau_row(2, 2),
            make_bureau_row(2, 2),
            make_bureau_row(3, 2),
        ],
        raw_previous=[
            (21, 1, "30"),
            (21, 1, "99", None, None, 2),
            (22, 1, "5", None, None, 2),
        ],
    )
    assert collect_rows(queries.merge_marts(spark, source_dir)) == [
        (1, 900, "Single", None, None, 2, 17.5, 1, 2, 9, 0, 70),
        (2, 100, None, 2, 2, None, None, 2, 4, 10, 80, 0),
        (3, None, None, None, None, 1, 5.0, 0, 0, None, None, None),
        (4, None, None, None, None, None, None, 0, 0, None, None, None),
    ]


def test_analyses_reuse_bucketed_layouts_until_next_load(spark, awkward, as_if_large):
    warehouse = Warehouse.working_copy(awkward)
    initial_layout = Arrangement.current(warehouse, buckets=4)
    for name, table in initial_layout.by_borrower().items():
        assert collect_rows(table.in_buckets.union(table.overflow)) == collect_rows(
            awkward[name]
        )

    # Simulate a new session, whose catalog has none of the bucketed tables registered.
    for table in spark.catalog.listTables(pattern=f"*{initial_layout.name}*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert Arrangement.current(warehouse) == initial_layout
    assert "Exchange" not in get_executed_plan(initial_layout.fact_from_buckets())
    payment_layout = initial_layout.payments()
    plan = get_executed_plan(
        compute_behavior_from_parts(
            [payment_layout.bucketed_payments], payment_layout.loans
        )
    )
    assert "hashpartitioning(previous_loan_id" not in plan

    warehouse.table("installments").append(
        frame(spark, "installments", [(1, 101, 5, 5, 9999)])
    )
    published = publish_analyses(warehouse)
    assert Arrangement.current(warehouse) != initial_layout
    assert_same_rows(
        published["payment_behavior"].collect(),
        behavior(StarSchema(warehouse)).collect(),
    )
    assert_same_rows(published[FACT].collect(), StarSchema(warehouse)[FACT].collect())


def test_merge_rejects_rewritten_source_table(built):
    rows_before = collect_rows(built[DIM_CREDIT_PROFILE])
    repair_double_load(built)
    with pytest.raises(TableRewrittenError):
        incremental.merge_credit_profile(built)
    assert collect_rows(built[DIM_CREDIT_PROFILE]) == rows_before


def test_interrupted_repair_completes_on_rerun(awkward):
    uninterrupted = Warehouse.working_copy(awkward)
    restarted = Warehouse.working_copy(awkward)
    removals = repair_double_load(uninterrupted).collect()
    for table in (
        "removed/installments",
        f"{Path(restarted.location).name}/bureau_records",
    ):
        with crashing_at(table), pytest.raises(Crash):
            repair_double_load(restarted)
    repair_double_load(restarted)

    for name in (name for name, spec in TABLES.items() if spec.serial):
        removed_ids = {row.removed_id for row in removals if row.table_name == name}
        assert removed_ids
        assert collect_rows(restarted[name]) == [
            row for row in collect_rows(awkward[name]) if row[0] not in removed_ids
        ]
        assert collect_rows(restarted[f"removed/{name}"]) == collect_rows(
            uninterrupted[f"removed/{name}"]
        )
    assert repair_double_load(restarted).isEmpty()


@pytest.mark.parametrize("buckets", [2, 16])
def test_bucketed_payments_join_loans_without_shuffle(
    awkward, as_if_large, tmp_path, buckets
):
    loans_df = awkward["previous_loans"]
    payments_df = awkward["installments"]
    payment_layout = layout.PaymentLayout.write(
        loans_df, payments_df, str(tmp_path), f"in_{buckets}_buckets", buckets
    )

    assert collect_rows(payment_layout.loans) == collect_rows(loans_df)
    assert collect_rows(
        payment_layout.bucketed_payments.union(payment_layout.overflow_payments)
    ) == collect_rows(payments_df)
    assert collect_rows(
        payment_layout.overflow_payments.select("previous_loan_id").distinct()
    ) == [(100,)]
    assert_matches_sql(
        payment_layout.loan_totals(), sql.CLUSTERED_PAYMENT_LAYOUT, awkward.location
    )
    # Only the partial sums of the overflow rows are shuffled, and they appear last in the plan.
    unshuffled_plan = get_executed_plan(payment_layout.loan_totals()).partition(
        "Exchange"
    )[0]
    assert unshuffled_plan.count("Bucketed: true") == 2


def test_fact_table_is_partitioned_by_target_and_sorted_by_income(awkward, tmp_path):
    fact_df = StarSchema(awkward)[FACT]
    output_dir = tmp_path / "fact"
    written_df = layout.write_fact_by_outcome(fact_df, str(output_dir))
    assert_same_rows(written_df.collect(), fact_df.collect())
    assert len(list(output_dir.glob("target=*"))) == 3
    for file in output_dir.rglob("*.parquet"):
        incomes = pq.ParquetFile(file).read()["income"].drop_null().to_pylist()
        assert incomes == sorted(incomes)
        if file.parent.name != "target=1":
            file.write_text("Deliberately made unreadable for the test.")
    defaults_df = layout.filter_defaults_by_income(written_df, 0, 300_000)
    assert_matches_sql(defaults_df, sql.CLUSTERED_FACT_LAYOUT, awkward.location)
