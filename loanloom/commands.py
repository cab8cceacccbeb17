"""CLI command handlers. Each returns the DataFrame to display, and its docstring is the help text."""

import json
from argparse import Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from loanloom.ingest import adoption, export, subset
from loanloom.ingest.files import ingest_folder, read_raw_files
from loanloom.marts import incremental
from loanloom.marts.build import build_mart, register_marts, register_staging_views
from loanloom.marts.star import DIM_PAYMENT_PROFILE, StarSchema
from loanloom.models import drift, risk_factors, scoring, segments
from loanloom.operators.frames import create_literal_df, count_rows
from loanloom.plans import analyses, dashboard, refresh
from loanloom.quality import audits, input_checks, integrity
from loanloom.quality.repair import repair_double_load
from loanloom.reports import estimates, income, payments, portfolio, watch_lists
from loanloom.reports.cohort import Cohort
from loanloom.schemas import ID, TABLES, TEXT, struct
from loanloom.sources import database
from loanloom.sources.folder import TableFolder, TableProvider
from loanloom.sources.warehouse import Warehouse
from loanloom.streaming.job import LandingZone
from loanloom.streaming.loads import BorrowerRegistry, PaymentLoad, PaymentMatcher
from loanloom.streaming.marts import CreditProfile, FactEnrichment
from loanloom.streaming.reports import DailyPayments, IncomingKpis, PaymentBehavior

# Portfolio-wide reports.
REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "portfolio_kpis": portfolio.kpis,
    "risk_by_education": portfolio.risk_by_education,
    "risk_by_occupation": portfolio.risk_by_occupation,
    "education_options": portfolio.education_options,
    "credit_exposure_by_type": portfolio.credit_exposure_by_type,
    "income_quartile_risk": income.quartile_risk,
    "income_segments": income.segments,
    "income_ntile": income.positions,
    "risk_ranking": watch_lists.risk_ranking,
    "top_risky_borrowers": watch_lists.watch_lists,
    "payment_behavior": payments.behavior,
    "default_rate_by_lateness": payments.default_rate_by_lateness,
    "approx_income_cutpoints": estimates.income_cutpoints,
    "approx_lateness_percentiles": estimates.lateness_percentiles,
    "measure_separation": risk_factors.measure_separation,
    "attribute_information": risk_factors.attribute_information,
    "default_logistic_fit": risk_factors.odds_ratios,
}

# Reports filtered by the cohort options.
COHORT_REPORTS: dict[str, Callable[[StarSchema, Cohort], DataFrame]] = {
    "loan_distribution": portfolio.loan_distribution,
    "loan_amount_histogram": portfolio.loan_amount_histogram,
    "cohort_payment_behavior": payments.cohort_behavior,
    "late_payer_leaderboard": payments.cohort_leaderboard,
}

# Data quality checks on raw input. Each takes the raw tables and the warehouse tables.
AUDITS: dict[str, Callable[[TableProvider, TableProvider], DataFrame]] = {
    "raw_value_profile": lambda raw, _: audits.profile_values(raw),
    "money_precision_audit": lambda raw, _: audits.audit_money_precision(raw),
    "check_unique": lambda raw, _: input_checks.find_duplicate_keys_by_table(
        raw, input_checks.RAW_KEYS
    ),
    "check_domain": lambda raw, _: input_checks.find_invalid_application_values(
        raw["raw_applications"]
    ),
    "check_relationship": input_checks.unknown_parents,
    "load_reconciliation": audits.reconcile_load,
    "population_drift": drift.population_stability,
}

STREAMS = {
    job.name: job
    for job in (
        PaymentLoad,
        BorrowerRegistry,
        PaymentMatcher,
        CreditProfile,
        FactEnrichment,
        IncomingKpis,
        DailyPayments,
        PaymentBehavior,
    )
}


def audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Check a folder of raw CSV files without loading it."""
    warehouse.create_tables()
    return AUDITS[args.name](read_raw_files(warehouse.spark, args.input_dir), warehouse)


def ingest(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load a folder of raw CSV files."""
    load = ingest_folder(
        args.input_dir,
        warehouse,
        args.fraction,
        args.seed,
        reset=args.reset,
        load_id=args.load_id,
        skip_stored_rows=args.skip_stored_rows,
        exact_cents=args.exact_cents,
    )
    return load.receipt()


def adopt(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Initialize the six tables from existing Parquet tables without copying data."""
    warehouse.adopt(TableFolder(warehouse.spark, args.data_dir))
    return _table_sizes(warehouse)


def adopt_rows(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Import unvalidated rows into an empty warehouse and quarantine those that violate a constraint."""
    status_df = adoption.load_imported_rows(
        TableFolder(warehouse.spark, args.data_dir), warehouse
    )
    return status_df.groupBy("table_name", "fate").count().orderBy("table_name", "fate")


def import_db(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replace the six tables with those of an SQL database."""
    export.import_tables(_database(warehouse, args), warehouse)
    return _table_sizes(warehouse)


def export_db(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Append new rows to an SQL database, creating any missing tables with their constraints."""
    rows_added = export.export_tables(warehouse, _database(warehouse, args))
    return create_literal_df(
        warehouse.spark, rows_added.items(), struct(table_name=TEXT, rows_added=ID)
    )


def verify(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Check the six tables against their constraints."""
    return integrity.check_constraints(warehouse).orderBy(
        "table_name", "constraint_name"
    )


def build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the marts and run their data tests."""
    return refresh.build_and_test(warehouse).test_results.orderBy(
        "model_name", "column_name", "test_name"
    )


def payment_profile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the borrower payment profile dimension."""
    return build_mart(warehouse, DIM_PAYMENT_PROFILE)


def analyse(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the three analyses from tables bucketed by borrower and loan, bucketing them if needed."""
    return analyses.compute_control_totals(
        analyses.publish_analyses(warehouse, args.buckets)
    )


def load_and_build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load a folder of raw CSV files, rebuild the marts, and compare the portfolio before and after."""
    warehouse.create_tables()
    return refresh.refresh(
        warehouse, read_raw_files(warehouse.spark, args.input_dir), args.load_id
    )


def merge(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally merge newly loaded rows into the existing marts."""
    return portfolio.kpis(incremental.merge_marts(warehouse))


def report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run one report on the built marts."""
    star = StarSchema.published(warehouse)
    if args.name in COHORT_REPORTS:
        return COHORT_REPORTS[args.name](star, _cohort(args))
    return REPORTS[args.name](star)


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a Spark SQL query on the staging views and the built marts."""
    star = StarSchema.published(warehouse)
    register_staging_views(star)
    register_marts(star)
    return warehouse.spark.sql(args.query)


def publish_dashboard(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the dashboard's result sets, its payment page and its watch lists."""
    star = StarSchema.published(warehouse)
    dashboard.publish_payment_page(star, warehouse, _cohort(args))
    dashboard.publish_watch_lists(star, warehouse)
    return dashboard.publish_dashboard(star, warehouse, _cohort(args))


def score(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Train a default-risk model, score all applications and show the holdout metrics."""
    scoring.train_and_score(StarSchema.published(warehouse), warehouse)
    return warehouse[scoring.QUALITY_TABLE]


def segment(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Group the applicants into four segments."""
    return segments.segment_borrowers(StarSchema.published(warehouse), warehouse)


def stream(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a streaming job on the Parquet files that arrive in a landing zone."""
    job = STREAMS[args.name](warehouse, LandingZone(args.inbox, args.max_files))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()
    return job.read()


def repair(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Remove duplicate rows caused by running a load twice."""
    return repair_double_load(warehouse).groupBy("table_name").count()


def cut_subset(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Copy a sample of borrowers, with their full history, to another warehouse."""
    target = Warehouse(warehouse.spark, args.target)
    subset.sample_borrowers(warehouse, target, args.fraction, args.seed)
    return _table_sizes(target)


def compact(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compact a table's small files and list the folders that it no longer needs."""
    warehouse.table(args.table).compact()
    return unused_folders(warehouse, args)


def unused_folders(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the folders left by a table's earlier versions and incomplete writes."""
    folders = warehouse.table(args.table).unused_folders()
    return create_literal_df(warehouse.spark, zip(folders), struct(folder=TEXT))


def _cohort(args: Namespace) -> Cohort:
    return Cohort(args.gender, args.education, args.income_min, args.income_max)


def _database(warehouse: Warehouse, args: Namespace) -> database.Database:
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else None
    )
    return database.Database(warehouse.spark, args.url, properties, args.connections)


def _table_sizes(tables: TableProvider) -> DataFrame:
    return count_rows(**{name: tables[name] for name in TABLES})
