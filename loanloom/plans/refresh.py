"""Warehouse refresh: load new raw input, rebuild the marts and run their data tests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from loanloom.ingest.files import ingest_folder
from loanloom.ingest.loader import Load
from loanloom.marts.build import BUILT_FROM, build_marts, register_staging_views
from loanloom.marts.star import StarSchema
from loanloom.operators.frames import union_with_label
from loanloom.quality.mart_tests import TEST_RESULTS, run_tests
from loanloom.reports import income, portfolio
from loanloom.sources.folder import TableProvider
from loanloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BuildResult:
    """A build of the marts and its data test results."""

    star: StarSchema
    test_results: DataFrame


def build_and_test(warehouse: Warehouse) -> BuildResult:
    """Rebuild the marts and publish their test results. Test failures are recorded but do not fail the job."""
    star = build_marts(warehouse)
    register_staging_views(star)
    return BuildResult(
        star,
        warehouse.publish(
            TEST_RESULTS, run_tests(star), {BUILT_FROM: star.tables.versions}
        ),
    )


def refresh(
    warehouse: Warehouse, raw_tables: TableProvider, load_id: str | None = None
) -> DataFrame:
    """Load ``raw_tables``, rebuild and test the marts, and compare the portfolio ``before`` and ``after``.

    The ``before`` stage reflects the tables as currently stored. The last tested build is reused if its source
    table versions match the current ones; otherwise the marts are rebuilt first.
    """
    if (
        warehouse.table(TEST_RESULTS).notes.get(BUILT_FROM)
        == warehouse.snapshot().versions
    ):
        baseline = BuildResult(StarSchema.published(warehouse), warehouse[TEST_RESULTS])
    else:
        baseline = build_and_test(warehouse)
    Load(warehouse, raw_tables, load_id).run()
    builds = {"before": baseline, "after": build_and_test(warehouse)}

    kpis_df = union_with_label(
        {stage: portfolio.kpis(build.star) for stage, build in builds.items()}, "stage"
    )
    test_results_df = union_with_label(
        {stage: build.test_results for stage, build in builds.items()}, "stage"
    )
    failures_df = test_results_df.groupBy("stage").agg(
        count_if(~col("passed")).cast("int").alias("failed_tests"),
        F.sum("failures").alias("test_failures"),
    )
    return kpis_df.join(failures_df, "stage")


def build_report_from_files(input_dir: str, warehouse: Warehouse) -> DataFrame:
    """Fully reload the warehouse from the CSV files in ``input_dir`` and report risk by income quartile."""
    ingest_folder(input_dir, warehouse, reset=True)
    return income.segments(build_and_test(warehouse).star)
