"""Load a folder of raw CSV files."""

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from loanloom.ingest.loader import SOURCES, Load
from loanloom.operators.frames import count_rows, union_with_label
from loanloom.operators.sampling import DEFAULT_SEED, sample_fraction
from loanloom.schemas import (
    BUREAU_RECORDS,
    INSTALLMENTS,
    LOAN_APPLICATIONS,
    PREVIOUS_LOANS,
    RAW_LAYOUTS,
)
from loanloom.session import run_concurrently_by_name
from loanloom.sources.csv_files import read_csv
from loanloom.sources.folder import TableProvider
from loanloom.sources.warehouse import Warehouse


def read_raw_files(
    spark: SparkSession, input_dir: str, names: Collection[str] = RAW_LAYOUTS
) -> dict[str, DataFrame]:
    """Parse each named input from the CSV file or folder given by its layout's ``file_name``.

    The files are scanned only once, and an unreadable file fails the load before anything is written.
    """

    def read_input(name: str) -> DataFrame:
        layout = RAW_LAYOUTS[name]
        return read_csv(spark, f"{input_dir}/{layout.file_name}", layout.loaded_schema)

    return run_concurrently_by_name(spark, read_input, names)


@dataclass(frozen=True)
class _SampledFiles:
    """Inputs for a single load run. Each is parsed and sampled lazily, at most once."""

    spark: SparkSession
    input_dir: str
    fraction: float
    seed: int
    samples: dict[str, DataFrame] = field(default_factory=dict)

    def read(self, names: Collection[str]) -> None:
        raw_tables = read_raw_files(self.spark, self.input_dir, names)

        def sample_input(name: str) -> DataFrame:
            return sample_fraction(raw_tables[name], self.fraction, self.seed)

        self.samples.update(run_concurrently_by_name(self.spark, sample_input, names))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.samples:
            self.read([name])
        return self.samples[name]


def ingest_folder(
    input_dir: str,
    warehouse: Warehouse,
    fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
    *,
    reset: bool = False,
    load_id: str | None = None,
    skip_stored_rows: bool = False,
    exact_cents: bool = False,
) -> Load:
    """Load the CSV files in ``input_dir``. ``reset`` first truncates the six tables and their quarantine.

    With a ``fraction`` below 1, each file is sampled independently before cleaning. Child rows whose parents
    were not sampled are dropped, so per-borrower totals are understated; for a small warehouse with
    accurate totals, load everything and use ``subset.sample_borrowers``. See ``Load`` for the other options.

    A rerun parses only the files for pending tables, so rerunning a completed load parses none.
    """
    sampled_inputs = _SampledFiles(warehouse.spark, input_dir, fraction, seed)
    load = Load(warehouse, sampled_inputs, load_id, skip_stored_rows, exact_cents)
    sampled_inputs.read(RAW_LAYOUTS if reset else load.pending_inputs())
    warehouse.create_tables(drop_existing=reset)
    return load.run()


def sampling_report(raw_tables: TableProvider, load: Load) -> DataFrame:
    """Return the ``rows_read``, ``rows_sampled`` and ``rows_loaded`` counts for each ``source_table``."""
    reports = {}
    for spec in (LOAN_APPLICATIONS, BUREAU_RECORDS, PREVIOUS_LOANS, INSTALLMENTS):
        source = SOURCES[spec.name].name
        reports[source] = count_rows(
            rows_read=raw_tables[source],
            rows_sampled=load.raw[source],
            rows_loaded=load.added(spec.name),
        )
    return union_with_label(reports, "source_table")
