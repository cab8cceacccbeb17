"""Access to the star schema, either derived on demand or read from the latest build.

Reports take a ``StarSchema`` and request the columns they need, so the same report can run directly on the
source tables or on the published marts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from loanloom.functions.aggregates import COPIES_COLUMN, coalesce_zero
from loanloom.marts import dimensions
from loanloom.marts.dimensions import BORROWER_KEY
from loanloom.operators.copies import collapse_duplicates
from loanloom.operators.joins import lookup_join, star_join
from loanloom.schemas import TABLES
from loanloom.sources.folder import TableFolder, TableProvider

DIM_BORROWERS = "dim_borrowers"
DIM_EMPLOYMENT = "dim_employment"
DIM_CREDIT_PROFILE = "dim_credit_profile"
DIM_PREVIOUS_LOAN_SUMMARY = "dim_previous_loan_summary"
FACT = "fact_loan_applications"
# The fact table doesn't use this dimension, so it is built only on request.
DIM_PAYMENT_PROFILE = "dim_payment_profile"

APPLICATION_COLUMNS = ("application_id", BORROWER_KEY, "loan_amount", "target")
BORROWER_COLUMNS = ("income", "education", "family_status")
EMPLOYMENT_COLUMNS = ("occupation_type", "years_employed")
CREDIT_MEASURES = (
    "total_bureau_records",
    "total_credit_amount",
    "total_overdue_amount",
    "active_credit_count",
)
LOAN_MEASURES = (
    "previous_loan_count",
    "avg_previous_loan_amount",
    "total_previous_loan_amount",
)
MEASURES = (*CREDIT_MEASURES, *LOAN_MEASURES)
FACT_COLUMNS = (*APPLICATION_COLUMNS, *BORROWER_COLUMNS, *EMPLOYMENT_COLUMNS, *MEASURES)

# Source columns that no mart or report uses.
_STAGING_EXCLUDED_COLUMNS = ("employment_id", "annuity", "credit_term")


@dataclass(frozen=True)
class Dimension:
    """A dimension's source table, transformation and the columns it can supply to the fact table."""

    source: str
    derive: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]


DIMENSIONS = {
    DIM_BORROWERS: Dimension(
        "borrowers", dimensions.borrower_attributes, ("gender", *BORROWER_COLUMNS)
    ),
    DIM_EMPLOYMENT: Dimension("employment", dimensions.jobs, EMPLOYMENT_COLUMNS),
    DIM_CREDIT_PROFILE: Dimension(
        "bureau_records", dimensions.credit_profile, CREDIT_MEASURES
    ),
    DIM_PREVIOUS_LOAN_SUMMARY: Dimension(
        "previous_loans", dimensions.previous_loan_summary, LOAN_MEASURES
    ),
}
MARTS = (*DIMENSIONS, FACT)

# Source tables used to build the fact table.
FACT_SOURCES = (
    "loan_applications",
    *(dimension.source for dimension in DIMENSIONS.values()),
)


class StarSchema:
    """The marts defined over a set of source ``tables``.

    Marts passed in ``built`` are used directly. Others are derived on demand, joining only the dimensions
    that supply the requested columns.
    """

    def __init__(
        self, tables: TableProvider, built: dict[str, DataFrame] | None = None
    ):
        self.tables = tables
        self.built = built or {}

    @classmethod
    def published(cls, warehouse: TableProvider) -> "StarSchema":
        """Return a snapshot of the latest published marts, unaffected by later writes to the warehouse."""
        return cls(
            {name: warehouse[name] for name in TABLES},
            {name: warehouse[name] for name in MARTS},
        )

    def staged(self, table: str) -> DataFrame:
        """Return the staging view of a source table: all rows, with unused columns dropped."""
        return self.tables[table].drop(*_STAGING_EXCLUDED_COLUMNS)

    def __getitem__(self, mart: str) -> DataFrame:
        if mart in self.built:
            return self.built[mart]
        if mart == FACT:
            return self.fact(*FACT_COLUMNS)
        if mart == DIM_PAYMENT_PROFILE:
            return dimensions.payment_profile(
                self.staged("installments"), self.staged("previous_loans")
            )
        return DIMENSIONS[mart].derive(self.staged(DIMENSIONS[mart].source))

    def fact(self, *columns: str) -> DataFrame:
        """Return the requested fact columns, with one row per application and borrower job.

        The borrower's ``gender`` can also be requested, although the fact table doesn't store it.
        """
        if FACT not in self.built:
            return self.enrich(self.staged("loan_applications"), columns)
        fact_df = self.built[FACT].select(*_among(columns, FACT_COLUMNS))
        lookup_columns = [name for name in columns if name not in FACT_COLUMNS]
        return lookup_join(
            fact_df, BORROWER_KEY, *self._lookups(lookup_columns)
        ).select(*columns)

    def plain_fact(self) -> DataFrame:
        """Build the full fact table without skew handling. Intended for co-located tables."""
        joined = self.staged("loan_applications")
        for name in DIMENSIONS:
            joined = joined.join(self[name], BORROWER_KEY, "left")
        return joined.select(*_fill_null_measures(FACT_COLUMNS))

    def weighted_fact(self, *columns: str) -> DataFrame:
        """Like ``fact``, but duplicate rows may be collapsed into one, weighted by the ``copies`` column.

        Used by aggregate reports. Jobs are counted before the join, so the cost scales with the sum of
        applications and jobs rather than their product.
        """
        if FACT in self.built:
            return self.fact(*columns).withColumn(COPIES_COLUMN, lit(1).cast("long"))
        applications = self.staged("loan_applications").select(
            *_among(columns, APPLICATION_COLUMNS)
        )
        jobs = self[DIM_EMPLOYMENT].select(*_among(columns, EMPLOYMENT_COLUMNS))
        job_counts = collapse_duplicates(jobs).withColumnRenamed(COPIES_COLUMN, "jobs")
        lookups = self._lookups(columns)
        weight = coalesce("jobs", lit(1))
        if jobs.columns == [BORROWER_KEY]:
            joined = lookup_join(applications, BORROWER_KEY, *lookups, job_counts)
        else:
            joined = star_join(
                collapse_duplicates(applications),
                BORROWER_KEY,
                lookups,
                job_counts,
                (applications, jobs),
            )
            weight *= col(COPIES_COLUMN)
        return joined.select(*_fill_null_measures(columns), weight.alias(COPIES_COLUMN))

    def applications(self, *columns: str) -> DataFrame:
        """Return one row per application. Supports all fact columns except the employment columns."""
        applications = self.staged("loan_applications").select(
            *_among(columns, APPLICATION_COLUMNS)
        )
        return lookup_join(applications, BORROWER_KEY, *self._lookups(columns)).select(
            *_fill_null_measures(columns)
        )

    def applicants(self, *columns: str) -> DataFrame:
        """Return one row per applicant, with ``borrower_id`` and the requested attributes and measures."""
        applicants = self.staged("loan_applications").select(BORROWER_KEY).distinct()
        for lookup in self._lookups(columns):
            applicants = applicants.join(lookup, BORROWER_KEY, "left")
        return applicants.select(BORROWER_KEY, *_fill_null_measures(columns))

    def enrich(
        self, applications: DataFrame, columns: Sequence[str] = FACT_COLUMNS
    ) -> DataFrame:
        """Join ``applications`` to the dimensions to produce fact rows."""
        projected_df = applications.select(*_among(columns, APPLICATION_COLUMNS))
        jobs = self[DIM_EMPLOYMENT].select(*_among(columns, EMPLOYMENT_COLUMNS))
        return star_join(
            projected_df, BORROWER_KEY, self._lookups(columns), jobs
        ).select(*_fill_null_measures(columns))

    def _lookups(self, columns: Sequence[str]) -> list[DataFrame]:
        """Return the dimensions that have one row per borrower and supply any of ``columns``."""
        return [
            self[name].select(*_among(columns, dimension.columns))
            for name, dimension in DIMENSIONS.items()
            if name != DIM_EMPLOYMENT and set(columns) & set(dimension.columns)
        ]


def load_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return a star schema derived on demand from the source tables in ``data_dir``."""
    return StarSchema(TableFolder(spark, data_dir))


def _among(requested: Sequence[str], available: Sequence[str]) -> list[str]:
    """Return the join key followed by the available columns that were requested."""
    return [
        BORROWER_KEY,
        *(name for name in available if name in requested and name != BORROWER_KEY),
    ]


def _fill_null_measures(columns: Sequence[str]) -> list[Column]:
    """Fill null measures with 0 for borrowers without history. Missing attributes stay null."""
    return [
        coalesce_zero(name).alias(name) if name in MEASURES else col(name)
        for name in columns
    ]
