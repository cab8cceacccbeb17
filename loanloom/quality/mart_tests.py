"""Data tests that every build of the star schema should pass."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from loanloom.functions.aggregates import COPIES_COLUMN, count_where, coalesce_zero
from loanloom.marts.dimensions import BORROWER_KEY
from loanloom.marts.star import DIM_BORROWERS, DIMENSIONS, FACT
from loanloom.operators.copies import collapse_duplicates, row_weight
from loanloom.operators.frames import union_all
from loanloom.sources.folder import TableProvider

TEST_RESULTS = "test_results"

# The expected primary key of each mart.
MART_KEYS = {**dict.fromkeys(DIMENSIONS, BORROWER_KEY), FACT: "application_id"}


@dataclass(frozen=True)
class DataTest:
    """A ``unique``, ``not_null`` or ``relationships`` test on a column.

    A ``relationships`` test requires a ``parent`` table with a column of the same name.
    """

    model: str
    column: str
    kind: str
    parent: str | None = None

    def failures(self) -> Column:
        """Return an aggregate expression that counts failures in the output of ``_count_values``.

        ``unique`` counts one failure per duplicated value. Other tests count one per violating row.
        """
        is_not_null = col(self.column).isNotNull()
        if self.kind == "unique":
            return count_if(is_not_null & (col(COPIES_COLUMN) > 1))
        if self.kind == "not_null":
            return coalesce_zero(count_where(~is_not_null, COPIES_COLUMN))
        if self.kind == "relationships":
            return coalesce_zero(
                count_where(is_not_null & col(self.parent).isNull(), COPIES_COLUMN)
            )
        raise ValueError(f"Unknown kind of test: {self.kind!r}")


MART_TESTS = (
    *(
        DataTest(model, key, kind)
        for model, key in MART_KEYS.items()
        for kind in ("unique", "not_null")
    ),
    DataTest(FACT, BORROWER_KEY, "not_null"),
    DataTest(FACT, BORROWER_KEY, "relationships", parent=DIM_BORROWERS),
)


def run_tests(
    marts: TableProvider, tests: Sequence[DataTest] = MART_TESTS
) -> DataFrame:
    """Run the tests and return one row per test with a ``failures`` count and ``passed`` flag.

    Tests on the same column share a single scan and value-count aggregation.
    """
    tests_by_column = defaultdict(list)
    for test in tests:
        tests_by_column[test.model, test.column].append(test)

    def build_result_struct(test: DataTest) -> Column:
        labels = {
            "model_name": test.model,
            "column_name": test.column,
            "test_name": test.kind,
        }
        label_cols = (lit(label).alias(name) for name, label in labels.items())
        return struct(*label_cols, test.failures().alias("failures"))

    results_df = union_all(
        _count_values(marts, column_tests).agg(
            array(*map(build_result_struct, column_tests)).alias("outcomes")
        )
        for column_tests in tests_by_column.values()
    )
    return results_df.select(inline("outcomes")).withColumn(
        "passed", col("failures") == 0
    )


def _count_values(marts: TableProvider, tests: Sequence[DataTest]) -> DataFrame:
    """Count each value of the tested column as ``copies`` and add a match flag per parent table."""
    mart_df = marts[tests[0].model]
    column = tests[0].column
    counts_df = collapse_duplicates(mart_df.select(column, row_weight(mart_df)))
    for parent in {test.parent for test in tests if test.parent}:
        parent_keys_df = (
            marts[parent].select(column).distinct().withColumn(parent, lit(True))
        )
        counts_df = counts_df.join(parent_keys_df, column, "left")
    return counts_df
