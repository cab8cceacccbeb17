"""Validate the stored tables against their declared constraints.

The loader enforces the constraints on the rows it writes. Tables that were adopted or imported, or that
another system also writes to, have no such guarantee.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, split

from loanloom.ingest.constraints import find_violations
from loanloom.operators.checks import count_failures
from loanloom.schemas import TABLES
from loanloom.sources.folder import TableProvider


def check_constraints(stored: TableProvider) -> DataFrame:
    """Return a ``failures`` count and ``passed`` flag per primary key, foreign key and check constraint.

    Each duplicated key value counts as one failure. Other constraints count one failure per violating row.
    """
    violations = {
        f"{table}:{constraint}": violations_df
        for table, spec in TABLES.items()
        for constraint, violations_df in find_violations(
            stored[table], spec, stored
        ).items()
    }
    name_parts = split("check_name", ":")
    return count_failures(violations).select(
        name_parts[0].alias("table_name"),
        name_parts[1].alias("constraint_name"),
        "failures",
        (col("failures") == 0).alias("passed"),
    )
