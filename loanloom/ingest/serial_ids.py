"""Assign consecutive surrogate keys to new rows, starting after a table's maximum key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loanloom.operators.numbering import number_checkpointed_rows, number_rows
from loanloom.operators.ranking import ascending_nulls_last
from loanloom.sources.warehouse import Table

_LAST_ID = "last_id"


class TableStats(NamedTuple):
    """The row count and maximum key of one table version."""

    version: int
    rows: int
    max_id: int | None


class KeyedBatch(NamedTuple):
    """Rows with assigned keys, plus the commit metadata (``notes``) that lets the next load skip a scan.

    If the table had to be scanned for its maximum key, ``stored`` holds the stats from that scan.
    """

    rows: DataFrame
    notes: dict
    stored: TableStats | None


def with_serial_ids(
    df: DataFrame, key: str, table: Table, order_by: Sequence[str] = ()
) -> KeyedBatch:
    """Assign ids sorted by ``order_by``. Without it, ``df`` must be checkpointed and is numbered in physical order."""
    last_id, stats = table.notes.get(_LAST_ID), None
    if last_id is None:
        version = table.version
        stats = TableStats(
            version, *table.read(version=version).agg(count("*"), F.max(key)).first()
        )
        last_id = stats.max_id or 0
    if order_by:
        numbered = number_rows(df, key, ascending_nulls_last(*order_by), last_id + 1)
    else:
        numbered = number_checkpointed_rows(df, key, last_id + 1)
    return KeyedBatch(numbered.rows, {_LAST_ID: numbered.last}, stats)
