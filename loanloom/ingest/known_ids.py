"""Cache lookups of existing keys across a series of loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.operators.frames import union_all
from loanloom.operators.joins import prefilter_by_keys, with_join_hint
from loanloom.schemas import BORROWERS, PREVIOUS_LOANS, RAW_LAYOUTS, TABLES
from loanloom.scratch import spool
from loanloom.session import run_concurrently_by_name
from loanloom.sources.warehouse import Warehouse


class KnownIds:
    """Cache of the ``borrowers`` and ``previous_loans`` keys needed to load any subset of ``inputs``.

    Lookups return the existing keys referenced by the inputs, plus all keys appended since the initial
    snapshot. The warehouse tables are therefore scanned once, regardless of the number of loads.
    """

    def __init__(self, warehouse: Warehouse, inputs: Mapping[str, DataFrame]):
        self._start = warehouse.snapshot()
        self._inputs = [
            inputs[name].withColumnsRenamed(RAW_LAYOUTS[name].stored_names)
            for name in inputs
        ]
        parent_tables = [
            spec.name
            for spec in (BORROWERS, PREVIOUS_LOANS)
            if self._mentions(spec.key) and warehouse.table(spec.name).exists()
        ]
        self._found = run_concurrently_by_name(
            warehouse.spark, self._find, parent_tables
        )

    def __getitem__(self, name: str) -> DataFrame:
        table = self._start.warehouse.table(name)
        appended_df = table.appended_between(self._start.versions[name], table.version)
        return self._found[name].union(appended_df.select(TABLES[name].key))

    def _mentions(self, key: str) -> list[DataFrame]:
        return [df.select(key) for df in self._inputs if key in df.columns]

    def _find(self, name: str) -> DataFrame:
        key = TABLES[name].key
        referenced_keys = union_all(self._mentions(key))
        existing_keys = prefilter_by_keys(
            self._start[name].select(key), key, to=referenced_keys
        )
        return spool(
            existing_keys.join(
                with_join_hint(referenced_keys.distinct()), key, "left_semi"
            )
        )
