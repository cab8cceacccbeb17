"""Versioned Parquet tables with atomic appends and overwrites.

Spark's built-in ``overwrite`` deletes the old files first, and its ``append`` is not idempotent. Instead,
every write here goes to a new directory and becomes visible only when a small manifest references
it::

    <warehouse>/<table>/data/<random name>/part-*.parquet
    <warehouse>/<table>/versions/0000000001.json

An interrupted job therefore leaves the last published version readable, and a DataFrame stays pinned to
the version it was opened on, even while it is used to overwrite that table. Nothing is ever deleted; see
``Table.unused_folders``. Each table expects one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    substring_index,
    try_element_at,
)
from pyspark.sql.types import StructType

from loanloom.operators.frames import create_empty_df
from loanloom.schemas import TABLES
from loanloom.scratch import new_scratch_path
from loanloom.sources.filesystem import FileSystem
from loanloom.sources.folder import TableFolder

_log = logging.getLogger(__name__)

# Subdirectory for tables of rejected rows.
QUARANTINE = "quarantine"

# Load number: the table version that appended a row. Compacted files store it as an extra column.
_LOAD_NO = "_load_no"


class TableNotFoundError(LookupError):
    """The table has no published version."""


class TableRewrittenError(RuntimeError):
    """The table was overwritten, so its changes are not append-only."""


class ConcurrentWriteError(RuntimeError):
    """Another writer published a version of the table first."""


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write.

    ``source`` identifies a load or a stream. A stream numbers its batches in ascending order.
    """

    source: str
    number: int = 0

    @classmethod
    def new(cls) -> "Batch":
        """Create a unique batch ID."""
        return cls(f"load-{uuid.uuid4().hex}")

    def __str__(self) -> str:
        return f"{self.source}#{self.number}"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. Version 0 represents a table that doesn't exist."""

    version: int = 0
    schema: dict | None = None
    # Data directory -> the batch that wrote it, if specified.
    folders: dict[str, str | None] = field(default_factory=dict)
    # Source -> the number of its last applied batch.
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    # The version of the last overwrite. All rows appended since have a load number.
    replaced_at: int = 0
    # Appended data directory -> the load number of all its rows.
    loads: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class PendingWrite:
    """A staged write that is not visible to readers until it is published."""

    table: "Table"
    manifest: _Manifest

    def publish(self) -> None:
        self.table._publish(self.manifest)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by column name. Missing columns become null; extra columns raise an error."""
    extra_columns = [name for name in df.columns if name not in schema.names]
    if extra_columns:
        raise ValueError(f"The table has no columns {extra_columns}.")
    missing_columns = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in df.columns
    }
    return df.withColumns(missing_columns).to(schema)


class Table:
    """A versioned warehouse table, created on first write."""

    def __init__(self, spark: SparkSession, fs: FileSystem, location: str):
        self.spark = spark
        self.location = location
        self._files = fs

    @property
    def version(self) -> int:
        """The current version, equal to the number of writes published so far.

        Versions are contiguous, so the latest is found by binary search instead of listing them all.
        """
        low, high = 0, 1
        while self._files.exists(self._manifest_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._manifest_path(mid)):
                low = mid
            else:
                high = mid
        return low

    def exists(self) -> bool:
        return self._files.exists(self._manifest_path(1))

    def has(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has been applied to this table."""
        return (
            batch is not None
            and self._manifest().applied.get(batch.source, -1) >= batch.number
        )

    @property
    def notes(self) -> dict:
        """Custom metadata recorded by the last writer. Every write replaces it."""
        return self._manifest().notes

    def read(self, batch: Batch | None = None, version: int | None = None) -> DataFrame:
        """Read the current or an earlier ``version``, optionally limited to the rows written by ``batch``."""
        manifest = self._manifest(version)
        folders = (
            name
            for name, batch_id in manifest.folders.items()
            if batch is None or batch_id == str(batch)
        )
        return self._scan(manifest, folders)

    def read_without(self, batch: Batch) -> DataFrame:
        """Read the current version, excluding the rows returned by ``read(batch)``."""
        manifest = self._manifest()
        folders = (
            name
            for name, batch_id in manifest.folders.items()
            if batch_id != str(batch)
        )
        return self._scan(manifest, folders)

    def appended_between(self, start_version: int, end_version: int) -> DataFrame:
        """Return the rows appended after ``start_version``, up to and including ``end_version``.

        Rows are identified by their load number, which is preserved across compactions.
        """
        start_manifest = self._manifest(start_version)
        end_manifest = self._manifest(end_version)
        new_folders = [
            name for name in end_manifest.folders if name not in start_manifest.folders
        ]
        if not start_manifest.folders:
            return self._scan(end_manifest, new_folders)
        if end_manifest.replaced_at > start_version:
            raise TableRewrittenError(
                f"{self.location} was rewritten after version {start_version}."
            )
        if all(end_manifest.loads.get(name, 0) > start_version for name in new_folders):
            return self._scan(end_manifest, new_folders)
        return (
            self._numbered(end_manifest, new_folders)
            .filter(col(_LOAD_NO) > start_version)
            .drop(_LOAD_NO)
        )

    def create(self, schema: StructType, source_path: str | None = None) -> None:
        """Create or replace the table, either empty or referencing existing Parquet data in place."""
        folders = {}
        if source_path:
            folders[FileSystem(self.spark, source_path).absolute(source_path)] = None
        version = self.version + 1
        self._publish(
            _Manifest(version, schema.jsonValue(), folders, replaced_at=version)
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` by column name, unless ``batch`` has already been applied."""
        if not self.has(batch):
            self.write(df, batch).publish()

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, unless ``batch`` has already been applied."""
        if not self.has(batch):
            self.write(df, batch, replace=True).publish()

    def write(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        replace: bool = False,
        notes: dict | None = None,
    ) -> PendingWrite:
        """Stage an append or overwrite, for jobs that publish several tables in order."""
        current = self._manifest()
        version = current.version + 1
        is_overwrite = replace or current.schema is None
        if is_overwrite:
            schema = df.schema.toNullable().jsonValue()
            retained_folders = {}
            replaced_at = version
        else:
            schema = current.schema
            retained_folders = current.folders
            replaced_at = current.replaced_at
            df = conform_to_schema(df, StructType.fromJson(schema))
        folder = self._write_folder(df)
        folders = {**retained_folders, folder: str(batch) if batch else None}
        loads = {} if is_overwrite else {**current.loads, folder: version}
        applied = (
            {**current.applied, batch.source: batch.number}
            if batch
            else current.applied
        )
        manifest = _Manifest(
            version, schema, folders, applied, notes or {}, replaced_at, loads
        )
        return PendingWrite(self, manifest)

    def compact(self, keep: int = 0) -> None:
        """Compact small files into one directory of larger files, skipping the ``keep`` oldest directories."""
        current = self._manifest()
        df = self._numbered(current, list(current.folders)[keep:])
        folders = {
            **dict(list(current.folders.items())[:keep]),
            self._write_folder(df): None,
        }
        loads = {
            name: load_no for name, load_no in current.loads.items() if name in folders
        }
        self._publish(
            replace(current, version=current.version + 1, folders=folders, loads=loads)
        )

    def unused_folders(self) -> list[str]:
        """List data directories left by earlier versions and unpublished writes, for a retention job to delete."""
        active_folders = self._manifest().folders
        data_dir = f"{self.location}/data"
        return [
            f"{data_dir}/{name}"
            for name in self._files.names_in(data_dir)
            if name not in active_folders
        ]

    def _scan(self, manifest: _Manifest, folders: Iterable[str]) -> DataFrame:
        if manifest.schema is None:
            raise TableNotFoundError(
                f"The table {self.location} has not been written yet."
            )
        schema = StructType.fromJson(manifest.schema)
        paths = [self._folder_path(folder) for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _numbered(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        """Read ``folders`` with a load number column, which is null for rows that weren't appended."""
        schema = self._scan(manifest, ()).schema.add(_LOAD_NO, "long")
        df = self._scan(replace(manifest, schema=schema.jsonValue()), folders)
        loads = {
            name: manifest.loads[name] for name in folders if name in manifest.loads
        }
        if not loads:
            return df
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        folder_load_no = try_element_at(
            from_json(lit(json.dumps(loads)), "map<string, long>"), folder
        )
        return df.withColumn(_LOAD_NO, coalesce(_LOAD_NO, folder_load_no))

    def _write_folder(self, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        df.write.parquet(self._folder_path(folder))
        return folder

    def _folder_path(self, folder: str) -> str:
        return folder if "/" in folder else f"{self.location}/data/{folder}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/versions/{version:010d}.json"

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version if version is None else version
        if version == 0:
            return _Manifest()
        raw_manifest = json.loads(self._files.read_text(self._manifest_path(version)))
        # A manifest written without load numbers cannot identify its new rows, so treat it as an overwrite.
        raw_manifest.pop("compacted_at", None)
        return _Manifest(**{"replaced_at": version, **raw_manifest})

    def _publish(self, manifest: _Manifest) -> None:
        try:
            self._files.publish_text(
                self._manifest_path(manifest.version), json.dumps(asdict(manifest))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed while it was being written."
            ) from error
        _log.info("Published version %d of %s.", manifest.version, self.location)


class Warehouse:
    """A directory of tables: the six base tables, the marts and any other job outputs."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._files = FileSystem(spark, self.location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def working_copy(
        cls, source: TableFolder, table_names: Iterable[str] = TABLES
    ) -> "Warehouse":
        """Create a scratch warehouse with shallow clones of the given tables from ``source``."""
        warehouse = cls.scratch(source.spark)
        warehouse.adopt(source, table_names)
        return warehouse

    def adopt(self, source: TableFolder, table_names: Iterable[str] = TABLES) -> None:
        """Shallow-clone the given tables from ``source``. Its files are referenced but never modified."""
        for name in table_names:
            self.table(name).create(TABLES[name].schema, source.path(name))

    def create_tables(self, drop_existing: bool = False) -> None:
        """Create the six base tables with their declared schemas. ``drop_existing`` also clears the quarantine."""
        for name, spec in TABLES.items():
            table = self.table(name)
            if drop_existing or not table.exists():
                table.create(spec.schema)
        for name in (
            self._files.names_in(f"{self.location}/{QUARANTINE}")
            if drop_existing
            else ()
        ):
            table = self.table(f"{QUARANTINE}/{name}")
            if table.exists():
                table.create(table.read().schema)

    def table(self, name: str) -> Table:
        return Table(self.spark, self._files, f"{self.location}/{name}")

    def publish(self, name: str, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.write(df, replace=True, notes=notes).publish()
        return table.read()

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the six base tables at their current versions."""
        return Snapshot(self, {name: self.table(name).version for name in TABLES})

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()


@dataclass(frozen=True)
class Snapshot:
    """Tables pinned to ``versions``, isolating a long-running job from concurrent loads."""

    warehouse: Warehouse
    versions: dict[str, int]

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse.table(name).read(version=self.versions[name])
