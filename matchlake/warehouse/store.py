"""A directory of Parquet tables with atomic multi-table commits."""

import dataclasses
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.keys import prefilter_history, semi_join, anti_join
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import (
    fits_broadcast,
    materialize_with_count,
    write_measured,
)
from matchlake.schemas import ColumnTypes, to_ddl
from matchlake.sources.storage import Location, generate_scratch_path
from matchlake.sources.tables import empty_table, scan_table
from matchlake.warehouse.schema import (
    QUARANTINE_SCHEMAS,
    STAGING_SCHEMAS,
    STAR_SCHEMAS,
    STORED_TABLE_NAMES,
    AUXILIARY_SCHEMAS,
)
from matchlake.warehouse.stored import with_computed_columns
from matchlake.warehouse.versions import VersionLog

# Above this many retired files, a table is fully rewritten to keep its manifest small.
MAX_RETIRED_FILES = 10_000

# Directory for partitioned writes that feed several tables.
_ROUTED_DIR = "routed"

# Star tables that must be consistent with each other. They work with any hero dimension.
HISTORY_TABLES = [name for name in STAR_SCHEMAS if name != "dim_heroes"]

# Progress key that is set once a warehouse has been seeded from the stored tables.
HAS_HISTORY_MARKER = "has_stored_history"

log = logging.getLogger(__name__)


class HistoryError(RuntimeError):
    """Raised when a job would lose the stored history, or omit it without an explicit opt-out."""


@dataclasses.dataclass(frozen=True)
class TableManifest:
    """A table's schema and files: its folders and a stored base table, minus retired files."""

    columns: ColumnTypes
    folders: list[str] = dataclasses.field(default_factory=list)
    base_dir: str | None = None
    retired_files: list[str] = dataclasses.field(default_factory=list)


class Warehouse:
    """A single-writer catalog of named tables under one root directory.

    Files are never modified or deleted. A DataFrame is therefore a snapshot unaffected by later
    writes, a table can be overwritten by a query over itself, and a failed write has no effect.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._versions = VersionLog(spark, root)
        snapshot = self._versions.latest()
        self._tables = {
            name: TableManifest(**manifest)
            for name, manifest in snapshot.get("tables", {}).items()
        }
        self._progress = snapshot.get("progress", {})
        self._in_transaction = False
        self._lock = threading.Lock()
        self._scans: dict[str, tuple[TableManifest, DataFrame]] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed at the root."""
        return self._versions.number > 0

    @property
    def next_version(self) -> int:
        """The version number of the next commit."""
        return self._versions.number + 1

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block atomically, or roll back on error. Nested blocks join the outer one."""
        if self._in_transaction:
            yield
            return
        previous_state = dict(self._tables), dict(self._progress)
        self._in_transaction = True
        try:
            yield
            if (self._tables, self._progress) != previous_state:
                manifests = {
                    name: dataclasses.asdict(manifest)
                    for name, manifest in self._tables.items()
                }
                self._versions.publish(
                    {"tables": manifests, "progress": self._progress}
                )
        except BaseException:
            self._tables, self._progress = previous_state
            raise
        finally:
            self._in_transaction = False

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Run independent steps as concurrent Spark jobs in one transaction; return the results."""
        with self.transaction(), ThreadPoolExecutor(len(steps)) as pool:
            targets = map(inheritable_thread_target(self.spark), steps)
            futures = [pool.submit(copy_context().run, target) for target in targets]
            return [future.result() for future in futures]

    def declare(self, schemas: Mapping[str, ColumnTypes]) -> None:
        """Create an empty table for each schema whose table does not exist yet."""
        with self.transaction():
            for name, columns in schemas.items():
                self._tables.setdefault(name, TableManifest(columns))

    def adopt(self, names: Iterable[str], base_dir: str) -> None:
        """Shallow-clone stored tables from ``base_dir`` into the named tables with no files."""
        absolute_dir = Location(self.spark, base_dir).absolute()
        with self.transaction():
            for name in filter(
                self.is_blank, _find_stored_tables(self.spark, names, base_dir)
            ):
                self._tables[name] = TableManifest(
                    self._tables[name].columns, base_dir=absolute_dir
                )

    def is_started(self) -> bool:
        """Return whether the star schema holds the stored history or data loaded without it."""
        has_data = (
            name in self._tables and not self.is_blank(name) for name in HISTORY_TABLES
        )
        return self.progress(HAS_HISTORY_MARKER, False) or any(has_data)

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Return the named tables, or all tables by default."""
        return {name: self.read(name) for name in names or self._tables}

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot, including uncommitted changes."""
        return self._scan(name).drop("_file")

    def is_blank(self, name: str) -> bool:
        """Return whether a table has no files, without running a Spark job."""
        return not (self._tables[name].folders or self._tables[name].base_dir)

    def mark(self, name: str) -> list:
        """Return a small JSON-serializable checkpoint that identifies a table's current state."""
        manifest = self._tables[name]
        return [
            manifest.base_dir,
            len(manifest.retired_files),
            len(manifest.folders),
            manifest.folders[-1:],
        ]

    def appended_since(self, name: str, checkpoint: list) -> DataFrame | None:
        """Return the rows appended since ``checkpoint``, or None after any non-append change."""
        manifest = self._tables[name]
        folder_count = checkpoint[2]
        if checkpoint != [
            manifest.base_dir,
            len(manifest.retired_files),
            folder_count,
            manifest.folders[:folder_count][-1:],
        ]:
            return None
        return self._list_files(
            name, TableManifest(manifest.columns, manifest.folders[folder_count:])
        ).drop("_file")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows and return them as written, including columns outside the table schema."""
        written, folders = self._write(name, df)
        self._attach(name, folders, written)
        return written

    def append_routed(
        self, df: DataFrame, partition_col: str, routes: Mapping[str, str]
    ) -> None:
        """Append to several tables in one pass; ``routes`` maps partition values to table names."""
        parent = f"{_ROUTED_DIR}/{uuid.uuid4().hex}"
        aligned = self._fit(df, routes.values())
        aligned.write.partitionBy(partition_col).parquet(f"{self.root}/{parent}")
        with self.transaction():
            for value, name in routes.items():
                folder = f"{parent}/{partition_col}={value}"
                if Location(self.spark, f"{self.root}/{folder}").exists():
                    self._attach(name, [folder], aligned)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows, as ``append`` does."""
        written, folders = self._write(name, df)
        with self.transaction():
            self._tables[name] = TableManifest(self._widened(name, written), folders)
        return written

    def clear(self, name: str) -> None:
        """Truncate a table."""
        with self.transaction():
            self._tables[name] = TableManifest(self._tables[name].columns)

    def remove(self, name: str, keys: DataFrame) -> DataFrame:
        """Delete the rows that match a row of ``keys``, and return the matched keys.

        Only the files that contain a matching row are rewritten (copy-on-write).
        """
        if self.is_blank(name):
            return keys.limit(0)
        manifest = self._tables[name]
        df = self._scan(name)
        key_cols = keys.columns
        matched_rows = semi_join(
            prefilter_history(df, keys, key_cols[0]), keys, *key_cols
        )
        matched_keys, matched_count = materialize_with_count(
            matched_rows.select("_file", *key_cols)
        )
        if not matched_count:
            return matched_keys.drop("_file")
        affected_files = [
            file
            for (file,) in matched_keys.select("_file")
            .distinct()
            .take(MAX_RETIRED_FILES + 1)
        ]
        retired_files = manifest.retired_files + affected_files
        remaining = anti_join(
            df,
            F.broadcast(matched_keys) if fits_broadcast(matched_keys) else matched_keys,
            *key_cols,
        )
        with self.transaction():
            if len(retired_files) > MAX_RETIRED_FILES:
                self.replace(name, remaining.drop("_file"))
            else:
                self._tables[name] = dataclasses.replace(
                    manifest, retired_files=retired_files
                )
                self.append(
                    name,
                    remaining.filter(F.col("_file").isin(affected_files)).drop("_file"),
                )
        return matched_keys.drop("_file")

    def is_compact(self, name: str) -> bool:
        """Return whether a table has at most one folder, no base table and no retired files."""
        manifest = self._tables[name]
        return len(manifest.folders) <= 1 and not (
            manifest.base_dir or manifest.retired_files
        )

    def stale_folders(self) -> list[str]:
        """Return the unreferenced folders left behind by overwrites and failed writes."""
        referenced = {
            "/".join(path.split("/")[:2])
            for manifest in self._tables.values()
            for path in manifest.folders
        }
        all_folders = [
            f"{parent}/{name}"
            for parent in (*self._tables, _ROUTED_DIR)
            for name in Location(self.spark, f"{self.root}/{parent}").names()
        ]
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the progress value that a job last recorded."""
        return self._progress.get(job, default)

    def record_progress(self, job: str, value: Any) -> None:
        """Record a job's progress as JSON. In a transaction, it commits with the job's rows."""
        with self.transaction():
            self._progress[job] = value

    def _scan(self, name: str) -> DataFrame:
        """Read a table with a ``_file`` column, caching the file listing until it changes."""
        manifest, df = self._scans.get(name, (None, None))
        if manifest is not self._tables[name]:
            manifest = self._tables[name]
            df = self._list_files(name, manifest)
            self._scans[name] = manifest, df
        return df

    def _list_files(self, name: str, manifest: TableManifest) -> DataFrame:
        dfs, file_name = [], F.col("_metadata.file_name")
        if manifest.folders:
            reader = self.spark.read.schema(to_ddl(manifest.columns)).option(
                "recursiveFileLookup", True
            )
            paths = [f"{self.root}/{folder}" for folder in manifest.folders]
            dfs.append(reader.parquet(*paths).withColumn("_file", file_name))
        if manifest.base_dir:
            stored_df = scan_table(
                self.spark, manifest.base_dir, STORED_TABLE_NAMES[name]
            )
            stored_df = stored_df.withColumn("_file", file_name)
            dfs.append(with_computed_columns(name, stored_df, manifest.base_dir))
        df = union_all(
            dfs or [empty_table(self.spark, manifest.columns | {"_file": "string"})]
        )
        if manifest.retired_files:
            df = df.filter(~F.col("_file").isin(manifest.retired_files))
        return df

    def _fit(self, df: DataFrame, names: Iterable[str]) -> DataFrame:
        """Align ``df`` with the tables' schemas: add missing columns as null and widen types."""
        return union_all(
            [
                *(
                    empty_table(self.spark, self._tables[name].columns)
                    for name in names
                ),
                df,
            ]
        )

    def _write(self, name: str, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Write rows to a new folder. Return them as read back, and the folder if non-empty."""
        folder = f"{name}/{uuid.uuid4().hex}"
        aligned = self._fit(df, [name])
        written, metrics = write_measured(
            aligned, f"{self.root}/{folder}", count="count(*)"
        )
        return written, [folder] if metrics["count"] else []

    def _widened(self, name: str, df: DataFrame) -> ColumnTypes:
        """Return the table schema widened to the types of an aligned ``df``, e.g. INT to BIGINT."""
        types = dict(df.dtypes)
        return {column: types[column] for column in self._tables[name].columns}

    def _attach(self, name: str, folders: list[str], df: DataFrame) -> None:
        with self._lock, self.transaction():
            manifest = self._tables[name]
            self._tables[name] = dataclasses.replace(
                manifest,
                columns=self._widened(name, df),
                folders=manifest.folders + folders,
            )


def _find_stored_tables(
    spark: SparkSession, names: Iterable[str], stored_dir: str
) -> list[str]:
    files = Location(spark, stored_dir).names()
    return [name for name in names if f"{STORED_TABLE_NAMES[name]}.parquet" in files]


def require_history(warehouse: Warehouse, stored_dir: str) -> None:
    """Raise ``HistoryError`` if the warehouse was loaded without the history in ``stored_dir``."""
    if warehouse.progress(HAS_HISTORY_MARKER) or not warehouse.is_started():
        return
    for name in _find_stored_tables(warehouse.spark, HISTORY_TABLES, stored_dir):
        if not scan_table(
            warehouse.spark, stored_dir, STORED_TABLE_NAMES[name]
        ).isEmpty():
            raise HistoryError(
                f"{warehouse.root} was loaded without the stored tables of {stored_dir}."
                " Use a new one to build on them, or refresh and backfill this one without_history."
            )


def open_warehouse(
    spark: SparkSession,
    root: str | None = None,
    stored_dir: str | None = None,
    heroes_only: bool = False,
    needs_history: bool = False,
) -> Warehouse:
    """Open the warehouse at ``root``, or a new one in shared storage, and create missing tables.

    With ``stored_dir``, a star schema that has not been loaded yet is seeded from that directory's
    stored tables, or only its heroes if ``heroes_only`` is set. This is a shallow clone: the source
    files are shared read-only, so no data is copied. An already loaded star schema is left as is;
    with ``needs_history``, ``HistoryError`` is raised if it lacks the stored history.
    """
    if stored_dir and not Location(spark, stored_dir).exists():
        raise FileNotFoundError(stored_dir)
    warehouse = Warehouse(spark, root or generate_scratch_path(spark, "warehouse"))
    log.info("Using the warehouse at %s", warehouse.root)
    if needs_history:
        require_history(warehouse, stored_dir)
    with warehouse.transaction():
        warehouse.declare(
            STAGING_SCHEMAS | STAR_SCHEMAS | QUARANTINE_SCHEMAS | AUXILIARY_SCHEMAS
        )
        if stored_dir and not warehouse.progress(HAS_HISTORY_MARKER):
            warehouse.adopt(["dim_heroes"], stored_dir)
            if not heroes_only and not warehouse.is_started():
                warehouse.adopt(HISTORY_TABLES, stored_dir)
                warehouse.record_progress(HAS_HISTORY_MARKER, warehouse.is_started())
            elif not heroes_only and _find_stored_tables(
                spark, HISTORY_TABLES, stored_dir
            ):
                log.warning(
                    "The warehouse was loaded without the stored tables of %s",
                    stored_dir,
                )
    return warehouse
