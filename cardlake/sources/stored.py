"""File-based tables with crash-safe overwrites and appends.

Spark's overwrite mode deletes before it writes, so an interrupted job loses data and a job cannot
read the table it overwrites. This module stages rows in a hidden directory, records the write in a
numbered commit log entry, and then swaps the files into place. An interrupted swap is completed the
next time the table is accessed. Between swaps, any engine can read the directory. Each table
supports one writer at a time.

Replaced files are deleted only by the run that wrote them. Files from earlier runs are moved to the
hidden `_retired` directory, and files that the table did not write are left untouched.
"""

import posixpath
import threading
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.operators.frames import create_small_dataframe
from cardlake.operators.joins import hint_by_size, null_safe_join
from cardlake.session import materialize, settings
from cardlake.sources.files import READ_OPTIONS, WRITE_OPTIONS
from cardlake.sources.folders import Folder, ManagedFiles, OwnFolder

ROWS_PER_FILE = 5_000_000

# Below this average row count per file, compacting the output is worth a shuffle.
SMALL_FILE_ROWS = 5_000

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Idempotency key for a write: an increasing streaming batch ID, or the name of a load.
WriteId = int | str | None

# Data file names start with this prefix and their commit number.
_FILE_PREFIX = "commit-"

# The commit log entry marks staged files as complete, so no _SUCCESS marker is needed.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Copy tasks sort rows by partition, so keep input splits small enough to sort in memory.
_COPY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}


@dataclass(frozen=True)
class StagedRows:
    """Rows written to a staging directory but not yet committed."""

    location: OwnFolder
    schema: StructType


@dataclass(frozen=True)
class _Commit:
    """A commit log entry. `replaces` lists the overwritten partitions; None means all of them."""

    number: int = 0
    schema: dict | None = None
    staged: str = ""
    replaces: list[str] | None = None
    last_batch: int = -1
    loads: list[str] = field(default_factory=list)

    def has(self, write_id: WriteId) -> bool:
        return (
            write_id <= self.last_batch
            if isinstance(write_id, int)
            else write_id in self.loads
        )


class StoredTable:
    """A table at `path`, optionally partitioned by a date, numeric or simple string column.

    If `schema` is given, writes are conformed to it and the table reads as empty until written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self.file_format = file_format
        self._schema = StructType.fromDDL(schema) if schema else None
        self._notes = self.folder / "_commits"
        self._known = _Commit()
        self._own_files = ManagedFiles(self.folder)
        self._swapping = threading.Lock()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._current().number > 0

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._current().number

    def has(self, write_id: WriteId) -> bool:
        """Return whether the write with this ID has been committed."""
        return self._current().has(write_id)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. The result is valid until the underlying files are replaced.

        If `partitions` is given, only those partitions are listed and read.
        """
        commit = self._current()
        if partitions is None:
            return self._read(commit, [""] if commit.number else [])
        return self._read(commit, self._find(self.folder, partitions))

    def files(self) -> list[str]:
        """Return the current data file paths, relative to the table directory."""
        self._current()
        with self._swapping:
            return self._find(self.folder, None, f"{_FILE_PREFIX}*")

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given subset of the table's data files."""
        return self._read(self._current(), files)

    def partitions(self) -> list[str]:
        """Return the partition values that have a directory, sorted lexicographically."""
        self._current()
        return self._partitions_in(self.folder)

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the distinct partition values in `df`, or None if the table is unpartitioned."""
        if not self.partition_by:
            return None
        return {
            row[0] for row in df.selectExpr(self._partition_name).distinct().collect()
        }

    def partition_sizes(self, df: DataFrame) -> Counter[str]:
        """Count the rows of `df` by partition value."""
        return Counter(dict(df.groupBy(F.expr(self._partition_name)).count().collect()))

    def is_in(self, partitions: Collection[str]) -> Column:
        """Build a filter on the given partitions that supports partition pruning."""
        literals = ", ".join(f"'{name}'" for name in sorted(partitions))
        return F.expr(
            f"{self._partition_name} IN ({literals})" if literals else "false"
        )

    def append(
        self, df: DataFrame, write_id: WriteId = None, clearing: Collection[str] = ()
    ) -> None:
        """Append `df`, dropping existing rows in the `clearing` partitions in the same commit."""
        base_commit = self._current()
        if not base_commit.has(write_id):
            self._commit(base_commit, self.stage(df), sorted(clearing), write_id)

    def replace(self, data: DataFrame | StagedRows, write_id: WriteId = None) -> None:
        """Overwrite the entire table with `data`, which may be derived from the table itself."""
        base_commit = self._current()
        if not base_commit.has(write_id):
            self._commit(base_commit, self._staged(data), None, write_id)

    def replace_partitions(
        self,
        data: DataFrame | StagedRows,
        write_id: WriteId = None,
        arrange: bool = True,
    ) -> None:
        """Overwrite only the partitions present in `data` (dynamic partition overwrite)."""
        base_commit = self._current()
        if not base_commit.has(write_id):
            staged = self._staged(data, arrange)
            partitions = (
                self._partitions_in(staged.location) if self.partition_by else None
            )
            self._commit(base_commit, staged, partitions, write_id)

    def fill(self, source_df: DataFrame, computed_df: DataFrame | None = None) -> None:
        """Overwrite a partitioned table with `source_df` and, if given, `computed_df`.

        Intended for writes where most rows come from a file scan (`source_df`). Those rows are
        shuffled only if writing them directly would produce small files.
        """
        with settings(source_df.sparkSession, _COPY_SPLIT_SETTINGS):
            file_row_counts = source_df.groupBy(
                F.spark_partition_id(), self.partition_by
            ).count()
            rebalance = (
                file_row_counts.agg(F.avg("count")).first()[0] or 0
            ) < SMALL_FILE_ROWS
            if computed_df is not None:
                extra_df = (
                    computed_df
                    if rebalance
                    else computed_df.hint("rebalance", self.partition_by)
                )
                source_df = source_df.unionByName(extra_df)
            self.replace(self.stage(source_df, rebalance))

    def revise(self, unchanged_df: DataFrame, changed_df: DataFrame) -> None:
        """Overwrite partitions where most rows are unchanged, shuffling only `changed_df`."""
        if self.partition_by:
            changed_df = changed_df.hint("rebalance", self.partition_by)
        with settings(unchanged_df.sparkSession, _COPY_SPLIT_SETTINGS):
            self.replace_partitions(unchanged_df.unionByName(changed_df), arrange=False)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], write_id: WriteId = None
    ) -> None:
        """Insert `changes`, replacing any existing rows with the same keys."""
        changes = materialize(changes)
        existing = self.read(self.partitions_of(changes))
        unchanged = null_safe_join(
            existing, hint_by_size(changes.select(*keys)), keys, "anti"
        )
        self.replace_partitions(unchanged.unionByName(changes), write_id)

    def stage(self, df: DataFrame, arrange: bool = True) -> StagedRows:
        """Write `df` to a staging directory that is hidden from readers.

        `arrange` rebalances by partition to reduce the file count, splitting large partitions.
        """
        if self._schema:
            df = df.to(self._schema)
        if self.partition_by and arrange:
            df = df.hint("rebalance", self.partition_by)
        staging_dir = self.folder.new_child("_staging/")
        options = {
            "maxRecordsPerFile": ROWS_PER_FILE,
            **WRITE_OPTIONS[self.file_format],
        }
        options |= _NO_SUCCESS_MARKER_OPTIONS
        df.write.save(
            staging_dir.path, self.file_format, partitionBy=self.partition_by, **options
        )
        return StagedRows(staging_dir, df.schema)

    def read_staged(self, staged: StagedRows) -> DataFrame:
        """Read staged rows back from storage, to validate them before committing."""
        return self._load([staged.location.path], staged.schema)

    @property
    def _partition_name(self) -> str:
        return f"coalesce(string(`{self.partition_by}`), '{NULL_PARTITION}')"

    def _staged(self, data: DataFrame | StagedRows, arrange: bool = True) -> StagedRows:
        if isinstance(data, StagedRows):
            return data
        return self.stage(data) if arrange else self.stage(data, arrange=False)

    def _read(self, commit: _Commit, relative_paths: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema) if commit.schema else self._schema
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self.folder.path}.")
        if not relative_paths:
            return create_small_dataframe(self.spark, [], schema.toNullable().toDDL())
        paths = [f"{self.folder.path}/{path}".rstrip("/") for path in relative_paths]
        scan_options = {
            "basePath": self.folder.path,
            "pathGlobFilter": f"{_FILE_PREFIX}*",
        }
        return self._load(paths, schema, **scan_options)

    def _load(self, paths: list[str], schema: StructType, **options: str) -> DataFrame:
        options |= READ_OPTIONS[self.file_format]
        return self.spark.read.load(paths, self.file_format, schema, **options).select(
            schema.names
        )

    def _find(
        self, root: Folder, partitions: Collection[str] | None, pattern: str = ""
    ) -> list[str]:
        """List partition directories under `root`, or the files in them that match `pattern`.

        If `partitions` is None, all partitions are included.
        """
        if partitions is not None and not partitions:
            return []
        if not self.partition_by:
            return root.glob(pattern)
        value_glob = "*" if partitions is None else "{" + ",".join(partitions) + "}"
        return root.glob(f"{self.partition_by}={value_glob}/{pattern}".rstrip("/"))

    def _partitions_in(self, root: Folder) -> list[str]:
        return [name.partition("=")[2] for name in self._find(root, None)]

    def _current(self) -> _Commit:
        """Return the latest commit, listing the commit log only if another writer added to it."""
        with self._swapping:
            if self._notes.has(_commit_log_filename(self._known.number + 1)):
                self._swap(_Commit(**self._notes.read_note(self._notes.last("*.json"))))
            return self._known

    def _commit(
        self,
        base_commit: _Commit,
        staged: StagedRows,
        replaces: list[str] | None,
        write_id: WriteId,
    ) -> None:
        """Commit the version after `base_commit`. Fails if another writer committed it first."""
        # Columns found only in retained files stay in the schema and read as null in new files.
        old_schema = (
            StructType.fromJson(base_commit.schema)
            if base_commit.schema and replaces is not None
            else []
        )
        extra_fields = [
            column for column in old_schema if column.name not in staged.schema.names
        ]
        commit = _Commit(
            number=base_commit.number + 1,
            schema=StructType([*staged.schema, *extra_fields]).jsonValue(),
            staged=staged.location.name,
            replaces=replaces,
            last_batch=(
                write_id if isinstance(write_id, int) else base_commit.last_batch
            ),
            loads=(
                [*base_commit.loads, write_id]
                if isinstance(write_id, str)
                else base_commit.loads
            ),
        )
        with self._swapping:
            self._notes.write_note(_commit_log_filename(commit.number), asdict(commit))
            self._own_files.add(self._swap(commit))
        staged.location.remove()

    def _swap(self, commit: _Commit) -> list[str]:
        """Apply or resume a commit, and return the paths of the added files.

        Staged files are moved into place before replaced files are deleted or retired.
        """
        prefix = f"{_FILE_PREFIX}{commit.number:012d}-"
        staged_files = self._find(self.folder / commit.staged, None, "part-*")
        added_files = self.folder.adopt(commit.staged, staged_files, prefix)

        existing_files = self._find(self.folder, commit.replaces, f"{_FILE_PREFIX}*")
        replaced_files = [
            file for file in existing_files if posixpath.basename(file) < prefix
        ]
        unmanaged_files = self._own_files.remove_among(replaced_files)
        self.folder.move_all({file: f"_retired/{file}" for file in unmanaged_files})
        self._known = commit
        return added_files


def _commit_log_filename(version: int) -> str:
    return f"{version:012d}.json"
