"""Directory operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Batch file names start with this prefix and the batch number, so they sort in batch order.
BATCH_PREFIX = "batch-"

_FILE_IO_POOL = ThreadPoolExecutor(16, "cardlake-files")


class Folder:
    """A directory with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = path.rstrip("/")
        if parent:
            self._new_path = parent._new_path
            self._files = parent._files
            return
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())
        # The SQL catalog would resolve a relative path against its warehouse directory.
        if not self._locate().isAbsolute():
            self.path = self._files.makeQualified(self._locate()).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called `name` exists."""
        return self._files.exists(self._locate(name))

    def is_mounted(self) -> bool:
        """Return whether the directory is accessed through the local file system."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._locate())

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on exit. Fails if it already exists."""
        if self._files.exists(self._locate()):
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._locate())

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory without creating it."""
        return OwnFolder(self, f"{prefix}{uuid.uuid4().hex}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        depth = pattern.count("/") + 1
        if not (matches := self._matches(pattern)):
            return []
        # Fetch all paths as one string, since a JVM round trip costs more than listing a file.
        jvm = self.spark._jvm
        jpaths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        paths = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(jpaths)
            .mkString("\0")
            .split("\0")
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def move(self, source: str, target: str) -> None:
        """Rename a file within this directory. Fails if the target already exists."""
        destination = self._locate(target)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._files.rename(self._locate(source), destination):
            raise OSError(f"Could not move {source} to {target} in {self.path}.")

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Rename files in parallel, skipping any that another process has already moved."""

        def move_if_exists(source: str) -> None:
            try:
                self.move(source, targets[source])
            except (OSError, Py4JJavaError):
                if self.has(source):
                    raise

        _run_in_parallel(move_if_exists, targets)

    def adopt(self, subdir: str, files: Iterable[str], prefix: str) -> list[str]:
        """Move files up from `subdir`, prepend `prefix` to each name, and return the new paths."""
        split_paths = map(posixpath.split, files)
        targets = {
            posixpath.join(subdir, dirname, name): posixpath.join(
                dirname, prefix + name
            )
            for dirname, name in split_paths
        }
        self.move_all(targets)
        return list(targets.values())

    def touch_all(self, epoch_millis: Mapping[str, int]) -> None:
        """Set file modification times, raising OSError if the storage ignores the update."""

        def set_mtime(name: str) -> None:
            file = self._locate(name)
            self._files.setTimes(file, epoch_millis[name], -1)
            if (
                self._files.getFileStatus(file).getModificationTime()
                != epoch_millis[name]
            ):
                raise OSError(
                    f"The storage at {self.path} does not let file times be set."
                )

        _run_in_parallel(set_mtime, epoch_millis)

    def read_note(self, name: str) -> Any:
        """Read a small JSON metadata file."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, content: Any) -> None:
        """Atomically create a small JSON metadata file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def settle_note(self, name: str, content: Any) -> Any:
        """Create a JSON metadata file if it does not exist, and return its stored content."""
        if not self.has(name):
            self.write_note(name, content)
        return self.read_note(name)

    def _matches(self, pattern: str) -> Any:
        return self._files.globStatus(self._locate(pattern)) or []

    def _locate(self, name: str = "") -> Any:
        return self._new_path(f"{self.path}/{name}")


class OwnFolder(Folder):
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}", parent)
        self.name = name

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._locate(), True)


class ManagedFiles:
    """Tracks the files this run wrote to a directory. The library deletes no other files."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._names: set[str] = set()

    def add(self, names: Iterable[str]) -> None:
        """Register files written by this run."""
        self._names.update(names)

    def remove_among(self, names: Collection[str]) -> list[str]:
        """Delete the files in `names` that this run wrote, and return the remaining names."""
        managed = self._names.intersection(names)
        _run_in_parallel(
            lambda name: self._folder._files.delete(self._folder._locate(name), False),
            managed,
        )
        self._names -= managed
        return [name for name in names if name not in managed]


class BatchFolder(Folder):
    """A directory of plain data files with exactly-once appends of numbered batches.

    Spark first writes each batch to a hidden staging directory. Once a marker records it as
    complete, its files are moved into place, and a retry only moves the remaining files. This
    prevents duplicate batches and mixed output from different attempts, and keeps the directory
    readable by any engine.
    """

    def last_batch(self) -> int | None:
        """Return the highest fully committed batch number, or None if there is none."""
        marker = (self / "_batches").last("*.done")
        return (
            int(marker.removeprefix(BATCH_PREFIX).removesuffix(".done"))
            if marker
            else None
        )

    def add_batch(
        self, batch_no: int, write_fn: Callable[[str], None], depth: int = 0
    ) -> None:
        """Stage and commit a batch, unless it is already committed.

        `write_fn` receives the staging path and must write its files `depth` directory levels deep.
        """
        markers = self / "_batches"
        batch_name = _format_batch_name(batch_no)
        if markers.has(f"{batch_name}.done"):
            return

        attempt_dir = None
        if not markers.has(f"{batch_name}.staged"):
            attempt_dir = self.new_child(f"_staging/{batch_name}-")
            write_fn(attempt_dir.path)
            markers.write_note(f"{batch_name}.staged", attempt_dir.name)

        staging_dir = markers.read_note(f"{batch_name}.staged")
        self.adopt(
            staging_dir,
            (self / staging_dir).glob("*/" * depth + "part-*"),
            f"{batch_name}-",
        )
        markers.move(f"{batch_name}.staged", f"{batch_name}.done")
        if attempt_dir:
            attempt_dir.remove()


def build_max_batch_filter(last_batch: int | None) -> str:
    """Build a SQL predicate that makes a `BatchFolder` scan skip files after `last_batch`."""
    first_excluded = _format_batch_name(0 if last_batch is None else last_batch + 1)
    file_col = "_metadata.file_name"
    return f"NOT startswith({file_col}, '{BATCH_PREFIX}') OR {file_col} < '{first_excluded}'"


def _format_batch_name(batch_no: int) -> str:
    return f"{BATCH_PREFIX}{batch_no:012d}"


def _run_in_parallel(action: Callable[[str], object], names: Iterable[str]) -> None:
    """Run `action` on each file concurrently, waiting for all calls before raising any error."""
    futures = [_FILE_IO_POOL.submit(action, name) for name in names]
    for error in [future.exception() for future in futures]:
        if error:
            raise error
