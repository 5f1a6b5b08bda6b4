"""Spark session configuration and scratch space on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardlake.sources.folders import Folder

# All timestamps in the data are UTC. A single user or merchant can dominate a join key, so skew
# join optimization is forced even when it adds a shuffle.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults for sessions created by the library, tuned for long-running streams of small
# micro-batches: clean up old checkpoints, cache generated code, and write each batch's files in
# parallel.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("cardlake")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="cardlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a table, view or directory name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def create_workspace(spark: SparkSession) -> str:
    """Create a temporary directory on shared storage that lasts until the application exits."""
    workspace = Folder(spark, get_shared_dir(spark)) / generate_unique_name("cardlake")
    workspace.create_temporary()
    return workspace.path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that executor loss cannot change the result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def spill_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet directory and read them back.

    Use this instead of `materialize` for iterative joins: a checkpoint inherits the size estimate
    of its plan, which every join multiplies, while files give the planner the actual size.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block, unpersisting on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
