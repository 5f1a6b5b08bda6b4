"""Base classes and helpers for streaming jobs: checkpointing and idempotent batch writes.

Spark replays a batch after a crash, so every write is tagged with the batch ID. A stateful job
writes its output first and its state last. Wherever it fails, the replayed batch then either
sees the previous state or is a no-op.
"""

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.session import cached, settings
from cardlake.sources.folders import Folder
from cardlake.sources.stored import StoredTable

log = logging.getLogger(__name__)

# The number of state partitions is fixed on a job's first run.
STATE_PARTITIONS_SETTING = "spark.cardlake.statePartitions"
_DEFAULT_STATE_PARTITIONS = "8"

# Up to this batch size, planning and scheduling overhead exceeds the processing time.
SMALL_BATCH_ROWS = 50_000
_SMALL_BATCH_TASKS = 8

# The file source lists its metadata log after every batch. By default, it also compacts the whole
# log every ten batches and retains superseded entries for ten minutes.
_FILE_SOURCE_LOG_SETTINGS = {
    "spark.sql.streaming.fileSource.log.compactInterval": "100",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "10s",
}

# On a mounted disk, Spark's default checkpoint file manager spawns several processes per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}
_SOURCE_INIT_TIMEOUT_SECONDS = 5

_JOB_ID_FILE = "_job_id"


class CheckpointMismatchError(RuntimeError):
    """Raised when an output was written with a different checkpoint than the job is using."""


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under `path`.

    `outputs` are any external folders that the job also writes to.
    """

    output_mode = "append"

    # Caching is unnecessary for jobs that scan each batch once and have no stateful operator.
    caches_batches = True

    def __init__(self, spark: SparkSession, path: str, *outputs: Folder):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._outputs = (self.folder, *outputs)
        self._query: StreamingQuery | None = None

    def set_up(self) -> None:
        """Initialize anything required before the first batch. Called on every start."""

    def query_settings(self) -> dict[str, str]:
        """Return session config overrides that apply only to this job."""
        return {}

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the job's transformations to the streaming DataFrame, before `foreachBatch`."""
        return source

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows. Must be idempotent for a given batch."""

    def start(
        self,
        source: DataFrame,
        trigger_interval: str | None = None,
        after_batch: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        With a `trigger_interval` such as "10 seconds", the job runs indefinitely. Without one, it
        processes the available input and stops. `after_batch` is called with the batch ID after
        each batch is written.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._run_batch(batch_df, batch_id)
            if after_batch:
                after_batch(batch_id)

        checkpoint = self.folder / "progress"
        bind_outputs_to_checkpoint(checkpoint, *self._outputs)
        self.set_up()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(on_batch)
        )
        defaults = _FILE_SOURCE_LOG_SETTINGS | (
            _MOUNTED_CHECKPOINT_SETTINGS if checkpoint.is_mounted() else {}
        )
        spark = source.sparkSession
        session_conf = spark.conf.getAll
        with settings(
            spark,
            {name: defaults[name] for name in defaults if name not in session_conf},
        ):
            with settings(spark, self.query_settings()):
                self._query = writer.start()
            _await_sources(self._query)
        return self._query

    def run(self, source: DataFrame) -> Self:
        """Process all available input, then stop."""
        self.start(source).awaitTermination()
        return self

    def catch_up(self) -> None:
        """Block until the running query has processed all available input."""
        if self._query:
            self._query.processAllAvailable()

    def is_busy(self) -> bool:
        """Return whether the query is active and not waiting for data or the next trigger."""
        query = self._query
        return bool(
            query
            and query.isActive
            and not query.status["message"].startswith("Waiting")
        )

    def failure(self) -> Exception | None:
        """Return the exception that terminated the query, if any."""
        return self._query and self._query.exception()

    def table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> StoredTable:
        """Return a table stored under the job's folder."""
        return StoredTable(self.spark, (self.folder / name).path, schema, partition_by)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.caches_batches:
            self.process(batch_df, batch_id)
            return
        with cached(batch_df):
            # count() evaluates every partition, which stateful operators need to commit their state.
            n_rows = batch_df.count()
            log.info("%s, batch %d: %d rows", type(self).__name__, batch_id, n_rows)
            if n_rows:
                self.process(batch_df, batch_id)


class AppendJob(StreamJob):
    """A job whose output is a single append-only table defined by `schema`."""

    schema: str
    caches_batches = False

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.output = self.table("output", self.schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self.output.read()


class AggregateJob(StreamJob):
    """A streaming aggregation in update mode, where each batch contains the changed groups.

    Tasks pre-aggregate their rows and there are few groups, so a few state partitions are enough.
    Each state partition writes one file per batch.
    """

    output_mode = "update"

    def query_settings(self) -> dict[str, str]:
        n_partitions = self.spark.conf.get(
            STATE_PARTITIONS_SETTING, _DEFAULT_STATE_PARTITIONS
        )
        return {"spark.sql.shuffle.partitions": n_partitions}


def _await_sources(query: StreamingQuery) -> None:
    """Wait for sources to initialize, as they read the session config after the query starts."""
    deadline = time.monotonic() + _SOURCE_INIT_TIMEOUT_SECONDS
    while (
        query.status["message"].startswith("Initializing")
        and time.monotonic() < deadline
    ):
        time.sleep(0.01)


def bind_outputs_to_checkpoint(checkpoint: Folder, *outputs: Folder) -> None:
    """Bind outputs to a checkpoint, since batch IDs are only meaningful within one checkpoint."""
    job_id = checkpoint.settle_note(_JOB_ID_FILE, uuid.uuid4().hex)
    for output in outputs:
        if output.settle_note(_JOB_ID_FILE, job_id) != job_id:
            raise CheckpointMismatchError(
                f"{output.path} was not written with the progress in {checkpoint.path}. "
                "Restore the original progress, or write to a new location."
            )


def use_small_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits shuffle partitions and disables adaptive execution."""
    n_tasks = min(spark.sparkContext.defaultParallelism, _SMALL_BATCH_TASKS)
    return settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(n_tasks),
        },
    )


def with_batch_no(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_no` column, avoiding an inlined literal so batches reuse generated code."""
    return df.selectExpr("*", f"explode(array({batch_id}L)) AS batch_no")


def get_max_ingest_micros(messages: DataFrame) -> int | None:
    """Return a batch's maximum `ingest_ts` in microseconds since the Unix epoch."""
    return messages.agg(F.unix_micros(F.max("ingest_ts"))).first()[0]


def get_max_ingest_ts(messages: DataFrame) -> Column:
    """Return a batch's maximum `ingest_ts` as a literal, the reference time for state expiry."""
    return F.timestamp_micros(F.lit(get_max_ingest_micros(messages)))
