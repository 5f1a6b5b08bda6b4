"""Kafka and file-based message topics. Both use the columns of `MESSAGE_SCHEMA`."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.schemas import MESSAGE_SCHEMA
from cardlake.sources.folders import BatchFolder, Folder

# Small batches keep latency low for live jobs; large files and batches suit backlog processing.
MAX_PER_BATCH = 10_000
BULK_MESSAGES_PER_FILE = 2_000_000
BULK_MAX_PER_BATCH = 2000 * BULK_MESSAGES_PER_FILE

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """Interface for reading and publishing messages."""

    spark: SparkSession

    # Directories that a publishing job needs exclusive access to.
    folders: tuple[Folder, ...]

    def stream(self, max_per_batch: int = MAX_PER_BATCH) -> DataFrame:
        """Stream the topic from its earliest message."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def publish(self, messages: DataFrame, batch_no: int) -> None:
        """Publish one batch of messages."""


class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package.

    `options` are passed to the connector, for example `minPartitions` or `kafka.security.protocol`.
    Publishing has at-least-once semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.folders = ()
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def source_options(self, max_per_batch: int | None = None) -> dict[str, str]:
        """Return the Kafka connector options for reading."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(max_per_batch)} if max_per_batch else {}
        )
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return {**defaults, **rate_limit, **self._options}

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka connector options for writing."""
        return {"topic": self.name, "kafka.acks": "all", **self._options}

    def stream(self, max_per_batch: int = MAX_PER_BATCH) -> DataFrame:
        """Stream the topic from its earliest message."""
        options = self.source_options(max_per_batch)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka(self.spark.read.load(format="kafka", **self.source_options()))

    def publish(self, messages: DataFrame, batch_no: int) -> None:
        """Publish messages. The broker assigns their offsets and arrival timestamps."""
        to_kafka(messages).write.save(format="kafka", **self.sink_options())


class FolderTopic:
    """A Parquet-backed topic with exactly-once publishing, for use without a broker.

    Micro-batches consist of whole files, so `max_per_batch` must be at least `messages_per_file`,
    which is fixed when the topic is first opened.
    """

    def __init__(
        self, spark: SparkSession, path: str, messages_per_file: int = MAX_PER_BATCH
    ):
        self.spark = spark
        self.folder = BatchFolder(spark, path)
        self.folders = (self.folder,)
        self.messages_per_file = self.folder.settle_note(
            "_messages_per_file", messages_per_file
        )

    def stream(self, max_per_batch: int = MAX_PER_BATCH) -> DataFrame:
        """Stream the topic from its earliest message."""
        if max_per_batch < self.messages_per_file:
            raise ValueError(
                f"Batches of {max_per_batch} are smaller than this topic's files, "
                f"which hold up to {self.messages_per_file} messages."
            )
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .option("maxFilesPerTrigger", max_per_batch // self.messages_per_file)
            .parquet(self.folder.path)
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder.path)

    def publish(self, messages: DataFrame, batch_no: int) -> None:
        """Publish a batch idempotently: repeating a `batch_no` is a no-op."""
        writer = messages.write.option("maxRecordsPerFile", self.messages_per_file)
        self.folder.add_batch(batch_no, writer.parquet)


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a Kafka topic for `kafka://servers/name`, or a file-based topic for any other path."""
    if location.startswith(_KAFKA_SCHEME):
        servers, name = location.removeprefix(_KAFKA_SCHEME).split("/")
        return KafkaTopic(spark, servers, name)
    return FolderTopic(spark, location)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("headers").cast("array<struct<key:string,value:string>>"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    columns = [F.col("msg_key").alias("key"), F.col("payload").alias("value")]
    if "headers" in messages.columns:
        columns.append(F.col("headers").cast("array<struct<key:string,value:binary>>"))
    return messages.select(*columns)
