"""Queries that round-trip a full table through an individual source or sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.decode import decode_transactions, encode_transactions
from cardlake.operators.frames import format_output
from cardlake.schemas import LAKE_FIELDS, LAKE_PARTITION_COLUMNS, RAW_FIELDS
from cardlake.session import generate_unique_name, create_workspace
from cardlake.sources.tables import read_lake_transactions, read_table
from cardlake.sources.topics import BULK_MESSAGES_PER_FILE, FolderTopic


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export as one JSON message per row, and decode the published messages."""
    export = read_table(spark, data_dir, "card_transactions")
    topic = FolderTopic(spark, create_workspace(spark), BULK_MESSAGES_PER_FILE)
    topic.publish(
        encode_transactions(export, F.lit(0), "row_id", F.current_timestamp()), 0
    )
    return decode_transactions(topic.read()).selectExpr(
        "log_offset AS row_id", *RAW_FIELDS
    )
