"""Queries that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.frames import format_output
from cardlake.quality import audits, screening
from cardlake.session import create_workspace
from cardlake.sources.tables import read_lake_transactions, read_for_parsing, read_table


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all topic messages into raw fields, writing invalid ones to separate partitions."""
    messages = read_for_parsing(spark, data_dir, "tx_messages")
    return (
        screening.write_decoded_messages(messages, create_workspace(spark))
        .read()
        .drop("payload")
    )


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each row of the export, and report the rejection reasons."""
    export = read_table(spark, data_dir, "card_transactions")
    return screening.validate_export(export, create_workspace(spark))


def reconcile_export_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that were lost, added or resent between the export and the topic."""
    export = read_table(spark, data_dir, "card_transactions")
    return format_output(
        audits.reconcile(export, read_for_parsing(spark, data_dir, "tx_messages"))
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's ingestion delays per arrival day."""
    return audits.audit_late_arrivals(read_for_parsing(spark, data_dir, "tx_messages"))


def audit_lake_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates and exchange rate usage for each batch in the lake."""
    return audits.audit_batches(read_lake_transactions(spark, data_dir))
