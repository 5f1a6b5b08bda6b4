"""Queries that run the exchange rate jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.decode import decode_rates
from cardlake.operators.frames import format_output
from cardlake.rates import history
from cardlake.session import create_workspace
from cardlake.sources import tables
from cardlake.sources.stored import StoredTable
from cardlake.sources.topics import BULK_MESSAGES_PER_FILE, FolderTopic


def rate_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of rate validity periods."""
    periods = StoredTable(spark, create_workspace(spark))
    periods.replace(
        history.build_validity_periods(tables.read_archived_rates(spark, data_dir))
    )
    return format_output(periods.read())


def daily_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily open, high, low and close rates for each currency."""
    return format_output(
        history.daily_summary(tables.read_archived_rates(spark, data_dir))
    )


def suspect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier USD rates and the pricing error they would cause in stored transactions."""
    rates = tables.read_archived_rates(spark, data_dir)
    return format_output(
        history.find_suspect_rates(
            rates, tables.read_lake_transactions(spark, data_dir)
        )
    )


def _read_rate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_for_parsing(spark, data_dir, "rate_polls")
