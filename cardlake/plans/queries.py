"""Queries that run the end-to-end pipelines on the tables in a data directory."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.frames import format_output
from cardlake.plans.user_pages import build_pseudo_user_pages
from cardlake.session import generate_unique_name, create_workspace
from cardlake.sources.replay import DECODE_ROWS_PER_TASK
from cardlake.sources.stored import StoredTable
from cardlake.sources.tables import read_export_transactions, stream_table, replay_table
from cardlake.sources.topics import MAX_PER_BATCH

log = logging.getLogger(__name__)


def pseudo_user_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the risk ranking, runs and monthly trend of the export's pseudo-users."""
    pages = StoredTable(spark, create_workspace(spark), partition_by="page")
    pages.replace(build_pseudo_user_pages(read_export_transactions(spark, data_dir)))
    return pages.read()
