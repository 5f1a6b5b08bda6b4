"""Named queries that run the lake jobs on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.measures import total
from cardlake.functions.times import Period
from cardlake.lake import maintenance, overviews
from cardlake.operators.frames import format_output, create_small_dataframe
from cardlake.schemas import TRANSACTION_KEY
from cardlake.session import materialize, generate_unique_name, create_workspace
from cardlake.sources.tables import (
    read_archived_rates,
    read_lake_transactions,
    read_table,
)

_LOCATION_COLUMNS = ("merchant_city", "merchant_state", "zip")


def backfill_export_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the export at historical rates, running twice to demonstrate idempotency."""
    export_df = read_table(spark, data_dir, "card_transactions")
    rates_df = materialize(read_archived_rates(spark, data_dir))
    lake = maintenance.get_typed_lake(spark, create_workspace(spark))
    maintenance.backfill(export_df, rates_df, lake)
    maintenance.backfill(export_df, rates_df, lake)
    value_cols = (
        "fraud_label",
        "is_fraud",
        "exchange_rate",
        "rate_offset",
        "amount_vnd",
    )
    return format_output(
        lake.read(), *TRANSACTION_KEY, "event_ts", *_LOCATION_COLUMNS, *value_cols
    )


def deduplicate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the lake, returning the remaining rows with their occurrence counts."""
    lake = maintenance.get_typed_lake(spark, create_workspace(spark))
    lake.fill(read_lake_transactions(spark, data_dir))
    maintenance.deduplicate(lake)
    value_cols = ("fraud_label", "exchange_rate", "n_copies", "n_batches")
    return format_output(lake.read(), *TRANSACTION_KEY, *_LOCATION_COLUMNS, *value_cols)


def restate_lake_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the lake at historical rates, and report each day's correction."""
    lake = maintenance.get_typed_lake(spark, create_workspace(spark))
    maintenance.restate(
        read_lake_transactions(spark, data_dir),
        read_archived_rates(spark, data_dir),
        lake,
    )
    return format_output(overviews.summarize_restatement(lake))
