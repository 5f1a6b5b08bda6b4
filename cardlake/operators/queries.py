"""Queries that run a single cleaning or pricing step on a full table to inspect its output.

Field-level queries return the raw text alongside the derived value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import transactions
from cardlake.operators import decode, pricing
from cardlake.operators.curate import preview_transactions
from cardlake.operators.dedup import deduplicate_transactions
from cardlake.operators.frames import format_output
from cardlake.schemas import DEFAULT_RATE, LAKE_FIELDS, RAW_FIELDS
from cardlake.sources.tables import (
    read_archived_rates,
    read_export_transactions,
    read_table,
)

_DATE_COLUMNS = ("year_text", "month_text", "day_text")
_PRICED_COLUMNS = ("row_id", "amount_usd", "exchange_rate", "amount_vnd")


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each amount as signed USD, or null if it is malformed."""
    return _select_derived_columns(
        spark, data_dir, "amount_text", amount_usd=transactions.usd_amount()
    )


def absolute_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute amount of each purchase or refund."""
    return _select_derived_columns(
        spark, data_dir, "amount_text", amount_abs=F.abs(transactions.usd_amount())
    )


def transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each date as the day/month/year string stored in the lake."""
    return _select_derived_columns(
        spark, data_dir, *_DATE_COLUMNS, date_text=transactions.date_text()
    )


def transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date and time as a timestamp, or null if it is invalid."""
    return _select_derived_columns(
        spark, data_dir, *_DATE_COLUMNS, "time_text", event_ts=transactions.event_time()
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from each transaction time."""
    return _select_derived_columns(
        spark, data_dir, "time_text", hour_of_day=transactions.hour_of_day()
    )


def fraud_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each fraud label to a 0/1 flag."""
    return _select_derived_columns(
        spark, data_dir, "fraud_label", is_fraud=transactions.fraud_flag()
    )


def error_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 flag for whether each transaction had a payment terminal error."""
    return _select_derived_columns(
        spark, data_dir, "errors", is_error=transactions.error_flag()
    )


def chip_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 flag for whether each transaction used the card's chip."""
    return _select_derived_columns(
        spark, data_dir, "use_chip", chip=transactions.chip_flag()
    )


def curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the export onto the lake schema, before pricing."""
    tx = read_export_transactions(spark, data_dir)
    return format_output(
        tx, "row_id", *[name for name in LAKE_FIELDS if name in tx.columns]
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transactions in the export."""
    fields = [name for name in RAW_FIELDS if name != "amount_text"]
    tx = read_export_transactions(spark, data_dir).select(
        *fields, "date_text", "amount_usd", "is_fraud"
    )
    return format_output(deduplicate_transactions(tx))


def decode_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all rate messages, including invalid ones."""
    decoded = decode.decode_rates(read_table(spark, data_dir, "rate_messages"))
    return format_output(
        decoded, "log_offset", "currency", "rate", "quoted_at", "defaulted"
    )


def valid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate messages with a positive rate."""
    return format_output(read_archived_rates(spark, data_dir))


def convert_currency(
    spark: SparkSession, data_dir: str, rate: int = DEFAULT_RATE
) -> DataFrame:
    """Convert the export to VND at a fixed rate."""
    return format_output(
        pricing.convert_currency(read_export_transactions(spark, data_dir), rate),
        *_PRICED_COLUMNS
    )


def enrich_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export to VND at the latest rate."""
    return format_output(
        _price_export_at_latest_rate(spark, data_dir), *_PRICED_COLUMNS
    )


def enrich_asof_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export to VND at the rate as of each transaction's event time."""
    tx = read_export_transactions(spark, data_dir)
    priced = pricing.price_at_historical_rate(tx, read_archived_rates(spark, data_dir))
    return format_output(priced, *_PRICED_COLUMNS, "event_ts", "rate_offset")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five rows of the priced export, as logged for a batch during ingestion."""
    return format_output(
        preview_transactions(_price_export_at_latest_rate(spark, data_dir))
    )


def _select_derived_columns(
    spark: SparkSession, data_dir: str, *fields: str, **derived: Column
) -> DataFrame:
    export = read_table(spark, data_dir, "card_transactions")
    return format_output(export.select("row_id", *fields).withColumns(derived))


def _price_export_at_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_export_transactions(spark, data_dir)
    return pricing.price_at_latest_rate(tx, read_archived_rates(spark, data_dir))
