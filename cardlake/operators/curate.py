"""Parse raw transaction strings into typed columns. Curation never rejects a row."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import transactions
from cardlake.operators.frames import where_computed
from cardlake.schemas import LAKE_FIELDS, TRANSACTION_KEY


def curate(raw: DataFrame) -> DataFrame:
    """Add `amount_usd` and the columns from `with_event_columns` to raw transactions."""
    return with_event_columns(raw.withColumn("amount_usd", transactions.usd_amount()))


def with_event_columns(tx: DataFrame) -> DataFrame:
    """Add `date_text`, `is_fraud`, `event_ts` and `event_day`."""
    derived_cols = {
        "date_text": transactions.date_text(),
        "is_fraud": transactions.fraud_flag(),
        "event_ts": transactions.event_time(),
    }
    return tx.withColumns(derived_cols).withColumn(
        "event_day", F.col("event_ts").cast("date")
    )


def filter_with_event_time(tx: DataFrame) -> DataFrame:
    """Return the transactions with a non-null event time."""
    return where_computed(tx, F.col("event_ts").isNotNull())


def preview_transactions(priced_tx: DataFrame, n: int = 5) -> DataFrame:
    """Return the first `n` priced transactions in key order, as a preview of the output."""
    return priced_tx.selectExpr(*LAKE_FIELDS).orderBy(*_key_order()).limit(n)


@cache
def _key_order() -> tuple[Column, ...]:
    return tuple(map(F.asc_nulls_last, dict.fromkeys([*TRANSACTION_KEY, *LAKE_FIELDS])))
