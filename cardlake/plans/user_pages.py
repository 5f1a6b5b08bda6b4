"""Dashboard user pages, aggregated by pseudo-user (account segment) instead of by account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.measures import fraud_rate
from cardlake.functions.values import known
from cardlake.models.accounts import segment_accounts
from cardlake.operators.pricing import convert_currency
from cardlake.reports.fraud import fraud_trend
from cardlake.reports.users import consecutive_transactions, risky_users
from cardlake.schemas import DEFAULT_RATE, TRANSACTION_KEY
from cardlake.session import materialize


def with_pseudo_users(tx: DataFrame) -> DataFrame:
    """Replace `user_id` with `<account>/<segment>`, dropping rows where it is missing.

    Payments without a valid amount or hour have no segment and map to `<account>/unassigned`.
    """
    segment = F.coalesce(F.col("segment").cast("string"), F.lit("unassigned"))
    segments = segment_accounts(tx).select("row_id", "segment")
    segmented = tx.filter(known("user_id")).join(segments, "row_id", "left")
    return segmented.withColumn("user_id", F.concat_ws("/", "user_id", segment)).drop(
        "segment"
    )


def build_pseudo_user_pages(tx: DataFrame) -> DataFrame:
    """Build three dashboard pages in one DataFrame, identified by the `page` column.

    `risk` ranks the twenty riskiest pseudo-users by `rank_no`. `runs` lists every pseudo-user's
    runs of consecutive transactions, from `period_start` to `period_end`. `trend` lists their
    monthly fraud rates, with the `rate_change` from the previous period.
    """
    required_columns = (*TRANSACTION_KEY, "event_ts", "event_day", "is_fraud")
    tx = materialize(with_pseudo_users(tx).select(*required_columns))
    risk = risky_users(tx).withColumn("page", F.lit("risk"))
    runs = (
        consecutive_transactions(tx)
        .withColumnsRenamed({"first_ts": "period_start", "last_ts": "period_end"})
        .select("*", fraud_rate(), F.lit("runs").alias("page"))
    )
    monthly_trend = fraud_trend(
        convert_currency(tx, DEFAULT_RATE), ["month"], by=["user_id"]
    )
    trend = monthly_trend.withColumn("page", F.lit("trend"))
    pages = risk.unionByName(runs, allowMissingColumns=True)
    return pages.unionByName(trend, allowMissingColumns=True).select(
        "page",
        F.col("user_id").alias("pseudo_user"),
        "rank_no",
        "period_start",
        "period_end",
        "n_tx",
        "n_fraud",
        "fraud_rate",
        "rate_change",
    )
