"""Fraud rates, fraud losses, and their trends over time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import (
    count_distinct_non_empty,
    fraud_aggregates,
    fraud_rate,
    if_fraud,
    is_fraud,
    n_fraud,
    n_tx,
    total,
    totals,
)
from cardlake.functions.times import is_within_interval
from cardlake.functions.transactions import error_types
from cardlake.functions.values import known
from cardlake.operators.curate import filter_with_event_time
from cardlake.operators.dedup import deduplicate_keys, deduplicate_transactions
from cardlake.operators.joins import broadcast_if_small
from cardlake.schemas import CARD_KEY

GRAINS = ("day", "month", "year")
REFUND_PERIOD = timedelta(days=30)


def fraud_by_hour(tx: DataFrame) -> DataFrame:
    """Compute the fraud rate per hour of day and its `lift` over the overall rate."""
    hourly_stats = (
        filter_with_event_time(tx)
        .groupBy(F.hour("event_ts").alias("hour_of_day"))
        .agg(*fraud_aggregates())
    )
    global_window = Window.partitionBy()
    overall_rate = F.sum("n_fraud").over(global_window) / F.sum("n_tx").over(
        global_window
    )
    return hourly_stats.withColumn("lift", F.try_divide("fraud_rate", overall_rate))


def fraud_trend(
    tx: DataFrame, grains: Sequence[str] = GRAINS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the fraud rate, fraud loss and rate change per calendar period.

    The rate change is relative to the previous non-empty period. All grains are rolled up from
    one daily aggregate. `by` adds grouping columns, with a separate trend for each group.
    """
    daily_stats = (
        filter_with_event_time(tx)
        .groupBy(*by, "event_day")
        .agg(n_tx(), n_fraud(), total(if_fraud("amount_vnd")).alias("fraud_vnd"))
    )
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.date_trunc(grain, "event_day").cast("date").alias("period_start"),
        )
        for grain in grains
    ]
    previous_rate = F.lag("fraud_rate").over(
        Window.partitionBy(*by, "grain").orderBy("period_start")
    )
    return (
        daily_stats.select("*", F.inline(F.array(*period_structs)))
        .groupBy(*by, "grain", "period_start")
        .agg(*totals("n_tx", "n_fraud", "fraud_vnd"))
        .select(
            *by, "grain", "period_start", "n_tx", "n_fraud", fraud_rate(), "fraud_vnd"
        )
        .withColumn("rate_change", F.col("fraud_rate") - previous_rate)
    )


def fraud_loss(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate fraud losses by month, with an `undated` bucket and an `all` grand total.

    `by` adds grouping columns, with separate totals for each group.
    """
    monthly_stats = tx.groupBy(*by, F.trunc("event_day", "month").alias("month")).agg(
        n_fraud(),
        F.count(if_fraud("amount_usd")).alias("n_amounts"),
        total("amount_usd").alias("total_usd"),
        total(if_fraud("amount_usd")).alias("fraud_usd"),
        total(if_fraud("amount_vnd")).alias("fraud_vnd"),
        F.max(if_fraud("amount_usd")).alias("max_fraud_usd"),
    )
    overall_stats = monthly_stats.groupBy(*by).agg(
        F.lit("all").alias("period_text"),
        *totals("n_fraud", "n_amounts", "total_usd", "fraud_usd", "fraud_vnd"),
        F.max("max_fraud_usd").alias("max_fraud_usd"),
    )
    month_text = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("undated"))
    period_stats = overall_stats.unionByName(
        monthly_stats.withColumn("period_text", month_text).drop("month")
    )
    loss = F.col("fraud_usd").cast("double")
    return period_stats.select(
        *by,
        "period_text",
        "n_fraud",
        "fraud_usd",
        "fraud_vnd",
        F.try_divide(loss, "n_amounts").alias("mean_fraud_usd"),
        "max_fraud_usd",
        F.try_divide(loss, F.col("total_usd").cast("double")).alias("loss_share"),
    )


def fraud_by_category_and_chip(tx: DataFrame) -> DataFrame:
    """Deduplicate and aggregate fraud by merchant category and card entry mode, with subtotals."""
    breakdown = F.get(
        F.lit(["both", "mcc", "chip", "all"]), F.grouping_id().cast("int")
    )
    return (
        deduplicate_transactions(tx, "mcc", "use_chip", "amount_usd", "is_fraud")
        .cube("mcc", "use_chip")
        .agg(
            breakdown.alias("breakdown"),
            *fraud_aggregates(),
            total(if_fraud("amount_usd")).alias("fraud_usd"),
        )
        .select(
            "breakdown", "mcc", "use_chip", "n_tx", "n_fraud", "fraud_rate", "fraud_usd"
        )
    )


def fraud_by_error_type(tx: DataFrame) -> DataFrame:
    """Deduplicate and aggregate fraud by terminal error type, where null means no error."""
    return (
        deduplicate_transactions(tx, "errors", "user_id", "is_fraud")
        .select(
            F.explode_outer(error_types()).alias("error_type"), "user_id", "is_fraud"
        )
        .groupBy("error_type")
        .agg(count_distinct_non_empty("user_id").alias("n_users"), *fraud_aggregates())
    )


def fraud_loss_after_refunds(
    tx: DataFrame, period: timedelta = REFUND_PERIOD
) -> DataFrame:
    """Compute gross, refunded and net fraud losses per merchant.

    A refund matches the latest purchase within `period` with the same amount, card and merchant;
    timestamp ties go to a fraudulent purchase. Instead of joining refunds to purchases, a window
    checks whether each minute with purchases has a refund before the next such minute. Only
    transactions with the same card, merchant and absolute amount as a fraudulent purchase are
    considered.
    """
    amount = F.col("amount_usd")
    match_keys = [*CARD_KEY, "merchant_name", "size"]
    keyed_tx = tx.filter(known(*CARD_KEY, "merchant_name")).withColumn(
        "size", F.abs(amount)
    )
    fraud_keys = broadcast_if_small(
        keyed_tx.filter(is_fraud() & (amount > 0)).select(match_keys).distinct()
    )
    candidate_tx = deduplicate_keys(
        filter_with_event_time(keyed_tx.join(fraud_keys, match_keys, "semi"))
    )
    minute_stats = candidate_tx.groupBy(
        *CARD_KEY, "merchant_name", F.abs(amount).alias("size"), "event_ts"
    ).agg(
        F.count_if((amount > 0) & is_fraud()).alias("n_fraud"),
        F.max(F.when(amount > 0, F.col("event_ts"))).alias("purchased_at"),
        F.max(F.when(amount < 0, F.col("event_ts"))).alias("refunded_at"),
    )

    descending_window = Window.partitionBy(*match_keys).orderBy(F.desc("event_ts"))
    next_refund = F.min("refunded_at").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_purchase = F.min("purchased_at").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_refunded = is_within_interval("event_ts", next_refund, period) & F.coalesce(
        next_refund < next_purchase, F.lit(True)
    )
    return (
        minute_stats.withColumn("refunded", is_refunded)
        .filter(F.col("n_fraud") > 0)
        .groupBy("merchant_name")
        .agg(
            *totals("n_fraud"),
            total(F.col("size") * F.col("n_fraud")).alias("gross_usd"),
            F.count_if("refunded").alias("n_refunded"),
            total(F.when(F.col("refunded"), F.col("size"))).alias("refunded_usd"),
        )
        .withColumn("net_usd", F.col("gross_usd") - F.col("refunded_usd"))
    )
