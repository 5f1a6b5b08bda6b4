"""Per-user fraud risk, spending patterns and transaction runs. Rows without a user are excluded."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import (
    count_distinct_non_empty,
    fraud_aggregates,
    fraud_rate,
    if_fraud,
    n_fraud,
    n_tx,
    total,
    totals,
)
from cardlake.functions.transactions import error_flag
from cardlake.functions.values import null_if_empty, known
from cardlake.operators import runs
from cardlake.operators.curate import filter_with_event_time
from cardlake.operators.dedup import deduplicate_keys, deduplicate_transactions
from cardlake.operators.frames import top_n_rows
from cardlake.operators.joins import broadcast_if_small
from cardlake.operators.ordered import (
    exact_quantile,
    running_sum,
    with_running_aggregates,
)
from cardlake.schemas import TRANSACTION_KEY
from cardlake.session import materialize


def risky_users(tx: DataFrame, min_tx: int = 5, n: int = 20) -> DataFrame:
    """Return the top `n` users by fraud rate, with each user's count of cards with fraud."""
    user_stats = (
        tx.filter(known("user_id"))
        .groupBy("user_id")
        .agg(
            *fraud_aggregates(),
            count_distinct_non_empty(if_fraud("card_id")).alias("n_cards_hit"),
        )
        .filter(F.col("n_tx") >= min_tx)
    )
    return top_n_rows(user_stats, n, F.desc("fraud_rate"), "user_id")


def consecutive_transactions(
    tx: DataFrame, max_gap: timedelta = runs.MAX_GAP, min_length: int = runs.MIN_LENGTH
) -> DataFrame:
    """Find per-user runs of at least `min_length` distinct transactions with gaps up to `max_gap`."""
    return _sessionize_transactions(tx, max_gap).filter(F.col("n_tx") >= min_length)


def suspicious_users(
    tx: DataFrame, max_gap: timedelta = runs.MAX_GAP, min_length: int = runs.MIN_LENGTH
) -> DataFrame:
    """Rank users with at least one run, and count their fraud inside and outside of runs."""
    is_run = F.col("n_tx") >= min_length
    longest_first = F.struct((-F.col("n_tx")).alias("size"), "first_ts")
    user_stats = materialize(
        _sessionize_transactions(tx, max_gap)
        .groupBy("user_id")
        .agg(
            F.count_if(is_run).alias("n_runs"),
            F.max("n_tx").alias("longest_run"),
            F.min(longest_first)["first_ts"].alias("longest_start"),
            (total(F.when(is_run, F.col("n_tx"))) / F.sum("n_tx")).alias("run_share"),
            total(F.when(is_run, F.col("n_fraud"))).alias("fraud_inside"),
            total(F.when(~is_run, F.col("n_fraud"))).alias("fraud_outside"),
        )
        .filter(F.col("n_runs") > 0)
    )
    sort_keys = [-F.col("longest_run"), -F.col("n_runs"), "user_id"]
    ranked = with_running_aggregates(
        user_stats, [], sort_keys, rank_no=running_sum(F.lit(1))
    )
    return ranked.select("user_id", "rank_no", *user_stats.columns[1:])


def unusual_amounts(
    tx: DataFrame, min_history: int = 10, min_z: float = 3.0
) -> DataFrame:
    """Find purchases more than `min_z` standard deviations above the user's prior mean.

    Running statistics use per-minute aggregates, which limits each window partition to one row
    per minute even for high-volume users. Only minutes whose largest purchase is an outlier are
    joined back to the transactions.
    """
    purchases = filter_with_event_time(tx).filter(
        known("user_id") & (F.col("amount_usd") > 0)
    )
    cents = (F.col("amount_usd") * 100).cast("decimal(18,0)")
    minute_stats = (
        deduplicate_keys(purchases)
        .groupBy("user_id", "event_ts")
        .agg(
            F.count("*").alias("n"),
            F.max(cents).alias("largest"),
            F.sum(cents).alias("cents"),
            F.try_sum(cents * cents).alias("squares"),
            F.sum(F.pow(cents, 2)).alias("rough_squares"),
        )
    )
    prior_window = (
        Window.partitionBy("user_id")
        .orderBy("event_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_stats = minute_stats.select(
        "user_id",
        "event_ts",
        "largest",
        F.sum("n").over(prior_window).alias("n_prior"),
        F.sum("cents").over(prior_window).alias("prior_cents"),
        F.try_sum("squares").over(prior_window).alias("squares"),
        F.sum("rough_squares").over(prior_window).alias("rough_squares"),
    )

    def z_score(amount: Column) -> Column:
        scaled_deviation = amount * F.col("n_prior") - F.col("prior_cents")
        return F.try_divide(scaled_deviation.cast("double"), F.sqrt("spread"))

    outlier_minutes = (
        prior_stats.withColumn("spread", _scaled_variance())
        .filter((F.col("n_prior") >= min_history) & (z_score(F.col("largest")) > min_z))
        .select("user_id", "event_ts", "n_prior", "prior_cents", "spread")
    )
    metric_columns = ("n_prior", "prior_mean", "z_score")
    prior_mean = F.col("prior_cents").cast("double") / (100 * F.col("n_prior"))
    return (
        purchases.join(broadcast_if_small(outlier_minutes), ["user_id", "event_ts"])
        .withColumns({"prior_mean": prior_mean, "z_score": z_score(cents)})
        .filter(F.col("z_score") > min_z)
        .groupBy(*TRANSACTION_KEY, *metric_columns)
        .agg(F.max("is_fraud").alias("is_fraud"))
        .select(*TRANSACTION_KEY, "is_fraud", *metric_columns)
    )


def user_profiles(tx: DataFrame) -> DataFrame:
    """Build a spending profile per user, flagging error and fraud rates above the overall rates."""
    columns = (
        "user_id",
        "card_id",
        "merchant_name",
        "amount_usd",
        "errors",
        "is_fraud",
    )
    deduplicated_tx = materialize(
        deduplicate_transactions(tx.filter(known("user_id")), *columns)
        .withColumns(
            {"merchant_name": null_if_empty("merchant_name"), "is_error": error_flag()}
        )
        .drop("errors")
    )
    most_frequent_first = F.struct((-F.col("n_tx")).alias("size"), "merchant_name")
    user_stats = (
        deduplicated_tx.groupBy("user_id", "merchant_name")
        .agg(
            n_tx(),
            n_fraud(),
            F.sum("is_error").alias("n_errors"),
            total("amount_usd").alias("total_usd"),
        )
        .groupBy("user_id")
        .agg(
            *totals("n_tx", "n_fraud", "n_errors", "total_usd"),
            F.count("merchant_name").alias("n_merchants"),
            F.min(F.when(known("merchant_name"), most_frequent_first)).alias(
                "favourite"
            ),
        )
        .select(
            "*", fraud_rate(), (F.col("n_errors") / F.col("n_tx")).alias("error_rate")
        )
    )
    card_counts = deduplicated_tx.groupBy("user_id").agg(
        count_distinct_non_empty("card_id").alias("n_cards")
    )
    medians = exact_quantile(deduplicated_tx, ["user_id"], "amount_usd", Fraction(1, 2))
    overall_error_rate, overall_fraud_rate = deduplicated_tx.agg(
        F.avg("is_error"), F.avg("is_fraud")
    ).first()
    return (
        user_stats.join(card_counts, "user_id")
        .join(medians, "user_id", "left")
        .select(
            "user_id",
            "n_tx",
            "n_cards",
            "n_merchants",
            F.col("favourite.merchant_name").alias("top_merchant"),
            "total_usd",
            F.col("amount_usd").alias("median_usd"),
            "error_rate",
            "fraud_rate",
            (F.col("error_rate") > F.lit(overall_error_rate)).alias("high_errors"),
            (F.col("fraud_rate") > F.lit(overall_fraud_rate)).alias("high_fraud"),
        )
    )


def _sessionize_transactions(tx: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize each user's transactions into runs, including single-transaction runs."""
    deduplicated_tx = deduplicate_keys(
        filter_with_event_time(tx).filter(known("user_id"))
    )
    return runs.merge_partial_runs(runs.to_partial_runs(deduplicated_tx), max_gap)


def _scaled_variance() -> Column:
    """Return the variance of prior purchases multiplied by `n_prior` squared.

    Uses exact decimal arithmetic where 38 digits suffice, and floating point otherwise.
    """
    n, cents = F.col("n_prior"), F.col("prior_cents")
    approx_scaled_squares = n * F.col("rough_squares")
    exact_scaled_variance = F.try_subtract(
        F.try_multiply(n, "squares"), F.try_multiply(cents, cents)
    )
    return F.when(
        approx_scaled_squares < 9e37, exact_scaled_variance.cast("double")
    ).otherwise(F.greatest(approx_scaled_squares - F.pow(cents, 2), F.lit(0.0)))
