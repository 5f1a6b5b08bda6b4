"""History of valid rates, ordered by quote time so that late messages apply retroactively."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import n_tx, total
from cardlake.operators.curate import filter_with_event_time
from cardlake.operators.frames import forward_fill_days
from cardlake.operators.ordered import exact_quantile, collapse_streaks
from cardlake.operators.pricing import price_at_historical_rate, filter_usd_rates
from cardlake.session import materialize


def build_validity_periods(rates: DataFrame) -> DataFrame:
    """Build each rate's validity period, from `valid_from` (inclusive) to `valid_to` (exclusive).

    `valid_to` is null for the current rate. Quotes with the same timestamp are deduplicated by
    highest log offset, and consecutive quotes with the same rate are merged into one period.
    """
    quotes = (
        _drop_incomplete_quotes(rates)
        .groupBy("currency", "quoted_at")
        .agg(F.max_by("rate", "log_offset").alias("rate"))
    )
    return collapse_streaks(quotes, ["currency"], ["quoted_at"], "rate").select(
        "currency",
        F.col("first_row.quoted_at").alias("valid_from"),
        F.col("row_after.quoted_at").alias("valid_to"),
        F.col("first_row.rate").alias("rate"),
        F.col("n_rows").alias("n_quotes"),
    )


def daily_summary(rates: DataFrame) -> DataFrame:
    """Compute daily OHLC rates per currency, forward-filling the close on days without quotes."""
    quote = F.struct("quoted_at", "log_offset", "rate")
    ohlc = {
        "open_rate": F.min(quote)["rate"],
        "high_rate": F.max("rate"),
        "low_rate": F.min("rate"),
        "close_rate": F.max(quote)["rate"],
    }
    daily_rates = (
        _drop_incomplete_quotes(rates)
        .groupBy("currency", F.to_date("quoted_at").alias("rate_day"))
        .agg(
            F.count("*").alias("n_quotes"),
            *[price.alias(name) for name, price in ohlc.items()],
        )
    )
    is_filled = F.col("is_filled")
    close = F.col("close_rate")
    previous_close = F.lag(close).over(
        Window.partitionBy("currency").orderBy("rate_day")
    )
    return forward_fill_days(daily_rates, ["currency"], "rate_day").select(
        "currency",
        "rate_day",
        F.when(is_filled, 0).otherwise(F.col("n_quotes")).alias("n_quotes"),
        *[F.when(is_filled, close).otherwise(F.col(name)).alias(name) for name in ohlc],
        (close - previous_close).alias("close_change"),
    )


def find_suspect_rates(
    rates: DataFrame, tx: DataFrame, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Find USD rates whose relative deviation from the weekly median exceeds `tolerance`.

    `n_tx` counts the transactions whose historical rate comes from that message, and `error_vnd`
    is the resulting pricing error. Transactions are pre-aggregated per minute before the rate join.
    """
    week_start = F.trunc("quoted_at", "week")
    quotes = materialize(
        _drop_incomplete_quotes(filter_usd_rates(rates)).withColumn("week", week_start)
    )
    medians = exact_quantile(quotes, ["week"], "rate", Fraction(1, 2))
    deviation = F.col("rate") - F.col("week_median")
    outliers = quotes.join(
        medians.withColumnRenamed("rate", "week_median"), "week"
    ).filter(F.abs(deviation) > F.col("week_median") * F.lit(tolerance))

    minute_totals = (
        filter_with_event_time(tx)
        .groupBy("event_ts")
        .agg(n_tx(), total("amount_usd").alias("amount_usd"))
    )
    rate_usage = (
        price_at_historical_rate(materialize(minute_totals), quotes)
        .groupBy(F.col("rate_offset").alias("log_offset"))
        .agg(F.sum("n_tx").alias("n_tx"), F.sum("amount_usd").alias("total_usd"))
    )
    return outliers.join(rate_usage, "log_offset", "left").select(
        "log_offset",
        "quoted_at",
        "rate",
        "week_median",
        F.zeroifnull("n_tx").alias("n_tx"),
        F.zeroifnull(F.col("total_usd") * deviation).alias("error_vnd"),
    )


def _drop_incomplete_quotes(rates: DataFrame) -> DataFrame:
    return rates.filter(F.col("currency").isNotNull() & F.col("quoted_at").isNotNull())
