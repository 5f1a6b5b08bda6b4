"""Transaction volume patterns and anomalies over time. Rows are not deduplicated."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import (
    fraud_aggregates,
    mean,
    n_fraud,
    n_tx,
    total,
    totals,
)
from cardlake.functions.times import count_weekend_days
from cardlake.operators.curate import filter_with_event_time
from cardlake.operators.ordered import exact_quantile
from cardlake.session import materialize

ABNORMAL_Z_SCORE = 1.5

# Labels for the four six-hour buckets of a day, starting at midnight.
TIMES_OF_DAY = ("night", "morning", "afternoon", "evening")


def volume_by_hour(tx: DataFrame) -> DataFrame:
    """Compute the transaction count, share and net amount per hour of day."""
    hourly_stats = (
        filter_with_event_time(tx)
        .groupBy(F.hour("event_ts").alias("hour_of_day"))
        .agg(
            n_tx(),
            total("amount_usd").alias("total_usd"),
            total("amount_vnd").alias("total_vnd"),
        )
    )
    share = F.col("n_tx") / F.sum("n_tx").over(Window.partitionBy())
    return hourly_stats.select(
        "hour_of_day", "n_tx", share.alias("tx_share"), "total_usd", "total_vnd"
    )


def abnormal_time_slots(tx: DataFrame, min_z: float = ABNORMAL_Z_SCORE) -> DataFrame:
    """Find hours of the day whose count is at least `min_z` standard deviations from the mean."""
    counts = (
        filter_with_event_time(tx)
        .groupBy(F.hour("event_ts").alias("hour_of_day"))
        .agg(n_tx())
    )
    all_hours = tx.sparkSession.range(0, 24, 1, 1).selectExpr("int(id) AS hour_of_day")
    return _abnormal_slots(counts, all_hours, min_z)


def abnormal_calendar_hours(
    tx: DataFrame, min_z: float = ABNORMAL_Z_SCORE
) -> DataFrame:
    """Find calendar hours with a volume spike or drop between the first and last transaction."""
    counts = materialize(
        filter_with_event_time(tx)
        .groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"))
        .agg(n_tx())
    )
    time_bounds = counts.agg(
        F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
    )
    # Explode days first, then hours, so that one very old outlier date cannot create a huge array.
    all_hours = (
        time_bounds.withColumn(
            "day", F.explode(F.sequence(F.to_date("first"), F.to_date("last")))
        )
        .repartition("day")
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn(
            "hour_start", F.timestamp_add("hour", "hour", F.to_timestamp("day"))
        )
        .filter(F.col("hour_start").between(F.col("first"), F.col("last")))
        .select("hour_start")
    )
    return _abnormal_slots(counts, all_hours, min_z)


def weekday_weekend_pattern(tx: DataFrame) -> DataFrame:
    """Compute hourly volume, spending and fraud separately for weekdays and weekends.

    `tx_per_day` divides by all calendar days of that type in the period, including empty days.
    """
    day_type = F.when(F.weekday("event_ts") >= 5, "weekend").otherwise("weekday")
    hourly_stats = (
        filter_with_event_time(tx)
        .groupBy(day_type.alias("day_type"), F.hour("event_ts").alias("hour_of_day"))
        .agg(
            *fraud_aggregates(),
            mean("amount_usd").alias("mean_usd"),
            F.min("event_day").alias("first_day"),
            F.max("event_day").alias("last_day"),
        )
    )
    first_day = F.min("first_day").over(Window.partitionBy())
    last_day = F.max("last_day").over(Window.partitionBy())
    n_weekend_days = count_weekend_days(first_day, last_day)
    n_days = F.when(F.col("day_type") == "weekend", n_weekend_days).otherwise(
        F.datediff(last_day, first_day) + 1 - n_weekend_days
    )
    return hourly_stats.withColumn("tx_per_day", F.col("n_tx") / n_days).select(
        "day_type",
        "hour_of_day",
        "n_tx",
        "n_fraud",
        "fraud_rate",
        "tx_per_day",
        "mean_usd",
    )


def large_transactions(
    tx: DataFrame, quantile: Fraction = Fraction(99, 100)
) -> DataFrame:
    """Aggregate purchases at or above an exact amount quantile by location and time of day."""
    purchases = tx.filter(F.col("amount_usd") > 0)
    quantile_row = exact_quantile(purchases, [], "amount_usd", quantile).first()
    threshold = F.lit(quantile_row and quantile_row.amount_usd).cast(
        tx.schema["amount_usd"].dataType
    )
    time_of_day = F.get(
        F.lit(list(TIMES_OF_DAY)), F.floor(F.hour("event_ts") / 6).cast("int")
    )
    return (
        purchases.filter(F.col("amount_usd") >= threshold)
        .groupBy("merchant_state", "merchant_city", time_of_day.alias("time_of_day"))
        .agg(n_tx(), n_fraud(), total("amount_usd").alias("total_usd"))
        .withColumn("threshold_usd", threshold)
    )


def _abnormal_slots(counts: DataFrame, all_slots: DataFrame, min_z: float) -> DataFrame:
    """Return time slots with an absolute z-score of at least `min_z`, counting empty slots as 0.

    Sums are exact so that rounding errors do not move borderline slots across the threshold.
    """
    slot_counts = (
        all_slots.unionByName(counts, allowMissingColumns=True)
        .groupBy(*all_slots.columns)
        .agg(*totals("n_tx"))
    )
    count = F.col("n_tx").cast("decimal(18,0)")
    sums = F.struct(
        F.count("*").alias("slots"),
        F.sum(count).alias("total"),
        F.sum(count * count).alias("squares"),
    )
    counts_with_sums = slot_counts.withColumn("sums", slot_counts.agg(sums).scalar())
    return (
        counts_with_sums.withColumn("z_score", _z_score(count, F.col("sums")))
        .filter(F.abs("z_score") >= min_z)
        .withColumn("direction", F.when(F.col("z_score") > 0, "high").otherwise("low"))
        .drop("sums")
    )


def _z_score(count: Column, sums: Column) -> Column:
    scaled_deviation = count * sums["slots"] - sums["total"]
    scaled_variance = sums["slots"] * sums["squares"] - sums["total"] * sums["total"]
    return F.try_divide(scaled_deviation.cast("double"), F.sqrt(scaled_variance))
