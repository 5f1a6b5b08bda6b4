"""Fraud indicators derived from each card's transaction history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import n_tx, total
from cardlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    time_bucket_index,
    is_within_interval,
)
from cardlake.functions.values import known
from cardlake.operators.curate import filter_with_event_time
from cardlake.operators.dedup import deduplicate_keys
from cardlake.schemas import CARD_KEY


def card_velocity(tx: DataFrame) -> DataFrame:
    """Compute rolling 1-hour and 24-hour activity for each minute in which a card is used.

    The window processes one pre-aggregated row per minute, regardless of card volume. Rolling sums
    are differences of cumulative sums, so their cost does not grow with the window length.
    """
    minute_totals = (
        deduplicate_keys(filter_with_event_time(tx).filter(known(*CARD_KEY)))
        .groupBy(*CARD_KEY, "event_ts")
        .agg(n_tx(), total("amount_usd").alias("usd"))
        .withColumn("minute", time_bucket_index("event_ts", MINUTE))
    )
    card_window = Window.partitionBy(*CARD_KEY).orderBy("minute")

    def rolling_sum(column: str, span: timedelta) -> Column:
        expired_window = card_window.rangeBetween(
            Window.unboundedPreceding, -(span // MINUTE)
        )
        return F.sum(column).over(card_window) - F.zeroifnull(
            F.sum(column).over(expired_window)
        )

    return minute_totals.select(
        *CARD_KEY,
        "event_ts",
        rolling_sum("n_tx", HOUR).alias("n_1h"),
        rolling_sum("n_tx", DAY).alias("n_24h"),
        rolling_sum("usd", DAY).alias("usd_24h"),
        (F.col("minute") - F.lag("minute").over(card_window)).alias(
            "minutes_since_last"
        ),
    )


def rapid_place_changes(tx: DataFrame, span: timedelta = HOUR) -> DataFrame:
    """Find card uses at the same time as, or within `span` after, a use in another state.

    The latest such use is reported, with ties broken by the lowest state code. Each card's history
    is partitioned into blocks of at least a day; events near the end of a block are replicated
    into the next one.
    """
    block_width = max(DAY, span)
    event_block = time_bucket_index("event_ts", block_width)
    last_overlapping_block = time_bucket_index(
        F.col("event_ts") + F.lit(span), block_width
    )
    location_events = (
        filter_with_event_time(tx)
        .select(
            *CARD_KEY, "event_ts", F.upper(F.trim("merchant_state")).alias("state_code")
        )
        .filter(known(*CARD_KEY, "state_code"))
        .distinct()
        .withColumn("block", F.explode(F.sequence(event_block, last_overlapping_block)))
        .withColumn("sighting", F.struct("event_ts", "state_code"))
    )

    # With this sort order, the match is the event just before the latest state change, unless
    # a lower state code follows within the same minute.
    block_window = Window.partitionBy(*CARD_KEY, "block").orderBy(
        "event_ts", F.desc("state_code")
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_event = F.lag("sighting").over(block_window)
    min_concurrent_event = F.min("sighting").over(
        Window.partitionBy(*CARD_KEY, "block", "event_ts")
    )

    def null_if_same_state(event: Column) -> Column:
        return F.when(event["state_code"] != F.col("state_code"), event)

    return (
        location_events.withColumn("came_from", null_if_same_state(previous_event))
        .withColumn(
            "before", F.last("came_from", ignorenulls=True).over(running_window)
        )
        .withColumn(
            "other", F.coalesce(null_if_same_state(min_concurrent_event), "before")
        )
        .filter(
            (F.col("block") == event_block)
            & is_within_interval("other.event_ts", "event_ts", span)
        )
        .select(
            *CARD_KEY,
            "event_ts",
            "state_code",
            F.col("other.state_code").alias("other_state"),
            F.col("other.event_ts").alias("other_ts"),
        )
    )
