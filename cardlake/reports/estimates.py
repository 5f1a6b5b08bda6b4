"""Compact approximations of the lake: sketches and a weighted sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.measures import is_fraud, n_tx
from cardlake.functions.values import null_if_empty, known
from cardlake.operators.curate import filter_with_event_time
from cardlake.operators.dedup import deduplicate_transactions
from cardlake.schemas import CARD_KEY, TRANSACTION_KEY

# 2^15 registers take 32 KB and give a standard error of 0.6%.
SKETCH_BITS = 15

# The rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000


def daily_activity_sketches(tx: DataFrame) -> DataFrame:
    """Compute each day's row count and HyperLogLog sketches of cards and merchants."""
    card_hash = F.when(known(*CARD_KEY), F.xxhash64(*CARD_KEY))
    return (
        filter_with_event_time(tx)
        .groupBy("event_day")
        .agg(
            n_tx(),
            F.hll_sketch_agg(card_hash, SKETCH_BITS).alias("cards"),
            F.hll_sketch_agg(null_if_empty("merchant_name"), SKETCH_BITS).alias(
                "merchants"
            ),
        )
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily active cards and rolling 30-day active cards and merchants from sketches."""
    is_same_day = F.col("age") == 0

    def estimate_distinct(sketch: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("event_day", "age").alias("event_day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("n_tx"))).alias("n_tx"),
            estimate_distinct(F.when(is_same_day, F.col("cards"))).alias("cards_1d"),
            estimate_distinct("cards").alias("cards_30d"),
            estimate_distinct("merchants").alias("merchants_30d"),
        )
        .filter(F.col("n_tx").isNotNull())
    )


def amount_quantiles(tx: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of purchase amounts by state and fraud flag."""
    probabilities = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    amount = F.col("amount_usd").cast("double")
    quantiles = F.percentile_approx(
        amount, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        tx.filter(F.col("amount_usd") > 0)
        .groupBy("merchant_state", "is_fraud")
        .agg(
            n_tx(),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
            F.max("amount_usd").alias("max_usd"),
        )
    )


def weighted_sample(tx: DataFrame, one_in: int = 20) -> DataFrame:
    """Sample all distinct fraud transactions and one in `one_in` of the rest, adding weights.

    Sampling hashes the transaction key, so it is deterministic, treats duplicates consistently
    and can run before the deduplication shuffle.
    """
    key_hash = F.xxhash64(*TRANSACTION_KEY, *map(F.isnull, TRANSACTION_KEY))
    is_sampled = F.pmod(key_hash, F.lit(one_in)) == 0
    sample = deduplicate_transactions(
        tx.filter(is_fraud() | is_sampled),
        *TRANSACTION_KEY,
        "merchant_state",
        "is_fraud",
    )
    return sample.withColumn("weight", F.when(is_fraud(), 1).otherwise(one_in))
