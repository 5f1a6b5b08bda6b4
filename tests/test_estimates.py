"""Test that sketches and samples stay within their error bounds."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from cardlake.reports import estimates, queries
from cardlake.sources.replay import replay
from cardlake.sources.tables import read_lake_transactions
from cardlake.streaming.counters import HeavyMerchants
from cardlake.streaming.queries import approx_heavy_merchants
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    make_df,
    message,
    payment,
    collect_rows,
    get_sql_rows,
)


def test_approx_active_cards_is_within_error_bounds(spark, data_dir):
    exact_by_day = {
        row["event_day"]: row for row in get_sql_rows(data_dir, "exact_active_cards")
    }
    estimated = collect_rows(queries.approx_active_cards(spark, data_dir))
    assert sorted(row["event_day"] for row in estimated) == sorted(exact_by_day)
    for row in estimated:
        expected = exact_by_day[row["event_day"]]
        assert row["n_tx"] == expected["n_tx"]
        for column in ("cards_1d", "cards_30d", "merchants_30d"):
            assert abs(row[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )


def test_daily_sketch_has_bounded_size_and_estimates_zero_when_empty(spark):
    tx_df = spark.range(300_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit("0").alias("card_id"),
        F.lit("").alias("merchant_name"),
        F.lit(NOON).alias("event_ts"),
        F.lit(NOON.date()).alias("event_day"),
    )
    sketches_df = estimates.daily_activity_sketches(tx_df)
    assert len(sketches_df.first().cards) < 2**estimates.SKETCH_BITS + 100
    daily_estimate = estimates.estimate_active_cards(sketches_df).first()
    assert abs(daily_estimate.cards_30d - 300_000) < 9_000
    assert daily_estimate.merchants_30d == 0


def test_weighted_sample_ignores_row_order_and_duplicates(spark, awkward_dir):
    tx_df = read_lake_transactions(spark, awkward_dir)
    assert_same_rows(
        collect_rows(estimates.weighted_sample(tx_df.union(tx_df).repartition(5))),
        collect_rows(estimates.weighted_sample(tx_df)),
    )


def test_approx_heavy_merchants_is_within_error_bounds(spark, data_dir):
    names = (row["merchant_name"] for row in get_sql_rows(data_dir, "decoded_messages"))
    counts = Counter(filter(None, names))
    heavy_hitters = collect_rows(approx_heavy_merchants(spark, data_dir))
    assert {row["merchant_name"] for row in heavy_hitters} >= {
        name for name, n in counts.items() if n >= 0.005 * counts.total()
    }
    for row in heavy_hitters:
        assert row["n_total"] == counts.total()
        assert counts[row["merchant_name"]] >= 0.003 * counts.total()
        assert (
            abs(row["n_estimate"] - counts[row["merchant_name"]])
            <= 0.001 * counts.total()
        )


def test_heavy_hitters_are_not_evicted_by_long_tail_merchants(spark, tmp_path):
    names = ["Big"] * 200 + ["Medium"] * 100 + [f"Small {n}" for n in range(700)]
    random.Random(2).shuffle(names)
    messages = [
        message(n, after(seconds=n), payment(merchant_name=name))
        for n, name in enumerate(names)
    ]
    job = HeavyMerchants(spark, f"{tmp_path}/job", capacity=19)
    job.run(
        replay(
            make_df(spark, "tx_messages", messages), f"{tmp_path}/topic", min_batches=3
        )
    )

    assert job.counters.read().count() <= 20
    actual = {
        row["merchant_name"]: row["n_estimate"]
        for row in collect_rows(job.read(min_share=0.1))
    }
    assert actual.keys() == {"Big", "Medium"}
    assert 150 <= actual["Big"] <= 200 and 50 <= actual["Medium"] <= 100
