"""Tests for shared operators against brute-force results, with groups spanning many partitions."""

import math
import random
from datetime import datetime
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cardlake.operators import ordered, pricing, runs
from cardlake.operators.components import connected_components
from cardlake.operators.curate import curate
from cardlake.operators.decode import decode_transactions
from cardlake.operators.dedup import deduplicate_transactions
from cardlake.operators.frames import create_small_dataframe
from cardlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    null_safe_join,
)
from cardlake.session import settings
from tests.support import (
    NOON,
    after,
    make_df,
    message,
    payment,
    get_physical_plan,
    make_transactions_df,
    make_rate_message,
    make_rates_df,
    values,
)


@pytest.fixture
def series():
    """Return skewed (key, position, value) rows with one hot key and a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 7 + ["a", "z", None]
    return [
        (rng.choice(keys), n, rng.choice([None, 1, 1, 1, 2, n])) for n in range(300)
    ]


def make_series_df(spark, series):
    return create_small_dataframe(spark, series, "key string, position int, value int")


def group_by_key(series):
    return {key: [row for row in series if row[0] == key] for key, _, _ in series}


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_span_partitions(spark, series):
    result_df = ordered.with_running_aggregates(
        make_series_df(spark, series),
        ["key"],
        ["position"],
        so_far=ordered.running_sum("value"),
        overall=ordered.group_sum("value"),
        peak=ordered.running_max("value"),
        earlier_peak=ordered.max_before("value"),
    )
    expected = []
    for key, position, _ in series:
        group = [
            (pos, value)
            for row_key, pos, value in series
            if row_key == key and value is not None
        ]
        running = [value for pos, value in group if pos <= position]
        preceding = [value for pos, value in group if pos < position]
        sums = (sum(running) if running else None, sum(value for _, value in group))
        expected.append(
            (position, *sums, max(running, default=None), max(preceding, default=None))
        )
    assert (
        values(result_df, "position", "so_far", "overall", "peak", "earlier_peak")
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_streaks_span_partitions(spark, series):
    series += [("hot", position, 5) for position in range(300, 600)]
    result_df = ordered.collapse_streaks(
        make_series_df(spark, series), ["key"], ["position"], "value"
    )
    expected = []
    for rows in group_by_key(series).values():
        streaks = [
            [row[1] for row in group] for _, group in groupby(rows, lambda row: row[2])
        ]
        for previous, current, following in zip(
            [[None], *streaks], streaks, [*streaks[1:], [None]]
        ):
            expected.append((current[0], len(current), previous[-1], following[0]))
    first, previous, following = (
        F.col(f"{name}.position").alias(name)
        for name in ("first_row", "row_before", "row_after")
    )
    assert values(result_df, first, "n_rows", previous, following) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(95, 100), Fraction(1)])
def test_exact_quantile(spark, series, share):
    result_df = ordered.exact_quantile(
        make_series_df(spark, series), ["key"], "value", share
    )
    expected = {}
    for key, rows in group_by_key(series).items():
        sorted_values = sorted(value for _, _, value in rows if value is not None)
        expected[key] = sorted_values[math.ceil(share * len(sorted_values)) - 1]
    assert dict(values(result_df, "key", "value")) == expected


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(1000, 1300), 300)
    edges = list(zip(chain, chain[1:])) + [(999, leaf) for leaf in range(10, 200)]
    edges += [(1, 2), (2, 3), (3, 1), (3, 1), (4, 4)]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    expected = dict.fromkeys(chain, 1000) | dict.fromkeys([*range(10, 200), 999], 10)
    assert values(result_df, "node", "component") == sorted(
        (expected | {1: 1, 2: 1, 3: 1}).items()
    )


def test_lookup_is_broadcast_only_below_threshold(spark):
    lookup_df = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    for threshold, strategy in [
        ("20000", "BroadcastHashJoin"),
        ("5000", "SortMergeJoin"),
    ]:
        with settings(spark, {BROADCAST_LIMIT_SETTING: threshold}):
            assert strategy in get_physical_plan(
                spark.range(10**9).join(broadcast_if_small(lookup_df), "id")
            )


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_join_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )
    lookup_df = skewed_df.groupBy("key").count()
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, small_partition_conf):
        for joined_df in (
            null_safe_join(skewed_df, lookup_df, ["key"], "left"),
            skewed_df.join(broadcast_if_small(lookup_df), "key"),
        ):
            assert len(joined_df.collect()) == 60_000
            assert "skew=true" in get_physical_plan(joined_df)


def test_deduplication_keeps_one_row_without_mixing_fields(spark):
    payments = [
        payment(merchant_city="A", zip="1"),
        payment(merchant_city=None, zip="2", fraud_label="Yes"),
        payment(merchant_city="Z", zip="3", fraud_label="Yes", amount_text="$10.0"),
        payment(month_text="02", zip="4"),
    ]
    deduplicated_df = deduplicate_transactions(make_transactions_df(spark, payments))
    assert values(deduplicated_df, "zip", "merchant_city") == [
        ("3", "Z"),
        ("4", "Northtown"),
    ]


def test_run_continues_across_gap_of_exactly_one_hour(spark):
    tx = make_transactions_df(
        spark, [payment(after(minutes=minute)) for minute in (0, 60, 120, 181, 181)]
    )
    result_df = runs.merge_partial_runs(runs.to_partial_runs(tx))
    assert values(result_df, "first_ts", "n_tx") == [(NOON, 3), (after(minutes=181), 2)]


def test_latest_rate_follows_log_order(spark):
    rate_log = [
        make_rate_message(1, 24100),
        make_rate_message(2, 24200, after(days=-9)),
        make_rate_message(3, 0),
    ]
    rate_log.append(make_rate_message(4, 1, currency="EUR"))
    latest_rate = pricing.LatestRate()
    actual = [latest_rate.update(make_rates_df(spark, rate_log[:n])) for n in range(5)]
    assert actual == [25000, 24100, 24200, 24200, 24200]
    assert pricing.LatestRate().update(make_rates_df(spark, rate_log)) == 24200


def test_historical_rate_lookup_spans_centuries(spark):
    rate_log = [
        make_rate_message(1, 100, datetime(1001, 1, 1)),
        make_rate_message(2, 200),
        make_rate_message(3, 300),
        make_rate_message(4, 400, after(microseconds=1)),
    ]
    timestamps = [datetime(1000, 1, 1), after(minutes=-1), NOON, datetime(9999, 12, 31)]
    tx = make_transactions_df(
        spark, [*map(payment, timestamps), payment(time_text="noon")]
    )
    actual = values(
        pricing.price_at_historical_rate(tx, make_rates_df(spark, rate_log)),
        "row_id",
        "exchange_rate",
    )
    assert actual == list(enumerate([25000, 100, 300, 400, 25000]))


def test_price_as_of_arrival_ignores_rates_that_arrive_later(spark):
    rate_log = [
        make_rate_message(1, 100, after(days=-30)),
        make_rate_message(2, 200, after(days=-2), arrival=after(hours=1)),
        make_rate_message(3, 300, after(seconds=-20), arrival=after(hours=2)),
        make_rate_message(4, 400, after(seconds=-10), arrival=after(hours=3)),
        make_rate_message(5, 500, after(seconds=-30), arrival=after(hours=4)),
        make_rate_message(6, 600, after(seconds=1), arrival=after(days=-40)),
    ]
    arrivals = [after(days=-31), *(after(hours=hours) for hours in range(5))]
    messages_df = make_df(
        spark,
        "tx_messages",
        [message(n, ts, payment()) for n, ts in enumerate(arrivals)],
    )
    tx = curate(decode_transactions(messages_df))
    result_df = pricing.price_as_of_arrival(tx, make_rates_df(spark, rate_log))
    expected = [25000, 100, 200, 300, 400, 400]
    assert values(result_df, "log_offset", "exchange_rate") == list(enumerate(expected))
