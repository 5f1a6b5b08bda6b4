"""Boundary tests for reports, using datasets small enough to verify by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardlake.reports import cards, fraud, merchants, places, queries, users, volume
from tests.support import (
    NOON,
    after,
    payment,
    get_physical_plan,
    make_transactions_df,
    values,
)


def make_fraud_payment(event_ts=NOON, **fields):
    return payment(event_ts, fraud_label="Yes", **fields)


def test_report_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_physical_plan(queries.risky_users(spark, sample_dir))
    assert (
        "ReadSchema: struct<user_id:string,card_id:string,fraud_label:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(user_id)" in plan


def test_event_times_are_parsed_once_per_row(spark, sample_dir):
    assert (
        get_physical_plan(queries.volume_by_hour(spark, sample_dir)).count("RLIKE") == 1
    )


def test_uniform_volume_is_not_abnormal(spark):
    tx = make_transactions_df(spark, [payment(after(hours=hour)) for hour in range(24)])
    assert volume.abnormal_time_slots(tx).isEmpty()
    assert volume.abnormal_calendar_hours(tx).isEmpty()


def test_empty_hour_at_exact_threshold_is_abnormal(spark):
    active_hours = (0, 1, 2, 3, 4, 9, 10, 11, 12)
    result_df = volume.abnormal_calendar_hours(
        make_transactions_df(spark, [payment(after(hours=h)) for h in active_hours])
    )
    assert values(result_df, "hour_start", "n_tx", "z_score", "direction") == [
        (after(hours=hour), 0, -1.5, "low") for hour in range(5, 9)
    ]


def test_calendar_reports_handle_outlier_date(spark):
    timestamps = [datetime(1700, 1, 1), NOON]
    tx = make_transactions_df(spark, map(payment, timestamps))
    assert values(volume.abnormal_calendar_hours(tx), "hour_start") == timestamps
    assert places.rolling_fraud_by_state(tx).count() == (NOON - timestamps[0]).days + 1


def test_hotspot_at_exact_threshold_is_included(spark):
    def make_merchant_payments(name, n_tx, n_fraud):
        labels = ["Yes"] * n_fraud + ["No"] * (n_tx - n_fraud)
        return [
            payment(user_id=str(n), merchant_name=name, fraud_label=label)
            for n, label in enumerate(labels)
        ]

    result_df = places.fraud_hotspots(
        make_transactions_df(
            spark,
            make_merchant_payments("Hot", 36, 27)
            + make_merchant_payments("Calm", 36, 9),
        )
    )
    assert values(result_df, "hotspot_name", "z_score") == [("Hot", 3.0)]


def test_fraud_loss_can_be_grouped_by_any_column(spark):
    tx = make_transactions_df(
        spark,
        [
            make_fraud_payment(),
            payment(),
            make_fraud_payment(merchant_state="BB", amount_text="$3"),
        ],
    )
    totals_df = fraud.fraud_loss(tx, by=["merchant_state"]).filter(
        F.col("period_text") == "all"
    )
    assert values(totals_df, "merchant_state", "fraud_usd", "loss_share") == [
        ("AA", 10, 0.5),
        ("BB", 3, 1.0),
    ]


def test_refund_to_purchase_matching(spark):
    def make_refund(event_ts):
        return payment(event_ts, amount_text="$-10")

    cases = {
        "at once": ([make_fraud_payment(), make_refund(NOON)], 1),
        "after exactly 30 days": (
            [make_fraud_payment(), make_refund(after(days=30))],
            1,
        ),
        "too late": ([make_fraud_payment(), make_refund(after(days=30, minutes=1))], 0),
        "too early": ([make_fraud_payment(), make_refund(after(minutes=-1))], 0),
        "twice": (
            [
                make_fraud_payment(),
                make_refund(after(days=1)),
                make_refund(after(days=2)),
            ],
            1,
        ),
        "for a later purchase": (
            [make_fraud_payment(), payment(after(days=1)), make_refund(after(days=1))],
            0,
        ),
        "for one of two": (
            [
                make_fraud_payment(),
                make_fraud_payment(day_text="01"),
                make_refund(after(days=1)),
            ],
            1,
        ),
    }
    rows = [
        row | {"merchant_name": name}
        for name, (payments, _) in cases.items()
        for row in payments
    ]
    result_df = fraud.fraud_loss_after_refunds(make_transactions_df(spark, rows))
    assert dict(values(result_df, "merchant_name", "n_refunded")) == {
        name: n_refunded for name, (_, n_refunded) in cases.items()
    }


@pytest.mark.parametrize(
    ("history", "amount", "is_unusual"),
    [
        (["0.10", "0.30"] * 5, "0.50", False),
        (["0.10", "0.30"] * 5, "0.51", True),
        (["0.10", "0.30"] * 4 + ["0.20"], "900", False),
        (["33.33"] * 12, "900", False),
        (["1e14"] * 10 + ["100000000000000.01"], "100000000000001", True),
        (["1e15", "2e15"] * 60, "9e15", True),
    ],
)
def test_unusual_amounts(spark, history, amount, is_unusual):
    purchases = [
        payment(after(minutes=n), amount_text=text)
        for n, text in enumerate([*history, amount])
    ]
    assert (
        users.unusual_amounts(make_transactions_df(spark, purchases)).count()
        == is_unusual
    )


def test_card_velocity_windows_exclude_lower_bound(spark):
    tx = make_transactions_df(
        spark, [payment(after(minutes=minute)) for minute in (0, 59, 60, 1440)]
    )
    actual = values(
        cards.card_velocity(tx), "event_ts", "n_1h", "n_24h", "minutes_since_last"
    )
    assert [row[1:] for row in actual] == [
        (1, 1, None),
        (2, 2, 59),
        (2, 3, 1),
        (1, 3, 1380),
    ]


def test_place_change_lookback_skips_same_state_and_spans_midnight(spark):
    events = [(710, "CC"), (710, "bb "), (730, "AA"), (770, "AA"), (771, "AA")]
    tx = make_transactions_df(
        spark,
        [
            payment(after(minutes=minute), merchant_state=state)
            for minute, state in events
        ],
    )
    assert values(
        cards.rapid_place_changes(tx), "event_ts", "state_code", "other_state"
    ) == [
        (after(minutes=710), "BB", "CC"),
        (after(minutes=710), "CC", "BB"),
        (after(minutes=730), "AA", "BB"),
        (after(minutes=770), "AA", "BB"),
    ]


def test_user_and_merchant_with_same_name_are_not_linked(spark):
    pairs = [("9", "A"), ("10", "A"), ("A", "B")] * 2 + [("9", "B")]
    rows = [
        make_fraud_payment(after(minutes=n), user_id=user, merchant_name=merchant)
        for n, (user, merchant) in enumerate(pairs)
    ]
    result_df = merchants.fraud_linked_groups(make_transactions_df(spark, rows))
    assert values(result_df, "group_id", "member_type", "member_name") == [
        ("10", "merchant", "A"),
        ("10", "user", "10"),
        ("10", "user", "9"),
        ("A", "merchant", "B"),
        ("A", "user", "A"),
    ]
