"""Tests for parsing individual dirty values. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.functions import times, transactions
from cardlake.operators.decode import decode_rates, decode_transactions
from cardlake.operators.frames import create_small_dataframe
from tests.support import NOON, export, make_df, message, payment, values


def read_each(spark, field, raw_values, column):
    df = export(spark, [payment(**{field: text}) for text in raw_values])
    return dict(values(df, field, column.alias("value")))


def decode_each(spark, decode, payloads, *columns):
    messages_df = make_df(
        spark, "tx_messages", [message(n, NOON, p) for n, p in enumerate(payloads)]
    )
    decoded = values(decode(messages_df), "log_offset", *columns)
    return {payload: row[1:] for payload, row in zip(payloads, decoded)}


def test_usd_amount_parsing(spark):
    expected = {
        "$134.09": Decimal("134.09"),
        "$-77.00": -77,
        "-$77.00": -77,
        "$$2": 2,
        "$1e3": 1000,
        " $+.5 ": Decimal("0.5"),
        "$1.005": Decimal("1.01"),
        "$-1.005": Decimal("-1.01"),
        "$9999999999999999.99": Decimal("9999999999999999.99"),
        "1e-999999999": 0,
        "0e999": 0,
    }
    invalid = [
        "$9999999999999999.995",
        "1e999999999",
        "$1,234.50",
        "NaN",
        "5d",
        "\t5",
        "٥",
        "",
    ]
    expected |= dict.fromkeys([*invalid, None])
    assert (
        read_each(spark, "amount_text", expected, transactions.usd_amount()) == expected
    )


def test_event_time_requires_valid_time(spark):
    expected = dict.fromkeys(["6:21", "06:21"], datetime(2024, 2, 1, 6, 21))
    expected |= dict.fromkeys(
        ["24:00", "6:1", "06:21:00", " 06:21", "06:21\n", "06:21Z", "", None]
    )
    assert (
        read_each(spark, "time_text", expected, transactions.event_time()) == expected
    )


def test_event_time_requires_valid_date(spark):
    expected = {"29": datetime(2024, 2, 29, 12), "01": NOON}
    expected |= dict.fromkeys(["30", "0", "001", "1 ", "+1", None])
    assert read_each(spark, "day_text", expected, transactions.event_time()) == expected


def test_hour_is_parsed_even_from_invalid_time(spark):
    expected = {
        "06:21": 6,
        "6:99": 6,
        "23:59:59": 23,
        "24:00": None,
        "7": None,
        "007:00": None,
    }
    assert (
        read_each(spark, "time_text", expected, transactions.hour_of_day()) == expected
    )


def test_flag_parsing(spark):
    fraud_cases = {"Yes": 1, "yes": 0, "Yes ": 0, None: 0}
    assert (
        read_each(spark, "fraud_label", fraud_cases, transactions.fraud_flag())
        == fraud_cases
    )
    error_cases = {"Bad PIN": 1, " ": 1, "": 0, None: 0}
    assert (
        read_each(spark, "errors", error_cases, transactions.error_flag())
        == error_cases
    )
    chip_cases = {"Yes": 0, "Chip Read": 1, None: 0}
    assert (
        read_each(spark, "use_chip", chip_cases, transactions.chip_flag(["Chip Read"]))
        == chip_cases
    )


def test_decode_requires_single_json_object(spark):
    expected = {
        '{"User": "1", "User": "2"}': ("ok", "2"),
        ' {"user": "1", "Nested": {"User": "2"}}\n': ("ok", None),
        '{"User": 7}': ("ok", "7"),
        '{"User": [true]}': ("ok", "[true]"),
        '{"User": "\\u00e9\\n"}': ("ok", "é\n"),
        b'{"User": "\xff"}': ("ok", "\ufffd"),
        "": ("empty", None),
        None: ("empty", None),
    }
    malformed = [
        '{"User": "1"} x',
        '{"User": "1"},{}',
        '{"User": "1"}]}',
        '[{"User": "1"}]',
        "null",
    ]
    malformed += ['{"User": "1", "Card": "\\q"}', '{"User": "1",', '{"User": NaN}', " "]
    malformed += ['{"User": "1"}],"checksum":0}']
    expected |= dict.fromkeys(malformed, ("malformed", None))
    assert (
        decode_each(spark, decode_transactions, expected, "decode_status", "user_id")
        == expected
    )


def test_json_numbers_preserve_original_text(spark):
    numbers = [
        "12.50",
        "1e3",
        "-2.0E-1",
        "12345678.0",
        "1234567890123456.78",
        "-0",
        "[1.50,2]",
    ]
    expected = {f'{{"Card": 0.10, "User": {text}}}': (text, "0.10") for text in numbers}
    expected[r'{"Card": "a\": 1.50, \\", "User" : 7 }'] = ("7", 'a": 1.50, \\')
    malformed = ["01.5", "1.", "1.5.5", "1e", '1.5 "x"', "1.5, 2.5: 1"]
    expected |= {
        f'{{"Card": 0.10, "User": {text}}}': (None, None) for text in malformed
    }
    assert (
        decode_each(spark, decode_transactions, expected, "user_id", "card_id")
        == expected
    )


def test_missing_rate_key_uses_default_but_null_rate_does_not(spark):
    expected = {
        '{"rate": 25410}': (25410, False),
        '{"rate": " 25500.12345 "}': (Decimal("25500.1235"), False),
        '{"Rate": 1, "inner": {"rate": 2}}': (25000, True),
        '{"rate": null}': (None, False),
        '{"rate": "NaN"}': (None, False),
        '{"rate": 99999999.99995}': (None, False),
        '{"currency": "USD"': (None, False),
    }
    assert decode_each(spark, decode_rates, expected, "rate", "defaulted") == expected


def test_count_weekend_days_matches_brute_force(spark):
    days = [date(1969, 12, 20) + timedelta(n) for n in range(22)]
    periods = [(first, last) for first in days for last in days if first <= last]
    weekend_count = times.count_weekend_days(F.col("first"), F.col("last"))
    actual = values(
        create_small_dataframe(spark, periods, "first date, last date"),
        "first",
        "last",
        weekend_count,
    )
    assert actual == [
        (first, last, sum(first <= day <= last and day.weekday() >= 5 for day in days))
        for first, last in periods
    ]
