"""Decode and encode topic messages. All functions support batch and streaming DataFrames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.payloads import (
    to_json_payload,
    parse_payload,
    extract_payload_fields,
)
from cardlake.functions.values import as_column, parse_iso_timestamp, number
from cardlake.operators.frames import with_computed
from cardlake.schemas import DEFAULT_RATE, RATE_TYPE, RAW_FIELDS

_RATE_KEYS = ("currency", "rate", "timestamp")


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Add `decode_status` and the fifteen raw fields to every message.

    The status is `ok`, `empty` or `malformed`. Unless it is `ok`, all fields are null.
    """
    fields = F.col("_fields")
    status = (
        F.when(fields.isNotNull(), "ok")
        .when(F.octet_length("payload") > 0, "malformed")
        .otherwise("empty")
    )
    raw_cols = {name: fields[key] for name, key in RAW_FIELDS.items()}
    decoded = _with_payload_fields(messages, tuple(RAW_FIELDS.values()))
    return decoded.withColumns({"decode_status": status, **raw_cols}).drop("_fields")


def decode_valid_transactions(messages: DataFrame) -> DataFrame:
    """Apply `decode_transactions` and drop empty and malformed messages."""
    return decode_transactions(messages).filter(F.col("decode_status") == "ok")


def encode_transactions(
    raw: DataFrame,
    partition: Column | str,
    offset: Column | str,
    ingest_ts: Column | str,
) -> DataFrame:
    """Encode each raw transaction as an unkeyed JSON message readable by `decode_transactions`.

    The other arguments set the message's position and timestamp in a file-backed topic.
    """
    fields = {key: name for name, key in RAW_FIELDS.items()}
    return encode_unkeyed_messages(raw, fields, partition, offset, ingest_ts)


def encode_unkeyed_messages(
    df: DataFrame,
    fields: Mapping[str, Column | str],
    partition: Column | str,
    offset: Column | str,
    ingest_ts: Column | str,
) -> DataFrame:
    """Encode rows like `encode_transactions`, with `fields` mapping JSON keys to columns."""
    return df.select(
        as_column(partition).cast("bigint").alias("log_partition"),
        as_column(offset).cast("bigint").alias("log_offset"),
        as_column(ingest_ts).alias("ingest_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        to_json_payload(fields).alias("payload"),
    )


def decode_rates(messages: DataFrame) -> DataFrame:
    """Add `currency`, `rate`, `quoted_at` and `defaulted` to every rate message.

    A message without the rate key resets the rate to the default. A null or unparseable rate, or
    a malformed message, yields a null rate.
    """
    fields = F.col("_fields")
    has_rate_key = F.array_contains(
        F.json_object_keys(F.col("payload").cast("string")), "rate"
    )
    defaulted = fields.isNotNull() & fields["rate"].isNull() & ~has_rate_key
    rate_text = F.when(defaulted, str(DEFAULT_RATE)).otherwise(fields["rate"])
    decoded_cols = {
        "currency": fields["currency"],
        "rate": number(rate_text, RATE_TYPE),
        "quoted_at": parse_iso_timestamp(fields["timestamp"]),
        "defaulted": defaulted,
    }
    return (
        _with_payload_fields(messages, _RATE_KEYS)
        .withColumns(decoded_cols)
        .drop("_fields")
    )


def is_valid_rate() -> Column:
    """Return true for decoded rate messages with a positive rate."""
    return F.coalesce(F.col("rate") > 0, F.lit(False))


def select_valid_rates(decoded: DataFrame) -> DataFrame:
    """Filter decoded messages to valid rates and select the columns needed for pricing."""
    return decoded.filter(is_valid_rate()).select(
        "log_offset", "ingest_ts", "currency", "rate", "quoted_at", "defaulted"
    )


def _with_payload_fields(messages: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    parsed = with_computed(messages, _parsed=parse_payload("payload", keys))
    fields = extract_payload_fields(F.col("_parsed"), "payload", keys)
    return with_computed(parsed, _fields=fields).drop("_parsed")
