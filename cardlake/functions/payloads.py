"""Parsing and serialization of JSON message payloads."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.values import as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Spark's parser converts numbers with a fraction or exponent to doubles and drops the sign of -0.
# In payloads that may contain such values, numbers are therefore parsed as strings between two
# sentinels, each delimited by a Unicode noncharacter.
_NUMBER_SENTINEL = "\uffffnumber\uffff"
_LOSSY_NUMBER_PATTERN = r"[:\[,]\s*+(?:-?\d++[.eE]|-0)"
_NEXT_NUMBER_PATTERN = (
    r"""(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)"""
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
_MARKED_NUMBER_PATTERN = f'"?{_NUMBER_SENTINEL}([^\uffff]*+){_NUMBER_SENTINEL}"?'


def parse_payload(payload: Column | str, keys: Iterable[str]) -> Column:
    """Parse UTF-8 JSON for `extract_payload_fields`. Evaluate the result once, as it is reused.

    `from_json` stops after the first value and ignores trailing content. Wrapping the payload in
    a document that ends with the payload's checksum verifies that it was parsed in full.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in keys)
    raw_json = as_column(payload).cast("string")
    marked_json = F.regexp_replace(
        raw_json, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )
    items = F.when(
        raw_json.rlike(_LOSSY_NUMBER_PATTERN),
        F.concat(F.lit('{"marked":true,"items":['), marked_json),
    ).otherwise(F.concat(F.lit('{"items":['), raw_json))
    checksum = F.crc32(payload).cast("string")
    envelope = F.concat(items, F.lit('],"checksum":'), checksum, F.lit("}"))
    schema = f"marked boolean, items array<struct<{fields_ddl}>>, checksum bigint, unreadable string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def is_single_json_object(parsed: Column, payload: Column | str) -> Column:
    """Return true if the payload parsed by `parse_payload` is exactly one JSON object."""
    return (
        parsed["unreadable"].isNull()
        & parsed["checksum"].eqNullSafe(F.crc32(payload))
        & F.array_size(parsed["items"]).eqNullSafe(1)
        & F.get(parsed["items"], 0).isNotNull()
    )


def extract_payload_fields(
    parsed: Column, payload: Column | str, keys: Iterable[str]
) -> Column:
    """Extract top-level `keys` as a struct of strings, or null if the payload is not one object.

    Non-string values are returned as JSON text, with numbers preserved exactly as written.
    """
    fields = F.get(parsed["items"], 0)
    unmarked_fields = (
        F.regexp_replace(fields[key], _MARKED_NUMBER_PATTERN, "$1").alias(key)
        for key in keys
    )
    string_fields = F.when(parsed["marked"], F.struct(*unmarked_fields)).otherwise(
        fields
    )
    return F.when(is_single_json_object(parsed, payload), string_fields)


def to_json_payload(fields: Mapping[str, Column | str]) -> Column:
    """Serialize `fields` as a UTF-8 JSON object, including null values."""
    body = F.struct(*[as_column(value).alias(key) for key, value in fields.items()])
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
