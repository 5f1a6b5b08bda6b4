"""Helpers to build test data and compare results. All users, merchants and cards are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import zip_longest

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cardlake.definitions import build_sql_definition
from cardlake.operators.curate import curate
from cardlake.operators.decode import decode_rates, select_valid_rates
from cardlake.operators.joins import BROADCAST_LIMIT_SETTING
from cardlake.operators.pricing import convert_currency
from cardlake.schemas import DEFAULT_RATE, RAW_FIELDS
from cardlake.sources.tables import TABLE_SCHEMAS

NOON = datetime(2024, 2, 1, 12)

# Keep small inputs spread over many partitions, and avoid broadcasting any table that could grow.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,4)": pa.decimal128(12, 4),
}


def after(**delta):
    """Return `NOON` offset by the given `timedelta` arguments."""
    return NOON + timedelta(**delta)


def payment(at=NOON, **fields):
    """Build a raw payment record, with `fields` overriding the defaults."""
    return {
        "user_id": "7",
        "card_id": "0",
        "year_text": str(at.year),
        "month_text": str(at.month),
        "day_text": str(at.day),
        "time_text": f"{at:%H:%M}",
        "amount_text": "$10.00",
        "use_chip": "Yes",
        "merchant_name": "Corner Shop",
        "merchant_city": "Northtown",
        "merchant_state": "AA",
        "zip": "00123",
        "mcc": "5411",
        "errors": "",
        "fraud_label": "No",
    } | fields


def message(offset, arrival, body, partition=0):
    """Build a topic message. `body` is either a payment dict or the raw payload."""
    if isinstance(body, dict):
        body = json.dumps({RAW_FIELDS[name]: value for name, value in body.items()})
    return {
        "log_offset": offset,
        "log_partition": partition,
        "ingest_ts": arrival,
        "payload": body.encode() if isinstance(body, str) else body,
    }


def make_rate_message(offset, rate, quoted_at=NOON, arrival=None, currency="USD"):
    """Build an exchange rate message. The arrival time defaults to the quote time."""
    body = {"currency": currency, "rate": rate, "timestamp": quoted_at.isoformat()}
    return message(offset, arrival or quoted_at, json.dumps(body)) | {"msg_key": b"USD"}


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the schema of the named input table."""
    columns = (column.split(" ") for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def export(spark, payments):
    """Build a raw export DataFrame from payments, assigning sequential row IDs."""
    rows = ({"row_id": row_id} | fields for row_id, fields in enumerate(payments))
    return make_df(spark, "card_transactions", rows)


def make_transactions_df(spark, payments):
    """Build typed transactions from payments, converted at the default exchange rate."""
    return convert_currency(curate(export(spark, payments)), DEFAULT_RATE)


def make_rates_df(spark, messages):
    """Decode rate messages into a DataFrame of valid exchange rates."""
    return select_valid_rates(decode_rates(make_df(spark, "rate_messages", messages)))


def write_tables(data_dir, **rows_by_table):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return _arrow_to_dicts(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_rows(df):
    """Collect a DataFrame as a list of dicts, with timestamps as naive UTC datetimes."""
    return _arrow_to_dicts(df.toArrow())


def values(df, *columns):
    """Collect the given columns as sorted tuples, or a single column as sorted values."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_row_sort_key,
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_sql_rows(data_dir, name):
    """Run the named SQL definition and return its rows."""
    return run_sql(data_dir, build_sql_definition(name))


def run_sql(data_dir, statement):
    """Run a SQL statement over the input tables in DuckDB and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_sql_columns(data_dir, name):
    """Return the column names of a SQL definition, even if its result is empty."""
    return [
        row["column_name"]
        for row in run_sql(data_dir, f"DESCRIBE {build_sql_definition(name)}")
    ]


def corrupt_files(files):
    """Overwrite files with invalid content so that any job reading them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_text("ruined on purpose")


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual, expected = (
        sorted((tuple(row.values()) for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip_longest(actual, expected):
        assert (
            got and wanted and all(map(_values_match, got, wanted))
        ), f"got {got}, expected {wanted}"


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _arrow_to_dicts(table):
    def normalize_value(value):
        is_timestamp = isinstance(value, datetime)
        return value.astimezone(UTC).replace(tzinfo=None) if is_timestamp else value

    return [
        {name: normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _row_sort_key(row):
    rounded = (
        float(f"{value:.9e}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, value) for value in rounded]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
