"""Column names and types shared by all jobs."""

USD_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(12,4)"
VND_TYPE = "decimal(31,6)"

# The currency of all payments, and the fallback VND-per-USD rate used when none is available.
PAYMENT_CURRENCY = "USD"
DEFAULT_RATE = 25000

# The 15 string fields of a raw transaction: column name -> name in CSV headers and JSON.
RAW_FIELDS = {
    "user_id": "User",
    "card_id": "Card",
    "year_text": "Year",
    "month_text": "Month",
    "day_text": "Day",
    "time_text": "Time",
    "amount_text": "Amount",
    "use_chip": "Use Chip",
    "merchant_name": "Merchant Name",
    "merchant_city": "Merchant City",
    "merchant_state": "Merchant State",
    "zip": "Zip",
    "mcc": "MCC",
    "errors": "Errors?",
    "fraud_label": "Is Fraud?",
}

# The 16 columns of a lake file, in order: column name -> (name in the file, data type).
LAKE_FIELDS = {
    "user_id": ("User", "string"),
    "card_id": ("Card", "string"),
    "date_text": ("Transaction_Date", "string"),
    "time_text": ("Transaction_Time", "string"),
    "year_text": ("Year", "string"),
    "month_text": ("Month", "string"),
    "day_text": ("Day", "string"),
    "merchant_name": ("Merchant Name", "string"),
    "merchant_city": ("Merchant City", "string"),
    "merchant_state": ("Merchant State", "string"),
    "zip": ("Zip", "string"),
    "amount_usd": ("Amount_USD", USD_TYPE),
    "fraud_label": ("Is Fraud?", "string"),
    "is_fraud": ("Is_Fraud_Flag", "int"),
    "exchange_rate": ("Exchange_Rate", RATE_TYPE),
    "amount_vnd": ("Amount_VND", VND_TYPE),
}

# Lake partition column -> the source column it is copied from.
LAKE_PARTITION_COLUMNS = {
    "p_Year": "year_text",
    "p_Month": "month_text",
    "p_Day": "day_text",
}

# No source has a transaction ID, so these columns form the composite key for deduplication.
TRANSACTION_KEY = (
    "user_id",
    "card_id",
    "date_text",
    "time_text",
    "amount_usd",
    "merchant_name",
)

# Card IDs are only unique within a user.
CARD_KEY = ("user_id", "card_id")

MESSAGE_SCHEMA = (
    "log_partition bigint, log_offset bigint, ingest_ts timestamp, "
    "msg_key binary, payload binary, headers array<struct<key:string,value:string>>"
)
LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("ingest_ts", *LOG_POSITION_COLUMNS)

_COLUMN_TYPES = {
    **{name: data_type for name, (_, data_type) in LAKE_FIELDS.items()},
    "log_partition": "bigint",
    "log_offset": "bigint",
    "ingest_ts": "timestamp",
    "event_ts": "timestamp",
    "event_day": "date",
    "hour_start": "timestamp",
    "n_tx": "bigint",
    "n_fraud": "bigint",
    "total_usd": "decimal(38,2)",
    "fraud_usd": "decimal(38,2)",
    "currency": "string",
    "rate": RATE_TYPE,
    "quoted_at": "timestamp",
}


def build_schema(*columns: str, **typed_columns: str) -> str:
    """Build a DDL schema string from predefined columns, followed by explicitly typed ones."""
    column_types = {name: _COLUMN_TYPES[name] for name in columns} | typed_columns
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
