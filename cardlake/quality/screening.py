"""Input validation that quarantines invalid records for repair before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.transactions import parse_date, has_valid_time
from cardlake.functions.values import known
from cardlake.operators.curate import curate
from cardlake.operators.decode import decode_transactions
from cardlake.schemas import LOG_POSITION_COLUMNS, RAW_FIELDS, TRANSACTION_KEY
from cardlake.session import materialize
from cardlake.sources.stored import StoredTable


def write_decoded_messages(messages: DataFrame, path: str) -> StoredTable:
    """Decode messages and write them to a table partitioned by `decode_status`.

    `empty` and `malformed` are dead-letter partitions, which retain the original `payload`.
    """
    dead_letter_payload = F.when(
        F.col("decode_status") != "ok", F.col("payload")
    ).alias("payload")
    decoded = decode_transactions(messages).select(
        *LOG_POSITION_COLUMNS, "decode_status", *RAW_FIELDS, dead_letter_payload
    )
    table = StoredTable(messages.sparkSession, path, partition_by="decode_status")
    table.replace(table.stage(decoded, arrange=False))
    return table


def with_rejection_reasons(export: DataFrame) -> DataFrame:
    """Add `reasons` to a raw export: each row's failed rules, or null if the row is valid."""
    tx = curate(export)
    # Join on the unique row ID rather than the transaction key to avoid skew from duplicates.
    first_occurrences = tx.groupBy(*TRANSACTION_KEY).agg(
        F.min("row_id").alias("row_id")
    )
    flagged = tx.join(
        first_occurrences.select("row_id", F.lit(True).alias("is_first")),
        "row_id",
        "left",
    )
    failed_rules = [
        F.when(condition, name) for name, condition in _validation_rules().items()
    ]
    reasons = F.nullif(F.concat_ws(",", *failed_rules), F.lit(""))
    return flagged.select(*export.columns, reasons.alias("reasons"))


def validate_export(export: DataFrame, path: str) -> DataFrame:
    """Validate an export and write `accepted`, `quarantine` and `rule_counts` tables under `path`.

    Returns the validation result for each row.
    """
    accepted, quarantine, rule_counts = (
        StoredTable(export.sparkSession, f"{path}/{name}")
        for name in ("accepted", "quarantine", "rule_counts")
    )
    validated = materialize(with_rejection_reasons(export))
    is_valid = F.col("reasons").isNull()
    accepted.replace(validated.filter(is_valid).drop("reasons"))
    quarantine.replace(validated.filter(~is_valid))

    rules = list(_validation_rules())
    reasons = F.split("reasons", ",")
    counts = [F.count_if(F.array_contains(reasons, rule)).alias(rule) for rule in rules]
    rule_counts.replace(
        quarantine.read().agg(*counts).unpivot([], rules, "rule", "n_rows")
    )

    stored = accepted.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return stored.select("row_id", is_valid.alias("accepted"), "reasons")


def _validation_rules() -> dict[str, Column]:
    """Map each rule name, in alphabetical order, to its failure condition."""
    label = F.col("fraud_label")
    return {
        "bad_amount": F.col("amount_usd").isNull(),
        "bad_date": parse_date().isNull(),
        "bad_label": label.isNull() | ~label.isin("Yes", "No"),
        "bad_time": ~has_valid_time(),
        "missing_card": ~known("card_id"),
        "missing_merchant": ~known("merchant_name"),
        "missing_user": ~known("user_id"),
        "repeat": F.col("is_first").isNull(),
    }
