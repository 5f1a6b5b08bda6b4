"""Test the end-to-end pipeline from delivered files to the view, and the pseudo-user pages."""

from collections import defaultdict

import pytest

from cardlake.models.queries import segment_within_users
from cardlake.plans import queries
from cardlake.plans.user_pages import with_pseudo_users
from cardlake.sources.tables import replay_table
from tests import brute_force
from tests.support import (
    payment,
    make_transactions_df,
    make_rate_message,
    get_sql_rows,
    read_table_rows,
    values,
    write_tables,
)


def read_delivered_records(data_dir):
    return [
        {"file_id": file["file_id"], "record_no": record_no} | record
        for file in read_table_rows(data_dir, "tx_files")
        for record_no, record in enumerate(
            brute_force.parse_csv_records(file["csv_text"]), start=1
        )
    ]


def daily_fraud(records, data_dir, tmp_dir):
    """Compute the expected daily fraud report using the backfill SQL on the same records and rates."""
    rate_messages = [
        make_rate_message(
            poll["poll_id"], brute_force.extract_usd_quote(poll)[1], poll["polled_at"]
        )
        for poll in read_table_rows(data_dir, "rate_polls")
    ]
    tables_dir = write_tables(
        tmp_dir, card_transactions=records, rate_messages=rate_messages
    )
    rows_by_day = defaultdict(list)
    for row in get_sql_rows(tables_dir, "backfill_export_to_lake"):
        if row["event_ts"]:
            rows_by_day[row["event_ts"].date()].append(
                (row["is_fraud"], row["amount_vnd"] or 0.0)
            )
    return [
        {
            "event_day": day,
            "n_tx": len(rows),
            "n_fraud": sum(is_fraud for is_fraud, _ in rows),
            "fraud_rate": sum(is_fraud for is_fraud, _ in rows) / len(rows),
            "total_vnd": sum(amount_vnd for _, amount_vnd in rows),
            "fraud_vnd": sum(is_fraud * amount_vnd for is_fraud, amount_vnd in rows),
        }
        for day, rows in rows_by_day.items()
    ]


def test_payments_without_features_map_to_unassigned_pseudo_user(spark):
    invalid_payment = payment(amount_text="N/A", fraud_label="Yes")
    tx_df = with_pseudo_users(
        make_transactions_df(spark, [payment(), invalid_payment, payment(user_id=None)])
    )
    assert values(tx_df, "user_id", "is_fraud") == [("7/0", 0), ("7/unassigned", 1)]
