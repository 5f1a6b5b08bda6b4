"""Test batch job outputs and their behavior on reruns and interruptions."""

import pytest
from pyspark.sql import functions as F
from cardlake.lake import maintenance
from cardlake.quality import screening
from cardlake.reports import dashboard
from cardlake.session import generate_unique_name
from cardlake.sources.stored import StoredTable
from cardlake.sources.tables import read_archived_rates, read_lake_transactions
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    export,
    make_df,
    message,
    payment,
    make_transactions_df,
    make_rate_message,
    make_rates_df,
    collect_rows,
    values,
)


@pytest.fixture
def lake(spark, tmp_path):
    return maintenance.get_typed_lake(spark, f"{tmp_path}/typed")


def test_backfill_overwrites_only_affected_days(spark, lake):
    first_batch = [
        payment(user_id="replaced"),
        payment(after(days=1), user_id="other day"),
    ]
    first_batch += [
        payment(user_id=name, day_text=None) for name in ("undated", "undated twice")
    ]
    second_batch = [
        payment(user_id="new"),
        payment(user_id="undated twice", day_text=None),
    ]
    for payments in (first_batch, second_batch):
        maintenance.backfill(export(spark, payments), make_rates_df(spark, []), lake)
    assert values(lake.read(), "user_id") == [
        "new",
        "other day",
        "undated",
        "undated twice",
    ]


def test_deduplicate_is_idempotent(spark, awkward_dir, lake):
    lake.replace(read_lake_transactions(spark, awkward_dir))
    maintenance.deduplicate(lake)
    first_run_rows = collect_rows(lake.read())
    maintenance.deduplicate(lake)
    assert_same_rows(collect_rows(lake.read()), first_run_rows)


def test_restate_in_place_is_idempotent(spark, awkward_dir, lake):
    rates_df = read_archived_rates(spark, awkward_dir)
    maintenance.restate(read_lake_transactions(spark, awkward_dir), rates_df, lake)
    first_run_rows = collect_rows(lake.read())
    maintenance.restate(lake.read(), rates_df, lake)
    assert_same_rows(collect_rows(lake.read()), first_run_rows)


def test_backfill_preserves_audit_columns_of_other_days(spark, lake):
    rates_df = make_rates_df(spark, [make_rate_message(1, 24100)])
    maintenance.restate(make_transactions_df(spark, [payment()]), rates_df, lake)
    maintenance.backfill(export(spark, [payment(after(days=1))]), rates_df, lake)
    maintenance.restate(lake.read(), rates_df, lake)
    assert values(lake.read(), "event_ts", "stored_rate") == [
        (NOON, 25000),
        (after(days=1), 24100),
    ]


def test_dead_letters_preserve_raw_payload(spark, tmp_path):
    # The second payload is deliberately malformed.
    messages = [
        message(n, NOON, body) for n, body in enumerate([payment(), b"\xff{", b""])
    ]
    table = screening.write_decoded_messages(
        make_df(spark, "tx_messages", messages), str(tmp_path)
    )
    dead_letters_df = table.read(["empty", "malformed"])
    assert values(dead_letters_df, "log_offset", "payload") == [(1, b"\xff{"), (2, b"")]


def test_validation_writes_accepted_rows_quarantine_and_rule_counts(spark, tmp_path):
    raw_df = export(
        spark, [payment(), payment(), payment(user_id="", amount_text=" N/A ")]
    )
    screening.validate_export(raw_df, str(tmp_path))

    def read_output(name):
        return StoredTable(spark, f"{tmp_path}/{name}").read()

    assert collect_rows(read_output("accepted")) == collect_rows(
        raw_df.filter("row_id = 0")
    )
    assert values(read_output("quarantine"), "amount_text", "reasons") == [
        (" N/A ", "bad_amount,missing_user"),
        ("$10.00", "repeat"),
    ]
    counts = dict(values(read_output("rule_counts"), "rule", "n_rows"))
    assert len(counts) == 8
    assert {rule for rule, n in counts.items() if n} == {
        "bad_amount",
        "missing_user",
        "repeat",
    }


def test_dashboard_views_reflect_latest_refresh(spark, tmp_path):
    prefix = generate_unique_name("dashboard")
    for users in (["a", "b"], ["c"], []):
        tx_df = make_transactions_df(spark, [payment(user_id=user) for user in users])
        dashboard.refresh_dashboard(tx_df, str(tmp_path), prefix)
        assert values(spark.sql(f"SELECT * FROM {prefix}_user"), "group_text") == users


def test_duplicate_load_is_counted_once(spark, tmp_path):
    load_df = make_transactions_df(spark, [payment()]).withColumn(
        "written_at", F.col("event_ts")
    )
    for name in ("february", "march", "february"):
        summary = dashboard.DailySummary(spark, str(tmp_path))
        summary.add_load(name, load_df)
    assert values(summary.read(), "n_tx", "n_loads") == [(2, 2)]


def test_deduplicate_ranks_only_candidate_duplicates(spark, lake, monkeypatch):
    unique_rows = [payment(after(days=n % 3), user_id=str(n)) for n in range(30)]
    duplicates = [payment(user_id="twice"), payment(user_id="twice", fraud_label="Yes")]
    # Hashing skips nulls, so these two different keys have the same hash.
    hash_collisions = [
        payment(user_id=None, card_id="alike"),
        payment(user_id="alike", card_id=None),
    ]
    lake.replace(
        make_transactions_df(spark, unique_rows + duplicates + hash_collisions)
    )
    original_ranked_copy = maintenance.ranked_copy

    def fail_on_unique_rows(tx):
        is_unique = F.col("user_id").rlike("^[0-9]")
        return F.when(is_unique, F.raise_error("compared in vain")).otherwise(
            original_ranked_copy(tx)
        )

    monkeypatch.setattr(maintenance, "ranked_copy", fail_on_unique_rows)
    maintenance.deduplicate(lake)
    assert values(lake.read(), "n_copies", "is_fraud") == [(1, 0)] * 32 + [(2, 1)]
