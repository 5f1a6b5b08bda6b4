"""Test the CLI end to end, from delivered files to the typed lake."""

import csv
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardlake.cli import main
from cardlake.lake.maintenance import get_typed_lake
from cardlake.operators.decode import decode_transactions
from cardlake.schemas import RAW_FIELDS
from cardlake.session import generate_unique_name
from cardlake.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import after, make_arrow_table, payment, values


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands `@` to a directory with two CSV files and two rate polls."""
    (tmp_path / "files").mkdir()
    for name in ("first.csv", "again.csv"):
        with open(tmp_path / "files" / name, "w", newline="") as file:
            payments = [payment(), payment(after(days=1), fraud_label="Yes")]
            csv.writer(file).writerows(row.values() for row in [RAW_FIELDS, *payments])
    xml_template = '<List><Exrate CurrencyCode="USD" Transfer="{}"/></List>'
    polls = [
        {
            "poll_id": day,
            "polled_at": after(days=day),
            "xml_body": xml_template.format(rate),
        }
        for day, rate in enumerate(["24,100.90", "24,200"])
    ]
    pq.write_table(make_arrow_table("rate_polls", polls), tmp_path / "polls.parquet")

    def run_command(command):
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def names():
    return (
        f"--table {generate_unique_name('table')} --view {generate_unique_name('view')}"
    )


def test_individual_jobs_run_in_sequence(spark, run, names, tmp_path):
    run("publish-files --files @/files --sink @/topic --progress @/publisher")
    run("publish-rates --polls @/polls.parquet --sink @/rate_topic --progress @/feed")
    run("follow-rates --source @/rate_topic --rates @/rates")
    path_args = "--source @/topic --lake @/lake --progress @/ingest --rates @/rates"
    run(f"ingest {path_args} --max-per-batch 90000")
    assert run(f"refresh --lake @/lake {names}") == "2\n"
    assert "Corner Shop" in run("dashboard --lake @/lake --reports @/reports")
    assert "Corner Shop" in run(
        "watch --job merchant-risk --source @/topic --path @/risk"
    )

    lake = get_typed_lake(spark, f"{tmp_path}/typed")
    run("compact --lake @/lake --typed-lake @/typed")
    assert values(lake.read(), "exchange_rate") == [24200, 24200]
    run("deduplicate --typed-lake @/typed")
    run("restate --typed-lake @/typed --rates @/rates --period 2024-02-02/2024-02-29")
    assert values(lake.read(), "exchange_rate") == [24200, 24200]
    run("restate --typed-lake @/typed --rates @/rates")
    assert values(lake.read(), "exchange_rate", "stored_rate") == [
        (24100, 24200),
        (24200, 24200),
    ]
    run("backfill --export @/files/first.csv --rates @/rates --typed-lake @/typed")
    assert values(lake.read(), "rate_offset", "exchange_rate") == [
        (0, 24100),
        (1, 24200),
    ]

    for lake_path in ("@/lake", "@/typed"):
        assert "2024-02" in run(
            f"report --name fraud_loss --lake {lake_path} --output @/loss"
        )
    run("learn-fraud-score --lake @/typed --model @/model")
    assert "score" in run(
        "score-fraud --source @/topic --model @/model --path @/scores"
    )


def test_validate_export(run, awkward_dir):
    export_path = f"{awkward_dir}/card_transactions.parquet"
    assert "bad_amount" in run(f"validate --export {export_path} --output @/checked")


def test_publishes_late_arriving_file_with_old_mtime(spark, run, tmp_path):
    publish_command = (
        "publish-files --files @/files --sink @/topic --progress @/publisher"
    )
    run(publish_command)
    (tmp_path / "files" / "old.csv").write_text("User\n1\n")
    os.utime(tmp_path / "files" / "old.csv", (1e9, 1e9))
    run(publish_command)
    assert open_topic(spark, f"{tmp_path}/topic").read().count() == 5


@pytest.mark.parametrize("option", ["", "--part-bytes 64"])
def test_publish_export_is_idempotent(spark, run, tmp_path, option):
    for _ in range(2):
        run(
            f"publish-export --export @/files/first.csv --sink @/topic --progress @/job {option}"
        )
    decoded_df = decode_transactions(open_topic(spark, f"{tmp_path}/topic").read())
    assert values(decoded_df, "day_text", "fraud_label") == [("1", "No"), ("2", "Yes")]


def test_daily_fraud_end_to_end(run, names):
    report = run(
        f"daily-fraud --files @/files --polls @/polls.parquet --path @/platform {names}"
    )
    assert "241000.0" in report and "242000.0" in report


def test_serve_populates_view(spark, run, names):
    run("publish-files --files @/files --sink @/topic --progress @/publisher")
    run(f"serve --source @/topic --polls @/polls.parquet --path @/platform {names}")
    assert set(values(spark.table(names.split()[-1]), "exchange_rate")) == {
        24100,
        24200,
    }


def test_segment_csv_export(run):
    for option, expected_chip in (("", "1"), ("--chip-values Chip,Dipped", "0")):
        command = f"segment --export @/files/first.csv --output @/segments {option}"
        (file,) = Path(run(command).strip()).glob("*.csv")
        rows = csv.DictReader(file.read_text().splitlines())
        assert [(row["pseudo_user"], row["chip"]) for row in rows] == [
            ("0", expected_chip)
        ] * 2


def test_named_queries(run, awkward_dir):
    assert "undated" in run(f"query --name fraud_loss --data-dir {awkward_dir}")
    with pytest.raises(ValueError, match="fraud_loss"):
        run(f"query --name fraud_los --data-dir {awkward_dir}")


def test_open_topic_resolves_type_from_location(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/payments")
    assert isinstance(topic, KafkaTopic) and topic.name == "payments"
