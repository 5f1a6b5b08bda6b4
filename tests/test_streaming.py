"""Streaming jobs: crashes and restarts, batch limits, new rates, and memory that expires."""

import logging

import pytest
from pyspark.errors import StreamingQueryException
from cardlake.operators.pricing import price_at_historical_rate
from cardlake.session import settings
from cardlake.sources import tables
from cardlake.sources.replay import replay
from cardlake.sources.stored import StoredTable
from cardlake.sources.topics import FolderTopic
from cardlake.streaming import alerts, counters, merge, queries
from cardlake.streaming.repeats import RepeatFilter
from tests.support import (
    NOON,
    after,
    make_df,
    message,
    payment,
    make_rate_message,
    corrupt_files,
    values,
    write_tables,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


def publish_batch(topic, *messages):
    """Publish messages as one file, which a reader takes as one batch."""
    last = topic.folder.last_batch()
    batch = make_df(topic.spark, "tx_messages", messages).coalesce(1)
    topic.publish(batch, 0 if last is None else last + 1)


def crash_before_state_write(job, messages, monkeypatch):
    """Let a job write its output, and fail when it goes on to write its memory."""
    stage, written = StoredTable.stage, []

    def stage_only_once(table, *arguments):
        if written:
            raise OSError("storage is away")
        written.append(table)
        return stage(table, *arguments)

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "stage", stage_only_once)
        with pytest.raises(StreamingQueryException, match="storage is away"):
            job.run(messages)


@pytest.mark.parametrize(
    ("n_messages", "cap"), [(3, 100), (4, 100), (200, 100), (200, 45)]
)
def test_a_replay_keeps_arrival_order_within_the_cap(spark, tmp_path, n_messages, cap):
    sent = [message(n, after(seconds=-n), payment()) for n in range(n_messages)]
    batches = []
    stream = replay(
        make_df(spark, "tx_messages", sent), f"{tmp_path}/topic", cap, 3, max_per_file=7
    )
    (
        stream.writeStream.foreachBatch(
            lambda rows, _: batches.append(values(rows, "ingest_ts"))
        )
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{tmp_path}/job")
        .awaitTermination()
    )

    assert len(batches) >= 3 and max(map(len, batches)) <= cap
    assert sum(batches, []) == sorted(row["ingest_ts"] for row in sent)


@pytest.fixture
def hourly_dir(tmp_path):
    """A payment in each of three hours, and a new rate before and after each."""
    rates = [
        make_rate_message(n, 24000 + n, after(minutes=30 * n - 10)) for n in range(6)
    ]
    sent = [message(n, after(hours=n), payment()) for n in range(3)]
    return write_tables(tmp_path, tx_messages=sent, rate_messages=rates)


def test_memory_expires(spark, topic, tmp_path):
    fraud = [payment(after(minutes=n), fraud_label="Yes") for n in range(3)]
    publish_batch(
        topic, *(message(n, after(minutes=n), body) for n, body in enumerate(fraud))
    )
    for offset, day in enumerate([3, 30], start=3):
        publish_batch(
            topic,
            message(offset, after(days=day), payment(after(days=day), user_id="later")),
        )

    def finished(kind):
        return kind(spark, f"{tmp_path}/{kind.__name__}").run(topic.stream())

    assert values(finished(RepeatFilter).recent.read(), "user_id") == ["later"]
    assert finished(alerts.UseAfterFraud).reported.read().isEmpty()
    hours = finished(alerts.VolumeAlerts).counts.read()
    assert values(hours, "hour_start") == [NOON, after(days=30)]
    runs = finished(alerts.ConsecutiveRuns)
    assert values(runs.open.read(), "user_id") == ["later"]
    assert values(runs.closed.read(), "user_id", "n_tx") == [("7", 3)]


def test_a_batch_opens_only_the_buckets_of_its_merchants(spark, topic, tmp_path):
    publish_batch(topic, message(0, NOON, payment(merchant_name="Quiet")))
    job = counters.MerchantRisk(spark, f"{tmp_path}/job").run(topic.stream())
    (quiet,) = tmp_path.glob("job/merchants/bucket=*/*.parquet")
    content = quiet.read_bytes()
    corrupt_files([quiet])

    publish_batch(
        topic,
        *(
            message(n + 1, after(seconds=n), payment(fraud_label="Yes"))
            for n in range(5)
        ),
    )
    for start in (10, 30):
        publish_batch(
            topic,
            *(
                message(n, after(minutes=n), payment())
                for n in range(start, start + 20)
            ),
        )
    job.run(topic.stream())
    quiet.write_bytes(content)

    assert values(spark.read.parquet(job.merchants.folder.path), "n_tx") == [1, 45]
    assert values(
        job.read(), "merchant_name", "n_tx", "is_risky", "first_risky_at"
    ) == [
        ("Corner Shop", 45, False, after(seconds=4)),
        ("Quiet", 1, False, None),
    ]


def test_a_late_message_fuses_two_runs(spark, topic, tmp_path):
    minutes = [0, 1, 2, 122, 123, 124]
    publish_batch(
        topic,
        *(message(m, after(minutes=m), payment(after(minutes=m))) for m in minutes),
    )
    last_chance = after(days=1, minutes=62)
    publish_batch(
        topic, message(200, last_chance, payment(last_chance, user_id="other"))
    )
    publish_batch(topic, message(201, last_chance, payment(after(minutes=62))))
    job = alerts.ConsecutiveRuns(spark, f"{tmp_path}/job").run(topic.stream())
    assert values(job.read(), "first_ts", "last_ts", "n_tx") == [
        (NOON, after(minutes=124), 7)
    ]
