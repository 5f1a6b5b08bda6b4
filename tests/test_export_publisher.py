"""Test publishing a CSV file in parts against Python's CSV reader. All files are synthetic."""

import csv
import io
import json
import random
from collections import Counter

import pytest

from cardlake.session import settings
from cardlake.sources.topics import FolderTopic
from cardlake.streaming.export import ExportPublisher
from cardlake.streaming.job import CheckpointMismatchError
from tests.support import corrupt_files

EDGE_CASE_CELLS = [
    "",
    " 007 ",
    "a,b",
    '"',
    '""\n""',
    "x\r\ny",
    "\r",
    "\n\n",
    "\\",
    '\\"',
    "é\U0001f600\x00",
]


class NonIdempotentTopic:
    """Fake topic that, like a broker, does not deduplicate batches. Fails after `room` batches."""

    folders = ()

    def __init__(self, spark, room):
        self.spark = spark
        self.room = room
        self.messages = []

    def publish(self, messages_df, batch_id):
        if not self.room:
            raise ConnectionError
        self.room -= 1
        self.messages += messages_df.collect()


@pytest.fixture(autouse=True)
def small_splits(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield


def csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def make_edge_case_csv():
    rng = random.Random(1)
    rows = [[i // 2, *rng.choices(EDGE_CASE_CELLS, k=2)] for i in range(120)]
    rows.insert(60, ["over many splits", "1,looks like,a record\n" * 40, "x" * 500])
    return csv_text([["id", "User", "Card"], *rows, rows[0]])


def write(tmp_path, text):
    (tmp_path / "export.csv").write_bytes(text.encode())
    return str(tmp_path / "export.csv")


def publish(spark, tmp_path, text):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    ExportPublisher(topic, f"{tmp_path}/progress", 1000).run(write(tmp_path, text))
    return topic.read().collect()


def assert_published(messages, text):
    records = csv.DictReader(io.StringIO(text, newline=""))
    expected = (
        frozenset(field for field in row.items() if field[0] is not None)
        for row in records
    )
    payloads = (frozenset(json.loads(message.payload).items()) for message in messages)
    assert Counter(payloads) == Counter(expected)
    assert all(message.msg_key is None for message in messages)


def test_parallel_read_preserves_record_boundaries(spark, tmp_path):
    messages = publish(spark, tmp_path, make_edge_case_csv())
    assert_published(messages, make_edge_case_csv())
    assert len({message.log_partition for message in messages}) > 8
    assert (
        len({(message.log_partition, message.log_offset) for message in messages})
        == 122
    )


def test_quote_in_unquoted_field_is_literal(spark, tmp_path, as_if_large):
    rng = random.Random(2)
    fields = ['12" pizza', "plain", '"a\nb"', '"\n"', '",\n,"', '"""\n"""', 'x""', '""']
    text = "a,b,c\n" + "\n".join(",".join(rng.choices(fields, k=3)) for _ in range(120))
    assert_published(publish(spark, tmp_path, text), text)


def test_headers_are_case_sensitive_and_duplicates_use_last_column(spark, tmp_path):
    text = '\ufeff\n"User",user,User,"a.`b\nc"\n1,2,3,4,5\n\n6\n'
    payloads = [
        json.loads(message.payload)
        for message in sorted(publish(spark, tmp_path, text))
    ]
    assert payloads == [
        {"User": "3", "user": "2", "a.`b\nc": "4"},
        {"User": None, "user": None, "a.`b\nc": None},
    ]


@pytest.mark.parametrize("text", ["", "\r\n\n", "User,Card"])
def test_file_without_records_publishes_nothing(spark, tmp_path, text):
    assert publish(spark, tmp_path, text) == []


def test_restart_does_not_reread_or_republish_completed_parts(spark, tmp_path):
    export_path = write(tmp_path, make_edge_case_csv())
    topic = NonIdempotentTopic(spark, room=2)
    with pytest.raises(ConnectionError):
        ExportPublisher(topic, f"{tmp_path}/progress", 1000).run(export_path)
    corrupt_files(list(tmp_path.glob("progress/copy-*/*/part=[01]/*.parquet")))

    topic.room = 100
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "333"}):
        assert ExportPublisher(topic, f"{tmp_path}/progress", 700).run(export_path) == [
            2,
            3,
        ]
    assert ExportPublisher(topic, f"{tmp_path}/progress").run(export_path) == []
    assert_published(topic.messages, make_edge_case_csv())


def test_modified_file_raises_checkpoint_mismatch(spark, tmp_path):
    publish(spark, tmp_path, "User\n1\n")
    assert not list(tmp_path.glob("progress/copy-*"))
    with pytest.raises(CheckpointMismatchError):
        publish(spark, tmp_path, "User\n1\n2\n")


def test_truncated_file_is_not_published_until_complete(spark, tmp_path):
    with pytest.raises(ValueError, match="quoted cell"):
        publish(spark, tmp_path, 'User\n1\n"2\n')
    assert_published(publish(spark, tmp_path, 'User\n1\n"2"\n'), "User\n1\n2\n")
