"""Tests for the data lake, stored tables, CSV exports, the catalog and topics."""

import os
import random
from datetime import date, datetime
from itertools import count
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardlake import session
from cardlake.operators.frames import create_small_dataframe
from cardlake.schemas import MESSAGE_SCHEMA
from cardlake.sources import queries
from cardlake.sources.files import read_transactions_csv
from cardlake.sources.folders import Folder
from cardlake.sources.stored import StoredTable
from cardlake.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.support import NOON, payment, make_transactions_df, values


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), "part string, key string, n int", "part")


def rows(table, *records):
    return create_small_dataframe(
        table.spark, records, "part string, key string, n int"
    )


def read_table_values(table):
    return values(table.read(), "part", "key", "n")


def test_csv_columns_are_mapped_by_header_name(spark, tmp_path):
    text = '\ufeffCard,Note,User\r\n1,x,"two\r\nlines"\r\n"",x, a\\ \r\n'
    (tmp_path / "export.csv").write_bytes(text.encode())
    actual = values(
        read_transactions_csv(spark, str(tmp_path)), "card_id", "user_id", "zip"
    )
    assert actual == [("", " a\\ ", None), ("1", "two\nlines", None)]


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    ("header", "user"),
    [("User,Card,User", "c"), ("User,Card,user", "a"), (",Card,User", "c")],
)
def test_csv_reader_uses_last_exact_header_match(
    spark, tmp_path, header, user, multi_line
):
    for name in ("one.csv", "two.csv"):
        (tmp_path / name).write_text(f"{header}\na,b,c\n")
    export_df = read_transactions_csv(spark, str(tmp_path), multi_line)
    assert values(export_df, "user_id", "card_id") == [(user, "b")] * 2


@pytest.mark.parametrize("more", ["", ",Zip,Zip"])
def test_csv_reader_rejects_mismatched_headers(spark, tmp_path, more):
    (tmp_path / "one.csv").write_text(f"User,Card{more}\na,b{more}\n")
    (tmp_path / "two.csv").write_text(f"Card,User{more}\nb,a{more}\n")
    with pytest.raises((ValueError, Py4JJavaError), match="header"):
        read_transactions_csv(spark, str(tmp_path)).collect()


def test_large_csv_is_split_into_multiple_partitions(spark, tmp_path):
    lines = [f'{n}," a, ""b"" "\r\n' for n in range(2000)]
    (tmp_path / "export.csv").write_bytes(
        "".join(["User,Merchant Name\r\n", *lines]).encode()
    )
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        export_df = read_transactions_csv(
            spark, f"{tmp_path}/export.csv", multi_line=False
        )
        assert len(set(values(export_df, F.spark_partition_id()))) > 3
        actual = values(export_df, "user_id", "merchant_name")
    assert actual == sorted((str(n), ' a, "b" ') for n in range(2000))


def test_append_is_idempotent_per_write_id(table):
    for write_id in (0, 0, 1, 0, "march", "march"):
        table.append(rows(table, ("a", str(write_id), 1)), write_id)
    assert read_table_values(table) == [("a", "0", 1), ("a", "1", 1), ("a", "march", 1)]


def test_upsert_matches_null_keys_and_skips_unaffected_partitions(table):
    table.replace(rows(table, ("a", "x", 1), (None, None, 2), (None, "y", 3)))
    original_files = table.read(["a"]).inputFiles()
    table.upsert(rows(table, (None, None, 20), ("b", "z", 4)), ["key"])
    assert read_table_values(table) == [
        ("a", "x", 1),
        ("b", "z", 4),
        (None, "y", 3),
        (None, None, 20),
    ]
    assert table.read(["a"]).inputFiles() == original_files


def test_failed_write_leaves_table_unchanged(table):
    table.replace(rows(table, ("a", "x", 1)))
    with pytest.raises(PySparkException, match="on purpose"):
        table.replace(table.read().withColumn("n", F.raise_error(F.lit("on purpose"))))
    assert read_table_values(table) == [("a", "x", 1)]


def test_concurrent_write_conflict_fails_slower_writer(
    spark, table, tmp_path, monkeypatch
):
    slow_writer = StoredTable(spark, str(tmp_path), partition_by="part")

    def stage_after_concurrent_commit(df):
        table.append(rows(table, ("a", "faster", 1)))
        return StoredTable.stage(slow_writer, df)

    monkeypatch.setattr(slow_writer, "stage", stage_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        slow_writer.append(rows(table, ("a", "slower", 1)))
    assert read_table_values(slow_writer) == [("a", "faster", 1)]


def test_replace_exposes_one_version_to_external_readers_and_deletes_only_own_files(
    spark, table, tmp_path
):
    StoredTable(spark, str(tmp_path), partition_by="part").replace(
        rows(table, ("a", "old", 0))
    )
    rows(table, ("a", "foreign", 0)).write.parquet(
        str(tmp_path), "append", partitionBy="part"
    )
    for n in range(3):
        table.replace(rows(table, ("a", "new", n), (f"only{n}", "new", n)))

    assert read_table_values(table) == [("a", "new", 2), ("only2", "new", 2)]
    on_disk = values(spark.read.parquet(str(tmp_path)), "part", "key", "n")
    assert on_disk == [("a", "foreign", 0), *read_table_values(table)]
    assert values(spark.read.parquet(f"{tmp_path}/_retired/part=a"), "key") == ["old"]
    assert not any((tmp_path / "_staging").iterdir())


@pytest.mark.parametrize("n_moves", range(5))
def test_interrupted_replace_recovers_without_data_loss(
    spark, tmp_path, monkeypatch, n_moves
):
    def open_table():
        return StoredTable(spark, str(tmp_path), partition_by="part")

    old_rows = [("a", "old", 0), ("b", "old", 0)]
    new_rows = [("a", "new", 1), ("c", "new", 1)]
    open_table().replace(rows(open_table(), *old_rows))
    original_move, move_counter = Folder.move, count()

    def fail_after_n_moves(folder, source, target):
        if next(move_counter) >= n_moves:
            raise OSError("storage is away")
        original_move(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is away"
    ):
        patch.setattr(Folder, "move", fail_after_n_moves)
        open_table().replace(rows(open_table(), *new_rows))
    assert read_table_values(open_table()) == (new_rows if n_moves else old_rows)
    assert values(
        spark.read.parquet(str(tmp_path)), "part", "key", "n"
    ) == read_table_values(open_table())


def test_extreme_partition_dates_round_trip(spark, tmp_path):
    timestamps = [
        datetime(1000, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59),
    ]
    table = StoredTable(spark, str(tmp_path), partition_by="event_day")
    tx = make_transactions_df(spark, map(payment, timestamps))
    table.replace(tx)
    assert values(table.read(table.partitions_of(tx)), "event_ts") == timestamps


def test_kafka_record_conversion_round_trips(spark):
    schema = (
        "key binary, value binary, headers array<struct<key:string,value:binary>>, "
        "partition int, offset bigint, timestamp timestamp"
    )
    records_df = create_small_dataframe(
        spark, [(b"USD", b"{}", [("rate_source", b"xml")], 2, 9, NOON)], schema
    )
    messages_df = from_kafka(records_df)
    assert (
        messages_df.dtypes == create_small_dataframe(spark, [], MESSAGE_SCHEMA).dtypes
    )
    assert (
        to_kafka(messages_df).collect()
        == records_df.select("key", "value", "headers").collect()
    )


def test_kafka_reads_from_earliest_offset_with_batch_limit(spark):
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "payments", {"minPartitions": "64"}
    )
    expected = {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }
    assert topic.source_options(500).items() >= expected.items()
    assert (
        topic.sink_options().items()
        >= {"topic": "payments", "kafka.acks": "all"}.items()
    )


def test_folder_topic_rejects_batch_limit_below_messages_per_file(spark, tmp_path):
    with pytest.raises(ValueError, match="smaller than"):
        FolderTopic(spark, str(tmp_path), messages_per_file=100).stream(
            max_per_batch=10
        )


def test_workspace_is_created_in_shared_dir(spark):
    assert session.create_workspace(spark).startswith(session.get_shared_dir(spark))


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(("n_rows", "n_files"), [(40, 2), (40_000, 4)])
def test_fill_shuffles_only_to_avoid_small_files(spark, tmp_path, n_rows, n_files):
    table = StoredTable(spark, str(tmp_path), partition_by="part")
    table.fill(spark.range(n_rows, numPartitions=2).selectExpr("id", "id % 2 AS part"))
    assert len(table.files()) == n_files
    assert values(table.read(), "id", "part") == [(n, n % 2) for n in range(n_rows)]
