"""Tests for file and JDBC sources, and streaming source options and schemas, on synthetic data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from tallyhouse.session import session_settings
from tallyhouse.sources.broker import Subscription, normalize_kafka_records
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.delimited import load_delimited
from tallyhouse.sources.files import read_numbered_lines
from tallyhouse.sources.jdbc import (
    ROW_KEY,
    create_upsert_table,
    read_in_ranges,
    upsert_rows,
)
from tallyhouse.sources.json_folder import load_json_folder
from tallyhouse.sources.line_feeds import stream_socket
from tallyhouse.warehouse.tables import load_table
from tests.support import bag, create_df, get_physical_plan, write_tree


def test_load_json_folder_preserves_malformed_files(spark, tmp_path):
    files = {
        "a.json": '{"name": "ann", "age": "28"}',
        "deep er/b+c%20.json": '{\n  "name": "bo",\n  "age": 41\n}\n',
        "cut.json": '{"name": "c',
        "blank.json": " \n",
        "latin.json": b'{"name": "\xe9"}',
    }
    assert bag(
        load_json_folder(spark, write_tree(tmp_path, files), "name string, age string")
    ) == {
        ("a.json", "ann", "28", None): 1,
        ("deep er/b+c%20.json", "bo", "41", None): 1,
        ("cut.json", None, None, files["cut.json"]): 1,
    }


def test_load_delimited_parses_fields_and_partition_dates(spark, tmp_path):
    files = {
        "dt=2025-03-10/a b": "ann\x0128\r\n\n\\N\x01x\x01more",
        "dt=none/c": "bo\n",
    }
    df = load_delimited(spark, write_tree(tmp_path, files), "name string, age int")
    path, day = "dt=2025-03-10/a b", date(2025, 3, 10)
    assert bag(df) == {
        (path, 0, "ann", 28, day, 2): 1,
        (path, 1, "", None, day, 1): 1,
        (path, 2, None, None, day, 3): 1,
        ("dt=none/c", 0, "bo", None, None, 1): 1,
    }


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    folder = write_tree(
        tmp_path, {name: "\n".join(map(str, range(3000))) for name in "ab"}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = bag(read_numbered_lines(spark, folder))
    assert actual == bag(
        (name, line_no, str(line_no)) for name in "ab" for line_no in range(3000)
    )


def test_jdbc_partitions_are_balanced_with_skewed_keys(spark, database, table):
    keys = [*range(700), *(2**power for power in range(20, 63)), -(2**63), None]
    source_df = create_df(spark, "id bigint", [(key,) for key in keys])
    database.write(source_df, table)
    partitioned_df = read_in_ranges(spark, database, table, "id", 8)
    partition_sizes = bag(partitioned_df.select(F.spark_partition_id())).values()
    assert bag(partitioned_df) == bag(source_df)
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 1.3 * len(keys) / 8
    assert "*GreaterThan(id,5)" in get_physical_plan(partitioned_df.filter("id > 5"))


def test_upsert_matches_keys_exactly_and_is_idempotent(spark, database, table):
    def upsert(rows):
        df = create_df(spark, "name string, n int", rows)
        create_upsert_table(df, database, table)
        upsert_rows(df, database, table, ["name"])

    upsert([("a", 1), ("a ", 2), ("A", 3), ("", 4), (None, 5)])
    for _ in range(2):
        upsert([("a", 6), (None, 7)])
    with pytest.raises(ValueError, match="not unique"):
        upsert([("a", 8), ("a", 9)])
    actual = bag(database.read(spark, table).drop(ROW_KEY))
    assert actual == bag([("a", 6), ("a ", 2), ("A", 3), ("", 4), (None, 7)])


def test_socket_source_is_streaming_with_expected_schema(spark):
    lines_df = stream_socket(spark, "sender.invalid", 9999)
    assert lines_df.isStreaming
    assert lines_df.dtypes == [("line", "string"), ("received_at", "timestamp_ntz")]


def test_subscription_builds_kafka_connector_options():
    offsets = {"a": {0: 5, 1: 2**33}}
    config = {"security.protocol": "SSL"}
    assert Subscription(
        "broker.invalid:9092", ["a"], offsets, 500, config
    ).connector_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "a",
        "startingOffsets": '{"a": {"0": 5, "1": 8589934592}}',
        "maxOffsetsPerTrigger": "500",
    }


@pytest.mark.parametrize(
    "arguments",
    [([],), ("a",), (["a"], "oldest"), (["a"], {"b": {0: 1}}), (["a"], "latest", 0)],
)
def test_subscription_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Subscription("broker.invalid:9092", *arguments)


def test_subscription_filters_archive_by_topic_and_starting_offsets(spark):
    rows = [("a", 0, 4), ("a", 0, 5), ("a", 1, 0), ("b", 0, 9)]
    archive_df = create_df(
        spark, "topic string, partition_no bigint, offset_no bigint", rows
    )
    for starting_offsets, expected in (
        ("earliest", rows[:3]),
        ({"a": {0: 5}}, rows[1:3]),
    ):
        subscription = Subscription("broker.invalid:9092", ["a"], starting_offsets)
        assert bag(subscription.pick_from(archive_df)) == bag(expected)


def test_kafka_records_are_normalized_to_archive_schema(spark):
    kafka_df = spark.sql("""
        SELECT X'6B' AS key, X'FF' AS value, 'a' AS topic, 3 AS partition, 7L AS offset,
            timestamp_micros(1) AS timestamp, 1 AS timestampType
    """)
    row = ("a", 3, 7, datetime(1970, 1, 1, microsecond=1), 1, b"k", b"\xff")
    expected_df = create_df(spark, SCHEMAS["topic_records"], [row])
    assert normalize_kafka_records(kafka_df).dtypes == expected_df.dtypes
    assert bag(normalize_kafka_records(kafka_df)) == bag(expected_df)
