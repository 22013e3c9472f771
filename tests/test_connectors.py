"""Tests for the socket and Kafka commands, using mocked Spark connectors and synthetic rows."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.streaming.results import read_ledger
from tallyhouse.warehouse.tables import load_table
from tests.support import bag, write_tree

KAFKA_RECORDS_SQL = """
    SELECT binary('ann') AS key, binary('{"id": "a", "amount": 5}') AS value, 'sales' AS topic,
        0 AS partition, id AS offset, timestamp_seconds(id) AS timestamp, 0 AS timestampType
    FROM range(7, 9)
"""


@pytest.fixture
def connect(spark, monkeypatch, tmp_path):
    """Return a helper that mocks the streaming source with query rows and captures its options."""

    def mock_source(sql):
        df = spark.sql(sql)
        source_dir = str(tmp_path / "connector")
        captured_options = {}
        df.write.parquet(source_dir)

        def mock_load(reader, **options):
            captured_options.update(options)
            return reader.schema(df.schema).parquet(source_dir)

        monkeypatch.setattr(DataStreamReader, "load", mock_load)
        return captured_options

    return mock_source


def test_count_lines_reads_from_socket(connect, run, output, options, capsys):
    read_options = connect(
        "SELECT 'A' AS value, timestamp_seconds(id) AS timestamp FROM range(8, 11)"
    )
    io_args = {"output": output, "checkpoint": options.checkpoint}
    run("count-lines", "--once", socket="sender.invalid:9999", **io_args)
    assert (read_options["format"], read_options["host"], read_options["port"]) == (
        "socket",
        "sender.invalid",
        9999,
    )
    assert capsys.readouterr().out.splitlines()[1::2] == ["(A,2)", "(A,1)"]


def test_topic_batch_sql_reads_from_kafka(spark, connect, run, output, options):
    read_options = connect(KAFKA_RECORDS_SQL)
    starting_offsets = '{"sales": {"0": 7}}'
    run(
        "topic-batch-sql",
        "sales",
        "--once",
        brokers="broker.invalid:9092",
        starting_offsets=starting_offsets,
        max_records=100,
        value_schema="amount int",
        sql="SELECT sum(amount) AS total FROM messages",
        output=output,
        checkpoint=options.checkpoint,
    )
    assert read_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "sales",
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": "100",
    }
    assert bag(read_ledger(spark, output).select("total")) == {(10,): 1}


def test_land_actions_ingests_from_kafka(spark, connect, run, table, output, options):
    connect(KAFKA_RECORDS_SQL)
    io_args = {"table": table, "dead_letters": output, "checkpoint": options.checkpoint}
    run("land-actions", "sales", "--once", brokers="broker.invalid:9092", **io_args)
    assert bag(load_table(spark, table, ["offset_no", "amount"])) == bag(
        [(7, 5), (8, 5)]
    )


def test_send_counts_matches_kafka_sink_schema(
    run, monkeypatch, tmp_path, output, options
):
    writes = []

    def mock_save(writer, **kwargs):
        writes.append(
            (
                kwargs["format"],
                writer._df.dtypes,
                bag(writer._df.select("topic", "key")),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    input_dir = write_tree(tmp_path / "inbox", {"a.txt": "A\nA\n"})
    io_args = {
        "text_folder": input_dir,
        "outbox": output,
        "checkpoint": options.checkpoint,
    }
    run("send-counts", "counts", "--once", brokers="broker.invalid:9092", **io_args)
    expected_dtypes = [("topic", "string"), ("key", "binary"), ("value", "binary")]
    assert writes == [("kafka", expected_dtypes, {("counts", b"A"): 1})]
