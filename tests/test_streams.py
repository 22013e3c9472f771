"""Tests for streaming job behavior across micro-batches, on synthetic data."""

import os
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tallyhouse.operators.messages import filter_topics
from tallyhouse.plans.line_streams import network_line_count_print
from tallyhouse.sources import datasets
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.deliveries import Inbox
from tallyhouse.sources.line_feeds import stream_text_folder
from tallyhouse.streaming import line_counts, line_monitors
from tallyhouse.streaming.archives import replay_topics
from tallyhouse.streaming.consumers import resume_consumer
from tallyhouse.streaming.ledgers import ChangelogLedger
from tallyhouse.streaming.results import publish_ledger, read_ledger
from tallyhouse.streaming.steps import MicroBatch
from tallyhouse.streaming.topic_sql import (
    run_sql_per_batch,
    maintain_sql_result,
    read_answer,
)
from tallyhouse.streaming.users import upsert_user_files
from tallyhouse.warehouse.tables import create_table, load_table, save_table
from tests.support import ParquetFeed, bag, remove_last_commit, create_df, write_tree


def at(second):
    return datetime(1970, 1, 2) + timedelta(seconds=second)


@pytest.fixture
def lines(spark, tmp_path):
    return ParquetFeed(
        spark, tmp_path / "lines", "received_at timestamp_ntz, line string"
    )


@pytest.fixture
def records(spark, tmp_path):
    return ParquetFeed(spark, tmp_path / "records", SCHEMAS["topic_records"])


def make_kafka_record(offset, value, second=0):
    return ("sales", 0, offset, at(second), 0, None, value.encode())


def test_prints_top_ten_lines_per_batch(lines, output, options):
    blocks = []
    lines.add(
        [(at(1), letter) for letter in "abcdefghijkk"] + [(at(10), None), (at(19), "z")]
    )
    line_counts.count_lines_per_batch(
        lines.stream(), output, options, show=blocks.append
    ).finish()
    lines.add([(at(11), "z")])
    line_counts.count_lines_per_batch(
        lines.stream(), output, options, show=blocks.append
    ).finish()
    assert [block.splitlines() for block in blocks] == [
        [
            "Time: 1970-01-02 00:00:00",
            "(k,2)",
            *(f"({letter},1)" for letter in "abcdefghi"),
            "...",
        ],
        ["Time: 1970-01-02 00:00:10", "(z,1)", "(null,1)"],
        ["Time: 1970-01-02 00:00:10", "(z,2)", "(null,1)"],
    ]


def test_long_running_job_processes_new_text_files(spark, tmp_path, output, options):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    live_options = replace(options, trigger_seconds=1)
    job = line_counts.count_lines_per_batch(
        stream_text_folder(spark, str(inbox)), output, live_options
    )
    try:
        for second, text in ((1, "A\nB\r\n\nA"), (2, "A\n"), (12, "A\n")):
            temp_file = tmp_path / "draft"
            temp_file.write_bytes(text.encode())
            os.utime(temp_file, (0, 86_400 + second))
            temp_file.rename(inbox / f"{second}.txt")
            job.catch_up()
    finally:
        job.stop()
    expected = [(at(0), "A", 3), (at(0), "B", 1), (at(0), "", 1), (at(10), "A", 1)]
    assert bag(job.read().drop("batch_end")) == bag(expected)


def test_late_file_does_not_overwrite_newer_record(
    spark, tmp_path, table, output, options
):
    inbox = tmp_path / "inbox"
    for name, second, age in (("new.json", 20, 29), ("late/old.json", 10, 28)):
        write_tree(inbox, {name: f'{{"name": "ann", "age": "{age}"}}'})
        os.utime(inbox / name, (0, 86_400 + second))
        users_df = upsert_user_files(spark, str(inbox), table, output, options).finish()
    assert bag(users_df) == {("ann", None, 29, "new.json", at(20)): 1}


def test_micro_batches_are_counted_independently(lines, output, options):
    for letters in ("aab", "", "a"):
        if letters:
            lines.add([(at(0), letter) for letter in letters])
        df = line_counts.count_lines_per_micro_batch(
            lines.stream(), output, options
        ).finish()
    assert bag(df) == bag([(0, "a", 2), (0, "b", 1), (1, "a", 1)])


def test_counts_accumulate_across_connections(spark, tmp_path, output, options):
    for name in ("first", "second"):
        connection = ParquetFeed(
            spark, tmp_path / name, "received_at timestamp_ntz, line string"
        )
        connection.add([(at(3), "a")])
        job = line_counts.count_live_lines(
            connection.stream(), output, options, show=None
        )
        df = job.finish()
    assert bag(df) == {(at(0), at(10), "a", 2): 1}


def test_redelivery_replaces_previous_counts(spark, tmp_path, output, options):
    inbox = Inbox(str(tmp_path / "inbox"), "line string")
    for batch_id, letters in ((0, "aab"), (1, "a"), (0, "ac")):
        create_df(spark, inbox.schema, letters).write.parquet(
            inbox.folder(batch_id), "overwrite"
        )
        line_counts.count_lines_per_delivery(spark, inbox, output, options).finish()
    df = line_counts.count_lines_per_delivery(spark, inbox, output, options).finish()
    assert bag(df) == bag([(0, "a", 1), (0, "c", 1), (1, "a", 1)])


def test_closed_window_is_emitted_once_and_evicted_from_state(
    spark, tmp_path, output, options
):
    feed = ParquetFeed(spark, tmp_path / "lines", "sent_at timestamp_ntz, line string")
    for batch_index, seconds in enumerate(([1, 5, 19], [9, 20], [2, 25, 60])):
        if batch_index:
            remove_last_commit(options.checkpoint)
        feed.add([(None, "a"), *((at(second), "a") for second in seconds)])
        job = line_counts.count_lines_with_watermark(feed.stream(), output, options)
        df = job.finish()
    assert bag(df) == bag([(at(0), "a", 3), (at(10), "a", 1), (at(20), "a", 2)])
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 1


def test_existing_output_rejects_different_checkpoint_or_period_length(
    lines, output, options
):
    lines.add([(at(0), "a")])
    line_counts.count_lines_per_batch(lines.stream(), output, options).finish()
    for conflicting_options in (
        options.part("other"),
        replace(options, period_seconds=60),
    ):
        with pytest.raises(ValueError):
            line_counts.count_lines_per_batch(
                lines.stream(), output, conflicting_options
            )


def test_publish_rewrites_only_changed_partitions(spark, lines, table, output, options):
    def publish(*seconds):
        lines.add([(at(second), "a") for second in seconds])
        df = line_counts.count_lines_per_batch(lines.stream(), output, options).finish()
        publish_ledger(spark, output, table)
        assert bag(load_table(spark, table).drop("period")) == bag(df)
        return set(load_table(spark, table).inputFiles())

    files_before = publish(0, 3600)
    publish(7200)
    files_after = publish(3601)
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        2,
        3,
        1,
    )


def test_publish_removes_retracted_rows(spark, tmp_path, table, output, options):
    feed = ParquetFeed(
        spark, tmp_path / "lines", "conn_id bigint, received_at timestamp_ntz"
    )
    for seconds, expected_count in (([0, 400], 1), ([200], 0)):
        feed.add([(1, at(second)) for second in seconds])
        line_monitors.report_silences(feed.stream(), output, options).finish()
        publish_ledger(spark, output, table)
        assert load_table(spark, table).count() == expected_count


def test_read_ledger_estimates_distinct_counts_from_sketches(
    spark, lines, output, options
):
    for letters in ("ab", "bc"):
        lines.add([(at(0), letter) for letter in letters])
        line_monitors.estimate_distinct_lines(lines.stream(), output, options).finish()
    assert bag(read_ledger(spark, output).drop("sketch")) == {(at(0), 4, 3): 1}


def test_append_mode_sql_on_long_running_stream(records, tmp_path, output, options):
    sql = "SELECT n * 2 AS twice FROM messages"
    live_options = replace(options, trigger_seconds=1)
    job = maintain_sql_result(
        records.stream(),
        "sales",
        "n int",
        sql,
        output,
        str(tmp_path / "dead"),
        live_options,
        "append",
    )
    try:
        for offsets in ([0, 1], [1, 2]):
            records.add(
                [make_kafka_record(offset, f'{{"n": {offset}}}') for offset in offsets]
            )
            job.catch_up()
    finally:
        job.stop()
    assert bag(job.read()) == bag([(0,), (2,), (4,)])


@pytest.mark.parametrize(
    ("sql", "first", "second"),
    [
        ("SELECT count(*) AS answer FROM messages WHERE n > 5", 2, 0),
        ("SELECT n FROM messages ORDER BY n DESC LIMIT 1", 9, 2),
    ],
)
def test_sql_runs_independently_per_batch(records, output, options, sql, first, second):
    timestamps = {7: 0, 9: 9, 1: 10, 2: 11}
    records.add(
        [make_kafka_record(n, f'{{"n": {n}}}', ts) for n, ts in timestamps.items()]
    )
    job = run_sql_per_batch(records.stream(), "sales", "n int", sql, output, options)
    assert bag(job.finish()) == bag([(at(0), first), (at(10), second)])


def test_message_schema_supports_map_columns(records, tmp_path, output, options):
    records.add([make_kafka_record(0, '{"tags": {"a": 1}}')] * 2)
    query = (
        "sales",
        "tags map<string,int>",
        "SELECT sum(tags['a']) AS a FROM messages",
    )
    job = maintain_sql_result(
        records.stream(), *query, output, str(tmp_path / "dead"), options
    )
    assert bag(job.finish()) == {(1,): 1}


def test_new_consumer_resumes_from_committed_offsets(spark, records, table, options):
    def resume(name):
        sales_df = filter_topics(records.stream(), "sales")
        opts = options.part(name)
        return resume_consumer(
            sales_df, "group", table, f"{opts.checkpoint}-output", opts
        ).finish()

    create_table(spark, table, SCHEMAS["offset_commits"])
    records.add([make_kafka_record(offset, "") for offset in (4, 5, 5)])
    assert bag(resume("first").select("offset_no")) == bag([(4,), (5,)])
    assert resume("second").isEmpty()
    assert bag(load_table(spark, table, ["next_offset"])) == {(6,): 1}


def test_network_line_count_print_writes_to_stdout(spark, awkward_dir, capsys):
    top_lines_df = network_line_count_print(spark, awkward_dir)
    stdout = capsys.readouterr().out
    assert (
        stdout.count("Time: ") == top_lines_df.select("batch_start").distinct().count()
    )
    assert "(w,7" in stdout


def test_watermark_drops_no_rows_from_large_pre_epoch_batch(
    spark, output, options, monkeypatch
):
    monkeypatch.setattr(datasets, "_STEP_BYTES_PER_CORE", 1)
    inbox = Inbox(f"{output}-inbox", "sent_at timestamp_ntz, line string")
    event_times = [datetime(1960, 1, 1, hour) for hour in (9, 7, 5, 3, 1)]
    for sent_at in event_times:
        create_df(spark, inbox.schema, [(sent_at, "a")]).write.parquet(
            inbox.folder(0), "append"
        )
    df = line_counts.count_lines_with_watermark(
        inbox.stream(spark), output, options
    ).finish()
    assert bag(df) == bag((sent_at, "a", 1) for sent_at in event_times[1:])


@pytest.fixture
def periods_read(monkeypatch):
    """Track the periods whose prior state is read by micro-batches, as hours since `at(0)`."""
    hours = set()
    original_before = ChangelogLedger._before

    def record_periods(ledger, batch, periods):
        hours.update(period // 3600 - 24 for period in periods)
        return original_before(ledger, batch, periods)

    monkeypatch.setattr(ChangelogLedger, "_before", record_periods)
    return hours


def test_idle_connections_are_not_reprocessed(
    spark, tmp_path, output, options, periods_read
):
    feed = ParquetFeed(
        spark, tmp_path / "lines", "conn_id bigint, received_at timestamp_ntz"
    )
    for batch in ([(hour, at(hour * 3600)) for hour in range(24)], [(3, at(90_000))]):
        feed.add(batch)
        gaps_df = line_monitors.report_silences(feed.stream(), output, options).finish()
    assert gaps_df.count() == 24 and periods_read == {3}
    rewritten_df = spark.read.parquet(output).filter("step = 1").select("conn_id")
    assert bag(rewritten_df) == {(3,): 2, (23,): 1}
    assert spark.read.parquet(options.state_folder("active/*")).count() == 2


def test_failed_micro_batch_preserves_previous_result(spark, records, output, options):
    def process_record(offset, n):
        records.add([make_kafka_record(offset, f'{{"n": {n}}}')])
        query = ("sales", "n int", "SELECT 6 div sum(n) AS share FROM messages")
        maintain_sql_result(
            records.stream(), *query, output, f"{output}-dead", options
        ).finish()

    process_record(0, 2)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        process_record(1, -2)
    assert bag(read_answer(spark, output)) == {(3,): 1}


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT n, count(*) AS c FROM messages GROUP BY ROLLUP (n)",
        "SELECT count(*) c FROM messages WHERE n IN (SELECT n FROM messages WHERE offset_no > 0)",
    ],
)
def test_unsupported_per_batch_sql_is_rejected_at_startup(
    records, output, options, sql
):
    with pytest.raises(ValueError, match="cannot be answered per batch"):
        run_sql_per_batch(records.stream(), "sales", "n int", sql, output, options)


def test_rate_limited_replay_resumes_after_crash(spark, output, options, monkeypatch):
    rows = [
        make_kafka_record(offset, "")
        for offset in (1, 5, 5, 6, 2**40, 2**40 + 9, 2**41)
    ]
    archive_df = create_df(spark, SCHEMAS["topic_records"], rows)
    original_write = MicroBatch.write

    def write_then_crash(batch, batch_df, folder):
        original_write(batch, batch_df, folder)
        assert batch.number == 0, "stopped"

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(MicroBatch, "write", write_then_crash)
        replay_topics(archive_df, ["sales"], {"sales": {0: 2}}, 2, output, options)
    replay_topics(archive_df, ["sales"], {"sales": {0: 2}}, 2, output, options)
    replayed_df = spark.read.parquet(output).select("step", "offset_no")
    assert bag(replayed_df) == bag(
        [(0, 5), (0, 6), (1, 2**40), (1, 2**40 + 9), (2, 2**41)]
    )
