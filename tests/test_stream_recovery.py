"""Test streaming jobs against reference SQL with out-of-order input and replayed micro-batches."""

from collections import Counter
from dataclasses import replace

import pytest

from tallyhouse.operators.messages import filter_topics
from tallyhouse.plans import line_streams
from tallyhouse.session import session_settings
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.streaming import line_counts, line_monitors
from tallyhouse.streaming.topic_sql import _StagingQueue
from tallyhouse.warehouse.tables import load_table, save_table
from tests.awkward_data import rows_of
from tests.support import ParquetFeed, assert_matches_sql, bag, remove_last_commit

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TIME_COLUMN = {"socket_lines": 3, "topic_records": 3, "user_files": 1}


def make_out_of_order_batches(dataset):
    """Split a dataset into three batches: mid-range timestamps, the newest, then all other rows."""
    rows = rows_of(dataset)
    late_rows = rows[: len(rows) // 4]
    sorted_rows = sorted(
        rows[len(late_rows) :], key=lambda row: row[TIME_COLUMN[dataset]]
    )
    start = len(sorted_rows) // 30
    end = len(sorted_rows) * 2 // 3
    return [sorted_rows[start:end], sorted_rows[end:], sorted_rows[:start] + late_rows]


@pytest.fixture
def rough_run(spark, tmp_path, options):
    """Restart a job for each input batch, replaying every micro-batch except the last.

    The final run disables automatic broadcast joins to exercise the joins used on large data.
    """

    def run(dataset, start_job):
        feed = ParquetFeed(spark, tmp_path / "feed.parquet", SCHEMAS[dataset])
        for batch_index, batch in enumerate(make_out_of_order_batches(dataset)):
            if batch_index:
                remove_last_commit(options.checkpoint)
            feed.add(batch)
            with session_settings(
                spark, NO_BROADCAST_SETTINGS if batch_index == 2 else {}
            ):
                result_df = start_job(feed).finish()
        return result_df

    return run


@pytest.fixture
def dead_letters(tmp_path):
    return str(tmp_path / "dead_letters")


def read_actions_stream(feed):
    return filter_topics(feed.stream(), "actions")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (line_counts.count_lines_per_batch, line_streams.NETWORK_LINE_COUNT_SQL),
        (line_counts.count_lines_sliding, line_streams.LINE_COUNT_SLIDING_SQL),
        (line_counts.count_words_per_batch, line_streams.STREAM_WORD_COUNT_SQL),
        (line_monitors.keep_running_totals, line_streams.LINE_RUNNING_TOTALS_SQL),
        (line_monitors.flag_bursts, line_streams.LINE_BURSTS_SQL),
        (line_monitors.report_silences, line_streams.CONNECTION_SILENCES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_line_jobs_match_reference_sql(
    job, sql, rough_run, output, options, awkward_dir
):
    result_df = rough_run(
        "socket_lines", lambda feed: job(feed.stream(), output, options)
    )
    assert_matches_sql(result_df.drop("active_from"), sql, awkward_dir)


def with_actions_filter(job):
    return lambda records_df, *args: job(filter_topics(records_df, "actions"), *args)


def test_distinct_line_estimates(rough_run, output, options, awkward_dir):
    def start_job(feed):
        return line_monitors.estimate_distinct_lines(feed.stream(), output, options)

    # The sketches are exact at this low cardinality.
    sql = """
        SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS n_lines,
            count(DISTINCT line) AS distinct_lines
        FROM socket_lines GROUP BY ROLLUP (minute_start)
    """
    assert_matches_sql(rough_run("socket_lines", start_job), sql, awkward_dir)


def test_last_message_per_key_matches_stored_result(
    rough_run, output, options, awkward_dir
):
    last_sent = {}

    def send(messages_df):
        last_sent.update({message[1:3]: message for message in bag(messages_df)})

    def start_job(feed):
        return line_counts.publish_line_counts(
            feed.stream(), "counts", output, options, send=send
        )

    stored_df = rough_run("socket_lines", start_job)
    sql = f"""
        SELECT 'counts' AS topic, logged_at, encode(key_text) AS msg_key,
            encode(value_text) AS msg_value
        FROM ({line_streams.LINE_COUNTS_TO_TOPIC_SQL})
    """
    assert_matches_sql(stored_df, sql, awkward_dir)
    assert Counter(last_sent.values()) == bag(stored_df)


@pytest.fixture
def no_final_clean_up(monkeypatch):
    """Skip the final cleanup, which a job never reaches if it crashes before its last commit."""
    original_retire = _StagingQueue.retire

    def retire_if_reader_active(queue):
        if queue.reader and queue.reader.isActive:
            original_retire(queue)

    monkeypatch.setattr(_StagingQueue, "retire", retire_if_reader_active)
