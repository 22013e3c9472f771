"""Tests that compaction bounds the file count of long-running jobs without changing results."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.line_counts import add_counts
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.storage import ManagedFolders, Storage
from tallyhouse.streaming.ledgers import Ledger, ChangelogLedger
from tallyhouse.streaming.parts import (
    LedgerPart,
    list_active_parts,
    select_parts_to_compact,
)
from tallyhouse.streaming.results import publish_ledger, read_ledger
from tallyhouse.streaming.steps import MicroBatch
from tallyhouse.streaming.topic_sql import maintain_sql_result
from tallyhouse.warehouse.rewrites import open_table
from tests.support import ParquetFeed, bag, remove_last_commit, create_df

COUNTS_SCHEMA = "at timestamp_ntz, line string, n bigint"
NOON = datetime(2025, 3, 11, 12)
LATER = NOON + timedelta(hours=1)


@pytest.fixture
def eager(options):
    return replace(options, fold_steps=2, grace_seconds=0)


def append_batch_counts(spark, ledger, batch_id, *timestamps):
    batch = MicroBatch(
        create_df(spark, COUNTS_SCHEMA, [(ts, "a", 1) for ts in timestamps or [NOON]]),
        batch_id,
    )
    ledger.append(batch, batch.rows)
    return batch


def list_batch_folders(output):
    return {path.name for path in Path(output).glob("period=*/step=*")}


def test_compaction_bounds_file_count(spark, output, eager):
    ledger = Ledger(spark, output, COUNTS_SCHEMA, "at", eager, add_counts)
    for batch_id in range(16):
        append_batch_counts(spark, ledger, batch_id)
        assert len(list(Path(output).rglob("*.parquet"))) <= 5
    assert (
        bag(ledger.read()) == bag(read_ledger(spark, output)) == bag([(NOON, "a", 16)])
    )


def test_replay_after_compaction_is_idempotent_and_keeps_prior_run_folders(
    spark, output, eager
):
    ledger = Ledger(spark, output, COUNTS_SCHEMA, "at", eager, add_counts)
    for batch_id in range(3):
        append_batch_counts(spark, ledger, batch_id)
    prior_run_folders = list_batch_folders(output)
    assert prior_run_folders == {"step=0", "step=1", "step=0_1", "step=2"}

    restarted_ledger = Ledger(spark, output, COUNTS_SCHEMA, "at", eager, add_counts)
    replayed_batch = append_batch_counts(spark, restarted_ledger, 2)
    assert bag(restarted_ledger.near(replayed_batch, replayed_batch.rows)) == bag(
        [(NOON, "a", 2)]
    )
    for batch_id in range(3, 8):
        append_batch_counts(spark, restarted_ledger, batch_id)
    assert bag(restarted_ledger.read()) == bag([(NOON, "a", 8)])
    assert list_batch_folders(output) == prior_run_folders | {
        "step=3_5",
        "step=6",
        "step=7",
    }


def test_single_batch_runs_keep_active_parts_bounded(spark, output, eager, run, capsys):
    for batch_id in range(12):
        append_batch_counts(
            spark,
            Ledger(spark, output, COUNTS_SCHEMA, "at", eager, add_counts),
            batch_id,
        )
        assert len(list_active_parts(Storage(spark), output)) <= 3
    assert bag(read_ledger(spark, output)) == bag([(NOON, "a", 12)])
    assert list_batch_folders(output) >= {f"step={batch_id}" for batch_id in range(12)}

    run("list-folded", output)
    superseded_folders = {
        Path(line).name for line in capsys.readouterr().out.splitlines()
    }
    assert list_batch_folders(output) - superseded_folders == {"step=0_10", "step=11"}


def test_compaction_never_spans_replayed_batch(spark, output, eager):
    ledger = Ledger(
        spark, output, COUNTS_SCHEMA, "at", replace(eager, fold_steps=99), add_counts
    )
    for batch_id in range(4):
        append_batch_counts(spark, ledger, batch_id)
    restarted_ledger = Ledger(spark, output, COUNTS_SCHEMA, "at", eager, add_counts)
    for batch_id in range(3, 9):
        append_batch_counts(spark, restarted_ledger, batch_id)
        assert bag(restarted_ledger.read()) == bag([(NOON, "a", batch_id + 1)])
    assert {"step=0_2", "step=3"} <= list_batch_folders(output)


def test_existing_reader_remains_valid_after_compaction(spark, output, options):
    ledger = Ledger(
        spark, output, COUNTS_SCHEMA, "at", replace(options, fold_steps=2), add_counts
    )
    for batch_id in range(4):
        append_batch_counts(spark, ledger, batch_id)
        if batch_id == 1:
            snapshot_df = read_ledger(spark, output)
    assert "step=0_1" in list_batch_folders(output)
    assert bag(snapshot_df) == bag([(NOON, "a", 2)])


def test_retracted_rows_do_not_reappear(spark, output, eager):
    ledger = ChangelogLedger(spark, output, COUNTS_SCHEMA, "at", eager)
    states = [
        [],
        [(NOON, "a", 1)],
        [(NOON, "a", 2)],
        [],
        [(LATER, "a", 3)],
        [(LATER, "a", 4)],
    ]
    for batch_id, (old_rows, new_rows) in enumerate(
        zip(states, [*states[1:], states[-1]])
    ):
        batch = MicroBatch(create_df(spark, COUNTS_SCHEMA, new_rows), batch_id)
        ledger.revise(batch, create_df(spark, COUNTS_SCHEMA, old_rows), batch.rows)
        assert bag(ledger.read()) == bag(new_rows)


def test_late_rows_do_not_trigger_large_part_rewrite():
    large_part, *small_parts = (
        LedgerPart(0, 0, 99),
        LedgerPart(0, 100, 100),
        LedgerPart(0, 105, 105),
    )
    assert (
        select_parts_to_compact({large_part: 10**9, **dict.fromkeys(small_parts, 500)})
        == small_parts
    )
    assert select_parts_to_compact({large_part: 10**9, small_parts[0]: 500}) == []


def test_removing_unmanaged_folder_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        ManagedFolders(spark).remove(str(tmp_path))
    assert tmp_path.exists()


def test_publish_keeps_single_bookmark_and_completes_partial_batch(
    spark, output, eager, table
):
    ledger = Ledger(spark, output, COUNTS_SCHEMA, "at", eager, add_counts)
    append_batch_counts(spark, ledger, 0, NOON)
    publish_ledger(spark, output, table)
    property_keys = set(open_table(spark, table).properties)
    append_batch_counts(spark, ledger, 0, NOON, LATER)
    for batch_id in range(1, 5):
        append_batch_counts(spark, ledger, batch_id)
    publish_ledger(spark, output, table)
    assert bag(spark.table(table).drop("period")) == bag(
        [(NOON, "a", 5), (LATER, "a", 1)]
    )
    assert set(open_table(spark, table).properties) == property_keys


def make_click_records(first_offset, names):
    values = (json.dumps({"name": name}).encode() for name in names)
    return [
        ("clicks", 0, offset, NOON, 0, None, value)
        for offset, value in enumerate(values, first_offset)
    ]


@pytest.fixture
def feed(spark, tmp_path):
    return ParquetFeed(spark, tmp_path / "feed", SCHEMAS["topic_records"])


def count_clicks(feed, output, options, *mode_args):
    sql = "SELECT name, count(*) AS n FROM messages GROUP BY name"
    source_args = feed.stream(), "clicks", "name string"
    return maintain_sql_result(
        *source_args, sql, output, f"{output}-dead", options, *mode_args
    )


def test_staged_messages_are_deleted_after_processing(feed, output, options):
    for batch_id in range(2):
        feed.add(make_click_records(2 * batch_id, ["a", "b"]))
        result_df = count_clicks(feed, output, options).finish()
        assert not list(Path(options.checkpoint, "landed").iterdir())
    assert bag(result_df) == bag([("a", 2), ("b", 2)])


def test_manually_rolled_back_checkpoint_is_rejected(feed, output, options):
    feed.add(make_click_records(0, ["a"]))
    job = count_clicks(feed, output, options)
    remove_last_commit(options.checkpoint)
    with pytest.raises(StreamingQueryException, match="rolled back"):
        count_clicks(feed, output, options).finish()
    assert bag(job.read()) == bag([("a", 1)])


def test_update_mode_writes_only_changed_groups(spark, feed, output, eager):
    batches = [[None, *"abcdefgh"], ["a"], [None], ["b"], ["a"]]
    job = count_clicks(
        feed, output, replace(eager, trigger_seconds=0), "update", ["name"]
    )
    try:
        for batch_id, names in enumerate(batches):
            feed.add(make_click_records(100 * batch_id, names))
            job.catch_up()
            assert len(list(Path(eager.checkpoint, "landed").iterdir())) == 1
    finally:
        job.stop()
    assert bag(job.read()) == bag(Counter(sum(batches, [])).items())
    assert bag(spark.read.parquet(f"{output}/period=0/step=4").select("name")) == bag(
        [("a",)]
    )
