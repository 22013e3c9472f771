"""Tests for saving, loading and modifying tables, including recovery from interrupted jobs."""

from datetime import date, datetime

import pytest

from tallyhouse.batch.words import update_word_totals
from tallyhouse.plans.tables import table_compaction
from tallyhouse.storage import Storage
from tallyhouse.warehouse.compaction import compact_table, get_partition_file_stats
from tallyhouse.warehouse.partitions import Table
from tallyhouse.warehouse.retention import expire_partitions
from tallyhouse.warehouse.rewrites import open_table
from tallyhouse.warehouse.tables import (
    TableExistsError,
    append_with_schema_evolution,
    load_table,
    save_table,
)
from tests.support import assert_matches_sql, bag, create_df

SCHEMA = "id string, n int, day int"
EXISTING_ROWS = [
    ("a", 1, 1),
    ("a", 1, 1),
    (None, 2, 1),
    ("b", 3, 2),
    ("c", 4, 3),
    ("d", 5, None),
]


@pytest.fixture
def stored(spark, table):
    save_table(create_df(spark, SCHEMA, EXISTING_ROWS), table, "error", ["day"])
    return table


def files(spark, table, where=None):
    return {
        path
        for (path,) in bag(load_table(spark, table, ["_metadata.file_path"], where))
    }


class SimulatedCrash(Exception):
    pass


def crash_during_overwrite(monkeypatch, job):
    """Crash `job` after its old files are deleted but before all new files are in place."""
    original_insert = Table.insert
    original_publish = Storage.publish

    def publish_one_file_then_crash(storage, source_path, target_path):
        original_publish(storage, source_path, target_path)
        raise SimulatedCrash

    def insert_one_row_then_crash(table, df, overwrite=False):
        original_insert(table, df.limit(1), overwrite)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "insert", insert_one_row_then_crash)
        patch.setattr(Storage, "publish", publish_one_file_then_crash)
        job()


@pytest.mark.parametrize(
    ("mode", "kept"),
    [
        ("append", EXISTING_ROWS),
        ("overwrite", []),
        ("overwrite_partitions", EXISTING_ROWS[3:]),
    ],
)
def test_save_modes_match_columns_by_name(spark, stored, mode, kept):
    save_table(
        create_df(spark, "day int, n int, id string", [(1, 9, "z")]),
        stored,
        mode,
        ["day"],
    )
    assert bag(load_table(spark, stored, ["id", "n", "day"])) == bag(
        [*kept, ("z", 9, 1)]
    )


@pytest.mark.parametrize(
    ("schema", "mode", "partition_by", "error"),
    [
        (SCHEMA, "error", ["day"], TableExistsError),
        (SCHEMA, "upsert", ["day"], ValueError),
        (SCHEMA, "append", ["n"], ValueError),
        (f"{SCHEMA}, extra int", "append", ["day"], ValueError),
    ],
)
def test_rejected_save_leaves_table_unchanged(
    spark, stored, schema, mode, partition_by, error
):
    with pytest.raises(error):
        save_table(create_df(spark, schema, [("z", 9, 1)]), stored, mode, partition_by)
    assert bag(load_table(spark, stored)) == bag(EXISTING_ROWS)


def test_load_table_prunes_partitions(spark, table, tmp_path):
    save_table(
        create_df(spark, SCHEMA, EXISTING_ROWS), table, "error", ["day"], str(tmp_path)
    )
    for path in (tmp_path / "day=1").glob("*.parquet"):
        # Corrupt the file so that the read fails unless this partition is pruned.
        path.write_text("not Parquet")
    assert bag(load_table(spark, table, ["id"], "day >= 2 AND n < 4")) == {("b",): 1}


def test_schema_evolution_preserves_existing_files(spark, stored):
    files_before = files(spark, stored)
    append_with_schema_evolution(
        create_df(spark, "device string, id string, day int", [("web", "z", 1)]), stored
    )
    assert files_before < files(spark, stored)
    assert bag(load_table(spark, stored, ["id", "n", "day", "device"])) == bag(
        [*((*row, None) for row in EXISTING_ROWS), ("z", None, 1, "web")]
    )


def test_compaction_recovers_from_crash_without_data_loss(spark, stored, monkeypatch):
    new_rows = [("e", 6, 1), ("f", 7, None)]
    save_table(create_df(spark, SCHEMA, new_rows), stored, "append")
    unchanged_files = files(spark, stored, "day > 1")

    crash_during_overwrite(monkeypatch, lambda: compact_table(spark, stored))
    compact_table(spark, stored)
    assert bag(load_table(spark, stored)) == bag(EXISTING_ROWS + new_rows)
    assert bag(get_partition_file_stats(spark, stored).select("n_files")) == {(1,): 4}
    assert files(spark, stored, "day > 1") == unchanged_files


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_compaction_writes_one_file_per_daily_partition(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT received_at::DATE AS received_day, count(*) AS n_rows, sum(strlen(line)) AS n_bytes,
            count(DISTINCT drop_no) AS files_before, 1 AS files_after
        FROM socket_lines GROUP BY received_day
    """
    assert_matches_sql(table_compaction(spark, data_dir), sql, data_dir)


def test_compaction_respects_partition_filter(spark, stored):
    save_table(create_df(spark, SCHEMA, EXISTING_ROWS), stored, "append")
    compact_table(spark, stored, where="day < 3")
    file_counts = dict(
        get_partition_file_stats(spark, stored).select("day", "n_files").collect()
    )
    assert file_counts == {1: 1, 2: 1, 3: 2, None: 2}


def test_compaction_splits_large_partition_into_multiple_files(spark, table):
    save_table(spark.range(0, 200_000, numPartitions=40), table, "error")
    ((_, n_bytes),) = bag(get_partition_file_stats(spark, table))
    compact_table(spark, table, target_bytes=n_bytes // 4 + 1)
    assert 2 <= len(files(spark, table)) <= 4
    assert bag(load_table(spark, table)) == bag(spark.range(200_000))


@pytest.mark.parametrize("has_path", [False, True])
def test_failed_overwrite_preserves_existing_rows(spark, table, output, has_path):
    layout = (["day"], output if has_path else None)
    save_table(create_df(spark, SCHEMA, EXISTING_ROWS), table, "error", *layout)
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('lost'), id) AS n", "1 AS day"
    )
    with pytest.raises(Exception, match="lost"):
        save_table(failing_df, table, "overwrite", *layout)
    assert bag(load_table(spark, table)) == bag(EXISTING_ROWS)


def test_partition_expiry_recovers_without_data_loss_or_duplicates(
    spark, table, monkeypatch
):
    def expire():
        expire_partitions(spark, table, f"{table}_archive", 7, date(2025, 1, 10))

    def append_rows(days):
        rows = [("a", day and date(2025, 1, day)) for day in days]
        save_table(
            create_df(spark, "id string, day date", rows), table, "append", ["day"]
        )

    append_rows([1, 1, 2, 3, None])
    crash_during_overwrite(monkeypatch, expire)
    expire()
    append_rows([1])
    expire()
    for table_name, days in ((table, [3, None]), (f"{table}_archive", [1, 1, 1, 2])):
        assert bag(load_table(spark, table_name).selectExpr("day(day)")) == bag(
            zip(days)
        )


def test_word_totals_update_is_idempotent_after_crash(spark, table, monkeypatch):
    def apply_load(day, body):
        rows = [(datetime(2025, 1, day), body)]
        df = create_df(spark, "modified_at timestamp_ntz, body string", rows)
        return update_word_totals(df, f"day-{day}", table)

    assert apply_load(1, "a b a")
    crash_during_overwrite(monkeypatch, lambda: apply_load(2, "b c"))
    assert not apply_load(2, "b c")
    assert not apply_load(1, "a b a")
    totals_df = load_table(spark, table).selectExpr(
        "word", "n", "day(first_day)", "day(last_day)"
    )
    assert bag(totals_df) == bag([("a", 2, 1, 1), ("b", 2, 1, 2), ("c", 1, 2, 2)])


def test_load_ids_add_no_table_properties_and_are_cleared_on_drop(spark, table):
    df = create_df(
        spark, "modified_at timestamp_ntz, body string", [(datetime(2025, 1, 1), "a")]
    )
    load_ids = ["first", "../it's: 100%", ""]
    assert update_word_totals(df, load_ids[0], table)
    properties = set(open_table(spark, table).properties)
    assert [update_word_totals(df, load_id, table) for load_id in load_ids] == [
        False,
        True,
        True,
    ]
    assert not any(update_word_totals(df, load_id, table) for load_id in load_ids)
    assert set(open_table(spark, table).properties) == properties
    assert bag(load_table(spark, table).select("n")) == bag([(3,)])
    spark.sql(f"DROP TABLE {table}")
    assert update_word_totals(df, load_ids[0], table)
