"""Read a streaming job's ledger from outside the job, or publish it as a warehouse table."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import schema_to_ddl
from tallyhouse.operators.line_counts import add_counts
from tallyhouse.operators.sketches import merge_sketches
from tallyhouse.storage import Storage
from tallyhouse.streaming.ledgers import SIGN_COLUMN, cancel_out
from tallyhouse.streaming.parts import (
    list_active_parts,
    iter_superseded_parts,
    scan_parts,
)
from tallyhouse.warehouse.rewrites import open_table, rewrite_partitions
from tallyhouse.warehouse.tables import create_table

# Stores the last published micro-batch ID and the periods it had written at publish time.
_PUBLISH_BOOKMARK_PROPERTY = "tallyhouse.published"


def _merge_ledger_rows(df: DataFrame) -> DataFrame:
    """Merge ledger rows as a changelog, sketches or counts, depending on the columns present."""
    if SIGN_COLUMN in df.columns:
        return cancel_out(df).drop(SIGN_COLUMN)
    if "sketch" in df.columns:
        merged = merge_sketches(df, *df.drop("n", "sketch").columns)
        return merged.withColumn("estimate", F.hll_sketch_estimate("sketch"))
    return add_counts(df)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Return the current result of the job that writes to `path`."""
    parts = list_active_parts(Storage(spark), path)
    if not parts:
        raise FileNotFoundError(f"{path} holds no result yet")
    return _merge_ledger_rows(scan_parts(spark, path, parts).drop("period"))


def iter_superseded_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the ledger directories superseded by compaction.

    They are safe to delete while the job is stopped and no earlier reader is still running.
    """
    return (part.folder(path) for part in iter_superseded_parts(Storage(spark), path))


def publish_ledger(spark: SparkSession, path: str, table_name: str) -> None:
    """Incrementally refresh `table_name` from the ledger at `path` while its job keeps running.

    The table is partitioned by period, has a few large files, and needs no merge on read.
    Only periods that have changed since the last call are rewritten.
    """
    storage = Storage(spark)
    latest_id = max(
        (part.last for part in list_active_parts(storage, path)), default=None
    )
    if latest_id is None:
        return
    # List again: only now are all micro-batches before the latest known to be complete.
    parts = list_active_parts(storage, path)

    def read_periods(periods: set[int]) -> DataFrame:
        unmerged = scan_parts(
            spark, path, [part for part in parts if part.period in periods], schema
        )
        return _merge_ledger_rows(unmerged)

    schema = schema_to_ddl(scan_parts(spark, path, parts).drop("period"))
    create_table(
        spark, table_name, schema_to_ddl(read_periods({parts[0].period})), ["period"]
    )
    table = open_table(spark, table_name)
    published_id, published_periods = json.loads(
        table.properties.get(_PUBLISH_BOOKMARK_PROPERTY, "[-1, []]")
    )
    changed_periods = {
        part.period for part in parts if part.last == published_id
    }.difference(published_periods)
    changed_periods.update(part.period for part in parts if part.last > published_id)
    if changed_periods:
        bookmark = [
            latest_id,
            [part.period for part in parts if part.last == latest_id],
        ]
        rewrite_partitions(
            table,
            [table.partition_named(period) for period in sorted(changed_periods)],
            lambda _: read_periods(changed_periods),
            bookmarks={_PUBLISH_BOOKMARK_PROPERTY: json.dumps(bookmark)},
        )
