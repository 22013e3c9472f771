"""Crash-safe rewrites that replace table partitions with a transformation of their rows.

An overwrite deletes old files before the new ones are in place. To avoid data loss, the new rows
are first staged in a sibling directory of the table, and a table property points to that directory
until the overwrite completes. If the next writer finds the property set, it retries the overwrite.
For a partitioned Parquet table, the staged files are the final data files and are renamed into
place.

Concurrent writers are not supported. Readers are not isolated: during an overwrite, and between an
interruption and the next `open_table`, they may see a mix of old and new partitions.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Collection, Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import Transform
from tallyhouse.session import session_settings
from tallyhouse.storage import Storage
from tallyhouse.warehouse.partitions import PARTITIONED_WRITE_SETTINGS, Table

_STAGED_PROPERTY = "tallyhouse.staged"
_LAST_LOAD_PROPERTY = "tallyhouse.last_load"

_log = logging.getLogger(__name__)


def open_table(spark: SparkSession, name: str) -> Table:
    """Open a table for writing, first completing any interrupted rewrite."""
    table = Table(spark, name)
    if table.properties.get(_STAGED_PROPERTY):
        _log.warning("completing a rewrite of table %s that was stopped", name)
        _commit_staged_rewrite(table)
    return table


def rewrite_partitions(
    table: Table,
    partitions: Collection[str] | None,
    transform: Transform,
    bookmarks: Mapping[str, str] | None = None,
    arrange: Transform | None = None,
) -> None:
    """Overwrite `partitions` with the result of applying `transform` to their rows.

    Output rows must belong to `partitions`. Pass None to rewrite all partitions and allow new ones.
    `bookmarks` are saved as table properties once the new rows are in place, so a job can track its
    progress. `arrange` repartitions the rows across the tasks that write the table's files.
    """
    if partitions is not None and not partitions:
        return
    storage = Storage(table.spark)
    existing_df = table.read(partitions)
    # Validate types before staging: staged rows that the table rejects would block it permanently.
    output_df = table.in_table_order(transform(existing_df)).to(existing_df.schema)
    with storage.scratch_folder(_get_parent_path(table)) as staging_dir:
        with session_settings(output_df.sparkSession, PARTITIONED_WRITE_SETTINGS):
            writer = (arrange or table.balanced)(output_df).write
            writer.parquet(f"{staging_dir}/rows", partitionBy=table.partition_columns)
        staged_partitions = table.partitions_of(_staged(table, staging_dir))
        if partitions is None:
            partitions = staged_partitions | table.partitions_of(existing_df)
        if unexpected_partitions := staged_partitions.difference(partitions):
            raise ValueError(
                f"the rewrite has rows for other partitions, such as {min(unexpected_partitions)}"
            )
        empty_partitions = sorted(set(partitions) - staged_partitions)
        manifest = {
            "filled": sorted(staged_partitions),
            "emptied": empty_partitions,
            "bookmarks": dict(bookmarks or {}),
        }
        storage.write_text(f"{staging_dir}/note.json", json.dumps(manifest))
        table.set_properties({_STAGED_PROPERTY: posixpath.basename(staging_dir)})
        _commit_staged_rewrite(table)


def rewrite_partitions_once(
    table: Table, load_id: str, partitions: Collection[str] | None, transform: Transform
) -> bool:
    """Call `rewrite_partitions` unless `load_id` has already completed. Return False if skipped.

    The latest load is stored as a bookmark, so it is committed together with its rows. Before the
    next load replaces that bookmark, it is saved as a marker in a sibling directory of the table.
    """
    storage = Storage(table.spark)
    last_marker = table.properties.get(_LAST_LOAD_PROPERTY)
    marker_dir = (
        posixpath.dirname(last_marker) if last_marker else f"loads-{uuid.uuid4().hex}"
    )
    marker = f"{marker_dir}/{sha256(load_id.encode()).hexdigest()}"
    if marker == last_marker or storage.exists(f"{_get_parent_path(table)}/{marker}"):
        return False
    if last_marker:
        storage.make_folder(f"{_get_parent_path(table)}/{last_marker}")
    rewrite_partitions(
        table, partitions, transform, bookmarks={_LAST_LOAD_PROPERTY: marker}
    )
    return True


def _get_parent_path(table: Table) -> str:
    return posixpath.dirname(table.location.rstrip("/"))


def _staged(table: Table, staging_dir: str) -> DataFrame:
    return table.spark.read.schema(table.spark.table(table.name).schema).parquet(
        f"{staging_dir}/rows"
    )


def _rename_staged_partitions(
    table: Table, staging_dir: str, partitions: Collection[str]
) -> None:
    storage = Storage(table.spark)
    if not storage.exists(f"{staging_dir}/cleared"):
        for partition in partitions:
            table.clear(partition)
            table.forget(partition)
        storage.make_folder(f"{staging_dir}/cleared")
    for path, _, _ in storage.files(f"{staging_dir}/rows"):
        if path.endswith(".parquet"):
            storage.publish(f"{staging_dir}/rows/{path}", f"{table.location}/{path}")
    table.spark.catalog.recoverPartitions(table.name)


def _commit_staged_rewrite(table: Table) -> None:
    """Overwrite the table from its staging directory. This operation is idempotent."""
    staging_dir = f"{_get_parent_path(table)}/{table.properties[_STAGED_PROPERTY]}"
    manifest = json.loads(Storage(table.spark).read_text(f"{staging_dir}/note.json"))
    if (
        table.partition_columns
        and table.file_format == "parquet"
        and not table.is_bucketed
    ):
        _rename_staged_partitions(table, staging_dir, manifest["filled"])
    else:
        table.insert(_staged(table, staging_dir), overwrite=True)
    for partition in manifest["emptied"]:
        table.clear(partition)
        table.forget(partition)
    table.set_properties({**manifest["bookmarks"], _STAGED_PROPERTY: ""})
