"""Move date partitions that are past their retention period to an archive table."""

import json
import uuid
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import quoted, schema_to_ddl
from tallyhouse.warehouse.partitions import Table
from tallyhouse.warehouse.rewrites import open_table, rewrite_partitions
from tallyhouse.warehouse.tables import create_table

_EXPIRING_PROPERTY = "tallyhouse.expiring"
_ARCHIVED_PROPERTY = "tallyhouse.archived"


def _complete_pending_archival(source_table: Table, archive_name: str) -> None:
    """Complete the archival recorded on `source_table`, skipping the copy if already committed."""
    archival = json.loads(source_table.properties[_EXPIRING_PROPERTY])
    archive_table = open_table(source_table.spark, archive_name)
    if archive_table.properties.get(_ARCHIVED_PROPERTY) != archival["id"]:
        expired_df = source_table.read(archival["partitions"])
        rewrite_partitions(
            archive_table,
            archival["partitions"],
            expired_df.unionByName,
            {_ARCHIVED_PROPERTY: archival["id"]},
        )
    for partition in archival["partitions"]:
        source_table.clear(partition)
        source_table.forget(partition)
    source_table.set_properties({_EXPIRING_PROPERTY: ""})


def expire_partitions(
    spark: SparkSession, name: str, archive_name: str, retention_days: int, today: date
) -> None:
    """Move partitions older than `retention_days` as of `today` from `name` to `archive_name`.

    Both tables must be partitioned by a single date column. The null partition never expires. The
    archive table is created if needed, and its existing rows are preserved. A partition is dropped
    only after it is archived, and the next run completes an interrupted one without losing or
    duplicating rows.
    """
    source_table = open_table(spark, name)
    if len(source_table.partition_columns) != 1:
        raise ValueError(f"table {name} is not partitioned by a single day column")
    create_table(
        spark,
        archive_name,
        schema_to_ddl(source_table.read()),
        source_table.partition_columns,
    )
    if source_table.properties.get(_EXPIRING_PROPERTY):
        _complete_pending_archival(source_table, archive_name)
    cutoff_date = F.lit((today - timedelta(days=retention_days)).isoformat()).cast(
        "date"
    )
    expired_df = source_table.read().filter(
        F.col(quoted(source_table.partition_columns[0])) < cutoff_date
    )
    if partitions := sorted(source_table.partitions_of(expired_df)):
        archival = {"id": uuid.uuid4().hex, "partitions": partitions}
        source_table.set_properties({_EXPIRING_PROPERTY: json.dumps(archival)})
        _complete_pending_archival(source_table, archive_name)
