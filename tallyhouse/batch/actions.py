"""Batch jobs that load archived action topic records into the warehouse actions table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import cached, schema_to_ddl, repartition_small_scan
from tallyhouse.operators.messages import (
    LOG_ORDER,
    get_valid_records,
    decode_actions,
    repair_actions,
    get_rejected_records,
    clear_valid_raw_bytes,
)
from tallyhouse.operators.ordering import latest_per_key
from tallyhouse.storage import Storage
from tallyhouse.streaming.records import DEAD_LETTERS
from tallyhouse.streaming.steps import read_output
from tallyhouse.warehouse.merge import merge_into
from tallyhouse.warehouse.rewrites import open_table
from tallyhouse.warehouse.tables import (
    append_with_schema_evolution,
    create_table,
    save_table,
)

ACTION_COLUMNS = [
    "action_id",
    "user_name",
    "action_type",
    "amount",
    "acted_at",
    "log_day",
]


def _decode_valid_actions(records_df: DataFrame) -> DataFrame:
    return get_valid_records(decode_actions(records_df.distinct()))


def append_actions(records_df: DataFrame, table: str) -> None:
    """Append all valid actions to `table`, adding ``device`` to its schema if missing."""
    append_with_schema_evolution(
        _decode_valid_actions(records_df).select(*ACTION_COLUMNS, "device"), table
    )


def overwrite_action_partitions(records_df: DataFrame, table: str) -> None:
    """Overwrite only the daily partitions of `table` that have actions in `records_df`."""
    columns = records_df.sparkSession.table(table).columns
    save_table(
        _decode_valid_actions(records_df).select(*columns),
        table,
        "overwrite_partitions",
        ["log_day"],
    )


def merge_actions(records_df: DataFrame, table: str, dead_letter_dir: str) -> None:
    """Upsert the latest record for each action id into `table`.

    `dead_letter_dir` is overwritten with the records that cannot be decoded or have no id.
    """
    reason = F.coalesce("reason", F.when(F.col("action_id").isNull(), "no_id"))
    decoded_df = decode_actions(repartition_small_scan(records_df)).withColumn(
        "reason", reason
    )
    with cached(clear_valid_raw_bytes(decoded_df)) as cached_df:
        get_rejected_records(cached_df).distinct().write.parquet(
            dead_letter_dir, "overwrite"
        )
        updates_df = latest_per_key(
            get_valid_records(cached_df), ["action_id"], LOG_ORDER
        )
        merge_into(
            table,
            updates_df.select(*records_df.sparkSession.table(table).columns),
            "action_id",
        )


def redrive_actions(
    spark: SparkSession, dead_letter_dir: str, table: str, rejected_dir: str
) -> None:
    """Insert each dead-letter record that `repair_actions` can fix into `table` exactly once.

    `rejected_dir` is overwritten with the rest, including their raw bytes and rejection reason.
    `dead_letter_dir` is never modified, so a redrive is safe to rerun or interrupt.
    """
    storage = Storage(spark)
    join_keys = ["partition_no", "offset_no"]
    if f"{storage.qualified(dead_letter_dir)}/".startswith(
        f"{storage.qualified(rejected_dir)}/"
    ):
        raise ValueError("the unmended records need a folder of their own")
    with cached(
        repair_actions(read_output(spark, dead_letter_dir, DEAD_LETTERS).distinct())
    ) as repaired_df:
        valid_df = get_valid_records(repaired_df).select(*join_keys, *ACTION_COLUMNS)
        create_table(spark, table, schema_to_ddl(valid_df), ["log_day"])
        target = open_table(spark, table)
        # An interrupted run may have written a new partition without registering it in the catalog.
        spark.catalog.recoverPartitions(table)
        missing_df = valid_df.join(
            target.read(target.partitions_of(valid_df)), join_keys, "left_anti"
        )
        target.insert(target.balanced(missing_df))
        get_rejected_records(repaired_df).write.parquet(rejected_dir, "overwrite")
