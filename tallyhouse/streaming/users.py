"""Maintain a warehouse table of each user's current state from a directory or a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import cached
from tallyhouse.operators.messages import LOG_ORDER, get_valid_records
from tallyhouse.operators.ordering import latest_per_key
from tallyhouse.operators.users import validate_user_files, decode_user_changes
from tallyhouse.sources.files import stream_files
from tallyhouse.streaming.records import keep_dead_letters
from tallyhouse.streaming.steps import (
    RunningJob,
    MicroBatch,
    StreamOptions,
    start_foreach_batch,
)
from tallyhouse.warehouse.merge import IS_DELETED, KeyedTable

USERS_FROM_FILES_SCHEMA = (
    "name string, sex string, age int, file_path string, modified_at timestamp_ntz"
)
USERS_FROM_TOPIC_SCHEMA = (
    "user_name string, sex string, age int, changed_at timestamp_ntz"
)
QUARANTINE_SCHEMA = "file_path string, body string, reason string"


def upsert_user_files(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    quarantine_path: str,
    options: StreamOptions,
    packed: bool = False,
) -> RunningJob:
    """Monitor a directory of JSON user files and upsert the latest record per name into a table.

    The table uses `USERS_FROM_FILES_SCHEMA`. Records are ordered by file modification time, not
    arrival time, so a late-arriving older file never overwrites a newer one. Files that are not a
    JSON object or have no name are written to `quarantine_path`.
    """
    order_columns = ["modified_at", "file_path"]
    users = KeyedTable(
        spark, table_name, USERS_FROM_FILES_SCHEMA, "name", order_columns
    )
    is_invalid = F.col("status").isin("not_object", "no_name")

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        validated = validate_user_files(micro_batch.rows).withColumn(
            "body", F.when(is_invalid, F.col("body"))
        )
        with cached(validated):
            reason = F.col("status").alias("reason")
            micro_batch.write(
                validated.filter(is_invalid).select("file_path", "body", reason),
                quarantine_path,
            )
            valid_users = validated.filter(~is_invalid).drop("body", "status")
            users.upsert(latest_per_key(valid_users, ["name"], order_columns))

    return RunningJob(
        users.read,
        start_foreach_batch(
            stream_files(spark, input_dir, packed), process_micro_batch, options
        ),
    )


def apply_user_changes(
    records: DataFrame, table_name: str, dead_letter_path: str, options: StreamOptions
) -> RunningJob:
    """Apply user upserts and deletes from a topic to a table (`USERS_FROM_TOPIC_SCHEMA`).

    Spark's state store retains each user's latest change, including tombstones, and emits it for
    the users in each micro-batch. The table therefore excludes deleted users, and a late-arriving
    older change cannot reinsert them.
    """
    spark = records.sparkSession
    users = KeyedTable(spark, table_name, USERS_FROM_TOPIC_SCHEMA, "user_name")
    decoded = decode_user_changes(records)
    latest_changes = latest_per_key(
        get_valid_records(decoded).drop("topic"), ["user_name"], LOG_ORDER
    )

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        column_mapping = {"logged_at": "changed_at", "is_deletion": IS_DELETED}
        users.upsert(micro_batch.rows.withColumnsRenamed(column_mapping))

    upsert_query = start_foreach_batch(
        latest_changes, process_micro_batch, options.part("changes"), "update"
    )
    dead_letter_job = keep_dead_letters(
        decoded, dead_letter_path, options.part("faults")
    )
    return RunningJob(users.read, upsert_query, *dead_letter_job.queries)
