"""Resume a stopped consumer group from its committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_instant
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.messages import RECORD_COLUMNS
from tallyhouse.operators.offsets import PARTITION_ID, current_positions, is_pending
from tallyhouse.storage import Storage
from tallyhouse.streaming.records import RECORDS, SeenOffsets
from tallyhouse.streaming.steps import (
    RunningJob,
    MicroBatch,
    StreamOptions,
    read_output,
    start_foreach_batch,
)
from tallyhouse.warehouse.tables import load_table, save_table


def _load_committed_offsets(
    spark: SparkSession, commits_table: str, group: str
) -> DataFrame:
    return current_positions(
        load_table(spark, commits_table, where=F.col("group_name") == group)
    )


def _commit_offsets(df: DataFrame, commits_table: str, group: str) -> None:
    """Commit the next offset after the records in `df`, only for partitions that have advanced."""
    max_offsets_df = df.groupBy(*PARTITION_ID).agg(
        F.max("offset_no").alias("offset_no")
    )
    # Only the latest commit is used, so commit timestamps must never decrease.
    commit_time = F.greatest(from_instant(F.current_timestamp()), "committed_at")
    commits_df = (
        max_offsets_df.join(
            _load_committed_offsets(df.sparkSession, commits_table, group),
            PARTITION_ID,
            "left",
        )
        .filter(is_pending())
        .select(
            F.lit(group).alias("group_name"),
            *PARTITION_ID,
            (F.col("offset_no") + 1).alias("next_offset"),
            commit_time.alias("committed_at"),
        )
    )
    save_table(commits_df, commits_table, "append")


def resume_consumer(
    records_df: DataFrame,
    group: str,
    commits_table: str,
    output_path: str,
    options: StreamOptions,
) -> RunningJob:
    """Write the `RECORDS` rows that `group` has not consumed, then commit its new offsets.

    `commits_table` is an append-only log of offset commits. Starting offsets are read from it on
    the first run. After that, the checkpoint tracks exactly which records were consumed, so an
    out-of-order record is not lost even if a higher offset has already been committed.
    """
    spark = records_df.sparkSession
    storage = Storage(spark)
    seen_offsets = SeenOffsets(spark, options)
    offsets_df = _load_committed_offsets(spark, commits_table, group).select(
        *PARTITION_ID, "next_offset"
    )
    start_offsets_path = options.state_folder("start_positions")
    if not storage.exists(start_offsets_path):
        offsets_df.write.parquet(f"{start_offsets_path}-draft", "overwrite")
        storage.publish(f"{start_offsets_path}-draft", start_offsets_path)
    start_offsets_df = spark.read.schema(offsets_df.schema).parquet(start_offsets_path)

    def process_batch(batch: MicroBatch) -> None:
        pending_df = skew_aware_join(batch.rows, start_offsets_df, PARTITION_ID).filter(
            is_pending()
        )
        with seen_offsets.take_new(
            batch, pending_df.select(*RECORD_COLUMNS)
        ) as new_records_df:
            batch.write(new_records_df, output_path)
            _commit_offsets(new_records_df, commits_table, group)

    query = start_foreach_batch(records_df, process_batch, options)
    return RunningJob(lambda: read_output(spark, output_path, RECORDS), query)
