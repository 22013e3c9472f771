"""Rate-limited replay of archived records into a streaming job from given starting offsets."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.messages import filter_topics
from tallyhouse.operators.offsets import PARTITION_ID
from tallyhouse.operators.ordering import with_blockwise_windows
from tallyhouse.sources.broker import Subscription
from tallyhouse.sources.deliveries import Replay
from tallyhouse.streaming.records import RECORDS
from tallyhouse.streaming.steps import (
    RunningJob,
    StreamOptions,
    read_output,
    start_foreach_batch,
)

StartPosition = str | datetime | Mapping[str, Mapping[int, int]]

_OFFSET_BLOCK_BITS = 16


def select_backlog(
    records_df: DataFrame, topics: Sequence[str], start: StartPosition
) -> DataFrame:
    """Select records of `topics` starting from "earliest", `Subscription` offsets or a timestamp.

    Given a UTC timestamp, each partition starts at the lowest offset logged at or after that time.
    Partitions with no such offset are skipped.
    """
    if not isinstance(start, datetime):
        return Subscription("", topics, start).pick_from(records_df)
    filtered_df = filter_topics(records_df, *topics)
    start_offsets_df = (
        filtered_df.filter(
            F.col("logged_at") >= F.lit(start.isoformat()).cast("timestamp_ntz")
        )
        .groupBy(*PARTITION_ID)
        .agg(F.min("offset_no").alias("first_offset"))
    )
    joined_df = skew_aware_join(filtered_df, start_offsets_df, PARTITION_ID, "inner")
    return joined_df.filter("offset_no >= first_offset").select(*records_df.columns)


def run_rate_limited(
    df: DataFrame,
    limit: int,
    start_job: Callable[[DataFrame, StreamOptions], RunningJob],
    options: StreamOptions,
) -> DataFrame:
    """Run a job over archived records, with at most `limit` per partition in each micro-batch.

    Records are deduplicated and assigned a 1-based batch number, step_no. The batches are saved in
    the checkpoint on the first run, so an interrupted job resumes where it left off.
    """
    ranked_df = with_blockwise_windows(
        df.distinct(),
        PARTITION_ID,
        ["offset_no"],
        F.shiftright("offset_no", _OFFSET_BLOCK_BITS),
        running_sum={"place": F.lit(1)},
    )
    batched_df = ranked_df.withColumn(
        "step_no", F.expr(f"int((place - 1) div {limit:d} + 1)")
    )
    rebalanced_df = batched_df.drop("place").hint("rebalance", "step_no")
    replay = Replay(rebalanced_df, "step_no", options.state_folder("replay"))
    job = start_job(
        replay.inbox.stream(df.sparkSession), replace(options, trigger_seconds=0)
    )
    try:
        job.catch_up()
        for batch_number in replay.numbers:
            replay.deliver(batch_number)
            job.catch_up()
    finally:
        job.stop()
    return job.read()


def run_subscription(
    archive_df: DataFrame,
    subscription: Subscription,
    start_job: Callable[[DataFrame, StreamOptions], RunningJob],
    options: StreamOptions,
) -> DataFrame:
    """Run a job over the archived records matching `subscription`, applying its rate limit.

    The limit is split evenly across partitions, with a minimum of one record each per micro-batch.
    """
    records_df = subscription.pick_from(archive_df)
    num_partitions = records_df.select(*PARTITION_ID).distinct().count()
    partition_limit = (subscription.max_records_per_step or 2**62) // max(
        num_partitions, 1
    )
    return run_rate_limited(records_df, max(partition_limit, 1), start_job, options)


def replay_topics(
    records_df: DataFrame,
    topics: Sequence[str],
    start: StartPosition,
    limit: int,
    output_path: str,
    options: StreamOptions,
) -> DataFrame:
    """Replay the records from `select_backlog` to `output_path` and return the written rows.

    Each micro-batch contains at most `limit` records per partition.
    """
    if limit < 1:
        raise ValueError(f"the limit must be positive, not {limit}")

    def start_job(df: DataFrame, job_options: StreamOptions) -> RunningJob:
        query = start_foreach_batch(
            df, lambda batch: batch.write(batch.rows, output_path), job_options
        )
        schema = f"step_no int, {RECORDS}"
        return RunningJob(
            lambda: read_output(records_df.sparkSession, output_path, schema), query
        )

    return run_rate_limited(
        select_backlog(records_df, topics, start), limit, start_job, options
    )
