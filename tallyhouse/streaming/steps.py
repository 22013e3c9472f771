"""Run a stream as a sequence of micro-batches with exactly-once semantics.

In paths and option names, *step* means a Spark micro-batch. *Batch* on its own means a fixed time
interval that results are grouped by, which is independent of micro-batch boundaries.

After a restart, Spark replays the last micro-batch with the same ID and rows. Replays are
idempotent because a micro-batch writes only under its own ID and reads only what earlier
micro-batches wrote.
"""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.frames import empty_frame, quoted
from tallyhouse.functions.times import HOUR, MINUTE
from tallyhouse.session import session_settings
from tallyhouse.storage import Storage

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamOptions:
    """Configuration for a streaming job.

    checkpoint: shared directory for the job's progress and state. Reuse it to resume the job.
    trigger_seconds: processing-time trigger interval. If None, process the available input and stop.
    period_seconds: length of the job's time partitions. A micro-batch that needs history reads the
        partitions it touches, so choose a small multiple of the time range that one micro-batch
        covers. Cannot be changed after the first run.
    settings: Spark config overrides for this job only, such as the number of shuffle partitions.
    first_step: ID of the first micro-batch. A non-replayable source needs a higher value on every
        run.
    fold_steps: number of micro-batches between compactions. A period is also compacted if earlier
        runs left more than this many directories in it.
    grace_seconds: how long superseded files are retained after compaction, for readers that have
        already listed them.
    """

    checkpoint: str
    trigger_seconds: int | None = None
    period_seconds: int = HOUR
    settings: Mapping[str, str] = field(default_factory=dict)
    first_step: int = 0
    fold_steps: int = 16
    grace_seconds: int = 10 * MINUTE

    def state_folder(self, name: str) -> str:
        """Return the path of a named state directory under the checkpoint."""
        return f"{self.checkpoint}/state/{name}"

    def with_setting(self, name: str, value: str) -> "StreamOptions":
        return replace(self, settings={**self.settings, name: value})

    def part(self, name: str) -> "StreamOptions":
        """Return options with a separate checkpoint for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows and its ID (`number`), which is stable across replays."""

    rows: DataFrame
    number: int

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def is_first(self) -> bool:
        return self.number == 0

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` to this micro-batch's partition of `folder`, overwriting it on replay."""
        df.write.parquet(f"{folder}/step={self.number}", "overwrite")


def read_output(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a job's Parquet output with `schema`, or return an empty DataFrame if it is missing."""
    empty_df = empty_frame(spark, schema)
    if not Storage(spark).exists(folder):
        return empty_df
    return (
        spark.read.schema(schema).parquet(folder).select(*map(quoted, empty_df.columns))
    )


class RunningJob:
    """A handle to a started job's streaming queries and output reader."""

    def __init__(self, read: Callable[[], DataFrame], *queries: StreamingQuery):
        self.read = read
        self.queries = queries

    def catch_up(self) -> None:
        """Block until all currently available input has been processed."""
        for query in self.queries:
            # Call twice: the first call may be satisfied by a source poll that started before it.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def finish(self) -> DataFrame:
        """Await termination and return the job's output. If any query fails, all are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()


def start_query(
    spark: SparkSession, writer: DataStreamWriter, options: StreamOptions
) -> StreamingQuery:
    """Start `writer` with `options`, using RocksDB unless the session configures a state store."""
    if options.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.trigger_seconds} seconds")
    state_store_conf = (
        {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else _ROCKSDB_STATE_SETTINGS
    )
    with session_settings(spark, {**state_store_conf, **options.settings}):
        return writer.start(
            checkpointLocation=f"{options.checkpoint}/from-{options.first_step}"
        )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` for each micro-batch of `stream`. The handler must be idempotent."""

    def process_micro_batch(df: DataFrame, batch_id: int) -> None:
        micro_batch = MicroBatch(df, options.first_step + batch_id)
        start_time = time.monotonic()
        # Spark disables adaptive query execution in stateful streams, even for these batch queries.
        with session_settings(
            micro_batch.spark, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(micro_batch)
        elapsed = time.monotonic() - start_time
        _log.info(
            "step %d of %s took %.1f s", micro_batch.number, options.checkpoint, elapsed
        )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_micro_batch
    )
    return start_query(stream.sparkSession, writer, options)
