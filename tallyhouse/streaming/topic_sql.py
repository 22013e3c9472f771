"""Run SQL over a message stream, producing a continuously updated result or one result per batch."""

from collections import deque
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.frames import (
    as_subquery,
    empty_frame,
    materialize,
    quoted,
    run_sql,
    schema_to_ddl,
)
from tallyhouse.functions.times import interval_start
from tallyhouse.operators.joins import null_safe_semi_join
from tallyhouse.operators.line_counts import BATCH_SECONDS
from tallyhouse.operators.messages import (
    get_valid_records,
    decode_values,
    filter_topics,
)
from tallyhouse.sources.datasets import stream_parquet
from tallyhouse.storage import ManagedFolders, Storage
from tallyhouse.streaming.ledgers import Ledger, ChangelogLedger
from tallyhouse.streaming.parts import list_active_parts, scan_parts
from tallyhouse.streaming.records import start_decoded_steps, start_record_steps
from tallyhouse.streaming.steps import (
    RunningJob,
    MicroBatch,
    StreamOptions,
    read_output,
    start_foreach_batch,
)

_UNSUPPORTED_QUERY_MESSAGE = "this query cannot be answered per batch"
_STEP, _GROUP = "_step_number", "_group"
# Without this, idle progress events soon replace the progress of a query's last micro-batch.
_NO_IDLE_PROGRESS_SETTING = ("spark.sql.streaming.noDataProgressEventInterval", "3650d")


def _with_batch_id(micro_batch: MicroBatch) -> DataFrame:
    return micro_batch.rows.withColumn(_STEP, F.lit(micro_batch.number).cast("bigint"))


class _StagingQueue:
    """A file-based queue between two streaming queries that retains only unconsumed rows."""

    def __init__(self, spark: SparkSession, checkpoint: str, schema: str):
        self.reader: StreamingQuery | None = None
        self._storage = ManagedFolders(spark)
        self._checkpoint = checkpoint
        self._landed = f"{checkpoint}/landed"
        self._retired = f"{checkpoint}/retired"
        self._waiting: deque[int] = deque()
        self._storage.make_folder(self._landed)
        staging_schema = f"{schema}, {_STEP} bigint"
        staged = stream_parquet(
            spark, f"{self._landed}/*", staging_schema, whole_arrivals=True
        )
        self.rows = staged.observe("handover", F.max(_STEP)).drop(_STEP)

    def put(self, micro_batch: MicroBatch) -> None:
        # The reader tracks files by name, so a replay must not rewrite published files.
        if self._storage.exists(f"{self._landed}/{micro_batch.number}"):
            return
        with self._storage.scratch_folder(self._checkpoint) as temp_dir:
            _with_batch_id(micro_batch).write.parquet(f"{temp_dir}/rows")
            self._storage.publish(
                f"{temp_dir}/rows", f"{self._landed}/{micro_batch.number}"
            )
        self._waiting.append(micro_batch.number)

    def retire(self) -> None:
        """Delete micro-batches the reader has committed. Must not run while it is listing files."""
        progress = self.reader and self.reader.lastProgress
        (last_committed_id,) = (
            progress and progress.observedMetrics.get("handover") or [None]
        )
        if last_committed_id is None:
            return
        marker_ids = self._storage.numbered_folders(self._retired, "step")
        self._storage.claim(f"{self._retired}/step={progress.batchId}")
        for marker in (
            f"{self._retired}/step={n}" for n in marker_ids if n < progress.batchId
        ):
            if marker in self._storage:
                self._storage.remove(marker)
        while self._waiting and self._waiting[0] <= last_committed_id:
            self._storage.remove(f"{self._landed}/{self._waiting.popleft()}")

    def check_not_retired(self, micro_batch: MicroBatch) -> None:
        """Raise if a reader micro-batch's files were deleted, as Spark would treat it as empty."""
        if any(
            micro_batch.number <= n
            for n in self._storage.numbered_folders(self._retired, "step")
        ):
            raise RuntimeError(
                f"{self._checkpoint} was rolled back past messages that are gone"
            )


def _list_published_results(storage: Storage, output: str) -> dict[int, str]:
    """Return the directories in `output` that hold a complete result, keyed by micro-batch ID."""
    paths = (f"{output}/turn-{slot}" for slot in range(2))
    return {
        batch_id: path
        for path in paths
        for batch_id in storage.numbered_folders(path, ".step")
    }


def _publish_result(micro_batch: MicroBatch, output: str) -> None:
    """Write the result to the inactive slot, so the current one stays readable during the write."""
    storage = Storage(micro_batch.spark)
    published = _list_published_results(storage, output)
    is_first_slot_active = published and published[max(published)].endswith("0")
    target_dir = f"{output}/turn-{1 if is_first_slot_active else 0}"
    micro_batch.rows.write.parquet(target_dir, "overwrite")
    storage.make_folder(f"{target_dir}/.step={micro_batch.number}")


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row for each group, by micro-batch ID."""
    latest_row = F.max_by(F.struct(*map(quoted, versions.columns)), _STEP).alias("row")
    return versions.groupBy(_GROUP).agg(latest_row).select("row.*")


def read_answer(
    spark: SparkSession, output: str, schema: str | None = None
) -> DataFrame:
    """Read a result written in "complete" or "update" mode. Requires `schema` if none exists yet."""
    storage = Storage(spark)
    if published := _list_published_results(storage, output):
        return spark.read.load(published[max(published)], "parquet", schema)
    if parts := list_active_parts(storage, output):
        return _get_latest_versions(scan_parts(spark, output, parts)).drop(
            "period", _STEP, _GROUP
        )
    if schema is None:
        raise FileNotFoundError(f"{output} holds no answer yet")
    return empty_frame(spark, schema)


def _make_result_writer(
    result: DataFrame,
    output: str,
    options: StreamOptions,
    output_mode: str,
    keys: Sequence[str],
) -> Callable[[MicroBatch], None]:
    if output_mode == "complete":
        return lambda micro_batch: _publish_result(micro_batch, output)
    if output_mode == "append":
        return lambda micro_batch: micro_batch.write(micro_batch.rows, output)

    def add_version_columns(micro_batch: MicroBatch) -> DataFrame:
        return _with_batch_id(micro_batch).withColumn(
            _GROUP, F.struct(*map(quoted, keys))
        )

    schema = schema_to_ddl(add_version_columns(MicroBatch(result, 0)))
    epoch_expr = "TIMESTAMP_NTZ '1970-01-01'"
    ledger = Ledger(
        result.sparkSession, output, schema, epoch_expr, options, _get_latest_versions
    )
    return lambda micro_batch: ledger.append(
        micro_batch, add_version_columns(micro_batch)
    )


def maintain_sql_result(
    records: DataFrame,
    topic: str,
    value_schema: str,
    sql: str,
    output: str,
    dead_letter_path: str,
    options: StreamOptions,
    output_mode: str = "complete",
    keys: Sequence[str] = (),
) -> RunningJob:
    """Incrementally maintain the result of `sql` over all messages of `topic` in `output`.

    The query reads the ``messages`` view, which has the fields of `value_schema` plus topic,
    partition_no, offset_no and logged_at. `output_mode` controls what each micro-batch writes:

    - "complete", for aggregations: a full new result for `read_answer`.
    - "append", for row-level queries: the new rows.
    - "update", for high-cardinality aggregations: only the changed groups. `read_answer` returns
      the latest row per `keys`. Not suitable for a HAVING clause that a group can stop satisfying,
      because its last row would remain in the result.

    One query decodes each record once into a staging directory. A second runs `sql` incrementally
    over that directory, so Spark's state holds only the query's own groups. Staged rows are deleted
    once they are reflected in the result.
    """
    if output_mode not in ("complete", "append", "update"):
        raise ValueError(
            f"output_mode must be complete, append or update, not {output_mode!r}"
        )
    if (output_mode == "update") != bool(keys):
        raise ValueError("keys are needed in output_mode update, and in no other")
    spark = records.sparkSession
    decoded = decode_values(filter_topics(records, topic), value_schema)
    staging = _StagingQueue(
        spark, options.checkpoint, schema_to_ddl(get_valid_records(decoded))
    )
    result = run_sql(sql, messages=staging.rows)
    write_result = _make_result_writer(result, output, options, output_mode, keys)

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        staging.check_not_retired(micro_batch)
        staging.retire()
        write_result(micro_batch)

    decode_query = start_decoded_steps(
        decoded, staging.put, dead_letter_path, options.part("decode")
    )
    if options.trigger_seconds is None:
        decode_query.awaitTermination()
    try:
        result_options = options.part("answer").with_setting(*_NO_IDLE_PROGRESS_SETTING)
        staging.reader = start_foreach_batch(
            result, process_micro_batch, result_options, output_mode
        )
    except Exception:
        decode_query.stop()
        raise
    if options.trigger_seconds is None:
        staging.reader.awaitTermination()
        staging.retire()
    read_result = read_output if output_mode == "append" else read_answer
    return RunningJob(
        lambda: read_result(spark, output, schema_to_ddl(result)),
        decode_query,
        staging.reader,
    )


def _query_each_batch(
    messages: DataFrame, affected_batches: DataFrame, sql: str
) -> DataFrame:
    """Run `sql` independently on the messages of each affected batch, in a single Spark query.

    `sql` becomes a lateral subquery, which Spark decorrelates to also group and rank by batch.
    """
    return messages.sparkSession.sql(
        f"""
        SELECT batch.batch_start, answer.*
        FROM (SELECT DISTINCT batch_start FROM {{touched}}) AS batch,
        LATERAL (
            WITH messages AS (
                SELECT * EXCEPT (batch_start) FROM {{stored}} WHERE batch_start = batch.batch_start
            )
            SELECT * FROM {as_subquery(sql)}
        ) AS answer
        """,
        stored=messages,
        touched=affected_batches,
    )


def _infer_result_schema(
    spark: SparkSession, message_schema: str, sql: str, base_dir: str
) -> str:
    """Infer the schema by running `sql` on a stored dummy row, as some queries fail only at runtime."""
    dummy_df = spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{message_schema}>) AS row)"
    )
    with Storage(spark).scratch_folder(base_dir) as temp_dir:
        sample_df = materialize(
            dummy_df.withColumn("batch_start", F.localtimestamp()), f"{temp_dir}/probe"
        )
        try:
            result = _query_each_batch(sample_df, sample_df, sql)
            result.write.save(format="noop", mode="overwrite")
        except (PySparkException, Py4JJavaError) as error:
            # Ignore other errors, such as division by zero, which are caused by the dummy row.
            if isinstance(error, AnalysisException) or "INTERNAL_ERROR" in str(error):
                raise ValueError(
                    f"{_UNSUPPORTED_QUERY_MESSAGE}: {str(error)[:500]}"
                ) from error
    return schema_to_ddl(result)


def run_sql_per_batch(
    records: DataFrame,
    topic: str,
    value_schema: str,
    sql: str,
    output: str,
    options: StreamOptions,
    batch_seconds: int = BATCH_SECONDS,
) -> RunningJob:
    """Run `sql` independently for each batch of logged_at and store the results with batch_start.

    The ``messages`` view is the same as in `maintain_sql_result`, but holds a single batch. It is
    not a stream, so distinct counts, ranking and limits are supported. A late-arriving record
    causes its batch to be recomputed. Constructs that Spark cannot run per batch, such as ROLLUP,
    raise ValueError before the job starts.
    """
    spark = records.sparkSession
    decoded = get_valid_records(
        decode_values(filter_topics(records, topic), value_schema)
    )
    batched = decoded.withColumn(
        "batch_start", interval_start("logged_at", batch_seconds)
    )
    message_schema = schema_to_ddl(batched)
    result_schema = _infer_result_schema(spark, message_schema, sql, options.checkpoint)
    state_dir = options.state_folder("messages")
    messages = Ledger(spark, state_dir, message_schema, "batch_start", options)
    results = ChangelogLedger(spark, output, result_schema, "batch_start", options)

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        messages.append(micro_batch, micro_batch.rows)
        stale = null_safe_semi_join(
            results.near(micro_batch, micro_batch.rows), micro_batch.rows, "batch_start"
        )
        stored_messages = messages.through(micro_batch, micro_batch.rows)
        results.revise(
            micro_batch,
            stale,
            _query_each_batch(stored_messages, micro_batch.rows, sql),
        )

    return RunningJob(
        results.read, start_record_steps(batched, process_micro_batch, options)
    )
