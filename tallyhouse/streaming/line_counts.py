"""Streaming line and word counts over a stream of (line, received_at).

A batch is an epoch-aligned tumbling window of received_at. Unless noted otherwise, a job's output
is independent of arrival order, micro-batch boundaries and restarts.
"""

import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.frames import cached
from tallyhouse.functions.times import (
    DAY,
    epoch_seconds,
    from_instant,
    seconds,
    to_instant,
)
from tallyhouse.operators.joins import skew_aware_join, null_safe_semi_join
from tallyhouse.operators.line_counts import (
    BATCH_SECONDS,
    add_counts,
    count_lines,
    count_per_batch,
    sum_sliding_windows,
    top_per_batch,
    with_batch,
)
from tallyhouse.operators.word_counts import count_words
from tallyhouse.sources.deliveries import Inbox
from tallyhouse.sources.line_feeds import stream_text_folder
from tallyhouse.streaming.ledgers import Ledger, ChangelogLedger
from tallyhouse.streaming.steps import (
    RunningJob,
    MicroBatch,
    StreamOptions,
    read_output,
    start_query,
    start_foreach_batch,
)

BATCH_COUNTS_SCHEMA = (
    "batch_start timestamp_ntz, batch_end timestamp_ntz, line string, n bigint"
)
WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, line string, n bigint"
)
SLICE_COUNTS_SCHEMA = "slice_start timestamp_ntz, line string, n bigint"
WORD_COUNTS_SCHEMA = "batch_start timestamp_ntz, word string, n bigint"
MESSAGES_SCHEMA = (
    "topic string, logged_at timestamp_ntz, msg_key binary, msg_value binary"
)
COUNT_MESSAGE_SCHEMA = "batch_start bigint, line string, n bigint"

_SECONDS_BEFORE_EPOCH = 719_162 * DAY


def print_batches(top_lines: DataFrame, show: Callable[[str], None] = print) -> None:
    """Print the output of `top_per_batch` as one text block per batch, in chronological order.

    Each block contains the batch time, its (line,count) pairs, and "..." if it was truncated.
    """
    pair = F.format_string("(%s,%d)", "line", "n")
    pairs = F.sort_array(F.collect_list(F.struct("place", pair.alias("pair"))))["pair"]
    header = F.concat(F.lit("Time: "), F.col("batch_start").cast("string"))
    text = F.concat_ws("\n", header, pairs, F.when(F.bool_or("has_more"), "..."))
    blocks = (
        top_lines.groupBy("batch_start").agg(text.alias("text")).orderBy("batch_start")
    )
    for block in blocks.select("text").toLocalIterator():
        show(block.text)


def count_lines_per_batch(
    lines: DataFrame,
    output: str,
    options: StreamOptions,
    batch_seconds: int = BATCH_SECONDS,
    show: Callable[[str], None] | None = None,
) -> RunningJob:
    """Count each line's occurrences per batch and write them to `output` (`BATCH_COUNTS_SCHEMA`).

    The job is stateless: each micro-batch appends partial counts, which are summed on read. If
    `show` is set (e.g. ``print``), each micro-batch also displays the ten most frequent lines of
    every batch it updated. A batch is displayed again if it receives more lines later.
    """
    ledger = Ledger(
        lines.sparkSession,
        output,
        BATCH_COUNTS_SCHEMA,
        "batch_start",
        options,
        add_counts,
    )
    batch_end = F.col("batch_start") + seconds(batch_seconds)

    def compute_counts(micro_batch: MicroBatch) -> DataFrame:
        return count_per_batch(micro_batch.rows, batch_seconds).withColumn(
            "batch_end", batch_end
        )

    def write_counts(micro_batch: MicroBatch) -> None:
        ledger.append(micro_batch, compute_counts(micro_batch))

    def write_and_show_counts(micro_batch: MicroBatch) -> None:
        with cached(compute_counts(micro_batch)) as counts:
            ledger.append(micro_batch, counts)
            print_batches(
                top_per_batch(ledger.completed(micro_batch, counts, "batch_start")),
                show,
            )

    handler = write_and_show_counts if show else write_counts
    query = start_foreach_batch(lines.select("received_at", "line"), handler, options)
    return RunningJob(ledger.read, query)


def count_live_lines(
    lines: DataFrame,
    output: str,
    options: StreamOptions,
    batch_seconds: int = BATCH_SECONDS,
    show: Callable[[str], None] | None = print,
) -> RunningJob:
    """Count and print lines per batch from a non-replayable source, such as `stream_socket`.

    Each run opens a new connection with fresh offsets. Micro-batch IDs start at the current epoch
    milliseconds, so the run appends to the output of earlier runs instead of overwriting it.
    """
    run_options = replace(options, first_step=time.time_ns() // 1_000_000)
    return count_lines_per_batch(lines, output, run_options, batch_seconds, show)


def count_lines_per_micro_batch(
    lines: DataFrame, output: str, options: StreamOptions
) -> RunningJob:
    """Count lines within each micro-batch and write them as (step, line, n).

    No timestamps are required, but micro-batch boundaries can differ between runs.
    """

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        micro_batch.write(count_lines(micro_batch.rows), output)

    query = start_foreach_batch(lines.select("line"), process_micro_batch, options)
    schema = "step bigint, line string, n bigint"
    return RunningJob(lambda: read_output(lines.sparkSession, output, schema), query)


def count_text_per_trigger(
    spark: SparkSession,
    input_dir: str,
    output: str,
    checkpoint: str,
    trigger_seconds: int | None = BATCH_SECONDS,
) -> RunningJob:
    """Monitor a directory of text files and count the new lines found by each trigger.

    The result is (batch_no, line, n), where batch_no is the index among non-empty triggers.
    """
    lines = stream_text_folder(spark, input_dir, whole_arrivals=True)
    job = count_lines_per_micro_batch(
        lines, output, StreamOptions(checkpoint, trigger_seconds)
    )

    def read_counts() -> DataFrame:
        counts = job.read()
        batch_no = F.count("*").over(Window.orderBy("step")) - 1
        batch_numbers = (
            counts.select("step").distinct().withColumn("batch_no", batch_no)
        )
        return skew_aware_join(counts, batch_numbers, ["step"]).select(
            "batch_no", "line", "n"
        )

    return RunningJob(read_counts, *job.queries)


def count_lines_per_delivery(
    spark: SparkSession, inbox: Inbox, output: str, options: StreamOptions
) -> RunningJob:
    """Count the lines of each delivery in `inbox`, partitioning the output by delivery ID.

    The stream only identifies deliveries with new files, which are then recounted in full. A resent
    delivery therefore overwrites its counts, and one that spans micro-batches ends up complete.
    """

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        if delivery_ids := [row[0] for row in micro_batch.rows.distinct().collect()]:
            counts = count_lines(
                inbox.read(micro_batch.spark, *delivery_ids), inbox.column
            )
            writer = counts.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(output, "overwrite", inbox.column)

    query = start_foreach_batch(
        inbox.stream(spark).select(inbox.column), process_micro_batch, options
    )
    schema = f"{inbox.column} int, line string, n bigint"
    return RunningJob(lambda: read_output(spark, output, schema), query)


def count_lines_sliding(
    lines: DataFrame,
    output: str,
    options: StreamOptions,
    window_seconds: int = 3 * BATCH_SECONDS,
    slide_seconds: int = BATCH_SECONDS,
) -> RunningJob:
    """Count lines in `window_seconds` windows sliding by `slide_seconds` (`WINDOW_COUNTS_SCHEMA`)."""
    if window_seconds % slide_seconds:
        raise ValueError("window_seconds must be a multiple of slide_seconds")
    ledger = Ledger(
        lines.sparkSession,
        output,
        WINDOW_COUNTS_SCHEMA,
        "window_start",
        options,
        add_counts,
    )

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        slide_counts = count_per_batch(micro_batch.rows, slide_seconds)
        ledger.append(
            micro_batch,
            sum_sliding_windows(slide_counts, window_seconds, slide_seconds),
        )

    query = start_foreach_batch(
        lines.select("received_at", "line"), process_micro_batch, options
    )
    return RunningJob(ledger.read, query)


def count_words_per_batch(
    lines: DataFrame,
    output: str,
    options: StreamOptions,
    batch_seconds: int = BATCH_SECONDS,
) -> RunningJob:
    """Count each word's occurrences per batch and write them to `output` (`WORD_COUNTS_SCHEMA`)."""
    ledger = Ledger(
        lines.sparkSession,
        output,
        WORD_COUNTS_SCHEMA,
        "batch_start",
        options,
        add_counts,
    )

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        batched = with_batch(micro_batch.rows, batch_seconds)
        ledger.append(micro_batch, count_words(batched, "line", "batch_start"))

    query = start_foreach_batch(
        lines.select("received_at", "line"), process_micro_batch, options
    )
    return RunningJob(ledger.read, query)


def count_lines_with_watermark(
    lines: DataFrame,
    output: str,
    options: StreamOptions,
    window_seconds: int = BATCH_SECONDS,
    watermark_delay_seconds: int = BATCH_SECONDS,
) -> RunningJob:
    """Count lines per tumbling window of sent_at, using a watermark (`SLICE_COUNTS_SCHEMA`).

    A window closes once a line sent `watermark_delay_seconds` after its end arrives. It is emitted
    once, never updated, and evicted from state. Lines that arrive after their window has closed
    are dropped, as are those with a null sent_at. Each micro-batch must therefore contain complete
    deliveries, as those from `Inbox.stream` do.
    """
    spark = lines.sparkSession
    # Spark's watermark starts at the Unix epoch, so shift all timestamps past it by whole windows.
    shift = seconds((_SECONDS_BEFORE_EPOCH // window_seconds + 1) * window_seconds)
    counts = (
        lines.select(to_instant(F.col("sent_at") + shift).alias("sent_at"), "line")
        .withWatermark("sent_at", f"{watermark_delay_seconds} seconds")
        .groupBy(F.window("sent_at", f"{window_seconds} seconds"), "line")
        .agg(F.count("*").alias("n"))
        .select(
            (from_instant("window.start") - shift).alias("slice_start"), "line", "n"
        )
    )
    query = start_query(
        spark, counts.writeStream.format("parquet").option("path", output), options
    )
    return RunningJob(lambda: read_output(spark, output, SLICE_COUNTS_SCHEMA), query)


def publish_line_counts(
    lines: DataFrame,
    topic: str,
    outbox: str,
    options: StreamOptions,
    batch_seconds: int = BATCH_SECONDS,
    send: Callable[[DataFrame], None] | None = None,
) -> RunningJob:
    """Maintain one message per batch and line in `outbox` (`MESSAGES_SCHEMA`).

    The key is the line, the value is JSON matching `COUNT_MESSAGE_SCHEMA`, and the timestamp is the
    batch end. A late-arriving line updates its message. `send` receives each micro-batch's new and
    updated messages to forward to a broker. Messages carry totals rather than deltas, so duplicates
    are harmless to a consumer that keeps the latest message per batch and line.
    """
    ledger = ChangelogLedger(
        lines.sparkSession, outbox, MESSAGES_SCHEMA, "logged_at", options
    )
    batch_end = F.col("batch_start") + seconds(batch_seconds)
    decoded_count = F.from_json(
        F.col("msg_value").cast("string"), COUNT_MESSAGE_SCHEMA
    )["n"]

    def encode_messages(counts: DataFrame) -> DataFrame:
        batch_start_ms = (epoch_seconds("logged_at") - batch_seconds) * 1000
        line = F.col("msg_key").cast("string")
        payload = F.struct(batch_start_ms.alias("batch_start"), line.alias("line"), "n")
        return counts.select(
            F.lit(topic).alias("topic"),
            "logged_at",
            "msg_key",
            F.to_json(payload, {"ignoreNullFields": "false"})
            .cast("binary")
            .alias("msg_value"),
        )

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        counts = count_per_batch(micro_batch.rows, batch_seconds).select(
            batch_end.alias("logged_at"),
            F.col("line").cast("binary").alias("msg_key"),
            "n",
        )
        stale = null_safe_semi_join(
            ledger.near(micro_batch, counts), counts, "logged_at", "msg_key"
        )
        published = stale.select("logged_at", "msg_key", decoded_count)
        updated = encode_messages(
            counts if micro_batch.is_first else add_counts(counts.union(published))
        )
        ledger.revise(micro_batch, stale, updated)
        if send:
            send(updated)

    query = start_foreach_batch(
        lines.select("received_at", "line"), process_micro_batch, options
    )
    return RunningJob(ledger.read, query)
