"""Plans that run the line streaming jobs to completion over a stored capture."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.line_counts import top_per_batch
from tallyhouse.plans.sql_parts import BATCH_COUNTS_CTE, WORD_PATTERN
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.datasets import read_dataset, stream_dataset
from tallyhouse.sources.deliveries import Replay
from tallyhouse.streaming import line_counts, line_monitors
from tallyhouse.streaming.results import publish_ledger
from tallyhouse.warehouse.tables import create_table, load_table


def network_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each line per 10-second batch."""
    workspace = Workspace(spark, "line-count")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    return line_counts.count_lines_per_batch(
        lines, workspace.output, workspace.stream_options
    ).finish()


NETWORK_LINE_COUNT_SQL = f"""
WITH {BATCH_COUNTS_CTE}
SELECT batch_start, batch_start + INTERVAL 10 SECOND AS batch_end, line, n FROM batch_counts
"""


def network_line_count_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's ten most frequent lines and print them to standard output."""
    workspace = Workspace(spark, "line-print")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    job = line_counts.count_lines_per_batch(
        lines, workspace.output, workspace.stream_options, show=print
    )
    return top_per_batch(job.finish())


NETWORK_LINE_COUNT_PRINT_SQL = f"""
WITH {BATCH_COUNTS_CTE}
SELECT batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, line NULLS LAST))::INT AS place,
    line, n, count(*) OVER (PARTITION BY batch_start) > 10 AS has_more
FROM batch_counts QUALIFY place <= 10
"""


def _create_replay(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    return Replay(
        read_dataset(spark, data_dir, "socket_lines").select("drop_no", *columns)
    )


def line_count_per_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per delivery, restarting the job after half of the deliveries."""
    workspace = Workspace(spark, "drops")
    replay = _create_replay(spark, data_dir, "line")
    midpoint = len(replay.numbers) // 2
    for delivery_numbers in (replay.numbers[:midpoint], replay.numbers[midpoint:]):
        replay.deliver(*delivery_numbers)
        counts = line_counts.count_lines_per_delivery(
            spark, replay.inbox, workspace.output, workspace.stream_options
        ).finish()
    return counts


LINE_COUNT_PER_DROP_SQL = (
    "SELECT drop_no, line, count(*) AS n FROM socket_lines GROUP BY ALL"
)


def line_count_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per finalized 10-second event-time window, replaying one delivery at a time."""
    workspace = Workspace(spark, "slices")
    replay = _create_replay(spark, data_dir, "sent_at", "line")
    lines = replay.inbox.stream(spark)
    options = workspace.stream_options
    # The next delivery's micro-batch finalizes each delivery's windows, so skip no-data batches.
    long_running_options = replace(options, trigger_seconds=0).with_setting(
        "spark.sql.streaming.noDataMicroBatches.enabled", "false"
    )
    job = line_counts.count_lines_with_watermark(
        lines, workspace.output, long_running_options
    )
    try:
        for delivery_number in replay.numbers[:-1]:
            replay.deliver(delivery_number)
            job.catch_up()
    finally:
        job.stop()
    replay.deliver(*replay.numbers[-1:])
    return line_counts.count_lines_with_watermark(
        lines, workspace.output, options
    ).finish()


def line_count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines in 30-second windows that slide every 10 seconds."""
    workspace = Workspace(spark, "sliding")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    return line_counts.count_lines_sliding(
        lines, workspace.output, workspace.stream_options
    ).finish()


LINE_COUNT_SLIDING_SQL = """
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, line, count(*) AS n
FROM (
    SELECT line,
        time_bucket(INTERVAL 10 SECOND, received_at) - to_seconds(unnest([0, 10, 20]))
            AS window_start
    FROM socket_lines
)
GROUP BY ALL
"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word per 10-second batch."""
    workspace = Workspace(spark, "batch-words")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    return line_counts.count_words_per_batch(
        lines, workspace.output, workspace.stream_options
    ).finish()


STREAM_WORD_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS batch_start, word, count(*) AS n
FROM (
    SELECT received_at, unnest(regexp_extract_all(line, {WORD_PATTERN})) AS word FROM socket_lines
)
GROUP BY ALL
"""


def line_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's counts as JSON messages for topic line_counts and read them as text."""
    workspace = Workspace(spark, "messages")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    job = line_counts.publish_line_counts(
        lines, "line_counts", workspace.output, workspace.stream_options
    )
    value = F.col("msg_value").cast("string")
    return job.finish().select(
        "topic",
        "logged_at",
        F.col("msg_key").cast("string").alias("key_text"),
        value.alias("value_text"),
        F.from_json(value, line_counts.COUNT_MESSAGE_SCHEMA)["n"].alias("n"),
    )


LINE_COUNTS_TO_TOPIC_SQL = f"""
WITH {BATCH_COUNTS_CTE}
SELECT 'line_counts' AS topic, batch_start + INTERVAL 10 SECOND AS logged_at, line AS key_text,
    json_object('batch_start', epoch_ms(batch_start), 'line', line, 'n', n)::VARCHAR AS value_text,
    n
FROM batch_counts
"""


def line_counts_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch's counts from the streaming job's output to a plain warehouse table."""
    workspace = Workspace(spark, "publish")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    table = workspace.table("line_counts")
    create_table(
        spark, table, f"{line_counts.BATCH_COUNTS_SCHEMA}, period bigint", ["period"]
    )
    line_counts.count_lines_per_batch(
        lines, workspace.output, workspace.stream_options
    ).finish()
    publish_ledger(spark, workspace.output, table)
    return load_table(spark, table).drop("period")


LINE_COUNTS_TO_TABLE_SQL = NETWORK_LINE_COUNT_SQL


def line_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's count per batch, with its running total."""
    workspace = Workspace(spark, "totals")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    options = workspace.stream_options
    return line_monitors.keep_running_totals(lines, workspace.output, options).finish()


LINE_RUNNING_TOTALS_SQL = f"""
WITH {BATCH_COUNTS_CTE}
SELECT *, (sum(n) OVER so_far)::BIGINT AS running_n, row_number() OVER so_far = 1 AS is_new
FROM batch_counts WINDOW so_far AS (PARTITION BY line ORDER BY batch_start)
"""


def line_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches where a line's rate is over five times its rate in the previous five minutes."""
    workspace = Workspace(spark, "bursts")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    return line_monitors.flag_bursts(
        lines, workspace.output, workspace.stream_options
    ).finish()


LINE_BURSTS_SQL = f"""
WITH {BATCH_COUNTS_CTE}
SELECT *, coalesce(sum(n) OVER recent, 0)::BIGINT AS prior_n
FROM batch_counts
WINDOW recent AS (
    PARTITION BY line ORDER BY batch_start
    RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 10 SECOND PRECEDING
)
QUALIFY n >= 10 AND 6 * n > prior_n AND batch_start >= min(batch_start) OVER () + INTERVAL 5 MINUTE
"""


def connection_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a connection was idle for more than five minutes."""
    workspace = Workspace(spark, "silences")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    job = line_monitors.report_silences(
        lines, workspace.output, workspace.stream_options
    )
    return job.finish().drop("active_from")


CONNECTION_SILENCES_SQL = """
SELECT conn_id, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY conn_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT conn_id, received_at FROM socket_lines)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 5 MINUTE
"""


def distinct_lines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lines per minute and overall."""
    workspace = Workspace(spark, "variety")
    lines = stream_dataset(spark, data_dir, "socket_lines")
    return line_monitors.estimate_distinct_lines(
        lines, workspace.output, workspace.stream_options
    ).finish()
