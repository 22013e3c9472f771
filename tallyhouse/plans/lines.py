"""Reports on a stored capture of text lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import line_counts
from tallyhouse.operators.forecast import forecast_volume
from tallyhouse.operators.sketches import delay_quantiles
from tallyhouse.operators.templates import learn_templates
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.warehouse.tables import load_table, save_table


def line_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each line across the whole capture."""
    return line_counts.count_lines(read_dataset(spark, data_dir, "socket_lines"))


LINE_FREQUENCY_SQL = "SELECT line, count(*) AS n FROM socket_lines GROUP BY line"


def top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent lines and their share of the traffic."""
    return line_counts.top_overall(read_dataset(spark, data_dir, "socket_lines"))


TOP_LINES_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, line NULLS LAST))::INT AS place, line, n,
    n / sum(n) OVER () AS share
FROM (SELECT line, count(*) AS n FROM socket_lines GROUP BY line)
QUALIFY place <= 10
"""


def line_count_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each line's occurrences and late arrivals per 10-second event-time window."""
    return line_counts.count_per_slice(read_dataset(spark, data_dir, "socket_lines"))


LINE_COUNT_PER_SLICE_SQL = """
SELECT slice_start, slice_start + INTERVAL 10 SECOND AS slice_end, line, count(*) AS n,
    count(*) FILTER (received_at >= slice_start + INTERVAL 20 SECOND) AS n_late
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, sent_at) AS slice_start FROM socket_lines)
GROUP BY ALL
"""


def line_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup table of counts per minute, hour and day, by line and in total."""
    table = Workspace(spark, "rollup").table("line_rollup")
    summary = line_counts.roll_up(read_dataset(spark, data_dir, "socket_lines"))
    save_table(summary, table, "overwrite")
    return load_table(spark, table)


LINE_COUNT_ROLLUP_SQL = """
SELECT grain, period_start, grouping(line) = 1 AS is_total, line, count(*) AS n
FROM (
    SELECT grain, date_trunc(grain, received_at)::TIMESTAMP AS period_start, line
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM socket_lines)
)
GROUP BY grain, period_start, ROLLUP (line)
"""


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput per 10-second batch, counting preceding empty batches to reveal outages."""
    return line_counts.batch_load_stats(read_dataset(spark, data_dir, "socket_lines"))


BATCH_THROUGHPUT_SQL = """
SELECT *,
    coalesce(date_diff('second', lag(batch_start) OVER (ORDER BY batch_start), batch_start), 10)
        // 10 - 1 AS empty_before
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS batch_start, count(*) AS n_lines,
        count(DISTINCT [line]) AS n_keys, count(DISTINCT conn_id) AS n_connections,
        coalesce(sum(strlen(line)), 0)::BIGINT AS n_bytes
    FROM socket_lines GROUP BY ALL
)
"""


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly p50, p90 and p99 delays, for choosing a watermark."""
    return delay_quantiles(read_dataset(spark, data_dir, "socket_lines"))


_WATERMARK_DELAYS_SECONDS = [0, 10, 60, 300, 1800, 3600, 7200]


def line_watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that could be dropped as late, for watermark delays of up to two hours."""
    return line_counts.count_late_per_watermark(
        read_dataset(spark, data_dir, "socket_lines"), _WATERMARK_DELAYS_SECONDS
    )


LINE_WATERMARK_LOSS_SQL = f"""
SELECT wait_seconds, count(*) FILTER (slice_end + to_seconds(wait_seconds) <= clock) AS n_late,
    n_late / count(*) AS share
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, sent_at) + INTERVAL 10 SECOND AS slice_end,
        (SELECT max(sent_at) FROM socket_lines WHERE drop_no < own.drop_no) AS clock,
        unnest({_WATERMARK_DELAYS_SECONDS}) AS wait_seconds
    FROM socket_lines own WHERE sent_at IS NOT NULL
)
GROUP BY wait_seconds
"""


def line_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the per-minute count of every frequent line for the next hour."""
    return forecast_volume(read_dataset(spark, data_dir, "socket_lines"))


def line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract line templates, with a count and an example for each."""
    return learn_templates(read_dataset(spark, data_dir, "socket_lines"))
