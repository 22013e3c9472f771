"""Line frequency aggregations.

The grouping key is always the whole line: it is case- and whitespace-sensitive, and empty and null
lines are distinct keys. Every count starts with a partial aggregate, so even a heavily skewed line
is reduced to one row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import materialize
from tallyhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    interval_start,
    seconds,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordering import top_k_per_group, with_blockwise_windows

BATCH_SECONDS = 10
GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def count_lines(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count occurrences of each line, optionally per `group_cols`: (group_cols, line, n)."""
    return lines.groupBy(*group_cols, "line").agg(F.count("*").alias("n"))


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum ``n``, grouping by all other columns."""
    return counts.groupBy(*counts.drop("n").columns).agg(F.sum("n").alias("n"))


def with_batch(lines: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add batch_start, the start of the epoch-aligned interval in which a line was received."""
    return lines.withColumn("batch_start", interval_start("received_at", batch_seconds))


def count_per_batch(lines: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Count occurrences of each line per batch: (batch_start, line, n)."""
    return count_lines(with_batch(lines, batch_seconds), "batch_start")


def count_per_slice(
    lines: DataFrame,
    slice_seconds: int = BATCH_SECONDS,
    late_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Count lines per event-time slice: (slice_start, slice_end, line, n, n_late).

    Slices are tumbling windows over sent_at. A row is late if it was received `late_seconds` or
    more after its slice ended. Rows without sent_at form one slice with null bounds and are never
    late.
    """
    start = interval_start(F.coalesce("sent_at", "received_at"), slice_seconds)
    is_late = F.col("received_at") >= F.col("slice_start") + seconds(
        slice_seconds + late_seconds
    )
    return (
        lines.withColumn("slice_start", F.when(F.col("sent_at").isNotNull(), start))
        .groupBy("slice_start", "line")
        .agg(F.count("*").alias("n"), F.count_if(is_late).alias("n_late"))
        .withColumn("slice_end", F.col("slice_start") + seconds(slice_seconds))
        .select("slice_start", "slice_end", "line", "n", "n_late")
    )


def count_late_per_watermark(
    lines: DataFrame,
    watermark_delays: Sequence[int],
    slice_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Count the rows that each watermark delay could drop: (wait_seconds, n_late, share).

    A row is late if its event-time slice ended at or before the watermark, which is the maximum
    sent_at of earlier deliveries minus the delay. Unlike latency metrics, this shows how one
    sender's fast clock affects all other senders. share is relative to the rows with a sent_at.
    """
    slice_end = interval_start("sent_at", slice_seconds) + seconds(slice_seconds)
    slices = materialize(
        lines.groupBy("drop_no", slice_end.alias("slice_end")).agg(
            F.count("*").alias("n"), F.max("sent_at").alias("newest")
        )
    )
    preceding = Window.orderBy("drop_no").rowsBetween(Window.unboundedPreceding, -1)
    max_times = slices.groupBy("drop_no").agg(
        F.max(F.max("newest")).over(preceding).alias("clock")
    )
    is_late = F.col("slice_end") + F.col("wait_seconds") * seconds(1) <= F.col("clock")
    n_late = F.sum(F.when(is_late, F.col("n")).otherwise(0))
    return (
        skew_aware_join(slices, max_times, ["drop_no"])
        .withColumn("wait_seconds", F.explode(F.lit(list(watermark_delays))))
        .groupBy("wait_seconds")
        .agg(n_late.alias("n_late"), (n_late / F.sum("n")).alias("share"))
    )


def sum_sliding_windows(
    batch_counts: DataFrame, window_seconds: int, batch_seconds: int
) -> DataFrame:
    """Sum batch counts over sliding windows: (window_start, window_end, line, n).

    Explodes the pre-aggregated counts into windows, because the raw lines are far more numerous.
    """
    offsets = F.array(
        *[seconds(offset) for offset in range(0, window_seconds, batch_seconds)]
    )
    start = F.col("batch_start") - F.col("lead_time")
    return add_counts(
        batch_counts.withColumn("lead_time", F.explode(offsets)).select(
            start.alias("window_start"),
            (start + seconds(window_seconds)).alias("window_end"),
            "line",
            "n",
        )
    )


def roll_up(lines: DataFrame) -> DataFrame:
    """Count lines per minute, hour and day: (grain, period_start, is_total, line, n).

    Each period also gets a total row, with is_total set and a null line. The input is scanned
    once; coarser grains are aggregated from the minute counts.
    """
    grains = F.create_map(*[F.lit(part) for grain in GRAINS.items() for part in grain])
    minute = epoch_seconds("batch_start")
    counts = add_counts(
        count_per_batch(lines, MINUTE)
        .select("*", F.explode(grains).alias("grain", "length"))
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .select(
            "grain",
            (minute - F.pmod(minute, "length")).alias("period_start"),
            "is_total",
            F.when(~F.col("is_total"), F.col("line")).alias("line"),
            "n",
        )
    )
    return counts.withColumn("period_start", from_epoch_seconds(F.col("period_start")))


def top_overall(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent lines with their share of all rows: (place, line, n, share)."""
    order = (F.desc("n"), F.asc_nulls_last("line"))
    total = lines.agg(F.count("*")).scalar()
    top_lines = count_lines(lines).orderBy(*order).limit(k)
    return top_lines.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"),
        "line",
        "n",
        (F.col("n") / total).alias("share"),
    )


def top_per_batch(batch_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return each batch's `k` most frequent lines: (batch_start, place, line, n, has_more)."""
    has_more = F.max("place").over(Window.partitionBy("batch_start")) > k
    return (
        top_k_per_group(batch_counts, "batch_start", "line", k + 1)
        .select("batch_start", "place", "line", "n", has_more.alias("has_more"))
        .filter(F.col("place") <= k)
    )


def batch_load_stats(lines: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Compute load metrics for each non-empty batch and count the empty batches just before it.

    Returns (batch_start, n_lines, n_keys, n_connections, n_bytes, empty_before).
    """
    by_line = F.col("by_line")
    line_bytes = F.coalesce(F.octet_length("line"), F.lit(0)) * F.col("n")
    stats = (
        with_batch(lines, batch_seconds)
        .groupingSets(
            [("batch_start", "line"), ("batch_start", "conn_id")],
            "batch_start",
            "line",
            "conn_id",
        )
        .agg(F.count("*").alias("n"), (F.grouping("line") == 0).alias("by_line"))
        .groupBy("batch_start")
        .agg(
            F.sum(F.when(by_line, F.col("n"))).alias("n_lines"),
            F.count_if(by_line).alias("n_keys"),
            F.count_if(~by_line).alias("n_connections"),
            F.sum(line_bytes).alias("n_bytes"),
        )
    )
    start = epoch_seconds("batch_start")
    day = epoch_seconds("batch_start", DAY)
    n_empty_batches = ((start - F.col("previous_start")) / batch_seconds).cast(
        "bigint"
    ) - 1
    return (
        with_blockwise_windows(
            stats, [], ["batch_start"], day, previous={"previous_start": start}
        )
        .withColumn("empty_before", F.coalesce(n_empty_batches, F.lit(0)))
        .drop("previous_start")
    )


def running_totals(batch_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add running_n and is_new to batch counts, working backwards from each line's current total.

    `totals` has (line, total); if a line has several totals, the maximum is used. Working backwards
    lets `batch_counts` start at any time, as long as no later batch is missing. A line has at most
    one row per batch, so its window partition grows with the time range, not with traffic volume.
    """
    # Totals have a null batch_start, so they sort first and fall in every batch's window frame.
    newest_first = Window.partitionBy("line").orderBy(F.desc_nulls_first("batch_start"))
    later_count = F.sum("n").over(newest_first) - F.col("n")
    return (
        batch_counts.unionByName(totals, allowMissingColumns=True)
        .withColumn("running_n", F.max("total").over(newest_first) - later_count)
        .filter(F.col("batch_start").isNotNull())
        .withColumn("is_new", F.col("running_n") == F.col("n"))
        .drop("total")
    )


def detect_bursts(
    batch_counts: DataFrame,
    batch_seconds: int,
    lookback_batches: int,
    factor: int,
    min_count: int,
) -> DataFrame:
    """Return the counts that reach `min_count` and exceed `factor` times the line's trailing mean.

    The mean covers the preceding `lookback_batches`, including empty ones; prior_n is their sum.
    """
    lookback = (
        Window.partitionBy("line")
        .orderBy(epoch_seconds("batch_start"))
        .rangeBetween(-lookback_batches * batch_seconds, -1)
    )
    n, prior_n = F.col("n"), F.col("prior_n")
    return batch_counts.withColumn(
        "prior_n", F.coalesce(F.sum(n).over(lookback), F.lit(0))
    ).filter((n >= min_count) & (n * lookback_batches > prior_n * factor))
