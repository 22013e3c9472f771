"""Cross-batch line stream monitors: running totals, bursts, inactivity gaps and distinct counts.

All outputs are independent of arrival order, micro-batch boundaries and restarts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import cached
from tallyhouse.functions.times import MINUTE, epoch_seconds, interval_start, seconds
from tallyhouse.operators.joins import skew_aware_join, null_safe_semi_join
from tallyhouse.operators.line_counts import (
    BATCH_SECONDS,
    add_counts,
    detect_bursts,
    count_lines,
    count_per_batch,
    running_totals,
    with_batch,
)
from tallyhouse.operators.sketches import (
    estimate_with_total,
    merge_sketches,
    sketch_distinct,
)
from tallyhouse.operators.spans import merge_spans, aggregate_into_spans
from tallyhouse.streaming.ledgers import Ledger, ChangelogLedger, Snapshot
from tallyhouse.streaming.steps import (
    RunningJob,
    MicroBatch,
    StreamOptions,
    start_foreach_batch,
)

_COUNTS_SCHEMA = "batch_start timestamp_ntz, line string, n bigint"
RUNNING_TOTALS_SCHEMA = f"{_COUNTS_SCHEMA}, running_n bigint, is_new boolean"
BURSTS_SCHEMA = f"{_COUNTS_SCHEMA}, prior_n bigint"
SILENCES_SCHEMA = "conn_id bigint, active_from timestamp_ntz, silent_from timestamp_ntz, resumed_at timestamp_ntz"
MINUTE_SKETCHES_SCHEMA = "minute_start timestamp_ntz, n bigint, sketch binary"


def keep_running_totals(
    lines: DataFrame,
    output: str,
    options: StreamOptions,
    batch_seconds: int = BATCH_SECONDS,
) -> RunningJob:
    """Maintain each line's per-batch count and running total (`RUNNING_TOTALS_SCHEMA`).

    Spark's state store holds one counter per line and emits the totals of the lines in each
    micro-batch, so a micro-batch never reads history before its earliest batch. A late-arriving
    line updates the running totals from its batch onward.
    """
    ledger = ChangelogLedger(
        lines.sparkSession, output, RUNNING_TOTALS_SCHEMA, "batch_start", options
    )
    events = with_batch(lines, batch_seconds).select(
        "batch_start", "line", F.lit(1).alias("n")
    )
    events_and_totals = events.unionByName(count_lines(lines), allowMissingColumns=True)
    is_total = F.col("batch_start").isNull()

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        with cached(add_counts(micro_batch.rows)) as aggregated:
            counts = aggregated.filter(~is_total)
            totals = aggregated.filter(is_total).select(
                "line", F.col("n").alias("total")
            )
            stale = null_safe_semi_join(
                ledger.since(micro_batch, counts, "batch_start"), totals, "line"
            )
            if not micro_batch.is_first:
                counts = add_counts(counts.unionByName(stale.select(*counts.columns)))
            ledger.revise(micro_batch, stale, running_totals(counts, totals))

    return RunningJob(
        ledger.read,
        start_foreach_batch(events_and_totals, process_micro_batch, options, "update"),
    )


def flag_bursts(
    lines: DataFrame,
    output: str,
    options: StreamOptions,
    batch_seconds: int = BATCH_SECONDS,
    lookback_batches: int = 30,
    factor: int = 5,
    min_count: int = 10,
) -> RunningJob:
    """Flag batches where a line's count exceeds `factor` times its lookback mean (`BURSTS_SCHEMA`).

    The line must occur at least `min_count` times in the batch, and the stream must have a full
    lookback window of history. Each micro-batch runs detection on the surrounding batches twice,
    with and without its own rows, and writes the difference.
    """
    spark = lines.sparkSession
    lookback_seconds = lookback_batches * batch_seconds
    counts_ledger = Ledger(
        spark,
        options.state_folder("counts"),
        _COUNTS_SCHEMA,
        "batch_start",
        options,
        add_counts,
    )
    bursts_ledger = ChangelogLedger(
        spark, output, BURSTS_SCHEMA, "batch_start", options
    )
    start_snapshot = Snapshot(
        options.state_folder("first_batch"), "batch_start timestamp_ntz"
    )

    def find_bursts(batch_counts: DataFrame, stream_start: DataFrame) -> DataFrame:
        bursts = detect_bursts(
            batch_counts, batch_seconds, lookback_batches, factor, min_count
        )
        return bursts.filter(
            F.col("batch_start") >= stream_start.scalar() + seconds(lookback_seconds)
        )

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        with cached(count_per_batch(micro_batch.rows, batch_seconds)) as counts:
            counts_ledger.append(micro_batch, counts)
            prev_start = start_snapshot.before(micro_batch)
            start = (
                counts.select("batch_start")
                .union(prev_start)
                .orderBy("batch_start")
                .limit(1)
            )
            start_snapshot.save(micro_batch, start)
            # If late data moves the stream start earlier, the former first batches become eligible.
            stale_start = prev_start.filter(F.col("batch_start") > start.scalar())
            before = counts_ledger.near(
                micro_batch,
                counts.select("batch_start").union(stale_start),
                lookback_seconds,
            )
            after = (
                counts
                if micro_batch.is_first
                else add_counts(counts.unionByName(before))
            )
            bursts_ledger.revise(
                micro_batch, find_bursts(before, prev_start), find_bursts(after, start)
            )

    query = start_foreach_batch(
        lines.select("received_at", "line"), process_micro_batch, options
    )
    return RunningJob(bursts_ledger.read, query)


def report_silences(
    lines: DataFrame,
    output: str,
    options: StreamOptions,
    silence_seconds: int = 5 * MINUTE,
) -> RunningJob:
    """Report each connection's inactivity gaps longer than `silence_seconds` (`SILENCES_SCHEMA`).

    resumed_at is null while a gap is still open, measured against the stream's latest line.
    active_from is the start of the session that precedes the gap.

    A micro-batch processes only connections that are active or have rows in it. Closed sessions are
    stored in the output, and Spark's state store tracks which periods to read for each connection.
    """
    active_sessions = Snapshot(options.state_folder("active"), SILENCES_SCHEMA)
    ledger = ChangelogLedger(
        lines.sparkSession,
        output,
        SILENCES_SCHEMA,
        "coalesce(resumed_at, silent_from)",
        options,
    )
    next_start = F.lead("first_at").over(
        Window.partitionBy("conn_id").orderBy("first_at")
    )
    connection_periods = F.collect_set(
        epoch_seconds("received_at", options.period_seconds)
    )
    events_and_periods = lines.select("conn_id", "received_at").unionByName(
        lines.groupBy("conn_id").agg(connection_periods.alias("periods")),
        allowMissingColumns=True,
    )
    periods = F.first("periods", ignorenulls=True).alias("periods")

    def is_closed(sessions: DataFrame) -> Column:
        idle_time = sessions.agg(F.max("silent_from")).scalar() - F.col("silent_from")
        return idle_time > seconds(silence_seconds)

    def get_affected_gaps(micro_batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Return stored gaps that had not ended before their connection's earliest new line."""
        connections = df.groupBy("conn_id").agg(
            F.min("received_at").alias("since"), periods
        )
        first_period = epoch_seconds("since", options.period_seconds)
        prev_period = F.array_max(
            F.filter("periods", lambda period: period < first_period)
        )
        scan_periods = F.array_append(
            F.filter("periods", lambda period: period >= first_period), prev_period
        )
        stored_gaps = ledger.in_periods(
            micro_batch, connections.select(F.explode(scan_periods))
        )
        matched_gaps = skew_aware_join(
            stored_gaps, connections.drop("periods"), ["conn_id"], "inner"
        )
        return matched_gaps.filter("resumed_at IS NULL OR resumed_at >= since").drop(
            "since"
        )

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        with cached(micro_batch.rows) as df:
            new_sessions = aggregate_into_spans(
                df.drop("periods"), "conn_id", "received_at", silence_seconds
            )
            affected_gaps = get_affected_gaps(micro_batch, df)
            prev_sessions = affected_gaps.union(
                active_sessions.before(micro_batch)
            ).drop("resumed_at")
            merged = merge_spans(
                new_sessions.union(prev_sessions), "conn_id", silence_seconds
            )
            with_resumed_at = merged.withColumn("resumed_at", next_start).toDF(
                *affected_gaps.columns
            )
            with cached(with_resumed_at) as sessions:
                active_sessions.save(micro_batch, sessions.filter(~is_closed(sessions)))
                ledger.revise(
                    micro_batch, affected_gaps, sessions.filter(is_closed(sessions))
                )

    query = start_foreach_batch(
        events_and_periods, process_micro_batch, options, "update"
    )
    return RunningJob(ledger.read, query)


def estimate_distinct_lines(
    lines: DataFrame, output: str, options: StreamOptions
) -> RunningJob:
    """Maintain a per-minute HLL sketch of distinct non-null lines (`MINUTE_SKETCHES_SCHEMA`).

    The result is (minute_start, n_lines, distinct_lines), where a null minute_start marks the total
    for the whole stream. The lines themselves are not stored.
    """

    def merge_by_minute(df: DataFrame) -> DataFrame:
        return merge_sketches(df, "minute_start")

    ledger = Ledger(
        lines.sparkSession,
        output,
        MINUTE_SKETCHES_SCHEMA,
        "minute_start",
        options,
        merge_by_minute,
    )

    def process_micro_batch(micro_batch: MicroBatch) -> None:
        with_minute = micro_batch.rows.withColumn(
            "minute_start", interval_start("received_at", MINUTE)
        )
        ledger.append(micro_batch, sketch_distinct(with_minute, "minute_start", "line"))

    def read_estimates() -> DataFrame:
        estimates = estimate_with_total(ledger.read(), "minute_start")
        return estimates.toDF("minute_start", "n_lines", "distinct_lines")

    return RunningJob(
        read_estimates,
        start_foreach_batch(
            lines.select("received_at", "line"), process_micro_batch, options
        ),
    )
