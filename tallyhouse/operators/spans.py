"""Sessionization: per-key spans of activity separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import interval_start, seconds


def _fold(
    spans: DataFrame, key: str, group_id: Column, measures: Sequence[Column]
) -> DataFrame:
    return (
        spans.withColumn("_group", group_id)
        .groupBy(key, "_group")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *measures
        )
        .drop("_group")
    )


def aggregate_into_spans(
    events: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Pre-aggregate events into one span per key and time bucket: (key, first_at, last_at, measures).

    Buckets are `gap_seconds` long, so no span can contain an inactivity gap. Reducing each key to
    one row per bucket keeps the windows in `merge_spans` safe for hot keys. `measures` must be
    aggregates that can be reapplied to their own results, such as sums.
    """
    event_spans = events.withColumns(
        {"first_at": F.col(time_col), "last_at": F.col(time_col)}
    )
    return _fold(event_spans, key, interval_start(time_col, gap_seconds), measures)


def merge_spans(
    spans: DataFrame, key: str, gap_seconds: int, measures: Sequence[Column] = ()
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    prior_end = F.max("last_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "_after_pause", F.col("first_at") - prior_end > seconds(gap_seconds)
    )
    return _fold(flagged, key, F.count_if("_after_pause").over(window), measures)
