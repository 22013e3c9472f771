"""Approximate distinct counts, frequent words and quantiles using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import words
from tallyhouse.functions.times import HOUR, interval_start, microseconds

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14
# A frequent-items sketch tracking m items has a count error of at most this * (total items / m).
_FREQUENT_ITEMS_ERROR = 2.625
_SKETCHES_PER_MERGE = 256


def sketch_distinct(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's row count and HLL sketch of non-null values: (group_col, n, sketch)."""
    # Hash the values first, because the sketch ignores empty strings.
    value_hash = F.when(F.col(value_col).isNotNull(), F.xxhash64(value_col))
    return df.groupBy(group_col).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(value_hash, _SKETCH_BITS).alias("sketch"),
    )


def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge the HLL sketches and sum the row counts of each group."""
    return sketches.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_with_total(sketches: DataFrame, group_col: str) -> DataFrame:
    """Return (group_col, n, estimate) per sketch, plus a grand total row with a null group."""
    total = sketches.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return sketches.unionByName(total, allowMissingColumns=True).select(
        group_col, "n", F.hll_sketch_estimate("sketch").alias("estimate")
    )


def estimate_trailing(
    daily_sketches: DataFrame, day_col: str, n_days: int
) -> DataFrame:
    """Return (day_col, n, estimate, trailing_estimate) from one sketch per day.

    trailing_estimate is the approximate distinct count over the `n_days` calendar days ending on
    that day.
    """
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
        )
        .groupBy(F.date_add(day_col, "age").alias(day_col))
        .agg(
            F.max(F.when(is_same_day, F.col("n"))).alias("n"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_estimate"),
        )
        .filter(F.col("n").isNotNull())
    )


def frequent_words(
    df: DataFrame,
    text_col: Column | str,
    min_share: float = 0.001,
    max_error: float = 0.0001,
) -> DataFrame:
    """Find the words with at least `min_share` of all occurrences: (word, n_estimate, n_total).

    Estimates are accurate to within ``max_error * n_total``. There are no false negatives, but
    words less than ``2 * max_error`` below the threshold may be reported. The text is scanned once,
    and only one fixed-size sketch per task is shuffled. Sketches are merged in two levels.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and below half of min_share")
    max_items_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    max_words = F.lit(math.ceil(1 / (min_share - 2 * max_error)))
    merge_aggs = (
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n_total").alias("n_total"),
    )
    estimates = F.call_function("approx_top_k_estimate", "sketch", max_words)
    return (
        df.select(
            F.spark_partition_id().alias("task"),
            F.explode(words(text_col)).alias("word"),
        )
        .groupBy("task")
        .agg(
            F.call_function("approx_top_k_accumulate", "word", max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n_total"),
        )
        .groupBy(F.floor(F.col("task") / _SKETCHES_PER_MERGE))
        .agg(*merge_aggs)
        .groupBy(F.lit("all"))
        .agg(*merge_aggs)
        .select(F.inline(estimates).alias("word", "n_estimate"), "n_total")
        .filter(F.col("n_estimate") >= (min_share - max_error) * F.col("n_total"))
    )


def delay_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate hourly percentiles of arrival delay: (hour_start, pct, n, delay_us).

    Each estimate is an observed delay, with a rank error of at most about ``n / accuracy``.
    """
    delay = F.col("received_at") - F.col("sent_at")
    quantiles = F.percentile_approx(delay, [pct / 100 for pct in percentiles], accuracy)
    return (
        lines.filter(F.col("sent_at").isNotNull())
        .withColumn("hour_start", interval_start("received_at", HOUR))
        .groupBy("hour_start")
        .agg(F.count("*").alias("n"), quantiles.alias("delays"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "delays")).alias(
                "pct", "delay"
            ),
        )
        .select(
            "hour_start", "pct", "n", microseconds(F.col("delay")).alias("delay_us")
        )
    )
