"""Order-dependent operations per key that avoid shuffling all rows of a key to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the `order` columns, with nulls sorting lowest.

    Uses an aggregate, which reduces each key to one row per task before the shuffle and also works
    on streams. Ties are broken by the remaining columns.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = F.max(F.struct(*order, *other_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_k_per_group(
    counts: DataFrame, group_col: str, item_col: str, k: int
) -> DataFrame:
    """Return the top `k` items by ``n`` in each group, with their rank in ``place``.

    Ties are broken by item in code point order, nulls last. Spark limits each group to `k` rows
    per task before the shuffle.
    """
    window = Window.partitionBy(group_col).orderBy(
        F.desc("n"), F.asc_nulls_last(item_col)
    )
    return counts.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def with_blockwise_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    running_sum: Mapping[str, Column] | None = None,
    last_known: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns per key, for keys too large for a single window partition.

    `block` splits each key's rows into blocks and must be non-decreasing in `order`. Windows run
    within blocks; a second window over one summary row per block propagates values across block
    boundaries.

    `previous` (lag), `following` (lead), `running_sum` and `last_known` (forward fill) map output
    column names to input expressions. Keys and all inputs except those of `last_known` must be
    non-null. `order` must be unique within a key.
    """
    row_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    block_window = Window.partitionBy(*keys).orderBy("_block")
    sort_key = F.struct(*order)
    block_aggs, carry_cols, output_cols = [], [], {}
    for inputs, agg_fn, offset_fn in (
        (previous, F.max_by, F.lag),
        (following, F.min_by, F.lead),
    ):
        for name, col in (inputs or {}).items():
            block_aggs.append(agg_fn(col, sort_key).alias(name))
            carry_cols.append(offset_fn(name).over(block_window).alias(name))
            output_cols[name] = F.coalesce(offset_fn(col).over(row_window), F.col(name))
    for name, col in (running_sum or {}).items():
        block_aggs.append(F.sum(col).alias(name))
        carry_cols.append((F.sum(name).over(block_window) - F.col(name)).alias(name))
        output_cols[name] = F.sum(col).over(row_window) + F.col(name)
    for name, col in (last_known or {}).items():
        block_aggs.append(F.max_by(col, F.when(col.isNotNull(), sort_key)).alias(name))
        preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols.append(
            F.last(name, ignorenulls=True).over(preceding_blocks).alias(name)
        )
        output_cols[name] = F.coalesce(
            F.last(col, ignorenulls=True).over(row_window), F.col(name)
        )

    block_df = df.withColumn("_block", block)
    carry_df = (
        block_df.groupBy(*keys, "_block")
        .agg(*block_aggs)
        .select(*keys, "_block", *carry_cols)
    )
    return (
        block_df.join(carry_df, [*keys, "_block"])
        .withColumns(output_cols)
        .drop("_block")
    )
