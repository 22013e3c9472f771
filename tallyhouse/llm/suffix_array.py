"""Distributed suffix array construction and repeat detection over many symbol sequences.

Input rows are ``(sequence, symbols)``: a numeric id that defines their order, and an array of
non-negative integers. A suffix is identified by ``(sequence, offset)`` and stops at the end of its
sequence. Each task holds one sequence or one suffix array block at a time, regardless of how often
a symbol or repeat occurs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import Transform
from tallyhouse.llm.tasks import prepare_session
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordering import with_blockwise_windows

BLOCK_ROWS = 2**14

_END_SENTINEL = -1
_POSITION_COLUMNS = ("sequence", "offset")


def _sequence_window():
    return Window.partitionBy("sequence").orderBy("offset")


def _split_ties(
    suffixes: DataFrame, block_rows: int, checkpoint: Transform
) -> DataFrame:
    """Re-rank suffixes that share a ``rank``, using ``following`` as the tiebreaker.

    A rank is the number of suffixes known to be smaller, so already resolved ranks stay valid.
    """
    join_keys = ["rank", "following"]
    counts = suffixes.filter("is_tied").groupBy(*join_keys).agg(F.count("*").alias("n"))
    block = F.expr(f"following div {block_rows}")
    running_totals = with_blockwise_windows(
        counts, ["rank"], ["following"], block, running_sum={"up_to": F.col("n")}
    )
    still_tied = (F.col("n") > 1) & (F.col("following") != _END_SENTINEL)
    rank_updates = running_totals.select(
        *join_keys, F.expr("up_to - n AS n_smaller"), still_tied.alias("goes_on")
    )
    return (
        skew_aware_join(suffixes, checkpoint(rank_updates), join_keys)
        .withColumn("rank", F.col("rank") + F.coalesce("n_smaller", F.lit(0)))
        .withColumn("is_tied", F.coalesce("goes_on", F.lit(False)))
        .drop("following", "n_smaller", "goes_on")
    )


def sort_suffixes(
    sequences: DataFrame, checkpoint: Transform, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Rank all suffixes by prefix doubling; equal suffixes share a ``rank``.

    Each row also has the suffix's ``length``, ``first_symbol`` and ``depth``, the prefix length
    compared to rank it. A sequence is excluded from later iterations once it has no tied suffixes.
    """
    sized_df = sequences.withColumn("size", F.size("symbols"))
    suffixes = sized_df.select(
        "*", F.posexplode("symbols").alias("offset", "symbol")
    ).selectExpr(
        "sequence",
        "offset",
        "size - offset AS length",
        "symbol AS first_symbol",
        "0L AS rank",
        "symbol AS following",
        "true AS is_tied",
        "1 AS depth",
    )
    resolved_dfs, depth = [], 1
    while True:
        ranked_df = _split_ties(suffixes, block_rows, checkpoint).withColumns(
            {
                "following": F.lead("rank", depth, _END_SENTINEL).over(
                    _sequence_window()
                ),
                "has_ties": F.max("is_tied").over(Window.partitionBy("sequence")),
                "depth": F.when(F.col("is_tied"), 2 * depth).otherwise(F.col("depth")),
            }
        )
        ranked_df = checkpoint(ranked_df)
        resolved_dfs.append(
            ranked_df.filter("NOT has_ties").drop("following", "is_tied", "has_ties")
        )
        suffixes = ranked_df.filter("has_ties")
        depth = 2 * depth
        if suffixes.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)


def with_lcp(
    entries: DataFrame, sequences: DataFrame, checkpoint: Transform
) -> DataFrame:
    """Add ``lcp``, the length of the longest common prefix of each entry and its predecessor.

    If both suffixes result from dropping the first symbol of another adjacent pair, their LCP is
    that pair's LCP minus one. Only the remaining (irreducible) pairs are compared symbol by symbol
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = entries.selectExpr(
        "rank + n AS rank",
        "first_symbol",
        "sequence AS other",
        "offset AS other_offset",
    )
    alignment = F.struct("other", F.expr("other_offset - offset AS shift"))
    is_reducible = (F.lag("offset").over(_sequence_window()) == F.col("offset") - 1) & (
        F.lag(alignment).over(_sequence_window()) == alignment
    )
    must_compare = F.isnotnull("other") & ~F.coalesce(is_reducible, F.lit(False))
    paired_df = entries.join(predecessors, ["rank", "first_symbol"], "left")
    paired_df = checkpoint(paired_df.withColumn("must_compare", must_compare))

    pairs = paired_df.filter("must_compare")
    for side, join_key, offset_column in (
        ("own", "sequence", "offset"),
        ("theirs", "other", "other_offset"),
    ):
        pairs = skew_aware_join(
            pairs,
            sequences.select(F.col("sequence").alias(join_key), "symbols"),
            [join_key],
        )
        prefix = F.slice("symbols", F.col(offset_column) + 1, F.col("depth"))
        pairs = pairs.withColumn(side, prefix).drop("symbols")
    symbol_matches = F.array_append(
        F.zip_with("own", "theirs", lambda a, b: a.eqNullSafe(b)), False
    )
    match_end = F.col("offset") + F.array_position(symbol_matches, False) - 1
    compared_df = pairs.select(
        *paired_df.columns, match_end.cast("int").alias("match_end")
    )

    last_match_end = F.last("match_end", ignorenulls=True).over(_sequence_window())
    lcp = F.when(F.isnotnull("other"), last_match_end - F.col("offset")).otherwise(0)
    combined_df = compared_df.unionByName(
        paired_df.filter("NOT must_compare"), allowMissingColumns=True
    )
    return combined_df.select(*entries.columns, lcp.alias("lcp"))


def _lcp_with_earlier_suffix(positions: list[int], lcps: list[int]) -> list[int]:
    """Return each entry's LCP with the nearest preceding entry that starts earlier in the input."""
    result, stack = [], []
    for position, lcp in zip(positions, lcps):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        result.append(lcp if stack else 0)
        stack.append((position, lcp))
    return result


def _scan_intervals(block: pa.Table) -> pa.Table:
    """Find each entry's deepest LCP interval within the block that contains an earlier suffix.

    An entry stays unresolved (``is_open``) if it is the earliest suffix in an interval that touches
    a block boundary. ``lcp`` is recomputed between unresolved entries so they form a smaller array.
    """
    block = block.sort_by("rank")
    columns = {name: block[name].to_numpy().copy() for name in block.column_names}
    lcps = columns["lcp"]
    positions = np.lexsort((columns["offset"], columns["sequence"])).argsort()
    prev_lcps = _lcp_with_earlier_suffix(positions.tolist(), lcps.tolist())
    next_lcps = _lcp_with_earlier_suffix(
        positions[::-1].tolist(), [0, *lcps[:0:-1].tolist()]
    )[::-1]
    columns["repeat"] = np.maximum.reduce([columns["repeat"], prev_lcps, next_lcps])

    lcp_with_first = np.minimum.accumulate(lcps[1:-1])
    lcp_with_last = np.minimum.accumulate(lcps[:1:-1])[::-1]
    columns["is_open"][1:-1] = (
        np.maximum(lcp_with_first, lcp_with_last) > columns["repeat"][1:-1]
    )
    unresolved_idx = np.flatnonzero(columns["is_open"])
    lcps[unresolved_idx[1:]] = np.minimum.reduceat(lcps, unresolved_idx[:-1] + 1)
    return pa.table(columns, schema=block.schema)


def longest_earlier_repeats(
    sequences: DataFrame, checkpoint: Transform, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the longest previous factor of each suffix as ``(sequence, offset, repeat)``.

    ``repeat`` is the length of the longest prefix that also starts at an earlier position; the two
    occurrences may overlap. Suffixes with no repeat are omitted. `sequences` is read multiple
    times, and `checkpoint` writes to shared storage.
    """
    prepare_session(sequences.sparkSession)
    suffixes = sort_suffixes(sequences, checkpoint, block_rows)
    earliest = F.min(F.struct(*_POSITION_COLUMNS, "first_symbol", "depth")).alias(
        "earliest"
    )
    entries = suffixes.groupBy("rank").agg(F.count("*").alias("n"), earliest)
    entries = checkpoint(entries.select("rank", "n", "earliest.*"))
    repeat_dfs = [
        suffixes.join(entries, list(_POSITION_COLUMNS), "left_anti").select(
            *_POSITION_COLUMNS, F.col("length").alias("repeat")
        )
    ]

    unresolved_df = with_lcp(entries, sequences, checkpoint).selectExpr(
        *_POSITION_COLUMNS, "rank", "lcp", "0 AS repeat", "true AS is_open"
    )
    n_suffixes = entries.agg(F.sum("n")).first()[0] or 0
    block_width = 1
    while block_width < n_suffixes:
        block_width *= block_rows
        blocks = unresolved_df.withColumn("block", F.expr(f"rank div {block_width}"))
        scanned_df = checkpoint(
            blocks.groupBy("block").applyInArrow(_scan_intervals, blocks.schema)
        )
        repeat_dfs.append(
            scanned_df.filter("NOT is_open").select(*_POSITION_COLUMNS, "repeat")
        )
        unresolved_df = scanned_df.filter("is_open")
    repeat_dfs.append(unresolved_df.select(*_POSITION_COLUMNS, "repeat"))
    return reduce(DataFrame.unionByName, repeat_dfs).filter(F.col("repeat") > 0)
