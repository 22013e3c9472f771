"""Append-only streaming sinks that accept arbitrarily late data.

A watermark bounds a job's state by dropping late rows. These jobs instead append each micro-batch's
partial results to a Parquet dataset partitioned as ``period=<epoch seconds>/step=<batch number>``,
and merge them on read. A batch writes only its changes and reads history only for the periods that
its rows touch, so its cost does not grow with the age of the stream.

Every few batches, a job compacts the parts written by the current run, and deletes the originals
after a grace period. Parts from previous runs are compacted once a period accumulates enough of
them, but are never deleted.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from itertools import takewhile
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import Transform, empty_frame, quoted
from tallyhouse.functions.times import epoch_seconds, from_epoch_seconds
from tallyhouse.operators.joins import null_safe_semi_join
from tallyhouse.storage import ManagedFolders
from tallyhouse.streaming.parts import (
    LedgerPart,
    list_active_parts,
    list_active_parts_for_period,
    scan_parts,
    select_parts_to_compact,
)
from tallyhouse.streaming.steps import MicroBatch, StreamOptions

SIGN_COLUMN = "change_sign"


def _timestamp_literal(unix_seconds: int) -> Column:
    return from_epoch_seconds(F.lit(unix_seconds))


class Ledger:
    """An append-only dataset partitioned into periods by the SQL expression `time_expr`.

    `merge_fn` merges rows from multiple micro-batches, for example by summing counts. The rows
    within a single batch must already be merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_expr: str,
        options: StreamOptions,
        merge_fn: Transform | None = None,
    ):
        self._spark = spark
        self._storage = ManagedFolders(spark)
        self._path = path
        self._schema = schema
        self._columns = list(map(quoted, empty_frame(spark, schema).columns))
        self._time = time_expr
        self._period_seconds = options.period_seconds
        self._fold = merge_fn
        self._fold_steps = options.fold_steps
        self._grace_seconds = options.grace_seconds
        self._unfolded: list[list[int]] = []
        self._visited: set[int] = set()
        self._covered: deque[tuple[float, LedgerPart]] = deque()
        self._check_belongs_to(options.checkpoint)

    def _check_belongs_to(self, checkpoint: str) -> None:
        """Fail if the data belongs to another checkpoint or the period length has changed."""
        saved_lengths = self._storage.numbered_folders(checkpoint, "period_seconds")
        if not saved_lengths and self.periods():
            raise ValueError(
                f"{self._path} was written by a job with another checkpoint"
            )
        if saved_lengths and saved_lengths != [self._period_seconds]:
            raise ValueError(
                f"this job was first started with period_seconds={saved_lengths[0]}"
            )
        self._storage.make_folder(f"{checkpoint}/period_seconds={self._period_seconds}")

    def period(self) -> Column:
        """Return the expression that computes a row's period partition."""
        return epoch_seconds(F.expr(self._time), self._period_seconds)

    def periods(self) -> list[int]:
        """Return the existing period partitions in ascending order."""
        return self._storage.numbered_folders(self._path, "period")

    def append(self, batch: MicroBatch, df: DataFrame) -> None:
        """Append the output of `batch`, skipping periods already written by a previous attempt."""
        with self._staged(self._filed(df)) as staging_path:
            periods = self._storage.numbered_folders(staging_path, "period")
            for period in periods:
                part_path = LedgerPart(period, batch.number, batch.number).folder(
                    self._path
                )
                if not self._storage.exists(part_path):
                    self._storage.publish(f"{staging_path}/period={period}", part_path)
        while (
            self._covered and self._covered[0][0] + self._grace_seconds <= monotonic()
        ):
            self._storage.remove(self._covered.popleft()[1].folder(self._path))
        if not batch.is_first:
            unseen_periods = set(periods) - self._visited
            self._fold_parts(
                batch, (self._inherited(batch, period) for period in unseen_periods)
            )
        self._visited.update(periods)
        if len(self._unfolded) >= self._fold_steps:
            updated_periods = set().union(*self._unfolded)
            self._fold_parts(
                batch, (self._own(batch, period) for period in updated_periods)
            )
            self._unfolded.clear()
        self._unfolded.append(periods)

    def read(self) -> DataFrame:
        """Return the merged rows of all batches."""
        return self._rows_of(self._spark, list_active_parts(self._storage, self._path))

    def in_periods_of(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Return all rows from earlier batches in the periods that `df` touches."""
        return self._before(batch, self._reach(self._extents(batch, df), 0))

    def in_periods(self, batch: MicroBatch, periods_df: DataFrame) -> DataFrame:
        """Return rows from earlier batches for the periods in the single-column `periods_df`."""
        periods = (
            []
            if batch.is_first
            else [period for (period,) in periods_df.distinct().collect()]
        )
        return self._before(batch, set(periods).intersection(self.periods()))

    def near(
        self, batch: MicroBatch, df: DataFrame, margin_seconds: int = 0
    ) -> DataFrame:
        """Return rows from earlier batches within `margin_seconds` of the event times in `df`.

        The result may also include rows outside that margin.
        """
        time_ranges = self._extents(batch, df)
        if not time_ranges:
            return self._before(batch, [])
        in_range = F.expr(self._time).between(
            _timestamp_literal(
                min(start for start, _ in time_ranges) - margin_seconds - 1
            ),
            _timestamp_literal(max(end for _, end in time_ranges) + margin_seconds + 1),
        )
        return self._before(batch, self._reach(time_ranges, margin_seconds)).filter(
            in_range
        )

    def through(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Like `near`, but also include the rows appended by `batch`."""
        return self.near(replace(batch, number=batch.number + 1), df)

    def since(
        self, batch: MicroBatch, df: DataFrame, time_col: str, margin_seconds: int = 0
    ) -> DataFrame:
        """Return rows from earlier batches since the minimum `time_col` in `df`, minus a margin."""
        earliest = (
            None
            if batch.is_first
            else df.agg(epoch_seconds(F.min(time_col))).first()[0]
        )
        if earliest is None:
            return self._before(batch, [])
        start = earliest - margin_seconds - 1
        periods = [
            period for period in self.periods() if period + self._period_seconds > start
        ]
        return self._before(batch, periods).filter(
            F.expr(self._time) >= _timestamp_literal(start)
        )

    def completed(self, batch: MicroBatch, df: DataFrame, *keys: str) -> DataFrame:
        """Merge `df` with the rows from earlier batches that match on `keys`."""
        if batch.is_first:
            return df
        history_df = null_safe_semi_join(self.near(batch, df), df, *keys)
        return self._combine(df.unionByName(history_df), has_several_steps=True)

    def _extents(self, batch: MicroBatch, df: DataFrame) -> list[tuple[int, int]]:
        """Return the (min, max) epoch seconds of `df` per period, or [] for the first batch."""
        if batch.is_first:
            return []
        seconds = epoch_seconds(F.expr(self._time))
        time_ranges = (
            df.groupBy(self.period()).agg(F.min(seconds), F.max(seconds)).collect()
        )
        return [(start, end) for _, start, end in time_ranges]

    def _reach(self, time_ranges: list[tuple[int, int]], margin: int) -> set[int]:
        """Return existing periods that overlap `time_ranges`, each padded by `margin` seconds."""
        length = self._period_seconds
        overlapping_periods = {
            period
            for start, end in time_ranges
            for period in range(
                (start - margin) // length * length, end + margin + 1, length
            )
        }
        return overlapping_periods.intersection(self.periods())

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.select(*self._columns, self.period().alias("period"))

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a hidden staging folder, partitioned by period, and yield its path."""
        with self._storage.scratch_folder(f"{self._path}/_staging") as temp_path:
            df.write.parquet(f"{temp_path}/rows", partitionBy="period")
            yield f"{temp_path}/rows"

    def _is_own(self, part: LedgerPart) -> bool:
        return part.folder(self._path) in self._storage

    def _own(self, batch: MicroBatch, period: int) -> list[LedgerPart]:
        """Return this run's parts after another run's last part, which compaction must not span."""
        return list(
            takewhile(self._is_own, reversed(self._parts_before(batch, [period])))
        )

    def _inherited(self, batch: MicroBatch, period: int) -> list[LedgerPart]:
        """Return the parts from previous runs if their count exceeds the compaction threshold."""
        parts = self._parts_before(batch, [period])
        return parts if len(parts) > self._fold_steps else []

    def _worth_folding(self, parts: list[LedgerPart]) -> list[LedgerPart]:
        return select_parts_to_compact(
            {part: self._storage.size(part.folder(self._path)) for part in parts}
        )

    def _fold_parts(
        self, batch: MicroBatch, candidates: Iterable[list[LedgerPart]]
    ) -> None:
        """Compact adjacent parts per period. Their batches are committed, so none is replayed."""
        groups = list(filter(None, map(self._worth_folding, candidates)))
        if not groups:
            return
        df = self._scan(batch.spark, [part for group in groups for part in group])
        compacted_df = self._filed(self._fold(df) if self._fold else df)
        with self._staged(compacted_df.hint("rebalance", "period")) as staging_path:
            for group in groups:
                merged = group[0]._replace(last=group[-1].last)
                # If all rows cancel out, an empty part is still needed to supersede the originals.
                self._storage.make_folder(f"{staging_path}/period={merged.period}")
                self._storage.publish(
                    f"{staging_path}/period={merged.period}", merged.folder(self._path)
                )
                self._covered.extend(
                    (monotonic(), part) for part in group if self._is_own(part)
                )

    def _parts_before(
        self, batch: MicroBatch, periods: Iterable[int]
    ) -> list[LedgerPart]:
        listings = (
            list_active_parts_for_period(self._storage, self._path, period)
            for period in periods
        )
        return [
            part for parts in listings for part in parts if part.last < batch.number
        ]

    def _scan(self, spark: SparkSession, parts: list[LedgerPart]) -> DataFrame:
        if parts:
            return scan_parts(spark, self._path, parts, self._schema).drop("period")
        return empty_frame(spark, self._schema)

    def _rows_of(self, spark: SparkSession, parts: list[LedgerPart]) -> DataFrame:
        has_several_steps = len(parts) > len({part.period for part in parts})
        return self._combine(self._scan(spark, parts), has_several_steps)

    def _before(self, batch: MicroBatch, periods: Iterable[int]) -> DataFrame:
        return self._rows_of(batch.spark, self._parts_before(batch, periods))

    def _combine(self, df: DataFrame, has_several_steps: bool) -> DataFrame:
        return self._fold(df) if self._fold and has_several_steps else df


def cancel_out(changes: DataFrame) -> DataFrame:
    """Return the net changes, with each retraction canceling one identical inserted row."""
    grouped = changes.groupBy(*map(quoted, changes.drop(SIGN_COLUMN).columns))
    net_signs = F.expr(
        f"explode(array_repeat(int(sign({SIGN_COLUMN})), int(abs({SIGN_COLUMN}))))"
    )
    return grouped.agg(F.sum(SIGN_COLUMN).alias(SIGN_COLUMN)).withColumn(
        SIGN_COLUMN, net_signs
    )


class ChangelogLedger(Ledger):
    """A ledger of results that late data can invalidate, such as sessions or alerts.

    The files have an extra column, change_sign, which is 1 for an insert and -1 for a retraction.
    Reads return only the rows that have not been retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_expr: str,
        options: StreamOptions,
    ):
        super().__init__(
            spark, path, f"{schema}, {SIGN_COLUMN} int", time_expr, options, cancel_out
        )

    def revise(self, batch: MicroBatch, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the current rows `old_df` with `new_df`, writing only the net changes."""
        changes = new_df.withColumn(SIGN_COLUMN, F.lit(1))
        if not batch.is_first:
            changes = cancel_out(
                changes.unionByName(old_df.withColumn(SIGN_COLUMN, F.lit(-1)))
            )
        self.append(batch, changes)

    def _combine(self, df: DataFrame, has_several_steps: bool) -> DataFrame:
        return super()._combine(df, has_several_steps).drop(SIGN_COLUMN)


class Snapshot:
    """State that is fully overwritten by each micro-batch.

    Batches alternate between two folders, so a replayed batch can still read the previous state.
    """

    def __init__(self, path: str, schema: str):
        self._path = path
        self._schema = schema

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the state saved by the previous batch."""
        if batch.is_first:
            return empty_frame(batch.spark, self._schema)
        return batch.spark.read.schema(self._schema).parquet(
            self._folder(batch.number - 1)
        )

    def save(self, batch: MicroBatch, df: DataFrame) -> None:
        df.write.parquet(self._folder(batch.number), "overwrite")

    def _folder(self, batch_number: int) -> str:
        return f"{self._path}/turn-{batch_number % 2}"


class SpanIndex:
    """An index from time buckets to ledger periods with overlapping (first_at, last_at) spans.

    It stores one row per bucket and period, regardless of the number of spans.
    """

    def __init__(self, options: StreamOptions):
        self._entries = Snapshot(
            options.state_folder("spans"), "stretch bigint, period bigint"
        )
        self._length = options.period_seconds

    def _stretches(self, margin: int) -> Column:
        start = epoch_seconds("first_at") - margin
        end = epoch_seconds("last_at") + margin
        bucket_ids = F.sequence(
            F.floor(start / self._length), F.floor(end / self._length)
        )
        return F.explode(bucket_ids).alias("stretch")

    def periods_near(
        self, batch: MicroBatch, spans_df: DataFrame, margin_seconds: int
    ) -> DataFrame:
        """Return periods with spans from earlier batches within `margin_seconds` of `spans_df`."""
        buckets_df = spans_df.select(self._stretches(margin_seconds + 1)).distinct()
        return self._entries.before(batch).join(buckets_df, "stretch").select("period")

    def add(self, batch: MicroBatch, spans_df: DataFrame, period: Column) -> None:
        entries_df = spans_df.select(self._stretches(0), period.alias("period"))
        self._entries.save(
            batch, entries_df.union(self._entries.before(batch)).distinct()
        )
