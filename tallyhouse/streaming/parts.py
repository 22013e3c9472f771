"""Ledger directory layout: ``period=<epoch seconds>/step=<number>`` or ``step=<first>_<last>``.

The second form holds a compacted range of micro-batches. It atomically supersedes them when it is
renamed into the ledger, because readers skip any directory whose range is covered by another. A
failure at any point therefore neither loses nor duplicates rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import Storage


class LedgerPart(NamedTuple):
    """The data written to one period by micro-batches `first` through `last`."""

    period: int
    first: int
    last: int

    def folder(self, ledger_path: str) -> str:
        id_range = self.last if self.first == self.last else f"{self.first}_{self.last}"
        return f"{ledger_path}/period={self.period}/step={id_range}"


def _list_parts(storage: Storage, ledger_path: str, period: int) -> list[LedgerPart]:
    partition_values = storage.folder_values(
        f"{ledger_path}/period={period}", "step", r"\d+(?:_\d+)?"
    )
    id_ranges = (value.split("_") for value in partition_values)
    return [LedgerPart(period, int(bounds[0]), int(bounds[-1])) for bounds in id_ranges]


def _filter_active_parts(parts: Sequence[LedgerPart]) -> list[LedgerPart]:
    active_parts = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last)):
        if not active_parts or part.last > active_parts[-1].last:
            active_parts.append(part)
    return active_parts


def list_active_parts_for_period(
    storage: Storage, ledger_path: str, period: int
) -> list[LedgerPart]:
    """Return the parts of `period` that have not been superseded, oldest first."""
    return _filter_active_parts(_list_parts(storage, ledger_path, period))


def iter_superseded_parts(storage: Storage, ledger_path: str) -> Iterator[LedgerPart]:
    """Yield the parts superseded by compaction, which new readers will not open."""
    for period in storage.numbered_folders(ledger_path, "period"):
        parts = _list_parts(storage, ledger_path, period)
        yield from sorted(set(parts).difference(_filter_active_parts(parts)))


def list_active_parts(storage: Storage, ledger_path: str) -> list[LedgerPart]:
    """Return the active parts of all periods."""
    periods = storage.numbered_folders(ledger_path, "period")
    return [
        part
        for period in periods
        for part in list_active_parts_for_period(storage, ledger_path, period)
    ]


def scan_parts(
    spark: SparkSession,
    ledger_path: str,
    parts: Sequence[LedgerPart],
    schema: str | None = None,
) -> DataFrame:
    """Read the unmerged rows of one or more parts, including the ``period`` partition column."""
    paths = [part.folder(ledger_path) for part in parts]
    read_schema = schema and f"{schema}, period bigint, step string"
    return spark.read.load(paths, "parquet", read_schema, basePath=ledger_path).drop(
        "step"
    )


def select_parts_to_compact(sizes: Mapping[LedgerPart, int]) -> list[LedgerPart]:
    """Select a period's parts starting at the oldest one no larger than all newer parts combined.

    Each remaining part is then larger than all newer parts combined. This keeps the part count
    logarithmic in the period's size, and a few late rows never cause a large part to be rewritten.
    """
    parts = sorted(sizes)
    remaining_size = sum(sizes.values())
    for index, part in enumerate(parts[:-1]):
        remaining_size -= sizes[part]
        if sizes[part] <= remaining_size:
            return parts[index:]
    return []
