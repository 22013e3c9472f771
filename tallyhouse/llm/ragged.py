"""Ragged arrays: variable-length sequences in one flat array, for vectorized text processing."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: str = "u1") -> "Ragged":
        """View an Arrow string or binary array as sequences of `dtype`. It must have no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """View a numeric Arrow list array as sequences. Null lists are treated as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_owners(
        cls, values: np.ndarray, sequence_ids: np.ndarray, n_sequences: int
    ) -> "Ragged":
        """Group `values` by `sequence_ids`, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(sequence_ids, np.arange(n_sequences + 1)))

    @classmethod
    def from_windows(cls, windows: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the results from one or more consecutive windows of the same sequences."""
        values = np.concatenate([window.values for window in windows])
        return cls(values, sum(window.offsets for window in windows))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the sequences at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(self.values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def window(self, start: int, stop: int | None = None) -> "Ragged":
        """Slice the flat values to ``values[start:stop]``, preserving the number of sequences."""
        values = self.values[start:stop]
        return Ragged(values, np.clip(self.offsets - start, 0, len(values)))

    def regroup(self, offsets: np.ndarray) -> "Ragged":
        """Merge the sequences between each pair of consecutive `offsets` into one sequence."""
        return Ragged(self.values, self.offsets[offsets])

    def sums(self) -> np.ndarray:
        return np.bincount(self.owners, self.values, len(self))

    def to_bytes(self) -> pa.Array:
        """Return the raw bytes of each sequence as an Arrow binary array."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
