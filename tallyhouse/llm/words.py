"""Vectorized tokenization and hashing for batches of UTF-8 texts."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tallyhouse.llm.ragged import Ragged, lengths_to_offsets

# Lookup tables that flag which bytes belong to a word. Neither splits a multi-byte character.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

# Matches the seed of Spark's xxhash64, so hashes computed here can be verified in SQL.
_SEED = 42
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. The words of text ``i`` are ``strings[offsets[i]:offsets[i + 1]]``."""

    strings: pa.Array
    offsets: np.ndarray
    _texts: Ragged
    _byte_starts: np.ndarray
    _byte_ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def character_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word within its text, in code points."""
        continuation_offsets = np.flatnonzero(self._texts.values & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._texts.offsets[:-1],
                self._byte_starts,
                self._byte_ends,
            )
        )
        text_starts = np.repeat(text_starts, self.counts)
        return starts - text_starts, ends - text_starts


def split_words(texts: pa.Array, word_byte_table: bytes) -> Words:
    """Tokenize texts into maximal runs of the bytes flagged in `word_byte_table`."""
    text_bytes = Ragged.from_bytes(texts)
    in_word = np.frombuffer(
        text_bytes.values.tobytes().translate(word_byte_table), bool
    )
    mid_word = np.zeros(len(in_word) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    strings = Ragged(
        text_bytes.values[in_word], lengths_to_offsets(ends - starts)
    ).to_bytes()
    return Words(
        strings, np.searchsorted(starts, text_bytes.offsets), text_bytes, starts, ends
    )


def code_points(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Decode UTF-8 texts and return their code points and the byte offset of each code point."""
    decoded = np.frombuffer(texts.values.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(texts.values & 0xC0 != 0x80)
    return Ragged(decoded, np.searchsorted(byte_offsets, texts.offsets)), byte_offsets


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each binary value."""
    digests = map(
        xxh64_intdigest, strings.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    return np.fromiter(digests, np.uint64, len(strings))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine pairs of unsigned 64-bit integers into order-sensitive hashes."""
    mixed = (first * _GOLDEN_RATIO + second) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(32))
