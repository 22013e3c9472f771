"""A token id cache that avoids re-encoding repeated pieces (pre-tokens) of text."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.segments import SEGMENT_BYTES

# Limits the cache to about 70 MB per worker.
_MAX_PIECES = 500_000
_MAX_PIECE_BYTES = 64
# Number of trailing pieces in a window whose boundaries may change once more text is read.
_N_UNSTABLE = 2


class PieceCache:
    """Caches the token ids that `encode_uncached` returns for short pieces, as raw uint32 bytes.

    On overflow, the newest entries are evicted down to half capacity. Frequent pieces tend to
    appear early, so they stay cached. `find_starts` returns the byte offset of each piece,
    including the start of every text.
    """

    def __init__(
        self,
        find_starts: Callable[[Ragged], np.ndarray],
        encode_uncached: Callable[[list[bytes]], Iterable[bytes]],
    ):
        self._find_starts = find_starts
        self._encode_new = encode_uncached
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, window_bytes: int = SEGMENT_BYTES) -> Ragged:
        """Return the token ids of each text, processing about `window_bytes` at a time."""
        windows = self._windows(Ragged.from_bytes(texts), window_bytes)
        return Ragged.from_windows([self._encode_pieces(*window) for window in windows])

    def _windows(
        self, texts: Ragged, window_bytes: int
    ) -> Iterator[tuple[Ragged, np.ndarray]]:
        """Yield windows aligned to piece boundaries, each with the start offsets of its pieces."""
        start, size = 0, window_bytes
        while (stop := start + size) < len(texts.values):
            while texts.values[stop] & 0xC0 == 0x80:
                stop -= 1
            piece_starts = self._find_starts(texts.window(start, stop))
            if len(piece_starts) > _N_UNSTABLE:
                stop = start + piece_starts[-_N_UNSTABLE]
                yield texts.window(start, stop), piece_starts[:-_N_UNSTABLE]
                start, size = stop, window_bytes
            else:
                size *= 2
        last_window = texts.window(start)
        yield last_window, self._find_starts(last_window)

    def _encode_pieces(self, texts: Ragged, piece_starts: np.ndarray) -> Ragged:
        offsets = np.append(piece_starts, len(texts.values))
        pieces = Ragged(texts.values, offsets).to_bytes().dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_pieces))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_new([unique_pieces[j] for j in cache_misses])
        ):
            encoded[i] = ids
            if len(unique_pieces[i]) <= _MAX_PIECE_BYTES:
                self._known[unique_pieces[i]] = ids
        if len(self._known) > _MAX_PIECES:
            for _ in range(len(self._known) - _MAX_PIECES // 2):
                self._known.popitem()
        token_ids = pa.array(encoded, pa.large_binary()).take(pieces.indices)
        return Ragged.from_bytes(token_ids, "u4").regroup(
            np.searchsorted(offsets, texts.offsets)
        )
