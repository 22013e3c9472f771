"""Byte-level BPE encoding and decoding using a table of merge ranks."""

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.piece_cache import PieceCache
from tallyhouse.llm.pretokenizer import piece_starts
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.segments import SEGMENT_BYTES
from tallyhouse.llm.tasks import Columns, prepare_session, with_computed_columns
from tallyhouse.storage import Storage

_WINDOW_IDS = 2**20


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode `piece` by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

    Candidate merges are kept in a heap to avoid quadratic time on very long pieces.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # The token starting at byte i ends at ends[i], and the previous token starts at prev_starts[i].
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, end, ends[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


def _merge_pieces(pieces: list[bytes], ranks: Mapping[bytes, int]) -> Iterator[bytes]:
    return (array("I", merge_pairs(piece, ranks)).tobytes() for piece in pieces)


class Vocabulary:
    """A BPE vocabulary in which each token's rank is its id. Must cover all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a rank file with one Base64-encoded token and its rank per line."""
        fields = Storage(spark).read_text(path).split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(piece_starts, partial(_merge_pieces, ranks=self._ranks))

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with U+FFFD for unused ids and for the maximum id + 1."""
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self._ranks.values()) + 2
        )
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array, window_bytes: int = SEGMENT_BYTES) -> Ragged:
        return self._cache.encode(texts, window_bytes)

    def token_bytes(self, ids: np.ndarray) -> Ragged:
        """Return the bytes of each token. The offsets map tokens to byte positions in the text."""
        unknown_id = len(self._tokens) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        return Ragged.from_bytes(self._tokens.take(lookup_ids))

    def decode(self, ids: Ragged, window_ids: int = _WINDOW_IDS) -> pa.Array:
        starts = range(0, len(ids.values) or 1, window_ids)
        windows = (ids.window(start, start + window_ids) for start in starts)
        decoded = [
            self.token_bytes(window.values).regroup(window.offsets)
            for window in windows
        ]
        return Ragged.from_windows(decoded).to_bytes()


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, adding the token ``ids`` and their byte offsets as ``token_starts``.

    No special tokens are used. Null text produces no tokens.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = broadcast_vocab.value.encode(texts)
        starts = broadcast_vocab.value.token_bytes(ids.values).offsets
        starts = starts[:-1] - np.repeat(starts[ids.offsets[:-1]], ids.lengths)
        return ids.to_lists(), Ragged(starts, ids.offsets).to_lists()

    return with_computed_columns(
        docs, "ids array<int>, token_starts array<int>", encode_batch, text_col
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode arrays of token ids into a ``decoded`` column.

    A null array decodes to empty bytes, and a null or unknown id to U+FFFD. The result is binary
    because a partial token sequence can end in the middle of a multi-byte character.
    """
    prepare_session(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pc.cast(
            broadcast_vocab.value.decode(Ragged.from_lists(id_lists)), pa.binary()
        )

    return df.withColumn("decoded", decode(ids_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Round-trip each text in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    The ids are packed as little-endian unsigned 32-bit integers. Null text is treated as empty.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = broadcast_vocab.value.encode(texts)
        packed = Ragged(ids.values.astype("<u4", copy=False), ids.offsets).to_bytes()
        return ids.lengths, packed, broadcast_vocab.value.decode(ids)

    return with_computed_columns(
        docs,
        "n_tokens bigint, packed_ids binary, decoded binary",
        round_trip_batch,
        text_col,
    )
