"""Split very long texts into segments so that a task's working arrays stay bounded in size."""

import re
from collections.abc import Iterator
from functools import cache
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.ragged import Ragged

SEGMENT_BYTES = 2 * 2**20


class Segment(NamedTuple):
    """Several complete texts, or one part of a long text, with their row indices in `rows`.

    For a part, `start` is its code point offset in the original text, and its first `n_repeated`
    words overlap with the end of the previous part.
    """

    rows: np.ndarray
    texts: pa.Array
    start: int = 0
    n_repeated: int = 0


@cache
def _word_start_pattern(word_bytes: bytes) -> re.Pattern:
    char_class = re.escape(bytes(compress(range(256), word_bytes)))
    return re.compile(b"(?<![%s])[%s]" % (char_class, char_class))


def _segment_bounds(
    content: np.ndarray, word_bytes: bytes, ngram_size: int, segment_bytes: int
) -> Iterator[tuple[int, int]]:
    pattern = _word_start_pattern(word_bytes)
    start = 0
    while first_word := pattern.search(content, start):
        lookahead = list(
            islice(
                pattern.finditer(content, first_word.start() + segment_bytes),
                ngram_size,
            )
        )
        if len(lookahead) < ngram_size:
            break
        yield start, lookahead[-1].start()
        start = lookahead[0].start()
    yield start, len(content)


def iter_segments(
    texts: pa.Array,
    word_bytes: bytes,
    ngram_size: int,
    segment_bytes: int = SEGMENT_BYTES,
) -> Iterator[Segment]:
    """Yield all short texts as one segment, then each long text in parts of about `segment_bytes`.

    A word is a run of bytes flagged in the `word_bytes` lookup table and is never split. Parts
    overlap so that each n-gram of `ngram_size` words appears in exactly one part. Texts with fewer
    than `ngram_size` words are not split.
    """
    text_bytes = Ragged.from_bytes(texts)
    is_short = text_bytes.lengths <= segment_bytes
    if is_short.any():
        yield Segment(
            np.flatnonzero(is_short),
            texts if is_short.all() else texts.filter(is_short),
        )
    for row in np.flatnonzero(~is_short):
        content = text_bytes[row]
        prev_start = 0
        char_offset = 0
        for start, stop in _segment_bounds(
            content, word_bytes, ngram_size, segment_bytes
        ):
            char_offset = char_offset + np.count_nonzero(
                content[prev_start:start] & 0xC0 != 0x80
            )
            prev_start = start
            part = pa.array([content[start:stop].tobytes()], texts.type)
            yield Segment(
                np.array([row]), part, char_offset, ngram_size - 1 if start else 0
            )
