"""Fuzzy hashing with the binary Golay code.

The (23, 12) code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its
4,096 codewords. Decoding a word and its 23 one-bit neighbours gives a set of one or six codewords.
For two words at distance 1, each word's nearest codeword is in the other's set. At distance 2, both
sets contain the codeword of a common neighbour.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_NEARBY = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, lowest Hamming weight first."""
    bits = [1 << position for position in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(combo) for n in range(5) for combo in combinations(bits, n)]
    )
    table = np.full((1 << _CHECK_BITS, MAX_NEARBY), -1)
    counts = np.zeros(len(table), int)
    for pattern, syndrome in zip(error_patterns, _syndromes(error_patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return a row per word: its codeword index, then those of its neighbours, padded with -1."""
    error_patterns = _build_correction_table()[_syndromes(words)]
    return np.where(
        error_patterns < 0, -1, (words[:, None] ^ error_patterns) >> _CHECK_BITS
    )
