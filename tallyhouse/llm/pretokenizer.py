r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

Texts are split into the same pieces as the standard pattern matches:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, which defines a transition function of a small finite
automaton. Function composition is associative, so a parallel prefix scan computes the state at
every position in a batch in a few array passes.
"""

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.words import code_points


class _CharClass(IntEnum):
    """Character class of a code point, determined with two code points of lookahead."""

    LETTER = 0
    NUMBER = 1
    SYMBOL = 2
    SPACE = 3
    LAST_BLANK = 4
    LAST_OTHER_SPACE = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class _State(IntEnum):
    """Automaton state: the input that the current piece can still consume."""

    NOTHING = 0
    LETTERS = 1
    NUMBERS = 2
    SYMBOLS = 3
    SPACES = 4
    ANY_RUN = 5
    ONE_MORE = 6
    TWO_MORE = 7


_START_STATES = {
    _CharClass.LETTER: _State.LETTERS,
    _CharClass.NUMBER: _State.NUMBERS,
    _CharClass.SYMBOL: _State.SYMBOLS,
    _CharClass.SPACE: _State.SPACES,
    _CharClass.LAST_BLANK: _State.ANY_RUN,
    _CharClass.LAST_OTHER_SPACE: _State.NOTHING,
    _CharClass.SHORT_CONTRACTION: _State.ONE_MORE,
    _CharClass.LONG_CONTRACTION: _State.TWO_MORE,
}
# Contraction suffixes that form one piece with the preceding apostrophe.
_CONTRACTIONS = {
    _CharClass.SHORT_CONTRACTION: ("s", "t", "m", "d"),
    _CharClass.LONG_CONTRACTION: ("re", "ve", "ll"),
}


def _next_state(state: _State, char_class: _CharClass) -> _State | None:
    """Return the next state, or None if the code point starts a new piece."""
    if state == _State.TWO_MORE:
        return _State.ONE_MORE
    if state == _State.ONE_MORE:
        return _State.NOTHING
    run_state = (
        _State.SYMBOLS if char_class in _CONTRACTIONS else _START_STATES[char_class]
    )
    is_last_space = char_class in (_CharClass.LAST_BLANK, _CharClass.LAST_OTHER_SPACE)
    return (
        run_state
        if state in (run_state, _State.ANY_RUN) and not is_last_space
        else None
    )


class _Automaton:
    """Composition table for the transition functions of all character class sequences.

    Functions are identified by index. The first eight consume one class each, and the next eight
    do the same at the start of a text.
    """

    def __init__(self):
        transitions = [
            [_next_state(state, char_class) for state in _State]
            for char_class in _CharClass
        ]
        functions = [
            tuple(
                _START_STATES[char_class] if target is None else target
                for target in transitions[char_class]
            )
            for char_class in _CharClass
        ]
        functions += [
            (_START_STATES[char_class],) * len(_State) for char_class in _CharClass
        ]
        generators = list(functions)
        for first in functions:
            products = {
                tuple(second[state] for state in first) for second in generators
            }
            functions += sorted(products - set(functions))
        function_ids = {function: index for index, function in enumerate(functions)}
        products = [
            function_ids[tuple(second[state] for state in first)]
            for first in functions
            for second in functions
        ]
        self._products = np.array(products, np.min_scalar_type(len(products)))
        self._n_functions = len(functions)
        self._is_cut = np.array(
            [
                transitions[char_class][function[0]] is None
                for function in functions
                for char_class in _CharClass
            ]
        )

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._products.take(first * self._n_functions + second)

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compose `functions` in place with an inclusive prefix scan, using linear work."""
        if len(functions) > 1:
            functions[1::2] = self._scan(
                self._compose(functions[:-1:2], functions[1::2])
            )
            functions[2::2] = self._compose(functions[1:-1:2], functions[2::2])
        return functions

    def find_cuts(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the code points that start a piece."""
        functions = classes.astype(self._products.dtype)
        functions[text_starts] += len(_CharClass)
        is_start = self._is_cut.take(
            np.roll(self._scan(functions), 1) * len(_CharClass) + classes
        )
        is_start[text_starts] = True
        return is_start


_automaton = cache(_Automaton)


@cache
def _build_char_class_table() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    encoded = np.frombuffer(
        points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded))
    characters = Ragged(encoded, offsets).to_bytes().cast(pa.large_string())
    classes = np.full(len(points), _CharClass.SYMBOL, np.uint8)
    for char_class, predicate in (
        (_CharClass.NUMBER, pc.utf8_is_numeric),
        (_CharClass.LETTER, pc.utf8_is_alpha),
        (_CharClass.SPACE, pc.utf8_is_space),
    ):
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = _CharClass.SYMBOL
    return classes


def _classify(texts: Ragged) -> np.ndarray:
    points = texts.values
    classes = _build_char_class_table().take(points)
    continues_text = np.ones(len(points) + 2, bool)
    continues_text[texts.offsets] = False

    is_space = classes == _CharClass.SPACE.value
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & continues_text[1:-2])
    classes[last_spaces] = np.where(
        points[last_spaces] == ord(" "),
        _CharClass.LAST_BLANK,
        _CharClass.LAST_OTHER_SPACE,
    )

    apostrophes = np.flatnonzero(points == ord("'"))
    for char_class, suffixes in _CONTRACTIONS.items():
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[continues_text[matches + offset]]
                matches = matches[points[matches + offset] == ord(letter)]
            classes[matches] = char_class
    return classes


def piece_starts(texts: Ragged) -> np.ndarray:
    """Return the starting byte offset of each piece in a batch of UTF-8 texts."""
    points, byte_offsets = code_points(texts)
    text_starts = points.offsets[:-1][points.lengths > 0]
    return byte_offsets.compress(_automaton().find_cuts(_classify(points), text_starts))
