"""A suffix automaton with a packed transition table for vectorized substring matching."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Neither byte occurs in UTF-8, so they are safe sentinels for input padding and unused cells.
PADDING = 0xFE
_UNUSED = 0xFF
_DEAD_STATE = 0


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton byte by byte (Blumer et al., 1985). The initial state is 0."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as a packed transition table.

    Cell ``state + byte`` holds ``next_state << 8 | byte`` if that transition exists. State rows
    overlap (row displacement) to keep the table small enough for the CPU cache. The initial state
    is 1.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        transitions = _build_transitions(text)
        row_offsets, occupied, offset = [], set(), _DEAD_STATE
        for row in transitions:
            offset += 1
            while any(offset + byte in occupied for byte in row):
                offset += 1
            occupied.update(offset + byte for byte in row)
            row_offsets.append(offset)
        cells = np.full(offset + 256, _UNUSED, np.int32)
        for offset, row in zip(row_offsets, transitions):
            for byte, target in row.items():
                cells[offset + byte] = row_offsets[target] << 8 | byte
        return cls(cells)

    @cached_property
    def _restarts(self) -> np.ndarray:
        """Lookup table mapping the first byte of a phrase to the next state."""
        initial_row = self.cells[1:257]
        return np.where(
            initial_row & 0xFF == np.arange(256), initial_row >> 8, _DEAD_STATE
        )

    def _advance(
        self, states: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one byte, returning the next states and a mask of phrase starts."""
        cells = self.cells.take(states + input_bytes)
        is_restart = cells.astype(np.uint8) != input_bytes
        return (
            np.where(is_restart, self._restarts.take(input_bytes), cells >> 8),
            is_restart,
        )

    def _read(self, state: int, content: bytes) -> tuple[int, int]:
        """Consume `content` and return the final state and the number of phrases started."""
        cells = memoryview(self.cells)
        restarts = memoryview(self._restarts)
        n_phrases = 0
        for byte in content:
            cell = cells[state + byte]
            if cell & 0xFF == byte:
                state = cell >> 8
            else:
                state, n_phrases = restarts[byte], n_phrases + 1
        return state, n_phrases

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Greedily parse a text into longest matches and count the phrases starting in each lane.

        Each column of `byte_matrix` is a lane, and the text is the concatenation of all lanes. A
        byte that is not in the automaton, such as `PADDING`, counts as its own phrase.

        A vectorized, speculative first pass assumes that every lane starts a new phrase. A second
        pass rescans each lane from the previous lane's end state until the two passes converge,
        usually within a few phrases. Lanes fall back to a sequential scan only where the passes
        never converge, as in periodic text.
        """
        end_states = np.full(byte_matrix.shape[1], _DEAD_STATE, np.int32)
        counts = np.zeros_like(end_states)
        for input_bytes in byte_matrix:
            end_states, is_restart = self._advance(end_states, input_bytes)
            counts += is_restart

        start_states = np.insert(end_states, 0, _DEAD_STATE)[:-1]
        lanes = np.flatnonzero(start_states != _DEAD_STATE)
        speculative_states = np.full(len(lanes), _DEAD_STATE, np.int32)
        states = start_states[lanes]
        for input_bytes in byte_matrix:
            if not len(lanes):
                return counts
            speculative_states, was_restart = self._advance(
                speculative_states, input_bytes[lanes]
            )
            states, is_restart = self._advance(states, input_bytes[lanes])
            counts[lanes] += is_restart.astype(np.int32) - was_restart
            differs = speculative_states != states
            lanes = lanes[differs]
            speculative_states = speculative_states[differs]
            states = states[differs]

        end_states[lanes] = states
        for lane in lanes + 1:
            while lane < len(end_states) and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], counts[lane] = self._read(
                    int(start_states[lane]), byte_matrix[:, lane].tobytes()
                )
                lane += 1
        return counts
