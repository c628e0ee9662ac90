"""A word-level Aho-Corasick automaton (CACM 18, 1975) stored in flat arrays.

Each state takes 16 bytes, and a pattern needs one state per word instead of one per character.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hemwise.llm.kernels.segments import counts_to_offsets

_ROOT_STATE = 0
# Sentinel for a failed lookup. As a symbol, it marks a word in no pattern and resets to the root.
_NOT_FOUND = -1
_LANE_WORDS = 64


class Automaton(NamedTuple):
    """A multi-pattern matcher over word hashes.

    States are numbered breadth-first, and ``levels`` holds the first state at each depth. A word's
    symbol is the index of its hash in ``alphabet``. ``edges`` is sorted and encodes each state's
    parent and incoming symbol as one integer. ``failures`` links to the state of the longest proper
    suffix, and ``outputs`` to the state of the longest suffix that is a pattern, if any.
    """

    alphabet: np.ndarray
    levels: np.ndarray
    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Build an automaton from slices of word ``hashes``; also return each slice's end state."""
        alphabet, symbols = np.unique(hashes, return_inverse=True)
        edges_by_level = [np.array([-1])]
        pattern_states = np.full(len(starts), _ROOT_STATE)
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            edge_keys = (
                pattern_states[is_active] * len(alphabet)
                + symbols[starts[is_active] + depth]
            )
            level_edges, edge_idx = np.unique(edge_keys, return_inverse=True)
            pattern_states[is_active] = sum(map(len, edges_by_level)) + edge_idx
            edges_by_level.append(level_edges)

        levels = counts_to_offsets(list(map(len, edges_by_level)))
        edges = np.concatenate(edges_by_level)
        failures, outputs = np.full((2, len(edges)), _ROOT_STATE, np.int32)
        outputs[pattern_states] = pattern_states
        automaton = cls(alphabet, levels, edges, failures, outputs)
        for level in (slice(*bounds) for bounds in pairwise(levels[2:])):
            parents, last_symbols = np.divmod(edges[level], len(alphabet))
            failures[level] = automaton._step(failures[parents], last_symbols)
            outputs[level] = np.maximum(outputs[level], outputs[failures[level]])
        return automaton, pattern_states

    def matches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and final state of every match within a segment, sorted by end."""
        suffix_matches = self._suffix_patterns(
            self._states(_find_indices(self.alphabet, hashes), offsets)
        )
        ends, states = map(np.concatenate, zip(*suffix_matches, strict=True))
        starts = ends - (self.levels.searchsorted(states, "right") - 1)
        order = np.argsort(ends, kind="stable")
        return starts[order], ends[order], states[order]

    def _states(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the state after each symbol, starting every segment at the root.

        A state depends on at most as many words as the longest pattern has. The input can therefore
        be split into lanes that overlap by that length and advance together in vectorized steps.
        """
        overlap = len(self.levels) - 2
        delimited = np.insert(symbols, offsets, _NOT_FOUND)
        padded = np.pad(
            delimited,
            (overlap, -len(delimited) % _LANE_WORDS),
            constant_values=_NOT_FOUND,
        )
        lanes = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS]
        state_history = [np.full(len(lanes), _ROOT_STATE)]
        for step_symbols in lanes.T:
            state_history.append(self._step(state_history[-1], step_symbols))
        states = np.column_stack(state_history[-_LANE_WORDS:]).ravel()[: len(delimited)]
        return np.delete(states, offsets + np.arange(len(offsets)))

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links when there is no edge."""
        next_states = np.full(len(states), _ROOT_STATE)
        pending = np.flatnonzero(symbols != _NOT_FOUND)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * len(self.alphabet) + symbols[pending]
            children = _find_indices(self.edges, edge_keys)
            next_states[pending] = np.maximum(children, _ROOT_STATE)
            needs_fallback = (children == _NOT_FOUND) & (states != _ROOT_STATE)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states

    def _suffix_patterns(
        self, states: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and states of the patterns ending at each word, longest first."""
        ends = np.arange(1, len(states) + 1)
        while True:
            patterns = self.outputs[states]
            ends = ends[patterns != _ROOT_STATE]
            patterns = patterns[patterns != _ROOT_STATE]
            yield ends, patterns
            if not len(ends):
                return
            states = self.failures[patterns]


def _find_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or ``_NOT_FOUND`` if it is missing."""
    if not len(sorted_array):
        return np.full(len(values), _NOT_FOUND)
    indices = sorted_array.searchsorted(values)
    return np.where(
        sorted_array.take(indices, mode="clip") == values, indices, _NOT_FOUND
    )
