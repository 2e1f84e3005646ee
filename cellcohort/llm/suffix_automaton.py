"""A suffix automaton (Blumer et al., 1985) for longest-match parsing against a reference text."""

from __future__ import annotations

import numpy as np

PADDING, UNSEEN = 0, 1
WARMUP_BYTES = 64


class PhraseCounter:
    """Counts the phrases in a greedy longest-match parse of each text against ``reference``.

    A byte missing from the reference is its own phrase. Zero bytes are padding and are skipped.
    """

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        self._symbols = np.full(256, UNSEEN, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet)) + 2
        self._symbols[0] = PADDING
        transitions = _build_transitions(self._symbols[list(reference)].tolist())

        # An entry is twice the offset of the next state's row, plus one if a new phrase begins.
        # The last row is a dead-end state with no transitions, so any byte after it begins a phrase.
        width = len(alphabet) + 2
        dead_state = len(transitions)
        restarts = [
            2 * width * transitions[0].get(symbol, dead_state) + 1
            for symbol in range(width)
        ]
        table = np.tile(np.array(restarts, np.int32), (dead_state + 1, 1))
        table[:, PADDING] = 2 * width * np.arange(dead_state + 1)
        for state, targets in enumerate(transitions):
            for symbol, target in targets.items():
                table[state, symbol] = 2 * width * target
        self._table = table.ravel()
        self._start = 2 * width * dead_state

    def count(self, segments: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text, given the output of ``split_into_segments``.

        All segments are scanned in parallel, each from a state predicted from the preceding bytes.
        Greedy parses converge quickly wherever they start, so mispredictions are rare, and those
        segments are rescanned sequentially. The count exactly matches a single pass over the text.
        """
        initial = np.full(segments.shape[1], self._start, np.int32)
        is_continuation = np.ones(len(initial) + 1, bool)
        is_continuation[text_offsets] = is_continuation[-1] = False
        warmup_states = self._read(segments[-WARMUP_BYTES:], initial)[1]
        start_states = np.where(
            is_continuation[:-1], np.roll(warmup_states, 1), initial
        )
        counts, end_states = self._read(segments, start_states)
        for i in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ).tolist():
            while is_continuation[i] and start_states[i] != end_states[i - 1]:
                start_states[i] = end_states[i - 1]
                counts[i], end_states[i] = self._read_one(
                    segments[:, i], int(start_states[i])
                )
                i += 1
        return np.add.reduceat(counts, text_offsets)

    def _read(
        self, segments: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of phrases that begin in each segment, and its final table entry."""
        counts = np.zeros_like(entries)
        for byte_row in segments:
            entries = self._table.take((entries >> 1) + self._symbols.take(byte_row))
            counts += entries & 1
        return counts, entries

    def _read_one(self, segment: np.ndarray, entry: int) -> tuple[int, int]:
        table, n_phrases = memoryview(self._table), 0
        for symbol in self._symbols.take(segment).tolist():
            entry = table[(entry >> 1) + symbol]
            n_phrases += entry & 1
        return n_phrases, entry


def split_into_segments(
    texts: list[bytes], segment_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one padded segment per column, and each text's first column index."""
    padded = [text + bytes(segment_bytes - len(text) % segment_bytes) for text in texts]
    text_offsets = np.cumsum([0, *map(len, padded[:-1])]) // segment_bytes
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, segment_bytes).T.copy(),
        text_offsets,
    )


def _build_transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Build each state's transitions. Paths from state 0 spell exactly the input's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
