"""A tokenizer implemented as a deterministic byte-level transducer, vectorized over thousands of chunks.

Each transition stores its next state and the count and ids of the tokens it emits. The full transition table is far
too large to materialize, so transitions are compiled lazily on first use.

Texts are split into fixed-size chunks, ignoring word and character boundaries. A chunk's *state map* maps each
candidate entry state to its exit state and emitted tokens. A parallel prefix scan composes these maps to resolve
the actual entry state and token offset of every chunk.
"""

from array import array

import numpy as np
import pyarrow as pa

from wakeline.llm.batches import expand_ranges, flatten_bytes
from wakeline.llm.byte_pairs import PIECE_BOUNDARY, END_OF_TEXT, Split, parse_tokenizer

CHUNK_BYTES = 256
MAX_TRANSITIONS = 1_000_000

_START_STATE = 0
_LEAD_IN_BYTES = 24
_SLOT_BITS = 22


def _prefix_scan(
    successors: np.ndarray, counts: np.ndarray, n_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compose state maps by pointer doubling and return each chunk's resolved map entry and token offset.

    The first chunk uses entry 0. Entry `i` emits `counts[i]` tokens and leads to entry `successors[i]`.
    """
    path = np.zeros(1, np.intp)
    offsets = np.zeros(1, np.int64)
    while len(path) < n_chunks:
        path, offsets = np.append(path, successors[path]), np.append(
            offsets, offsets + counts[path]
        )
        successors, counts = successors[successors], counts + counts[successors]
    return path[:n_chunks], offsets[:n_chunks]


class Transducer:
    """A finite-state transducer compiled lazily from a tokenizer's JSON definition.

    The transition cache is cleared once it exceeds `max_transitions`, which affects speed but not results.
    """

    def __init__(
        self,
        definition: str,
        chunk_bytes: int = CHUNK_BYTES,
        max_transitions: int = MAX_TRANSITIONS,
    ) -> None:
        self._splitter, self._merger = parse_tokenizer(definition)
        self._chunk_bytes = chunk_bytes
        self._max_transitions = max_transitions
        self._forget()

    def _forget(self) -> None:
        self._splits: dict[tuple[Split, int], tuple] = {}
        self._states = [(Split(), b"")]
        self._state_numbers = {self._states[_START_STATE]: _START_STATE}
        # Indexed by transition id. Id 0 is a sentinel for empty slots, with a key that never occurs.
        self._keys, self._targets, self._first_ids = (
            array("I", [2**32 - 1]),
            array("I", [0]),
            array("I", [0]),
        )
        self._counts, self._ids = array("H", [0]), array("I")
        # Hash table from key to transition id. On a collision, the later key goes into `_displaced`.
        self._slots = array("I")
        self._displaced: dict[int, int] = {}

    def _number(self, state: tuple[Split, bytes]) -> int:
        state_id = self._state_numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        """Compile the transition for `key` (`256 * state + byte`) and return its id."""
        (split, pending), byte = self._states[key >> 8], key & 255
        if (split, byte) not in self._splits:
            self._splits[split, byte] = self._splitter.step(split, bytes([byte]))
        split, output = self._splits[split, byte]
        token_offset = len(self._ids)
        for part in output:
            if part == PIECE_BOUNDARY:
                tokens = self._merger.encode(pending)
                pending = b""
            elif isinstance(part, bytes):
                tokens, pending = self._merger.settle(pending + part)
            else:
                tokens = (part,)
            self._ids.extend(tokens)
        self._keys.append(key)
        self._targets.append(self._number((split, pending)))
        self._counts.append(len(self._ids) - token_offset)
        self._first_ids.append(token_offset)
        return len(self._keys) - 1

    def _find(self, key: int, slot: int) -> int:
        if not self._slots[slot]:
            self._slots[slot] = self._compile(key)
        if self._keys[self._slots[slot]] == key:
            return self._slots[slot]
        if key not in self._displaced:
            self._displaced[key] = self._compile(key)
        return self._displaced[key]

    def _step(
        self, states: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each chunk by one byte and return the transition ids and next states."""
        self._slots = self._slots or array("I", [0]) * (1 << _SLOT_BITS)
        keys = (states << 8) + data
        slots = (keys * np.uint32(0x9E3779B1)) >> (32 - _SLOT_BITS)
        transitions = np.asarray(self._slots).take(slots)
        misses = np.flatnonzero(np.asarray(self._keys).take(transitions) != keys)
        transitions[misses] = list(
            map(self._find, keys[misses].tolist(), slots[misses].tolist())
        )
        return transitions, np.asarray(self._targets).take(transitions)

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run chunks in lockstep from their entry states and return the per-byte transition ids and exit states."""
        transitions = np.empty(chunks.shape[::-1], np.uint32)
        for position, data in enumerate(np.ascontiguousarray(chunks.T)):
            transitions[position], states = self._step(states, data)
        return transitions.T, states

    def _walk(self, state: int, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition id and cumulative token count for each byte of `stream`, starting from `state`."""
        chunks = np.pad(
            stream,
            (0, -len(stream) % self._chunk_bytes),
            constant_values=END_OF_TEXT[0],
        )
        chunks = chunks.reshape(-1, self._chunk_bytes)
        # Runs from different states converge quickly, so the bytes before a chunk almost always predict its entry state.
        _, predicted_states = self._run(
            np.full(len(chunks) - 1, _START_STATE, np.uint32),
            chunks[:-1, -_LEAD_IN_BYTES:],
        )
        # Map entries are keyed by `chunk << 32 | state`. Expand until each map covers the previous map's exit states.
        frontier = np.arange(len(chunks)) << 32 | np.append(state, predicted_states)
        entries = frontier[:0]
        exits = frontier[:0]
        runs = []
        while len(frontier):
            transitions, exit_states = self._run(
                frontier.astype(np.uint32), chunks[frontier >> 32]
            )
            next_entries = ((frontier >> 32) + 1) << 32 | exit_states
            entries = np.append(entries, frontier)
            exits = np.append(exits, next_entries)
            runs = [*runs, transitions]
            frontier = np.setdiff1d(
                next_entries[next_entries >> 32 < len(chunks)], entries
            )

        transitions = np.concatenate(runs)
        cum_counts = (
            np.asarray(self._counts).take(transitions).cumsum(axis=1, dtype=np.int32)
        )
        key_order = entries.argsort()
        successors = key_order.take(
            entries.searchsorted(exits, sorter=key_order), mode="clip"
        )
        path, offsets = _prefix_scan(successors, cum_counts[:, -1], len(chunks))
        return (
            transitions[path].ravel()[: len(stream)],
            (cum_counts[path] + offsets[:, None]).ravel()[: len(stream)],
        )

    def _transduce(
        self, texts: pa.Array, with_ids: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = flatten_bytes(texts)
        stream = np.insert(data, byte_offsets[1:], END_OF_TEXT[0])
        state = self._states[_START_STATE]
        total = 0
        token_offsets = [np.zeros(1, np.int64)]
        ids = [np.zeros(0, np.uint32)]
        for batch in np.array_split(
            stream, -(-len(stream) // (4096 * self._chunk_bytes))
        ):
            if len(self._keys) > self._max_transitions:
                self._forget()
            transitions, cum_counts = self._walk(self._number(state), batch)
            token_offsets.append(total + cum_counts[batch == END_OF_TEXT[0]])
            state = self._states[self._targets[transitions[-1]]]
            total = total + cum_counts[-1]
            if with_ids:
                emitting = transitions.compress(np.diff(cum_counts, prepend=0) > 0)
                indices = expand_ranges(
                    np.asarray(self._first_ids)[emitting],
                    np.asarray(self._counts)[emitting],
                )
                ids.append(np.asarray(self._ids).take(indices))
        return np.concatenate(token_offsets), np.concatenate(ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null, valid UTF-8."""
        return np.diff(self._transduce(texts, with_ids=False)[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null, valid UTF-8 texts as `len(texts) + 1` boundary offsets and a flat array of token ids."""
        return self._transduce(texts, with_ids=True)
