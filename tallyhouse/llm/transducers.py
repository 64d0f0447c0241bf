"""Byte-level BPE tokenization as two deterministic transducers, with data-parallel execution.

`PreTokenizer` reads character classes and marks pre-token boundaries. `BpeMerger` reads the marked
bytes and emits the change in token count on each transition.

Neither processes a text sequentially. The input is split into fixed-length chunks that advance in
lockstep. Each chunk is summarised as a map from entry state to exit state and output. These maps
compose associatively, so a prefix scan yields each chunk's actual entry state and running total
(Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", ASPLOS 2014).
"""

from collections.abc import Sequence
from enum import IntEnum
from itertools import count, pairwise
from typing import Protocol

import numpy as np

CHUNK_SIZE = 128

# Sentinel bytes, never valid in UTF-8, for the padding after a text and for a special token.
GAP, SPECIAL = 0xFE, 0xFF

# Flag added to the first byte of a pre-token.
BEGINS_PIECE = 0x100

# Pre-tokenizer output flags: a pre-token starts at the current character, or at the previous one.
CUT_HERE, CUT_BEFORE = 1, 2

_LOOK_BACK = 24

# State maps for typical text converge within this many rounds.
_MAX_SPECULATION_ROUNDS = 3

# STMD through LETTER are letter classes; the first four cover the letters in English contractions.
Kind = IntEnum(
    "Kind", "EDGE SPACE BLANK APOSTROPHE OTHER NUMBER STMD RV E L LETTER", start=0
)
_In = IntEnum(
    "_In", "NOTHING SPACE BLANK APOSTROPHE OTHERS NUMBERS LETTERS RV L", start=0
)


class Transducer(Protocol):
    """Deterministic finite-state transducer, vectorized over many lanes."""

    start: int
    midway: int
    """The state to assume when the preceding input is unknown."""

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the transition output for each lane."""


def run(
    machine: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the exit state and per-symbol outputs for each row of `chunks`."""
    columns = np.ascontiguousarray(chunks.T)
    outputs = np.empty(columns.shape, np.int16)
    for i, symbols in enumerate(columns):
        states, outputs[i] = machine.step(states, symbols)
    return states, outputs.T


def scan(machine: Transducer, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry state and inclusive running total for each of the consecutive `chunks`."""
    entry_states, next_slots, totals = _build_state_maps(machine, chunks)
    stride = 1
    while stride < len(chunks):
        slots = next_slots[:-stride]
        totals[stride:] = totals[:-stride] + np.take_along_axis(
            totals[stride:], slots, axis=1
        )
        next_slots[stride:] = np.take_along_axis(next_slots[stride:], slots, axis=1)
        stride *= 2
    return (
        entry_states[np.arange(len(chunks)), np.append(0, next_slots[:-1, 0])],
        totals[:, 0],
    )


def _build_state_maps(machine: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Build each chunk's state map by speculative execution.

    Each slot holds an entry state, the slot of its exit state in the next chunk's map, and the
    chunk's total output. A map covers only states that can reach its chunk. The first is predicted
    from the end of the previous chunk, then missing exit states are added to the next chunk's map
    until convergence.
    """
    suffixes = chunks[:-1, -_LOOK_BACK:]
    predicted, _ = run(machine, np.full(len(suffixes), machine.midway), suffixes)
    unknown = predicted == machine.midway
    predicted[unknown], _ = run(
        machine, np.full(unknown.sum(), machine.start), suffixes[unknown]
    )
    maps = np.zeros((3, len(chunks), 1), np.int64)
    maps[0, :, 0] = np.append(machine.start, predicted)
    used = np.ones(len(chunks), np.int64)
    rows = np.arange(len(chunks))
    round_counter = count()
    while len(rows):
        if used.max() == maps.shape[2]:
            maps = np.concatenate([maps, np.zeros_like(maps)], axis=2)
        entry_states, next_slots, totals = maps
        slots = used[rows] - 1
        exit_states, outputs = run(machine, entry_states[rows, slots], chunks[rows])
        totals[rows, slots] = outputs.sum(axis=1)

        has_next = rows < len(chunks) - 1
        rows = rows[has_next] + 1
        slots = slots[has_next]
        exit_states = exit_states[has_next]
        matches = _find_slots(exit_states, entry_states[rows], used[rows])
        is_new = ~matches.any(axis=1)
        next_slots[rows - 1, slots] = np.where(
            is_new, used[rows], matches.argmax(axis=1)
        )
        rows = rows[is_new]
        exit_states = exit_states[is_new]
        if len(rows) and next(round_counter) >= _MAX_SPECULATION_ROUNDS:
            rows, exit_states = _propagate_to_identical_chunks(
                rows, exit_states, chunks, entry_states, used
            )
        entry_states[rows, used[rows]] = exit_states
        used[rows] += 1
    return maps


def _find_slots(
    states: np.ndarray, entry_states: np.ndarray, used: np.ndarray
) -> np.ndarray:
    """Return a mask of the `used` slots in each row of `entry_states` that match its state."""
    return (entry_states == states[:, None]) & (
        np.arange(entry_states.shape[1]) < used[:, None]
    )


def _propagate_to_identical_chunks(
    rows: np.ndarray,
    states: np.ndarray,
    chunks: np.ndarray,
    entry_states: np.ndarray,
    used: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the new `states` of `rows` as candidate entry states for identical chunks.

    Speculation cannot predict the phase within a long periodic sequence, so without this step the
    correct state would advance by only one chunk per round.
    """
    state_by_chunk = {chunks[row].tobytes(): state for row, state in zip(rows, states)}
    other_rows = np.setdiff1d(
        np.flatnonzero(np.isin(entry_states[:, 0], entry_states[rows, 0])), rows
    )
    candidates = np.array(
        [
            state_by_chunk.get(chunks[row].tobytes(), entry_states[row, 0])
            for row in other_rows
        ],
        int,
    )
    is_new = ~_find_slots(candidates, entry_states[other_rows], used[other_rows]).any(
        axis=1
    )
    return np.append(rows, other_rows[is_new]), np.append(states, candidates[is_new])


class PreTokenizer:
    r"""The byte-level pre-tokenization regex, implemented as a transition table.

    `'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`

    Boundaries that require lookahead are reported one character late.
    """

    start = midway = int(_In.NOTHING)

    def __init__(self):
        table = np.array(
            [_split_step(state, kind) for state in _In for kind in Kind], np.uint8
        )
        self._target, self._cuts = np.ascontiguousarray(table.T)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one `Kind` per lane and emit a bitmask of `CUT_HERE` and `CUT_BEFORE`."""
        indices = states * len(Kind) + symbols
        return self._target.take(indices), self._cuts.take(indices)


def _split_step(state: _In, kind: Kind) -> tuple[_In, int]:
    initial_state = _In(min(kind, _In.LETTERS))
    continuation_state = _In.OTHERS if kind == Kind.APOSTROPHE else initial_state
    if state in (_In.RV, _In.L):
        if kind == (Kind.E if state == _In.RV else Kind.L):
            return _In.NOTHING, 0
        next_state, flags = _split_step(_In.LETTERS, kind)
        return next_state, flags | CUT_BEFORE
    if kind == Kind.EDGE:
        return _In.NOTHING, CUT_HERE
    if state in (_In.SPACE, _In.BLANK):
        if kind in (Kind.SPACE, Kind.BLANK):
            return initial_state, 0
        return (
            (continuation_state, CUT_BEFORE)
            if state == _In.SPACE
            else (initial_state, CUT_BEFORE | CUT_HERE)
        )
    if state == _In.APOSTROPHE:
        contractions = {Kind.STMD: _In.NOTHING, Kind.RV: _In.RV, Kind.L: _In.L}
        return (
            (contractions[kind], 0)
            if kind in contractions
            else _split_step(_In.OTHERS, kind)
        )
    return (state, 0) if state == continuation_state else (initial_state, CUT_HERE)


class BpeMerger:
    """BPE merge transducer whose state is the pre-token suffix that later bytes can still re-merge.

    Each transition emits the change in token count, which is zero or negative if the byte completes
    a merge. The full state machine is too large to enumerate, so transitions are compiled lazily on
    first use. They are stored in a two-level table of 16-entry rows, one level per nibble.
    """

    midway, start = 1, 3

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = (left + right for left, right in merges)
        self._stems = {
            token[:length] for token in tokens for length in range(len(token))
        } | {b""}
        self.forget()

    def __len__(self) -> int:
        return len(self._states)

    def forget(self) -> None:
        """Clear the compiled transitions, invalidating previously returned state IDs."""
        self._target = np.zeros(1 << 10, np.int32)
        self._emitted = np.zeros(1 << 10, np.int16)
        # Row 0 stays empty. Rows 1 and 2 point to each other, so `midway` loops until the next
        # pre-token starts.
        self._target[16:32], self._target[32:48] = 2, self.midway
        self._rows = 4
        self._states = {b"": self.start}
        self._tails = {self.start: (b"", ())}

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one byte per lane, optionally flagged `BEGINS_PIECE`, and emit a token delta."""
        states = np.where(symbols >= BEGINS_PIECE, self.start, states)
        indices = self._cells(states, symbols)
        next_states = self._target.take(indices)
        if not next_states.all():
            missing = np.flatnonzero(next_states == 0)
            states = states[missing]
            symbols = symbols[missing] & 255
            for state, byte in set(zip(states.tolist(), symbols.tolist())):
                self._compile(state, byte)
            indices[missing] = self._cells(states, symbols)
            next_states[missing] = self._target.take(indices[missing])
        return next_states, self._emitted.take(indices)

    def _cells(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self._target.take(states * 16 + (symbols >> 4 & 15)) * 16 + (
            symbols & 15
        )

    def _compile(self, state: int, byte: int) -> None:
        if byte in (GAP, SPECIAL):
            next_state = self.start
            token_delta = int(byte == SPECIAL)
        else:
            next_state, token_delta = self._extended(*self._tails[state], byte)
        row = int(self._target[state * 16 + (byte >> 4)]) or self._new_row()
        self._target[state * 16 + (byte >> 4)] = row
        self._target[row * 16 + (byte & 15)] = next_state
        self._emitted[row * 16 + (byte & 15)] = token_delta

    def _extended(
        self, suffix: bytes, last_token_lens: tuple[int, ...], byte: int
    ) -> tuple[int, int]:
        """Return the next state and the change in token count after appending `byte` to `suffix`.

        `last_token_lens` holds the length of the last token of each prefix of `suffix`. For any
        later input, some token starts at a position where the remaining bytes form a token prefix,
        and the bytes before it are tokenized as they would be on their own. A boundary common to
        all of these tokenizations can no longer change.
        """
        prev_count, end = 0, len(suffix)
        while end:
            prev_count = prev_count + 1
            end = end - last_token_lens[end - 1]
        suffix += bytes([byte])
        tokens = self._merged(suffix)
        last_token_lens += (len(tokens[-1]),)
        boundaries = {i for i in range(len(suffix) + 1) if suffix[i:] in self._stems}
        while len(boundaries) > 1:
            boundaries.remove(end := max(boundaries))
            boundaries.add(end - last_token_lens[end - 1])
        stable_boundary = boundaries.pop()
        suffix = suffix[stable_boundary:]
        if suffix not in self._states:
            self._states[suffix] = self._new_row()
            self._tails[self._states[suffix]] = (
                suffix,
                last_token_lens[stable_boundary:],
            )
        return self._states[suffix], len(tokens) - prev_count

    def _merged(self, data: bytes) -> list[bytes]:
        no_merge_rank = len(self._ranks)
        get_rank = self._ranks.get
        tokens = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), no_merge_rank)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), no_merge_rank)
        return tokens

    def _new_row(self) -> int:
        if self._rows * 16 == len(self._target):
            self._target = np.pad(self._target, (0, self._rows // 2 * 16))
            self._emitted = np.pad(self._emitted, (0, self._rows // 2 * 16))
        self._rows += 1
        return self._rows - 1
