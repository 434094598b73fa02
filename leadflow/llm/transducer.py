"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to tokens.

A token sequence is the BPE output if and only if every adjacent pair is unchanged when encoded on its own
(Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). This defines a
nondeterministic transducer that consumes a token's bytes and may end it if it can follow the previous token.

It is determinised by subset construction with delayed output (Mohri, 1997). Each state is a set of active
paths, and each arc emits their common token prefix. A path is pruned within the length of the longest token,
so lookahead is bounded by the vocabulary rather than the input. The full automaton would be huge, so states
are built lazily.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

# Token IDs are packed as bytes so that concatenating them takes a single copy.
ID_TYPE = "<i4"
_ID_BYTES = 4

START_STATE = 0

# Flattened pairs, one per path: the IDs not yet emitted, then the bytes of the partial token.
_Paths = tuple[bytes, ...]


class MergeTransducer:
    """BPE transducer for a vocabulary where each token's rank is its ID and lower ranks merge first.

    The arc cache is cleared when it would exceed ``max_arcs``. This costs time but never changes the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 600_000):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        self.ids = {
            token: rank.to_bytes(_ID_BYTES, "little") for token, rank in ranks.items()
        }
        self._tokens = {packed_id: token for token, packed_id in self.ids.items()}
        self._prefixes = {
            token[:end]: token[:end]
            for token in ranks
            for end in range(1, len(token) + 1)
        }
        self._histories: dict[bytes, list[tuple[float, bytes, bytes]]] = {}
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode a complete piece as packed token IDs."""
        state, emitted = self.feed(START_STATE, piece)
        return emitted + self.finish(state)

    def feed(self, state: int, data: bytes) -> tuple[int, bytes]:
        """Consume bytes from the start state or the last returned state. Return the new state and finalised IDs."""
        arcs, output = self._arcs, []
        for byte in data:
            state, emitted = arcs.get(state | byte) or self._add_arc(state, byte)
            output.append(emitted)
        return state, b"".join(output)

    def finish(self, state: int) -> bytes:
        """Return the remaining token IDs if the input ends in this state."""
        return self._endings[state >> 8]

    def _forget(self) -> None:
        self._arcs.clear()
        self._states: dict[_Paths, int] = {(): START_STATE}
        self._paths: list[_Paths] = [()]
        self._endings: list[bytes] = [b""]

    def _add_arc(self, state: int, byte: int) -> tuple[int, bytes]:
        """Build an arc: extend paths that still match a token prefix and start a new token on the accepting path."""
        symbol = bytes([byte])
        paths = self._paths[state >> 8]
        final_ids = self.finish(state)
        extended = [
            (pending, self._prefixes.get(token + symbol))
            for pending, token in zip(paths[::2], paths[1::2])
        ]
        active_paths = [(pending, token) for pending, token in extended if token] + [
            (final_ids, symbol)
        ]

        common_prefix = active_paths[0][0]
        for pending, _ in active_paths:
            while not pending.startswith(common_prefix):
                common_prefix = common_prefix[:-_ID_BYTES]
        next_paths = tuple(
            [
                part
                for pending, token in active_paths
                for part in (pending[len(common_prefix) :], token)
            ]
        )
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            return self._state_of(next_paths), common_prefix
        arc = self._arcs[state | byte] = self._state_of(next_paths), common_prefix
        return arc

    def _state_of(self, paths: _Paths) -> int:
        """Get or create the state for ``paths``. State IDs are multiples of 256, so ``state | byte`` is an arc key."""
        state = self._states.get(paths)
        if state is None:
            state = self._states[paths] = len(self._paths) << 8
            self._paths.append(paths)
            for pending, token in zip(paths[::2], paths[1::2]):
                if token in self.ids and self._may_follow(
                    self._tokens.get(pending[-_ID_BYTES:]), token
                ):
                    self._endings.append(pending + self.ids[token])
                    break
        return state

    def _may_follow(self, left: bytes | None, right: bytes) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        right_history = self._history(right)
        if right_history[-1][1] != right or left is None:
            return right_history[-1][1] == right
        left_history, i, j = self._history(left), 0, 0
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            # On a rank tie, the leftmost pair merges first.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _history(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return a token's BPE merge steps as (next merge rank, first part, last part) tuples."""
        history = self._histories.get(token)
        if history is None:
            history = self._histories[token] = []
            parts = [bytes([byte]) for byte in token]
            while not history or history[-1][0] < math.inf:
                ranks = [
                    self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])
                ] + [math.inf]
                merge_index = ranks.index(min(ranks))
                history.append((ranks[merge_index], parts[0], parts[-1]))
                parts[merge_index : merge_index + 2] = [
                    b"".join(parts[merge_index : merge_index + 2])
                ]
        return history
