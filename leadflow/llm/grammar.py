"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000), with random access.

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces all pairs whose
frequency is close to the maximum, and overlaps are resolved in favour of the more frequent pair. This matches the
order of the classic one-pair-at-a-time algorithm to within a constant factor, and needs few passes over the array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from leadflow.llm.batches import lengths_to_offsets, concat_ranges, find_run_offsets

# Storing a rule costs as much as four symbols, so it must replace well over four pairs to pay off.
MIN_COUNT = 8
# Number of compressed symbols between entries of the random-access index.
INDEX_INTERVAL = 256

# Each pass selects the pairs whose count is at least this fraction of the highest count.
_PASS_SHARE = 1 / 16
# Once the count threshold reaches its minimum, stop when a pass shrinks the sequence by less than this fraction.
_MIN_GAIN = 0.02


class Grammar(NamedTuple):
    """Grammar-compressed token ids. Symbol n maps to ``terminals[n]``, and higher symbols to the pairs in ``rules``.

    ``lengths`` holds the expanded length of each rule and ``sequence`` the compressed symbols. ``marks`` is a
    sparse index holding the uncompressed offset of every ``INDEX_INTERVAL``-th symbol in ``sequence``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, clipped to the end. Only symbols overlapping the range are expanded."""
        first_mark = max(int(np.searchsorted(self.marks, start, "right")) - 1, 0)
        symbols = self.sequence[
            first_mark
            * INDEX_INTERVAL : np.searchsorted(self.marks, stop)
            * INDEX_INTERVAL
        ].astype(np.intp)
        if stop <= start or not len(symbols):
            return self.terminals[:0]
        sizes = np.concatenate([np.ones(len(self.terminals), np.intp), self.lengths])
        offsets = self.marks[first_mark] + lengths_to_offsets(sizes[symbols])
        first_idx = np.searchsorted(offsets, start, "right") - 1
        symbols = symbols[first_idx : np.searchsorted(offsets, stop)]

        # Expand each distinct symbol once, then copy the expansion to all of its occurrences.
        is_needed = np.bincount(symbols, minlength=len(sizes)) > 0
        expansions = self._expand(np.flatnonzero(is_needed), sizes)
        ids = expansions[
            concat_ranges(
                lengths_to_offsets(sizes * is_needed)[symbols], sizes[symbols]
            )
        ]
        return ids[start - offsets[first_idx] : stop - offsets[first_idx]]

    def _expand(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Expand all parse trees level by level. Each right child is offset by the length of its left sibling."""
        offsets = lengths_to_offsets(sizes[symbols])
        ids = np.empty(offsets[-1], self.terminals.dtype)
        positions = offsets[:-1]
        while len(symbols):
            is_leaf = symbols < len(self.terminals)
            ids[positions[is_leaf]] = self.terminals[symbols[is_leaf]]
            left, right = (
                self.rules[symbols[~is_leaf] - len(self.terminals)].astype(np.intp).T
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[~is_leaf], positions[~is_leaf] + sizes[left]]
            )
        return ids


def compress(ids: np.ndarray, min_count: int = MIN_COUNT) -> Grammar:
    """Compress token ids into a grammar.

    Symbols are 16-bit if the distinct ids leave enough values for rules, and 32-bit otherwise. Rules are added until
    the symbol space is exhausted, no pair occurs ``min_count`` times, or the gain per pass becomes negligible.
    """
    is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_present[ids] = True
    terminals = np.flatnonzero(is_present).astype("<u4")
    symbol_dtype = np.dtype("<u2" if len(terminals) < 3 * 2**14 else "<u4")
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(ids)
    rules = np.empty((0, 2), symbol_dtype)
    sizes = np.ones(len(terminals), "<u4")

    count_threshold = len(sequence)
    while num_free_symbols := np.iinfo(symbol_dtype).max + 1 - len(sizes):
        pairs = _pack_adjacent_pairs(sequence)
        frequent_pairs, counts = _find_frequent_pairs(pairs, max(min_count, 2))
        if not len(frequent_pairs):
            break
        count_threshold = max(
            int(min(counts[0], count_threshold) * _PASS_SHARE), min_count
        )
        selected_pairs = frequent_pairs[counts >= count_threshold][:num_free_symbols]
        positions, pair_idx = _find_non_overlapping_positions(pairs, selected_pairs)

        # Skip pairs that have too few occurrences left after resolving overlaps with more frequent pairs.
        is_used = np.bincount(pair_idx, minlength=len(selected_pairs)) > min_count // 2
        positions = positions[is_used[pair_idx]]
        pair_idx = pair_idx[is_used[pair_idx]]
        keep_mask = np.ones(len(sequence), bool)
        sequence[positions], keep_mask[positions + 1] = (
            len(sizes) + np.cumsum(is_used) - 1
        ).astype(symbol_dtype)[pair_idx], False
        sequence = sequence.compress(keep_mask)
        new_rules = selected_pairs[is_used].view(symbol_dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        sizes = np.concatenate([sizes, sizes[new_rules].sum(axis=1, dtype="<u4")])
        if count_threshold == min_count and len(positions) < _MIN_GAIN * len(keep_mask):
            break

    marks = lengths_to_offsets(sizes.take(sequence))[:-1:INDEX_INTERVAL].astype("<i8")
    return Grammar(terminals, rules, sizes[len(terminals) :], sequence, marks)


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one little-endian integer of twice the width."""
    widened = sequence.astype(f"<u{2 * sequence.itemsize}")
    return widened[:-1] | (widened[1:] << 8 * sequence.itemsize)


def _find_frequent_pairs(
    pairs: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least ``min_count`` times and their counts, most frequent first."""
    sorted_pairs, lag = np.sort(pairs), min_count - 1
    repeats = sorted_pairs[lag:].compress(sorted_pairs[lag:] == sorted_pairs[:-lag])
    run_offsets = find_run_offsets(repeats)
    frequent_pairs = repeats[run_offsets[:-1]]
    counts = np.diff(run_offsets) + lag
    # Break ties by hash. Ordered by value, each pair of a repeated passage could lose to its neighbour on one side.
    order = np.lexsort((_hash_to_slots(frequent_pairs, 20), -counts))
    return frequent_pairs[order], counts[order]


def _find_non_overlapping_positions(
    pairs: np.ndarray, selected_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping match positions and their indices in ``selected_pairs``. Lower indices take priority.

    If two selected pairs collide in the hash table, the less frequent one is deferred to the next pass.
    """
    bits = min(max(len(selected_pairs).bit_length() + 4, 16), 24)
    slots, first_idx = np.unique(
        _hash_to_slots(selected_pairs, bits), return_index=True
    )
    table = np.zeros(2**bits, np.int32)
    occupied = np.zeros(2**bits, bool)
    table[slots], occupied[slots] = first_idx, True
    positions = np.flatnonzero(occupied.take(_hash_to_slots(pairs, bits)))
    candidates = pairs.take(positions)
    pair_idx = table.take(_hash_to_slots(candidates, bits))
    match_idx = np.flatnonzero(selected_pairs.take(pair_idx) == candidates)
    positions = positions.take(match_idx)
    pair_idx = pair_idx.take(match_idx)

    # Within a run of identical symbols, even positions take priority.
    rank = 2 * pair_idx + (positions & 1).astype(np.int32)
    overlaps = np.diff(positions) == 1
    prefer_left = rank[:-1] < rank[1:]
    drop_mask = np.zeros(len(positions), bool)
    drop_mask[1:] = overlaps & prefer_left
    drop_mask[:-1] |= overlaps & ~prefer_left
    keep_idx = np.flatnonzero(~drop_mask)
    return positions.take(keep_idx), pair_idx.take(keep_idx)


def _hash_to_slots(pairs: np.ndarray, bits: int) -> np.ndarray:
    """Map pairs to ``bits``-bit slot indices using Fibonacci hashing."""
    width = 8 * pairs.itemsize
    return (
        pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - width))
    ) >> pairs.dtype.type(width - bits)
