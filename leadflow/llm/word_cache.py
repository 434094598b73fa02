"""A fixed-size cache of token IDs per word, with vectorised lookups over batches of text."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadflow.llm.batches import to_list_array, lengths_to_offsets, concat_ranges

# Keys pack the word itself into two 64-bit halves, with its length in the last byte, so false hits are impossible.
MAX_WORD_BYTES = 15
MAX_IDS_PER_WORD = 8

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# The concatenated token IDs of a batch of strings, and the offsets of each string.
Encoded = tuple[np.ndarray, np.ndarray]


class WordCache:
    """Direct-mapped cache with ``2**bits`` slots. On a collision, the new word evicts the existing entry.

    ``tokenise`` is called with the deduplicated cache misses. Words exceeding ``MAX_WORD_BYTES`` or
    ``MAX_IDS_PER_WORD`` are never cached and are tokenised on every call. Neither limit affects the output.
    """

    def __init__(self, tokenise: Callable[[pa.Array], Encoded], bits: int = 20):
        self._tokenise = tokenise
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros((2**bits, 2), np.uint64)
        self._counts = np.zeros(2**bits, np.uint8)
        self._ids = np.zeros(2**bits * MAX_IDS_PER_WORD, np.uint32)

    def encode(self, texts: pa.Array) -> Encoded:
        """Split each text on ASCII whitespace and concatenate its words' token IDs. Texts must not be null."""
        data, text_offsets = _concat_with_padding(texts)
        starts, lengths = _find_words(data)
        low, high = _keys(data, starts, lengths)
        slots = (
            ((low ^ (low >> np.uint64(29)) ^ high * _GOLDEN_RATIO) * _GOLDEN_RATIO)
            >> self._shift
        ).astype(np.intp)
        cached_keys = self._keys.take(slots, axis=0)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != low) | (cached_keys[:, 1] != high)
        )

        uncached_words = _extract_word_strings(
            data, starts[misses], lengths[misses]
        ).dictionary_encode()
        new_ids, new_offsets = self._tokenise(uncached_words.dictionary)
        codes = uncached_words.indices.to_numpy()
        new_counts = np.diff(new_offsets)

        counts = self._counts.take(slots).astype(np.intp)
        counts[misses] = new_counts[codes]
        offsets = lengths_to_offsets(counts)
        ids = self._ids.take(
            concat_ranges(slots * MAX_IDS_PER_WORD, counts), mode="clip"
        )
        ids[concat_ranges(offsets[misses], counts[misses])] = new_ids[
            concat_ranges(new_offsets[codes], counts[misses])
        ]

        cacheable = misses[
            (lengths[misses] <= MAX_WORD_BYTES) & (counts[misses] <= MAX_IDS_PER_WORD)
        ]
        inserts = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._keys[slots[inserts]], self._counts[slots[inserts]] = (
            np.column_stack([low[inserts], high[inserts]]),
            counts[inserts],
        )
        self._ids[concat_ranges(slots[inserts] * MAX_IDS_PER_WORD, counts[inserts])] = (
            ids[concat_ranges(offsets[inserts], counts[inserts])]
        )
        return ids, offsets[np.searchsorted(starts, text_offsets)]


def one_by_one(ids_of: Callable[[str], list[int]], strings: pa.Array) -> Encoded:
    id_lists = list(map(ids_of, np.asarray(strings)))
    offsets = lengths_to_offsets(list(map(len, id_lists)))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets


def _concat_with_padding(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, with a space before each text and trailing padding for a full key read."""
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.binary()), [0, len(texts)]), b" "
    )[0].as_py()
    data = np.frombuffer(b" " + joined + b" " * MAX_WORD_BYTES, np.uint8)
    return data, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)


def _find_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each word. ``data`` must begin and end with whitespace."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    return boundaries[::2] + 1, boundaries[1::2] - boundaries[::2]


def _keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    low = uint64_windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    high = uint64_windows[starts + 8] & _PREFIX_MASKS[:-1].take(
        lengths - 8, mode="clip"
    )
    return low, high | (np.minimum(lengths, MAX_WORD_BYTES + 1) << 56).view(np.uint64)


def _extract_word_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    buffers = map(
        pa.py_buffer,
        (lengths_to_offsets(lengths), data[concat_ranges(starts, lengths)]),
    )
    return pa.LargeStringArray.from_buffers(len(starts), *buffers)
