"""Split and count words delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.llm.batches import lengths_to_offsets

WORD = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded words: flat ``codes`` index into ``vocabulary``, and ``bounds`` holds each text's offsets."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into dictionary-encoded words. The vocabulary may contain an unused empty string."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return Words(
        np.delete(codes, empty_indices).astype(np.int64),
        offsets - np.searchsorted(empty_indices, offsets),
        encoded.dictionary,
    )
