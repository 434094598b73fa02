"""Byte-level BPE: encoding with a transducer compiled from the merges, and streaming decoding."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import (
    WorkerLocal,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
)
from leadflow.llm.rows import sanitize_text, with_struct_fields
from leadflow.llm.transducer import ID_TYPE, MergeTransducer

# Pre-tokenisation pattern used by byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Well-formed multi-byte UTF-8 sequences, as the valid range of each byte (Unicode Standard, table 3-7).
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_FORMS = (
    ((0xC2, 0xDF), _CONTINUATION_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF1, 0xF3), _CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
)
_CONTINUATION_RANGES_BY_LEAD = {
    lead: tuple(rest)
    for (low, high), *rest in _UTF8_FORMS
    for lead in range(low, high + 1)
}
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 32
_DECODE_BATCH_SIZE = 4096


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Encoder(dict):
    """Pre-tokenises text and encodes each piece with the transducer, caching the ids of short pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._transducer = MergeTransducer(ranks)
        self._split = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        # A piece found in the vocabulary is emitted as one token, even if no merge sequence produces it.
        ids = self._transducer.ids.get(piece_bytes) or self._transducer.encode(
            piece_bytes
        )
        if (
            len(self) < _MAX_CACHED_PIECES
            and len(piece_bytes) <= _MAX_CACHED_PIECE_LENGTH
        ):
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self.__getitem__, self._split(text, concurrent=False))),
            ID_TYPE,
        )


class StreamDecoder:
    """Decodes token ids incrementally, buffering incomplete bytes when a token ends mid-character.

    Invalid UTF-8 and out-of-vocabulary ids decode to U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._tokens = np.full(max(ranks.values()) + 2, _REPLACEMENT, object)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._waiting = b""

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode the next ids and return the characters they complete."""
        clipped_ids = np.asarray(ids, np.int64).clip(-1, len(self._tokens) - 1)
        data = self._waiting + b"".join(self._tokens[clipped_ids].tolist())
        complete_length = len(data) - _incomplete_suffix_length(data)
        self._waiting = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def close(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next stream."""
        pending, self._waiting = self._waiting, b""
        return pending.decode(errors="replace")

    def decode(self, ids: np.ndarray) -> str:
        parts = [
            self.feed(ids[start : start + _DECODE_BATCH_SIZE])
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        ]
        return "".join([*parts, self.close()])


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text into an ``ids`` column. With ``round_trip``, also decode the ids into ``decoded``.

    Each match of ``pattern`` is encoded separately, with no special tokens. Null text is treated as empty and
    yields no ids. Encoding never truncates and runs in linear time regardless of match length. Rows are processed
    independently, empty input gives empty output, and existing columns with the same names are overwritten.
    """
    encoder = WorkerLocal(docs.sparkSession, Encoder, ranks, pattern)
    decoder = WorkerLocal(docs.sparkSession, StreamDecoder, ranks)

    @F.arrow_udf("ids array<int>, decoded string" if round_trip else "ids array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                encoded = list(
                    map(encoder.get().encode, texts[chunk_slice].to_pylist())
                )
                fields = {
                    "ids": to_list_array(
                        np.concatenate(encoded),
                        lengths_to_offsets([len(ids) for ids in encoded]),
                    )
                }
                if round_trip:
                    fields["decoded"] = pa.array(
                        map(decoder.get().decode, encoded), pa.string()
                    )
                yield pa.record_batch(fields).to_struct_array()

    return with_struct_fields(docs, encode(sanitize_text(text_col)))


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], *, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. A null list decodes to '', and a null or unknown id to U+FFFD."""
    decoder = WorkerLocal(df.sparkSession, StreamDecoder, ranks)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield pa.array(
                [
                    decoder.get().decode(ids.values.fill_null(-1).to_numpy())
                    for ids in id_lists
                ],
                pa.string(),
            )

    return with_struct_fields(
        df, F.struct(decode(F.coalesce(ids_col, F.array())).alias("decoded"))
    )


def _incomplete_suffix_length(data: bytes) -> int:
    """Return the number of trailing bytes that form an incomplete UTF-8 sequence.

    The state machine tracks the valid ranges for the next bytes. A character has at most four bytes and
    a lead byte always resets the state, so only the last three bytes need to be scanned.
    """
    expected_ranges, num_pending = (), 0
    for byte in data[-3:]:
        if expected_ranges and expected_ranges[0][0] <= byte <= expected_ranges[0][1]:
            expected_ranges = expected_ranges[1:]
            num_pending = num_pending + 1
        else:
            expected_ranges = _CONTINUATION_RANGES_BY_LEAD.get(byte, ())
            num_pending = 1
    return num_pending if expected_ranges else 0
