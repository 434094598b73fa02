"""Batch text encoding with the ``tokenizers`` library, using a word cache to avoid repeated work."""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leadflow.llm.word_cache import Encoded, WordCache, one_by_one

# Letters that no Unicode normal form combines with their neighbours, and common trailing punctuation.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_PUNCTUATION = ".,;:!?)#$%&*"

# Sample text used to detect whether whitespace affects a tokenizer's output.
_SPACING_PROBE = " It's one,\ttwo  words.\n\nÉté (12) of the end\r\n"


class TextEncoder:
    """Encode text with a JSON-serialised tokenizer, without adding special tokens.

    If the tokenizer discards whitespace, a word's token IDs do not depend on its context, so they are cached
    per word, which is several times faster. Otherwise each text is encoded in full.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so the library's thread pool would spend more time waiting than working.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._whole = partial(_encode_text, tokenizer)
        cache = WordCache(_WordTokenizer(tokenizer).encode)
        ignores_whitespace = cache.encode(pa.array([_SPACING_PROBE]))[
            0
        ].tolist() == self._whole(_SPACING_PROBE)
        self._cache = cache if ignores_whitespace else None

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token IDs and the offsets of each text."""
        if self._cache is None:
            return one_by_one(self._whole, texts)
        return self._cache.encode(texts)


class _WordTokenizer:
    """Encode words, skipping normalisation and pre-tokenisation where possible, as they dominate the runtime.

    A word's *stem* is a run of letters that normalise independently, followed only by punctuation. Those letters
    are detected up front. Normalised stems go directly to the model, so ``Word,`` and ``word`` share a cache entry.
    """

    def __init__(self, tokenizer: Tokenizer):
        encode_stem = tokenizer.model.tokenize
        self._stems = WordCache(
            partial(one_by_one, lambda stem: [token.id for token in encode_stem(stem)])
        )
        self._rests = WordCache(
            partial(one_by_one, partial(_encode_text, tokenizer)), bits=12
        )
        self._images = {
            ord(letter): normalised
            for letter in _LATIN_LETTERS
            if (normalised := _normalize_letter(tokenizer, letter))
        }
        added_tokens = (
            token.content.rstrip(_PUNCTUATION)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        may_match_inside_word = any(
            content.isalpha() or not content for content in added_tokens
        )
        self._letters = "" if may_match_inside_word else "".join(map(chr, self._images))
        self._own_images = "".join(
            normalised
            for codepoint, normalised in self._images.items()
            if chr(codepoint) == normalised
        )

    def encode(self, words: pa.Array) -> Encoded:
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        has_stem = pc.equal(pc.utf8_ltrim(stems, self._letters), "")
        stem_ids, stem_offsets = self._stems.encode(
            self._images_of(pc.if_else(has_stem, stems, ""))
        )
        rest_ids, rest_offsets = self._rests.encode(
            pc.if_else(has_stem, pc.utf8_ltrim(words, self._letters), words)
        )
        return (
            np.insert(
                stem_ids, np.repeat(stem_offsets[1:], np.diff(rest_offsets)), rest_ids
            ),
            stem_offsets + rest_offsets,
        )

    def _images_of(self, stems: pa.Array) -> pa.Array:
        needs_normalising = pc.not_equal(pc.utf8_ltrim(stems, self._own_images), "")
        normalised = [
            stem.translate(self._images)
            for stem in np.asarray(stems.filter(needs_normalising))
        ]
        return pc.replace_with_mask(
            stems, needs_normalising, pa.array(normalised, stems.type)
        )


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str | None:
    """Return the normalised letter if it is position-independent and words split only at punctuation, else None."""

    def pre_tokenise(text: str) -> list[str]:
        normalised_text = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised_text)
        ]

    if tokenizer.pre_tokenizer is None or any(
        len(pre_tokenise(letter + punct)) != 2 for punct in _PUNCTUATION
    ):
        return None
    normalised = "".join(pre_tokenise(letter))
    normalised_a = "".join(pre_tokenise("a"))
    is_consistent = pre_tokenise(f"{letter}a{letter}{letter}") == [
        normalised + normalised_a + normalised + normalised
    ]
    return normalised if is_consistent and normalised.split() == [normalised] else None


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
