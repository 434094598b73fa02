import random
import zlib
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadflow.llm import jobs
from leadflow.llm.grammar import compress
from leadflow.llm.token_shards import read_token_shards, write_token_shards
from leadflow.llm.tokenizing import TextEncoder
from leadflow.llm.word_cache import MAX_WORD_BYTES, WordCache, one_by_one
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples

RNG = np.random.default_rng(0)
SEQUENCES = {
    "empty": np.array([], int),
    "one id": np.array([7]),
    "one run": np.full(10_001, 3),
    "a repeated passage": np.tile(RNG.integers(0, 50_000, 500), 40),
    "few ids": RNG.integers(0, 3, 50_000),
    "more than 16 bits": np.tile(RNG.permutation(70_000), 8),
    "symbols run out": np.tile(RNG.permutation(45_000), 8),
}


def stored(rows, tokenizer_file):
    """Return the expected `read_token_shards` output for rows given in storage order."""
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(tokenizer_file))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    ]


@pytest.mark.parametrize("name", SEQUENCES)
def test_grammar_extracts_arbitrary_ranges(name):
    ids = SEQUENCES[name]
    grammar = compress(ids)
    for start, stop in [
        (0, len(ids)),
        (len(ids), len(ids) + 9),
        *np.sort(RNG.integers(0, len(ids) + 5, (30, 2))),
    ]:
        assert np.array_equal(grammar.extract(start, stop), ids[start:stop])


def test_grammar_nests_rules_and_tracks_expansion_lengths():
    grammar = compress(np.array([5, 6, 7] * 4), min_count=4)
    assert grammar.lengths.tolist() == [2, 3] and grammar.sequence.tolist() == [4] * 4
    assert len(compress(SEQUENCES["a repeated passage"]).sequence) <= 40


@pytest.mark.parametrize("tokenizer", [jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, out, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(0, 30_000)),
        *(" ".join(random_words(n, 40)) for n in range(60)),
    ]
    rows = [(-5, "twice"), (-5, "twice"), *enumerate(texts), (None, "no id")]
    docs_df = with_conflicting_columns(create_df(spark, reversed(rows)), "ids", "start")
    assert (
        write_token_shards(
            docs_df,
            out,
            jobs.get_tokenizer_path(tokenizer),
            end_id=2,
            shard_tokens=1000,
        ).count()
        > 5
    )
    expected = stored(rows, tokenizer)
    assert (
        sorted(
            collect_sorted_tuples(read_token_shards(spark, out)), key=lambda row: row[1]
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            read_token_shards(
                spark, out, start=expected[20][1] + 3, stop=expected[31][1]
            )
        )
        == expected[20:31]
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    edge_case_strings = [
        *map(chr, range(0x180)),
        *"\u0301\u0307Σ\u2003中",
        "'s",
        "<|endoftext|>",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([edge_case_strings, "abE", " .,"])) for _ in range(40)
        )
        for _ in range(5000)
    ]
    tokenizer_json = Path(jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    ids, offsets = TextEncoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("bits", [1, 6, 16])
def test_word_cache_handles_hash_collisions_and_near_identical_words(bits):
    def tokenize(word):
        digest = zlib.crc32(word.encode())
        return [digest // (n + 1) for n in range(digest % 11)]

    rng = random.Random(bits)
    cache = WordCache(partial(one_by_one, tokenize), bits)
    words = [
        "a" * length + suffix
        for length in range(20)
        for suffix in ("a", "b", "\0", "\0\0", "é")
    ]
    for batch_size in [0, 1, *[20] * 30]:
        texts = [
            rng.choice(" \t\n\r").join(rng.choices(words, k=rng.randrange(9)))
            for _ in range(batch_size)
        ]
        ids, offsets = cache.encode(pa.array(texts, pa.string()))
        expected = [
            [token_id for word in split_words(text) for token_id in tokenize(word)]
            for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_word_cache_retokenizes_only_oversized_words():
    def tokenize(word):
        calls.append(word)
        return [len(word)]

    calls = []
    cache = WordCache(partial(one_by_one, tokenize))
    max_length_word = "x" * MAX_WORD_BYTES
    for _ in range(2):
        cache.encode(pa.array([f"one {max_length_word} {max_length_word}x"] * 2))
    assert calls == [
        "one",
        max_length_word,
        max_length_word + "x",
        max_length_word + "x",
    ]


def test_empty_input_round_trips(spark, out):
    write_token_shards(
        create_df(spark, []),
        out,
        jobs.get_tokenizer_path(jobs.WORD_TOKENIZER_FILE),
        end_id=2,
    )
    assert read_token_shards(spark, out).isEmpty()


def test_sample_corpus_shards_match_reference_and_are_compressed(
    spark, medium_dir, documents, out
):
    expected = stored(
        sorted((doc["doc_id"], doc["text"]) for doc in documents),
        jobs.WORD_TOKENIZER_FILE,
    )
    assert collect_sorted_tuples(jobs.build_token_shards(spark, medium_dir, out)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
    total_tokens, total_bytes = (
        jobs.read_table(spark, out, "manifest")
        .groupBy()
        .sum("n_tokens", "bytes")
        .first()
    )
    assert total_bytes < 1.5 * total_tokens
