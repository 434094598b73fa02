import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.llm import jobs
from leadflow.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    StreamDecoder,
    decode_ids,
    encode_texts,
    load_ranks,
)
from leadflow.llm.transducer import ID_TYPE, START_STATE, MergeTransducer
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support import collect_sorted_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(jobs.get_tokenizer_path(jobs.BYTE_RANKS_FILE))


@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_tiktoken_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    encoder = Encoder(ranks)
    tiktoken_encode = make_tiktoken_encoder(ranks)
    for _ in range(300):
        text = "".join(rng.choices("abc", weights=(4, 2, 1), k=rng.randrange(40)))
        assert encoder.encode(text).tolist() == tiktoken_encode(text)


@pytest.mark.parametrize("max_arcs", [50, 10**6])
def test_transducer_emits_tokens_with_bounded_lookahead(ranks, max_arcs):
    text = "".join(
        random.Random(1).choices(["the", "ing", "aaaaaaa", "é", "tion", "中"], k=2000)
    )
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    transducer = MergeTransducer(ranks, max_arcs)
    state = START_STATE
    ids = []
    pending_bytes = 0
    for byte in text.encode():
        state, emitted = transducer.feed(state, bytes([byte]))
        new_ids = np.frombuffer(emitted, ID_TYPE).tolist()
        ids += new_ids
        pending_bytes += 1 - sum(map(token_lengths.get, new_ids))
        assert pending_bytes <= 32
    assert ids + np.frombuffer(
        transducer.finish(state), ID_TYPE
    ).tolist() == make_tiktoken_encoder(ranks)(text)


@settings(deadline=None, database=None)
@given(st.lists(st.one_of(st.binary(max_size=3), st.text(max_size=3).map(str.encode))))
def test_streaming_decode_matches_one_shot_decode(chunks):
    data = b"".join(chunks)
    decoder = StreamDecoder(BYTE_RANKS)
    assert "".join(
        [*(decoder.feed([byte]) for byte in data), decoder.close()]
    ) == data.decode(errors="replace")


def test_decoder_emits_multibyte_character_on_last_byte():
    decoder = StreamDecoder(BYTE_RANKS)
    assert [decoder.feed([byte]) for byte in "é🙂".encode()] == [
        "",
        "é",
        "",
        "",
        "",
        "🙂",
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rows = [
        (None, "no id"),
        (0, None),
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 250_000]),
    ]
    tiktoken_encode = make_tiktoken_encoder(ranks)
    result = decode_ids(
        encode_texts(
            with_conflicting_columns(create_df(spark, rows), "ids", "decoded"), ranks
        ),
        ranks,
    )
    assert collect_sorted_tuples(result, "doc_id", "ids", "decoded") == [
        (doc_id, tiktoken_encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert encode_texts(create_df(spark, []), ranks).isEmpty()


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    ids_df = create_df(
        spark, [(None,), ([97, None, -5, 10**6, 0xC3],)], "ids array<int>"
    )
    assert collect_sorted_tuples(decode_ids(ids_df, BYTE_RANKS), "decoded") == [
        ("",),
        ("a" + "\ufffd" * 4,),
    ]


def test_bpe_round_trip_matches_tiktoken_on_sample_corpus(
    spark, medium_dir, documents, ranks
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tiktoken_encode = make_tiktoken_encoder(ranks)
    encoded = sorted(
        (doc["doc_id"], tiktoken_encode(doc["text"]), doc["text"]) for doc in documents
    )
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted_tuples(jobs.bpe_round_trip(spark, medium_dir)) == expected
