import codecs
import hashlib
import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_query_plan, rows
from tests.llm.helpers import create_df, create_text_df, generate_text, read_rows
from threatlens.llm import queries
from threatlens.llm.bpe import SPLIT_PATTERN, ByteBpe, Codec, read_ranks
from threatlens.llm.transducers import MergeTransducer, Utf8StreamDecoder

EDGE_CASE_FRAGMENTS = [
    *"ab 'stdm1.!\n\t\xa0　\x1cé字😀²",
    "re",
    "ll",
    "ve",
    "  ",
    " the",
    "aaaa",
    "====",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.tokenizer_file(queries.BPE_RANKS))


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks)


@pytest.fixture(scope="module")
def bpe(spark, ranks):
    return ByteBpe(spark, ranks)


@pytest.fixture(scope="module")
def library_encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_batch_encoding_matches_tiktoken_and_round_trips(codec, library_encode, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_encode, texts))
    assert codec.decode(ids).to_pylist() == texts


def test_unicode_character_classes_match_tiktoken(codec, library_encode):
    code_points = (
        cp for cp in range(0, sys.maxunicode // 5, 5) if not 0xD800 <= cp < 0xE000
    )
    text = "".join(f"{chr(cp)}'s" for cp in code_points)
    assert codec.encode(pa.array([text])).to_pylist() == [library_encode(text)]


@pytest.mark.parametrize("seed", range(8))
def test_transducer_matches_tiktoken_on_random_merges_with_cache_eviction(seed):
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}

    def build_reference_encoding():
        return tiktoken.Encoding(
            "made up", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )

    for _ in range(40):
        encoding = build_reference_encoding()
        ids = encoding.encode_ordinary("".join(rng.choices("aab", k=200)))
        start = rng.randrange(len(ids) - 1)
        ranks[encoding.decode_bytes(ids[start : start + 2])] = len(ranks)
    transducer = MergeTransducer(ranks, max_arcs=50)
    encoding = build_reference_encoding()
    for length in range(1, 120):
        text = "".join(rng.choices("aab", k=length))
        assert list(
            map(ord, transducer.encode(text.encode()))
        ) == encoding.encode_ordinary(text)


def test_piece_cache_eviction_does_not_change_tokens(
    codec, library_encode, monkeypatch
):
    monkeypatch.setattr("threatlens.llm.bpe.MAX_KNOWN_BYTES", 2_000)
    rng = random.Random(1)
    for text in (generate_text(rng, 200) for _ in range(10)):
        assert codec.encode(pa.array([text])).to_pylist() == [library_encode(text)]


def test_rejects_invalid_vocabularies():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="every byte"):
        MergeTransducer({b"a": 0})
    with pytest.raises(ValueError, match="not a merge"):
        MergeTransducer(single_bytes | {b"abc": 256})


@given(
    parts=st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_streaming_decode_matches_one_shot_decode(parts):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, parts)) + decoder.finish() == codecs.decode(
        b"".join(parts), "utf-8", "replace"
    )


def test_streaming_decode_buffers_incomplete_characters(codec, ranks):
    ids = [ranks[bytes([byte])] for byte in "a😀".encode()]
    assert list(codec.decode_stream(ids)) == ["a", "", "", "", "😀", ""]
    assert list(codec.decode_stream(ids[:3])) == ["a", "", "", "�"]


def test_edge_case_rows(spark, bpe, library_encode):
    texts = [None, "", "same", "same", "a" * 30_000, "many words, " * 300_000]
    schema = "doc_id bigint, text string, token_ids string, `c.0` string"
    docs = create_df(spark, [(None, text, "clash", "kept") for text in texts], schema)
    encoded_df = bpe.encode(docs)
    assert encoded_df.columns == ["doc_id", "c.0", "token_ids"]
    expected = sorted(
        (text or "", library_encode(text or ""), "kept") for text in texts
    )
    assert rows(bpe.decode(encoded_df), "text", "token_ids", "c.0") == expected
    assert rows(bpe.round_trip(create_text_df(spark, []))) == []


def test_decode_handles_unknown_and_null_token_ids(spark, bpe, ranks):
    ids = [ranks[b"a"], None, -1, 10**9, ranks[b"\xe2"]]
    tokens_df = create_df(
        spark, [(0, None), (1, ids)], "doc_id bigint, token_ids array<int>"
    )
    assert rows(bpe.decode(tokens_df), "doc_id", "text") == [(0, ""), (1, "a����")]


def test_query_hashes_every_document_without_shuffle(spark, data_dir, library_encode):
    result = queries.bpe_round_trip(spark, data_dir)
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    encoded = ((doc_id, text, library_encode(text)) for doc_id, text in docs)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert rows(result) == sorted(expected)
    assert "Exchange" not in get_query_plan(result)
