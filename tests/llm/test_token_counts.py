import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.compare import rows
from tests.llm.helpers import create_df, create_text_df, read_rows
from threatlens.llm import queries
from threatlens.llm.texts import build_char_class_table
from threatlens.llm.token_counts import (
    WORD_CLASSES,
    WordPieceCounter,
    count_tokens,
    read_word_pieces,
    token_totals,
)

CLASSES = build_char_class_table(*WORD_CLASSES)
PIECES = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "##a", ","]


def build_reference_tokenizer(pieces):
    vocabulary = {piece: token_id for token_id, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10_000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def get_reference_counts(tokenizer, text):
    encoding = tokenizer.encode(text)
    return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)


@settings(deadline=None, max_examples=300)
@given(
    pieces=st.sets(st.from_regex("(##)?[abéè]{1,4}", fullmatch=True), min_size=6),
    texts=st.lists(st.text("aaabbbéè ,«　", max_size=30), min_size=1, max_size=4),
)
def test_counts_match_reference_tokenizer(pieces, texts):
    counts = WordPieceCounter(pieces, CLASSES).count_texts(pa.array(texts))
    expected = [
        get_reference_counts(build_reference_tokenizer(pieces), text) for text in texts
    ]
    assert list(zip(*(column.to_pylist() for column in counts))) == expected


def test_failure_links_emit_multiple_tokens():
    counter = WordPieceCounter(PIECES, CLASSES)
    assert [
        counter.count_word(word)
        for word in (b"abcdz", b"abcdx", b"abcdy", b"abcd", b"b")
    ] == [4, 1, 3, 0, 0]


def test_counts_and_totals_handle_edge_cases(spark):
    values = [
        (None, None),
        (1, ""),
        (2, "abcdz, b"),
        (2, "abcdz, b"),
        (3, "a" * 3_000_000),
    ]
    schema = "doc_id bigint, text string, n_tokens string, source string"
    docs_df = create_df(spark, [(*row, "clash", None) for row in values], schema)
    counts_df = count_tokens(docs_df, PIECES)
    assert rows(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown") == [
        (1, 0, 0, 0),
        (2, 3, 6, 1),
        (2, 3, 6, 1),
        (3, 1, 3_000_000, 0),
        (None, 0, 0, 0),
    ]
    assert rows(token_totals(counts_df.filter("doc_id < 3"), ["source"])) == [
        (None, 3, 6, 12, 2, 2.0)
    ]
    assert rows(count_tokens(create_text_df(spark, []), PIECES)) == []


def test_reads_wordpiece_vocabularies_and_rejects_bpe(tmp_path):
    (tmp_path / "vocab.txt").write_text("\n".join(PIECES))
    build_reference_tokenizer(PIECES).save(str(tmp_path / "pieces.json"))
    Tokenizer(models.BPE()).save(str(tmp_path / "merges.json"))
    assert read_word_pieces(str(tmp_path / "vocab.txt")) == PIECES
    assert read_word_pieces(str(tmp_path / "pieces.json")) == ["[UNK]", *PIECES]
    with pytest.raises(ValueError, match="no word-piece"):
        read_word_pieces(str(tmp_path / "merges.json"))


def test_token_counts_query_matches_reference_tokenizer(spark, data_dir):
    tokenizer = build_reference_tokenizer(
        read_word_pieces(queries.tokenizer_file(queries.WORD_PIECES))
    )
    docs = read_rows(data_dir, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, *get_reference_counts(tokenizer, text)) for doc_id, text in docs
    )
    assert rows(queries.token_counts(spark, data_dir)) == expected
