"""Compare the token-counting automaton with naive greedy matching and a WordPiece tokenizer."""

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from fraudmart.llm.corpus import default_vocabulary_path
from fraudmart.llm.queries import token_counts
from fraudmart.llm.token_counts import PieceCounter, count_tokens, read_pieces
from tests.llm.support import (
    DETERMINISTIC_SETTINGS,
    generate_words,
    evaluate_column,
    split_words,
)


def greedy_count(word: bytes, pieces: set[bytes]) -> int:
    rest, count = b" " + word, 0
    while rest:
        match_length = next(
            (n for n in range(len(rest), 0, -1) if rest[:n] in pieces), None
        )
        if match_length is None:
            return 0
        rest, count = rest[match_length:], count + 1
    return count


@settings(DETERMINISTIC_SETTINGS, max_examples=500)
@given(
    st.sets(st.from_regex(rb" ?[ab]{0,5}", fullmatch=True)), st.text("ab", min_size=1)
)
def test_counts_match_greedy_reference_for_any_vocabulary_and_word(pieces, word):
    for vocabulary in (pieces, pieces | {b" ", b"a", b"b"}):
        assert PieceCounter(vocabulary).pieces_in(word.encode()) == greedy_count(
            word.encode(), vocabulary
        )


def test_counts_match_wordpiece_tokenizer(tmp_path):
    stems = sorted(
        {word[:size] for word in generate_words(150, 1) for size in (2, 3, 4)}
    )
    entries = ["[UNK]", *stems, *(f"##{piece}" for piece in [*stems, "a", "o", "i"])]
    (tmp_path / "vocab.txt").write_text("\n".join(entries))
    counter = PieceCounter(read_pieces(tmp_path / "vocab.txt"))
    model = WordPiece({entry: n for n, entry in enumerate(entries)}, unk_token="[UNK]")
    words = generate_words(3000, 2)
    expected = [
        sum(token.value != "[UNK]" for token in model.tokenize(word)) for word in words
    ]
    assert [counter.pieces_in(word.encode()) for word in words] == expected
    assert 0 in expected and max(expected) > 3


def test_sentencepiece_model_falls_back_to_bytes():
    counter = PieceCounter(
        read_pieces(default_vocabulary_path().with_name("piece_bpe_32k.model"))
    )
    assert [counter.pieces_in(word.encode()) for word in ("the", "\U00013000")] == [
        1,
        5,
    ]


def test_count_tokens_handles_null_empty_unknown_duplicate_and_long_texts(spark):
    counts = count_tokens(
        "text", PieceCounter([b" a", b" abc", b"b", b"bb"]), lower_case=True
    )
    texts = [None, "", " \n", "ABC abbb x", "ABC abbb x", "a" + "b" * 300_001]
    assert list(map(tuple, evaluate_column(spark, texts, counts))) == [
        *[(0, 0, 0)] * 3,
        *[(3, 5, 1)] * 2,
        (1, 150_002, 0),
    ]
    assert evaluate_column(spark, [], counts) == []


def test_counts_match_greedy_reference_on_sample_corpus(spark, sample_tables):
    pieces = set(read_pieces(default_vocabulary_path()))
    expected = {
        row["doc_id"]: sum(
            greedy_count(word.encode(), pieces) for word in split_words(row["text"])
        )
        for row in pq.read_table(sample_tables / "documents.parquet").to_pylist()
    }
    counts = token_counts(spark, str(sample_tables)).select("doc_id", "n_tokens")
    assert dict(counts.collect()) == expected


def test_read_pieces_rejects_unknown_file_type():
    with pytest.raises(ValueError, match="vocabulary"):
        read_pieces("pieces.bin")
