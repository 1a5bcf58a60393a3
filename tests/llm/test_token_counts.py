"""Tests that automaton-based token counts match a WordPiece tokenizer."""

import random

import pytest
from tokenizers.models import WordPiece

from showsift.llm import queries
from showsift.llm.token_counts import PieceCounter, count_tokens
from showsift.llm.tokenizing import vocabulary_path
from tests.llm.corpus import generate_edge_case_corpus, documents, words_of
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_wordpiece_tokenizer(seed):
    rng = random.Random(seed)
    initial_pieces, continuation_pieces, words = (
        {
            "".join(rng.choices("abé", k=rng.randint(1, max_length)))
            for _ in range(count)
        }
        for count, max_length in [(15, 5), (25, 4), (500, 14)]
    )
    pieces = [
        "[UNK]",
        *initial_pieces,
        *[f"##{piece}" for piece in continuation_pieces],
    ]
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    counter = PieceCounter(initial_pieces, continuation_pieces)
    for word in words:
        assert counter.count(word) == sum(
            token.id > 0 for token in model.tokenize(word)
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "abab  ab\nb"),
        (1, "abab  ab\nb"),
        (None, "aba"),
        (2, None),
        (3, " "),
        (4, "ab" * 300_000),
    ]
    counts_df = count_tokens(
        documents(spark, rows, ["n_tokens", "a.b"]),
        PieceCounter(["a", "ab"], ["a", "ab"]),
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    expected = [
        (1, 3, 4, 1),
        (1, 3, 4, 1),
        (None, 1, 2, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 1, 300_000, 0),
    ]
    assert_same_rows(
        counts_df, [(doc_id, "mine", *counts) for doc_id, *counts in expected]
    )


def test_invalid_utf8_counts_as_unknown_word(spark):
    # Deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'6120FF') AS text")
    assert_same_rows(count_tokens(docs_df, PieceCounter(["a"], [])), [(2, 2, 1)])


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), PieceCounter([], [])).collect() == []


def test_token_supply_aggregates_counts_over_all_words(spark, corpus_dir):
    counter = PieceCounter.from_sentencepiece(vocabulary_path(queries.WORD_PIECE_FILE))
    assert counter.count("the") == 1
    counts = [
        counter.count(word)
        for _, text in generate_edge_case_corpus()
        for word in words_of(text)
    ]
    n_tokens = sum(counts) + counts.count(0)
    expected = (
        None,
        "aa",
        len(generate_edge_case_corpus()),
        len(counts),
        n_tokens,
        counts.count(0),
        n_tokens / len(counts),
    )
    assert_same_rows(queries.token_supply(spark, corpus_dir), [expected])
