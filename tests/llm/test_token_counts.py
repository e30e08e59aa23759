"""Test the WordPiece automaton's token counts against greedy longest-match tokenization."""

import re

import pyarrow as pa
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from bevmart.llm.batches import Strings
from bevmart.llm.token_counts import WordPieceAutomaton, WordPieces, count_tokens
from tests.llm.support import (
    create_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import to_multiset

WORD_PATTERN = re.compile(rb"[!-/:-@\[-`{-~]|[^!-/:-@\[-`{-~\x20\x09-\x0D]+")


def count_greedy_pieces(
    word: bytes, vocabulary: WordPieces, max_piece_length: int = 128
) -> int:
    count = start = 0
    while start < len(word):
        pieces = vocabulary.later if start else vocabulary.first
        stops = range(min(len(word), start + max_piece_length), start, -1)
        start = next((stop for stop in stops if word[start:stop] in pieces), None)
        if start is None:
            return 0
        count += 1
    return count


def reference_token_counts(
    text: str | None, vocabulary: WordPieces
) -> tuple[int, int, int]:
    counts = [
        count_greedy_pieces(word, vocabulary)
        for word in WORD_PATTERN.findall((text or "").encode())
    ]
    return len(counts), sum(max(count, 1) for count in counts), counts.count(0)


def word_strategy(max_length: int) -> st.SearchStrategy[bytes]:
    return st.text("abc", min_size=1, max_size=max_length).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.frozensets(word_strategy(4)),
    st.frozensets(word_strategy(4)),
    st.lists(word_strategy(12), min_size=1),
)
def test_automaton_matches_greedy_count_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    vocabulary = WordPieces(initial_pieces, continuation_pieces)
    for batch in (words, words * 70):
        counts = WordPieceAutomaton(vocabulary).count(Strings.of(pa.array(batch)))
        assert counts.tolist() == [
            count_greedy_pieces(word, vocabulary) for word in batch
        ]


def test_public_vocabulary_matches_reference_on_edge_cases(spark):
    vocabulary = WordPieces.load("byte_bpe_multi_50k.tiktoken")
    rows = make_edge_case_rows(generate_text(1, 500, "fr"), "ab" * 20_000)
    counts_df = count_tokens(create_docs_df(spark, rows), vocabulary)
    assert to_multiset(counts_df) == to_multiset(
        (*row, *reference_token_counts(row[1], vocabulary)) for row in rows
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_bert_style_vocabulary_matches_tokenizers_library(spark, tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é", "##é", ","]
    (tmp_path / "pieces.txt").write_text("\n".join(pieces), "utf-8")
    reference_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(dict(zip(pieces, range(99))))
    )
    reference_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.BertPreTokenizer()
    text = "abcdz abcd, abcdy ééb abcdxb b!"
    row = count_tokens(
        create_docs_df(spark, [(1, text)]), WordPieces.load(tmp_path / "pieces.txt")
    ).first()
    tokens = reference_tokenizer.encode(text).tokens
    assert (
        (row.n_tokens, row.n_unknown) == (len(tokens), tokens.count("[UNK]")) == (16, 3)
    )
