"""Count WordPiece tokens in linear time without materializing the tokens.

Greedy longest-match tokenization backtracks whenever a match fails. The automaton of Song et al.,
"Fast WordPiece Tokenization" (2021), avoids this: each trie node stores the pieces to emit when a
match fails and a failure link to resume from. Here, each node stores only the number of pieces.
"""

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from bevmart.llm.arrays import sum_per_group
from bevmart.llm.batches import (
    WorkerCachedBroadcast,
    Strings,
    make_byte_class,
    make_text_udf,
)
from bevmart.llm.rows import with_struct_fields
from bevmart.llm.vocabularies import parse_ranks, resolve_vocabulary_file

PUNCTUATION = make_byte_class(rb"[!-/:-@\[-`{-~]")

# The two terminal states, then the trie roots for word-initial and continuation pieces.
_UNKNOWN, _DONE, _FIRST, _LATER = range(4)
_END_OF_WORD = 256
_ALPHABET_SIZE = 257

# With fewer active words than this, a Python loop is faster than a vectorized step.
_MIN_VECTORIZED_WORDS = 64


@dataclass(frozen=True)
class WordPieces:
    """A UTF-8 vocabulary of word-initial (`first`) and continuation (`later`) pieces."""

    first: frozenset[bytes]
    later: frozenset[bytes]

    @staticmethod
    def marked(pieces: Iterable[str], prefix: str = "##") -> "WordPieces":
        """Build a vocabulary from pieces in which continuations start with `prefix`."""
        pieces = set(pieces) - {"", prefix}
        continuations = {piece for piece in pieces if piece.startswith(prefix)}
        return WordPieces(
            frozenset(piece.encode() for piece in pieces - continuations),
            frozenset(piece.removeprefix(prefix).encode() for piece in continuations),
        )

    @staticmethod
    def load(name: str | os.PathLike) -> "WordPieces":
        """Load a WordPiece vocabulary file (one piece per line) or a byte-level `.tiktoken` file.

        In a `.tiktoken` file, tokens with a leading space and all single bytes are word-initial.
        """
        path = resolve_vocabulary_file(name)
        if path.suffix != ".tiktoken":
            return WordPieces.marked(path.read_text("utf-8").split("\n"))
        tokens = parse_ranks(path.read_bytes()).keys() - {b" "}
        continuations = {token for token in tokens if not token.startswith(b" ")}
        initial = {token[1:] for token in tokens - continuations} | {
            t for t in continuations if len(t) == 1
        }
        return WordPieces(frozenset(initial), frozenset(continuations))


class WordPieceAutomaton:
    """A vocabulary trie with a failure link and a failure pop count at each node."""

    def __init__(self, vocabulary: WordPieces):
        self._edges = {_LATER * _ALPHABET_SIZE + _END_OF_WORD: _DONE}
        depth, piece_nodes = [0] * 4, set()
        for root, pieces in ((_FIRST, vocabulary.first), (_LATER, vocabulary.later)):
            for piece in pieces:
                node = root
                for length, byte in enumerate(piece, 1):
                    node = self._edges.setdefault(
                        node * _ALPHABET_SIZE + byte, len(depth)
                    )
                    if node == len(depth):
                        depth.append(length)
                piece_nodes.add(node)

        self._failure = [_UNKNOWN] * len(depth)
        self._popped = [0] * len(depth)
        for edge, node in sorted(self._edges.items(), key=lambda item: depth[item[1]]):
            parent, byte = divmod(edge, _ALPHABET_SIZE)
            if node in piece_nodes:
                self._failure[node], self._popped[node] = _LATER, 1
            else:
                self._failure[node], pop_count = self._read(
                    self._failure[parent], [byte]
                )
                self._popped[node] = self._popped[parent] + pop_count

        self._edge_index = pd.Index(list(self._edges))
        self._tables = [
            np.array(table)
            for table in (list(self._edges.values()), self._failure, self._popped)
        ]

    def count(self, words: Strings) -> np.ndarray:
        """Return the piece count of each word, or 0 if the word cannot be tokenized.

        Each vectorized step advances every active word along a trie edge or a failure link.
        """
        edge_targets, failure_links, pop_counts = self._tables
        symbols = np.insert(words.data.astype(np.int16), words.bounds[1:], _END_OF_WORD)
        bounds = words.bounds + np.arange(len(words) + 1)
        counts = np.zeros(len(words), np.int64)
        word_ids = np.arange(len(words))
        positions = bounds[:-1]
        nodes = np.full(len(words), _FIRST)
        running_counts = np.zeros(len(words), np.int64)
        while len(word_ids) > _MIN_VECTORIZED_WORDS:
            edges = self._edge_index.get_indexer(
                nodes * _ALPHABET_SIZE + symbols[positions]
            )
            failed = edges < 0
            running_counts += pop_counts[nodes] * failed
            nodes = np.where(failed, failure_links[nodes], edge_targets[edges])
            positions = positions + ~failed
            done = np.flatnonzero(nodes == _DONE)
            counts[word_ids[done]] = running_counts[done]
            active = np.flatnonzero(nodes > _DONE)
            word_ids = word_ids[active]
            positions = positions[active]
            nodes = nodes[active]
            running_counts = running_counts[active]
        for word_id, start, state, prefix_count in zip(
            word_ids, positions, nodes.tolist(), running_counts
        ):
            state, suffix_count = self._read(
                state, symbols[start : bounds[word_id + 1]].tolist()
            )
            counts[word_id] = prefix_count + suffix_count if state == _DONE else 0
        return counts

    def _read(self, node: int, symbols: Iterable[int]) -> tuple[int, int]:
        """Consume `symbols` from `node` and return the final node and number of popped pieces."""
        pop_count = 0
        for symbol in symbols:
            while (child := self._edges.get(node * _ALPHABET_SIZE + symbol)) is None:
                if node == _UNKNOWN:
                    return _UNKNOWN, 0
                pop_count += self._popped[node]
                node = self._failure[node]
            node = child
        return node, pop_count


def count_tokens(docs: DataFrame, vocabulary: WordPieces) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns in one pass with no shuffle.

    Text is split on ASCII whitespace, and each ASCII punctuation mark is a separate word. A word
    that greedy matching cannot tokenize counts as one unknown token. There is no maximum word
    length. All counts are zero for null or empty text.
    """
    automaton = WorkerCachedBroadcast(
        docs.sparkSession, lambda: WordPieceAutomaton(vocabulary)
    )

    def count_batch(texts: Strings) -> dict[str, np.ndarray]:
        words = texts.words(alone=PUNCTUATION)
        word_ids, distinct_words = words.numbered()
        piece_counts = automaton.get().count(distinct_words)[word_ids]
        return {
            "n_words": np.diff(words.bounds),
            "n_tokens": sum_per_group(np.maximum(piece_counts, 1), words.bounds),
            "n_unknown": sum_per_group(piece_counts == 0, words.bounds),
        }

    count_udf = make_text_udf(
        count_batch, "n_words long, n_tokens long, n_unknown long", slice_bytes=2**21
    )
    return with_struct_fields(docs, count_udf("text"))
