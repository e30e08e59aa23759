"""Exact per-text statistics: words, symbols, duplicate lines, repeated trigrams and script."""

import numpy as np
import pandas as pd
import regex

from bevmart.llm.arrays import (
    sizes_to_offsets,
    range_coverage_mask,
    offsets_to_group_ids,
    sum_per_group,
)
from bevmart.llm.batches import Strings, Words, make_byte_class

SYMBOL_BYTES = make_byte_class(rb"[#*$%&|<>]")

# Unicode names of the supported scripts. The first entry is the fallback for all others.
SCRIPTS = (
    "Other",
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Telugu",
    "Thai",
    "Georgian",
    "Ethiopic",
    "Hangul",
    "Han",
    "Hiragana",
)

_UTF8_START_BYTES = make_byte_class(rb"[^\x80-\xBF]")
_NON_NEWLINE = make_byte_class(rb"[^\n]")
_MAX_BMP_CODE_POINT = 0xFFFF


def compute_base_statistics(
    texts: Strings, words: Words, word_ids: np.ndarray, vocab: Strings
) -> dict[str, np.ndarray]:
    """Compute the counts that need no tokenizer. `word_ids` holds each word's index in `vocab`."""

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return sum_per_group(
            sum_per_group(vocab.matches(byte_class), vocab.bounds)[word_ids],
            words.bounds,
        )

    return {
        "n_words": np.diff(words.bounds),
        "word_chars": count_bytes(_UTF8_START_BYTES),
        "n_symbols": count_bytes(SYMBOL_BYTES),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": _count_repeated_trigram_words(words, word_ids, len(vocab)),
    }


def _count_duplicate_lines(texts: Strings, words: Words) -> np.ndarray:
    lines = texts.words(_NON_NEWLINE)
    line_ids, unique_lines = lines.numbered()
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.stops])
    is_duplicate = (
        pd.Series(offsets_to_group_ids(lines.bounds) * len(unique_lines) + line_ids)
        .duplicated()
        .to_numpy()
    )
    return sum_per_group(is_duplicate & (first_word < next_word), lines.bounds)


def _count_repeated_trigram_words(
    words: Words, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    text_ids = offsets_to_group_ids(words.bounds)
    # A trigram can only repeat within a text if each of its words does.
    text_word_ids, _ = pd.factorize(text_ids * vocab_size + word_ids)
    is_repeated = (np.bincount(text_word_ids) > 1)[text_word_ids]
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_ids[:-2] == text_ids[2:])
    )
    bigram_ids, _ = pd.factorize(
        text_word_ids[starts] * vocab_size + word_ids[starts + 1]
    )
    starts = starts[
        pd.Series(bigram_ids * vocab_size + word_ids[starts + 2])
        .duplicated(keep=False)
        .to_numpy()
    ]
    return sum_per_group(
        range_coverage_mask(starts, starts + 3, len(words)), words.bounds
    )


def build_script_table() -> np.ndarray:
    """Build a lookup table from Basic Multilingual Plane code points to indices in `SCRIPTS`."""
    bmp_chars = "".join(map(chr, range(_MAX_BMP_CODE_POINT + 1)))
    table = np.zeros(len(bmp_chars), np.uint8)
    for script_id, script in enumerate(SCRIPTS[1:], 1):
        for match in regex.finditer(rf"\p{{Script={script}}}+", bmp_chars):
            table[match.start() : match.end()] = script_id
    return table


def detect_dominant_scripts(
    words: Words, word_ids: np.ndarray, vocab: Strings, script_table: np.ndarray
) -> np.ndarray:
    """Return the most common script in each text, by word count.

    A mixed-script word counts towards whichever of its scripts is listed last in `SCRIPTS`.
    """
    code_points = np.frombuffer(
        vocab.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_starts = sizes_to_offsets(
        sum_per_group(vocab.matches(_UTF8_START_BYTES), vocab.bounds)
    )[:-1]
    script_ids = np.maximum.reduceat(
        script_table[np.minimum(code_points, _MAX_BMP_CODE_POINT)], word_starts
    )
    flat_indices = (
        offsets_to_group_ids(words.bounds) * len(SCRIPTS) + script_ids[word_ids]
    )
    script_counts = np.bincount(
        flat_indices, minlength=(len(words.bounds) - 1) * len(SCRIPTS)
    )
    script_counts = script_counts.reshape(-1, len(SCRIPTS))
    script_counts[:, 0] = 0
    return np.array(SCRIPTS)[script_counts.argmax(axis=1)]
