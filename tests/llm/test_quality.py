"""Test counts and fertility against a Python reference, and that quality bands drop only junk."""

import math
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from bevmart.llm.quality import (
    BASE_COUNT_COLUMNS,
    drop_low_quality,
    fit_quality_bands,
    apply_quality_rules,
    compute_quality_metrics,
)
from bevmart.llm.vocabularies import resolve_vocabulary_file
from tests.llm.support import create_docs_df, make_edge_case_rows, generate_text
from tests.support import to_multiset

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def generate_gibberish(alphabet: str, num_words: int = 300) -> str:
    rng = random.Random(alphabet)
    return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(num_words))


PROSE_ROWS = [
    (n, generate_text(n, 60 + 9 * n, lang), lang)
    for lang in ("en", "fr")
    for n in range(40)
]

# Synthetic, deliberately corrupted texts.
JUNK_ROWS = [
    (100, generate_gibberish("qzxjkvw0123456789"), "en"),
    (101, generate_gibberish("ሀሁሂሃሄህሆለሉሊ"), "en"),
    (102, " | ".join(generate_text(1, 400).split()), "en"),
]


def reference_quality_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_base_counts_match_reference_on_edge_cases(spark):
    passage = " ".join(map(str, range(25)))
    half_repeated_text = f"{passage} {' '.join(map(str, range(100, 150)))} {passage}"
    rows = make_edge_case_rows(
        "a a a a",
        "a b",
        "c a b c a b",
        half_repeated_text,
        generate_text(1, 49),
        generate_text(1, 50),
    )
    metrics_df = compute_quality_metrics(create_docs_df(spark, rows))
    counts_df = metrics_df.select("doc_id", "text", *BASE_COUNT_COLUMNS, "base_failed")
    assert to_multiset(counts_df) == to_multiset(
        (*row, *reference_quality_counts(row[1])) for row in rows
    )


def test_fertility_matches_whole_text_tokenization(spark):
    text = generate_text(1, 200, "de") + " ሀሁ 😀"
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(resolve_vocabulary_file("piece_bpe_32k.model"))
    )
    ids = tokenizer.encode(" ".join(text.split()))
    probabilities = [count / len(ids) for count in Counter(ids).values()]
    bias_correction = (len(probabilities) - 1) / (2 * math.log(2) * len(ids))
    row = compute_quality_metrics(create_docs_df(spark, [(1, text)])).first()
    assert row.piece_tokens == len(ids)
    assert row.piece_chars_per_token == pytest.approx(
        len("".join(text.split())) / len(ids)
    )
    assert row.piece_fallback_share == pytest.approx(
        sum(tokenizer.is_byte(ids)) / len(ids)
    )
    assert row.piece_entropy == pytest.approx(
        bias_correction - sum(p * math.log2(p) for p in probabilities)
    )
    assert row.piece_fallback_share > 0 and row.multi_fallback_share > 0


def test_drops_junk_and_keeps_prose_when_most_rows_are_duplicate_junk(spark):
    docs = create_docs_df(
        spark, PROSE_ROWS + JUNK_ROWS + JUNK_ROWS[:1] * 200 + PROSE_ROWS[:1], "lang"
    )
    assert to_multiset(drop_low_quality(docs)) == to_multiset(
        PROSE_ROWS + PROSE_ROWS[:1]
    )


@pytest.mark.parametrize("is_junk", [True, False])
def test_near_duplicates_do_not_skew_bands(spark, is_junk):
    rng = random.Random(0)
    words = (JUNK_ROWS[0][1] if is_junk else generate_text("crowd", 400)).split()

    def make_near_duplicate() -> str:
        return " ".join(
            rng.choice(words) if rng.random() < 0.01 else word for word in words
        )

    near_duplicates = [(1_000 + n, make_near_duplicate(), "en") for n in range(300)]
    filtered_df = drop_low_quality(
        create_docs_df(spark, PROSE_ROWS + JUNK_ROWS + near_duplicates, "lang")
    )
    assert to_multiset(filtered_df) == to_multiset(
        PROSE_ROWS if is_junk else PROSE_ROWS + near_duplicates
    )


@pytest.mark.parametrize("kind", ["pipes", "letters", "other script"])
def test_bands_are_robust_to_one_third_distinct_junk(spark, kind):
    # Synthetic, deliberately corrupted texts.
    def make_corrupted_text(seed: int) -> str:
        if kind == "pipes":
            return " | ".join(generate_text(f"junk {seed}", 300).split())
        rng = random.Random(seed)
        alphabet = "qzxjkvw0123456789" if kind == "letters" else "ሀሁሂሃሄህሆለሉሊ"
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(300))

    clean_rows = [(n, generate_text(n, 60 + 3 * n), "en") for n in range(200)]
    junk_rows = [(1_000 + n, make_corrupted_text(n), "en") for n in range(100)]
    filtered_df = drop_low_quality(
        create_docs_df(spark, clean_rows + junk_rows, "lang")
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(200))


def test_min_hashes_do_not_depend_on_row_order(spark):
    rows = make_edge_case_rows(generate_text(1, 80), generate_text(2, 80))
    metrics_dfs = [
        compute_quality_metrics(create_docs_df(spark, ordered_rows))
        for ordered_rows in (rows, rows[::-1])
    ]
    forward, backward = (
        to_multiset(df.select("text", F.col("min_hashes").cast("string")))
        for df in metrics_dfs
    )
    assert forward == backward


def test_unlabelled_texts_are_grouped_by_script(spark):
    amharic_rows = [
        (n, generate_gibberish("ሀሁሂሃሄህሆለሉሊ", 100 + n), None) for n in range(200, 210)
    ]
    result = apply_quality_rules(
        compute_quality_metrics(
            create_docs_df(spark, PROSE_ROWS + JUNK_ROWS + amharic_rows, "lang")
        )
    )
    by_id = {row.doc_id: row for row in result.collect()}
    assert {(by_id[n].band_group, by_id[n].kept) for n in range(200, 210)} == {
        ("Ethiopic", True)
    }
    assert "piece_fallback_share" in by_id[101].out_of_band and not by_id[101].kept


def test_bands_fitted_on_trusted_corpus_apply_to_another_corpus(spark):
    bands = fit_quality_bands(
        compute_quality_metrics(create_docs_df(spark, PROSE_ROWS, "lang"))
    )
    unknown_language_row = (1, JUNK_ROWS[0][1], "xx")
    filtered_df = drop_low_quality(
        create_docs_df(spark, [*JUNK_ROWS, unknown_language_row], "lang"), bands
    )
    assert to_multiset(filtered_df) == to_multiset([unknown_language_row])
