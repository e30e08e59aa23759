"""Test secret patterns against Python's re, and that randomness tests flag keys but not words.

All credentials in this module are fake.
"""

import random
import re
from collections import Counter
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from bevmart.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    normal_survival_function,
)
from bevmart.llm.secret_scan import BASE_SECRET_KINDS, find_secrets, fit_thresholds
from tests.llm.support import (
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    has_python_operator,
)
from tests.support import to_multiset

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

NON_SECRET_TOKENS = [
    "donaudampfschifffahrtsgesellschaft",
    "Kraftfahrzeughaftpflichtversicherung",
    "AbstractSingletonProxyFactoryBean",
    "MAXIMUM_CONNECTION_POOL_SIZE",
    "/usr/local/share/applications/defaults",
    "how-to-bake-bread-in-10-easy-steps",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "00000000000000000000000012",
    "a1B2a1B2a1B2a1B2a1B2a1B2a1B2",
    "-" * 60,
]


def key(seed: object, encoding: str, length: int) -> str:
    return "".join(
        random.Random(f"{seed}{encoding}").choices(ENCODINGS[encoding], k=length)
    )


def reference_secret_spans(text: str | None) -> tuple:
    text = text or ""
    matches_by_kind = [
        [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
            if len(m[2]) >= 8
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    ]
    spans = sorted(
        (m.start(), kind_index, m.end())
        for kind_index, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return tuple(
        (BASE_SECRET_KINDS[kind_index], start, end) for start, kind_index, end in spans
    )


def find_high_entropy_tokens(spark, tokens: list[str]) -> set[str]:
    docs = create_docs_df(
        spark, [(n, f"😀 see {token}.") for n, token in enumerate(tokens)]
    )
    rows = find_secrets(docs).collect()
    return {
        r.text[s.start : s.end] for r in rows for s in r.secrets if s.kind == "random"
    }


def test_known_patterns_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "AKIA",
        "Q7" * 6,
        "0f" * 8,
        "x",
        "ſecret",
    ]
    rows = make_edge_case_rows(
        f'é😀 Token = "{key(1, "hex", 40)}" AKIA{"A" * 12} AKIA{"A" * 11} {"a" * 31} {"a" * 32}',
        "token=secret: hidden-by-the-short-match password:1234567 passwd':'12345678",
        f"{'0' * 32} " * 3_000,
        *("".join(rng.choices(fragments, k=60)) for _ in range(200)),
    )
    scanned_df = find_secrets(create_docs_df(spark, rows))
    actual = [
        (
            row.doc_id,
            row.text,
            tuple(tuple(s) for s in row.secrets if s.kind != "random"),
        )
        for row in scanned_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (*row, reference_secret_spans(row[1])) for row in rows
    )
    assert not has_python_operator(scanned_df)


def test_randomness_statistics_match_reference(spark):
    token = key(1, "base64", 200)
    result = spark.range(1).select(run_randomness_tests(F.lit(token))).first()[0]
    counts = Counter(token)
    expected_count = len(token) / 64
    values = np.array([ENCODINGS["base64"].index(symbol) for symbol in token])
    assert result.encoding == "base64" and result.looks_random
    chi_squared = sum(
        (counts[symbol] - expected_count) ** 2 / expected_count
        for symbol in ENCODINGS["base64"]
    )
    assert result.chi_squared == pytest.approx(chi_squared)
    assert result.runs == 1 + np.count_nonzero(
        np.diff(np.digitize(values, [5, 10, 36, 62]))
    )
    assert result.serial_correlation == pytest.approx(
        np.corrcoef(values, np.roll(values, 1))[0, 1]
    )


def test_normal_survival_function_matches_reference(spark):
    for z, tail_probability in (
        spark.range(7).select("id", normal_survival_function(F.col("id"))).collect()
    ):
        assert tail_probability == pytest.approx(NormalDist().cdf(-z), rel=0.005)


def test_detects_random_keys_without_false_positives(spark):
    encodings = (
        "upper_hex",
        "base32",
        "base36",
        "base58",
        "base62",
        "base64",
        "base64url",
    )
    keys = [key(n, encoding, 40) for encoding in encodings for n in range(30)]
    words = ["".join(generate_text(n, 7).split()) for n in range(500)]
    detected = find_high_entropy_tokens(
        spark, keys + NON_SECRET_TOKENS + words + [word.title() for word in words]
    )
    assert detected <= set(keys)
    assert len(detected) >= 0.9 * len(keys)


def test_threshold_is_stricter_for_lengths_with_many_words(spark):
    keys = [key(n, "base36", length) for n in range(20) for length in (50, 70)]
    words = ["".join(generate_text(n, 30).split())[:46] + "2009" for n in range(2_000)]
    thresholds = fit_thresholds(create_docs_df(spark, enumerate(keys + words)))
    assert thresholds["base36/6"] > NormalDist().inv_cdf(1 - 0.01 * 20 / 2_000)
    keys_only_thresholds = fit_thresholds(
        create_docs_df(spark, enumerate(keys + keys[:1] * 500))
    )
    assert keys_only_thresholds["base36/6"] < thresholds["base36/6"]
    assert keys_only_thresholds["base36/7"] == thresholds["base36/7"]


def test_long_words_do_not_affect_short_key_detection(spark):
    keys = [key(n, "base36", 30) for n in range(20)]
    words = ["".join(generate_text(n, 12).split())[:30] for n in range(2_000)]
    assert (
        set()
        < find_high_entropy_tokens(spark, keys + words)
        == find_high_entropy_tokens(spark, keys)
    )


def test_detects_single_case_keys_among_words_of_same_length(spark):
    rng = random.Random(0)
    alphabets = (ascii_lowercase, ascii_uppercase)
    lengths = (40, 64)
    keys = [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in alphabets
        for k in lengths
        for _ in range(30)
    ]
    words = [
        "".join(generate_text(n, 40).split())[:k] for k in lengths for n in range(300)
    ]
    detected = find_high_entropy_tokens(
        spark, keys + NON_SECRET_TOKENS + words + [word.upper() for word in words]
    )
    assert detected <= set(keys)
    assert len(detected) >= 0.8 * len(keys)


def test_16_character_seeds_are_evaluated_separately_from_longer_keys(spark):
    seeds = [key(n, "base32", 16) for n in range(200)]
    keys = [key(n, "base36", 30) for n in range(20)]
    words = ["".join(generate_text(n, 12).split())[:14] + "2009" for n in range(2_000)]
    detected = find_high_entropy_tokens(spark, seeds + keys + words)
    assert detected & set(seeds)
    assert detected - set(seeds) == find_high_entropy_tokens(spark, keys)
