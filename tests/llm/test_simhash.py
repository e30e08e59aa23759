"""Test SimHash fingerprints, similar pairs and duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from bevmart.llm.queries import simhash_components
from bevmart.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import create_docs_df, make_edge_case_rows, generate_text
from tests.support import to_multiset


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    docs_with_ids = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in docs_with_ids
                    if value in components[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def test_groups_match_reference_on_edge_cases(spark):
    base_text = generate_text("base", 3_000)
    rows = make_edge_case_rows(
        *(f"{base_text} {generate_text(n, n)}" for n in range(12)),
        base_text.upper(),
        "two WORDS",
    )
    expected = [
        (doc_id, signed(fingerprint), component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_groups(rows)
    ]
    assert to_multiset(
        near_duplicate_groups(create_docs_df(spark, rows))
    ) == to_multiset(expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in expected
                if component_id == 0
            }
        )
        > 2
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 4), (2, 1_000), (2, 12), (3, 40)]
)
def test_skewed_buckets_yield_each_pair_exactly_once(spark, distance, bucket_limit):
    rng = random.Random(distance)
    bits = [63, 0, *rng.sample(range(1, 63), 9)]
    base_fingerprint = rng.getrandbits(64)
    values = [
        base_fingerprint ^ sum(1 << bit for bit in bits if rng.random() < 0.3)
        for _ in range(400)
    ]
    values += [rng.getrandbits(64) for _ in range(100)]
    expected_pairs = [
        (a, b)
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(map(signed, values))})
    )
    pairs_df = find_similar_fingerprints(fingerprints_df, distance, bucket_limit)
    assert to_multiset(pairs_df) == to_multiset(
        tuple(sorted(map(signed, pair))) for pair in expected_pairs
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(n, 300) for n in range(4))
    rows = [
        (5, a, "x"),
        (3, a.upper(), "x"),
        (None, a, "x"),
        (3, b, "x"),
        (None, c, "x"),
    ]
    rows += [(9, d, "x"), (9, d, "x"), (None, c, "x"), (11, None, None), (10, "", "x")]
    expected = [
        (3, a.upper(), "x"),
        (3, b, "x"),
        (None, c, "x"),
        (9, d, "x"),
        (10, "", "x"),
    ]
    assert to_multiset(
        drop_near_duplicates(create_docs_df(spark, rows, "source"))
    ) == to_multiset(expected)


def test_sample_corpus_matches_reference(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_duplicate_groups(rows)
    ]
    assert to_multiset(simhash_components(spark, sample)) == to_multiset(expected)
