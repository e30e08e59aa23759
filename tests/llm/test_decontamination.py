"""Test decontamination against a plain Python n-gram search over all benchmark items."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bevmart.llm import decontamination
from bevmart.llm.batches import Strings
from bevmart.llm.decontamination import (
    WORD_BYTES,
    BenchmarkSet,
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    create_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
)
from tests.support import to_multiset


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(
    rows: list[tuple], items: list[tuple], n: int = 10
) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - n + 1, bool(words))):
            ngram_index[words[start : start + n]].add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(map(str, matched_ids - {None}))),
            )
        )
    return results


def run_contamination_check(
    spark, rows: list[tuple], items: list[tuple], *args: int
) -> list[tuple]:
    result_df = find_contamination(
        create_docs_df(spark, rows), create_docs_df(spark, items, key="item_id"), *args
    )
    return [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids))
        for row in result_df.collect()
    ]


def test_finds_injected_passages_among_edge_case_rows(spark):
    words = generate_text("item", 30).split()
    items = [
        (2, " ".join(words)),
        (10, " ".join(words[:12])),
        (2, " ".join(words)),
        (3, "Two words"),
    ]
    items += [(4, None), (5, "..."), (None, "straße 日本語"), (6, "école")]
    passages = (words[:9], words[:10], words[5:], words[:5], words[5:10])
    rows = make_edge_case_rows(*(", ".join(passage).upper() for passage in passages))
    assert to_multiset(run_contamination_check(spark, rows, items)) == to_multiset(
        reference_contamination(rows, items)
    )


@pytest.mark.parametrize("broadcast_bytes", [10**6, 150])
def test_sharded_benchmark_gives_same_hits(spark, broadcast_bytes):
    rng = random.Random(1)
    items = [(n, " ".join(rng.choices("abcd", k=rng.randint(3, 9)))) for n in range(25)]
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 60)))) for n in range(80)
    ]
    actual = run_contamination_check(spark, rows, items, 4, broadcast_bytes)
    assert to_multiset(actual) == to_multiset(reference_contamination(rows, items, 4))


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda v, _: np.zeros(len(v), np.uint64)
    )
    benchmark_set = BenchmarkSet(table([(1, "a b"), (2, "b c")], key="item_id"), 2)
    is_hit, item_ids = benchmark_set.search(
        Strings.of(pa.array(["b a c", "a a b"])).words(WORD_BYTES)
    )
    assert is_hit.tolist() == [False] * 4 + [True] * 2 and item_ids.to_pylist() == [
        [],
        [1],
    ]


def test_removes_spans_or_documents_without_shuffle(spark):
    rows = [(1, "Né: The quick, brown fox! Fin é"), (2, "quick brown"), (3, None)]
    docs = create_docs_df(spark, rows)
    items = create_docs_df(spark, [(1, "the quick brown fox")], key="item_id")
    assert to_multiset(cut_contaminated_spans(docs, items)) == to_multiset(
        [(1, "Né: ! Fin é"), *rows[1:]]
    )
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(rows[1:])
    assert to_multiset(drop_contaminated(docs, items.limit(0))) == to_multiset(rows)
    plan = get_physical_plan(drop_contaminated(docs, items))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_matches_reference_on_sample_corpus(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    items = spark.read.parquet(f"{sample}/benchmark.parquet").collect()
    expected = reference_contamination(rows, items)
    assert to_multiset(run_contamination_check(spark, rows, items)) == to_multiset(
        expected
    )
    assert any(hits for _, _, hits, _ in expected)
