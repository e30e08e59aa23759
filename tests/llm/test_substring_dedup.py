"""Test suffix arrays against a naive sort, and deduplication against brute-force window counts."""

import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bevmart.llm.queries import repeated_substring_report
from bevmart.llm.substring_dedup import remove_repeated_substrings
from bevmart.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.support import create_docs_df, make_edge_case_rows, generate_text, table
from tests.support import to_multiset

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"ab", b"b" * 9, b"\xff", b"a"])
).map(b"".join)


def reference_substring_dedup(rows: list[tuple], width: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removed_mask[i : i + width] = True
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.item)
            if is_removed
        ]
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, tuple((run[0], run[-1] + 1) for run in removed_runs), kept_bytes)
        )
    return to_multiset(results)


def run_substring_dedup(spark, rows: list[tuple], *dedup_args: int) -> Counter:
    deduped_rows = remove_repeated_substrings(
        create_docs_df(spark, rows), *dedup_args
    ).collect()
    return to_multiset(
        (r.doc_id, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in deduped_rows
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.binary() | REPETITIVE_BYTES)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(suffix_array)
    ]
    assert (
        build_lcp_array(data, suffix_array).tolist() == [0, *lcp_lengths][: len(text)]
    )


def test_removes_injected_repeats_among_edge_cases(spark, many_partitions, monkeypatch):
    monkeypatch.setattr("bevmart.llm.substring_dedup.PIECE_BYTES", 700)
    at_threshold, below_threshold, split_text = (
        generate_text(n, 200)[:size] for n, size in enumerate((400, 399, 600))
    )
    intra_doc_repeat = generate_text("inner", 100, "fr")
    rows = make_edge_case_rows(
        f"A{at_threshold}B{below_threshold}C",
        f"D{at_threshold}E{below_threshold}F",
        split_text,
        split_text[:300],
        split_text[300:],
        f"é{intra_doc_repeat} and again ©{intra_doc_repeat}",
        "z" * 401,
        "y" * 400,
        "abc" * 1_000,
    )
    assert run_substring_dedup(spark, rows) == reference_substring_dedup(rows, 400)


@pytest.mark.parametrize(
    ("width", "max_block_bytes"), [(1, 10**6), (12, 10**6), (40, 400)]
)
def test_finds_all_repeats_with_skewed_anchors(
    spark, configure, width, max_block_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(width)

    def generate_noise(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    passages = [generate_text(n, 30)[:size] for n, size in enumerate((35, 39, 40, 90))]
    rows = [
        (n, generate_noise(30) + rng.choice(passages) + generate_noise(30))
        for n in range(120)
    ]
    rows += [(200, "a" * 500), *[(201, passages[3])] * 30]
    assert run_substring_dedup(
        spark, rows, width, max_block_bytes
    ) == reference_substring_dedup(rows, width)


def test_sample_corpus_matches_reference(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert run_substring_dedup(spark, rows) == reference_substring_dedup(rows, 400)


def test_report_flags_documents_with_removed_bytes_regardless_of_length(
    spark, tmp_path
):
    at_threshold = generate_text("shared", 200)[:400]
    below_threshold = generate_text("short", 200)[:399]
    texts = [
        at_threshold,
        f"A{at_threshold}B",
        below_threshold,
        below_threshold,
        generate_text("alone", 2_000),
        "",
        None,
    ]
    pq.write_table(table(enumerate(texts)), tmp_path / "documents.parquet")
    report = sorted(repeated_substring_report(spark, str(tmp_path)).collect())
    actual = [(row.n_removed, row.has_repeats) for row in report]
    assert actual == [(400, True)] * 2 + [(0, False)] * 5
