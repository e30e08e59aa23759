"""Test that a source mix meets its targets exactly overall and approximately in any slot range."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bevmart.llm.mixing import (
    compute_capped_targets,
    golden_ratio_stride,
    mix_sources,
    word_count,
)
from bevmart.llm.queries import repeating_weights, source_mix
from tests.llm.support import (
    create_docs_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import to_multiset

ROWS = [
    (n, generate_text(n, 5 + n % 60), ("b", "a", "b", None, "B", "b")[n % 6])
    for n in range(300)
]


def run_mix_sources(spark, rows, weights=repeating_weights, **kwargs):
    return mix_sources(
        create_docs_df(spark, rows, "source"),
        word_count(F.col("text")),
        weights,
        **kwargs,
    )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    # The first source is capped at 200 of 1500. Its excess pushes the third over its cap of 600.
    assert compute_capped_targets([100, 600, 300], [3, 1, 2], 1.5, 2) == [200, 700, 600]
    assert compute_capped_targets([100, 0, 100], [1, 5, 0], 1.5, 2) == [200, 0, 0]
    with pytest.raises(ValueError):
        compute_capped_targets([1], [-1], 1, 1)


@pytest.mark.parametrize("slots", [1, 2, 3, 1_000, 30_030, 2**20])
def test_golden_ratio_stride_yields_low_discrepancy_permutation(slots):
    permutation = np.arange(slots) * golden_ratio_stride(slots) % slots
    assert len(np.unique(permutation)) == slots
    discrepancy = (
        np.cumsum(permutation < slots // 3)
        - np.arange(1, slots + 1) * (slots // 3) / slots
    )
    assert np.abs(discrepancy).max() <= 1 + math.log(slots) / 2


def test_slots_hold_fixed_size_blocks_and_interleave_sources_by_weight(
    spark, many_partitions
):
    pieces = (
        run_mix_sources(spark, ROWS, block_size=32)
        .pieces()
        .orderBy("slot", "offset")
        .collect()
    )
    slot_sizes = Counter()
    source_by_slot = {}
    doc_offsets = Counter()
    for piece in pieces:
        assert piece.offset == slot_sizes[piece.slot]
        assert source_by_slot.setdefault(piece.slot, piece.source) == piece.source
        assert piece.first == doc_offsets[piece.doc_id, piece.epoch]
        slot_sizes[piece.slot] += piece.length
        doc_offsets[piece.doc_id, piece.epoch] += piece.length
    assert list(slot_sizes) == list(range(len(slot_sizes)))
    assert sum(size != 32 for size in slot_sizes.values()) <= 4
    for source in ("a", "b", "B", None):
        source_mask = np.array([name == source for name in source_by_slot.values()])
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_meets_targets_with_edge_case_rows(spark):
    rows = [
        (*row, ("a", None, "é")[n % 3]) for n, row in enumerate(make_edge_case_rows())
    ] + [(1, "", "void")]
    allocations = run_mix_sources(spark, rows + ROWS).taken().collect()
    assert to_multiset(row[:3] for row in allocations) == to_multiset(rows + ROWS)
    for source in {row.source for row in allocations}:
        source_rows = [row for row in allocations if row.source == source]
        sizes = [len((row.text or "").encode().split()) for row in source_rows]
        assert source_rows[0].source_size == sum(sizes)
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert all(0 <= row.taken <= 2 * size for row, size in zip(source_rows, sizes))


def test_mix_is_independent_of_row_order_and_varies_by_seed(spark):
    weights = {"a": 1, "b": 1}
    baseline = to_multiset(run_mix_sources(spark, ROWS, weights, total=0.5).documents())
    assert baseline == to_multiset(
        run_mix_sources(spark, ROWS[::-1], weights, total=0.5).documents()
    )
    assert baseline != to_multiset(
        run_mix_sources(spark, ROWS, weights, total=0.5, seed=1).documents()
    )
    assert set(baseline) <= set(ROWS)
    assert {(row[2], count) for row, count in baseline.items()} == {
        ("a", 1),
        ("a", 2),
        ("b", 1),
    }


@pytest.mark.parametrize(("total", "max_epochs"), [(0.3, 2), (1.5, 2), (3.2, 4.5)])
def test_document_counts_match_rounded_allocations_without_shuffle(
    spark, total, max_epochs
):
    rows = (
        [(*row, "odd") for row in make_edge_case_rows()]
        + ROWS
        + [(7, generate_text(7, 10), "copies")] * 333
    )
    mix = run_mix_sources(
        spark, rows, total=total, max_epochs=max_epochs, block_size=64
    )
    expected = Counter()
    for row in mix.taken().where("taken > 0").collect():
        expected[row[:3]] += math.floor(
            row.taken / len(row.text.encode().split()) + 0.5
        )
    documents = mix.documents()
    assert "Exchange" not in get_physical_plan(documents).replace(
        "BroadcastExchange", ""
    )
    assert to_multiset(documents) == expected


def test_sample_corpus_is_weighted_in_code_point_order(spark, sample):
    source_totals = (
        source_mix(spark, sample)
        .groupBy("source", "target")
        .sum("size", "taken")
        .collect()
    )
    _, targets, sizes, sampled_sizes = zip(*sorted(source_totals))
    assert list(targets) == compute_capped_targets(
        sizes, ([3, 1, 2] * 7)[: len(sizes)], 1.5, 2
    )
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
