"""Tests that compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bevmart.operators import effects, sizes
from bevmart.operators.components import connected_components
from bevmart.operators.cooccurrence import co_occurrence
from bevmart.operators.effects import fit_crossed_effects
from bevmart.operators.itemsets import (
    MAX_SHORT_BASKET_SIZE,
    find_frequent_itemsets,
    count_pairs,
)
from bevmart.operators.joins import as_of_join, join_dimension
from bevmart.operators.running import (
    range_partition,
    max_preceding,
    min_following,
    numbered,
    cumulative_sum,
)
from bevmart.operators.similarity import find_similar_records, find_similar_texts
from bevmart.storage.scratch import Workspace
from tests.support import to_multiset, get_final_plan, collect_tuples


def test_join_dimension_prefixes_conflicting_columns_and_preserves_dotted_names(spark):
    fact_df = spark.createDataFrame([("North", 1)], "region string, id int")
    dimension_df = spark.createDataFrame(
        [(1, "South", "x")], "id int, region string, `a.b` string"
    )
    joined_df = join_dimension(fact_df, dimension_df, "id", prefix="customer_")
    assert joined_df.columns == ["region", "id", "customer_region", "a.b"]
    assert collect_tuples(joined_df) == [("North", 1, "South", "x")]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_as_of_join_matches_latest_row_for_long_and_short_histories(spark, how):
    history = [(1, since) for since in range(10, 3_000, 3)] + [(2, 500)]
    events = [
        (key, at) for key in (1, 2, 3, None) for at in (None, *range(0, 3_100, 7))
    ]
    joined_df = as_of_join(
        spark.createDataFrame(events, "key int, at int"),
        spark.createDataFrame(history, "key int, since int"),
        key="key",
        at="at",
        since="since",
        how=how,
    )
    assert "_chapter" in get_final_plan(joined_df)
    expected = [
        (
            key,
            at,
            max((s for k, s in history if k == key and s <= (at or 0)), default=None),
        )
        for key, at in events
    ]
    assert to_multiset(joined_df) == to_multiset(
        row for row in expected if row[2] or how == "left"
    )


@pytest.mark.usefixtures("many_partitions")
def test_running_aggregates_span_partitions_of_skewed_key(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaabcd"), at, rng.randint(-9, 9)) for at in range(400)]
    partitioned = range_partition(
        spark.createDataFrame(rows, "key string, at int, n int"), ["key"], ["at"]
    )
    assert partitioned.sliced.where("key = 'a'").select("_slice").distinct().count() > 2

    def build_expected_row(key, at, n):
        preceding = [
            m for other_key, other_at, m in rows if other_key == key and other_at < at
        ]
        following = [
            m for other_key, other_at, m in rows if other_key == key and other_at > at
        ]
        return (
            key,
            at,
            n,
            sum(preceding) + n,
            max(preceding, default=None),
            min(following, default=None),
        )

    result = partitioned.with_running(
        a=cumulative_sum("n"), b=max_preceding("n"), c=min_following("n")
    )
    assert to_multiset(result.rows()) == to_multiset(
        build_expected_row(*row) for row in rows
    )


@pytest.mark.usefixtures("many_partitions")
def test_cumulative_sum_includes_ties_and_row_numbers_span_partitions(spark):
    df = spark.range(300).withColumn("tenth", F.floor(F.col("id") / 10))
    counts_df = (
        range_partition(df, [], ["tenth"])
        .with_running(n=cumulative_sum(F.lit(1)))
        .rows()
    )
    assert to_multiset(counts_df) == to_multiset(
        (id, id // 10, id // 10 * 10 + 10) for id in range(300)
    )
    descending_df = numbered(spark.range(300), [-F.col("id")])
    assert to_multiset(descending_df) == to_multiset(
        (id, 300 - id) for id in range(300)
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(1000, 2000), 150)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(100, 300))]
    edges += [(1, 2), (2, 3), (3, 1), (3, 1), (7, 7), (-(2**63), 2**63 - 1)]
    components = [chain, [900, *range(100, 300)], [1, 2, 3], [-(2**63), 2**63 - 1]]
    roots_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert to_multiset(roots_df) == to_multiset(
        (node, min(ids)) for ids in components for node in ids if node > min(ids)
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_find_similar_texts_returns_all_pairs_in_large_and_small_blocks(
    spark, max_edits
):
    rng = random.Random(max_edits)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "é", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    rows = {(1, "".join(rng.choices("abé", k=rng.randint(1, 7)))) for _ in range(300)}
    rows |= {
        (block, add_typos("maria del carmen"))
        for block in range(2, 40)
        for _ in range(6)
    }
    pairs = ((a, b) for a, b in combinations(sorted(rows), 2) if a[0] == b[0])
    scored_pairs = ((a[0], a[1], b[1], edit_distance(a[1], b[1])) for a, b in pairs)
    df = spark.createDataFrame(list(rows), "place int, name string")
    actual = find_similar_texts(df, ["place"], "name", max_edits)
    assert to_multiset(actual) == to_multiset(
        pair for pair in scored_pairs if pair[3] <= max_edits
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_find_similar_records_distributes_duplicate_texts_across_tasks(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        (record_id, 1, "ana ruiz" if record_id % 10 else "ana ruis")
        for record_id in range(300)
    ]
    unmatched = [
        (300, 2, "ana ruiz"),
        (None, 1, "ana ruiz"),
        (301, None, "bo"),
        (302, None, "bo"),
    ]
    df = spark.createDataFrame(
        rows + rows[:5] + unmatched, "id long, place int, name string"
    )
    actual = find_similar_records(df, "id", ["place"], "name", 1)
    actual = actual.withColumn("task", F.spark_partition_id()).toArrow()

    expected = ((a[0], b[0], int(a[2] != b[2])) for a, b in combinations(rows, 2))
    assert to_multiset(collect_tuples(actual.drop_columns("task"))) == to_multiset(
        expected
    )
    assert max(Counter(actual["task"].to_pylist()).values()) < len(actual) / 4


def test_co_occurrence_matches_gram_matrix_regardless_of_tile_size(spark):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 4, (40, 11)) * (rng.random((40, 11)) < 0.3)
    rows = [
        (np.flatnonzero(row).tolist(), row[row > 0].astype(float).tolist())
        for row in matrix
    ]
    df = spark.createDataFrame(
        [*rows, ([], [])], "items array<int>, weights array<double>"
    )
    gram = np.triu(matrix.T @ matrix)
    expected = to_multiset((a, b, gram[a, b]) for a, b in zip(*gram.nonzero()))
    assert (
        to_multiset(co_occurrence(df, tile=4))
        == to_multiset(co_occurrence(df))
        == expected
    )


def test_count_pairs_does_not_truncate_long_baskets(spark):
    rng = random.Random(4)
    basket_sizes = [
        0,
        1,
        2,
        5,
        5,
        MAX_SHORT_BASKET_SIZE,
        MAX_SHORT_BASKET_SIZE + 1,
        60,
        60,
    ]
    baskets = [sorted(rng.sample(range(-10, 60), size)) for size in basket_sizes]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    actual = count_pairs(spark.createDataFrame(zip(baskets), "items array<bigint>"))
    assert to_multiset(actual) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )


def test_frequent_itemsets_have_no_size_limit(spark):
    rng = random.Random(5)
    baskets = [sorted(rng.sample(range(12), rng.randint(0, 6))) for _ in range(60)]
    baskets += [[1, 3, 5, 7, 9, 11]] * 4
    subsets = (
        items
        for basket in baskets
        for size in range(1, 7)
        for items in combinations(basket, size)
    )
    actual = find_frequent_itemsets(
        spark.createDataFrame(zip(baskets), "items array<bigint>"), 4
    )
    expected = to_multiset(entry for entry in Counter(subsets).items() if entry[1] >= 4)
    assert (
        to_multiset((tuple(items), count) for items, count in collect_tuples(actual))
        == expected
    )


def test_large_crossed_effects_fit_avoids_shuffling_matrix(
    spark, configure, monkeypatch
):
    rng = random.Random(3)
    pairs = [(0, b) for b in range(40)] + [(a, 0) for a in range(12)]
    pairs += [(rng.randrange(12), rng.randrange(40)) for _ in range(60)]
    outcomes = np.array([rng.gauss(a % 3, 1) for a, _ in pairs])
    observations_df = spark.createDataFrame(
        [(*p, float(y)) for p, y in zip(pairs, outcomes)], ["a", "b", "y"]
    )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizes, "ALWAYS_FEW_ROWS", 0)
    monkeypatch.setattr(effects, "SLICE_ENTRIES", 8)
    original_keep, plans = Workspace.keep, {}

    def keep_and_capture_plan(workspace, name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return original_keep(workspace, name, df)

    monkeypatch.setattr(Workspace, "keep", keep_and_capture_plan)
    tables_before = spark.catalog.listTables()
    actual = sorted(
        collect_tuples(fit_crossed_effects(observations_df, "a", "b", "y", penalty=5.0))
    )

    design = np.hstack(
        [np.eye(n)[list(levels)] for n, levels in zip((12, 40), zip(*pairs))]
    )
    normal_matrix = design.T @ design + 5 * np.eye(52)
    expected = np.linalg.solve(normal_matrix, design.T @ (outcomes - outcomes.mean()))
    np.testing.assert_allclose([row[2] for row in actual], expected[:12], atol=1e-8)
    # Spark uses a bucketed scan only when it avoids a shuffle.
    assert plans["state"].count("Bucketed: true") == 2
    assert spark.catalog.listTables() == tables_before


def test_crossed_effects_raise_on_non_convergence_or_zero_penalty(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, 5.0), (2, 2, 0.0)], ["a", "b", "y"])
    with pytest.raises(ArithmeticError):
        fit_crossed_effects(df, "a", "b", "y", penalty=1.0, max_steps=1)
    with pytest.raises(ValueError):
        fit_crossed_effects(df, "a", "b", "y", penalty=0.0)
