"""Test weighted shard assignment, contiguous slots and minimal data movement on resharding."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from bevmart.llm.queries import shard_assignments
from bevmart.llm.sharding import (
    assign_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.support import create_docs_df, make_edge_case_rows, has_python_operator
from tests.support import to_multiset


def reference_rendezvous_shard(key: int | None, weights: dict[int, float]) -> int:
    def score_shard(shard: int) -> float:
        hash_value = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), 42)
        if key is not None:
            hash_value = xxhash.xxh64_intdigest(str(key).encode(), hash_value)
        return math.log(((hash_value >> 12) + 0.5) / 2**52) / weights[shard]

    return max(weights, key=score_shard)


def test_shard_sizes_are_proportional_to_weights(spark):
    shards_df = spark.range(30_000).select(
        shard_for_key(F.col("id"), {0: 1, 4: 2, 7: 3, 9: 0})
    )
    counts = Counter(shard for (shard,) in shards_df.collect())
    assert counts == pytest.approx({0: 5_000, 4: 10_000, 7: 15_000}, rel=0.05)


def test_resharding_moves_records_only_to_added_or_from_removed_shards(spark):
    docs = spark.range(25_000).toDF("doc_id")
    moved_rows = find_moved_records(docs, 24, 25).collect()
    assert {row.new_shard for row in moved_rows} == {24} and len(
        moved_rows
    ) == pytest.approx(1_000, rel=0.1)
    assert {
        row.old_shard for row in find_moved_records(docs, 3, {0: 1, 2: 1}).collect()
    } == {1}


def test_edge_cases_and_hot_key_get_contiguous_slots_in_key_order(
    spark, many_partitions, tmp_path
):
    weights = {0: 1.0, 1: 2.5, 2: 1.0}
    rows = make_edge_case_rows(*map(str, range(200))) + [(5, "hot")] * 100
    assignments = (
        assign_shards(create_docs_df(spark, rows), weights).orderBy("slot").collect()
    )
    assert to_multiset(row[:3] for row in assignments) == to_multiset(
        (*r, reference_rendezvous_shard(r[0], weights)) for r in rows
    )

    write_shards(create_docs_df(spark, rows), str(tmp_path / "out"), weights)
    ids_by_shard = defaultdict(list)
    for row in assignments:
        assert row.slot == len(ids_by_shard[row.shard])
        ids_by_shard[row.shard].append(row.doc_id)
    for shard, ids in ids_by_shard.items():
        assert ids == sorted(
            ids, key=lambda doc_id: math.inf if doc_id is None else doc_id
        )
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            i for file in files for i in pq.ParquetFile(file).read()[0].to_pylist()
        ] == ids


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: 1, 1: -1}, {0: math.nan}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(F.col("doc_id"), shards)


def test_shards_sample_corpus_without_python_udfs(spark, sample):
    assignments_df = shard_assignments(spark, sample)
    assert all(
        row.grown_shard in (row.shard, 24) and row.shard < 24
        for row in assignments_df.collect()
    )
    assert not has_python_operator(assignments_df)
