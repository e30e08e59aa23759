"""Sharding with weighted rendezvous hashing, using native Spark functions.

Each (shard, key) pair is hashed to a score, and a record goes to its highest-scoring shard. Scores
do not depend on other shards, so adding a shard only moves records into it, and removing a shard
only moves that shard's records. The score is the log of a uniform hash divided by the shard's
weight, which makes expected shard sizes proportional to weights. See Schindelhauer and Schomaker,
"Weighted Distributed Hash Tables" (2005).
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bevmart.llm.rows import pack_columns, unpack_columns
from bevmart.operators.running import range_partition, sum_preceding

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]

# Ties on the key are broken by content hash, then by source partition so that duplicate rows can
# be spread across tasks.
_SORT_COLUMNS = ["is_null", "key", "tie", "origin"]


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard id for a key, hashed as a string. All null keys map to the same shard."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    shard_ids = [shard_id for shard_id, weight in weights.items() if weight]

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(shard, key.cast("string")), 12) + 0.5
        ) / 2**52
        return F.struct((F.log(uniform) / weight).alias("draw"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(shard_ids), F.lit([float(weights[i]) for i in shard_ids]), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(docs: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based row index within the shard, in key order.

    Rows with the same key share a shard but get distinct slots, and null keys sort last. Slots are
    computed over range partitions, so no single task has to process a whole shard. Use
    `shard_for_key` if slots are not needed.
    """
    partitioned = range_partition(
        _with_shard_and_sort_keys(docs, shards, key), ["shard"], _SORT_COLUMNS
    )
    indexed_df = partitioned.with_running(slot=sum_preceding(F.lit(1))).rows()
    return unpack_columns(indexed_df, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(
    docs: DataFrame, path: str, shards: Shards, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sort_columns = ["shard", *_SORT_COLUMNS]
    sorted_df = (
        _with_shard_and_sort_keys(docs, shards, key)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    unpack_columns(sorted_df, shard=F.col("shard")).write.partitionBy("shard").parquet(
        path
    )


def find_moved_records(
    docs: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards or weights change, with `old_shard` and `new_shard`."""
    shard_columns = {
        "old_shard": shard_for_key(docs[key], old_shards),
        "new_shard": shard_for_key(docs[key], new_shards),
    }
    return docs.withColumns(shard_columns).where(
        F.col("old_shard") != F.col("new_shard")
    )


def _with_shard_and_sort_keys(docs: DataFrame, shards: Shards, key: str) -> DataFrame:
    packed_df = pack_columns(
        docs, shard=shard_for_key(docs[key], shards), key=docs[key]
    )
    return packed_df.withColumns(
        {
            "is_null": F.isnull("key"),
            "tie": F.xxhash64(F.col("doc").cast("string")),
            "origin": F.spark_partition_id(),
        }
    )
