"""Itemset counting over baskets. A basket is a sorted array `items` of distinct ids.

Each task counts its own baskets, so only partial counts are shuffled. No task builds a conditional
FP-tree of all baskets containing an item, which is where FP-growth runs out of memory.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.operators.cooccurrence import co_occurrence
from bevmart.operators.frames import union_by_name
from bevmart.operators.sizes import broadcast_if_small
from bevmart.storage.scratch import materialize, workspace

# Baskets up to this size have at most 12 pairs per item, so exploding the pairs is cheapest.
MAX_SHORT_BASKET_SIZE = 25


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` containing each item, `item_1`."""
    return _count_itemsets(_extend_itemsets(baskets.withColumn("used", F.lit(0)), 1), 1)


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` containing each pair `item_1` < `item_2`, including long baskets."""
    is_short = F.size("items") <= MAX_SHORT_BASKET_SIZE
    short_pairs = _extend_itemsets(
        _extend_itemsets(baskets.where(is_short).withColumn("used", F.lit(0)), 1), 2
    )
    unit_weights = F.array_repeat(F.lit(1.0), F.size("items"))
    long_pairs = co_occurrence(
        baskets.where(~is_short).withColumn("weights", unit_weights)
    )
    long_pairs = long_pairs.where(F.col("item_a") < F.col("item_b")).toDF(
        "item_1", "item_2", "baskets"
    )
    all_pairs = union_by_name(
        [
            short_pairs.select("item_1", "item_2", F.lit(1.0).alias("baskets")),
            long_pairs,
        ]
    )
    return all_pairs.groupBy("item_1", "item_2").agg(
        F.sum("baskets").cast("bigint").alias("baskets")
    )


def find_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return all sets of `items`, of any size, found in at least `min_support_count` baskets.

    As in Apriori, each pass extends only the frequent itemsets by one item (Agrawal and Srikant,
    "Fast Algorithms for Mining Association Rules", 1994).
    """
    levels, counts = [], count_items(baskets)
    with workspace(baskets.sparkSession) as scratch:
        for size in itertools.count(1):
            frequent = scratch.keep(
                f"sets-of-{size}", counts.where(F.col("baskets") >= min_support_count)
            )
            levels.append(
                frequent.select(F.array(*_item_columns(size)).alias("items"), "baskets")
            )
            if frequent.isEmpty():
                return materialize(union_by_name(levels))
            counts = (
                count_pairs(baskets)
                if size == 1
                else _count_candidate_itemsets(baskets, frequent, size)
            )


def _count_candidate_itemsets(
    baskets: DataFrame, frequent: DataFrame, size: int
) -> DataFrame:
    """Count the candidates formed by appending one item to a frequent itemset of the given size."""
    candidates = baskets.where(F.size("items") > size).withColumn("used", F.lit(0))
    for prefix_length in range(1, size + 1):
        prefix_cols = _item_columns(prefix_length)
        frequent_prefixes = broadcast_if_small(frequent.select(*prefix_cols))
        candidates = _extend_itemsets(candidates, prefix_length).join(
            frequent_prefixes, prefix_cols, "left_semi"
        )
    return _count_itemsets(_extend_itemsets(candidates, size + 1), size + 1)


def _extend_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    """Extend each itemset by one item, emitting a row for each later item in its basket."""
    remaining_items = F.slice("items", F.col("used") + 1, F.size("items"))
    extended = itemsets.select(
        "*", F.posexplode(remaining_items).alias("skipped", f"item_{size}")
    )
    return extended.withColumn("used", F.col("used") + F.col("skipped") + 1).drop(
        "skipped"
    )


def _count_itemsets(itemsets: DataFrame, size: int) -> DataFrame:
    return itemsets.groupBy(*_item_columns(size)).agg(F.count("*").alias("baskets"))


def _item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]
