"""Market basket analysis. A basket is the set of distinct products sold under one billing id."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.frames import filter_not_null
from bevmart.operators.itemsets import find_frequent_itemsets, count_items, count_pairs
from bevmart.operators.sizes import broadcast_if_few_rows
from bevmart.sources.tables import Source, read_table
from bevmart.storage.scratch import materialize


def product_pair_affinity(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_baskets` baskets, as bundle candidates.

    `confidence` is the share of the first product's baskets that also contain the second. `lift` is
    the ratio of observed co-occurrence to that expected if the products were independent.
    """
    baskets = _build_baskets(spark, source, min_baskets)
    item_counts = count_items(baskets)
    confidence = F.col("baskets") / F.col("with_a")
    return (
        count_pairs(baskets)
        .where(F.col("baskets") >= min_baskets)
        .toDF("product_a", "product_b", "baskets")
        .join(item_counts.toDF("product_a", "with_a"), "product_a")
        .join(item_counts.toDF("product_b", "with_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets",
            confidence.alias("confidence"),
            (confidence * baskets.count() / F.col("with_b")).alias("lift"),
        )
    )


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_support: float = 0.002,
    min_baskets: int = 10,
) -> DataFrame:
    """Find all itemsets that meet both the `min_support` fraction and the `min_baskets` count."""
    baskets = _build_baskets(spark, source, min_baskets)
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    return find_frequent_itemsets(baskets, min_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _build_baskets(spark: SparkSession, source: Source, min_baskets: int) -> DataFrame:
    """Build one row per basket, pruning products with too few lines to appear in any result.

    This bounds basket size by the product range, however many spurious product ids a bill has.
    """
    lines = filter_not_null(
        read_table(spark, source, "billing_detail"), "billing_id", "product_id"
    )
    lines = lines.where(F.col("quantity") > 0)
    product_flags = lines.groupBy("product_id").agg(
        (F.count("*") >= min_baskets).alias("common")
    )
    flagged_lines = lines.join(
        broadcast_if_few_rows(product_flags.where("common")), "product_id", "left"
    )
    items = F.sort_array(F.collect_set(F.when(F.col("common"), F.col("product_id"))))
    return materialize(
        flagged_lines.groupBy("billing_id").agg(items.alias("items")).select("items")
    )
