"""Product recommendations using collaborative filtering.

Customer and product latent factors are fitted to all purchases by alternating least squares
(Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", 2008).
A product's score for a customer is the dot product of their factor vectors.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.aggregates import top_n_per_group
from bevmart.operators.frames import filter_not_null, union_by_name
from bevmart.operators.running import numbered
from bevmart.operators.sizes import (
    broadcast_if_few_rows,
    broadcast_if_small,
    limit_task_size,
)
from bevmart.plans.dimensions import load_catalogue
from bevmart.plans.sales import read_dated_bills
from bevmart.sources.tables import Source, read_table
from bevmart.storage.scratch import materialize

ALS_PARAMS = {"implicitPrefs": True, "alpha": 1.0, "regParam": 0.1, "maxIter": 6}
PURCHASES_PER_TASK = 2_000_000

# Score products in blocks to bound the size of each broadcast, regardless of catalogue size.
PRODUCTS_PER_BLOCK = 50_000
MAX_SCORES_PER_BATCH = 2_000_000

_RANKING_SCHEMA = "customer_id bigint, position int, product_id bigint, score double"


def product_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2009, 1, 1),
    count: int = 10,
    factors: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Return the top unpurchased products for each customer who bought before the cutoff.

    The model is trained on all purchases before the cutoff, and every product in those purchases
    is a candidate.
    """
    bills = filter_not_null(read_dated_bills(spark, source), "customer_id").where(
        F.col("day") < cutoff
    )
    lines = read_table(spark, source, "billing_detail").where(F.col("quantity") > 0)
    catalogue_lines = lines.join(
        broadcast_if_small(load_catalogue(spark, source)), "product_id", "left_semi"
    )
    interactions = (
        bills.join(catalogue_lines, "billing_id")
        .groupBy("customer_id", "product_id")
        .count()
    )
    with limit_task_size(lines):
        interactions = materialize(interactions)
        interaction_count = interactions.count()
        if interaction_count == 0:
            return spark.createDataFrame([], _RANKING_SCHEMA)

        # ALS requires 32-bit integer ids.
        products = interactions.select("product_id").distinct()
        products = materialize(_with_index(products, "product_id", "item"))
        product_count = products.count()
        item_rating = F.struct("item", F.log1p("count").alias("rating"))
        histories = interactions.join(
            broadcast_if_few_rows(products, product_count), "product_id"
        )
        histories = histories.groupBy("customer_id").agg(
            F.collect_list(item_rating).alias("tried")
        )
        histories = materialize(_with_index(histories, "customer_id", "user"))

        num_blocks = max(interaction_count // PURCHASES_PER_TASK, 4)
        als = ALS(rank=factors, seed=seed, numUserBlocks=num_blocks, **ALS_PARAMS)
        als.setNumItemBlocks(min(num_blocks, product_count))
        model = als.fit(histories.select("user", F.inline("tried")))
        customers = histories.join(model.userFactors.toDF("user", "vector"), "user")
        customers = materialize(customers.select("customer_id", "vector", "tried.item"))
    products = materialize(
        products.join(model.itemFactors.toDF("item", "vector"), "item")
    )

    rankings = []
    for block_start in range(1, product_count + 1, PRODUCTS_PER_BLOCK):
        block = products.where(
            F.col("item").between(block_start, block_start + PRODUCTS_PER_BLOCK - 1)
        )
        rankings.append(
            _top_unpurchased_products(customers, block.toArrow().sort_by("item"), count)
        )
    if len(rankings) == 1:
        return rankings[0]
    order_by = [F.desc("score"), F.asc("product_id")]
    return top_n_per_group(union_by_name(rankings), ["customer_id"], order_by, count)


def _with_index(df: DataFrame, key: str, name: str) -> DataFrame:
    return (
        numbered(df, [key])
        .withColumn(name, F.col("position").cast("int"))
        .drop("position")
    )


def _top_unpurchased_products(
    customers: DataFrame, block: pa.Table, count: int
) -> DataFrame:
    """Return each customer's top unpurchased products in a block of consecutive item indices."""
    block_broadcast = customers.sparkSession.sparkContext.broadcast(
        (block["product_id"].to_numpy(), np.array(block["vector"].to_pylist()))
    )
    first_item = block["item"][0].as_py()
    batch_size = max(MAX_SCORES_PER_BATCH // len(block), 1)

    def rank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        product_ids, item_factors = block_broadcast.value
        scores = (
            batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            @ item_factors.T
        )
        # Round off floating-point noise so that ties are broken by the lower product id.
        scores = scores.round(9)
        purchased_rows = batch["item"].value_parent_indices().to_numpy()
        purchased_cols = batch["item"].flatten().to_numpy() - first_item
        in_block = (purchased_cols >= 0) & (purchased_cols < len(item_factors))
        scores[purchased_rows[in_block], purchased_cols[in_block]] = -np.inf
        top_items = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        row_idx, rank_idx = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_items, axis=1))
        )
        return pa.record_batch(
            {
                "customer_id": batch["customer_id"].take(row_idx),
                "position": (rank_idx + 1).astype("int32"),
                "product_id": product_ids[top_items[row_idx, rank_idx]],
                "score": scores[row_idx, top_items[row_idx, rank_idx]],
            }
        )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                rank_batch(batch[start : start + batch_size])
                for start in range(0, len(batch), batch_size)
            )

    return customers.mapInArrow(rank_partition, _RANKING_SCHEMA)
