"""Co-occurrence totals computed by per-task matrix products, without exploding rows into pairs."""

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Items per matrix tile. Task memory depends on this rather than on the total number of items.
TILE_SIZE = 1024


def co_occurrence(df: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Compute the Gram matrix of sparse rows, each given as distinct `items` and their `weights`.

    For each co-occurring pair `item_a` <= `item_b`, `total` sums the products of their weights.
    """

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_tile_products(batch, tile)

    typed_df = df.select(F.col("items").cast("array<bigint>"), "weights")
    partial_totals = typed_df.mapInArrow(
        compute_partial_totals, "item_a bigint, item_b bigint, total double"
    )
    return partial_totals.groupBy("item_a", "item_b").agg(F.sum("total").alias("total"))


def gram_matrix(df: DataFrame, num_items: int) -> np.ndarray:
    """Collect `co_occurrence` into a symmetric matrix. Item ids must be in [0, `num_items`)."""
    a, b, totals = (column.to_numpy() for column in co_occurrence(df).toArrow().columns)
    matrix = np.zeros((num_items, num_items))
    matrix[a, b] = matrix[b, a] = totals
    return matrix


def _compute_tile_products(
    batch: pa.RecordBatch, tile: int
) -> Iterator[pa.RecordBatch]:
    row_idx = batch["items"].value_parent_indices().to_numpy()
    weights = batch["weights"].flatten().to_numpy()
    items, col_idx = np.unique(batch["items"].flatten().to_numpy(), return_inverse=True)

    def build_dense_tile(start: int) -> np.ndarray:
        in_tile = (col_idx >= start) & (col_idx < start + tile)
        matrix = np.zeros((batch.num_rows, min(tile, len(items) - start)))
        matrix[row_idx[in_tile], col_idx[in_tile] - start] = weights[in_tile]
        return matrix

    for start_a, start_b in combinations_with_replacement(
        range(0, len(items), tile), 2
    ):
        left = build_dense_tile(start_a)
        totals = (
            np.triu(left.T @ left)
            if start_a == start_b
            else left.T @ build_dense_tile(start_b)
        )
        a, b = np.nonzero(totals)
        yield pa.record_batch(
            {
                "item_a": items[start_a + a],
                "item_b": items[start_b + b],
                "total": totals[a, b],
            }
        )
