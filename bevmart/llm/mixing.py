"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into fixed-size blocks.
The mix is a sequence of slots. Slot i maps to the point i/phi modulo 1, where phi is the golden
ratio, and is assigned to the source whose cumulative weight interval contains that point. A
source's n-th slot holds its n-th block. These points cover the unit interval evenly, so every
contiguous range of the mix stays close to the target weights, not just the mix as a whole.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.llm.batches import make_text_udf
from bevmart.llm.rows import checkpoint_and_cleanup, pack_columns, unpack_columns
from bevmart.operators.running import range_partition, sum_preceding

# A weight per source, or a function from the sorted source names (nulls last) to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# One row per source is collected to the driver and broadcast, so the source count is limited.
MAX_SOURCES = 500_000


@dataclass(frozen=True)
class DatasetMix:
    """The document schedule built by `mix_sources`, exposed through three views."""

    _rows: DataFrame
    _sources: DataFrame
    _pieces: DataFrame
    _seed: int

    def pieces(self) -> DataFrame:
        """Return one row per document segment in a slot. Sort by `slot` and `offset` for mix order.

        A segment covers `length` units from zero-based document position `first`, in that `epoch`.
        """
        columns = {
            name: F.col(name) for name in ("slot", "offset", "epoch", "first", "length")
        }
        return unpack_columns(self._rows.join(self._pieces, "row"), **columns)

    def taken(self) -> DataFrame:
        """Return every row with its source's `source_size` and `target`, and its units `taken`."""
        taken_df = self._pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        rows = self._rows.join(taken_df, "row", "left").withColumn(
            "taken", F.zeroifnull("taken")
        )
        rows = _join_sources(rows, self._sources)
        return unpack_columns(
            rows, **{name: F.col(name) for name in ("source_size", "target", "taken")}
        )

    def documents(self) -> DataFrame:
        """Return each input row, unchanged, once for every time it is sampled.

        A source's quota can end partway through a document, which is included if at least half of
        it is sampled. All earlier documents are sampled in full, so the texts only need a broadcast
        join with the last segment of each source, which avoids shuffling them.
        """
        stop = (F.col("first") + F.col("length")).alias("stop")
        last_piece = F.max(F.struct("epoch", "draw", "row", stop)).alias("last")
        cutoffs = (
            self._pieces.groupBy("number").agg(last_piece).join(self._sources, "number")
        )
        cutoffs = F.broadcast(checkpoint_and_cleanup(cutoffs.select("name", "last")))
        rows = _join_sources(self._rows.where(F.col("size") > 0), cutoffs)

        last, row_id = F.col("last"), F.col("row")
        shuffle_key = _shuffle_key(self._seed, last.epoch, _document_identity())
        is_earlier = (shuffle_key < last.draw) | (shuffle_key == last.draw) & (
            row_id < last.row
        )
        is_mostly_sampled = (row_id == last.row) & (2 * last.stop >= F.col("size"))
        num_copies = last.epoch.cast("int") + (is_earlier | is_mostly_sampled).cast(
            "int"
        )
        return rows.select(
            "doc", F.explode(F.array_repeat(F.lit(0), num_copies))
        ).select("doc.*")


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return make_text_udf(lambda texts: {"n": np.diff(texts.words().bounds)}, "n long")(
        text
    )["n"]


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    total: float = 1.5,
    max_epochs: float = 2,
    block_size: int = 1024,
    seed: int = 0,
) -> DatasetMix:
    """Sample rows by `source` until the mix reaches `total` times the sum of their `size`.

    `size` can be in any unit, such as tokens or `word_count`. `compute_capped_targets` allocates
    the total by weight, and each source meets its target to the nearest unit. Null is treated as a
    regular source. Sources with no weight and rows with no size are not sampled. Duplicate rows
    count as separate documents. For reproducibility, rows are ordered by a hash of their size and
    `doc_id`, falling back to all columns when `doc_id` is null.
    """
    spark = docs.sparkSession
    size = F.greatest(size.cast("long"), F.lit(0))
    # Checkpoint so that the generated row IDs stay stable if an executor is lost.
    rows = checkpoint_and_cleanup(
        pack_columns(
            docs, row=F.monotonically_increasing_id(), source=F.col("source"), size=size
        )
    )
    sizes_df = checkpoint_and_cleanup(
        rows.select("row", "source", "size", _document_identity().alias("identity"))
    )

    plan = _build_mix_plan(sizes_df, weights, total, max_epochs)
    sources = F.broadcast(spark.createDataFrame(plan))
    slots = _rank_slots(spark, -(-plan["quota"].to_numpy() // block_size))
    blocks = _build_shuffled_blocks(_join_sources(sizes_df, sources), block_size, seed)
    return DatasetMix(rows, sources, blocks.join(slots, ["number", "block"]), seed)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate `total * sum(sizes)` by weight, capping each source at `max_epochs` times its size.

    The excess from capped sources is redistributed to the others by weight.
    """
    if not all(0 <= value < math.inf for value in (*weights, total, max_epochs)):
        raise ValueError(
            "Weights, the total and the epochs must be finite and not negative"
        )
    weights = [Fraction(weight) for weight in weights]
    remaining = Fraction(total) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [0.0] * len(sizes)
    nonzero_indices = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / weights[i]):
        target = min(
            remaining * weights[i] / remaining_weight, Fraction(max_epochs) * sizes[i]
        )
        targets[i] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - weights[i]
    return targets


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride near `num_slots`/phi that is coprime with `num_slots`.

    Its multiples modulo `num_slots` visit every position once, so each source gets exactly its
    number of blocks. Among nearby strides, the one with the smallest sum of continued fraction
    terms is chosen because it spreads the positions most evenly.
    """

    def sum_partial_quotients(stride: int) -> float:
        dividend, quotient_sum = num_slots, 0
        while stride:
            quotient_sum, dividend, stride = (
                quotient_sum + dividend // stride,
                stride,
                dividend % stride,
            )
        return quotient_sum if dividend == 1 else math.inf

    ideal_stride = (math.isqrt(5 * num_slots**2) - num_slots) // 2
    candidates = range(max(ideal_stride - 50, 1), ideal_stride + 51)
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.join(sources, F.col("source").eqNullSafe(F.col("name")))


def _document_identity() -> Column:
    return F.coalesce("doc.doc_id", F.xxhash64(F.col("doc").cast("string")))


def _shuffle_key(seed: int, epoch: Column, identity: Column) -> Column:
    """Return the pseudorandom sort key that orders a source's documents within an epoch."""
    return F.xxhash64(F.lit(seed), epoch, identity, "size")


def _build_mix_plan(
    sizes_df: DataFrame, weights: Weights, total: float, max_epochs: float
) -> pa.Table:
    source_sizes = sizes_df.groupBy("source").agg(F.sum("size"))
    source_sizes = source_sizes.orderBy(F.asc_nulls_last("source")).take(
        MAX_SOURCES + 1
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; group them before mixing"
        )
    names = [name for name, _ in source_sizes]
    sizes = [size for _, size in source_sizes]
    weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(sizes, weights, total, max_epochs)
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "number": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
        }
    )


def _rank_slots(spark: SparkSession, block_counts: np.ndarray) -> DataFrame:
    """Assign each `slot` a source index (`number`) and its rank within that source (`block`)."""
    num_slots = int(block_counts.sum())
    cumulative = np.cumsum(block_counts)

    def lookup_source(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cumulative, positions.to_numpy(), "right"))

    position = (
        F.col("slot").cast("decimal(18,0)")
        * golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    source_idx = F.arrow_udf(lookup_source, "long")(position)
    slots = spark.range(num_slots).toDF("slot").withColumn("number", source_idx)
    return (
        range_partition(slots, ["number"], ["slot"])
        .with_running(block=sum_preceding(F.lit(1)))
        .rows()
    )


def _build_shuffled_blocks(
    sizes_df: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Return the document segments that fill each source's blocks, up to its quota."""
    size = F.col("size")
    quota = F.col("quota")
    start = F.col("start")
    epochs = F.sequence(F.lit(0), F.floor((quota - 1) / F.col("source_size")))
    epochs_df = sizes_df.where((size > 0) & (quota > 0)).withColumn(
        "epoch", F.explode(epochs)
    )
    shuffle_key = _shuffle_key(seed, F.col("epoch"), F.col("identity")).alias("draw")
    epochs_df = epochs_df.select("number", "epoch", shuffle_key, "row", size, quota)
    partitioned = range_partition(epochs_df, ["number"], ["epoch", "draw", "row"])
    sampled_df = (
        partitioned.with_running(start=sum_preceding(size)).rows().where(start < quota)
    )

    stop = F.least(start + size, quota)
    blocks = F.sequence(F.floor(start / block_size), F.floor((stop - 1) / block_size))
    block_start = F.col("block") * block_size
    segment_start = F.greatest(start, block_start)
    return sampled_df.withColumn("block", F.explode(blocks)).select(
        "number",
        "block",
        "row",
        "epoch",
        "draw",
        (segment_start - block_start).alias("offset"),
        (segment_start - start).alias("first"),
        (F.least(stop, block_start + block_size) - segment_start).alias("length"),
    )
