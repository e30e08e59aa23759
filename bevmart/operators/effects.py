"""Distributed ridge regression on two crossed, high-cardinality factors.

The second factor's effects are eliminated in closed form. After scaling, the first factor's effects
satisfy (I - M M') x = b, where M has one entry per observed pair of levels. The system is solved
with the Chronopoulos and Gear (1989) variant of conjugate gradients, which needs one pass and one
reduction per iteration. The vectors and matrix remain DataFrames; each iteration collects only a
few scalars to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bevmart.operators.joins import build_lookup
from bevmart.operators.sizes import can_broadcast
from bevmart.storage.scratch import Workspace, materialize, workspace

# A level with more matrix entries than this is salted into slices of roughly this size.
SLICE_ENTRIES = 100_000


def fit_crossed_effects(
    observations: DataFrame,
    factor: str,
    other_factor: str,
    outcome: str,
    penalty: float,
    tolerance: float = 1e-9,
    max_steps: int = 500,
) -> DataFrame:
    """Return the `observations` count and `effect` on the centred outcome per level of `factor`.

    The effects of both factors jointly minimize the squared error plus an L2 term weighted by
    `penalty`. Both factors must be non-null numeric ids.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    level_cols = (F.col(factor).alias("level"), F.col(other_factor).alias("other"))
    with workspace(observations.sparkSession) as scratch:
        cell_totals = observations.groupBy(*level_cols).agg(
            F.count("*").alias("n"), F.sum(outcome).alias("y")
        )
        cells = scratch.keep("cells", cell_totals)
        mean = cells.agg(F.sum("y") / F.sum("n")).first()[0] or 0.0
        cells = cells.withColumn("y", F.col("y") - F.col("n") * mean)

        scale = F.sqrt(F.sum("n") + penalty)
        level_stats = build_lookup(cells, "level", scale.alias("scale"))
        other_stats = build_lookup(
            cells, "other", scale.alias("other_scale"), F.sum("y").alias("other_y")
        )
        weight = F.col("n") / F.col("scale") / F.col("other_scale")
        rhs = F.col("y") / F.col("scale") - weight * F.col("other_y") / F.col(
            "other_scale"
        )
        entries = cells.join(level_stats, "level").join(other_stats, "other")
        matrix = scratch.keep(
            "matrix",
            entries.select("level", "other", "n", weight.alias("m"), rhs.alias("b")),
        )
        initial_state = matrix.groupBy("level").agg(
            F.sum("n").alias("n"), F.sum("b").alias("residual")
        )
        solution = _solve_conjugate_gradient(
            scratch, matrix, initial_state, tolerance, max_steps
        )
        return materialize(
            solution.select(
                F.col("level").alias(factor),
                F.col("n").alias("observations"),
                (F.col("x") / F.sqrt(F.col("n") + penalty)).alias("effect"),
            )
        )


@dataclass(frozen=True)
class _Product:
    """A sparse matrix prepared for repeated matrix-vector products without being reshuffled.

    Vectors are indexed by `key`, and small ones are broadcast. For larger ones the entries are
    bucketed by key, and `slices` lists the hot keys that were salted across multiple slices.
    """

    entries: DataFrame
    key: str
    result_key: str
    slices: DataFrame | None = None

    @staticmethod
    def of(
        scratch: Workspace, matrix: DataFrame, key: str, result_key: str
    ) -> "_Product":
        entries = matrix.select(key, result_key, "m")
        num_slices = F.ceil(F.count("*") / SLICE_ENTRIES).alias("slices")
        slices = scratch.keep(f"{key}-slices", entries.groupBy(key).agg(num_slices))
        if can_broadcast(slices, slices.count()):
            return _Product(entries, key, result_key)
        slices = slices.where(F.col("slices") > 1)
        salt = F.zeroifnull(F.pmod(F.xxhash64(result_key), "slices")).alias("slice")
        salted_entries = entries.join(slices, key, "left").select(
            key, salt, result_key, "m"
        )
        return _Product(
            scratch.keep_in_buckets(salted_entries, key, "slice"),
            key,
            result_key,
            slices,
        )

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply by a vector with one `value` per `key`, returning one per `result_key`."""
        if self.slices is None:
            terms = self.entries.join(F.broadcast(vector), self.key)
        else:
            salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("slices") - 1)))
            replicated_vector = vector.join(self.slices, self.key, "left").withColumn(
                "slice", salts
            )
            terms = self.entries.join(replicated_vector, [self.key, "slice"])
        return terms.groupBy(self.result_key).agg(
            F.sum(F.col("m") * F.col("value")).alias("value")
        )


def _solve_conjugate_gradient(
    scratch: Workspace,
    matrix: DataFrame,
    state: DataFrame,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    residual = F.col("residual")
    image = F.col("image")
    state = state.withColumns(
        {name: F.lit(0.0) for name in ("x", "direction", "direction_image")}
    )
    m_transpose = _Product.of(scratch, matrix, "level", "other")
    m = _Product.of(scratch, matrix, "other", "level")
    prev_sq_norm = prev_alpha = None
    for _ in range(max_steps):
        state = scratch.keep("state", _apply_operator(state, m_transpose, m))
        sq_norm, curvature, max_residual = state.agg(
            F.sum(residual * residual),
            F.sum(residual * image),
            F.max(F.abs(residual) / F.sqrt("n")),
        ).first()
        if max_residual is None or max_residual <= tolerance:
            return state
        beta = sq_norm / prev_sq_norm if prev_sq_norm else 0.0
        alpha = sq_norm / (
            curvature - beta * sq_norm / prev_alpha if prev_alpha else curvature
        )
        direction = residual + beta * F.col("direction")
        direction_image = image + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "x": F.col("x") + alpha * direction,
                "residual": residual - alpha * direction_image,
                "direction": direction,
                "direction_image": direction_image,
            }
        )
        prev_sq_norm, prev_alpha = sq_norm, alpha
    raise ArithmeticError(f"The effects did not settle within {max_steps} steps")


def _apply_operator(state: DataFrame, m_transpose: _Product, m: _Product) -> DataFrame:
    """Add an `image` column to the state, equal to (I - M M') times the residual."""
    product = m.times(
        m_transpose.times(state.select("level", F.col("residual").alias("value")))
    )
    joined = product.join(state, "level")
    return joined.withColumn("image", F.col("residual") - F.col("value")).drop("value")
