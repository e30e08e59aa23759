"""Age segmentation based on changes in beverage mix rather than fixed ten-year bins."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.analytics.ages import MAX_AGE, liters_at_known_ages
from bevmart.operators.cooccurrence import gram_matrix
from bevmart.sources.tables import Source
from bevmart.storage.scratch import materialize


def age_groups_from_beverage_mix(
    spark: SparkSession, source: Source, groups: int = 5
) -> DataFrame:
    """Split ages into `groups` contiguous segments, each with as uniform a beverage mix as possible.

    The splits minimize the liters-weighted squared distance between each age's mix and its group's.
    This requires only the fixed-size Gram matrix of the per-age volume vectors.
    """
    volumes = materialize(liters_at_known_ages(spark, source))
    age_totals = volumes.groupBy("age").agg(F.sum("liters_sold").alias("liters_sold"))
    # The collected lists are bounded: there are at most `MAX_AGE` ages, regardless of input size.
    beverages = volumes.groupBy("detail").agg(
        F.collect_list(F.struct("age", "liters_sold")).alias("ages")
    )
    vectors = beverages.select("ages.age", "ages.liters_sold").toDF("items", "weights")
    liters_by_age = dict(sorted(age_totals.collect()))
    ages = list(liters_by_age)
    gram = gram_matrix(vectors, MAX_AGE + 1)[np.ix_(ages, ages)]
    starts = find_optimal_splits(gram, np.array(list(liters_by_age.values())), groups)
    age_group = sum(
        ((F.col("age") >= ages[start]).cast("int") for start in starts), F.lit(0)
    )
    return age_totals.withColumn("age_group", age_group)


def find_optimal_splits(
    gram: np.ndarray, weights: np.ndarray, groups: int
) -> list[int]:
    """Return the start index of each segment in the optimal split, using dynamic programming.

    A segment's gain is the squared norm of its summed volumes divided by its weight. The cost of a
    split is a constant minus its total gain, so maximizing the gain minimizes the cost.
    """
    n_items = len(weights)

    def segment_gain(start: int, end: int) -> float:
        return gram[start:end, start:end].sum() / weights[start:end].sum()

    best_by_end = {0: (0.0, [])}
    for n_segments in range(1, min(groups, n_items) + 1):
        best_by_end = {
            end: max(
                (prefix_gain + segment_gain(start, end), [*starts, start])
                for start, (prefix_gain, starts) in best_by_end.items()
                if start < end
            )
            for end in range(n_segments, n_items + 1)
        }
    return best_by_end[n_items][1]
