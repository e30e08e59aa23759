"""Customer segmentation and age estimation based on each customer's mix of beverage types.

Each beverage type that was sold gets its own feature index (`slot`). Mixes are sparse vectors, so
the cost per customer depends only on the number of types they bought.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bevmart.analytics.ages import MAX_AGE
from bevmart.functions.dates import CALENDAR_END, completed_years, parse_day_first
from bevmart.functions.measures import clamp, total
from bevmart.operators.aggregates import first_n_rows
from bevmart.operators.frames import filter_not_null
from bevmart.operators.running import numbered
from bevmart.operators.sizes import broadcast_if_few_rows, limit_task_size
from bevmart.plans.dimensions import union_customer_feeds
from bevmart.plans.sales import read_purchases
from bevmart.sources.tables import Source, read_table
from bevmart.storage.scratch import materialize, resolve_output_dir
from bevmart.storage.table import Table

# Smoothing pseudo-count: shrinks customers with few line items towards the overall shares.
PRIOR_LINES = 4


def customer_taste_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    segments: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Cluster customers with k-means on each beverage's share of their units.

    Also writes the `taste_segments` table, with each segment's size and its mean share of every
    beverage bought by any of its customers.
    """
    with limit_task_size(read_table(spark, source, "billing_detail")):
        customers, num_types = _aggregate_beverage_amounts(
            spark, source, F.col("quantity")
        )
        shares = F.transform("bought.amount", lambda units: units / F.col("total"))
        mix = F.struct(F.col("bought.slot").alias("slots"), shares.alias("shares"))
        assignments = _assign_segments(
            customers.withColumn("mix", mix), num_types, segments, seed
        )
        Table(spark, f"{resolve_output_dir(spark, output)}/taste_segments").write(
            _build_segment_profiles(assignments)
        )
    return assignments.select(
        "customer_id", F.col("total").alias("quantity"), "segment"
    )


def customer_age_estimate(
    spark: SparkSession,
    source: Source,
    age_on: date = CALENDAR_END,
    hold_out_every: int = 5,
) -> DataFrame:
    """Estimate each purchasing customer's age by ridge regression on their beverage mix.

    Customers whose id is divisible by `hold_out_every` form a holdout set. They are scored but not
    trained on, so comparing their `known_age` with the estimate gives the out-of-sample error.
    """
    age = completed_years(parse_day_first("birth_date"), F.lit(age_on))
    ages = union_customer_feeds(spark, source).select("customer_id", age.alias("age"))
    ages = ages.where(F.col("age").between(1, MAX_AGE)).groupBy("customer_id")
    with limit_task_size(read_table(spark, source, "billing_detail")):
        customers, num_types = _aggregate_beverage_amounts(spark, source, F.lit(1))
        features_df = materialize(
            customers.join(
                ages.agg(F.min("age").alias("known_age")), "customer_id", "left"
            ).select(
                "customer_id",
                "known_age",
                (F.col("customer_id") % hold_out_every == 0).alias("held_out"),
                _smoothed_shares(num_types).alias("features"),
            )
        )
    train_df = filter_not_null(features_df, "known_age").where(~F.col("held_out"))
    if train_df.isEmpty():
        predictions = features_df.withColumn("prediction", F.lit((1 + MAX_AGE) / 2))
    else:
        predictions = (
            LinearRegression(labelCol="known_age", regParam=0.2)
            .fit(train_df)
            .transform(features_df)
        )
    estimated_age = clamp(F.col("prediction"), 1, MAX_AGE).alias("estimated_age")
    return predictions.select("customer_id", "known_age", "held_out", estimated_age)


def _aggregate_beverage_amounts(
    spark: SparkSession, source: Source, amount: Column
) -> tuple[DataFrame, int]:
    """Return each customer's `total` and `bought` array, and the number of beverage types.

    Each entry holds a type's `slot` and `detail`, the customer's `amount` and the type's overall
    share (`usual`). The array is aggregated lazily, so `limit_task_size` must remain active until
    the result is evaluated.
    """
    grouped_sales = filter_not_null(read_purchases(spark, source), "detail").groupBy(
        "customer_id", "detail"
    )
    amounts = materialize(grouped_sales.agg(F.sum(amount).alias("amount")))
    beverages = amounts.groupBy("detail").agg(F.sum("amount").alias("sold"))
    beverages = materialize(numbered(beverages, ["detail"]))
    num_types, total_sold = beverages.agg(F.count("*"), total("sold")).first()
    entry = F.struct(
        (F.col("position") - 1).alias("slot"),
        "detail",
        "amount",
        (F.col("sold") / total_sold).alias("usual"),
    )
    customers = (
        amounts.join(broadcast_if_few_rows(beverages, num_types), "detail")
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("bought"),
            F.sum("amount").alias("total"),
        )
    )
    return customers, num_types


def _build_segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return each segment's number of `customers` and their `mean_share` of each beverage."""
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("customers"))
    return (
        assignments.select("segment", "total", F.inline("bought"))
        .groupBy("segment", "detail")
        .agg(F.sum(F.col("amount") / F.col("total")).alias("shares"))
        .join(segment_sizes, "segment")
        .withColumn("mean_share", F.col("shares") / F.col("customers"))
        .select("segment", "customers", "detail", "mean_share")
    )


def _smoothed_shares(num_types: int) -> Column:
    """Build a feature vector of prior-smoothed beverage shares and their square roots.

    The prior's contribution is factored out into the last two features, so types that the customer
    never bought stay zero and the vector stays sparse.
    """
    smoothed_total = F.col("total") + PRIOR_LINES

    def compute_sqrt_feature(entry: Column) -> Column:
        prior = PRIOR_LINES * entry.usual
        return F.sqrt((entry.amount + prior) / smoothed_total) - F.sqrt(
            prior / smoothed_total
        )

    indices = F.concat(
        "bought.slot",
        F.transform("bought.slot", lambda slot: slot + num_types),
        F.lit([2 * num_types, 2 * num_types + 1]),
    )
    values = F.concat(
        F.transform("bought.amount", lambda amount: amount / smoothed_total),
        F.transform("bought", compute_sqrt_feature),
        F.array(1 / smoothed_total, F.sqrt(1 / smoothed_total)),
    )
    return _sparse_vector(2 * num_types + 2, indices, values)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column by parsing `VectorUDT` JSON, as Spark has no built-in for it."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *(column.alias(name) for name, column in fields.items())
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
    ).vector


def _assign_segments(mixes: DataFrame, num_types: int, k: int, seed: int) -> DataFrame:
    """Add a 1-based `segment`. Uses fewer than `k` only if there are fewer distinct mixes."""
    if num_types == 0 or k == 1:
        return materialize(mixes.withColumn("segment", F.lit(1)))
    vector = _sparse_vector(num_types, F.col("mix.slots"), F.col("mix.shares"))
    features_df = materialize(mixes.withColumn("features", vector))
    clustered = (
        KMeans(k=k, seed=seed, maxIter=30, tol=1e-3)
        .fit(features_df)
        .transform(features_df)
    )
    cluster_ids = sorted(
        row.prediction for row in clustered.select("prediction").distinct().collect()
    )
    segment = F.array_position(F.lit(cluster_ids), F.col("prediction"))
    if len(cluster_ids) < k:
        # K-means can miss rare mixes. Fill unused segments with the rarest that share a cluster.
        mix_counts = clustered.groupBy("prediction", "mix").count()
        dominant_mixes = mix_counts.groupBy("prediction").agg(
            F.max(F.struct("count", "mix")).mix.alias("mix")
        )
        rare_mixes = first_n_rows(
            mix_counts.join(dominant_mixes, "mix", "left_anti"),
            ["count", "mix"],
            k - len(cluster_ids),
        )
        clustered = clustered.join(
            F.broadcast(rare_mixes.select("mix", "position")), "mix", "left"
        )
        segment = F.coalesce(F.col("position") + len(cluster_ids), segment)
    assignments = clustered.withColumn("segment", segment.cast("int"))
    return materialize(assignments.select("customer_id", "total", "bought", "segment"))
