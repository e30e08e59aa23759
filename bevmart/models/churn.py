"""Customer churn prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.operators.frames import filter_not_null
from bevmart.plans.sales import read_dated_bills
from bevmart.sources.tables import Source
from bevmart.storage.scratch import materialize


def customer_churn_scores(
    spark: SparkSession, source: Source, cutoff: date = date(2009, 1, 1)
) -> DataFrame:
    """Predict the probability that each existing customer buys nothing in the year after `cutoff`.

    A logistic regression is trained on customer snapshots from a year before the cutoff, labeled by
    whether they returned. Bills on or after the cutoff only populate `churned`, for evaluation.
    """
    scoring_date = F.lit(cutoff)
    training_date = F.add_months(F.lit(cutoff), -12)
    snapshots = materialize(
        filter_not_null(read_dated_bills(spark, source), "customer_id")
        .groupBy("customer_id")
        .agg(
            _customer_snapshot_at(training_date).alias("earlier"),
            _customer_snapshot_at(scoring_date).alias("current"),
        )
    )
    training_df, scoring_df = (
        _with_features(snapshots, name) for name in ("earlier", "current")
    )
    n_customers, n_churned = training_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < n_churned < n_customers:
        labeled_df = training_df.withColumn("label", F.col("churned").cast("int"))
        scoring_df = (
            LogisticRegression(regParam=0.002, maxIter=30)
            .fit(labeled_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((n_churned + 1) / (n_customers + 2))
    return scoring_df.select(
        "customer_id", "bills_before", "churned", probability.alias("churn_probability")
    )


def _customer_snapshot_at(as_of_date: Column) -> Column:
    """Aggregate a customer's bills before `as_of_date` and flag churn in the following year."""
    days_ago = F.datediff(as_of_date, "day")
    prior_bill_age = F.when(days_ago > 0, days_ago)
    in_label_window = (days_ago <= 0) & (F.col("day") < F.add_months(as_of_date, 12))
    return F.struct(
        F.count(prior_bill_age).alias("bills_before"),
        F.count_if(prior_bill_age <= 365).alias("last_year"),
        F.count_if(prior_bill_age <= 91).alias("last_quarter"),
        F.min(prior_bill_age).alias("recency"),
        F.max(prior_bill_age).alias("tenure"),
        (F.count_if(in_label_window) == 0).alias("churned"),
    )


def _with_features(snapshots: DataFrame, snapshot_col: str) -> DataFrame:
    bill_count = F.col("bills_before")
    recency = F.col("recency")
    tenure = F.col("tenure")
    # Expected number of bills since the last one, at the customer's historical purchase rate.
    missed_bills = bill_count / (tenure - recency + 180) * recency
    features = F.array(
        F.log(bill_count),
        F.log1p("last_year"),
        F.log1p("last_quarter"),
        F.sqrt(recency),
        F.log(tenure),
        F.log1p(missed_bills),
    )
    existing_customers = snapshots.select("customer_id", f"{snapshot_col}.*").where(
        bill_count > 0
    )
    return existing_customers.withColumn("features", array_to_vector(features))
