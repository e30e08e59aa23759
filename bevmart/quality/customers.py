"""Deduplication, fuzzy matching and entity resolution for customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import parse_day_first
from bevmart.functions.measures import has_multiple_values
from bevmart.functions.text import normalize
from bevmart.operators.components import connected_components
from bevmart.operators.frames import filter_not_null
from bevmart.operators.joins import build_lookup
from bevmart.operators.similarity import find_similar_records
from bevmart.plans.dimensions import union_customer_feeds
from bevmart.sources.tables import Source


def customer_master(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the customer feeds to one row per id, so that joins to sales do not fan out.

    Rows with a parseable birth date are preferred, then rows from the wholesale feed. Remaining
    ties are broken by birth date, name and location, ascending with nulls last.
    """
    sort_key = F.struct(
        F.isnull("birth_date"),
        F.col("customer_type") != "Wholesale",
        "birth_date",
        F.isnull("full_name"),
        "full_name",
        F.isnull("location_id"),
        "location_id",
        "customer_type",
    )
    master_columns = (
        "row.customer_type",
        "row.full_name",
        "row.birth_date",
        "row.location_id",
    )
    return (
        _read_customers_with_id(spark, source)
        .groupBy("customer_id")
        .agg(
            F.min(sort_key).alias("row"),
            F.count("*").alias("source_rows"),
            has_multiple_values("customer_type").alias("in_both_feeds"),
        )
        .select("customer_id", *master_columns, "source_rows", "in_both_feeds")
    )


def customer_near_matches(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Find id pairs with the same birth date and location, and names within `max_edits` edits."""
    customers = _read_customers_with_id(spark, source).where(F.col("location_id") != "")
    customers = customers.withColumn("name", normalize("full_name"))
    pairs = find_similar_records(
        customers, "customer_id", ["birth_date", "location_id"], "name", max_edits
    )
    min_distances = pairs.groupBy("id_a", "id_b").agg(F.min("edits"))
    return min_distances.toDF("customer_id_a", "customer_id_b", "edits")


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customer ids that are transitively linked by email, or by name and birth date.

    `cluster_id` is the smallest customer id in the cluster.
    """
    customers = _read_customers_with_id(spark, source)
    name_and_birth_date = F.concat(
        F.col("birth_date").cast("string"), normalize("full_name")
    )
    match_keys = customers.select(
        "customer_id",
        F.posexplode(F.array(normalize("email"), name_and_birth_date)).alias(
            "kind", "trait"
        ),
    )
    # Link each id to the smallest id with the same match key to avoid generating all pairs.
    min_ids = build_lookup(
        match_keys, ["kind", "trait"], F.min("customer_id").alias("first")
    )
    edges = match_keys.join(min_ids, ["kind", "trait"]).select("customer_id", "first")
    components = connected_components(edges).toDF("customer_id", "cluster_id")

    member_counts = build_lookup(
        components, "cluster_id", F.count("*").alias("members")
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
        .join(member_counts, "cluster_id", "left")
        .select(
            "customer_id",
            "cluster_id",
            (F.zeroifnull("members") + 1).alias("cluster_size"),
        )
    )


def _read_customers_with_id(spark: SparkSession, source: Source) -> DataFrame:
    """Read the customer rows with a non-null id and parse `birth_date` as a date."""
    customers = filter_not_null(union_customer_feeds(spark, source), "customer_id")
    return customers.withColumn("birth_date", parse_day_first("birth_date"))
