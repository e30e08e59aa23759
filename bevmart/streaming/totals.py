"""Streaming totals and rankings, updated incrementally as bills arrive or change."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import truncate_to_day, month_start, week_start, year_month
from bevmart.operators.aggregates import sum_by, top_n_per_group
from bevmart.operators.frames import (
    cast_decimals_to_double,
    filter_not_null,
    union_by_name,
)
from bevmart.operators.joins import semi_join
from bevmart.operators.sizes import prefilter_by_join_key
from bevmart.plans.corrections import apply_changes, latest_changes, new_headers
from bevmart.plans.dimensions import load_catalogue
from bevmart.plans.pricing import load_priced_lines
from bevmart.plans.reports import ENERGY_DRINK, filter_lines_by_beverage
from bevmart.plans.sales import (
    convert_to_liters,
    aggregate_sales_by_bill,
    aggregate_sales_by_product,
)
from bevmart.sources.schemas import SCHEMAS
from bevmart.sources.tables import Source, read_table, read_tables, override_tables
from bevmart.storage.scratch import materialize
from bevmart.storage.table import partition_by_id_range, partition_by_year
from bevmart.streaming.runner import TriggerConfig, StreamJob


def stream_daily_customer_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain units and liters sold per day and customer, with no cutoff for late bills.

    Each micro-batch appends partial aggregates, so a late bill adds only one row. Rows with the
    same key are summed on read and during compaction.
    """
    keys = ["date", "customer_id"]
    measures = ["quantity", "cm3_sold"]
    job = StreamJob(spark, "stream_daily_customer_sales", output, pace)
    schema = "date date, customer_id bigint, quantity bigint, cm3_sold double"
    sum_measures = partial(sum_by, keys=keys, measures=measures)
    totals = job.table("totals", schema, combine=sum_measures)

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        bills = filter_not_null(batch, *keys).withColumn(
            "date", truncate_to_day("date")
        )
        sales = aggregate_sales_by_bill(
            spark, _prune_source_to_batch(spark, source, "billing_detail", bills), bills
        )
        totals.append(sum_measures(sales), batch_tag)

    job.run(job.arrivals(source, "billing"), process_batch)
    return convert_to_liters(totals.read())


def stream_beverage_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    beverage: str = ENERGY_DRINK,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a beverage's monthly revenue, using point-in-time prices, as bill lines arrive."""
    measures = ["lines", "unpriced_lines", "revenue"]
    job = StreamJob(spark, "stream_beverage_revenue", output, pace, beverage=beverage)
    schema = "month date, lines bigint, unpriced_lines bigint, revenue decimal(38,2)"
    totals = job.table("totals", schema)

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        lines = filter_lines_by_beverage(batch, load_catalogue(spark, source), beverage)
        priced_lines = load_priced_lines(
            spark,
            _prune_source_to_batch(spark, source, "billing", lines),
            "left",
            lines,
        )
        increments = priced_lines.withColumns(
            {"lines": F.lit(1), "unpriced_lines": F.isnull("price").cast("int")}
        )
        totals.write(
            sum_by(union_by_name([totals.read(), increments]), ["month"], measures),
            batch_tag,
        )

    job.run(job.arrivals(source, "billing_detail"), process_batch)
    return cast_decimals_to_double(
        totals.read().select(year_month("month").alias("year_month"), *measures)
    )


def stream_top_products_by_region(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    count: int = 5,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each region's top products over four-week sliding windows that start on Mondays.

    A late bill can move any product into the ranking, so weekly units are stored for all
    products. The windows affected by a micro-batch are re-ranked from that state.
    """
    job = StreamJob(spark, "stream_top_products_by_region", output, pace, count=count)
    units_schema = "product_id bigint, quantity bigint"
    weekly_units = job.table(
        "weekly_units",
        f"week date, region string, {units_schema}",
        partition_by_year("week"),
    )
    schema = f"window_start date, region string, position int, {units_schema}"
    rankings = job.table("rankings", schema, partition_by_year("window_start"))
    window_keys = ["window_start", "region"]
    window_starts = F.explode(
        F.array(*(F.date_sub("week", 7 * weeks_back) for weeks_back in range(4)))
    )

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        bills = filter_not_null(batch, "region", "date").withColumn(
            "week", week_start("date")
        )
        pruned_source = _prune_source_to_batch(spark, source, "billing_detail", bills)
        sales = aggregate_sales_by_product(
            spark, pruned_source, ["week", "region"], bills
        )
        years = rankings.partitioning.values_in(
            bills.withColumn("window_start", window_starts)
        )
        merged = union_by_name([weekly_units.read(years), sales])
        weekly_units.rewrite(
            years,
            sum_by(merged, ["week", "region", "product_id"], ["quantity"]),
            batch_tag,
        )

        weekly_sales = weekly_units.read(years | {str(int(year) + 1) for year in years})
        windowed = weekly_sales.withColumn("window_start", window_starts)
        windowed = windowed.where(rankings.partitioning.value.isin(years))
        totals = sum_by(windowed, [*window_keys, "product_id"], ["quantity"])
        top_products = top_n_per_group(
            totals, window_keys, [F.desc("quantity"), F.asc("product_id")], count
        )
        rankings.rewrite(
            years,
            top_products.select(*window_keys, "position", "product_id", "quantity"),
            batch_tag,
        )

    job.run(job.arrivals(source, "billing"), process_batch)
    return rankings.read()


def stream_region_totals_with_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain bill counts and units per region and month under CDC inserts, updates and deletes.

    Each micro-batch retracts its bills' previous contributions and adds their new ones. Processed
    changes are stored, including tombstones, so an out-of-order change never overrides a newer one.
    """
    keys = ["region", "month"]
    measures = ["bills", "quantity"]
    bills, lines = read_tables(spark, source, "billing", "billing_detail")
    job = StreamJob(spark, "stream_region_totals_with_changes", output, pace)
    totals = job.table(
        "totals", "region string, month date, bills bigint, quantity bigint"
    )
    id_partitioning = partition_by_id_range("billing_id")
    units_per_bill = job.table(
        "units_per_bill", "billing_id bigint, quantity bigint", id_partitioning
    )
    change_log = job.table("changes_seen", SCHEMAS["billing_changes"], id_partitioning)

    def compute_deltas(signed_headers: DataFrame, bill_units: DataFrame) -> DataFrame:
        return signed_headers.join(bill_units, "billing_id", "left").withColumns(
            {
                "month": month_start("date"),
                "quantity": F.col("bills") * F.col("quantity"),
            }
        )

    def process_batch(batch: DataFrame, batch_tag: str) -> None:
        batch_changes = materialize(latest_changes(batch))
        affected_partitions = id_partitioning.values_in(batch_changes)
        # The prefilter may keep bills that are not in the batch; their deltas cancel out.
        prior_changes, base_bills, bill_units = (
            prefilter_by_join_key(df, batch_changes, "billing_id")
            for df in (
                change_log.read(affected_partitions),
                bills,
                units_per_bill.read(affected_partitions),
            )
        )
        base_bills = semi_join(base_bills, batch_changes, "billing_id")
        before = apply_changes(base_bills, latest_changes(prior_changes)).withColumn(
            "bills", F.lit(-1)
        )
        after = new_headers(
            latest_changes(union_by_name([prior_changes, batch_changes]))
        ).withColumn("bills", F.lit(1))
        deltas = compute_deltas(union_by_name([before, after]), bill_units)
        updated_totals = sum_by(union_by_name([totals.read(), deltas]), keys, measures)
        # Write the totals first: a retried batch must still see the change log in its prior state.
        totals.write(updated_totals.where(F.col("bills") > 0), batch_tag)
        change_log.append(batch_changes, batch_tag)

    if not totals.exists():
        units_per_bill.write(sum_by(lines, ["billing_id"], ["quantity"]))
        initial_deltas = compute_deltas(
            bills.withColumn("bills", F.lit(1)), units_per_bill.read()
        )
        totals.write(sum_by(initial_deltas, keys, measures))
    job.run(job.arrivals(source, "billing_changes"), process_batch)
    return totals.read().select(
        "region", year_month("month").alias("year_month"), *measures
    )


def _prune_source_to_batch(
    spark: SparkSession, source: Source, table_name: str, batch: DataFrame
) -> Source:
    """Return the source with one large table prefiltered to bills that may match the batch."""
    pruned_df = prefilter_by_join_key(
        read_table(spark, source, table_name), batch, "billing_id"
    )
    return override_tables(source, **{table_name: pruned_df})
