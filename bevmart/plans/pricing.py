"""The two methods for pricing a bill line.

*All prices* joins a line to every row of its product's price history, regardless of date. The
mart's classic revenue figures are defined this way, and overstate revenue by a factor of roughly
the number of prices a product has had. *Effective price* prices a line once, using the latest price
dated at or before the sale; all later analyses use this method.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.functions.measures import multiply_by_quantity
from bevmart.operators.frames import cast_decimals_to_double, filter_not_null
from bevmart.operators.joins import as_of_join, join_dimension, build_lookup
from bevmart.operators.sizes import broadcast_if_small
from bevmart.plans.sales import add_date_periods
from bevmart.sources.tables import Source, read_table, read_tables


def join_all_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Join each line to every price row of its product, adding `date_price` and `price`."""
    price_history = broadcast_if_small(prices).withColumnRenamed("date", "date_price")
    return join_dimension(lines, price_history, "product_id")


def aggregate_prices(prices: DataFrame) -> DataFrame:
    """Return the count (`price_rows`) and sum (`price_sum`) of each product's prices.

    Quantity times `price_sum` gives the revenue across all prices without a join fan-out.
    """
    return build_lookup(
        prices,
        "product_id",
        F.count("*").alias("price_rows"),
        F.sum("price").alias("price_sum"),
    )


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Return one `price` per product and `date_price`, keeping the highest."""
    valid_prices = filter_not_null(
        prices, "product_id", "date", "price"
    ).withColumnRenamed("date", "date_price")
    return valid_prices.groupBy("product_id", "date_price").agg(
        F.max("price").alias("price")
    )


def with_effective_price(
    lines: DataFrame, prices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `date_price`, `price` and `revenue` as of `date`; `how="left"` keeps unpriced lines."""
    priced_lines = as_of_join(
        lines, deduplicate_prices(prices), "product_id", "date", "date_price", how
    )
    return priced_lines.withColumn("revenue", multiply_by_quantity("price"))


def load_priced_lines(
    spark: SparkSession,
    source: Source,
    how: str = "inner",
    lines: DataFrame | None = None,
) -> DataFrame:
    """Load the lines that have a header, with their effective price and date period columns.

    Pass `lines` to override the source's lines, for example to filter them before the shuffle.
    """
    bills, prices = read_tables(spark, source, "billing", "prices")
    lines = read_table(spark, source, "billing_detail") if lines is None else lines
    return add_date_periods(
        with_effective_price(join_dimension(bills, lines, "billing_id"), prices, how)
    )


def price_validity_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's price history as contiguous [`valid_from`, `valid_to`) periods.

    An unchanged price does not start a new period, and the last period has a null `valid_to`.
    """
    product_window = Window.partitionBy("product_id").orderBy("date_price")
    price_changes = (
        deduplicate_prices(read_table(spark, source, "prices"))
        .withColumn("previous_price", F.lag("price").over(product_window))
        .where(~F.col("price").eqNullSafe(F.col("previous_price")))
    )
    return cast_decimals_to_double(
        price_changes.select(
            "product_id",
            F.col("date_price").alias("valid_from"),
            F.lead("date_price").over(product_window).alias("valid_to"),
            "price",
            "previous_price",
        )
    )
