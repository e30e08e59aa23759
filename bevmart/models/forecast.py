"""Demand forecast per region and beverage type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import CALENDAR_END, year_month
from bevmart.functions.measures import safe_divide, total
from bevmart.operators.aggregates import sum_by
from bevmart.plans.sales import read_dated_bills, aggregate_sales_by_product
from bevmart.sources.tables import Source
from bevmart.storage.scratch import materialize

SERIES_KEYS = ["region", "detail"]
MONTHS = range(1, 13)

# Exponential decay factor: the weight of each historical year relative to the following year.
YEARLY_DECAY = 0.5

# Fraction of annual demand spread uniformly across months, so no month has a zero seasonal share.
UNIFORM_SHARE = 0.05


def monthly_demand_forecast(
    spark: SparkSession, source: Source, year: int = CALENDAR_END.year
) -> DataFrame:
    """Forecast monthly units for `year` from prior years and return them alongside actuals.

    Individual series are too noisy to estimate seasonality, so each beverage's seasonal profile is
    pooled across all regions and years. A series' level is its historical share of all units times
    the previous year's total. Every series with sales in the previous year is forecast.
    """
    bills = read_dated_bills(spark, source).where(F.col("year") <= year)
    sales = aggregate_sales_by_product(spark, source, ["region", "month"], bills)
    monthly_sales = sum_by(sales, [*SERIES_KEYS, "month"], ["quantity"])
    monthly_sales = materialize(monthly_sales.withColumn("year", F.year("month")))
    history = monthly_sales.where(F.col("year") < year).withColumns(
        {
            "demand": F.greatest("quantity", F.lit(0)),
            "weight": F.pow(YEARLY_DECAY, year - F.col("year")),
        }
    )

    def sum_monthly_units(sales_year: int) -> Column:
        return _monthly_totals(F.when(F.col("year") == sales_year, F.col("quantity")))

    actuals = monthly_sales.groupBy(*SERIES_KEYS).agg(
        sum_monthly_units(year).alias("this_year"),
        sum_monthly_units(year - 1).alias("last_year"),
        F.bool_or(F.col("year") == year - 1).alias("active"),
    )
    month_index = F.col("index")
    seasonal_share = F.coalesce(
        safe_divide(F.col("season")[month_index], "season_total"), F.lit(1 / 12)
    )
    forecast = F.zeroifnull("level") * (
        (1 - UNIFORM_SHARE) * seasonal_share + UNIFORM_SHARE / 12
    )
    return (
        actuals.where("active")
        .join(_estimate_levels(history, year), SERIES_KEYS)
        .join(_compute_seasonality(history), "detail")
        .select("*", F.posexplode("this_year").alias("index", "quantity"))
        .select(
            *SERIES_KEYS,
            year_month(F.make_date(F.lit(year), month_index + 1, F.lit(1))).alias(
                "year_month"
            ),
            "quantity",
            F.col("last_year")[month_index].alias("quantity_year_before"),
            forecast.alias("forecast"),
        )
    )


def _monthly_totals(measure: Column) -> Column:
    """Sum `measure` by calendar month into an array ordered from January to December."""
    return F.array(
        *(total(F.when(F.month("month") == month, measure)) for month in MONTHS)
    )


def _compute_seasonality(history: DataFrame) -> DataFrame:
    return history.groupBy("detail").agg(
        _monthly_totals(F.col("demand")).alias("season"),
        F.sum("demand").alias("season_total"),
    )


def _estimate_levels(history: DataFrame, year: int) -> DataFrame:
    yearly_totals = history.groupBy("year").agg(F.sum("demand").alias("all_demand"))
    prior_year_total = (
        yearly_totals.where(F.col("year") == year - 1).select("all_demand").scalar()
    )
    weight = F.col("weight")
    share = safe_divide(
        F.sum(weight * F.col("demand")), F.sum(weight * F.col("all_demand"))
    )
    return (
        sum_by(history, [*SERIES_KEYS, "year", "weight"], ["demand"])
        .join(yearly_totals, "year")
        .groupBy(*SERIES_KEYS)
        .agg(share.alias("share"))
        .select(*SERIES_KEYS, (F.col("share") * prior_year_total).alias("level"))
    )
