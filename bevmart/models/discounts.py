"""Price elasticity and revenue uplift estimates for planned discounts."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bevmart.analytics.promotions import past_promotion_effects
from bevmart.analytics.revenue import SEPTEMBER
from bevmart.functions.dates import month_index
from bevmart.functions.measures import safe_divide, total, has_multiple_values
from bevmart.operators.frames import cast_decimals_to_double, filter_not_null
from bevmart.operators.joins import build_lookup
from bevmart.operators.sizes import limit_task_size
from bevmart.plans.dimensions import load_catalogue
from bevmart.plans.pricing import load_priced_lines
from bevmart.plans.reports import ENERGY_DRINK
from bevmart.sources.tables import Source, read_table
from bevmart.storage.scratch import materialize


class Elasticity(NamedTuple):
    """Percent change per 1% price increase, with its standard error; None if not estimable."""

    value: float | None = None
    error: float | None = None


def price_elasticity_by_beverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the percent change in units per line for a 1% price increase, by beverage type.

    Only within-product price variation is used, so price differences between products do not
    affect the estimate. The elasticity is null if no product was sold at more than one price.
    """
    log_units = F.log("quantity")
    log_price = F.log("price")
    by_product = _load_paid_lines(spark, source).groupBy("product_id")
    moments = by_product.agg(
        F.count("*").alias("lines"),
        F.when(has_multiple_values("price"), F.regr_sxy(log_units, log_price)).alias(
            "sxy"
        ),
        F.when(has_multiple_values("price"), F.regr_sxx(log_units, log_price)).alias(
            "sxx"
        ),
    )
    return (
        moments.join(
            filter_not_null(load_catalogue(spark, source), "detail"), "product_id"
        )
        .groupBy("detail")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("product_id").alias("products"),
            safe_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )


def september_promotion_uplift(
    spark: SparkSession,
    source: Source,
    discount: float = 0.15,
    beverage: str = ENERGY_DRINK,
) -> DataFrame:
    """Estimate each region's revenue uplift from a September discount on one beverage type.

    The baseline is the region's latest September, so the seasonal peak is not attributed to the
    promotion. Historical price changes give the response of the beverage's monthly units
    (`price_elasticity`) and of all other products' monthly revenue (`cross_elasticity`). Both use
    all bills, so they capture substitution and customers who come only for the offer. Interpret
    `net_uplift` alongside its standard error. Estimates are null when the price change or September
    baseline they need is missing.
    """
    _validate_discount(discount)
    region_months = _aggregate_by_region_month(spark, source, beverage)
    monthly_pdf = _pool_by_month(region_months)
    (own_elasticity, own_error), (cross_elasticity, cross_error) = (
        [
            F.lit(value).cast("double")
            for value in _estimate_elasticity(monthly_pdf, outcome)
        ]
        for outcome in ("own_units", "other_volume")
    )

    price_ratio = F.lit(1 - discount)
    own_after = F.col("baseline.own") * price_ratio ** (1 + own_elasticity)
    other_after = F.col("baseline.other") * price_ratio**cross_elasticity
    gross_uplift = own_after - F.col("baseline.own")
    cannibalization = F.col("baseline.other") - other_after
    std_error = -F.log(price_ratio) * F.hypot(
        own_after * own_error, other_after * cross_error
    )
    return _compute_baselines(region_months).select(
        "region",
        F.year("baseline.month").alias("baseline_year"),
        F.col("baseline.own").alias("baseline_revenue"),
        own_elasticity.alias("price_elasticity"),
        own_error.alias("price_elasticity_error"),
        cross_elasticity.alias("cross_elasticity"),
        cross_error.alias("cross_elasticity_error"),
        gross_uplift.alias("gross_uplift"),
        cannibalization.alias("taken_from_others"),
        (gross_uplift - cannibalization).alias("net_uplift"),
        std_error.alias("net_uplift_error"),
    )


def september_uplift_from_trials(
    spark: SparkSession,
    source: Source,
    discount: float = 0.15,
    beverage: str = ENERGY_DRINK,
) -> DataFrame:
    """Estimate each region's revenue uplift from a September discount, using outlet trials.

    List prices vary little and change in all regions at once, so `september_promotion_uplift` is
    imprecise. This fits the gain and loss per discount point to each region's
    `past_promotion_effects`, weighted by trial size, and applies both to its latest September.
    Estimates are null for a region with no September or no trials, and the standard error requires
    at least two trials.
    """
    _validate_discount(discount)
    trials = past_promotion_effects(spark, source).where(F.col("detail") == beverage)
    weight = F.col("trial_outlets")
    discount_depth = F.col("discount")
    gain = F.col("gain_rate")
    loss = F.col("loss_rate")
    weighted_sxx = F.sum(weight * discount_depth**2)

    def fit_slope(rate: Column) -> Column:
        return safe_divide(F.sum(weight * discount_depth * rate), weighted_sxx)

    residual_ss = F.abs(
        F.sum(weight * (gain - loss) ** 2) - fit_slope(gain - loss) ** 2 * weighted_sxx
    )
    coefficients = (
        filter_not_null(trials, "gain_rate", "loss_rate")
        .groupBy("region")
        .agg(
            F.count("*").alias("trials"),
            fit_slope(gain).alias("gain"),
            fit_slope(loss).alias("loss"),
            F.sqrt(safe_divide(residual_ss, (F.count("*") - 1) * weighted_sxx)).alias(
                "error"
            ),
        )
    )
    regions = _compute_baselines(
        _aggregate_by_region_month(spark, source, beverage)
    ).join(coefficients, "region", "left")
    discount_amount = F.col("baseline.own") * discount
    return regions.select(
        "region",
        F.year("baseline.month").alias("baseline_year"),
        F.col("baseline.own").alias("baseline_revenue"),
        F.zeroifnull("trials").alias("trials"),
        (discount_amount * F.col("gain")).alias("gross_uplift"),
        (discount_amount * F.col("loss")).alias("taken_from_others"),
        (discount_amount * (F.col("gain") - F.col("loss"))).alias("net_uplift"),
        (discount_amount * F.col("error")).alias("net_uplift_error"),
    )


def _validate_discount(discount: float) -> None:
    if not 0 <= discount < 1:
        raise ValueError("The discount is a fraction from 0 up to 1")


def _compute_baselines(region_months: DataFrame) -> DataFrame:
    september = F.when(F.month("month") == SEPTEMBER, F.struct("month", "own", "other"))
    return region_months.groupBy("region").agg(F.max(september).alias("baseline"))


def _load_paid_lines(spark: SparkSession, source: Source) -> DataFrame:
    lines = load_priced_lines(spark, source).where(
        (F.col("quantity") > 0) & (F.col("price") > 0)
    )
    return cast_decimals_to_double(lines)


def _aggregate_by_region_month(
    spark: SparkSession, source: Source, beverage: str
) -> DataFrame:
    """Aggregate revenue by region and month for the beverage (`own`) and all `other` products.

    Only region-months with bill lines are included. `other_volume` values the other products at
    their average prices, so it varies only with units sold. Each group's `price` is the weighted
    sum of its products' log prices relative to their averages. The `weight` is constant across
    months, so a shift in product mix is not mistaken for a price change.
    """
    lines = filter_not_null(load_priced_lines(spark, source, "left"), "region")
    paid_units = F.when(
        (F.col("quantity") > 0) & (F.col("price") > 0), F.col("quantity")
    )
    sales = lines.groupBy("region", "month", "product_id", "price").agg(
        F.sum(paid_units).alias("units")
    )
    promoted = load_catalogue(spark, source).where(F.col("detail") == beverage)
    promoted = build_lookup(promoted, "product_id", F.lit(True).alias("promoted"))
    product_window = Window.partitionBy("product_id")
    product_sales = (
        cast_decimals_to_double(sales)
        .groupBy("region", "month", "product_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("price")).alias("paid"),
        )
        .withColumn(
            "weight", F.when(F.col("units") > 0, F.sum("paid").over(product_window))
        )
        .withColumn(
            "volume",
            F.col("units") * F.col("weight") / F.sum("units").over(product_window),
        )
        .withColumn("price", F.col("weight") * F.log(F.col("paid") / F.col("volume")))
        .join(promoted, "product_id", "left")
    )

    def build_sums(group: str, condition: Column) -> list[Column]:
        aliases = {
            name: f"{group}_{name}" for name in ("units", "volume", "price", "weight")
        }
        aliases["paid"] = group
        return [
            total(F.when(condition, F.col(name))).alias(alias)
            for name, alias in aliases.items()
        ]

    own_sums = build_sums("own", F.isnotnull("promoted"))
    other_sums = build_sums("other", F.isnull("promoted"))
    with limit_task_size(read_table(spark, source, "billing_detail")):
        return materialize(
            product_sales.groupBy("region", "month").agg(*own_sums, *other_sums)
        )


def _pool_by_month(region_months: DataFrame) -> pd.DataFrame:
    """Pool regions into one row per month, dropping the possibly incomplete first and last months.

    Sales are normalized by the average sales of the regions that were active in that month.
    """
    outcomes = ("own_units", "other_volume")
    active_df = region_months.where(F.col("own") + F.col("other") > 0)
    region_means = {
        f"usual_{name}": F.avg(name).over(Window.partitionBy("region"))
        for name in outcomes
    }
    by_month = active_df.withColumns(region_means).groupBy(
        month_index("month").alias("number")
    )
    pooled_df = by_month.agg(
        *(
            F.log(safe_divide(F.sum(name), F.sum(f"usual_{name}"))).alias(name)
            for name in outcomes
        ),
        safe_divide(F.sum("own_price"), F.sum("own_weight")).alias("own_price"),
        F.zeroifnull(safe_divide(F.sum("other_price"), F.sum("other_weight"))).alias(
            "other_price"
        ),
    )
    return pooled_df.toArrow().sort_by("number").to_pandas()[1:-1]


def _estimate_elasticity(monthly_pdf: pd.DataFrame, outcome: str) -> Elasticity:
    """Regress `outcome` on own log price, controlling for seasonality, trend and other prices."""
    monthly_pdf = monthly_pdf.dropna(subset=[outcome, "own_price"])
    if monthly_pdf.empty:
        return Elasticity()
    month_dummies = np.eye(12)[monthly_pdf.number % 12]
    controls = np.column_stack(
        [
            month_dummies,
            monthly_pdf.number - monthly_pdf.number.mean(),
            monthly_pdf.other_price,
        ]
    )
    targets = monthly_pdf[["own_price", outcome]].to_numpy()
    coefficients, _, rank, _ = np.linalg.lstsq(controls, targets, rcond=1e-10)
    price_resid, outcome_resid = (targets - controls @ coefficients).T
    sxx = price_resid @ price_resid
    dof = len(monthly_pdf) - rank - 1
    if sxx < 1e-12 or dof < 1:
        return Elasticity()
    slope = price_resid @ outcome_resid / sxx
    std_error = np.linalg.norm(outcome_resid - slope * price_resid) / np.sqrt(dof * sxx)
    return Elasticity(float(slope), float(std_error))
