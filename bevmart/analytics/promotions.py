"""Revenue impact of promotion trials at partner outlets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bevmart.functions.dates import month_start, year_month
from bevmart.functions.measures import safe_divide, total, has_multiple_values
from bevmart.operators.frames import (
    cast_decimals_to_double,
    filter_not_null,
    union_by_name,
)
from bevmart.operators.sizes import broadcast_if_small, limit_task_size
from bevmart.plans.dimensions import load_catalogue
from bevmart.sources.tables import Source, read_table
from bevmart.storage.scratch import materialize

_MARKET_KEYS = ["region", "month"]
_PROMOTION_KEYS = [*_MARKET_KEYS, "detail", "discount"]


def past_promotion_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each promotion's revenue uplift and its cannibalization of other beverages.

    Trial outlets ran this promotion and no other in its month or the previous one; control outlets
    ran none. Expected revenue assumes the trial outlets would otherwise have grown at the same rate
    as their region's controls. Only outlets with sales in both months are included. `gain_rate` and
    `loss_rate` are both relative to the promoted beverage's expected revenue, so their difference
    is the net effect.
    """
    promotions = read_table(spark, source, "promotions").withColumn(
        "month", month_start("month")
    )
    arm_totals = _aggregate_arm_totals(spark, source, promotions)
    outlet_count = F.sum("outlets")

    is_promoted = F.col("sold") == F.col("detail")
    trials = (
        filter_not_null(arm_totals, "detail")
        .groupBy(*_PROMOTION_KEYS)
        .agg(
            outlet_count.alias("trial_outlets"),
            *_sum_by_period("trial_own", is_promoted),
            *_sum_by_period("trial_all"),
        )
    )
    controls = arm_totals.where(F.isnull("detail"))
    market_controls = controls.groupBy(*_MARKET_KEYS)
    market_controls = market_controls.agg(
        outlet_count.alias("control_outlets"), *_sum_by_period("control_all")
    )
    beverage_controls = controls.groupBy(
        *_MARKET_KEYS, F.col("sold").alias("detail")
    ).agg(*_sum_by_period("control_own"))

    def promoted_revenue(arm: str, period: str) -> Column:
        return F.zeroifnull(f"{arm}_own_{period}")

    def other_revenue(arm: str, period: str) -> Column:
        return F.zeroifnull(f"{arm}_all_{period}") - promoted_revenue(arm, period)

    def expected_revenue(revenue_fn) -> Column:
        return revenue_fn("trial", "before") * safe_divide(
            revenue_fn("control", "during"), revenue_fn("control", "before")
        )

    effects = cast_decimals_to_double(
        filter_not_null(promotions.select(*_PROMOTION_KEYS), *_PROMOTION_KEYS)
        .distinct()
        .join(trials, _PROMOTION_KEYS, "left")
        .join(market_controls, _MARKET_KEYS, "left")
        .join(beverage_controls, [*_MARKET_KEYS, "detail"], "left")
        .select(
            "region",
            "detail",
            year_month("month").alias("year_month"),
            "discount",
            F.zeroifnull("trial_outlets").alias("trial_outlets"),
            F.zeroifnull("control_outlets").alias("control_outlets"),
            promoted_revenue("trial", "during").alias("revenue"),
            expected_revenue(promoted_revenue).alias("expected_revenue"),
            other_revenue("trial", "during").alias("other_revenue"),
            expected_revenue(other_revenue).alias("expected_other_revenue"),
        )
    )
    gain = F.col("revenue") - F.col("expected_revenue")
    loss = F.col("expected_other_revenue") - F.col("other_revenue")
    return effects.withColumns(
        {
            "gain_rate": safe_divide(gain, "expected_revenue"),
            "loss_rate": safe_divide(loss, "expected_revenue"),
        }
    )


def _aggregate_arm_totals(
    spark: SparkSession, source: Source, promotions: DataFrame
) -> DataFrame:
    """Return each arm's `outlets` count, plus `before` and `during` revenue per beverage `sold`.

    An arm is either a promotion's trial outlets or, when `detail` is null, a market's controls.
    Outlets are assigned to arms before aggregating, so the number of groups does not grow with the
    number of outlets.
    """
    raw_sales = read_table(spark, source, "outlet_sales")
    outlet_sales = filter_not_null(raw_sales, "outlet_id", "amount")
    beverages = filter_not_null(
        load_catalogue(spark, source), "detail"
    ).withColumnRenamed("detail", "sold")
    beverages = broadcast_if_small(beverages)
    with limit_task_size(raw_sales):
        matched_sales = outlet_sales.join(beverages, "product_id", "left_semi")
        panel = materialize(_build_outlet_panel(matched_sales, promotions))
        outlet_counts = panel.groupBy(*_PROMOTION_KEYS).agg(
            F.count("*").alias("outlets")
        )
        amounts = (
            _join_panel_reports(outlet_sales, panel)
            .join(beverages, "product_id")
            .groupBy(*_PROMOTION_KEYS, "sold")
            .agg(
                F.sum(F.when(F.col("months_back") == 1, F.col("amount"))).alias(
                    "before"
                ),
                F.sum(F.when(F.col("months_back") == 0, F.col("amount"))).alias(
                    "during"
                ),
            )
        )
        return materialize(union_by_name([outlet_counts, amounts]))


def _build_outlet_panel(outlet_sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Build one row per trial or control outlet with sales in both a month and the previous one."""
    outlet_months = outlet_sales.select(
        "outlet_id", "region", month_start("month").alias("month")
    ).distinct()
    # Force a sort-merge join: promotions compress so well that Spark's file-based size estimate
    # would lead it to broadcast millions of rows.
    arms = _assign_arms(promotions).hint("merge")
    offer = F.col("offer")
    is_trial = (offer.region == F.col("region")) & (offer.month == F.col("month"))
    return (
        _duplicate_into_next_month(outlet_months)
        .groupBy("outlet_id", *_MARKET_KEYS)
        .agg(has_multiple_values("months_back").alias("in_both"))
        .where("in_both")
        .join(arms, ["outlet_id", "month"], "left")
        .where(F.isnull("ran_any") | (is_trial & F.isnotnull(offer.detail)))
        .select("outlet_id", *_MARKET_KEYS, "offer.detail", "offer.discount")
    )


def _join_panel_reports(outlet_sales: DataFrame, panel: DataFrame) -> DataFrame:
    """Join each panel row to its outlet's deduplicated sales for `months_back` 0 and 1."""
    panel_periods = panel.withColumn("months_back", F.explode(F.lit([0, 1])))
    panel_periods = panel_periods.withColumn(
        "sold_in", F.add_months("month", -F.col("months_back"))
    )
    distinct_sales = (
        outlet_sales.distinct()
        .withColumn("sold_in", month_start("month"))
        .drop("month")
    )
    return distinct_sales.join(panel_periods, ["outlet_id", "region", "sold_in"])


def _assign_arms(promotions: DataFrame) -> DataFrame:
    """Flag outlet-months with a promotion that month or the previous one; set `offer` if unique."""
    recent_offers = _duplicate_into_next_month(
        promotions.withColumn("offer", F.struct(*_PROMOTION_KEYS))
    )
    unique_offer = F.when(~has_multiple_values("offer"), F.min("offer"))
    return recent_offers.groupBy("outlet_id", "month").agg(
        unique_offer.alias("offer"), F.lit(1).alias("ran_any")
    )


def _duplicate_into_next_month(df: DataFrame) -> DataFrame:
    exploded = df.withColumn("months_back", F.explode(F.lit([0, 1])))
    return exploded.withColumn("month", F.add_months("month", F.col("months_back")))


def _sum_by_period(prefix: str, condition: Column | bool = True) -> list[Column]:
    amounts = {
        period: F.when(F.lit(condition), F.col(period))
        for period in ("before", "during")
    }
    return [
        total(amount).alias(f"{prefix}_{period}") for period, amount in amounts.items()
    ]
