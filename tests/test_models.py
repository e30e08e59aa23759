"""Tests that check exact fits against dense linear algebra and predictions on held-out data."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from bevmart.models import recommendations, tastes
from bevmart.models.churn import customer_churn_scores
from bevmart.models.discounts import september_promotion_uplift
from bevmart.models.forecast import monthly_demand_forecast
from bevmart.models.recommendations import product_recommendations
from bevmart.models.sellers import (
    employee_effect_net_of_customers,
    employee_sales_regression,
)
from bevmart.plans.reports import liters_by_beverage_age
from bevmart.sources.tables import read_table, override_tables
from bevmart.storage.table import Table
from tests.support import (
    assert_same_rows,
    to_multiset,
    select,
    collect_tuples,
    write_source,
)


def filter_source_until_2008(spark, source):
    bills_df = read_table(spark, source, "billing").where(F.year("date") <= 2008)
    return override_tables(source, billing=bills_df)


def test_seller_effects_match_ridge_solution(spark, source):
    observations = select(
        source,
        """SELECT DISTINCT billing_id, employee_id, customer_id, ln(units)
        FROM billing JOIN (SELECT billing_id, sum(quantity) AS units FROM billing_detail
                           GROUP BY ALL HAVING units > 0) USING (billing_id)
        WHERE employee_id IS NOT NULL AND customer_id IS NOT NULL""",
    )
    _, sellers, customers, log_units = map(pd.Series, zip(*observations))
    design = np.hstack([pd.get_dummies(sellers), pd.get_dummies(customers)]).astype(
        float
    )
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.lstsq(normal_matrix, design.T @ (log_units - log_units.mean()))[
        0
    ]

    actual = sorted(collect_tuples(employee_effect_net_of_customers(spark, source)))
    assert [row[:2] for row in actual] == sorted(sellers.value_counts().items())
    np.testing.assert_allclose(
        [row[2] for row in actual], np.exp(effects[: len(actual)]), 1e-8
    )


def test_revenue_regression_matches_ordinary_least_squares(spark, source):
    employees = select(
        source,
        """SELECT 1, age, (gender = 'F')::INT,
                  (SELECT coalesce(sum(revenue), 0) FROM priced
                   WHERE employee_id = person.employee_id)::DOUBLE
        FROM (SELECT DISTINCT employee_id, gender, age FROM staff) person
        WHERE gender IN ('F', 'M') AND employee_id IS NOT NULL AND age IS NOT NULL""",
    )
    design = np.array(employees)[:, :3]
    revenue = np.array(employees)[:, 3]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, revenue)
    std_errors = np.sqrt(
        rss / (len(employees) - 3) * np.linalg.pinv(design.T @ design).diagonal()
    )

    terms, *estimates, counts = zip(
        *collect_tuples(employee_sales_regression(spark, source))
    )
    assert terms == ("intercept", "age", "female") and set(counts) == {len(employees)}
    np.testing.assert_allclose(estimates, [coefficients, std_errors], 1e-8)


@pytest.mark.parametrize(
    "people",
    ["F70 F71 M72", "M70 M71 M72 M73", "F70 F70 F70 M80 M80"],
    ids=["too few", "one gender", "age follows gender"],
)
def test_revenue_regression_returns_nulls_for_degenerate_input(spark, tmp_path, people):
    employees = [
        (employee_id, None, None, None, f"19{person[1:]}-01-01", None, person[0])
        for employee_id, person in enumerate(people.split())
    ]
    result = employee_sales_regression(
        spark, write_source(tmp_path, employees=employees)
    )
    assert {row[1:] for row in collect_tuples(result)} == {(None, None, len(employees))}


def test_age_estimates_beat_mean_baseline_without_label_leakage(spark, larger_sample):
    result = tastes.customer_age_estimate(spark, larger_sample)
    pdf = result.toPandas().dropna()
    held_out = pdf[pdf.held_out]
    train = pdf[~pdf.held_out]
    error = np.linalg.norm(held_out.estimated_age - held_out.known_age)
    assert len(held_out) >= 200
    assert error <= 0.7 * np.linalg.norm(train.known_age.mean() - held_out.known_age)

    perturbed_birth_date = F.when(F.col("customer_id") % 5 == 0, "1/1/1920").otherwise(
        F.col("birth_date")
    )
    feeds = {
        name: read_table(spark, larger_sample, name).withColumn(
            "birth_date", perturbed_birth_date
        )
        for name in ("customer_retail", "customer_wholesale")
    }
    perturbed_result = tastes.customer_age_estimate(
        spark, override_tables(larger_sample, **feeds)
    )
    assert_same_rows(
        perturbed_result.drop("known_age"), result.drop("known_age").toArrow()
    )


def test_every_buyer_gets_an_age_estimate(spark, awkward):
    buyers = select(
        awkward,
        """SELECT DISTINCT customer_id,
                  (SELECT min(2009 - year(birth_date)) FROM customers
                   WHERE customer_id = sales.customer_id
                     AND 2009 - year(birth_date) BETWEEN 1 AND 99),
                  customer_id % 5 = 0
        FROM sales WHERE quantity > 0 AND detail IS NOT NULL AND customer_id IS NOT NULL""",
    )
    actual = collect_tuples(tastes.customer_age_estimate(spark, awkward))
    assert to_multiset(row[:3] for row in actual) == to_multiset(buyers)
    assert all(1 <= row[3] <= 99 for row in actual)


@pytest.mark.parametrize("tables", ["larger_sample", "awkward"])
def test_taste_segments_are_compact_and_profiles_match_centroids(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    units = select(
        source,
        """SELECT customer_id, detail, sum(quantity)::BIGINT FROM sales
        WHERE quantity > 0 AND detail IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL""",
    )
    units = pd.DataFrame(units).pivot(index=0, columns=1, values=2).fillna(0)
    actual = tastes.customer_taste_segments(spark, source, tmp_path).toPandas()
    actual = actual.set_index("customer_id").sort_index()
    assert actual.quantity.to_dict() == units.sum(axis=1).to_dict()

    shares = units.div(actual.quantity, axis=0)
    centroids = shares.groupby(actual.segment).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.95
    inertia = distances[range(len(actual)), actual.segment - 1].sum()
    assert inertia <= 0.7 * ((shares - shares.mean()) ** 2).to_numpy().sum()

    profiles_df = Table(spark, tmp_path / "taste_segments").read()
    for segment, customer_count, detail, share in profiles_df.collect():
        assert customer_count == (actual.segment == segment).sum()
        assert share == pytest.approx(centroids.loc[segment, detail])


@pytest.mark.parametrize("mixes", [3, 6])
def test_no_segment_is_empty_when_most_customers_are_identical(spark, tmp_path, mixes):
    tonic_units = [0] * 200 + [1, 2, 3, 4, 900][: mixes - 1]
    source = write_source(
        tmp_path,
        products=[("1", "Cola", None), ("2", "Tonic", None)],
        billing=[(id, None, None, None, id, None) for id in range(len(tonic_units))],
        billing_detail=[
            (id, *line)
            for id, n in enumerate(tonic_units)
            for line in ((1, 5000), (2, n))
        ],
    )
    actual = tastes.customer_taste_segments(spark, source).collect()
    assert {row.segment for row in actual} == set(range(1, mixes + 1))


def test_models_distinguish_sold_beverages_among_many_unsold_products(spark, tmp_path):
    unsold = [(str(100 + i), f"Unsold {i // 2}", None) for i in range(500)]
    source = write_source(
        tmp_path,
        products=unsold
        + [(str(product_id), f"Drink {product_id}", None) for product_id in range(6)],
        billing=[(id, None, None, None, id, None) for id in range(60)],
        billing_detail=[(id, id % 6, 1) for id in range(60)] * 5,
        customer_retail=[
            (id, None, f"1/1/{1989 - id % 6 * 10}", None, None) for id in range(60)
        ],
    )
    segments = tastes.customer_taste_segments(spark, source).collect()
    pairs = {(row.customer_id % 6, row.segment) for row in segments}
    assert len(pairs) == len({row.segment for row in segments}) == 6
    for row in tastes.customer_age_estimate(spark, source).collect():
        assert row.estimated_age == pytest.approx(row.known_age, abs=1)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, larger_sample):
    result = monthly_demand_forecast(spark, larger_sample)
    pdf = result.toPandas()
    naive_error = (pdf.quantity_year_before - pdf.quantity).abs().sum()
    assert (pdf.forecast - pdf.quantity).abs().sum() < 0.9 * naive_error
    train_only_result = monthly_demand_forecast(
        spark, filter_source_until_2008(spark, larger_sample)
    )
    assert_same_rows(
        train_only_result.drop("quantity"), result.drop("quantity").toArrow()
    )


def test_forecast_covers_every_month_of_every_series(spark, awkward):
    monthly_sales = select(
        awkward,
        """SELECT region, detail, year(date), month(date), coalesce(sum(quantity), 0)::BIGINT
        FROM sales WHERE region IS NOT NULL AND detail IS NOT NULL GROUP BY ALL""",
    )
    units = defaultdict(int, {row[:4]: row[4] for row in monthly_sales})
    expected = [
        (
            *series,
            f"2009-{month:02}",
            units[*series, 2009, month],
            units[*series, 2008, month],
        )
        for series in {row[:2] for row in monthly_sales if row[2] == 2008}
        for month in range(1, 13)
    ]
    actual = collect_tuples(monthly_demand_forecast(spark, awkward))
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    assert all(0 <= row[5] < math.inf for row in actual)


def test_churn_scores_meet_auc_and_brier_thresholds_without_leakage(
    spark, larger_sample
):
    result = customer_churn_scores(spark, larger_sample)
    pdf = result.toPandas()
    churned, retained = (
        pdf.churn_probability[pdf.churned == label].to_numpy()
        for label in (True, False)
    )
    assert (churned[:, None] > retained).mean() >= 0.85
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() <= 0.7 * pdf.churned.var(
        ddof=0
    )
    train_only_result = customer_churn_scores(
        spark, filter_source_until_2008(spark, larger_sample)
    )
    assert_same_rows(
        train_only_result.drop("churned"), result.drop("churned").toArrow()
    )


def test_every_existing_customer_gets_a_churn_score(spark, awkward):
    expected = select(
        awkward,
        """SELECT customer_id, count(*) FILTER (year(date) < 2009) AS bills,
                  count(*) FILTER (year(date) = 2009) = 0
        FROM billing WHERE customer_id IS NOT NULL GROUP BY ALL HAVING bills > 0""",
    )
    actual = collect_tuples(customer_churn_scores(spark, awkward))
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)
    assert all(0 <= row[3] <= 1 for row in actual)


def get_customer_baskets(source, year_condition):
    rows = select(
        source,
        f"""SELECT customer_id, list(DISTINCT product_id)
        FROM billed JOIN catalogue USING (product_id)
        WHERE quantity > 0 AND customer_id IS NOT NULL AND year(date) {year_condition} GROUP BY ALL""",
    )
    return {customer: set(products) for customer, products in rows}


def test_recommendations_beat_popularity_baseline(spark, larger_sample):
    train_baskets = get_customer_baskets(larger_sample, "< 2009")
    test_baskets = get_customer_baskets(larger_sample, ">= 2009")
    buyer_counts = to_multiset(
        product for products in train_baskets.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            test_baskets.get(customer, set()).intersection(
                [p for p in popular if p not in purchased][:10]
            )
        )
        for customer, purchased in train_baskets.items()
    )
    actual = product_recommendations(
        spark, filter_source_until_2008(spark, larger_sample)
    ).collect()
    hits = sum(
        row.product_id in test_baskets.get(row.customer_id, ()) for row in actual
    )
    assert hits >= 1.5 * baseline_hits


@pytest.mark.parametrize("blocks", [1, 3])
def test_recommendations_are_complete_ranked_and_exclude_past_purchases(
    spark, source, monkeypatch, blocks
):
    train_baskets = get_customer_baskets(source, "< 2009")
    recs_by_customer = defaultdict(list)
    candidates = set().union(*train_baskets.values())
    monkeypatch.setattr(
        recommendations, "PRODUCTS_PER_BLOCK", math.ceil(len(candidates) / blocks)
    )
    for row in sorted(product_recommendations(spark, source).collect()):
        recs_by_customer[row.customer_id].append(row)
    assert set(recs_by_customer) <= set(train_baskets)
    for customer, purchased in train_baskets.items():
        rows, expected_count = recs_by_customer[customer], min(
            10, len(candidates - purchased)
        )
        assert [row.position for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.product_id for row in rows} & (candidates - purchased))
            == expected_count
        )
        assert all(higher.score >= lower.score for higher, lower in pairwise(rows))


def test_niche_product_can_outrank_many_popular_products(spark, tmp_path):
    niche = [1_000, 1_001, 1_002, 1_003]
    baskets = [range(1_000)] * 12 + [niche] * 8 + [niche[:3]]
    source = write_source(
        tmp_path,
        products=[(str(product), "Cola", None) for product in range(1_004)],
        billing=[
            (id, None, None, "2008-01-01", id, None) for id in range(len(baskets))
        ],
        billing_detail=[
            (id, item, 1) for id, basket in enumerate(baskets) for item in basket
        ],
    )
    top_ranked_df = product_recommendations(spark, source).where(
        "customer_id = 20 AND position = 1"
    )
    assert top_ranked_df.first().product_id == niche[3]


def test_uplift_accounts_for_cannibalization(spark, tmp_path):
    # Synthetic demand: 3,000 single-line bills a month; buyers switch from cola as the energy drink's price falls.
    rng = random.Random(3)
    bills = []
    lines = []
    prices = [(2, "2005-01-01", "1.00")]
    for month_index in range(36):
        day = f"{2007 + month_index // 12}-{month_index % 12 + 1:02}-01"
        price = 2.0 if day == "2009-09-01" else rng.randint(180, 220) / 100
        prices.append((1, day, f"{price:.2f}"))
        for buyer in range(3_000):
            bills.append((len(lines), "North", 1, day, 1, 1))
            lines.append((len(lines), 1 if buyer < 4_000 / price**3 else 2, 1))
    bills += [(-1, "South", 1, "2009-09-02", 1, 1), (-2, "West", 1, "2009-12-02", 1, 1)]
    lines += [(-1, 2, 1), (-2, 1, 1)]
    tables = {
        "billing": bills,
        "billing_detail": lines,
        "products": [("1", "Energy drink", None)],
    }

    source = write_source(tmp_path / "changing", **tables, prices=prices)
    north, south, west = sorted(
        september_promotion_uplift(spark, source, discount=0.05).collect()
    )
    switchers = 500 / 0.95**3 - 500
    assert north.price_elasticity == pytest.approx(-3, abs=0.02)
    assert north.taken_from_others == pytest.approx(switchers, rel=0.1)
    assert north.gross_uplift == pytest.approx(
        (500 + switchers) * 1.9 - 1_000, rel=0.02
    )
    assert (south.baseline_revenue, west.baseline_revenue, west.net_uplift) == (
        0,
        None,
        None,
    )

    constant_price_source = write_source(
        tmp_path / "steady", **tables, prices=prices[:2]
    )
    north = min(september_promotion_uplift(spark, constant_price_source).collect())
    assert (north.price_elasticity, north.cross_elasticity, north.net_uplift) == (
        None,
        None,
        None,
    )


def test_uplift_recovers_true_elasticities_despite_seasonal_pricing(spark, tmp_path):
    # Synthetic demand: elasticities of -2 and 0.25, with both demand and price peaking in September.
    rng = random.Random(6)
    bills = []
    lines = []
    prices = [(2, "2005-01-01", "1.00")]
    for month_index in range(48):
        day = f"{2006 + month_index // 12}-{month_index % 12 + 1:02}-01"
        is_peak = month_index % 12 == 8
        price = rng.randint(200, 300) / 100 + is_peak
        prices.append((1, day, f"{price:.2f}"))
        bills.append((month_index, "North", 1, day, 1, 1))
        lines.append((month_index, 1, int(1e6 * (1 + 3 * is_peak) / price**2)))
        lines.append((month_index, 2, int(1e5 * price**0.25)))
    products = [("1", "Energy drink", None), ("2", "Cola", None)]
    source = write_source(
        tmp_path, billing=bills, billing_detail=lines, prices=prices, products=products
    )

    (north,) = september_promotion_uplift(spark, source, discount=0.2).collect()
    promoted_revenue = lines[88][2] * float(prices[45][2])
    other_revenue = lines[89][2]
    assert (north.baseline_year, north.baseline_revenue) == (
        2009,
        pytest.approx(promoted_revenue),
    )
    assert north.price_elasticity == pytest.approx(-2, abs=1e-3)
    assert north.cross_elasticity == pytest.approx(0.25, abs=0.01)
    assert 0 < north.cross_elasticity_error < 0.01
    assert north.net_uplift == pytest.approx(
        promoted_revenue * 0.25 - other_revenue * (1 - 0.8**0.25), rel=0.01
    )
