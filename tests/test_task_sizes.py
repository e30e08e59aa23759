"""Tests that jobs over many narrow rows scale by task count rather than task size."""

import pytest

from bevmart.definitions import get_sql_definition
from bevmart.jobs import JOBS
from bevmart.operators import sizes
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    run_sql,
    stages_run,
    collect_tuples,
    write_source,
)

ROWS, ROWS_PER_TASK = 6_000, 500


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Synthetic sales data with `ROWS` bill lines and `ROWS` outlet sales records."""
    months = [f"2008-{month:02d}-01" for month in range(1, 11)]
    return write_source(
        tmp_path_factory.mktemp("shop"),
        billing=[(n, "North", 1, months[n % 10], n % 97, 1) for n in range(1_000)],
        billing_detail=[(n // 6, n * n % 59 % 30, 1 + n % 7) for n in range(ROWS)],
        products=[
            (str(n), ("Energy drink", "Cola", "Tonic")[n % 3], None) for n in range(30)
        ],
        prices=[(n, "2000-01-01", "1.50") for n in range(30)],
        customer_retail=[
            (n, None, f"1/1/{1940 + n % 50}", None, None) for n in range(97)
        ],
        promotions=[
            (n, "North", "Energy drink", months[n + 3], "0.20") for n in range(4)
        ],
        outlet_sales=[
            (n // 300, "North", months[n // 30 % 10], n % 30, 1, f"{1 + n % 11}.00")
            for n in range(ROWS)
        ],
    )


@pytest.fixture(scope="module")
def kiosks(tmp_path_factory) -> str:
    """Synthetic sales data with many outlets, each reporting one product per month."""
    months = [f"2008-{month:02d}-01" for month in range(1, 6)]
    return write_source(
        tmp_path_factory.mktemp("kiosks"),
        products=[("0", "Energy drink", None), ("1", "Cola", None)],
        promotions=[(n, "North", "Cola", months[n % 5], "0.20") for n in range(300)],
        outlet_sales=[
            (n // 5, "North", months[n % 5], n // 5 % 2, 1, f"{1 + n % 11}.00")
            for n in range(ROWS)
        ],
    )


@pytest.fixture(scope="module")
def passers_by(tmp_path_factory) -> str:
    """Synthetic sales data in which each bill has one line and a distinct customer."""
    return write_source(
        tmp_path_factory.mktemp("passers_by"),
        billing=[(n, "North", 1, "2008-01-01", n, 1) for n in range(ROWS)],
        billing_detail=[(n, n % 6, 1 + n % 7) for n in range(ROWS)],
        products=[(str(n), f"Flavour {n}", None) for n in range(6)],
        customer_retail=[
            (n, None, f"1/1/{1940 + n % 6 * 9}", None, None) for n in range(97)
        ],
    )


@pytest.fixture
def in_small_tasks(spark, shop, configure, many_partitions, monkeypatch):
    """Return a function that runs a job with too few shuffle partitions and checks task sizes."""

    def run_job(name: str, source: str = shop):
        configure({"spark.sql.shuffle.partitions": "2"})
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(sizes, "ROWS_PER_TASK", ROWS_PER_TASK)
        with stages_run(spark) as stages:
            result = JOBS[name](spark, source).toArrow()
        max_avg_task_rows = max(
            stage.shuffleReadRecords() / stage.numTasks() for stage in stages
        )
        assert max_avg_task_rows <= 3 * ROWS_PER_TASK
        return result

    return run_job


def test_session_conf_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(SimulatedCrash), sizes.limit_task_size(
        spark.range(20 * sizes.ROWS_PER_TASK)
    ):
        assert spark.conf.getAll != original_conf
        raise SimulatedCrash
    assert spark.conf.getAll == original_conf


def test_uplift_from_trials(spark, shop, in_small_tasks):
    expected = JOBS["september_uplift_from_trials"](spark, shop).toArrow()
    assert_same_rows(in_small_tasks("september_uplift_from_trials"), expected)


def test_promotion_effects(shop, in_small_tasks):
    expected = run_sql(shop, get_sql_definition(JOBS["past_promotion_effects"]))
    assert_same_rows(in_small_tasks("past_promotion_effects"), expected)


def test_promotion_effects_limit_task_size_with_many_outlets(kiosks, in_small_tasks):
    expected = run_sql(kiosks, get_sql_definition(JOBS["past_promotion_effects"]))
    assert_same_rows(in_small_tasks("past_promotion_effects", kiosks), expected)


def test_recommendations(spark, shop, in_small_tasks):
    expected = JOBS["product_recommendations"](spark, shop).toArrow()
    assert_same_rows(in_small_tasks("product_recommendations"), expected)


def test_age_estimates(spark, shop, in_small_tasks):
    expected = JOBS["customer_age_estimate"](spark, shop).toArrow()
    assert_same_rows(in_small_tasks("customer_age_estimate"), expected)


def test_taste_segments(spark, shop, in_small_tasks):
    expected = JOBS["customer_taste_segments"](spark, shop).toArrow()
    actual = in_small_tasks("customer_taste_segments")
    assert_same_rows(actual.drop_columns("segment"), expected.drop_columns("segment"))
    assert set(actual["segment"].to_pylist()) == {1, 2, 3, 4, 5, 6}


def test_taste_segments_limit_task_size_with_many_customers(passers_by, in_small_tasks):
    actual = sorted(
        collect_tuples(in_small_tasks("customer_taste_segments", passers_by))
    )
    assert [row[:2] for row in actual] == [(n, 1 + n % 7) for n in range(ROWS)]
    segments = [segment for _, _, segment in actual]
    assert sorted(segments[:6]) == [1, 2, 3, 4, 5, 6]
    assert segments == segments[:6] * (ROWS // 6)


def test_age_estimates_limit_task_size_with_many_customers(
    spark, passers_by, in_small_tasks
):
    expected = JOBS["customer_age_estimate"](spark, passers_by).toArrow()
    assert_same_rows(in_small_tasks("customer_age_estimate", passers_by), expected)
