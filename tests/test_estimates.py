"""Test sketch error bounds and compare models with reference fits or a baseline forecast."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from orderlens.frames import create_small_df
from orderlens.operators import clustering, models, sketches
from orderlens.queries import estimates
from orderlens.queries.definitions import prepend_ctes
from orderlens.queries.inputs import load_marketplace
from tests.comparing import connect_duckdb, rows
from tests.shop import make_clean_shop


@pytest.fixture(params=["usual", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return f"{data_root}/sf0.01" if request.param == "usual" else awkward_dir


def exact(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_ctes(query)).fetchall()


def near(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_approx_active_buyers(spark, data_dir):
    expected_rows = exact(
        data_dir,
        """-- uses: placed_orders
        SELECT today, count(*) FILTER (day = today), count(DISTINCT buyer) FILTER (day = today),
               count(DISTINCT buyer) FILTER (today - day < 30), count(DISTINCT buyer)
        FROM (SELECT DISTINCT day AS today FROM placed_orders) JOIN placed_orders ON today - day BETWEEN 0 AND 89
        GROUP BY today ORDER BY today""",
    )
    for actual, expected in zip(
        rows(estimates.approx_active_buyers(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(map(near, actual[2:], expected[2:]))


def test_approx_active_buyers_at_high_cardinality(spark):
    orders = spark.range(600_000).selectExpr(
        "string(id) AS customer_key",
        "make_timestamp_ntz(2018, 1, 1 + int(id % 20), 0, 0, 0) AS order_purchase_timestamp",
    )
    for day, _, daily_buyers, weekly_buyers in rows(
        sketches.approx_active_buyers(orders, windows=(1, 7))
    ):
        assert near(daily_buyers, 30_000) and near(
            weekly_buyers, 30_000 * min(day.day, 7)
        )


def test_approx_delivery_percentiles(spark, data_dir):
    durations = dict(
        exact(
            data_dir,
            """-- uses: placed_orders
            SELECT customer_state, list_sort(list(epoch(delivered - purchased) / 86400)) FROM placed_orders
            WHERE status = 'delivered' AND delivered - purchased NOTNULL GROUP BY ALL""",
        )
    )
    actual = rows(estimates.approx_delivery_percentiles(spark, data_dir))
    assert {state: count for state, count, *_ in actual} == {
        state: len(days) for state, days in durations.items()
    }
    for state, count, *percentiles in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count), count)
            assert (
                durations[state][min_rank - 1]
                <= estimate
                <= durations[state][max_rank - 1]
            )


def test_approx_column_cardinality(spark, data_dir):
    expected_rows = exact(
        data_dir,
        """-- uses: source_cells
        SELECT table_name, column_name, count(*), count(value), count(DISTINCT value) FROM source_cells
        GROUP BY ALL ORDER BY ALL""",
    )
    for actual, expected in zip(
        rows(estimates.approx_column_cardinality(spark, data_dir)),
        expected_rows,
        strict=True,
    ):
        assert actual[:4] == expected[:4] and near(actual[4], expected[4])


def test_approx_hot_keys(spark, data_dir):
    frequent_values = exact(
        data_dir,
        """-- uses: source_cells
        SELECT table_name, column_name, value, sum(count(*)) OVER (PARTITION BY table_name, column_name) AS n, count(*)
        FROM source_cells GROUP BY 1, 2, 3 QUALIFY count(*) * 100 >= n""",
    )
    expected = sorted(
        row[1:]
        for row in frequent_values
        if row[1] in estimates.SKEW_PRONE_KEYS.get(row[0], ())
    )
    assert rows(estimates.approx_hot_keys(spark, data_dir)) == expected


def test_hot_keys_includes_key_at_exact_threshold(spark):
    keys = spark.range(0, 50_000, 1, 7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 101 = 0 THEN 'warm' ELSE string(id) END AS key"
    )
    assert rows(sketches.hot_keys(keys, ["key"])) == [("key", "hot", 50_000, 500)]


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_clusters_converge_and_fit_at_least_as_well_as_rfm_segments(spark, data_dir):
    buyers = exact(
        data_dir,
        """-- uses: rfm_segment
        SELECT customer_unique_id, r.rfm_segment, recency_days, ln(order_cnt), ln(1 + greatest(monetary, 0))
        FROM rfm_segment r WHERE recency_days NOTNULL ORDER BY 1""",
    )
    actual = rows(estimates.buyer_clusters(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in buyers]

    points, clusters = np.array([row[2:] for row in buyers]), np.array(
        [row[2] for row in actual]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == set(range(8))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.98
    assert squared_error(points, clusters) <= squared_error(
        points, np.array([row[1] for row in buyers])
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 8])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct_points):
    buyers = [
        (f"{point}-{copy}", 2**point, 3, 9.99, "key_value")
        for point in range(distinct_points)
        for copy in range(3)
    ]
    schema = "customer_unique_id string, recency_days bigint, order_cnt bigint, monetary double, rfm_segment string"
    actual = rows(clustering.buyer_clusters(create_small_df(spark, buyers, schema)))
    assert (
        len({(buyer_id[0], cluster) for buyer_id, _, cluster in actual})
        == distinct_points
    )
    assert {cluster for *_, cluster in actual} == set(range(distinct_points))


def build_design_matrix(examples: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the features plus an intercept column, and the labels (last column). Drop rows with nulls."""
    values = np.array(
        [example for example in examples if None not in example], dtype=float
    )
    return np.column_stack([values[:, :-1], np.ones(len(values))]), values[:, -1]


def test_bad_review_model_matches_newton_raphson_fit(spark, data_dir):
    features, labels = build_design_matrix(
        exact(
            data_dir,
            """-- uses: placed_orders, typed_reviews, dim_product
            SELECT delivered > promised, epoch(delivered - purchased) / 86400, products, photos, review_score <= 2
            FROM typed_reviews JOIN placed_orders USING (order_id)
            JOIN (SELECT order_id, count(DISTINCT product_id) AS products, avg(product_photos_qty) AS photos
                  FROM raw_order_items LEFT JOIN dim_product USING (product_id) GROUP BY ALL) USING (order_id)
            WHERE status = 'delivered'""",
        )
    )
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )

    terms = estimates.bad_review_drivers(spark, data_dir).collect()
    assert [term.coefficient for term in terms] == pytest.approx(weights, abs=1e-6)
    assert {(term.example_cnt, term.bad_cnt) for term in terms} == {
        (len(labels), labels.sum())
    }


def test_freight_model_matches_numpy_least_squares(spark, data_dir):
    features, freight = build_design_matrix(
        exact(
            data_dir,
            """-- uses: sold_items, dim_seller, dim_product
            SELECT product_weight_g / 1000, product_length_cm * product_height_cm * product_width_cm / 1000,
                   seller_state <> customer_state, freight_value
            FROM sold_items i JOIN dim_product USING (product_id)
            ASOF JOIN dim_seller s ON i.seller_id = s.seller_id AND day >= effective_start_date""",
        )
    )
    weights, (residual_sum_squares,), *_ = np.linalg.lstsq(features, freight)
    terms = estimates.freight_cost_model(spark, data_dir).collect()
    assert [term.coefficient for term in terms] == pytest.approx(weights, abs=1e-9)
    assert terms[0].example_cnt == len(freight)
    assert terms[0].r_squared == pytest.approx(
        1 - residual_sum_squares / (freight.var() * len(freight))
    )


def test_constant_feature_has_zero_coefficient(spark):
    training_df = spark.range(10).selectExpr(
        "double(id) AS x", "0.1D AS constant", "3 + 2D * id AS y"
    )
    terms = models.fit_least_squares(training_df, ["x", "constant"], "y").collect()
    assert [term.coefficient for term in terms] == pytest.approx([2, 0, 3])


def test_forecast_beats_median_baseline_on_holdout_orders(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ((median, holdout_count),) = exact(
        data_dir,
        """-- uses: placed_orders
        SELECT median(epoch(delivered - purchased) / 86400)
                   FILTER (status = 'delivered' AND greatest(purchased, delivered) < '2018-06-01'),
               count(*) FILTER (purchased >= '2018-06-01')
        FROM placed_orders""",
    )
    forecast = estimates.delivery_days_forecast(spark, data_dir)
    actual, predicted = np.array(rows(forecast.drop("order_id")), dtype=float).T
    assert len(predicted) == holdout_count and np.isfinite(predicted).all()
    assert np.nanmean(abs(actual - predicted)) <= 0.8 * np.nanmean(abs(actual - median))


def test_forecast_avoids_target_leakage_and_handles_unseen_states(spark):
    shop = make_clean_shop().order(
        "quick", purchased="2018-07-02", promised="2018-07-20", delivered="2018-07-03"
    )
    shop.order(
        "slow",
        purchased="2018-07-02",
        promised="2018-07-20",
        delivered="2018-09-30",
        status="canceled",
    )
    shop.order("unseen", purchased="2018-07-02", address=("1", None, "ZZ"))
    shop.order("stateless", purchased="2018-07-02", address=("1", None, None))
    market = shop.market(spark)
    forecast = dict(
        rows(
            models.delivery_days_forecast(market.placed_orders, date(2018, 6, 1)).drop(
                "actual_days"
            )
        )
    )
    assert forecast["quick"] == forecast["slow"]
    assert 5 < forecast["unseen"] < 25 and 5 < forecast["stateless"] < 25


@pytest.mark.parametrize(("history", "expected"), [(0, 10), (1, 4)])
def test_forecast_with_little_or_no_training_data(spark, shop, history, expected):
    for i in range(history):
        shop.order(f"past{i}", delivered="2018-01-05")
    market = shop.order("next", purchased="2018-07-01", promised="2018-07-11").market(
        spark
    )
    (forecast,) = models.delivery_days_forecast(
        market.placed_orders, date(2018, 6, 1)
    ).collect()
    assert forecast.predicted_days == pytest.approx(expected)


def test_models_warn_when_not_converged_within_max_steps(spark, data_root):
    market = load_marketplace(spark, f"{data_root}/sf0.001")
    with pytest.warns(RuntimeWarning, match="not settled"):
        clustering.buyer_clusters(market.rfm_segment, max_steps=1)
    with pytest.warns(RuntimeWarning, match="not converged"):
        models.bad_review_drivers(
            market.reviews,
            market.order_milestones,
            market.items,
            market.products,
            max_steps=1,
        )
