"""Regression models for bad review drivers, freight cost and delivery time."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    countDistinct,
    expr,
    lit,
    when,
)

from orderlens.frames import count_by_key, create_small_df
from orderlens.functions.dates import days_between
from orderlens.functions.rules import BAD_SCORE, is_delivered, unknown_if_null
from orderlens.operators.facts import DELIVERED, PURCHASED
from orderlens.operators.history import with_seller_version
from orderlens.session import materialize

REVIEW_FEATURES = ("is_late", "delivery_days", "product_cnt", "mean_photos")
FREIGHT_FEATURES = ("weight_kg", "volume_l", "cross_state")

# The forecast treats longer promised delivery times as data entry errors and caps them at this value.
MAX_PROMISED_DAYS = 365


def bad_review_drivers(
    fact_review: DataFrame,
    fact_delivery: DataFrame,
    items: DataFrame,
    products: DataFrame,
    max_steps: int = 200,
) -> DataFrame:
    """Fit a logistic regression of bad reviews on lateness, delivery time, basket size and listing photos.

    Coefficients are unregularised and in the original feature units. They are null unless the training data
    has both good and bad reviews. Warns if the fit has not converged after ``max_steps`` iterations.
    """
    baskets = (
        items.join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(
            countDistinct("product_id").alias("product_cnt"),
            avg("product_photos_qty").alias("mean_photos"),
        )
    )
    deliveries = fact_delivery.filter(is_delivered()).selectExpr(
        "order_id",
        "1 - is_on_time AS is_late",
        "days_purchase_to_delivered AS delivery_days",
    )
    # Reviews of the same order have identical features, so aggregate them into at most two weighted examples.
    labels = fact_review.selectExpr(
        "order_id", f"int(review_score <= {BAD_SCORE}) AS label"
    )
    weighted_labels = count_by_key(labels, "order_id", "label", name="weight")
    examples = materialize(
        deliveries.join(baskets, "order_id")
        .join(weighted_labels, "order_id")
        .drop("order_id")
        .dropna()
    )
    example_cnt, bad_cnt = examples.selectExpr(
        "nvl(sum(weight), 0)", "nvl(sum(weight * label), 0)"
    ).first()

    coefficients = [None] * (len(REVIEW_FEATURES) + 1)
    if 0 < bad_cnt < example_cnt:
        vectors = VectorAssembler(
            inputCols=list(REVIEW_FEATURES), outputCol="features"
        ).transform(examples)
        model = LogisticRegression(
            weightCol="weight", regParam=0.0, tol=1e-12, maxIter=max_steps
        ).fit(vectors)
        if model.summary.totalIterations >= max_steps:
            warnings.warn(
                f"the regression has not converged after {max_steps} steps",
                RuntimeWarning,
                stacklevel=2,
            )
        coefficients = [*model.coefficients.toArray().tolist(), model.intercept]
    return create_small_df(
        examples.sparkSession,
        [
            (term, value, example_cnt, bad_cnt)
            for term, value in _label_coefficients(REVIEW_FEATURES, coefficients)
        ],
        "term string, coefficient double, example_cnt bigint, bad_cnt bigint",
    )


def freight_cost_model(
    sales_items: DataFrame, seller_history: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit a linear regression of item freight on weight (kg), volume (litres) and a cross-state flag."""
    examples = (
        with_seller_version(sales_items, seller_history)
        .join(products.withColumnRenamed("product_id", "product_key"), "product_key")
        .selectExpr(
            "product_weight_g / 1000 AS weight_kg",
            "product_length_cm * product_height_cm * product_width_cm / 1000 AS volume_l",
            "double(seller_state != customer_state) AS cross_state",
            "freight_value",
        )
    )
    return fit_least_squares(examples.dropna(), FREIGHT_FEATURES, "freight_value")


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit ordinary least squares with an intercept and return the coefficients and R squared.

    A single pass computes the means and covariances; only the normal equations are solved on the driver.
    Constant or collinear features get the minimum-norm solution.
    """
    columns = [*features, label]
    means = ", ".join(f"avg({column})" for column in columns)
    covariances = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})" for a in columns for b in columns
    )
    moments = examples.selectExpr(
        "count(*) AS n", f"array({means}) AS means", f"array({covariances}) AS cov"
    ).first()

    coefficients, r_squared = [None] * len(columns), None
    if moments.n:
        cov = np.reshape(moments.cov, (len(columns), len(columns)))
        stddev = np.sqrt(np.diag(cov)[:-1])
        has_variance = stddev > 1e-12 * np.abs(moments.means[:-1])
        scale = np.where(has_variance, stddev, np.inf)
        slopes = (
            np.linalg.lstsq(
                cov[:-1, :-1] / np.outer(scale, scale),
                cov[:-1, -1] / scale,
                rcond=1e-12,
            )[0]
            / scale
        )
        coefficients = [
            *slopes.tolist(),
            float(moments.means[-1] - slopes @ moments.means[:-1]),
        ]
        r_squared = (
            float(slopes @ cov[:-1, -1] / cov[-1, -1]) if cov[-1, -1] > 0 else None
        )
    return create_small_df(
        examples.sparkSession,
        [
            (term, value, moments.n, r_squared)
            for term, value in _label_coefficients(features, coefficients)
        ],
        "term string, coefficient double, example_cnt bigint, r_squared double",
    )


def delivery_days_forecast(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and predict delivery days for orders placed on or after it.

    Falls back to the promised delivery time if there is no training data.
    """
    features = delivery_features(orders)
    purchase_day = col(PURCHASED).cast("date")
    delivery_day = col(DELIVERED).cast("date")
    model = fit_delivery_model(
        features.filter((purchase_day < cutoff) & (delivery_day < cutoff))
    )
    holdout = features.filter(purchase_day >= cutoff)
    predictions = (
        model.transform(holdout)
        if model
        else holdout.withColumn("prediction", col("log_promise"))
    )
    return predictions.selectExpr(
        "order_id", "actual_days", "greatest(expm1(prediction), 0) AS predicted_days"
    )


def delivery_features(orders: DataFrame) -> DataFrame:
    """Build the features available at purchase time and the ``actual_days`` target for each order."""
    eta_days = f"datediff(date(order_estimated_delivery_date), date({PURCHASED}))"
    return orders.select(
        "order_id",
        PURCHASED,
        DELIVERED,
        when(is_delivered(), days_between(PURCHASED, DELIVERED)).alias("actual_days"),
        concat(lit("state "), unknown_if_null("customer_state")).alias("destination"),
        expr(f"dayname(date({PURCHASED})) AS weekday"),
        expr(
            f"nvl2({eta_days}, log1p(least(greatest({eta_days}, 0), {MAX_PROMISED_DAYS})), NULL) AS log_promise"
        ),
    )


def fit_delivery_model(features: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression of log days on ``delivery_features``; return None if no order has ``actual_days``.

    Delivery times are long-tailed, so averaging in log space keeps predictions close to the median. Orders
    with identical features are pre-aggregated, which gives the same fit from a training set of bounded size.
    """
    examples = materialize(
        features.filter("actual_days IS NOT NULL")
        .groupBy("destination", "weekday", "log_promise")
        .agg(
            expr("avg(log1p(greatest(actual_days, 0))) AS log_days"),
            count("*").alias("order_cnt"),
        )
    )
    example_cnt, median = examples.selectExpr(
        "count(*)", "nvl(percentile(log_promise, 0.5, order_cnt), 0)"
    ).first()
    if not example_cnt:
        return None
    stages = [
        SQLTransformer(
            statement=f"SELECT *, nvl(log_promise, {median!r}D) AS promise FROM __THIS__"
        ),
        RFormula(
            formula="log_days ~ destination + weekday + promise", handleInvalid="keep"
        ),
        LinearRegression(weightCol="order_cnt", regParam=1e-3),
    ]
    return Pipeline(stages=stages).fit(examples)


def _label_coefficients(
    features: Sequence[str], coefficients: Sequence[float | None]
) -> list[tuple[str, float | None]]:
    return list(zip([*features, "intercept"], coefficients, strict=True))
