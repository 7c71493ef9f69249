"""Point-in-time features per ticker and trading day, and linear models fitted on those features."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lit,
    log,
    unix_date,
)

from foliowalk.operators.returns import with_daily_return

VOLATILITY_FEATURES = ("swing_short", "swing_medium", "swing_long")
FEATURES = (*VOLATILITY_FEATURES, "momentum", "drift", "off_peak")

# Returns beyond this magnitude are damped logarithmically, so one bad price does not make a stock look volatile.
_LARGE_MOVE = 0.05
# Each mean absolute return includes one pseudo-observation of this size, so new tickers also have features.
_TYPICAL_MOVE = 0.01
_RIDGE_PENALTY = 1e-4
_VARIANCE_EPSILON = 1e-12


def with_features(prices: DataFrame) -> DataFrame:
    """Add ``ret``, the damped return ``move``, ``n_returns`` and the non-null ``FEATURES``, without look-ahead."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    expanding_window = ticker_window.rowsBetween(Window.unboundedPreceding, 0)
    damped_return = coalesce("move", lit(0.0))
    running_stats = {
        "n_returns": count("move").over(expanding_window),
        "total_move": F.sum(damped_return).over(expanding_window),
        "total_swing": F.sum(F.abs(damped_return)).over(expanding_window),
        "off_peak": col("price") / F.max("price").over(expanding_window),
    }

    def trailing_mean(total_col: str, n_days: int | None, prior: float = 0.0) -> Column:
        """Compute the smoothed mean over a ticker's last ``n_days`` rows (all if ``None``) from running totals."""

        def trailing_sum(col_name: str) -> Column:
            return (
                col(col_name) - lag(col_name, n_days, 0).over(ticker_window)
                if n_days
                else col(col_name)
            )

        return (trailing_sum(total_col) + prior) / (trailing_sum("n_returns") + 1)

    log_vols = (
        log(trailing_mean("total_swing", n_days, _TYPICAL_MOVE))
        for n_days in (10, 40, None)
    )
    features = dict(
        zip(VOLATILITY_FEATURES, log_vols),
        momentum=trailing_mean("total_move", 40),
        drift=trailing_mean("total_move", None),
    )
    returns = with_daily_return(prices).withColumn(
        "move", _LARGE_MOVE * asinh(col("ret") / _LARGE_MOVE)
    )
    return (
        returns.withColumns(running_stats)
        .withColumns(features)
        .drop("total_move", "total_swing")
    )


def forward_window(n_days: int) -> WindowSpec:
    """Return the label window: a ticker's rows in the ``n_days`` calendar days after the current row."""
    return (
        Window.partitionBy("ticker")
        .orderBy(unix_date("trade_date"))
        .rangeBetween(1, n_days)
    )


def _has_label() -> Column:
    return col("label").isNotNull()


def _build_training_set(df: DataFrame, features: Sequence[str]) -> DataFrame:
    vector = array_to_vector(array(*features))
    return df.filter(_has_label()).select(
        col("label").cast("double"), vector.alias("features")
    )


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    """Express a fitted model as a column, rounding coefficients to 7 significant digits to drop summation-order noise."""
    score = lit(float(f"{intercept:.7g}"))
    for weight, feature in zip(weights, features):
        score += float(f"{weight:.7g}") * col(feature)
    return score


def fit_least_squares(
    df: DataFrame, features: Sequence[str], fallback: Column
) -> Column:
    """Fit a ridge regression on ``label`` and return the prediction column, or ``fallback`` if no row has a label."""
    train_df = _build_training_set(df, features)
    if train_df.isEmpty():
        return fallback
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
    return _linear_predictor(model.intercept, model.coefficients.toArray(), features)


def fit_growing_least_squares(
    df: DataFrame,
    features: Sequence[str],
    first_model_index: Column,
    n_models: int,
    fallback: Column,
) -> list[Column]:
    """Fit expanding-window ridge regressions in one pass. Each row trains the models from ``first_model_index`` on.

    Spark aggregates the cross products of the rows added for each model. Cumulative sums of these small matrices
    form each model's normal equations.
    """
    terms = [lit(1.0), *map(col, features), col("label")]
    upper_indices = np.triu_indices(len(terms))
    cross_products = array(
        *(F.sum(terms[i] * terms[j]) for i, j in zip(*upper_indices))
    )
    sums_by_model = dict(
        df.filter(_has_label()).groupBy(first_model_index).agg(cross_products).collect()
    )

    models = []
    gram = np.zeros((len(terms), len(terms)))
    for model_index in range(n_models):
        gram[upper_indices] += sums_by_model.get(model_index, 0.0)
        models.append(
            _solve_ridge(gram + np.triu(gram, 1).T, features)
            if gram[0, 0]
            else fallback
        )
    return models


def _solve_ridge(gram: np.ndarray, features: Sequence[str]) -> Column:
    """Solve a ridge regression from the Gram matrix of a constant 1, the features and the label, in that order."""
    means = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    feature_covariance = covariance[:-1, :-1]
    penalty = np.diag(
        _RIDGE_PENALTY * feature_covariance.diagonal() + _VARIANCE_EPSILON
    )
    weights = np.linalg.solve(feature_covariance + penalty, covariance[:-1, -1])
    return _linear_predictor(means[-1] - weights @ means[:-1], weights, features)


def fit_probability(df: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression on a boolean ``label`` and return the predicted probability as a column.

    Falls back to the smoothed base rate unless both classes are present in the training data.
    """
    train_df = _build_training_set(df, features)
    n_examples, n_positive = train_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if 0 < n_positive < n_examples:
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(train_df)
        log_odds = _linear_predictor(
            model.intercept, model.coefficients.toArray(), features
        )
    else:
        log_odds = lit(math.log((n_positive + 1) / (n_examples - n_positive + 1)))
    return 1 / (1 + exp(-log_odds))
