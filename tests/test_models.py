"""ML models: accuracy on held-out prices, no look-ahead bias, and parity with NumPy reference implementations."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, pmod, when

from foliowalk import Period, Rule
from foliowalk.models.features import fit_growing_least_squares
from foliowalk.models.forecasts import stop_loss_classifier, volatility_forecast
from foliowalk.models.garch import garch_volatility
from foliowalk.models.picker import (
    learned_replacement_backtest,
    compute_monthly_scores,
    picker_accuracy,
)
from foliowalk.models.structure import return_factors, ticker_clusters
from foliowalk.plans import inputs
from foliowalk.plans.inputs_sql import PRICES_CTE
from foliowalk.settings import VALUATION_DAY
from foliowalk.storage.workspace import literal_table
from tests import brute_force
from tests.matrices import (
    prices_from_returns,
    daily_returns_matrix,
    normalized_returns_matrix,
)
from tests.support import (
    accounts_table,
    assert_rows_equal,
    assert_tables_equal,
    holdings_table,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def prices(spark, awkward_dir):
    return inputs.prices(spark, awkward_dir)


def randomize_prices_after(prices, cutoff_date):
    """Replace prices after the cutoff date with pseudo-random values and drop some of those rows."""
    is_after_cutoff = col("trade_date") > cutoff_date
    noise = pmod(F.hash("ticker", "trade_date"), lit(20))
    return prices.where(~is_after_cutoff | (noise > 0)).withColumn(
        "price", when(is_after_cutoff, noise * 7.0).otherwise(col("price"))
    )


def test_classifier_meets_minimum_auc_on_held_out_data(spark, large_dir):
    predictions = stop_loss_classifier(inputs.prices(spark, large_dir)).toPandas()
    positives, negatives = (
        predictions["probability"][predictions["hit"] == hit].to_numpy()
        for hit in (True, False)
    )
    assert (positives[:, None] > negatives).mean() >= 0.68


def test_classifier_has_no_look_ahead_bias(awkward_dir, prices):
    predictions = stop_loss_classifier(prices)
    hits_sql = f"""
        WITH {PRICES_CTE}
        SELECT ticker, bool_or((later.price - bought.price) / bought.price <= -0.1::DOUBLE) AS hit
        FROM priced bought JOIN priced later USING (ticker)
        WHERE bought.trade_date = '2018-03-01' AND later.trade_date BETWEEN '2018-03-01' AND '2018-03-31'
        GROUP BY ticker"""
    assert_tables_equal(
        predictions.select("ticker", "hit").toArrow(), run_sql(awkward_dir, hits_sql)
    )
    perturbed = stop_loss_classifier(randomize_prices_after(prices, Period.start))
    assert collect_sorted_rows(
        perturbed, "ticker", "probability"
    ) == collect_sorted_rows(predictions, "ticker", "probability")


def test_classifier_handles_no_history_or_no_positive_labels(spark, prices):
    assert set(
        collect_sorted_rows(
            stop_loss_classifier(prices.where("trade_date >= '2018-03-01'")),
            "probability",
        )
    ) == {(0.5,)}
    flat_price_predictions = stop_loss_classifier(
        prices_from_returns(spark, np.zeros((2, 150)))
    )
    assert [0 < row.probability < 0.01 for row in flat_price_predictions.collect()] == [
        True,
        True,
    ]


def test_volatility_forecast_outperforms_median_baseline(spark, large_dir):
    predictions = volatility_forecast(inputs.prices(spark, large_dir)).toPandas()
    realized = predictions["realized"]
    assert (predictions["forecast"] - realized).abs().mean() <= 0.75 * (
        realized - realized.median()
    ).abs().mean()


def test_volatility_forecast_has_no_look_ahead_bias(awkward_dir, prices):
    predictions = volatility_forecast(prices)
    realized_sql = f"""
        WITH {PRICES_CTE}
        SELECT ticker, sqrt(avg(ret * ret) FILTER (in_march)) AS realized
        FROM (SELECT *, trade_date >= '2018-03-01' AS in_march FROM daily WHERE trade_date <= '2018-03-31')
        GROUP BY ticker HAVING count(*) FILTER (NOT in_march) >= 40 AND count(*) FILTER (in_march) >= 10"""
    assert_tables_equal(
        predictions.select("ticker", "realized").toArrow(),
        run_sql(awkward_dir, realized_sql),
    )
    forecasts = collect_sorted_rows(predictions, "ticker", "forecast")
    perturbed = collect_sorted_rows(
        volatility_forecast(randomize_prices_after(prices, date(2018, 2, 28))),
        "ticker",
        "forecast",
    )
    assert (
        perturbed
        and set(perturbed) <= set(forecasts)
        and all(0 <= forecast < 1 for _, forecast in forecasts)
    )


@pytest.mark.parametrize("move", [0.0, 0.5])
def test_volatility_forecast_handles_constant_returns(spark, move):
    predictions = volatility_forecast(
        prices_from_returns(spark, np.full((2, 150), move))
    ).collect()
    assert [0 <= row.forecast < 1 for row in predictions] == [True, True]


def garch_filter(returns, alpha, beta):
    variance = long_run_variance = np.mean(returns**2)
    log_likelihood = 0.0
    for squared_return in returns**2:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(variance) + squared_return / variance
        )
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * squared_return
            + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(prices):
    returns_by_ticker = {
        ticker: row.dropna().to_numpy()
        for ticker, row in daily_returns_matrix(prices).iterrows()
    }
    param_grid = np.array(
        [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    ).T
    actual = garch_volatility(prices).collect()
    expected_tickers = {
        ticker
        for ticker, returns in returns_by_ticker.items()
        if len(returns) >= 100 and returns.any()
    }
    assert {row.ticker for row in actual} == expected_tickers
    for ticker, n_returns, alpha, beta, *fit_stats in actual:
        assert (
            n_returns == len(returns_by_ticker[ticker])
            and alpha >= 0
            and beta >= 0
            and alpha + beta <= 0.999
        )
        assert fit_stats == pytest.approx(
            garch_filter(returns_by_ticker[ticker], alpha, beta), rel=1e-10
        )
        assert (
            fit_stats[0]
            >= garch_filter(returns_by_ticker[ticker], *param_grid)[0].max() - 1e-9
        )


def test_factor_variance_shares_match_svd(prices):
    vectors = normalized_returns_matrix(prices)
    variance_shares = (vectors.to_numpy() @ np.linalg.svd(vectors)[2][:3].T) ** 2
    assert_rows_equal(
        collect_sorted_rows(return_factors(prices)),
        zip(
            vectors.index,
            variance_shares[:, 0].tolist(),
            variance_shares.sum(axis=1).tolist(),
        ),
    )


def distances_to_means(vectors, labels):
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def test_cluster_inertia_is_comparable_to_reference_k_means(spark, large_dir):
    prices = inputs.prices(spark, large_dir)
    normalized_returns = normalized_returns_matrix(prices)
    actual = (
        ticker_clusters(prices)
        .toPandas()
        .set_index("ticker")
        .loc[normalized_returns.index]
    )
    vectors = normalized_returns.to_numpy()
    labels = actual["cluster_id"].to_numpy()
    distances = distances_to_means(vectors, labels)
    assert (
        set(labels) == set(range(8))
        and (distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    assert actual["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(vectors)), labels]
    )

    reference_distances = ((vectors[:, None] - vectors[:8]) ** 2).sum(axis=2)
    previous_labels = None
    while not np.array_equal(previous_labels, reference_distances.argmin(axis=1)):
        previous_labels = reference_distances.argmin(axis=1)
        reference_distances = distances_to_means(vectors, previous_labels)
    assert actual["distance"].sum() <= 1.05 * reference_distances.min(axis=1).sum()


@pytest.mark.parametrize("n_distinct", [1, 3, 8])
def test_cluster_count_matches_distinct_vector_count(spark, n_distinct):
    rng = np.random.default_rng(2)
    noise_scales = 0.1 ** np.arange(2, 2 + n_distinct)[:, None]
    distinct_returns = (
        rng.normal(0, 0.01, 12) + rng.normal(size=(n_distinct, 12)) * noise_scales
    )
    actual = ticker_clusters(
        prices_from_returns(
            spark, np.vstack([distinct_returns, np.tile(distinct_returns[0], (50, 1))])
        )
    )
    assert actual.select("cluster_id").distinct().count() == n_distinct


def test_models_fitted_in_one_pass_match_separate_least_squares(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(3, 1, (300, 2))
    first_model = rng.integers(1, 4, 300)
    label = x @ [2, -1] * first_model + rng.normal(size=300)
    schema = "a double, b double, label double, first_model int"
    train_df = literal_table(spark, zip(*x.T, label, first_model), schema).withColumn(
        "n_returns", lit(99)
    )
    models = fit_growing_least_squares(
        train_df, ["a", "b"], col("first_model"), 3, fallback=lit(0.0)
    )
    predictions = np.array(train_df.select(*models).collect()).T
    design_matrix = np.column_stack([np.ones(300), x])
    assert not predictions[0].any()
    for model_index in (1, 2):
        train_mask = first_model <= model_index
        assert predictions[model_index] == pytest.approx(
            design_matrix
            @ np.linalg.lstsq(design_matrix[train_mask], label[train_mask])[0],
            abs=5e-3,
        )


def test_picker_scores_have_no_look_ahead_bias(prices):
    months = [Period(date(2018, 2, 1), date(2018, 2, 28)), Period()]
    scores = compute_monthly_scores(prices, months)
    perturbed = compute_monthly_scores(
        randomize_prices_after(prices, date(2018, 1, 31)), months
    )
    is_february = col("month_start") == date(2018, 2, 1)
    assert collect_sorted_rows(scores.where(is_february)) == collect_sorted_rows(
        perturbed.where(is_february)
    )
    assert collect_sorted_rows(scores.where(~is_february)) != collect_sorted_rows(
        perturbed.where(~is_february)
    )


def test_learned_and_random_backtests_match_brute_force_with_full_shortlist(
    spark, awkward_dir
):
    holdings, accounts, prices = inputs.portfolios(spark, awkward_dir)
    prices_by_day = brute_force.group_prices_by_day(prices.collect())
    holding_rows = holdings.collect()
    period = Period(end=date.max)
    rule = Rule(on_rebuy="accumulate")
    expected = [
        (portfolio_id, day, *[None if value is None else value + remaining_cash] * 2)
        for portfolio_id, cash in accounts.collect()
        for day, value, remaining_cash in brute_force.walk(
            prices_by_day,
            portfolio_id,
            brute_force.get_portfolio_lots(portfolio_id, holding_rows),
            cash,
            period,
            rule,
        )
        if day in (date(2018, 3, 29), max(prices_by_day))
    ]
    actual = learned_replacement_backtest(
        holdings, accounts, prices, shortlist_share=1.0
    )
    assert_rows_equal(
        collect_sorted_rows(
            actual, "portfolio_id", "trade_date", "learned_wealth", "random_wealth"
        ),
        expected,
    )


def test_picker_accuracy_matches_pandas(prices):
    march_prices = (
        prices.where(month("trade_date") == 3)
        .toPandas()
        .sort_values("trade_date")
        .groupby("ticker")["price"]
    )
    scores = compute_monthly_scores(prices, [Period()]).toPandas().set_index("ticker")
    scores = (
        scores.assign(ret=march_prices.last() / march_prices.first() - 1)
        .dropna()
        .sort_values("score", ascending=False)
    )
    top_quintile_mean = scores["ret"].head(len(scores) // 5).mean()
    overall_mean = scores["ret"].mean()
    actual = sorted(picker_accuracy(prices).collect())
    assert [row.month_start.month for row in actual] == [9, 10, 11, 12, 1, 2, 3, 4]
    assert actual[0][1:] == (0, None, None, None) and all(
        row.n_tickers for row in actual[1:]
    )
    assert actual[6][1:] == pytest.approx(
        (
            len(scores),
            scores["score"].corr(scores["ret"]),
            top_quintile_mean,
            overall_mean,
        )
    )


def test_picker_outperforms_random_selection_on_persistent_trends(spark):
    rng = np.random.default_rng(4)
    prices = prices_from_returns(
        spark, rng.normal(np.linspace(-0.004, 0.004, 40)[:, None], 0.005, (40, 200))
    )
    start = VALUATION_DAY - timedelta(45)
    holdings = holdings_table(
        spark,
        [
            (portfolio_id, f"T{portfolio_id % 40:03d}", start, 1.0)
            for portfolio_id in range(200)
        ],
    )
    accounts = accounts_table(
        spark, [(portfolio_id, 0.0) for portfolio_id in range(200)]
    )
    result = learned_replacement_backtest(
        holdings, accounts, prices, Period(start, date.max)
    )
    monthly_stats = sorted(
        result.groupBy("trade_date")
        .agg(count("edge"), F.sum("edge") / F.sum("random_wealth"))
        .collect()
    )
    assert [row[:2] for row in monthly_stats] == [
        (date(2018, 2, 28), 200),
        (VALUATION_DAY, 200),
    ]
    assert monthly_stats[1][2] > monthly_stats[0][2] > 0.02
