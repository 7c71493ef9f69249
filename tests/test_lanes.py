"""Check that return vectors reach the tasks that need them without passing through the driver."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
)

from foliowalk.operators.lanes import BUCKET_COLUMN, VectorTable, get_bucket_count
from foliowalk.plans import inputs, portfolio_risk_sql
from foliowalk.plans.catalog import QUERIES
from foliowalk.risk import correlation
from foliowalk.settings import VALUATION_DAY
from foliowalk.storage.workspace import literal_table, materialize
from tests.matrices import (
    prices_from_returns,
    daily_returns_matrix,
    normalized_returns_matrix,
)
from tests.support import (
    assert_rows_equal,
    configured,
    executed_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tests.traffic import bytes_into_lanes, through_driver_at_most


@pytest.fixture(scope="module")
def twins_dir(tmp_path_factory):
    """Write synthetic prices for 30 highly correlated ticker pairs, and portfolios of two uncorrelated tickers each."""
    rng = np.random.default_rng(3)
    loaded_at = datetime(2018, 6, 1, tzinfo=UTC)
    returns = np.tile(rng.normal(0, 0.01, (30, 60)), (2, 1)) + rng.normal(
        0, 0.001, (60, 60)
    )
    prices = [
        (
            60 * n + day,
            f"T{n:02d}",
            VALUATION_DAY - timedelta(59 - day),
            float(price),
            loaded_at,
        )
        for (n, day), price in np.ndenumerate(50 * np.cumprod(1 + returns, axis=1))
    ]
    positions = [
        (n, n // 2, f"T{n % 59:02d}", VALUATION_DAY, 1.0 + n) for n in range(200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("twins"), prices=prices, positions=positions
    )


def run_without_collecting(spark, data_dir, query_name, n_bytes=0):
    with through_driver_at_most(n_bytes):
        return collect_sorted_rows(QUERIES[query_name](spark, data_dir))


def check_against_sql(spark, data_dir, query_name, n_bytes=0):
    expected = run_sql(data_dir, getattr(portfolio_risk_sql, query_name.upper()))
    assert expected.num_rows
    assert_rows_equal(
        run_without_collecting(spark, data_dir, query_name, n_bytes),
        zip(*expected.to_pydict().values()),
    )


def test_bucket_receives_each_required_vector_once_and_zeros_for_unknown_tickers(spark):
    vector_rows = [("A", [1.0, 2.0]), ("B", [30.0, 40.0]), ("UNHELD", [5.0, 6.0])]
    vectors = VectorTable(
        literal_table(spark, vector_rows, "ticker string, vector array<double>"), 2
    )
    members = transform(
        lit(["B", "UNKNOWN", None, "A", "B"]),
        lambda ticker: struct(ticker.alias("ticker")),
    )
    groups = spark.range(500).withColumns(
        {"members": members, BUCKET_COLUMN: vectors.lane("id")}
    )
    bucket_vectors = vectors.stock(groups.select(BUCKET_COLUMN, inline("members")))
    assert bucket_vectors.count() == 2 * groups.select(BUCKET_COLUMN).distinct().count()

    def sum_vectors(batch, read_vectors):
        sums = read_vectors(np.arange(5 * batch.num_rows)).sum(axis=1)
        yield pa.record_batch({"sums": sums.reshape(-1, 5).tolist()})

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = vectors.map(
            groups, "members", bucket_vectors, sum_vectors, "sums array<double>"
        ).collect()
    assert [row.sums for row in actual] == [[70.0, 0.0, 0.0, 3.0, 70.0]] * 500


def test_bucket_members_are_not_broadcast_based_on_file_size(spark):
    signature = transform(sequence(lit(1), lit(40)), lambda band: col("id") % band)
    signatures = materialize(
        spark.range(300).select(
            col("id").cast("string").alias("ticker"), signature.alias("all")
        )
    )
    members = signatures.select("ticker", posexplode("all").alias("band", "bucket"))
    assert "Broadcast" not in executed_plan(correlation._assign_tiles(members, 2048))


def test_correlated_pairs_does_not_collect_vectors(spark, twins_dir):
    vectors = normalized_returns_matrix(inputs.prices(spark, twins_dir)).to_numpy()
    expected = [
        (f"T{n:02d}", f"T{n + 30}", float(vectors[n] @ vectors[n + 30]))
        for n in range(30)
    ]
    assert_rows_equal(
        run_without_collecting(spark, twins_dir, "approx_correlated_pairs"), expected
    )


def test_min_variance_weights_does_not_broadcast_vectors(spark, twins_dir):
    returns = daily_returns_matrix(inputs.prices(spark, twins_dir))
    expected = []
    for portfolio_id in range(100):
        tickers = [f"T{n % 59:02d}" for n in (2 * portfolio_id, 2 * portfolio_id + 1)]
        raw_weights = np.linalg.solve(
            np.cov(returns.loc[tickers]) + 1e-6 * np.eye(2), np.ones(2)
        ).tolist()
        expected += [
            (portfolio_id, ticker, weight / sum(raw_weights), 1 / sum(raw_weights))
            for ticker, weight in zip(tickers, raw_weights)
        ]
    assert_rows_equal(
        run_without_collecting(spark, twins_dir, "min_variance_weights"), expected
    )


def test_risk_contributions_does_not_broadcast_vectors(spark, twins_dir):
    check_against_sql(spark, twins_dir, "risk_contributions")


def test_correlation_groups_collects_only_pivots(spark, twins_dir):
    check_against_sql(spark, twins_dir, "correlation_groups", n_bytes=32 * 500)


def test_correlation_groups_shuffles_each_vector_once_per_bucket_not_per_tile(spark):
    """Use synthetic returns for 300 uncorrelated tickers and a copy of each, in shards so small that few tiles are pruned."""
    returns = np.tile(np.random.default_rng(4).normal(0, 0.01, (300, 24)), (2, 1))
    with bytes_into_lanes(spark) as bytes_sent:
        actual = collect_sorted_rows(
            correlation.correlation_groups(
                prices_from_returns(spark, returns), tile_size=7, n_pivots=8
            )
        )
    assert_rows_equal(actual, [(f"T{n:03d}", f"T{n % 300:03d}", 2) for n in range(600)])
    n_tiles, bytes_per_row = 86 * 87 // 2, 40
    assert (
        0
        < bytes_sent.value
        <= get_bucket_count(spark) * (returns.nbytes + 600 * bytes_per_row)
        + n_tiles * bytes_per_row
    )


def test_historical_var_does_not_collect_vectors(spark, twins_dir):
    check_against_sql(spark, twins_dir, "historical_var")


def test_resampled_var_does_not_collect_vectors(spark, twins_dir):
    check_against_sql(spark, twins_dir, "resampled_var")


def test_worst_stretch_does_not_collect_vectors(spark, twins_dir):
    check_against_sql(spark, twins_dir, "worst_stretch")
