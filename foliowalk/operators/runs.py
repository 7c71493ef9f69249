"""Analytics on the value paths of saved Monte Carlo runs: bands, drawdowns, breaches, sampling and completeness.

Operators take ``points`` (``run_id, trial_id, trade_date, value``), which may contain duplicate rows. Trials may be
heavily skewed towards one run, so a run is never sorted or collected in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    least,
    lit,
    min_by,
    percentile_approx,
    row_number,
    size,
    when,
)

from foliowalk.functions.numbers import is_positive, sample_stddev
from foliowalk.functions.rule import draw_digest, is_stop_loss, simple_return
from foliowalk.operators.ordering import rank_within, sort_into_partitions, with_lag
from foliowalk.operators.skew import join_lookup
from foliowalk.settings import Rule

TRIAL_KEY = ["run_id", "trial_id"]
POINT_KEY = [*TRIAL_KEY, "trade_date"]
_RUN_DAY_KEY = ["run_id", "trade_date"]


def valid_path_points(value_paths: DataFrame) -> DataFrame:
    """Return the path points with a finite, positive market value."""
    return value_paths.filter(is_positive("market_value")).select(
        *POINT_KEY, col("market_value").alias("value")
    )


def _percentile_column_name(percentile: int) -> str:
    return f"p{percentile:02d}"


def path_bands(
    points: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quantiles of trial values per run and date.

    Quantiles are exact and linearly interpolated.
    """

    def value_at(index: Column) -> Column:
        return F.max(when(col("rank") - 1 == index, col("value")))

    def interpolate_quantile(percentile: int) -> Column:
        position = (col("group_size") - 1) * (percentile / 100)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return (lower + (upper - lower) * (position - floor(position))).alias(
            _percentile_column_name(percentile)
        )

    return (
        rank_within(points.distinct(), _RUN_DAY_KEY, ["value", "trial_id"])
        .groupBy(*_RUN_DAY_KEY, "group_size")
        .agg(
            avg("value").alias("mean_value"),
            sample_stddev("value").alias("sd_value"),
            F.min("value").alias("min_value"),
            *map(interpolate_quantile, percentiles),
            F.max("value").alias("max_value"),
        )
        .withColumnRenamed("group_size", "n_trials")
    )


def approx_path_quantiles(
    points: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantiles per run and date using mergeable sketches.

    Each quantile is an observed value with a relative rank error of at most ``rank_error``.
    """
    approx_quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    daily_stats = (
        points.distinct()
        .groupBy(*_RUN_DAY_KEY)
        .agg(count("*").alias("n_trials"), approx_quantiles.alias("quantiles"))
    )
    quantile_cols = (
        col("quantiles")[index].alias(_percentile_column_name(percentile))
        for index, percentile in enumerate(percentiles)
    )
    return daily_stats.select(*_RUN_DAY_KEY, "n_trials", *quantile_cols)


def trial_drawdowns(points: DataFrame) -> DataFrame:
    """Return each trial's maximum drawdown with its peak, trough and recovery dates."""
    trial_window = Window.partitionBy(*TRIAL_KEY)
    trade_date = col("trade_date")
    value = col("value")
    trough_date = when(
        (col("drawdown") == col("max_drawdown")) & (col("drawdown") > 0), trade_date
    )
    drawdowns = (
        points.distinct()
        .withColumn(
            "peak",
            F.max(value).over(
                trial_window.orderBy(trade_date).rowsBetween(
                    Window.unboundedPreceding, 0
                )
            ),
        )
        .withColumn("drawdown", (col("peak") - value) / col("peak"))
        .withColumn("max_drawdown", F.max("drawdown").over(trial_window))
        .withColumns(
            {
                "trough": F.min(trough_date).over(trial_window),
                "fell_from": min_by("peak", trough_date).over(trial_window),
            }
        )
    )
    return drawdowns.groupBy(*TRIAL_KEY).agg(
        F.max("max_drawdown").alias("max_drawdown"),
        F.min(when(value == col("fell_from"), trade_date)).alias("peak_date"),
        F.max("trough").alias("trough_date"),
        F.min(
            when((trade_date > col("trough")) & (value >= col("fell_from")), trade_date)
        ).alias("recovery_date"),
    )


def loss_breach_curve(
    points: DataFrame, threshold: float = Rule.stop_loss
) -> DataFrame:
    """Compute the cumulative share of trials that have breached the loss ``threshold``, per run and date.

    Only trials with a point on the run's first date are included.
    """
    initial_values = points.groupBy(*TRIAL_KEY).agg(
        F.min("trade_date").alias("opened_on"),
        min_by("value", "trade_date").alias("opening"),
    )
    is_breached = is_stop_loss(simple_return("value", "opening"), threshold)
    cohorts = (
        join_lookup(points, initial_values, TRIAL_KEY, "inner")
        .groupBy(*TRIAL_KEY, "opened_on")
        .agg(F.min(when(is_breached, col("trade_date"))).alias("breached_on"))
        .groupBy("run_id", "opened_on", "breached_on")
        .agg(count("*").alias("n_new"))
    )
    # Each run now has at most one row per date pair, so window partition size depends only on the number of dates.
    run_window = Window.partitionBy("run_id")
    eligible_cohorts = cohorts.withColumn(
        "first_day", F.min("opened_on").over(run_window)
    ).filter("opened_on = first_day")
    run_days = points.select(*_RUN_DAY_KEY, lit(0).alias("n_new"))
    return (
        run_days.unionByName(
            eligible_cohorts.select(
                "run_id", col("breached_on").alias("trade_date"), "n_new"
            )
        )
        .groupBy(*_RUN_DAY_KEY)
        .agg(F.sum("n_new").alias("n_new"))
        .select(
            *_RUN_DAY_KEY, F.sum("n_new").over(run_window).alias("n_trials"), "n_new"
        )
        .filter(col("trade_date").isNotNull())
        .withColumn("n_breached", F.sum("n_new").over(run_window.orderBy("trade_date")))
        .withColumn("breach_share", col("n_breached") / col("n_trials"))
    )


def sample_trials(
    points: DataFrame, sample_size: int = 20, seed: int = Rule.seed
) -> DataFrame:
    """Deterministically sample up to ``sample_size`` whole paths per run, each representing ``weight`` trials."""
    trials = points.select(*TRIAL_KEY).distinct()
    n_trials = count("*")
    weights = trials.groupBy("run_id").agg(
        (n_trials / least(n_trials, lit(sample_size))).alias("weight")
    )
    # Spark also applies the window group limit before the shuffle, keeping only the top trials of each run.
    sample_rank = row_number().over(
        Window.partitionBy("run_id").orderBy("ticket", "trial_id")
    )
    ranked = trials.withColumn(
        "ticket", draw_digest(seed, *map(col, TRIAL_KEY))
    ).withColumn("place", sample_rank)
    sampled = ranked.filter(col("place") <= sample_size).join(weights, "run_id")
    return (
        join_lookup(points, sampled, TRIAL_KEY, "inner")
        .select(*POINT_KEY, "value", "weight")
        .distinct()
    )


def find_incomplete_trials(value_paths: DataFrame) -> DataFrame:
    """Return trials that lack a valid value on at least one of their run's dates, or follow a gap in its trial IDs."""
    run_days = value_paths.groupBy("run_id").agg(
        collect_set("trade_date").alias("run_days")
    )
    valid_date = when(is_positive("market_value"), col("trade_date"))
    trials = value_paths.groupBy(*TRIAL_KEY).agg(
        collect_set(valid_date).alias("good_days")
    )
    missing_dates = array_except("run_days", "good_days")
    completeness = join_lookup(trials, run_days, "run_id", "inner").select(
        *TRIAL_KEY,
        size(missing_dates).alias("n_missing"),
        array_min(missing_dates).alias("first_missing"),
    )
    lagged = with_lag(
        sort_into_partitions(completeness, ["run_id"], ["trial_id"]),
        ["run_id"],
        "trial_id",
        "previous_id",
    )
    n_skipped = coalesce(col("trial_id") - col("previous_id") - 1, lit(0))
    return lagged.select(*completeness.columns, n_skipped.alias("n_skipped")).filter(
        "n_missing > 0 OR n_skipped > 0"
    )
