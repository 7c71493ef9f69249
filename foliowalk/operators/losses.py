"""The distribution of final losses in saved Monte Carlo runs.

A trial is complete if it has points on its run's first and last day. Its loss is ``(first - last) / first``, so a
gain is a negative loss. Ranks within a run come from :mod:`foliowalk.operators.ordering` and are exact for runs of
any size.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    exp,
    expm1,
    floor,
    greatest,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from foliowalk.functions.numbers import is_constant, tail_quantile, tail_mean
from foliowalk.operators.ordering import (
    rank_within,
    sort_into_partitions,
    with_running_sums,
)
from foliowalk.operators.runs import POINT_KEY, TRIAL_KEY
from foliowalk.operators.skew import join_lookup


def trial_losses(points: DataFrame) -> DataFrame:
    """Return ``run_id, trial_id, loss`` for complete trials. Duplicate points do not affect the result."""
    date_bounds = F.min("trade_date").alias("first_day"), F.max("trade_date").alias(
        "last_day"
    )
    first = min_by("value", "trade_date")
    last = max_by("value", "trade_date")
    trials = points.groupBy(*TRIAL_KEY).agg(
        *date_bounds, ((first - last) / first).alias("loss")
    )
    complete = join_lookup(
        trials,
        points.groupBy("run_id").agg(*date_bounds),
        ["run_id", "first_day", "last_day"],
        "left_semi",
    )
    return complete.select(*TRIAL_KEY, "loss")


def _rank_losses_desc(losses: DataFrame) -> DataFrame:
    return rank_within(losses, ["run_id"], [desc("loss"), "trial_id"])


def run_value_at_risk(losses: DataFrame) -> DataFrame:
    """Compute each run's mean loss, probability of loss, and value at risk and expected shortfall at 95% and 99%."""
    return (
        _rank_losses_desc(losses)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_trials"),
            avg("loss").alias("mean_loss"),
            (count_if(col("loss") > 0) / count("*")).alias("loss_share"),
            tail_quantile("loss", 20).alias("var95"),
            tail_mean("loss", 20).alias("es95"),
            tail_quantile("loss", 100).alias("var99"),
            tail_mean("loss", 100).alias("es99"),
        )
    )


def loss_histogram(losses: DataFrame) -> DataFrame:
    """Count each run's trials in 1% loss bins, with each bin's share and the cumulative share at that loss or worse."""
    bins = losses.groupBy("run_id", floor(100 * col("loss")).alias("loss_pct")).agg(
        count("*").alias("n_trials")
    )
    # The window processes one row per bin rather than one per trial.
    by_run = Window.partitionBy("run_id")
    total = F.sum("n_trials").over(by_run)
    tail_count = F.sum("n_trials").over(by_run.orderBy(desc("loss_pct")))
    return bins.withColumns(
        {"share": col("n_trials") / total, "tail_share": tail_count / total}
    )


def worst_trials(points: DataFrame, n_worst: int = 10) -> DataFrame:
    """Return the full paths of each run's complete trials with the largest losses; ties go to the lower trial id."""
    # Spark also applies the per-run top-N limit before the shuffle.
    rank = row_number().over(
        Window.partitionBy("run_id").orderBy(desc("loss"), "trial_id")
    )
    worst = (
        trial_losses(points)
        .withColumn("loss_rank", rank)
        .filter(col("loss_rank") <= n_worst)
    )
    return (
        join_lookup(points, worst, TRIAL_KEY, "inner")
        .select(*POINT_KEY, "value", "loss_rank", "loss")
        .distinct()
    )


def trial_convergence(losses: DataFrame) -> DataFrame:
    """Compute each run's cumulative mean loss and its standard error, ordered by trial id.

    Losses are shifted by the run's first loss before summing. That keeps the variance numerically stable when the
    losses are close together, and exactly 0 while they are all equal.
    """
    partitioned = sort_into_partitions(losses, ["run_id"], ["trial_id"])
    first_losses = partitioned.groupBy("run_id").agg(
        min_by("loss", "trial_id").alias("origin")
    )
    shifted_loss = col("loss") - col("origin")
    terms = {
        "n_trials": lit(1),
        "total": shifted_loss,
        "squares": shifted_loss * shifted_loss,
    }
    sums = with_running_sums(
        join_lookup(partitioned, first_losses, "run_id", "inner"), ["run_id"], terms
    )
    n, total = col("n_trials"), col("total")
    variance = try_divide(greatest(col("squares") - total * total / n, lit(0.0)), n - 1)
    mean = col("origin") + total / n
    return sums.select(
        *TRIAL_KEY,
        "n_trials",
        mean.alias("mean_loss"),
        sqrt(variance / n).alias("std_error"),
    )


def _beta_quantile(probability: float, a: Column, b: Column) -> Column:
    """Return a Beta(a, b) quantile: exact for ``a = 1``, otherwise approximated by Abramowitz and Stegun, 26.5.22."""
    y = -NormalDist().inv_cdf(probability)
    shift = (y * y - 3) / 6
    inverse_a = 1 / (2 * a - 1)
    inverse_b = 1 / (2 * b - 1)
    h = 2 / (inverse_a + inverse_b)
    w = y * sqrt(h + shift) / h - (inverse_b - inverse_a) * (
        shift + 5 / 6 - 2 / (3 * h)
    )
    return when(a == 1, 1 - F.pow(1 - probability, 1 / b)).otherwise(
        a / (a + b * exp(2 * w))
    )


def bootstrap_var_interval(losses: DataFrame, confidence: float = 0.9) -> DataFrame:
    """Compute each run's 95% value at risk and its bootstrap confidence interval analytically, without resampling.

    Resampling n losses is equivalent to drawing n ranks uniformly. The k-th smallest of n uniform variates follows
    Beta(k, n - k + 1), so the bounds are the losses at the ranks given by that distribution's quantiles.
    """
    n = col("group_size")
    k = ceil(n / 20)

    def get_loss_bound(probability: float) -> Column:
        rank = ceil(n * _beta_quantile(probability, k, n - k + 1))
        return F.max(when(col("rank") == rank, col("loss")))

    return (
        _rank_losses_desc(losses)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_trials"),
            tail_quantile("loss", 20).alias("var95"),
            get_loss_bound((1 + confidence) / 2).alias("var_low"),
            get_loss_bound((1 - confidence) / 2).alias("var_high"),
        )
    )


def loss_tail_fit(losses: DataFrame) -> DataFrame:
    """Estimate each run's 99.9% VaR from a method-of-moments generalised Pareto fit to its worst 10% of losses."""
    threshold_rank = floor(col("group_size") / 10) + 1
    tail = _rank_losses_desc(losses).filter(col("rank") <= threshold_rank)
    thresholds = tail.filter(col("rank") == threshold_rank).select(
        "run_id", col("loss").alias("threshold")
    )
    excess = when(col("loss") > col("threshold"), col("loss") - col("threshold"))
    moment_ratio = when(
        ~is_constant(excess), try_divide(avg(excess) * avg(excess), var_samp(excess))
    )
    fits = (
        join_lookup(tail, thresholds, "run_id", "inner")
        .groupBy("run_id", "threshold", "group_size")
        .agg(
            count(excess).alias("n_tail"),
            ((1 - moment_ratio) / 2).alias("shape"),
            (avg(excess) * (1 + moment_ratio) / 2).alias("scale"),
        )
    )
    shape = col("shape")
    log_tail_ratio = log(1000 * col("n_tail") / col("group_size"))
    unit_quantile = when(shape == 0, log_tail_ratio).otherwise(
        try_divide(expm1(shape * log_tail_ratio), shape)
    )
    return fits.withColumn(
        "var999", col("threshold") + col("scale") * unit_quantile
    ).drop("group_size")
