"""Queries over the value paths of saved Monte Carlo runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowalk.functions import text
from foliowalk.jobs.simulations import export_runs
from foliowalk.operators import losses, runs
from foliowalk.plans import inputs
from foliowalk.sources.tables import load_table
from foliowalk.storage.workspace import scratch_path


def _load_trial_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return losses.trial_losses(inputs.points(spark, data_dir))


def csv_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid path point as an ``id,date,value`` CSV line."""
    points = inputs.points(spark, data_dir).distinct()
    return points.select(
        "run_id", text.csv_line("trial_id", "trade_date", "value").alias("line")
    )


def write_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run to a directory as sorted text lines, and read them back with line numbers."""
    return export_runs(
        load_table(spark, data_dir, "value_paths"), scratch_path(spark, "runs")
    )


def incomplete_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trials that are truncated, have invalid values or follow a gap in trial IDs, requiring a rerun."""
    return runs.find_incomplete_trials(load_table(spark, data_dir, "value_paths"))


def path_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily mean, standard deviation and exact quantile bands across trials."""
    return runs.path_bands(inputs.points(spark, data_dir))


def approx_path_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's daily tail quantiles with sketches to avoid sorting the trials."""
    return runs.approx_path_quantiles(inputs.points(spark, data_dir))


def trial_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's maximum drawdown and recovery date."""
    return runs.trial_drawdowns(inputs.points(spark, data_dir))


def loss_breach_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative probability of reaching a 10% loss for each run and date."""
    return runs.loss_breach_curve(inputs.points(spark, data_dir))


def sample_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 20 trials per run and return their full paths for plotting."""
    return runs.sample_trials(inputs.points(spark, data_dir))


def worst_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full paths of the ten trials with the largest losses in each run."""
    return losses.worst_trials(inputs.points(spark, data_dir))


def run_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's loss probability, value at risk and expected shortfall."""
    return losses.run_value_at_risk(_load_trial_losses(spark, data_dir))


def loss_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each run's final losses in bins of one percentage point."""
    return losses.loss_histogram(_load_trial_losses(spark, data_dir))


def trial_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative mean loss and its standard error after each trial."""
    return losses.trial_convergence(_load_trial_losses(spark, data_dir))


def bootstrap_var_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's value at risk with a 90% bootstrap confidence interval."""
    return losses.bootstrap_var_interval(_load_trial_losses(spark, data_dir))


def loss_tail_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a generalised Pareto distribution to each run's tail losses to extrapolate beyond the sample."""
    return losses.loss_tail_fit(_load_trial_losses(spark, data_dir))
