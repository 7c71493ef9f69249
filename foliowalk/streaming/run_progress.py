"""Track the progress of Monte Carlo runs from their streaming value paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    max_by,
    min_by,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from foliowalk.operators.runs import TRIAL_KEY, valid_path_points
from foliowalk.operators.skew import filter_by_keys
from foliowalk.storage.store import Store, Table
from foliowalk.streaming.sink import start_store_sink

PROGRESS = Table(
    "progress",
    "run_id bigint, n_trials bigint, n_points bigint, last_date date, mean_loss double, worst_loss double",
)

# Storing the distinct dates in ``days`` deduplicates redelivered rows. Its size is bounded by the calendar.
_TRIALS = Table(
    "trials",
    "run_id bigint, trial_id bigint, days array<date>, first_value double, last_value double",
)


def _merge_trial_points(trials: DataFrame, points: DataFrame) -> DataFrame:
    trial_updates = points.groupBy(*TRIAL_KEY).agg(
        collect_set("trade_date").alias("days"),
        min_by("value", "trade_date").alias("first_value"),
        max_by("value", "trade_date").alias("last_value"),
    )
    return (
        trials.unionByName(trial_updates)
        .groupBy(*TRIAL_KEY)
        .agg(
            array_distinct(flatten(collect_list("days"))).alias("days"),
            min_by("first_value", array_min("days")).alias("first_value"),
            max_by("last_value", array_max("days")).alias("last_value"),
        )
    )


def _summarize_progress(trials: DataFrame) -> DataFrame:
    loss = (col("first_value") - col("last_value")) / col("first_value")
    return trials.groupBy("run_id").agg(
        count("*").alias("n_trials"),
        F.sum(size("days")).alias("n_points"),
        F.max(array_max("days")).alias("last_date"),
        avg(loss).alias("mean_loss"),
        F.max(loss).alias("worst_loss"),
    )


def keep_run_progress(
    value_paths: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``PROGRESS``: each run's trial and point counts, and its mean and worst loss so far.

    One summary is stored per trial. Each micro-batch upserts the summaries of its trials and one row per affected run.
    """

    def process_batch(store: Store, points: DataFrame) -> None:
        affected_trials = filter_by_keys(store.read(_TRIALS), points, "run_id").join(
            points.select(TRIAL_KEY).distinct(), TRIAL_KEY
        )
        store.upsert(_TRIALS, _merge_trial_points(affected_trials, points), TRIAL_KEY)
        store.upsert(
            PROGRESS,
            _summarize_progress(filter_by_keys(store.read(_TRIALS), points, "run_id")),
            ["run_id"],
        )

    return start_store_sink(valid_path_points(value_paths), root, process_batch, every)
