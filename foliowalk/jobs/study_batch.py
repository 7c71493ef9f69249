"""Run a table of Monte Carlo studies incrementally, resuming from the results already committed to a store."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    sort_array,
    substring_index,
    when,
    xxhash64,
)

from foliowalk.operators.prices import filter_period
from foliowalk.operators.skew import join_lookup
from foliowalk.operators.studies import (
    STATUS_RUNNABLE,
    extract_opening_holdings,
    validate_studies,
)
from foliowalk.settings import Period
from foliowalk.storage.store import Store, Table
from foliowalk.storage.workspace import materialize
from foliowalk.walks.market import prepare_market
from foliowalk.walks.monte_carlo import simulate_studies

PATHS = Table(
    "paths",
    "study_id bigint, wave bigint, trial_id bigint, trade_date date, value double, cash double",
)
# One row per study and wave (batch), with the cumulative trial count and the wave's output files. ``settings`` is a
# hash of the inputs that determine the paths: the study's days, thresholds and opening holdings.
COMPLETED_STUDIES = Table(
    "finished",
    "study_id bigint, wave bigint, settings bigint, n_trials int, files array<string>",
)
# The settings hash and trial count requested by the latest run of each study.
REQUESTED_STUDIES = Table("wanted", "study_id bigint, settings bigint, n_wanted int")
REJECTED_STUDIES = Table("refused", "study_id bigint, status string")

_STUDY_VERSION_KEY = ["study_id", "settings"]

log = logging.getLogger(__name__)


def run_studies(
    studies: DataFrame, prices: DataFrame, store_path: str, rows_per_wave: int = 10**10
) -> int:
    """Run pending trials of valid studies, record why the others were rejected, and return the number of studies run.

    If a study's trial count increases, only the added trials run. If its period, number of trading days, thresholds or
    opening holdings change, it is recomputed and its old paths are no longer returned. Studies run in batches (waves)
    of about ``rows_per_wave`` path rows. Each wave is committed atomically, so an interruption loses at most one.
    """
    store = Store(studies.sparkSession, store_path)
    settings_hash = xxhash64(
        "start_date",
        "end_date",
        "n_days",
        "stop_loss",
        "gain_plateau",
        sort_array("opening"),
    )
    validated = materialize(
        validate_studies(studies, prices).withColumn("settings", settings_hash)
    )
    is_runnable = col("status") == STATUS_RUNNABLE
    store.replace(REJECTED_STUDIES, validated.filter(~is_runnable))
    store.upsert(
        REQUESTED_STUDIES,
        validated.withColumn(
            "n_wanted", when(is_runnable, col("n_trials")).otherwise(0)
        ),
        ["study_id"],
    )
    store.commit()

    completed = (
        store.read(COMPLETED_STUDIES)
        .groupBy(*_STUDY_VERSION_KEY)
        .agg(F.max("n_trials").alias("n_stored"))
    )
    progress = (
        validated.filter(is_runnable)
        .join(completed, _STUDY_VERSION_KEY, "left")
        .fillna(0, ["n_stored"])
    )
    n_missing = col("n_trials") - col("n_stored")
    pending = progress.filter(n_missing > 0)
    n_new_rows = F.sum(n_missing.cast("bigint") * col("n_days"))
    pending_stats = pending.agg(
        count("*"), n_new_rows, F.min("start_date"), F.max("end_date")
    )
    n_studies, n_rows, start, end = pending_stats.first()
    if not n_studies:
        return 0
    market = prepare_market(filter_period(prices, Period(start, end)))
    n_waves = math.ceil(n_rows / rows_per_wave)
    for wave_index in range(n_waves):
        wave_studies = pending.filter(
            pmod(F.hash("study_id"), lit(n_waves)) == wave_index
        )
        incremental_studies = wave_studies.withColumn("n_trials", n_missing)
        paths = simulate_studies(
            market,
            incremental_studies,
            extract_opening_holdings(wave_studies),
            first_trial=col("n_stored") + 1,
        ).paths
        saved_paths = store.append(
            PATHS, paths.withColumn("wave", lit(store.version)), sort_by=["study_id"]
        )
        file_column = substring_index("_metadata.file_path", "/", -3).alias("file")
        study_files = (
            saved_paths.select("study_id", file_column)
            .groupBy("study_id")
            .agg(collect_set("file").alias("files"))
        )
        store.append(
            COMPLETED_STUDIES,
            wave_studies.join(study_files, "study_id").withColumn(
                "wave", lit(store.version)
            ),
        )
        store.commit()
        log.info("stored wave %d of %d", wave_index + 1, n_waves)
    return n_studies


def read_study_paths(
    spark: SparkSession, store_path: str, study_id: int | None = None
) -> DataFrame:
    """Read the value paths requested by each study's latest run. With ``study_id``, scan only that study's files."""
    store = Store(spark, store_path)
    waves = (
        store.read(COMPLETED_STUDIES)
        .join(store.read(REQUESTED_STUDIES), _STUDY_VERSION_KEY, "left")
        .fillna(0, ["n_wanted"])
    )
    if study_id is None:
        paths = store.read(PATHS)
    else:
        waves = waves.filter(col("study_id") == study_id)
        files = [
            file
            for wave in waves.filter(col("n_wanted") > 0).collect()
            for file in wave.files
        ]
        paths = store.read_files(PATHS, files).filter(col("study_id") == study_id)
    trial_limits = waves.filter(col("n_trials") > col("n_wanted")).select(
        "study_id", "wave", "n_wanted"
    )
    if not trial_limits.isEmpty():
        paths = join_lookup(paths, trial_limits, ["study_id", "wave"]).filter(
            "n_wanted IS NULL OR trial_id <= n_wanted"
        )
    return paths.select("study_id", "trial_id", "trade_date", "value", "cash")


def read_rejected_studies(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the studies rejected by the latest run, with the rejection reason in ``status``."""
    return Store(spark, store_path).read(REJECTED_STUDIES)
