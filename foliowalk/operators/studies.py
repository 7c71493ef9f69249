"""Validate Monte Carlo study settings against price data and build the opening portfolios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from foliowalk.functions.numbers import is_finite
from foliowalk.operators.holdings import with_purchase_price
from foliowalk.operators.prices import trading_days
from foliowalk.operators.skew import replicate_rows
from foliowalk.settings import Rule, Study

STATUS_RUNNABLE = "ok"


def with_defaults(studies: DataFrame) -> DataFrame:
    """Fill null thresholds and trial counts with defaults. NaN thresholds are invalid, not missing, so they are kept."""
    defaults = {
        "stop_loss": Rule.stop_loss,
        "gain_plateau": Rule.gain_plateau,
        "n_trials": Study.n_trials,
    }
    return studies.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def _has_valid_settings() -> Column:
    return (col("n_trials") >= 1) & is_finite("stop_loss") & is_finite("gain_plateau")


def opening_holdings(studies: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each study's opening holdings: one share of each distinct listed ticker priced on its start date."""
    requested_holdings = studies.select(
        "study_id",
        explode(array_distinct("tickers")).alias("ticker"),
        col("start_date").alias("purchase_date"),
        lit(Study.shares).alias("shares"),
    )
    return with_purchase_price(requested_holdings, prices).filter(
        col("purchase_price").isNotNull()
    )


def validate_studies(studies: DataFrame, prices: DataFrame) -> DataFrame:
    """Apply defaults and add each study's validation ``status``, opening portfolio size and output row count.

    ``opening`` is an array of the study's opening holdings, bounded by the length of its ticker list.
    """
    opening = (
        opening_holdings(studies, prices)
        .groupBy("study_id")
        .agg(
            count("*").cast("int").alias("n_opening"),
            F.sum("purchase_price").alias("opening_value"),
            collect_list(
                struct("ticker", "purchase_date", "shares", "purchase_price")
            ).alias("opening"),
        )
    )
    study_days = F.filter(
        "days", lambda day: day.between(col("start_date"), col("end_date"))
    )
    status = (
        when(~_has_valid_settings(), "bad_settings")
        .when(col("n_days") == 0, "empty_period")
        .when(~array_contains("days", col("start_date")), "closed_start")
        .when(col("n_opening") == 0, "no_opening_price")
        .otherwise(STATUS_RUNNABLE)
    )
    n_rows = when(
        col("status") == STATUS_RUNNABLE, col("n_trials").cast("bigint") * col("n_days")
    ).otherwise(0)
    return (
        with_defaults(studies)
        .join(opening, "study_id", "left")
        .fillna(0, ["n_opening", "opening_value"])
        .withColumn("days", trading_days(prices).scalar())
        .withColumn("n_days", size(study_days))
        .withColumn("status", status)
        .withColumn("n_rows", n_rows)
        .drop("days")
    )


def extract_opening_holdings(validated_studies: DataFrame) -> DataFrame:
    """Explode the opening holdings collected by :func:`validate_studies`, without rescanning the prices."""
    return validated_studies.select("study_id", inline("opening"))


def replicate_trials(df: DataFrame, first_trial: Column | int = 1) -> DataFrame:
    """Replicate each study row ``n_trials`` times, numbered by ``trial_id`` and distributed across partitions."""
    return replicate_rows(df, "study_id", "n_trials", "trial_id", first_trial)


def open_positions(studies: DataFrame, prices: DataFrame) -> DataFrame:
    """Return a copy of each study's opening holdings per trial, with the purchase ``price``."""
    valid_studies = with_defaults(studies).filter(
        _has_valid_settings() & (col("start_date") <= col("end_date"))
    )
    opening = opening_holdings(valid_studies, prices).join(
        valid_studies.select("study_id", "n_trials"), "study_id"
    )
    return replicate_trials(opening).select(
        "study_id",
        "trial_id",
        "ticker",
        "purchase_date",
        "shares",
        col("purchase_price").alias("price"),
    )
