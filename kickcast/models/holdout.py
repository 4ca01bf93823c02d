"""Time-based train/holdout splits and forecast evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.dates import date_key_of
from kickcast.functions.outcomes import (
    actual_outcome,
    is_finished,
    most_likely_outcome,
    log_loss,
)
from kickcast.models.store import Scores
from kickcast.sources.schemas import PROBABILITIES


def split_by_cutoff(matches: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into training (finished matches before ``cutoff``) and holdout (all on or after it)."""
    is_before_cutoff = F.col("date_key") < date_key_of(cutoff)
    training = matches.filter(is_before_cutoff & is_finished())
    if training.isEmpty():
        raise ValueError(f"There is no finished match before {cutoff} to learn from.")
    return training, matches.filter(~is_before_cutoff)


def evaluate_outcomes(forecasts: DataFrame) -> Scores:
    probabilities = [F.col(name) for name in PROBABILITIES]
    metrics = forecasts.filter(is_finished()).agg(
        F.count("*").alias("matches"),
        F.avg(log_loss(probabilities)).alias("log_loss"),
        F.avg(
            (most_likely_outcome(*probabilities) == actual_outcome()).cast("int")
        ).alias("accuracy"),
    )
    return metrics.first().asDict()


def evaluate_goals(forecasts: DataFrame) -> Scores:
    home_error = F.col("phg") - F.col("goals_home")
    away_error = F.col("pag") - F.col("goals_away")
    metrics = forecasts.filter(is_finished()).agg(
        F.count("*").alias("matches"),
        F.avg((home_error * home_error + away_error * away_error) / 2).alias(
            "mean_squared_error"
        ),
    )
    return metrics.first().asDict()
