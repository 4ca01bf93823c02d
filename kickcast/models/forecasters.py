"""MLlib alternatives to the fixed formula, trained on the same features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.outcomes import choose_by_result, most_likely_outcome
from kickcast.models.features import FEATURES, with_features
from kickcast.models.holdout import evaluate_goals, evaluate_outcomes, split_by_cutoff
from kickcast.models.mllib import fit_stages
from kickcast.models.store import ModelStore
from kickcast.scratch import materialize
from kickcast.sources.schemas import OUTCOMES, PROBABILITIES

_REG_PARAM = 1e-3
# Probability floor, which applies even to outcomes that never occurred in training.
_MIN_PROBABILITY = 1e-6


def train_outcome_classifier(
    results: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Fit and save a multinomial logistic regression; forecast matches on or after ``cutoff``."""
    training, holdout = split_by_cutoff(materialize(with_features(results)), cutoff)
    label_metadata = {"ml_attr": {"type": "nominal", "vals": OUTCOMES}}
    label = choose_by_result(F.lit(0.0), F.lit(1.0), F.lit(2.0)).alias(
        "label", metadata=label_metadata
    )
    classifier = LogisticRegression(family="multinomial", regParam=_REG_PARAM)
    model = fit_stages(training.select(*FEATURES, label), _assembler(), classifier)
    forecasts = forecast_outcomes(model, holdout)
    store.publish(model.save, evaluate_outcomes(forecasts))
    return forecasts


def forecast_outcomes(model: PipelineModel, matches: DataFrame) -> DataFrame:
    """Add the three outcome probabilities and ``bet``. ``matches`` must contain ``FEATURES``."""
    raw_probabilities = vector_to_array(F.col("probability"))
    smoothed_probabilities = {
        name: _MIN_PROBABILITY
        + (1 - len(OUTCOMES) * _MIN_PROBABILITY) * F.col("learned")[index]
        for index, name in enumerate(PROBABILITIES)
    }
    forecasts = (
        model.transform(matches)
        .withColumn("learned", raw_probabilities)
        .withColumns(smoothed_probabilities)
    )
    bet = most_likely_outcome(*[F.col(name) for name in PROBABILITIES], tie=0.0)
    return forecasts.select(*matches.columns, *PROBABILITIES, bet.alias("bet"))


def train_goals_regression(
    results: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Fit and save a Poisson regression for each side; forecast matches on or after ``cutoff``."""
    training, holdout = split_by_cutoff(materialize(with_features(results)), cutoff)
    regressors = [
        GeneralizedLinearRegression(
            family="poisson",
            labelCol=label_col,
            predictionCol=prediction_col,
            regParam=_REG_PARAM,
            tol=1e-4,
        )
        for label_col, prediction_col in (("goals_home", "phg"), ("goals_away", "pag"))
    ]
    model = fit_stages(training, _assembler(), *regressors)
    forecasts = forecast_goals(model, holdout)
    store.publish(model.save, evaluate_goals(forecasts))
    return forecasts


def forecast_goals(model: PipelineModel, matches: DataFrame) -> DataFrame:
    """Add the predicted goals ``phg`` and ``pag``. ``matches`` must contain ``FEATURES``."""
    return model.transform(matches).select(*matches.columns, "phg", "pag")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="features")
