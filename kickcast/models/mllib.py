"""Helpers for fitting MLlib pipelines."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from kickcast.scratch import new_scratch_path, scratch_scope


def fit_stages(df: DataFrame, *stages: Estimator | Transformer) -> PipelineModel:
    """Fit the stages as a pipeline and return a model that can be serialized to executors.

    A fitted stage keeps a training summary, which references the session. In Spark 4.1 a session
    cannot be serialized once it has observed any metric. Saving and reloading drops the summaries.
    """
    model = Pipeline(stages=list(stages)).fit(df)
    with scratch_scope(df.sparkSession):
        path = new_scratch_path(df.sparkSession)
        model.save(path)
        return PipelineModel.load(path)
