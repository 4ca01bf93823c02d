"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are read several times, or that feed the next iteration of a loop, are written there as
Parquet. This truncates their lineage, protects against executor loss and gives the optimizer
accurate size statistics, so Spark only broadcasts results that really are small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kickcast.sources.folders import Folder

# This process's scratch directories, keyed by checkpoint root.
_app_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the folder that all executors can reach: the one in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kickcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, cleaned up when the scope or application exits."""
    return f"{_scope.get() or _get_app_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit. Intended for long-running jobs."""
    path, cleanup = Folder(spark, _get_app_folder(spark)).removable_subfolder()
    token = _scope.set(path)
    try:
        yield
    finally:
        _scope.reset(token)
        cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(rows.observe(observation, *metric_columns))
    return materialized, observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._discard_previous: Callable[[], object] = lambda: None

    def store(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``rows`` and compute metrics with ``materialize_measured``.

        The previous checkpoint is deleted, so its DataFrame can no longer be read.
        """
        spark = rows.sparkSession
        path, cleanup = Folder(
            spark, _scope.get() or _get_app_folder(spark)
        ).removable_subfolder()
        token = _scope.set(path)
        try:
            result = materialize_measured(rows, **metrics)
        finally:
            _scope.reset(token)
        self._discard_previous()
        self._discard_previous = cleanup
        return result


def _get_app_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    if root not in _app_folders:
        _app_folders[root] = Folder(spark, root).subfolder_until_exit()
    return _app_folders[root]
