"""Versioned storage for models and their held-out evaluation scores."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from kickcast.sources.versions import VersionLog, new_data_folder

log = logging.getLogger(__name__)

Scores = Mapping[str, float | None]


class ModelStore:
    """Versioned store for one model. A version is committed only after all its files are saved."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._versions = VersionLog(spark, self.path)

    def publish(self, save: Callable[[str], None], scores: Scores) -> None:
        """Write the model to a new folder using ``save`` and commit it as the current version."""
        base_version = self._versions.latest()
        folder = new_data_folder()
        save(f"{self.path}/{folder}")
        self._versions.publish(base_version, folder=folder, scores=dict(scores))
        log.info("Saved %s with the held-out scores %s", self.path, dict(scores))

    def current_folder(self) -> str:
        return f"{self.path}/{self._versions.current()['folder']}"

    def scores(self) -> Scores:
        return self._versions.current()["scores"]
