"""Atomic commits for data folders written by Spark.

Data is always written to a new folder. A small numbered JSON manifest then lists the folders in the
new version. Readers use the highest-numbered manifest, so they never see a partial write, a failed
run leaves the table unchanged, and a job can read the version it is replacing.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Callable, Iterable
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from kickcast.sources.folders import Folder


class VersionLog:
    """Commit log for one path, with versions numbered from 1. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._log = Folder(spark, f"{path}/versions")

    def latest(self) -> dict[str, Any] | None:
        """Return the latest manifest, including its ``version`` number, or None if there is none."""
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_unused
            )
            - 1
        )
        return (
            json.loads(self._log.read_text(_version_file_name(number)))
            if number
            else None
        )

    def current(self) -> dict[str, Any]:
        """Return the latest manifest, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self._path}")
        return version

    def publish(self, base: dict[str, Any] | None, **metadata: Any) -> None:
        """Commit the version after ``base``, failing if a concurrent writer already has."""
        number = base["version"] + 1 if base else 1
        self._log.create_text(
            _version_file_name(number), json.dumps({"version": number, **metadata})
        )

    def _is_unused(self, number: int) -> bool:
        return not self._log.has(_version_file_name(number))


class Sweeper:
    """Deletes superseded table data during long-running jobs such as streams.

    A data folder is deleted once none of the table's last ``kept_versions`` versions references it.
    Only folders created by this instance are deleted; data from earlier runs is retained.
    """

    def __init__(self, kept_versions: int):
        if kept_versions < 2:
            raise ValueError(
                "Keep two versions or more, as jobs read the one that they replace."
            )
        self._made: dict[str, dict[str, Callable[[], bool]]] = defaultdict(dict)
        self._in_use: dict[str, deque[set[str]]] = defaultdict(
            lambda: deque(maxlen=kept_versions)
        )

    def new_data_folder(self, spark: SparkSession, path: str) -> str:
        """Register a new data folder for cleanup and return its location relative to ``path``."""
        parent_path, delete_fn = Folder(spark, f"{path}/data").removable_subfolder()
        folder = f"{parent_path}/rows".removeprefix(f"{path}/")
        self._made[path][folder] = delete_fn
        return folder

    def sweep(self, path: str, committed_folders: Iterable[str]) -> None:
        """Record a new version's data folders and delete those no retained version references."""
        self._in_use[path].append(set(committed_folders))
        for folder in self._made[path].keys() - set().union(*self._in_use[path]):
            self._made[path].pop(folder)()


def new_data_folder() -> str:
    """Return a unique relative path for a new data folder."""
    return f"data/{uuid4().hex}"


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
