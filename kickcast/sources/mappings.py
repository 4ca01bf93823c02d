"""The league and team mappings, published together as CSV."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from kickcast.parallelism import run_concurrently
from kickcast.sources.csv_files import read_csv, write_csv
from kickcast.sources.inputs import Inputs
from kickcast.sources.schemas import INPUT_SCHEMAS
from kickcast.sources.versions import VersionLog, new_data_folder


class Mappings(NamedTuple):
    """Lookup tables that map the odds service's league and team names to those in the results."""

    league_names: DataFrame
    team_names: DataFrame

    @classmethod
    def of(cls, inputs: Inputs) -> Mappings:
        return cls(inputs["league_names"], inputs["team_names"])


class MappingStore:
    """Versioned storage that publishes both mappings atomically to keep them consistent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = VersionLog(spark, self.path)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def current_folder(self) -> str:
        """Return the folder that holds the current ``league_names`` and ``team_names`` files."""
        return f"{self.path}/{self._versions.current()['folder']}"

    def read(self) -> Mappings:
        folder = self.current_folder()
        return Mappings._make(
            read_csv(self.spark, f"{folder}/{name}", INPUT_SCHEMAS[name])
            for name in Mappings._fields
        )

    def replace(self, mappings: Mappings) -> None:
        base_version = self._versions.latest()
        folder = new_data_folder()
        writes = [
            partial(write_csv, _sort_by_id(df), f"{self.path}/{folder}/{name}")
            for name, df in mappings._asdict().items()
        ]
        run_concurrently(self.spark, *writes)
        self._versions.publish(base_version, folder=folder)


def _sort_by_id(df: DataFrame) -> DataFrame:
    """Rebalance a mapping to minimize output files and sort each by ID for readability."""
    return df.hint("rebalance").sortWithinPartitions(df.columns[0])
