"""The input tables of a run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from kickcast.sources.csv_files import read_csv
from kickcast.sources.folders import Folder
from kickcast.sources.schemas import INPUT_SCHEMAS

# Manually maintained lookup tables, which may be supplied as CSV.
MANUAL_INPUTS = ("league_names", "team_names", "country_flags")


@dataclass(frozen=True)
class Inputs:
    """Reads input tables stored under ``folder`` as ``<name>.parquet`` files or directories.

    A manually maintained table is read from ``<name>.csv`` instead if that exists.
    """

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame | None] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.substitutes:
            return self.substitutes[name]
        if self._is_csv(name):
            return read_csv(
                self.spark, f"{self.folder}/{name}.csv", INPUT_SCHEMAS[name]
            )
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def optional(self, name: str) -> DataFrame | None:
        """Return the table, or None if it does not exist."""
        is_present = (
            name in self.substitutes
            or self._is_csv(name)
            or self._has(f"{name}.parquet")
        )
        return self[name] if is_present else None

    def substituting(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden by the output of an upstream step."""
        return replace(self, substitutes={**self.substitutes, **tables})

    def without(self, *names: str) -> Inputs:
        """Return a copy that treats the named optional tables as missing."""
        return replace(self, substitutes={**self.substitutes, **dict.fromkeys(names)})

    def _is_csv(self, name: str) -> bool:
        return name in MANUAL_INPUTS and self._has(f"{name}.csv")

    def _has(self, file_name: str) -> bool:
        return Folder(self.spark, self.folder).has(file_name)
