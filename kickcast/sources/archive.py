"""The historical archive of all pulled odds, and its manifest."""

from __future__ import annotations

from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.dates import from_unix_micros
from kickcast.sources.tables import Table
from kickcast.sources.versions import VersionLog


class PullReport(NamedTuple):
    payloads: int
    failed: int
    unreadable: int


class OddsArchive:
    """Raw price rows, partitioned by load date. Timestamps are in UTC.

    Writes are idempotent and happen before the manifest is updated, so anything an interrupted
    run did not record can safely be reprocessed.
    """

    def __init__(self, table: Table):
        self.table = table
        self._record = VersionLog(table.spark, f"{table.path}/contents")

    def pulls(self) -> dict[datetime, PullReport]:
        """Return the pulls recorded in the manifest, including those that returned no prices."""
        entries = self._contents()["pulls"].items()
        return {
            datetime.fromisoformat(ts): PullReport(*counts) for ts, counts in entries
        }

    def add_loads(self, loads: DataFrame) -> None:
        """Archive flat loads newer than the high-water mark.

        A recorded pull takes precedence over a load with the same timestamp.
        """
        loads = self._not_taken(loads)
        max_loaded_at_micros = loads.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        if max_loaded_at_micros is not None:
            new_rows = self._not_pulled(loads)
            self.table.update(new_rows, _replace_loads)
            self._note(loads_through=from_unix_micros(max_loaded_at_micros).isoformat())

    def write_pull(self, pulled_at: datetime, prices: DataFrame) -> None:
        """Overwrite the pull's rows with ``prices``, even if ``prices`` is empty."""
        self.table.update(
            prices,
            lambda stored, new: stored.filter(
                F.col("loaded_at") != pulled_at
            ).unionByName(new),
            touching=[pulled_at.date()],
        )

    def record_pull(self, pulled_at: datetime, report: PullReport) -> None:
        self._note(pulls=self._contents()["pulls"] | {pulled_at.isoformat(): report})

    def together_with(
        self, loads: DataFrame | None, pull: DataFrame | None
    ) -> list[DataFrame]:
        """Return the archived rows plus any rows of ``loads`` and ``pull`` not yet archived."""
        dfs = [
            self.table.read_or(None),
            None if loads is None else self._not_taken(loads),
            None if pull is None else self._not_pulled(pull),
        ]
        return [df for df in dfs if df is not None]

    def _not_taken(self, loads: DataFrame) -> DataFrame:
        high_water_mark = self._contents()["loads_through"]
        if high_water_mark is None:
            return loads
        return loads.filter(
            F.col("loaded_at") > datetime.fromisoformat(high_water_mark)
        )

    def _not_pulled(self, df: DataFrame) -> DataFrame:
        pull_timestamps = list(self.pulls())
        return (
            df.filter(~F.col("loaded_at").isin(pull_timestamps))
            if pull_timestamps
            else df
        )

    def _contents(self) -> dict[str, Any]:
        return self._record.latest() or {
            "version": 0,
            "loads_through": None,
            "pulls": {},
        }

    def _note(self, **changes: Any) -> None:
        base_version = self._contents()
        manifest = {
            name: base_version[name] for name in ("loads_through", "pulls")
        } | changes
        self._record.publish(base_version, **manifest)


def _replace_loads(stored: DataFrame, loads: DataFrame) -> DataFrame:
    unchanged = stored.join(
        loads.select("loaded_at").distinct(), "loaded_at", "left_anti"
    )
    return loads.unionByName(unchanged)
