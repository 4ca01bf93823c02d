"""Incrementally maintained aggregates that recompute only the changed partitions of a table."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.scratch import scratch_scope
from kickcast.sources.tables import Table, first_day_of
from kickcast.sources.versions import VersionLog

log = logging.getLogger(__name__)

PARTITION_COLUMN = "slice_name"


class PartitionSummary:
    """A per-partition summary of a table, stored under the source table's path.

    ``summarise`` receives rows with ``PARTITION_COLUMN`` added and must not aggregate across
    partitions. Data folders are immutable, so a partition is recomputed exactly when its folder
    list has changed, regardless of which job rewrote it. Changing ``recipe`` invalidates the whole
    summary. Set ``sliced`` to partition a summary that is too large to rewrite on every refresh.
    """

    def __init__(
        self,
        source: Table,
        name: str,
        summarise: Callable[[DataFrame], DataFrame],
        recipe: str = "",
        sliced: bool = False,
    ):
        path = f"{source.path}/summaries/{name}"
        partition_date = F.col(PARTITION_COLUMN).try_cast("date")
        self._source = source
        self._summarise = summarise
        self._recipe = recipe
        self._rows = Table(
            source.spark, path, partition_date if sliced else None, "day"
        )
        self._basis = VersionLog(source.spark, f"{path}/basis")

    def exists(self) -> bool:
        return self._basis.latest() is not None

    def read(self) -> DataFrame:
        """Refresh the summary and return it."""
        self.refresh()
        return self._rows.read()

    def refresh(self) -> None:
        with scratch_scope(self._source.spark):
            self._refresh()

    def _refresh(self) -> None:
        last_refresh = self._basis.latest()
        folders = self._source.slice_folders()
        if last_refresh is None or last_refresh["recipe"] != self._recipe:
            summary_df = self._summary_of(self._source.read())
            self._rows.replace(summary_df, ranged=self._source.is_coarse())
        elif stale := [
            key
            for key in folders | last_refresh["of"]
            if folders.get(key) != last_refresh["of"].get(key)
        ]:
            log.info(
                "Summarising %d of %d slices of %s",
                len(stale),
                len(folders),
                self._source.path,
            )
            stale_days = list(map(first_day_of, stale))
            self._rows.update(
                self._summary_of(self._source.read(stale_days)),
                lambda existing_df, new_df: existing_df.filter(
                    ~F.col(PARTITION_COLUMN).isin(stale)
                ).unionByName(new_df),
                touching=stale_days,
            )
        else:
            return
        # Publish the refresh metadata last, so a retry recomputes the same partitions.
        self._basis.publish(last_refresh, recipe=self._recipe, of=folders)

    def _summary_of(self, df: DataFrame) -> DataFrame:
        return self._summarise(
            df.withColumn(PARTITION_COLUMN, self._source.slice_name())
        )
