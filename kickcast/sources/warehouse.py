"""The warehouse directory that jobs write to, and the storage layout of each table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.dates import from_date_key, iso_date, utc_date
from kickcast.sources.archive import OddsArchive
from kickcast.sources.inputs import Inputs
from kickcast.sources.mappings import MappingStore
from kickcast.sources.tables import Grain, Table
from kickcast.sources.versions import Sweeper, VersionLog, new_data_folder


def _typed_match_date() -> Column:
    return F.col("match_date")


def _parse_match_date() -> Column:
    return iso_date(F.col("match_date"))


def _load_date() -> Column:
    return utc_date("loaded_at")


# Partition date expression for each table that grows over time.
_PARTITION_DATE_EXPRS: dict[str, Callable[[], Column]] = {
    "raw_results": from_date_key,
    "stg_results": from_date_key,
    "fact_match_predictions": from_date_key,
    "fact_match_results": from_date_key,
    "live_results": from_date_key,
    "live_scoreboard": from_date_key,
    "seen_finals": from_date_key,
    "stg_weekly_odds": _parse_match_date,
    "live_prices": _parse_match_date,
    "fact_bookmakers_odds": _typed_match_date,
    "seen_quotes": _typed_match_date,
    "quote_results": _typed_match_date,
    "seen_odds_rows": _load_date,
    "odds_archive": _load_date,
}
_QUARANTINE_PARTITION_DATE_EXPRS: dict[str, Callable[[], Column]] = {
    "raw_results": from_date_key,
    "fact_bookmakers_odds": _parse_match_date,
    "odds_archive": lambda: utc_date("pulled_at"),
}
# Tables that track the date of each partition's latest ``update_date``.
_HIGH_WATER_MARK_TABLES = {"raw_results", "stg_results", "stg_weekly_odds"}
# Files are sorted by whichever of these columns the table has.
_FILE_SORT_COLUMNS = ["league", "home", "home_team"]


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables under ``root`` for a single run.

    ``grain`` applies only to newly created tables. Use a finer grain for higher daily volumes,
    since an update rewrites every affected partition.
    """

    spark: SparkSession
    root: str
    grain: Grain = "month"
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    sweeper: Sweeper | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table(self, name: str) -> Table:
        partition_date = (
            _PARTITION_DATE_EXPRS[name]() if name in _PARTITION_DATE_EXPRS else None
        )
        # Predictions are generated and overwritten one week at a time.
        grain = "week" if name == "fact_match_predictions" else self.grain
        changed_on = (
            utc_date("update_date") if name in _HIGH_WATER_MARK_TABLES else None
        )
        path = f"{self._home_of(name)}/{name}"
        return Table(
            self.spark,
            path,
            partition_date,
            grain,
            self.sweeper,
            changed_on,
            _FILE_SORT_COLUMNS,
        )

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected while loading table ``name``."""
        partition_date = (
            _QUARANTINE_PARTITION_DATE_EXPRS[name]()
            if name in _QUARANTINE_PARTITION_DATE_EXPRS
            else None
        )
        path = f"{self._home_of(name)}/quarantine/{name}"
        return Table(self.spark, path, partition_date, self.grain, self.sweeper)

    def odds_archive(self) -> OddsArchive:
        return OddsArchive(self.table("odds_archive"))

    @contextmanager
    def replacing(self, table_names: Iterable[str]) -> Iterator[Warehouse]:
        """Yield an empty staging warehouse and swap in its ``table_names`` on exit.

        The tables and their quarantine tables are swapped atomically, so related tables stay
        consistent. If the block raises, the current tables are unchanged.
        """
        base = self._moves().latest()
        staging_folder = f"refreshes/{new_data_folder()}"
        yield replace(self, root=f"{self.root}/{staging_folder}")
        locations = (base["homes"] if base else {}) | dict.fromkeys(
            table_names, staging_folder
        )
        self._moves().publish(base, homes=locations)

    def mappings(self) -> MappingStore:
        return MappingStore(self.spark, f"{self.root}/mappings")

    def on_top_of(self, inputs: Inputs) -> Inputs:
        """Return ``inputs`` overlaid with the data ingested into the warehouse.

        Results and mappings in the warehouse override those in ``inputs``. The latest odds pull
        and all archived pulls are unioned with the input odds loads.
        """
        overrides = {}
        if self.table("raw_results").exists():
            overrides["raw_results"] = self["raw_results"]
        latest_pull_df = self.table("raw_weekly_odds").read_or(None)
        if odds_dfs := self.odds_archive().together_with(
            inputs.optional("raw_weekly_odds"), latest_pull_df
        ):
            overrides["raw_weekly_odds"] = reduce(DataFrame.unionByName, odds_dfs)
        if self.mappings().exists():
            overrides |= self.mappings().read()._asdict()
        return inputs.substituting(**overrides)

    def stamped(self, df: DataFrame, column: str = "update_date") -> DataFrame:
        """Set ``column`` to this run's timestamp."""
        return df.withColumn(column, F.lit(self.run_time))

    def _moves(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.root}/refreshes")

    def _home_of(self, name: str) -> str:
        last_refresh = self._moves().latest()
        folder = last_refresh and last_refresh["homes"].get(name)
        return f"{self.root}/{folder}" if folder else self.root
