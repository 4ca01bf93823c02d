"""Parquet tables with atomic writes and incremental updates by date partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickcast.functions.dates import monday_of
from kickcast.sources.drift import resolve_common_types, cast_columns
from kickcast.sources.versions import Sweeper, VersionLog, new_data_folder

Grain = Literal["month", "week", "day"]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_Version = dict[str, Any]
_PartitionFolders = dict[str, list[str]]
_HighWaterMarks = dict[str, str]
_UNDATED_PARTITION = "undated"
# Few names repeat exactly within a partition, so most of the size reduction comes from the codec.
_CODEC = "zstd"


def first_day_of(slice_name: str) -> date | None:
    return None if slice_name == _UNDATED_PARTITION else date.fromisoformat(slice_name)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    # With an empty range, the limit would be optimized away and joins against it would still run.
    return spark.range(1).select(*columns).limit(0)


class Table:
    """A versioned Parquet table.

    If ``day`` is set, rows are partitioned by the month, week or day of that date, and an update
    reads and rewrites only the affected partitions (called slices in the API and on disk). The
    date must be derived from the table's key, so that a key cannot move between partitions.
    ``grain`` is fixed when the table is created.

    Writes accept an increasing ``batch_id``. It is committed atomically with the data, so a batch
    replayed after a restart is skipped. Without a ``sweeper``, all versions are retained. If
    ``changed_on`` is set, its maximum per partition is also committed as a high-water mark.

    Writes may add columns or widen types; see ``drift``. Existing data folders are not rewritten,
    but are converted to the current schema on read.

    Rows are shuffled by partition before writing to avoid small files. Pass ``ranged`` to skip the
    shuffle if the input is already range-partitioned by date. If the table ``is_coarse``, any large
    Spark partitions work equally well. Each partition's files are sorted by ``order`` to improve
    compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: Column | None = None,
        grain: Grain = "month",
        sweeper: Sweeper | None = None,
        changed_on: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._day = day
        self._sweeper = sweeper
        self._changed_on = changed_on
        self._order = order
        self._versions = VersionLog(spark, self.path)
        self._unwritten = {"version": 0, "grain": grain, "batch_id": -1, "folders": {}}

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the partitions that cover ``days``."""
        version = self._versions.current()
        partitions = (
            version["folders"] if days is None else self._slices_of(version, days)
        )
        return self._scan(version, partitions)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` would be written to."""
        version = self._versions.current()
        return self._scan(version, self._slices_of(version, rows))

    def read_or(self, fallback: DataFrame | None) -> DataFrame | None:
        """Read the current version, or return ``fallback`` if the table does not exist."""
        return self.read() if self.exists() else fallback

    def slice_starts(self) -> list[date]:
        """Return the sorted start dates of all non-empty date partitions."""
        partitions = self._versions.current()["folders"].keys() - {_UNDATED_PARTITION}
        return sorted(map(date.fromisoformat, partitions))

    def grain(self) -> Grain:
        return self._current()["grain"]

    def is_coarse(self) -> bool:
        """Return whether there are few enough partitions for every task to write a file to each."""
        return self.grain() == "month"

    def schema(self) -> StructType:
        return StructType.fromJson(self._versions.current()["schema"])

    def slice_name(self) -> Column:
        """Return an expression for each row's partition name."""
        return self._slice(self._current())

    def slice_folders(self) -> _PartitionFolders:
        """Return each partition's data folders, relative to ``path``."""
        return self._versions.current()["folders"]

    def layouts(self) -> list[tuple[StructType, list[str]]]:
        """Return the data folders, grouped by the schema they were written with."""
        version = self._versions.current()
        return _group_folders_by_schema(version, version["folders"])

    def last_changes(self) -> dict[date | None, date]:
        """Map each partition's start date to its high-water mark (maximum ``changed_on``).

        Uses version metadata, scanning only partitions that have no recorded mark, such as those
        written without ``changed_on``.
        """
        version = self._versions.current()
        marks = version.get("marks", {})
        if unmarked_partitions := version["folders"].keys() - marks.keys():
            by_partition = self._scan(version, unmarked_partitions).groupBy(
                self._slice(version)
            )
            marks |= dict(
                by_partition.agg(F.max(self._changed_on).cast("string")).collect()
            )
        return {
            first_day_of(name): date.fromisoformat(day)
            for name, day in marks.items()
            if day
        }

    def changed_since(self, day: date) -> list[date | None]:
        """Return the start dates of partitions whose high-water mark is on or after ``day``."""
        return [start for start, mark in self.last_changes().items() if mark >= day]

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, ranged: bool = False
    ) -> None:
        """Overwrite the table with ``rows``."""
        base = self._current()
        if not _has_applied(base, batch_id):
            self._commit(base, rows, {}, batch_id, ranged)

    def append(
        self, rows: DataFrame, batch_id: int | None = None, ranged: bool = False
    ) -> None:
        """Append ``rows`` without rewriting existing data."""
        self.update(rows, _add_missing_columns, batch_id, touching=[], ranged=ranged)

    def update(
        self,
        batch_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None = None,
        initial: DataFrame | None = None,
        touching: DataFrame | Iterable[date | None] | None = None,
        ranged: bool = False,
    ) -> None:
        """Overwrite the partitions affected by a batch with ``merge_fn(existing_df, batch_df)``.

        To select partitions explicitly, pass rows or dates as ``touching``. These should also cover
        the batch's own partitions.

        A new table starts from ``initial``, or empty if it is not given. Columns added by
        ``merge_fn`` read as null in other partitions. ``batch_df`` is evaluated more than once, so
        it should be cheap to scan. Incompatible types raise ``TypeDriftError`` before any write.
        """
        base = self._current()
        if _has_applied(base, batch_id):
            return
        if base is self._unwritten:
            existing_df = (
                empty_frame(self.spark, batch_df.schema) if initial is None else initial
            )
            types = resolve_common_types(existing_df, batch_df)
            merged_df = merge_fn(
                cast_columns(existing_df, types), cast_columns(batch_df, types)
            )
            self._commit(base, merged_df, {}, batch_id, ranged)
            return
        types = self._common_types(base, batch_df)
        affected = self._slices_of(base, batch_df if touching is None else touching)
        merged_df = merge_fn(
            cast_columns(self._scan(base, affected), types),
            cast_columns(batch_df, types),
        )
        retained_folders = {
            name: folders
            for name, folders in base["folders"].items()
            if name not in affected
        }
        self._commit(
            base,
            cast_columns(merged_df, self._common_types(base, merged_df)),
            retained_folders,
            batch_id,
            ranged,
        )

    def _current(self) -> _Version:
        return self._versions.latest() or self._unwritten

    def _common_types(self, version: _Version, rows: DataFrame) -> dict[str, str]:
        # Avoid listing all of the table's folders unless a column type differs.
        stored_types = _get_column_types(StructType.fromJson(version["schema"]))
        if all(
            stored_types.get(name, dtype) == dtype
            for name, dtype in _get_column_types(rows.schema).items()
        ):
            return {}
        return resolve_common_types(self._scan(version, version["folders"]), rows)

    def _slice(self, version: _Version) -> Column:
        if self._day is None:
            return F.lit(_UNDATED_PARTITION)
        start = (
            self._day
            if version["grain"] == "day"
            else F.trunc(self._day, version["grain"])
        )
        return F.coalesce(start.cast("string"), F.lit(_UNDATED_PARTITION))

    def _slices_of(
        self, version: _Version, rows: DataFrame | Iterable[date | None]
    ) -> set[str]:
        if not isinstance(rows, DataFrame):
            return {
                _get_partition_name(
                    None if self._day is None else day, version["grain"]
                )
                for day in rows
            }
        if self._day is None:
            return {_UNDATED_PARTITION}
        return set(rows.agg(F.collect_set(self._slice(version))).first()[0])

    def _scan(self, version: _Version, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        dfs = []
        for file_schema, folders in _group_folders_by_schema(version, partitions):
            df = self.spark.read.schema(file_schema).parquet(
                *[f"{self.path}/{f}" for f in folders]
            )
            dfs.append(df if file_schema == schema else df.to(schema.toNullable()))
        return reduce(DataFrame.union, dfs) if dfs else empty_frame(self.spark, schema)

    def _write(
        self, base: _Version, rows: DataFrame, ranged: bool
    ) -> tuple[dict[str, str], _HighWaterMarks]:
        """Write ``rows`` to a new folder and return each partition's path and high-water mark."""
        cleaner = self._sweeper
        folder = (
            cleaner.new_data_folder(self.spark, self.path)
            if cleaner
            else new_data_folder()
        )
        if self._day is None:
            rows.write.parquet(f"{self.path}/{folder}", compression=_CODEC)
            return {_UNDATED_PARTITION: folder}, {}
        observation = Observation()
        change_date = F.coalesce(F.lit(self._changed_on).cast("string"), F.lit(""))
        output_df = rows.withColumn("slice", self._slice(base))
        (
            # Rebalancing coalesces small partitions and splits large ones across tasks.
            (output_df if ranged else output_df.hint("rebalance", "slice"))
            .sortWithinPartitions(
                "slice", *[name for name in self._order if name in rows.columns]
            )
            .observe(
                observation,
                F.collect_set(F.concat_ws("/", "slice", change_date)).alias("days"),
            )
            .write.partitionBy("slice")
            .parquet(f"{self.path}/{folder}", compression=_CODEC)
        )
        marks = dict(entry.split("/") for entry in sorted(observation.get["days"]))
        folders = {name: f"{folder}/slice={name}" for name in marks}
        return folders, {} if self._changed_on is None else marks

    def _commit(
        self,
        base: _Version,
        rows: DataFrame,
        retained_folders: _PartitionFolders,
        batch_id: int | None,
        ranged: bool = False,
    ) -> None:
        """Write ``rows`` and commit them with ``retained_folders`` as the version after ``base``."""
        new_folders, new_marks = self._write(base, rows, ranged)
        folders = retained_folders | {
            name: [*retained_folders.get(name, []), folder]
            for name, folder in new_folders.items()
        }
        referenced_folders = {
            folder
            for partition_folders in folders.values()
            for folder in partition_folders
        }
        marks = {
            name: mark
            for name, mark in base.get("marks", {}).items()
            if name in retained_folders
        }
        self._versions.publish(
            base,
            grain=base["grain"],
            batch_id=base["batch_id"] if batch_id is None else batch_id,
            schema=rows.schema.jsonValue(),
            folders=folders,
            marks={
                name: mark
                for name, mark in (marks | new_marks).items()
                if len(folders[name]) == 1
            },
            older=_get_older_schema_groups(base, retained_folders, rows.schema),
        )
        if self._sweeper:
            self._sweeper.sweep(
                self.path, (folder.split("/slice=")[0] for folder in referenced_folders)
            )


def _has_applied(version: _Version, batch_id: int | None) -> bool:
    return batch_id is not None and batch_id <= version["batch_id"]


def _add_missing_columns(no_rows: DataFrame, rows: DataFrame) -> DataFrame:
    return no_rows.unionByName(rows, allowMissingColumns=True)


def _get_partition_name(day: date | None, grain: Grain) -> str:
    if day is None:
        return _UNDATED_PARTITION
    start_dates = {"month": day.replace(day=1), "week": monday_of(day), "day": day}
    return start_dates[grain].isoformat()


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _group_folders_by_schema(
    version: _Version, partitions: Iterable[str]
) -> list[tuple[StructType, list[str]]]:
    remaining = {
        folder for name in partitions for folder in version["folders"].get(name, [])
    }
    groups = []
    for schema, folders in [
        *version.get("older", []),
        (version.get("schema"), remaining),
    ]:
        if matched := sorted(remaining.intersection(folders)):
            groups.append((StructType.fromJson(schema), matched))
            remaining = remaining.difference(matched)
    return groups


def _get_older_schema_groups(
    base: _Version, retained_folders: _PartitionFolders, schema: StructType
) -> list[tuple[dict, list]]:
    """Group retained folders whose schema differs from ``schema``, excluding dropped columns."""
    types, groups = _get_column_types(schema), []
    for file_schema, folders in _group_folders_by_schema(base, retained_folders):
        pruned_schema = StructType(
            [field for field in file_schema if field.name.lower() in types]
        )
        if _get_column_types(pruned_schema) != types:
            groups.append((pruned_schema.jsonValue(), folders))
    return groups
