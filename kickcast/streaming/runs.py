"""Source, sink and checkpoint configuration for streaming jobs.

Late rows are never dropped, so watermarks cannot bound streaming state. State that grows with the
data is therefore kept in date-partitioned tables, where each batch accesses only the dates it
affects. Spark's state store holds only small state, such as per-name counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickcast.scratch import scratch_scope
from kickcast.sources.inputs import Inputs
from kickcast.sources.schemas import INPUT_SCHEMAS
from kickcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamRun:
    """Configuration for running a streaming job.

    Parquet files are read from ``<landing>/<table name>/``; ``inputs`` holds the static tables.

    Without a trigger ``interval`` such as ``"5 minutes"``, a stream processes all available files
    and stops. Restarting it on the same warehouse resumes from its checkpoint, even after a crash.
    ``files_per_batch`` limits the micro-batch size when processing a backlog. It can split a load
    across batches, which the price alert stream does not support.
    """

    inputs: Inputs
    landing: str
    warehouse: Warehouse
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, table_name: str) -> DataFrame:
        reader = self.warehouse.spark.readStream.schema(INPUT_SCHEMAS[table_name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.landing}/{table_name}")

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark):
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


def collect_distinct_days(date_col: Column) -> Column:
    """Return an aggregate that collects distinct dates as strings for ``parse_dates``.

    The result is bounded by the number of calendar days, regardless of row count.
    """
    return F.collect_set(date_col).cast("array<string>")


def parse_dates(date_strings: Iterable[str]) -> set[date]:
    return {date.fromisoformat(value) for value in date_strings}
