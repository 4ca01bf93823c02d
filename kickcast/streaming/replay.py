"""Replay stored tables through a stream to backfill history or test a new streaming job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickcast.parallelism import run_concurrently
from kickcast.streaming.runs import StreamRun

# Arrival timestamp column for each table that can be streamed.
ARRIVAL_TIME_COLUMNS = {
    "scraped_results": "scraped_at",
    "scoreboard_pages": "fetched_at",
    "raw_weekly_odds": "loaded_at",
    "odds_payloads": "pulled_at",
}


def replay(
    run: StreamRun,
    start_stream: Callable[[StreamRun], StreamingQuery],
    tables: Sequence[str],
    num_periods: int = 3,
) -> None:
    """Write the input ``tables`` to the landing directory in arrival order and run the stream.

    Each table is split into ``num_periods`` periods, keeping rows with the same arrival time
    together. The stream stops after each period and restarts from its checkpoint for the next.
    """
    period_dfs = {
        name: _split_into_periods(
            run.inputs[name], ARRIVAL_TIME_COLUMNS[name], num_periods
        )
        for name in tables
    }
    for period in range(num_periods):
        writes = [
            partial(
                period_dfs[name][period].write.parquet,
                f"{run.landing}/{name}",
                mode="append",
            )
            for name in tables
        ]
        run_concurrently(run.warehouse.spark, *writes)
        start_stream(run).awaitTermination()


def _split_into_periods(
    df: DataFrame, timestamp_col: str, num_periods: int
) -> list[DataFrame]:
    """Split ``df`` by ``timestamp_col`` into ``num_periods`` periods of equal duration."""
    min_ts, max_ts = df.agg(
        F.unix_micros(F.min(timestamp_col)), F.unix_micros(F.max(timestamp_col))
    ).first()
    if min_ts is None:
        return [df] * num_periods
    bounds_micros = [
        min_ts + (max_ts + 1 - min_ts) * period // num_periods
        for period in range(num_periods + 1)
    ]
    bounds = [F.timestamp_micros(F.lit(micros)) for micros in bounds_micros]
    return [
        df.filter((F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end))
        for start, end in zip(bounds, bounds[1:])
    ]
