"""Streaming jobs that track match results.

Each table records when each value was observed, so the output does not depend on arrival order or
batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickcast.functions.dates import monday_of
from kickcast.operators.merging import fold_by_key
from kickcast.operators.predictions import (
    expected_goals_of_week,
    with_pick,
    with_correctness,
)
from kickcast.operators.results import (
    SCRAPE_ORDER,
    fold_sightings,
    has_match_key,
    stamped,
)
from kickcast.operators.scoreboard import PAGE_ORDER, page_matches
from kickcast.parallelism import run_concurrently
from kickcast.scratch import materialize
from kickcast.sources.schemas import MATCH_COLUMNS, MATCH_KEY
from kickcast.sources.tables import MergeFunction
from kickcast.streaming.runs import StreamRun


def follow_scrapes(run: StreamRun) -> StreamingQuery:
    """Upsert scraped rows into ``live_results``, which is initialized from ``raw_results``."""
    table = run.warehouse.table("live_results")
    quarantine = run.warehouse.quarantine("live_results")
    if not table.exists():
        table.replace(
            _to_initial_observations(run.inputs["raw_results"].select(*MATCH_COLUMNS))
        )

    def process_batch(scraped_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            run.warehouse.spark,
            lambda: table.update(
                _to_observations(scraped_df),
                _merge_by_match_key(fold_sightings),
                batch_id,
            ),
            lambda: quarantine.append(scraped_df.filter(~has_match_key()), batch_id),
        )

    return run.start("live_results", run.read("scraped_results"), process_batch)


def follow_pages(run: StreamRun) -> StreamingQuery:
    """Upsert matches from incoming pages into ``live_scoreboard``, with observation counts."""
    table = run.warehouse.table("live_scoreboard")
    quarantine = run.warehouse.quarantine("live_scoreboard")

    def merge_observations(observations_df: DataFrame) -> DataFrame:
        return fold_sightings(
            observations_df,
            F.sum("sightings").alias("sightings"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )

    def process_batch(pages_df: DataFrame, batch_id: int) -> None:
        matches_df = materialize(page_matches(pages_df))
        observations_df = (
            stamped(matches_df.filter(has_match_key()), PAGE_ORDER)
            .withColumns(
                {"sightings": F.lit(1), "last_fetched_at": F.col("fetched_at")}
            )
            .drop(*PAGE_ORDER)
        )
        run_concurrently(
            run.warehouse.spark,
            lambda: table.update(
                observations_df, _merge_by_match_key(merge_observations), batch_id
            ),
            lambda: quarantine.append(matches_df.filter(~has_match_key()), batch_id),
        )

    return run.start("live_scoreboard", run.read("scoreboard_pages"), process_batch)


def settle_live(run: StreamRun, as_of: date) -> StreamingQuery:
    """Track whether each of the week's picks is correct, re-evaluating it when a score changes.

    Picks are fixed when the stream first starts. Each week has its own table and streaming query.
    """
    table_name = verdicts_table_name(as_of)
    table = run.warehouse.table(table_name)
    if not table.exists():
        picks_df = with_pick(expected_goals_of_week(run.inputs["raw_results"], as_of))
        table.replace(
            with_correctness(
                _to_initial_observations(picks_df.select(*MATCH_COLUMNS, "bet_id"))
            )
        )

    def reevaluate_picks(observations_df: DataFrame) -> DataFrame:
        return with_correctness(
            fold_sightings(observations_df, F.max("bet_id").alias("bet_id"))
        )

    def process_batch(scraped_df: DataFrame, batch_id: int) -> None:
        week_updates_df = _to_observations(scraped_df).join(
            table.read(), MATCH_KEY, "left_semi"
        )
        table.update(week_updates_df, _merge_by_match_key(reevaluate_picks), batch_id)

    return run.start(table_name, run.read("scraped_results"), process_batch)


def verdicts_table_name(as_of: date) -> str:
    return f"live_verdicts/{monday_of(as_of)}"


def _to_observations(scraped_df: DataFrame) -> DataFrame:
    return stamped(scraped_df.filter(has_match_key()), SCRAPE_ORDER).drop(*SCRAPE_ORDER)


def _to_initial_observations(existing_df: DataFrame) -> DataFrame:
    null_scrape_columns = {
        "scraped_at": F.lit(None).cast("timestamp"),
        "row_id": F.lit(None).cast("long"),
    }
    return _to_observations(existing_df.withColumns(null_scrape_columns))


def _merge_by_match_key(fold: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    return partial(fold_by_key, key=MATCH_KEY, fold=fold)
