"""Queries that replay stored tables through a stream and return its sink table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kickcast.plans.common import AS_OF, open_run
from kickcast.scratch import new_scratch_path
from kickcast.sources.schemas import MATCH_COLUMNS, MATCH_KEY
from kickcast.sources.warehouse import Warehouse
from kickcast.streaming import monitors, prices, results
from kickcast.streaming.replay import replay
from kickcast.streaming.runs import StreamRun


def stream_results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of scraped rows into the stored results; return the table."""
    warehouse = _replay_to_warehouse(
        spark, data_dir, results.follow_scrapes, "scraped_results"
    )
    return warehouse["live_results"].select(*MATCH_COLUMNS)


def stream_scoreboard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of scoreboard pages; return the current state of every match."""
    warehouse = _replay_to_warehouse(
        spark, data_dir, results.follow_pages, "scoreboard_pages"
    )
    return warehouse["live_scoreboard"].select(
        *MATCH_COLUMNS, "sightings", "last_fetched_at"
    )


def stream_settlement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return settlements for the week's predictions, updated as scores and corrections arrive."""
    start_query = partial(results.settle_live, as_of=as_of)
    settlements = _replay_to_warehouse(spark, data_dir, start_query, "scraped_results")[
        results.verdicts_table_name(as_of)
    ]
    outcome_columns = ["goals_home", "goals_away", "match_status", "actual_result_id"]
    return settlements.select(
        *MATCH_KEY, "bet_id", *outcome_columns, "prediction_is_correct"
    )


def stream_odds_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of odds payloads; return the latest prices for every quote."""
    return _replay_to_warehouse(
        spark, data_dir, prices.follow_payloads, "odds_payloads"
    )["live_prices"]


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each price that changed by at least 10% between loads."""
    warehouse = _replay_to_warehouse(
        spark, data_dir, prices.alert_on_price_moves, "raw_weekly_odds"
    )
    return warehouse["price_alerts"]


def stream_odds_results_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join recent quotes from the odds stream to final scores from the results stream."""
    tables = ["raw_weekly_odds", "scraped_results"]
    return _replay_to_warehouse(
        spark, data_dir, prices.pair_quotes_with_finals, *tables
    )["quote_results"]


def stream_odds_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, duplicates and invalid prices per bookmaker in sliding two-week windows."""
    warehouse = _replay_to_warehouse(
        spark, data_dir, monitors.monitor_loads, "raw_weekly_odds"
    )
    return warehouse["odds_load_monitor"]


def stream_unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped league and team names in the odds stream."""
    warehouse = _replay_to_warehouse(
        spark, data_dir, monitors.watch_unmapped_names, "raw_weekly_odds"
    )
    return warehouse["unmapped_names"]


def _replay_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[StreamRun], StreamingQuery],
    *tables: str,
) -> Warehouse:
    inputs, warehouse = open_run(spark, data_dir, output=None)
    replay(StreamRun(inputs, new_scratch_path(spark), warehouse), start_query, tables)
    return warehouse
