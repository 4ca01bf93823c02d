"""Streaming jobs that track bookmaker prices."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickcast.functions.dates import from_date_key, utc_date
from kickcast.functions.outcomes import is_finished
from kickcast.operators import payloads
from kickcast.operators.links import DAY_SHIFTS, loaded_in_reach, with_final_scores
from kickcast.operators.merging import fold_by_key, replace_by_key
from kickcast.operators.ordering import first_per_group
from kickcast.operators.quotes import (
    clean_quotes,
    deduplicate_per_load,
    price_moves,
    valid_quotes,
)
from kickcast.operators.results import GOALS, SCRAPE_ORDER, has_match_key
from kickcast.parallelism import run_concurrently
from kickcast.scratch import materialize, materialize_measured
from kickcast.sources.mappings import Mappings
from kickcast.sources.schemas import EVENT_KEY, MATCH_KEY, PRICES, QUOTE_KEY
from kickcast.streaming.runs import StreamRun, parse_dates, collect_distinct_days


def follow_payloads(run: StreamRun) -> StreamingQuery:
    """Upsert quotes into ``live_prices``, keeping the row from each quote's latest payload."""
    table = run.warehouse.table("live_prices")
    quarantine = run.warehouse.quarantine("live_prices")
    latest_first = [
        F.desc("pulled_at"),
        F.desc("payload_id"),
        *map(F.asc_nulls_last, PRICES),
    ]
    keep_latest = partial(first_per_group, within=QUOTE_KEY, order=latest_first)
    merge_fn = partial(fold_by_key, key=QUOTE_KEY, fold=keep_latest)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            payloads.open_payloads(batch_df, run.inputs["sport_feeds"])
        )
        run_concurrently(
            run.warehouse.spark,
            lambda: table.update(
                materialize(payloads.price_rows(parsed_df)), merge_fn, batch_id
            ),
            lambda: quarantine.append(payloads.bad_payloads(parsed_df), batch_id),
        )

    return run.start("live_prices", run.read("odds_payloads"), process_batch)


def alert_on_price_moves(run: StreamRun) -> StreamingQuery:
    """Append significant price moves to ``price_alerts``. Loads must arrive complete and in order.

    Later loads cannot contain valid quotes for past match dates, so state is kept only for open
    matches.
    """
    if run.files_per_batch:
        raise ValueError("Limiting the files per batch could split a load.")
    alerts_table = run.warehouse.table("price_alerts")
    state_table = run.warehouse.table("open_quotes")
    loaded_at_micros = F.unix_micros("loaded_at")

    def process_batch(raw_odds_df: DataFrame, batch_id: int) -> None:
        quotes_df, load_stats = materialize_measured(
            clean_quotes(raw_odds_df),
            first=F.min(loaded_at_micros),
            last_day=F.unix_date(utc_date(F.max("loaded_at"))),
        )
        if load_stats["first"] is None and alerts_table.exists():
            return
        history_df = (
            state_table.read().union(quotes_df) if state_table.exists() else quotes_df
        )
        open_quotes_df = history_df.filter(
            F.unix_date("match_date") >= load_stats["last_day"]
        )
        # Commit the alerts first. Otherwise, a crash between the two writes would lose the
        # previous prices needed for comparison.
        alerts_table.append(
            price_moves(history_df).filter(loaded_at_micros >= load_stats["first"]),
            batch_id,
        )
        state_table.replace(open_quotes_df, batch_id)

    return run.start("price_alerts", run.read("raw_weekly_odds"), process_batch)


def pair_quotes_with_finals(run: StreamRun) -> StreamingQuery:
    """Join recent quotes to their match's final score and upsert them into ``quote_results``.

    Both streams are appended to tables partitioned by match date. When either side arrives, no
    matter how late, the join is recomputed for the affected dates.
    """
    spark = run.warehouse.spark
    table = run.warehouse.table("quote_results")
    quotes_table = run.warehouse.table("seen_quotes")
    finals_table = run.warehouse.table("seen_finals")
    quotes_df = valid_quotes(run.read("raw_weekly_odds"))
    finals_df = run.read("scraped_results").filter(is_finished() & has_match_key())
    finals_df = finals_df.select(*SCRAPE_ORDER, *MATCH_KEY, *GOALS)
    is_final = F.col("row_id").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (quote_days, final_days), _, _ = run_concurrently(
            spark,
            batch_df.agg(
                collect_distinct_days(F.col("match_date")),
                collect_distinct_days(from_date_key()),
            ).first,
            lambda: quotes_table.append(
                batch_df.filter(~is_final).select(*quotes_df.columns), batch_id
            ),
            lambda: finals_table.append(
                batch_df.filter(is_final).select(*finals_df.columns), batch_id
            ),
        )
        affected_days = parse_dates(quote_days) | _with_adjacent_days(
            parse_dates(final_days)
        )
        candidate_finals_df = finals_table.read(_with_adjacent_days(affected_days))
        match_days = parse_dates(
            candidate_finals_df.agg(collect_distinct_days(from_date_key())).first()[0]
        )
        join_days = affected_days & _with_adjacent_days(match_days)
        if not join_days and table.exists():
            return
        stored_quotes_df = quotes_table.read(join_days).filter(
            F.col("match_date").isin(*join_days)
        )
        # Repartition once so that deduplication and the join to final scores share a shuffle.
        candidate_quotes_df = loaded_in_reach(
            stored_quotes_df, candidate_finals_df
        ).repartition(*EVENT_KEY, "loaded_at")
        deduplicated_df = deduplicate_per_load(candidate_quotes_df)
        joined_df = with_final_scores(
            deduplicated_df, candidate_finals_df, Mappings.of(run.inputs)
        )
        upsert_quotes = partial(replace_by_key, key=[*QUOTE_KEY, "loaded_at"])
        table.update(materialize(joined_df), upsert_quotes, batch_id)

    combined_df = quotes_df.unionByName(finals_df, allowMissingColumns=True)
    return run.start("quote_results", combined_df, process_batch)


def _with_adjacent_days(days: Iterable[date]) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days for offset in DAY_SHIFTS}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
