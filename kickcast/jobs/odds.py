"""Odds loading jobs: payloads to the raw table, then to staging and the odds fact table."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.buckets import BucketSpec
from kickcast.functions.dates import utc_midnight
from kickcast.jobs.dimensions import update_bookmakers, update_match_dimensions
from kickcast.operators import odds_fact, payloads, quotes
from kickcast.operators.dimensions import Dimensions
from kickcast.operators.merging import merge_by_key
from kickcast.parallelism import run_concurrently
from kickcast.scratch import materialize, materialize_measured, scratch_scope
from kickcast.sources.archive import PullReport
from kickcast.sources.inputs import Inputs
from kickcast.sources.mappings import Mappings
from kickcast.sources.summaries import PARTITION_COLUMN, PartitionSummary
from kickcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING = "stg_weekly_odds"
FACT = "fact_bookmakers_odds"
# Snapshot of the name-to-id lookup used by the last fact table load.
NAME_IDS = "odds_name_ids"


def parse_pull(
    pull: DataFrame, inputs: Inputs, time_zone: str | None = None
) -> tuple[DataFrame, DataFrame, PullReport]:
    """Parse a pull into raw soccer odds, failed or unreadable payloads, and payload counts."""
    parsed_payloads, counts = materialize_measured(
        payloads.open_payloads(pull, inputs["sport_feeds"]),
        payloads=F.count("*"),
        failed=F.count_if(F.col("problem") == "failed"),
        unreadable=F.count_if(F.col("problem") == "unreadable"),
    )
    raw_odds = payloads.as_raw_odds(payloads.price_rows(parsed_payloads, time_zone))
    return raw_odds, payloads.bad_payloads(parsed_payloads), PullReport(**counts)


def ingest_latest_pull(
    inputs: Inputs, warehouse: Warehouse, time_zone: str | None = None
) -> PullReport:
    """Overwrite ``raw_weekly_odds`` with the latest pull's soccer odds, without archiving.

    Failed and unreadable payloads are quarantined and do not block the other feeds.
    """
    pull = payloads.latest_pull(inputs["odds_payloads"])
    raw_odds, bad_payloads, report = parse_pull(pull, inputs, time_zone)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("raw_weekly_odds").replace(raw_odds),
        lambda: warehouse.quarantine("raw_weekly_odds").replace(bad_payloads),
    )
    log.info("Read %d payloads: %d failed, %d unreadable", *report)
    return report


def stage_odds(warehouse: Warehouse, raw_odds: DataFrame) -> None:
    """Upsert any number of loads into ``stg_weekly_odds``, replacing each quote's earlier rows."""
    staging = warehouse.table(STAGING)
    with scratch_scope(warehouse.spark):
        staging.update(
            odds_fact.as_staged(raw_odds), odds_fact.restage, ranged=staging.is_coarse()
        )


def publish_clean_quotes(warehouse: Warehouse, raw_odds: DataFrame) -> None:
    """Overwrite ``clean_quotes`` with valid quotes and quarantine the rest with their reasons."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("clean_quotes").replace(quotes.clean_quotes(raw_odds)),
        lambda: warehouse.quarantine("clean_quotes").replace(
            quotes.rejected_quotes(raw_odds)
        ),
    )


def load_odds_fact(
    warehouse: Warehouse,
    mappings: Mappings,
    dimensions: Dimensions,
    bookmakers: DataFrame,
    since: date | None = None,
) -> None:
    """Merge staged odds into the fact table, quarantining duplicates and rows with a missing id.

    With ``since``, the load is incremental. It only reprocesses match days with odds loaded on or
    after that date, or with a name whose mapping or id has changed since the last run. Rows with
    the same key share a match day, so the fact and quarantine tables match those of a full run.
    High-water marks and a name-to-day index identify the affected days, so only their slices of
    the staging, fact and quarantine tables are read and written.
    """
    names = materialize(odds_fact.build_name_lookup(mappings, dimensions))
    previous_names = warehouse.table(NAME_IDS)
    index = _name_index(warehouse)
    reprocess = partial(_reprocess_days, warehouse, names, bookmakers)
    if since and previous_names.exists() and index.exists():
        changed_names = materialize(
            odds_fact.changed_names(previous_names.read(), names)
        )
        if days := _find_days_to_reprocess(warehouse, since, changed_names, index):
            log.info("Resolving the odds of %d match days again", len(days))
            reprocess(days)
    else:
        run_concurrently(warehouse.spark, reprocess, index.refresh)
    # Write the snapshot last so that, after a failure, the next run still detects the changes.
    previous_names.replace(names)


def refresh_odds_fact(
    inputs: Inputs, warehouse: Warehouse, since: date | None = None
) -> None:
    """Stage the input odds, update dimensions, and load the fact table using the input mappings."""
    raw_odds = inputs["raw_weekly_odds"]
    with scratch_scope(warehouse.spark):
        dimensions, bookmakers, _ = run_concurrently(
            warehouse.spark,
            lambda: update_match_dimensions(inputs, warehouse),
            lambda: update_bookmakers(warehouse, raw_odds),
            lambda: stage_odds(warehouse, raw_odds),
        )
        load_odds_fact(warehouse, Mappings.of(inputs), dimensions, bookmakers, since)


def add_loads_to_fact(
    warehouse: Warehouse,
    raw_odds: DataFrame,
    mappings: Mappings,
    dimensions: Dimensions,
    bookmakers: DataFrame,
) -> None:
    """Add loads to the fact table in time order, keeping only dates after its high-water mark.

    The watermark is the table's latest match date, so an interrupted run resumes where it stopped
    and replaying a load is idempotent. The initial load that creates the table keeps all its rows.
    """
    fact = warehouse.table(FACT)
    names = materialize(odds_fact.build_name_lookup(mappings, dimensions))

    def build_candidates(loads: DataFrame) -> DataFrame:
        resolved = odds_fact.resolve_ids(odds_fact.as_staged(loads), names, bookmakers)
        return materialize(odds_fact.candidates(resolved))

    def upsert(candidates: DataFrame) -> None:
        rows = _as_fact_rows(
            warehouse, materialize(odds_fact.deduplicate_candidates(candidates))
        )
        fact.update(rows, partial(merge_by_key, key=odds_fact.FACT_KEY))

    if not fact.exists():
        first_loaded_at = raw_odds.agg(F.min("loaded_at")).scalar()
        upsert(build_candidates(raw_odds.filter(F.col("loaded_at") == first_loaded_at)))
    last_slice = fact.read(fact.slice_starts()[-1:])
    watermark = (
        last_slice.agg(F.max("match_date")).first()[0] or odds_fact.INITIAL_WATERMARK
    )
    log.info("Adding the odds of matches after %s", watermark)
    # Valid date strings sort chronologically, so the watermark can be applied at scan time.
    pending = build_candidates(
        raw_odds.filter(F.col("match_date") > watermark.isoformat())
    )
    upsert(odds_fact.filter_by_running_watermark(pending))


def repair_backlog(warehouse: Warehouse) -> DataFrame:
    """Return unresolved names that block odds from the fact table, without scanning the odds."""
    return odds_fact.unresolved_names(
        _name_index(warehouse).read(), warehouse[NAME_IDS]
    )


def _name_index(warehouse: Warehouse) -> PartitionSummary:
    build_index = partial(odds_fact.name_index, part=PARTITION_COLUMN)
    return PartitionSummary(
        warehouse.table(STAGING), "name_days", build_index, sliced=True
    )


def _find_days_to_reprocess(
    warehouse: Warehouse, since: date, changed_names: DataFrame, index: PartitionSummary
) -> list[str]:
    staging = warehouse.table(STAGING)
    recent = staging.read(staging.changed_since(since))
    days = recent.filter(F.col("update_date") >= utc_midnight(since)).select(
        odds_fact.match_day()
    )
    index.refresh()
    if not changed_names.isEmpty():
        days = days.union(odds_fact.find_affected_days(index.read(), changed_names))
    return days.agg(F.collect_set("day")).first()[0]


def _reprocess_days(
    warehouse: Warehouse,
    names: DataFrame,
    bookmakers: DataFrame,
    days: list[str] | None = None,
) -> None:
    """Sync the fact and quarantine tables with staging for the given match days (default: all)."""
    fact = warehouse.table(FACT)
    quarantine = warehouse.quarantine(FACT)
    dates = days and [
        None if day == odds_fact.NO_DAY else date.fromisoformat(day) for day in days
    ]
    is_reprocessed = odds_fact.match_day().isin(days) if days else F.lit(True)
    staged = warehouse.table(STAGING).read(dates).filter(is_reprocessed)
    buckets = BucketSpec.fitting(staged)
    resolved = odds_fact.bucket_by_match(
        odds_fact.resolve_ids(staged, names, bookmakers), buckets
    )
    deduplicated, duplicates = odds_fact.resolve_duplicates(
        odds_fact.candidates(resolved), buckets
    )
    rejected = odds_fact.dropped_rows(resolved).union(duplicates)

    def merge_fact() -> None:
        reprocessed = resolved.withColumn("match_date", F.col("day"))
        merge = partial(odds_fact.supersede, revisited=reprocessed)
        rows = _as_fact_rows(warehouse, deduplicated)
        fact.update(rows, merge, touching=dates or reprocessed, ranged=fact.is_coarse())

    def replace_reprocessed_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.filter(~is_reprocessed).unionByName(updates)

    def merge_quarantine() -> None:
        ranged = quarantine.is_coarse()
        if days:
            quarantine.update(
                rejected, replace_reprocessed_days, touching=dates, ranged=ranged
            )
        else:
            quarantine.replace(rejected, ranged=ranged)

    run_concurrently(warehouse.spark, merge_fact, merge_quarantine)


def _as_fact_rows(warehouse: Warehouse, deduplicated: DataFrame) -> DataFrame:
    return warehouse.stamped(deduplicated.withColumnRenamed("update_date", "loaded_at"))
