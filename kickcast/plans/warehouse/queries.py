"""Queries that stage data, update dimensions, load the odds fact table and build the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.buckets import BucketSpec
from kickcast.functions.dates import utc_date
from kickcast.jobs import dimensions, odds, reports
from kickcast.operators import odds_fact
from kickcast.operators.dimensions import (
    bookmaker_dimension,
    country_dimension,
    with_match_ids,
)
from kickcast.operators.matches import (
    league_teams,
    split_by_date_overlap,
    weekly_matches,
)
from kickcast.operators.predictions import (
    IDENTITY_COLUMNS,
    PREDICTION_COLUMNS,
    SETTLEMENT_COLUMNS,
)
from kickcast.parallelism import run_concurrently, prepare_for_skew_join
from kickcast.plans.common import AS_OF, extended_dimensions, open_inputs, open_run
from kickcast.scratch import materialize, new_scratch_path
from kickcast.sources.inputs import Inputs
from kickcast.sources.mappings import Mappings
from kickcast.sources.schemas import MATCH_DAY, MATCH_KEY
from kickcast.sources.summaries import PARTITION_COLUMN
from kickcast.sources.warehouse import Warehouse


def stage_weekly_odds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage all odds loads, keeping the rows of each quote's latest load; return the table."""
    inputs, warehouse = open_run(spark, data_dir, output)
    odds.stage_odds(warehouse, inputs["raw_weekly_odds"])
    return warehouse["stg_weekly_odds"]


def dim_countries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the country dimension from the manually maintained list."""
    inputs, warehouse = open_run(spark, data_dir, output)
    return dimensions.update_countries(inputs, warehouse).drop("update_date")


def dim_leagues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add new leagues to the league dimension and fill in missing countries."""
    inputs, warehouse = open_run(spark, data_dir, output)
    countries = country_dimension(inputs["country_flags"])
    leagues = dimensions.update_leagues(
        inputs, warehouse, inputs["raw_results"], countries
    )
    return leagues.drop("update_date")


def dim_teams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add new team names to the team dimension."""
    inputs, warehouse = open_run(spark, data_dir, output)
    return dimensions.update_match_dimensions(inputs, warehouse).teams.drop(
        "update_date"
    )


def dim_bookmakers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add new bookmakers from each load to the bookmaker dimension."""
    inputs, warehouse = open_run(spark, data_dir, output)
    return dimensions.update_bookmakers(warehouse, inputs["raw_weekly_odds"]).drop(
        "update_date"
    )


def dimensions_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the league and team dimensions from scratch; return each team with its league."""
    inputs, warehouse = open_run(spark, data_dir, output)
    leagues, teams = dimensions.rebuild_match_dimensions(
        inputs["raw_results"], warehouse
    )
    teams_with_leagues = teams.join(leagues, "league_id")
    return teams_with_leagues.select("team_id", "team_name", "league_id", "league_name")


def identified_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match with its league and team IDs and ``match_id``, the fact table join key."""
    inputs = open_inputs(spark, data_dir)
    matches = with_match_ids(inputs["raw_results"], extended_dimensions(inputs))
    return matches.select(*IDENTITY_COLUMNS)


def odds_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated staged odds with the canonical league and team names from the results."""
    inputs = open_inputs(spark, data_dir)
    return odds_fact.with_canonical_names(
        _load_staged_odds(inputs).distinct(), Mappings.of(inputs)
    )


def odds_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows per odds league are excluded from the odds fact table, and why."""
    return odds_fact.drop_report(_load_resolved_odds(open_inputs(spark, data_dir)))


def odds_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds fact table's merge keys that match more than one staged row."""
    candidates = odds_fact.candidates(_load_resolved_odds(open_inputs(spark, data_dir)))
    return odds_fact.merge_conflicts(materialize(candidates))


def bookmaker_odds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the odds, update the dimensions, then merge into the odds fact table and return it."""
    inputs, warehouse = open_run(spark, data_dir, output)
    odds.refresh_odds_fact(inputs, warehouse)
    return warehouse[odds.FACT].select(*odds_fact.FACT_COLUMNS)


def bookmaker_odds_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add each load's rows dated after the high-water mark to the odds fact table and return it."""
    inputs, warehouse = open_run(spark, data_dir, output)
    raw_odds = inputs["raw_weekly_odds"]
    match_dims, bookmakers = run_concurrently(
        spark,
        lambda: dimensions.update_match_dimensions(inputs, warehouse),
        lambda: dimensions.update_bookmakers(warehouse, raw_odds),
    )
    odds.add_loads_to_fact(
        warehouse, raw_odds, Mappings.of(inputs), match_dims, bookmakers
    )
    return warehouse[odds.FACT].select(*odds_fact.FACT_COLUMNS, "loaded_at")


def mapping_repair_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the odds fact table; return the names causing dropped rows, with affected day counts."""
    inputs, warehouse = open_run(spark, data_dir, output)
    odds.refresh_odds_fact(inputs, warehouse)
    return odds.repair_backlog(warehouse)


def _with_bookmaker_count(matches: DataFrame, warehouse: Warehouse) -> DataFrame:
    fact = warehouse[odds.FACT]
    overlapping, non_overlapping = split_by_date_overlap(matches, fact)
    counts = prepare_for_skew_join(fact.groupBy("match_id").count())
    overlapping = BucketSpec.fitting(overlapping).join(
        overlapping, counts, ["match_id"], "left"
    )
    with_counts = overlapping.unionByName(non_overlapping, allowMissingColumns=True)
    return with_counts.select(
        *matches.columns, F.coalesce("count", F.lit(0)).alias("bookmakers")
    )


def _load_staged_odds(inputs: Inputs) -> DataFrame:
    return odds_fact.keep_latest_loads(odds_fact.as_staged(inputs["raw_weekly_odds"]))


def _load_resolved_odds(inputs: Inputs) -> DataFrame:
    match_dims, bookmakers = run_concurrently(
        inputs.spark,
        lambda: extended_dimensions(inputs),
        lambda: bookmaker_dimension(None, inputs["raw_weekly_odds"]),
    )
    name_lookup = materialize(
        odds_fact.build_name_lookup(Mappings.of(inputs), match_dims)
    )
    return odds_fact.resolve_ids(_load_staged_odds(inputs), name_lookup, bookmakers)
