"""Streaming data quality monitors for incoming odds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kickcast.functions.columns import record, explode_structs
from kickcast.functions.dates import utc_date
from kickcast.functions.prices import has_valid_prices
from kickcast.functions.text import name_key
from kickcast.operators.merging import replace_by_key, without_keys_in
from kickcast.parallelism import prepare_for_skew_join
from kickcast.scratch import materialize, materialize_measured
from kickcast.sources.mappings import Mappings
from kickcast.sources.schemas import QUOTE_KEY
from kickcast.streaming.runs import StreamRun, parse_dates, collect_distinct_days

_WINDOW_KEY = ["window_start", "bookmaker"]
_COUNT_COLUMNS = ["odds_rows", "distinct_rows", "bad_price_rows"]
_NAME_KEY = ["kind", "league", "odds_name"]


def monitor_loads(run: StreamRun) -> StreamingQuery:
    """Count total, distinct and invalid-price rows per bookmaker in ``odds_load_monitor``.

    Uses two-week sliding windows that start every Monday. Duplicates can only occur within a load,
    so each batch is deduplicated only against rows already seen for the same load dates.
    """
    monitor_table = run.warehouse.table("odds_load_monitor")
    seen_table = run.warehouse.table("seen_odds_rows")

    def process_batch(raw_odds_df: DataFrame, batch_id: int) -> None:
        # Range-partition by load and event, so rows compress well and need no shuffle on write.
        partitioned_df = raw_odds_df.repartitionByRange("loaded_at", *QUOTE_KEY)
        row_counts_df, load_stats = materialize_measured(
            partitioned_df.groupBy(*raw_odds_df.columns).agg(
                F.count("*").alias("copies")
            ),
            days=collect_distinct_days(utc_date("loaded_at")),
            first=F.unix_micros(F.min("loaded_at")),
            last=F.unix_micros(F.max("loaded_at")),
        )
        new_df = row_counts_df.drop("copies")
        all_new = True
        if seen_table.exists() and load_stats["days"]:
            days = parse_dates(load_stats["days"])
            bounds = [
                F.timestamp_micros(F.lit(load_stats[key])) for key in ("first", "last")
            ]
            in_load_range = utc_date("loaded_at").isin(*days) & F.col(
                "loaded_at"
            ).between(*bounds)
            seen_df = seen_table.read(days).filter(in_load_range)
            if not (all_new := seen_df.isEmpty()):
                new_df = without_keys_in(new_df, seen_df, raw_odds_df.columns)
        volumes_df = row_counts_df.withColumns(
            {
                "odds_rows": F.col("copies"),
                "bad_price_rows": F.when(~has_valid_prices(), F.col("copies")),
            }
        ).unionByName(
            new_df.withColumn("distinct_rows", F.lit(1)), allowMissingColumns=True
        )
        # Commit the counts first. Otherwise, after a crash between the two writes, the retried
        # batch would treat its own rows as duplicates.
        monitor_table.update(_assign_windows(volumes_df), _merge_counts, batch_id)
        seen_table.append(new_df, batch_id, ranged=all_new)

    return run.start("odds_load_monitor", run.read("raw_weekly_odds"), process_batch)


def watch_unmapped_names(run: StreamRun) -> StreamingQuery:
    """Count occurrences of unmapped league and team names in ``unmapped_names``.

    Names are aggregated before the lookup, so the mappings are joined to one row per name.
    """
    table = run.warehouse.table("unmapped_names")
    name_structs = [
        record(kind=F.lit(kind), odds_name=F.col(column))
        for kind, column in (("league", "league"), ("team", "home"), ("team", "away"))
    ]
    name_counts_df = (
        run.read("raw_weekly_odds")
        .select("league", "loaded_at", explode_structs(name_structs))
        .dropna()
        .groupBy(*_NAME_KEY)
        .agg(
            F.count("*").alias("sightings"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
        )
    )

    def process_batch(names_df: DataFrame, batch_id: int) -> None:
        unmapped_df = materialize(
            _find_unmapped_names(names_df, Mappings.of(run.inputs))
        )
        table.update(unmapped_df, partial(replace_by_key, key=_NAME_KEY), batch_id)

    return run.start(
        "unmapped_names", name_counts_df, process_batch, output_mode="update"
    )


def _assign_windows(df: DataFrame) -> DataFrame:
    # Windows align to the Unix epoch, a Thursday, so offset them by four days to start on Monday.
    window = F.window(
        "loaded_at", "14 days", slideDuration="7 days", startTime="4 days"
    )
    windowed_df = df.select(window["start"], name_key("bookmaker"), *_COUNT_COLUMNS)
    return windowed_df.toDF(*_WINDOW_KEY, *_COUNT_COLUMNS)


def _merge_counts(totals: DataFrame, volumes: DataFrame) -> DataFrame:
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    return totals.union(volumes).groupBy(*_WINDOW_KEY).agg(*sums)


def _find_unmapped_names(names_df: DataFrame, mappings: Mappings) -> DataFrame:
    """Return leagues without a canonical name, and unmapped teams within mapped leagues."""
    league_map_df = mappings.league_names.selectExpr(
        "league_odds AS league", "league_name"
    ).dropna()
    team_map_df = mappings.team_names.dropna(subset="team_name").select(
        "league_name", "odds_team_name"
    )
    known_leagues_df = league_map_df.selectExpr(
        "league", "true AS knows_league"
    ).distinct()
    known_teams_df = (
        team_map_df.distinct()
        .join(league_map_df.distinct(), "league_name")
        .selectExpr("league", "odds_team_name AS odds_name", "true AS knows_team")
        .distinct()
    )
    unmapped_kind = F.when(F.isnull("knows_league"), "league").when(
        F.isnull("knows_team"), "team"
    )
    return (
        names_df.join(prepare_for_skew_join(known_leagues_df), "league", "left")
        .join(known_teams_df, ["league", "odds_name"], "left")
        .filter(F.col("kind") == unmapped_kind)
        .select(*names_df.columns)
    )
