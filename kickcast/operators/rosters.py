"""Co-locate each league's matches so that team aggregations and lookups avoid a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.buckets import BucketSpec
from kickcast.parallelism import prepare_for_skew_join
from kickcast.scratch import materialize

SHARD = "_shard"
# A roster lookup is a linear scan, so leagues with more teams fall back to a join on team.
MAX_ROSTER_TEAMS = 256

_BUCKET_KEY = ["league", SHARD]
_ROSTER = "_roster"


def bucket_by_league(matches: DataFrame) -> DataFrame:
    """Store large inputs bucketed by ``league`` and ``SHARD``; return small inputs unchanged.

    A league stays in shard 0 unless it could skew its bucket, in which case it is salted by home team.
    """
    if SHARD in matches.columns or not (buckets := BucketSpec.fitting(matches)).count:
        return matches
    num_shards = min(4 * buckets.count, 10_000)
    league_hash = F.xxhash64("league")
    hot_keys = (
        matches.select(league_hash.alias("league"))
        .freqItems(["league"], 1 / num_shards)
        .first()[0]
    )
    shard = F.when(
        league_hash.isin(hot_keys), 1 + F.pmod(F.xxhash64("home"), F.lit(num_shards))
    ).otherwise(0)
    return buckets.stored_by(matches.withColumn(SHARD, shard), _BUCKET_KEY)


def aggregate_per_league(
    matches: DataFrame, aggregate: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    """Aggregate per league, without a shuffle for leagues that ``bucket_by_league`` left unsalted.

    ``aggregate`` receives the matches and the columns it must group by in place of ``league``.
    """
    if SHARD not in matches.columns:
        return aggregate(matches, ["league"])
    unsalted = aggregate(matches.filter(F.col(SHARD) == 0), _BUCKET_KEY).drop(SHARD)
    return unsalted.unionByName(aggregate(matches.filter(F.col(SHARD) > 0), ["league"]))


def with_league_columns(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Left-join one row per ``league`` to matches, preserving the ``bucket_by_league`` partitioning."""
    if SHARD not in matches.columns:
        return matches.join(leagues, "league", "left")
    league_shards = materialize(
        matches.select(*_BUCKET_KEY).distinct().join(leagues, "league")
    )
    return matches.join(league_shards.hint("merge"), _BUCKET_KEY, "left")


def with_team_ids(
    matches: DataFrame,
    leagues: DataFrame,
    teams: DataFrame,
    team_names: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in ``team_names``, holding that team's id in the match's league.

    ``leagues`` has one ``league_id`` per ``league``, for matches that lack that column. ``teams``
    has one ``team_id`` per ``league_id`` and ``team``. Unknown names yield null ids.
    """
    if SHARD not in matches.columns:
        if "league_id" not in matches.columns:
            matches = with_league_columns(matches, leagues)
        return _join_team_ids(matches, teams, team_names, BucketSpec(0))

    buckets = BucketSpec.fitting(matches)
    teams = buckets.stored_by(
        teams.dropna(subset=["league_id", "team"]), ["team", "league_id"]
    )
    league_rosters = leagues.join(_build_rosters(teams), "league_id", "left")
    joined = with_league_columns(
        matches, league_rosters.withColumnRenamed("league_id", "_listed_id")
    )
    if "league_id" not in matches.columns:
        joined = joined.withColumn("league_id", F.col("_listed_id"))
    # As a plain filter, the equality would be pushed into the join keys and trigger a shuffle.
    has_roster = F.when(
        F.col("league_id") == F.col("_listed_id"), F.col(_ROSTER)
    ).isNotNull()
    id_lookups = {
        id_col: F.try_element_at(_ROSTER, name) for id_col, name in team_names.items()
    }
    with_roster, without_roster = (
        df.drop(SHARD, _ROSTER, "_listed_id")
        for df in (
            joined.filter(has_roster).withColumns(id_lookups),
            joined.filter(~has_roster),
        )
    )
    return with_roster.unionByName(
        _join_team_ids(without_roster, teams, team_names, buckets)
    )


def _build_rosters(teams: DataFrame) -> DataFrame:
    large_leagues = (
        teams.groupBy("league_id").count().filter(F.col("count") > MAX_ROSTER_TEAMS)
    )
    roster = F.map_from_entries(F.collect_list(F.struct("team", "team_id"))).alias(
        _ROSTER
    )
    return (
        teams.join(prepare_for_skew_join(large_leagues), "league_id", "left_anti")
        .groupBy("league_id")
        .agg(roster)
    )


def _join_team_ids(
    matches: DataFrame,
    teams: DataFrame,
    team_names: Mapping[str, Column],
    buckets: BucketSpec,
) -> DataFrame:
    for id_col, name in team_names.items():
        team_ids = teams.select(
            F.col("team").alias("_team"), "league_id", F.col("team_id").alias(id_col)
        )
        matches = buckets.join(
            matches.withColumn("_team", name), team_ids, ["_team", "league_id"], "left"
        )
    return matches.drop("_team")
