"""Monte Carlo projection of final league standings from the remaining fixtures.

Each league is simulated and ranked within one task, which avoids shuffling the simulated seasons.
Only very large leagues are partitioned by team. Each fixture has its own random seed, so both teams
get the same score regardless of partitioning, and both strategies give the same probabilities.
"""

from collections import defaultdict
from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import record, explode_structs
from kickcast.functions.dates import current_season, season_of
from kickcast.functions.outcomes import is_finished
from kickcast.models import strengths
from kickcast.operators.fixtures import find_round_robins
from kickcast.operators.form import league_standings
from kickcast.operators.matches import history_matches, meetings
from kickcast.parallelism import shuffle_partitions, run_concurrently
from kickcast.scratch import materialize, materialize_measured

# 8,000 simulated seasons in total give each probability a standard error of at most 0.006.
BATCHES = 4
SEASONS_PER_BATCH = 2000
# Minimum percentage of fixtures played before a season is projected.
PLAYED_PERCENT = 50
# A league of this size has at most 20,000 remaining fixtures and about 40 MB of season totals.
MAX_TEAMS_PER_TASK = 200

_TEAM_KEY = ["league", "team"]
_PLACES_SCHEMA = "league string, team string, place int, seasons long"


def project_seasons(
    results: DataFrame,
    as_of: date,
    batches: int = BATCHES,
    task_teams: int = MAX_TEAMS_PER_TASK,
) -> DataFrame:
    """Return each team's ``points``, ``remaining`` fixtures and ``prob`` of each final ``place``.

    Goals are sampled from Poisson distributions based on the fitted strengths. Teams are ranked by
    points, goal difference and goals scored, then by a seeded random tiebreak. The output is
    deterministic.
    """
    with_season = results.withColumn("season", season_of())
    played = with_season.where(
        is_finished() & (F.col("season") == current_season(as_of))
    )
    (members, fixtures), standings = run_concurrently(
        results.sparkSession,
        lambda: find_round_robins(played, PLAYED_PERCENT),
        lambda: league_standings(played.drop("season")),
    )
    # Leagues are fitted independently, so cups and friendlies do not affect the probabilities.
    leagues = materialize(members.select("league", "teams").distinct())
    history = meetings(history_matches(results, as_of))
    baselines, ratings = _fit_team_strengths(
        history.join(leagues, "league", "left_semi")
    )
    teams, metrics = materialize_measured(
        standings.join(members.join(baselines, "league", "left_semi"), _TEAM_KEY)
        .select(*_TEAM_KEY, "teams", "points", "goals_for", "goals_against")
        .join(
            _build_schedules(fixtures.join(baselines, "league"), ratings),
            _TEAM_KEY,
            "left",
        )
        .withColumn("fixtures", F.coalesce("fixtures", F.array())),
        teams=F.max("teams"),
    )
    fits_in_task = F.col("teams") <= task_teams
    places = _simulate_places_per_league(teams.where(fits_in_task), batches)
    if (metrics["teams"] or 0) > task_teams:
        places = places.union(
            _count_places(_simulate_season_totals(teams.where(~fits_in_task), batches))
        )
    probability = F.sum("seasons") / (batches * SEASONS_PER_BATCH)
    return (
        places.groupBy(*_TEAM_KEY, "place")
        .agg(probability.alias("prob"))
        .join(teams.withColumn("remaining", F.size("fixtures").cast("long")), _TEAM_KEY)
        .select(*_TEAM_KEY, "place", "points", "remaining", "prob")
    )


def _fit_team_strengths(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    pairs = materialize(strengths.pairings(history, F.lit(1.0)))
    baselines = strengths.league_baselines(pairs)
    return baselines, materialize(
        strengths.solve_pairings(pairs, baselines, strengths.DEFAULT_FIT_SETTINGS)
    )


def _build_schedules(fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    """Collect each team's ``fixtures``: seed, home and away expected goals, and the team's side."""
    for side in ("home", "away"):
        side_ratings = ratings.select(*_TEAM_KEY, "attack", "defense")
        side_ratings = side_ratings.toDF(
            "league", side, f"attack_{side}", f"defense_{side}"
        )
        fixtures = fixtures.join(side_ratings, ["league", side], "left").fillna(
            1.0, side_ratings.columns[2:]
        )
    fixture_fields = {
        "seed": F.shiftrightunsigned(F.xxhash64("league", "home", "away"), 1),
        "phg": F.expr("home_base * attack_home * defense_away"),
        "pag": F.expr("away_base * attack_away * defense_home"),
    }
    side_structs = [
        record(
            team=F.col(side), fixture=record(**fixture_fields, side=F.lit(side_index))
        )
        for side_index, side in enumerate(("home", "away"))
    ]
    by_team = fixtures.select("league", explode_structs(side_structs)).groupBy(
        *_TEAM_KEY
    )
    return by_team.agg(F.collect_list("fixture").alias("fixtures"))


def _simulate_places_per_league(teams: DataFrame, batches: int) -> DataFrame:
    """Simulate each league within one task and count ``seasons`` per team and final ``place``."""
    simulate, count_places, to_frame = _make_simulation_functions(batches)

    def project_league(league_pdf: pd.DataFrame) -> pd.DataFrame:
        league_pdf = league_pdf.sort_values("team")
        by_batch = zip(simulate(league_pdf).swapaxes(0, 1), league_pdf["seeds"].iloc[0])
        return to_frame(league_pdf, sum(count_places(*batch) for batch in by_batch))

    seeds = F.array(*[_tiebreak_seed(F.lit(batch)) for batch in range(batches)])
    # The input is small but compute-heavy, so set the partition count explicitly.
    partitioned = teams.repartition(shuffle_partitions(teams.sparkSession), "league")
    return (
        partitioned.withColumn("seeds", seeds)
        .groupBy("league")
        .applyInPandas(project_league, _PLACES_SCHEMA)
    )


def _simulate_season_totals(teams: DataFrame, batches: int) -> DataFrame:
    """Simulate each season's goals, goal difference and points, serialized per team and batch."""
    simulate, _, _ = _make_simulation_functions(batches)

    def simulate_partition(pdfs):
        for team_pdf in (pdf.iloc[[i]] for pdf in pdfs for i in range(len(pdf))):
            serialized = [batch.tobytes() for batch in simulate(team_pdf)[0]]
            keys = {name: team_pdf[name].iloc[0] for name in _TEAM_KEY}
            yield pd.DataFrame({**keys, "batch": range(batches), "tallies": serialized})

    partitioned = teams.repartition(shuffle_partitions(teams.sparkSession), *_TEAM_KEY)
    return partitioned.mapInPandas(
        simulate_partition, "league string, team string, batch int, tallies binary"
    )


def _count_places(season_totals: DataFrame) -> DataFrame:
    """Count the ``seasons`` per team and final ``place`` within each batch."""
    _, count_places, to_frame = _make_simulation_functions(batches=1)

    def rank_batch(batch_pdf: pd.DataFrame) -> pd.DataFrame:
        batch_pdf = batch_pdf.sort_values("team")
        totals = [
            np.frombuffer(row, np.int64).reshape(3, -1) for row in batch_pdf["tallies"]
        ]
        return to_frame(
            batch_pdf, count_places(np.stack(totals), batch_pdf["seed"].iloc[0])
        )

    with_seed = season_totals.withColumn("seed", _tiebreak_seed(F.col("batch")))
    return with_seed.groupBy("league", "batch").applyInPandas(
        rank_batch, _PLACES_SCHEMA
    )


def _tiebreak_seed(batch: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64("league", batch), 1)


def _make_simulation_functions(batches: int) -> tuple[Callable, Callable, Callable]:
    """Build the simulation functions as closures so executors need not import this package."""
    shape = (batches, SEASONS_PER_BATCH)

    def simulate(teams: pd.DataFrame) -> np.ndarray:
        """Simulate goals, goal difference and points for each team, batch and season."""
        totals = np.empty((len(teams), batches, 3, SEASONS_PER_BATCH), np.int64)
        sides_by_fixture = defaultdict(list)
        for team_totals, team in zip(totals, teams.itertuples()):
            team_totals[:] = [
                [team.goals_for],
                [team.goals_for - team.goals_against],
                [team.points],
            ]
            for game in team.fixtures:
                sides_by_fixture[game["seed"], game["phg"], game["pag"]].append(
                    (game["side"], team_totals)
                )
        for (seed, *means), sides in sides_by_fixture.items():
            rng = np.random.default_rng(seed)
            goals = [rng.poisson(mean, shape) for mean in means]
            for side, team_totals in sides:
                goal_diff = goals[side] - goals[1 - side]
                team_totals[:, 0] += goals[side]
                team_totals[:, 1] += goal_diff
                team_totals[:, 2] += 3 * (goal_diff > 0) + (goal_diff == 0)
        return totals

    def count_places(totals: np.ndarray, seed: int) -> np.ndarray:
        """Count seasons by team and final place, given all teams' totals for one batch."""
        sort_keys = np.stack(totals, axis=2)
        num_teams = len(totals)
        tiebreakers = np.random.default_rng(seed).random(sort_keys.shape[1:])
        ranking = np.lexsort([tiebreakers, *-sort_keys])
        return np.bincount(
            (ranking * num_teams + np.arange(num_teams)).ravel(),
            minlength=num_teams * num_teams,
        )

    def to_frame(teams: pd.DataFrame, season_counts: np.ndarray) -> pd.DataFrame:
        num_teams = len(teams)
        keys = {
            "league": teams["league"].iloc[0],
            "team": teams["team"].to_numpy().repeat(num_teams),
        }
        places = np.tile(np.arange(1, num_teams + 1), num_teams)
        return pd.DataFrame({**keys, "place": places, "seasons": season_counts})

    return simulate, count_places, to_frame
