"""Opponent-adjusted attack and defense strengths.

A side's expected goals are its baseline (the league's home or away mean) times its attack times the
opponent's defense. The strengths solve, for all teams of a league simultaneously,

    attack  = (prior + goals scored)   / (prior + sum of own baseline * opponent's defense)
    defense = (prior + goals conceded) / (prior + sum of opponent's baseline * opponent's attack)

Each fixed-point iteration (sweep) applies both equations in turn. This converges slowly on its own,
so updates are accelerated with the Barzilai and Borwein (1988) step size. It is computed per league
in the single-task solver, and jointly for all large leagues in the distributed solver.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.models.blocks import BlockMatrix, block_matrix, dot, peak, add_scaled
from kickcast.models.solvers import ConvergenceError
from kickcast.operators.matches import team_appearances
from kickcast.scratch import IterationCheckpointer, materialize, materialize_measured

_TEAM_KEY = ["league", "team"]
_SCHEMA = "league string, team string, games bigint, attack double, defense double"


@dataclass(frozen=True)
class FitSettings:
    """Solver settings. ``prior`` is in goals and shrinks teams with few matches towards 1.

    The fit converges when an iteration changes no log strength by more than ``tolerance``. Leagues
    with at most ``task_pairings`` team-opponent pairs are solved within one task; larger leagues use
    the distributed solver.
    """

    prior: float = 10.0
    tolerance: float = 1e-12
    max_sweeps: int = 5000
    task_pairings: int = 500_000


DEFAULT_FIT_SETTINGS = FitSettings()


def fit_strengths(
    matches: DataFrame, settings: FitSettings = DEFAULT_FIT_SETTINGS
) -> DataFrame:
    """Fit each league on finished matches; return ``games``, ``attack`` and ``defense`` by team."""
    pairs = materialize(pairings(matches, F.lit(1.0)))
    return solve_pairings(pairs, league_baselines(pairs), settings)


def solve_pairings(
    pairs: DataFrame,
    baselines: DataFrame,
    settings: FitSettings,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Fit strengths from materialized ``pairings`` and rows in the ``league_baselines`` schema.

    ``groups`` optionally maps each ``team`` to the ``group`` containing most of its opponents. It
    reduces shuffle volume for large leagues without affecting the result.
    """
    leagues, metrics = materialize_measured(baselines, pairings=F.max("pairings"))
    pairs = pairs.join(leagues, "league")
    fits_in_task = F.col("pairings") <= settings.task_pairings
    fitted = _solve_per_league(pairs.where(fits_in_task), settings)
    if (metrics["pairings"] or 0) <= settings.task_pairings:
        return fitted
    return fitted.union(solve_distributed(pairs.where(~fits_in_task), settings, groups))


def pairings(matches: DataFrame, weight: Column) -> DataFrame:
    """Aggregate weighted matches by team and opponent into the fit's sufficient statistics."""
    is_home = F.col("home_away") == "home"
    return (
        team_appearances(matches)
        .groupBy(*_TEAM_KEY, "opponent")
        .agg(
            F.count("*").alias("games"),
            F.sum(F.when(is_home, weight).otherwise(0)).alias("hosted"),
            F.sum(F.when(is_home, 0).otherwise(weight)).alias("visited"),
            F.sum(weight * F.col("goals_for")).alias("scored"),
            F.sum(weight * F.col("goals_against")).alias("received"),
            F.sum(F.when(is_home, weight * F.col("goals_for"))).alias("scored_at_home"),
            F.sum(F.when(~is_home, weight * F.col("goals_for"))).alias("scored_away"),
        )
    )


def league_baselines(pairs: DataFrame) -> DataFrame:
    """Return each league's mean home and away goals and its number of pairings."""
    return pairs.groupBy("league").agg(
        (F.sum("scored_at_home") / F.sum("hosted")).alias("home_base"),
        (F.sum("scored_away") / F.sum("visited")).alias("away_base"),
        F.count("*").alias("pairings"),
    )


def solve_distributed(
    pairs: DataFrame, settings: FitSettings, groups: DataFrame | None = None
) -> DataFrame:
    """Fit strengths from pairings joined to baselines, using two matrix products per iteration."""
    sums = [F.sum(name).alias(name) for name in ("games", "scored", "received")]
    teams = pairs.groupBy(*_TEAM_KEY).agg(*sums)
    if groups is not None:
        teams = teams.join(groups, "team", "left")
    node, other = (
        F.struct("league", F.col(name).alias("team")) for name in ("team", "opponent")
    )
    entries = _with_exposures(pairs).select(
        node.alias("node"), other.alias("other"), "own_base", "opposing_base"
    )
    with block_matrix(
        teams.withColumn("node", node).drop(*_TEAM_KEY), entries
    ) as matrix:
        fitted = matrix.by_node(materialize(_iterate_until_converged(matrix, settings)))
    return fitted.select("node.*", "games", "attack", "defense")


def _iterate_until_converged(matrix: BlockMatrix, settings: FitSettings) -> DataFrame:
    """Return the converged ``attack`` and ``defense`` vectors."""

    def strength_expr(goals_col: str) -> str:
        """Build SQL for the smoothed ratio of ``goals_col`` to expected goals (``product``)."""
        prior = f"{settings.prior}D"
        return f"zip_with({goals_col}, product, (seen, due) -> ({prior} + seen) / ({prior} + due))"

    def compute_attack(state: DataFrame) -> DataFrame:
        expected = matrix.times(
            state, "transform(log_defense, x -> exp(x))", "own_base"
        )
        return expected.selectExpr("block", f"{strength_expr('scored')} AS attack")

    vector_cols = ["log_defense", "last_move", "last_pull"]
    zeros = [f"array_repeat(0D, size(games)) AS {name}" for name in vector_cols]
    state = matrix.blocks.selectExpr("block", *zeros)
    residual = f"zip_with({strength_expr('received')}, log_defense, (x, y) -> ln(x) - y) AS pull"
    residual_diff = add_scaled("last_pull", -1, "pull")
    block_metrics = {
        "peak": peak("pull"),
        "gain": dot("last_move", residual_diff),
        "bend": dot(residual_diff, residual_diff),
    }
    checkpoint_cols = [
        "block",
        "log_defense",
        "pull",
        *map(" AS ".join, zip(block_metrics.values(), block_metrics)),
    ]
    aggregates = {
        "peak": F.max("peak"),
        "secant": F.try_divide(F.sum("gain"), F.sum("bend")),
    }
    checkpointer = IterationCheckpointer()
    for _ in range(settings.max_sweeps):
        expected = matrix.beside(
            matrix.times(compute_attack(state), "attack", "opposing_base"), state
        )
        checkpoint, metrics = checkpointer.store(
            expected.selectExpr("*", residual).selectExpr(*checkpoint_cols),
            **aggregates,
        )
        if (metrics["peak"] or 0) <= settings.tolerance:
            defense = "zip_with(log_defense, pull, (x, y) -> exp(x + y)) AS defense"
            return matrix.beside(
                compute_attack(checkpoint), checkpoint.selectExpr("block", defense)
            )
        step_size = max(metrics["secant"] or 1.0, 1.0)
        step = f"transform(pull, x -> least(greatest({step_size}D * x, -1D), 1D))"
        updated = checkpoint.selectExpr(
            "block", add_scaled("log_defense", 1, step), step, "pull"
        )
        state = updated.toDF("block", *vector_cols)
    raise ConvergenceError(
        f"Team strengths still moved after {settings.max_sweeps} sweeps."
    )


def _with_exposures(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        *_TEAM_KEY,
        "opponent",
        "games",
        "scored",
        "received",
        "hosted * home_base + visited * away_base AS own_base",
        "hosted * away_base + visited * home_base AS opposing_base",
    )


def _solve_per_league(pairs: DataFrame, settings: FitSettings) -> DataFrame:
    prior = settings.prior
    tolerance = settings.tolerance
    max_sweeps = settings.max_sweeps

    def solve_league(pdf: pd.DataFrame) -> pd.DataFrame:
        team_idx, team_names = pd.factorize(pdf["team"])
        opponent_idx = team_names.get_indexer(pdf["opponent"])
        own_base = pdf["own_base"].to_numpy()
        opposing_base = pdf["opposing_base"].to_numpy()
        scored = prior + np.bincount(team_idx, pdf["scored"])
        conceded = prior + np.bincount(team_idx, pdf["received"])
        log_defense = step = previous_residual = np.zeros(len(team_names))
        for _ in range(max_sweeps):
            attack = scored / (
                prior
                + np.bincount(team_idx, own_base * np.exp(log_defense)[opponent_idx])
            )
            defense = conceded / (
                prior + np.bincount(team_idx, opposing_base * attack[opponent_idx])
            )
            residual = np.log(defense) - log_defense
            if np.abs(residual).max() <= tolerance:
                games = np.bincount(team_idx, pdf["games"]).astype("int64")
                fitted = {
                    "team": team_names,
                    "games": games,
                    "attack": attack,
                    "defense": defense,
                }
                return pd.DataFrame({"league": pdf["league"].iloc[0], **fitted})
            residual_diff = previous_residual - residual
            step_size = (
                max(step @ residual_diff / (residual_diff @ residual_diff), 1.0)
                if residual_diff.any()
                else 1.0
            )
            step = np.clip(step_size * residual, -1.0, 1.0)
            previous_residual = residual
            log_defense = log_defense + step
        raise ArithmeticError(f"Team strengths still moved after {max_sweeps} sweeps.")

    return _with_exposures(pairs).groupBy("league").applyInPandas(solve_league, _SCHEMA)
