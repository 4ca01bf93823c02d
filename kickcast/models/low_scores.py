"""The Dixon-Coles (1997) Poisson model, with time decay and a low-score correction."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.columns import total
from kickcast.functions.dates import from_date_key
from kickcast.functions.poisson import MAX_GOALS, draw_probability, win_probability
from kickcast.models import strengths
from kickcast.models.holdout import evaluate_outcomes, split_by_cutoff
from kickcast.models.solvers import ConvergenceError
from kickcast.models.store import ModelStore
from kickcast.operators.matches import main_leagues
from kickcast.scratch import materialize
from kickcast.sources.folders import Folder
from kickcast.sources.schemas import PROBABILITIES

HALF_LIFE_DAYS = 730

FIT_SETTINGS = strengths.FitSettings(prior=5.0)

# Shrink the bounds on rho slightly so that every correction factor stays strictly positive.
_RHO_BOUND_FACTOR = 1 - 1e-6
_RHO_TOLERANCE = 1e-10
_MAX_RHO_STEPS = 100


@dataclass(frozen=True)
class LowScoreModel:
    """A fitted Dixon-Coles model.

    ``teams`` holds the ``attack`` and ``defense`` of each ``team``, across all leagues.
    ``home_base`` and ``away_base`` are the expected goals of average teams; their ratio is the
    home advantage.
    """

    teams: DataFrame
    home_base: float
    away_base: float
    rho: float

    @classmethod
    def fit(
        cls,
        matches: DataFrame,
        as_of_date: date,
        fixtures: DataFrame,
        settings: strengths.FitSettings = FIT_SETTINGS,
        half_life_days: float = HALF_LIFE_DAYS,
    ) -> LowScoreModel:
        """Fit team strengths on finished matches, then estimate rho by maximum likelihood.

        Rho is constrained to keep all four correction factors positive for both ``matches`` and
        ``fixtures``. Only the team names are read from ``fixtures``.
        """
        age_days = F.datediff(F.lit(as_of_date), from_date_key())
        weighted = matches.withColumn("weight", F.pow(0.5, age_days / half_life_days))
        pooled = weighted.withColumn("league", F.lit(""))
        pairs = materialize(strengths.pairings(pooled, F.col("weight")))
        # Smoothing with one 1-1 pseudo-match keeps both base rates positive if a side never scored.
        base_rates = pairs.groupBy("league").agg(
            ((F.sum("scored_at_home") + 1) / (F.sum("hosted") + 1)).alias("home_base"),
            ((F.sum("scored_away") + 1) / (F.sum("visited") + 1)).alias("away_base"),
            F.count("*").alias("pairings"),
        )
        fitted = strengths.solve_pairings(
            pairs, base_rates, settings, main_leagues(matches)
        )
        teams = fitted.select("team", "attack", "defense")
        independent_model = cls(
            materialize(teams),
            *base_rates.select("home_base", "away_base").first(),
            0.0,
        )

        scores = weighted.select("home", "away", "goals_home", "goals_away", "weight")
        all_matches = scores.unionByName(
            fixtures.select("home", "away"), allowMissingColumns=True
        )
        predictions = materialize(
            independent_model.expected_goals(all_matches).drop("home", "away")
        )
        lower, upper = _rho_range()
        rho = _estimate_rho(
            predictions, *predictions.agg(F.max(lower), F.min(upper)).first()
        )
        return replace(independent_model, rho=rho)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LowScoreModel:
        shared_params = json.loads(Folder(spark, path).read_text("shared.json"))
        return cls(spark.read.parquet(f"{path}/teams"), **shared_params)

    def save(self, path: str) -> None:
        self.teams.write.parquet(f"{path}/teams")
        shared_params = {
            "home_base": self.home_base,
            "away_base": self.away_base,
            "rho": self.rho,
        }
        Folder(self.teams.sparkSession, path).create_text(
            "shared.json", json.dumps(shared_params)
        )

    def expected_goals(self, matches: DataFrame) -> DataFrame:
        """Add the expected goals ``phg`` and ``pag``. Unseen teams default to average strength."""
        with_strengths = matches
        for side in ("home", "away"):
            columns = [f"attack_{side}", f"defense_{side}"]
            with_strengths = with_strengths.join(
                self.teams.toDF(side, *columns), side, "left"
            ).fillna(1.0, columns)
        home_rate = self.home_base * F.col("attack_home") * F.col("defense_away")
        away_rate = self.away_base * F.col("attack_away") * F.col("defense_home")
        return with_strengths.select(
            *matches.columns, home_rate.alias("phg"), away_rate.alias("pag")
        )

    def forecast(self, matches: DataFrame) -> DataFrame:
        """Add the expected goals, ``rho`` and the three outcome probabilities, which sum to 1.

        Rho is clamped to each match's valid range, since a pairing may be more extreme than any
        seen during fitting.
        """
        lower, upper = _rho_range()
        rho = F.least(F.greatest(F.lit(self.rho), lower), upper)
        predictions = self.expected_goals(matches).withColumn("rho", rho)
        # The Poisson terms omit the common factor exp(-phg - pag), which cancels in normalization.
        home_terms, away_terms = (
            [
                F.pow(rate_col, goals) / math.factorial(goals)
                for goals in range(MAX_GOALS + 1)
            ]
            for rate_col in ("phg", "pag")
        )
        # The correction shifts this probability mass from each of 0-0 and 1-1 to each of 1-0 and 0-1.
        correction = F.col("rho") * F.col("phg") * F.col("pag")
        masses = [
            win_probability(home_terms, away_terms) + correction,
            draw_probability(home_terms, away_terms) - 2 * correction,
            win_probability(away_terms, home_terms) + correction,
        ]
        total_mass = total(map(F.col, PROBABILITIES))
        unnormalized = predictions.withColumns(dict(zip(PROBABILITIES, masses)))
        return unnormalized.withColumns(
            {name: F.col(name) / total_mass for name in PROBABILITIES}
        )


def train_low_score_model(
    results: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Fit and save the model on matches before ``cutoff``; forecast matches on or after it."""
    training, holdout = split_by_cutoff(results, cutoff)
    model = LowScoreModel.fit(training, cutoff, holdout)
    forecasts = materialize(model.forecast(holdout))
    store.publish(model.save, evaluate_outcomes(forecasts))
    return forecasts


def _rho_range() -> tuple[Column, Column]:
    home_rate, away_rate = F.col("phg"), F.col("pag")
    return -_RHO_BOUND_FACTOR / F.greatest(
        home_rate, away_rate
    ), _RHO_BOUND_FACTOR / F.greatest(home_rate * away_rate, F.lit(1.0))


def _estimate_rho(matches: DataFrame, lower: float, upper: float) -> float:
    """Maximize the concave log-likelihood using Newton's method with a bisection fallback."""
    low_scoring = matches.filter(
        (F.col("goals_home") <= 1) & (F.col("goals_away") <= 1)
    )
    terms = materialize(low_scoring.select("weight", _factor_slope().alias("slope")))

    def compute_derivatives(rho: float) -> tuple[float, float]:
        row_gradient = F.col("slope") / (1 + rho * F.col("slope"))
        weight = F.col("weight")
        return tuple(
            terms.agg(
                F.sum(weight * row_gradient),
                F.sum(weight * row_gradient * row_gradient),
            ).first()
        )

    rho, (gradient, curvature) = 0.0, compute_derivatives(0.0)
    if not gradient:
        return rho
    bound = upper if gradient > 0 else lower
    if compute_derivatives(bound)[0] * gradient >= 0:
        return bound
    for _ in range(_MAX_RHO_STEPS):
        if abs(gradient / curvature) <= _RHO_TOLERANCE:
            return rho
        lower, upper = (rho, upper) if gradient > 0 else (lower, rho)
        rho = (
            rho + gradient / curvature
            if lower < rho + gradient / curvature < upper
            else (lower + upper) / 2
        )
        gradient, curvature = compute_derivatives(rho)
    raise ConvergenceError(f"Rho still moved after {_MAX_RHO_STEPS} steps.")


def _factor_slope() -> Column:
    """Return the slope of the low-score correction factor, ``1 + rho * slope``."""
    home_factor = F.when(F.col("goals_home") == 0, F.col("phg")).otherwise(1.0)
    away_factor = F.when(F.col("goals_away") == 0, F.col("pag")).otherwise(1.0)
    return (
        F.when(F.col("goals_home") == F.col("goals_away"), -1).otherwise(1)
        * home_factor
        * away_factor
    )
