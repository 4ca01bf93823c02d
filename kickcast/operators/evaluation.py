"""Model evaluation: accuracy, calibration, backtesting and Poisson goodness of fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions import poisson
from kickcast.functions.columns import alias_columns, record
from kickcast.functions.outcomes import (
    BETS,
    actual_outcome,
    brier_score,
    is_finished,
    log_loss,
    unpivot_outcomes,
)
from kickcast.operators import ratings
from kickcast.operators.matches import team_appearances
from kickcast.operators.ratings import LEAGUE_WEEK, RatingRules
from kickcast.operators.scorelines import with_outcomes
from kickcast.parallelism import prepare_for_skew_join
from kickcast.scratch import materialize
from kickcast.sources.schemas import PROBABILITIES


def accuracy_cube(settled_predictions: DataFrame) -> DataFrame:
    """Compute accuracy by league, tier and bet, with all subtotals; rolled-up columns are null."""
    group_columns = ["league", "liability_id", "bet_id"]
    result = F.col("actual_result_id")
    aggregations = {
        "settled": F.count("*"),
        "correct": F.sum("prediction_is_correct"),
        "confidence": F.sum("max_prob"),
        "home_wins": F.count_if(result == BETS["home"]),
        "away_wins": F.count_if(result == BETS["away"]),
        "draws": F.count_if(result == BETS["draw"]),
    }
    # Pre-aggregate to the finest grain, since the cube expands each input row eightfold.
    base_totals = settled_predictions.groupBy(*group_columns).agg(
        *alias_columns(aggregations)
    )
    totals = base_totals.cube(*group_columns).agg(
        *[F.sum(name).alias(name) for name in aggregations]
    )
    return totals.select(
        *group_columns,
        "settled",
        "correct",
        (F.col("correct") / F.col("settled")).alias("accuracy"),
        (F.col("confidence") / F.col("settled")).alias("mean_max_prob"),
        "home_wins",
        "away_wins",
        "draws",
    )


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Return ``floor(probability * num_bins)``, tolerating float error beyond nine decimals."""
    return F.floor((probability + 0.5e-9) * num_bins).cast("int")


def calibration(predictions: DataFrame) -> DataFrame:
    """Compare mean predicted probability with hit rate per tier, outcome and 10% bin."""
    forecasts = predictions.filter(is_finished()).select(
        "liability_id",
        actual_outcome().alias("actual"),
        unpivot_outcomes(prob=PROBABILITIES),
    )
    bin_index = F.least(probability_bin(F.col("prob"), 10), F.lit(9))
    return (
        forecasts.groupBy("liability_id", "outcome", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg("prob").alias("mean_prob"),
            F.count_if(F.col("outcome") == F.col("actual")).alias("hits"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("forecasts"))
    )


def backtest(results: DataFrame, variants: Sequence[RatingRules]) -> DataFrame:
    """Score each model variant on all finished matches, using ratings as of each match's week.

    The variants are packed into a single row so they share every scan, shuffle and join.
    """
    rated = ratings.with_home_away_ratings(
        results.filter(is_finished()), _variant_ratings(results, variants), ["ratings"]
    )
    expected_goals = F.zip_with(
        "ratings_home",
        "ratings_away",
        lambda home, away: record(
            phg=home["attack"] * away["defense"] * home["avg_scored"],
            pag=away["attack"] * home["defense"] * away["avg_scored"],
        ),
    )
    goal_columns = ["goals_home", "goals_away"]
    per_variant = rated.select(
        *goal_columns, F.posexplode(expected_goals).alias("variant", "expected")
    )
    probabilities = [F.col(name) for name in PROBABILITIES]
    scored = with_outcomes(
        per_variant.select(*goal_columns, "variant", "expected.*")
    ).select(
        "variant",
        (F.col("bet") == actual_outcome()).alias("is_correct"),
        brier_score(probabilities).alias("brier"),
        log_loss(probabilities).alias("log_loss"),
    )
    summaries = [_variant_summary(index, rules) for index, rules in enumerate(variants)]
    return scored.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def poisson_fit(results: DataFrame, goal_cap: int = poisson.MAX_GOALS + 1) -> DataFrame:
    """Compare observed and Poisson-expected goal frequencies per league and side.

    The last bin covers ``goal_cap`` or more goals.
    """
    capped = F.least("goals_for", F.lit(goal_cap))
    side_stats = (
        team_appearances(results.filter(is_finished()))
        .groupBy("league", "home_away")
        .agg(
            F.count("*").alias("matches"),
            F.avg("goals_for").alias("mean_goals"),
            F.array(
                *[F.count_if(capped == goals) for goals in range(goal_cap + 1)]
            ).alias("histogram"),
        )
    )
    mean = F.col("mean_goals")
    probabilities = [
        *poisson.goal_probabilities(mean, goal_cap - 1),
        poisson.tail_probability(mean, goal_cap),
    ]
    return (
        side_stats.withColumn("shares", F.array(*probabilities))
        .select("*", F.posexplode("histogram").alias("goals", "observed"))
        .withColumn("expected", F.col("matches") * F.get("shares", "goals"))
        .select("league", "home_away", "goals", "observed", "mean_goals", "expected")
    )


def _variant_ratings(results: DataFrame, variants: Sequence[RatingRules]) -> DataFrame:
    """Build a ``ratings`` array per team, side and week, with one entry per variant."""
    rates = {}
    for index, rules in enumerate(variants):
        history = F.col(f"history_{rules.history_days}")
        for kind in ("scored", "received"):
            rates[f"{kind}_{index}"] = rules.rate(
                history[f"goals_{kind}"], history["matches"]
            )
    teams = ratings.weekly_history(results, [rules.history_days for rules in variants])
    teams = materialize(teams.select("team", *LEAGUE_WEEK, *alias_columns(rates)))
    means = teams.groupBy(*LEAGUE_WEEK).agg(
        *[F.avg(name).alias(f"avg_{name}") for name in rates]
    )

    def relative_strength(rate_column: str) -> Column:
        return ratings.strength(F.col(rate_column), F.col(f"avg_{rate_column}"))

    entries = [
        record(
            attack=relative_strength(f"scored_{index}"),
            defense=relative_strength(f"received_{index}"),
            avg_scored=F.col(f"avg_scored_{index}"),
        )
        for index in range(len(variants))
    ]
    return teams.join(prepare_for_skew_join(means), LEAGUE_WEEK).withColumn(
        "ratings", F.array(*entries)
    )


def _variant_summary(index: int, rules: RatingRules) -> Column:
    is_variant = F.col("variant") == index
    return record(
        history_days=F.lit(rules.history_days),
        per_game=F.lit(rules.per_game),
        matches=F.count_if(is_variant),
        correct=F.count_if(is_variant & F.col("is_correct")),
        brier=F.avg(F.when(is_variant, F.col("brier"))),
        log_loss=F.avg(F.when(is_variant, F.col("log_loss"))),
    )
