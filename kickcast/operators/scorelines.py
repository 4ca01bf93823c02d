"""Derive scorelines, outcomes and goal markets from expected goals (``phg``, ``pag``).

All calculations are row-wise. The scoreline grid is only exploded when it is the requested output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions import poisson
from kickcast.functions.columns import record, explode_structs
from kickcast.functions.outcomes import TIE_TOLERANCE, most_likely_outcome
from kickcast.functions.poisson import MAX_GOALS, zero_if_negligible
from kickcast.sources.schemas import PROBABILITIES


def with_goal_probabilities(
    matches: DataFrame, max_goals: int = MAX_GOALS
) -> tuple[DataFrame, list[Column], list[Column]]:
    """Add a probability column per side and goal count; also return the home and away columns."""
    probs = {
        f"_{mean_col}_{goals}": prob
        for mean_col in ("phg", "pag")
        for goals, prob in enumerate(
            poisson.goal_probabilities(F.col(mean_col), max_goals)
        )
    }
    columns = [F.col(name) for name in probs]
    return (
        matches.withColumns(probs),
        columns[: max_goals + 1],
        columns[max_goals + 1 :],
    )


def goal_distribution(matches: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Return one row per match and goal count, with each side's probability of scoring that many."""
    wide_df, home_probs, away_probs = with_goal_probabilities(matches, max_goals)
    structs = [
        record(
            goals=F.lit(goals), home_prob=home_probs[goals], away_prob=away_probs[goals]
        )
        for goals in range(max_goals + 1)
    ]
    return wide_df.select(*matches.columns, explode_structs(structs))


def scoreline_grid(matches: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Return one row per match and scoreline, with ``home_goals``, ``away_goals`` and ``prob``."""
    wide_df, home_probs, away_probs = with_goal_probabilities(matches, max_goals)
    return (
        wide_df.select(
            "*", F.posexplode(F.array(*home_probs)).alias("home_goals", "home_prob")
        )
        .select(
            "*", F.posexplode(F.array(*away_probs)).alias("away_goals", "away_prob")
        )
        .select(
            *matches.columns,
            "home_goals",
            "away_goals",
            zero_if_negligible(F.col("home_prob") * F.col("away_prob")).alias("prob"),
        )
    )


def with_outcomes(matches: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Add ``home_win``, ``draw`` and ``away_win``, their maximum as ``max_prob``, and ``bet``."""
    wide_df, home_probs, away_probs = with_goal_probabilities(matches, max_goals)
    outcomes = wide_df.select(
        *matches.columns,
        poisson.win_probability(home_probs, away_probs).alias("home_win"),
        poisson.draw_probability(home_probs, away_probs).alias("draw"),
        poisson.win_probability(away_probs, home_probs).alias("away_win"),
    )
    cleaned = outcomes.withColumns(
        {name: zero_if_negligible(F.col(name)) for name in PROBABILITIES}
    )
    probs = [F.col(name) for name in PROBABILITIES]
    return cleaned.withColumns(
        {"max_prob": F.greatest(*probs), "bet": most_likely_outcome(*probs)}
    )


def with_goal_markets(matches: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Add the grid's total, over-2.5 and both-to-score probabilities, and the most likely scoreline."""
    wide_df, home_probs, away_probs = with_goal_probabilities(matches, max_goals)
    width = max_goals + 1
    grid_rows = F.transform(
        F.array(*home_probs),
        lambda h: F.transform(
            F.array(*away_probs), lambda a: zero_if_negligible(h * a)
        ),
    )

    def sum_probabilities(predicate: Callable[[Column, Column], Column]) -> Column:
        cells = F.filter(
            "grid", lambda _, index: predicate(F.floor(index / width), index % width)
        )
        return F.aggregate(cells, F.lit(0.0), lambda acc, prob: acc + prob)

    # The grid is ordered by home goals, then away goals, so ties resolve to the fewest in that order.
    is_top = F.transform(
        "grid", lambda prob: prob >= F.col("top_prob") * (1 - TIE_TOLERANCE)
    )
    return (
        wide_df.withColumn("grid", F.flatten(grid_rows))
        .withColumn("top_prob", F.array_max("grid"))
        .withColumn("top_cell", F.array_position(is_top, True) - 1)
        .select(
            *matches.columns,
            sum_probabilities(lambda h, a: h + a >= 0).alias("grid_mass"),
            sum_probabilities(lambda h, a: h + a >= 3).alias("over_2_5"),
            sum_probabilities(lambda h, a: (h > 0) & (a > 0)).alias("both_score"),
            F.floor(F.col("top_cell") / width).cast("int").alias("top_home_goals"),
            (F.col("top_cell") % width).cast("int").alias("top_away_goals"),
            "top_prob",
        )
    )
