"""Scoreline probabilities from independent Poisson goal counts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from operator import mul

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.functions.columns import total

# Each team's goal distribution is truncated at this count and is not renormalized.
MAX_GOALS = 7
# Smaller probabilities are rounding noise and are treated as zero.
MIN_PROBABILITY = 1e-200


def goal_probabilities(mean: Column, max_goals: int = MAX_GOALS) -> list[Column]:
    """Return the Poisson PMF for 0 to ``max_goals`` goals. A mean of 0 gives P(0) = 1."""
    term_ratios = [mean * (1 / goals) for goals in range(1, max_goals + 1)]
    return list(accumulate(term_ratios, mul, initial=F.exp(-mean)))


def tail_probability(mean: Column, min_goals: int) -> Column:
    """Return the probability of at least ``min_goals`` goals, accurate even for tiny values."""
    # For a small mean, 1 - CDF suffers catastrophic cancellation but the series converges quickly.
    series = F.aggregate(
        F.sequence(F.lit(min_goals + 40), F.lit(min_goals + 1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * mean / k,
    )
    first_term = F.exp(-mean) * F.pow(mean, min_goals) / math.factorial(min_goals)
    cdf = total(goal_probabilities(mean, min_goals - 1))
    return F.when(mean < min_goals / 2, first_term * series).otherwise(1 - cdf)


def win_probability(
    team_pmf: Sequence[Column], opponent_pmf: Sequence[Column]
) -> Column:
    """Return the probability that a team outscores its opponent, given their goal distributions.

    Both teams use the same formula, so equal means give exactly equal win probabilities.
    """
    return total(
        [
            team_prob * opponent_cdf
            for team_prob, opponent_cdf in zip(team_pmf[1:], accumulate(opponent_pmf))
        ]
    )


def draw_probability(home_pmf: Sequence[Column], away_pmf: Sequence[Column]) -> Column:
    return total(
        [home_prob * away_prob for home_prob, away_prob in zip(home_pmf, away_pmf)]
    )


def zero_if_negligible(probability: Column) -> Column:
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)
