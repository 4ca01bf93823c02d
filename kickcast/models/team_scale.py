"""Cross-league team ratings on a common scale. Teams are keyed by name, regardless of league."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickcast.functions.columns import record, explode_structs
from kickcast.functions.dates import from_date_key, month_start
from kickcast.models.solvers import conjugate_gradient
from kickcast.operators.components import label_components
from kickcast.operators.matches import team_appearances, main_leagues, meetings
from kickcast.scratch import materialize, materialize_measured, new_scratch_path
from kickcast.sources.tables import Table, empty_frame

# Mean goal-difference rating, and the ridge penalty that shrinks ratings towards it.
AVERAGE_RATING = 100.0
RIDGE_WEIGHT = 5.0

# Elo parameters: initial rating, maximum monthly change, and the rating difference for 10:1 odds.
ELO_START = 1500.0
ELO_K_FACTOR = 60.0
ELO_SCALE = 400.0


def goal_difference_ratings(results: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Fit least-squares ratings, modeling goal difference as rating gap plus global home advantage.

    Every rating is within ``tolerance`` of the exact solution: the matrix is diagonally dominant by
    the ridge weight, so the error is bounded by the maximum residual divided by that weight.
    """
    venue_sign = F.when(F.col("home_away") == "home", 1).otherwise(-1)
    pairs, metrics = materialize_measured(
        team_appearances(meetings(results))
        .groupBy(F.col("team").alias("node"), F.col("opponent").alias("other"))
        .agg(
            F.count("*").alias("games"),
            F.sum(F.col("goals_for") - F.col("goals_against")).alias("lead"),
            F.sum(F.col("goals_home") - F.col("goals_away")).alias("home_lead"),
            F.sum(venue_sign).alias("net_home_games"),
        ),
        home_advantage=F.sum("home_lead") / F.sum("games"),
    )
    adjusted_goal_diff = F.sum("lead") - (metrics["home_advantage"] or 0.0) * F.sum(
        "net_home_games"
    )
    teams = materialize(
        pairs.groupBy("node")
        .agg(F.sum("games").alias("games"), adjusted_goal_diff.alias("target"))
        .withColumn("diagonal", F.col("games") + RIDGE_WEIGHT)
        .join(main_leagues(meetings(results)).withColumnRenamed("team", "node"), "node")
    )
    off_diagonal = pairs.withColumn("coefficient", -F.col("games"))
    offsets = conjugate_gradient(teams, off_diagonal, tolerance * RIDGE_WEIGHT)
    return teams.join(offsets, "node").select(
        F.col("node").alias("team"),
        "games",
        (F.col("solution") + AVERAGE_RATING).alias("rating"),
    )


def elo_ratings(results: DataFrame) -> DataFrame:
    """Return each team's Elo rating after every month in which it played.

    Months are processed sequentially. All matches in a month use the ratings from the start of that
    month, so each month is one distributed job that reads only its own partition of the matches.
    """
    spark = results.sparkSession
    home_outcome = (F.signum(F.col("goals_home") - F.col("goals_away")) + 1) / 2
    matches = Table(spark, new_scratch_path(spark), day=F.col("month_start"))
    match_month = month_start(from_date_key()).alias("month_start")
    matches.replace(
        meetings(results).select(
            match_month, "home", "away", home_outcome.alias("earned")
        )
    )
    schema = StructType.fromDDL(
        "team string, month_start date, games bigint, rating double"
    )
    history = ratings = empty_frame(spark, schema)
    for month in matches.slice_starts():
        ratings = materialize(_apply_monthly_elo_update(ratings, matches.read([month])))
        history = history.union(ratings.filter(F.col("games").isNotNull()))
    return history


def connected_team_groups(results: DataFrame) -> DataFrame:
    """Find connected components of teams by finished matches; ratings compare only within one."""
    teams = results.select(F.explode(F.array("home", "away")).alias("node")).distinct()
    edges = meetings(results).select("home", "away")
    return label_components(teams, edges).withColumnRenamed("node", "team")


def _apply_monthly_elo_update(ratings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all ratings after one month of ``matches``; inactive teams have null ``games``."""
    side_structs = [
        record(team=F.col("home"), opponent=F.col("away"), earned=F.col("earned")),
        record(team=F.col("away"), opponent=F.col("home"), earned=1 - F.col("earned")),
    ]
    # Use a shuffle hash join: a broadcast would collect all ratings to the driver every month.
    previous_ratings = (
        ratings.select("team", "rating").filter("team IS NOT NULL").hint("shuffle_hash")
    )
    with_ratings = (
        matches.select("month_start", explode_structs(side_structs))
        .join(previous_ratings.toDF("opponent", "opposing"), "opponent", "left")
        .join(previous_ratings, "team", "left")
    )
    team_rating = F.coalesce("rating", F.lit(ELO_START))
    rating_diff = F.coalesce("opposing", F.lit(ELO_START)) - team_rating
    residual = F.col("earned") - 1 / (1 + F.pow(10.0, rating_diff / ELO_SCALE))
    updates = with_ratings.groupBy("team").agg(
        F.max("month_start").alias("month_start"),
        F.count("*").alias("games"),
        (ELO_K_FACTOR * F.sum(residual) / F.count("*")).alias("move"),
    )
    new_rating = (team_rating + F.coalesce("move", F.lit(0.0))).alias("rating")
    return updates.join(previous_ratings, "team", "full").select(
        "team", "month_start", "games", new_rating
    )
