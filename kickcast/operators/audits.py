"""Data quality checks that flag stored results and team mappings for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import any_of
from kickcast.functions.dates import from_date_key, to_date_key
from kickcast.functions.outcomes import FULL_TIME, is_finished
from kickcast.functions.text import is_blank, trim_to_null
from kickcast.operators.matches import league_teams
from kickcast.operators.ordering import with_block_id, with_row_number
from kickcast.operators.results import last_update, reread_start
from kickcast.parallelism import prepare_for_skew_join
from kickcast.sources.schemas import MATCH_KEY


def overdue_results(results: DataFrame) -> DataFrame:
    """Return unresolved matches older than the lookback window, which regular loads never revisit."""
    window_start = F.lit(reread_start(last_update(results))).cast("date")
    status = F.col("match_status")
    reason = (
        F.when(status.isNull(), "no_status")
        .when(status == "Upcoming", "still_upcoming")
        .when((status == FULL_TIME) & ~is_finished(), "score_missing")
    )
    return results.filter(
        (F.col("date_key") < to_date_key(window_start)) & reason.isNotNull()
    ).select(
        *MATCH_KEY,
        reason.alias("reason"),
        F.datediff(window_start, from_date_key()).alias("days_overdue"),
    )


def duplicate_fixtures(results: DataFrame) -> DataFrame:
    """Return duplicate match rows, ignoring case and padding in names, numbered newest first."""
    normalized_cols = {
        f"plain_{name}": F.lower(F.trim(name)) for name in ("league", "home", "away")
    }
    fixture_key = ["date_key", *normalized_cols]
    normalized = results.withColumns(normalized_cols)
    # Pack both goal counts into one long, which is null if either count is null.
    score = F.shiftleft(F.col("goals_home").cast("long"), 32) + F.col("goals_away")
    duplicate_keys = (
        normalized.groupBy(*fixture_key)
        .agg(
            F.count("*").alias("copies"),
            (~F.min(score).eqNullSafe(F.max(score))).alias("scores_differ"),
        )
        .filter(F.col("copies") > 1)
    )
    order = [F.desc("update_date"), "league", "home", "away"]
    duplicates = normalized.select(*MATCH_KEY, *normalized_cols, "update_date").join(
        prepare_for_skew_join(duplicate_keys), fixture_key
    )
    numbered = with_row_number(
        with_block_id(duplicates, [*fixture_key, *order]), fixture_key, order, "copy_no"
    )
    return numbered.select(*MATCH_KEY, "copies", "copy_no", "scores_differ")


def mapping_issues(team_names: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per team mapping and issue: pending, padded, unknown, repeated or ambiguous."""
    name_cols = ["team_name", "league_name", "odds_team_name"]
    odds_key = ["league_name", "odds_team_name"]
    complete = team_names.filter(~any_of(is_blank(name) for name in name_cols))
    mappings = complete.groupBy(*name_cols).agg(F.min("team_id").alias("first_id"))
    target_counts = mappings.groupBy(*odds_key).agg(F.count("*").alias("targets"))
    known_teams = league_teams(results).selectExpr(
        "league league_name", "team team_name", "true plays"
    )
    checks = {
        "pending": is_blank("team_name") & ~is_blank("odds_team_name"),
        "padded": any_of(trim_to_null(name) != F.col(name) for name in name_cols),
        "unknown_team": ~is_blank("team_name") & F.col("plays").isNull(),
        "repeated": F.col("team_id") > F.col("first_id"),
        "ambiguous": F.col("targets") > 1,
    }
    issues = F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    return (
        team_names.join(mappings.join(target_counts, odds_key), name_cols, "left")
        .join(prepare_for_skew_join(known_teams), ["league_name", "team_name"], "left")
        .select("team_id", F.explode(issues).alias("issue"), *name_cols)
        .dropna(subset="issue")
    )
