"""Tables large enough to trigger bucketing. All names, scores and prices are synthetic."""

from __future__ import annotations

import re
from datetime import timedelta
from random import Random
from unittest.mock import patch

from pyspark.sql import SparkSession

from kickcast.plans.catalog import named_queries
from kickcast.plans.statements import has_statement, build_statement
from tests.awkward import build_edge_case_tables
from tests.builders import AS_OF, parse_utc_timestamp, match, make_quote
from tests.comparing import assert_same_rows, run_sql
from tests.plans import get_query_plan, written_plans


def build_large_tables() -> dict[str, list[tuple]]:
    """Build the edge-case tables plus 30 small leagues and one that exceeds the roster size limit."""
    tables = {name: list(rows) for name, rows in build_edge_case_tables(seed=7).items()}
    rng = Random(3)
    for league_id, num_teams in enumerate([300, *30 * [8]], 1000):
        league = f"League {league_id}"
        teams = [f"Club {league_id}-{team}" for team in range(num_teams)]
        tables["league_names"].append((league_id, league, f"Odds {league}", None))
        tables["stored_leagues"].append(
            (league_id, league, None, parse_utc_timestamp("2024-01-01"))
        )
        for team_id, team in enumerate(teams, 1000 * league_id):
            tables["team_names"].append((team_id, team, league, f"{team} FC"))
        for week in range(42):
            match_date = AS_OF - timedelta(weeks=week)
            loaded_at = str(match_date - timedelta(days=2))
            shuffled_teams = rng.sample(teams, num_teams)
            for home, away in zip(shuffled_teams[::2], shuffled_teams[1::2]):
                goals = rng.randrange(4), rng.randrange(4)
                for name in (
                    [home] if rng.random() > 0.01 else [home, f"{home.upper()} "]
                ):
                    tables["raw_results"].append(
                        match(str(match_date), name, away, goals, league=league)
                    )
                for bookmaker in ("Acme", "Bolt") if week < 22 else ():
                    prices = tuple(rng.randrange(15, 50) / 10 for _ in range(3))
                    odds_names = f"{home} FC", f"{away} FC", f"Odds {league}"
                    row = make_quote(
                        loaded_at, str(match_date), prices, bookmaker, *odds_names
                    )
                    tables["raw_weekly_odds"].append(row)
    return tables


def check_query_and_get_shuffle_keys(
    spark: SparkSession, data_dir: str, query_name: str
) -> list[list[str]]:
    """Run a query, validate its output, and return the key columns of each shuffle in its plans.

    The output must match the query's SQL statement if it has one, or an unbucketed run otherwise.
    """
    query = named_queries()[query_name]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with written_plans() as plans:
            result_df = query(spark, data_dir)
        plans.append(get_query_plan(result_df))
        actual = result_df.toArrow()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    if has_statement(query_name):
        expected = run_sql(data_dir, build_statement(query_name))
    else:
        with patch("kickcast.buckets.FEW_ROWS", 10**9):
            expected = query(spark, data_dir).toArrow()
    assert expected.num_rows and actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    partition_exprs = re.findall(
        r"- Exchange \w+partitioning\((.*)\)", "\n".join(plans)
    )
    return [re.findall(r"(\w+)#", expr) for expr in partition_exprs]
