"""Queries that depend only on the stored results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kickcast.operators import audits, fixtures, form
from kickcast.plans.common import AS_OF, read_input


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for every league and season."""
    return form.league_standings(read_input(spark, data_dir, "raw_results"))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match, return both teams' form over their last five finished matches in the league."""
    return form.team_form(read_input(spark, data_dir, "raw_results"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two teams' head-to-head record before each match."""
    return form.head_to_head(read_input(spark, data_dir, "raw_results"))


def rescheduled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each postponed match to the later fixture in which it was played."""
    return form.rescheduled_matches(read_input(spark, data_dir, "raw_results"))


def overdue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved matches that will not be scraped again without a backfill."""
    return audits.overdue_results(read_input(spark, data_dir, "raw_results"))


def duplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate matches stored under different spellings."""
    return audits.duplicate_fixtures(read_input(spark, data_dir, "raw_results"))


def missing_fixtures(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return matches missing from completed home-and-away seasons, with the dates to refetch."""
    return fixtures.missing_fixtures(read_input(spark, data_dir, "raw_results"), as_of)
