"""Track club renames in leagues that have no country mapping.

In these leagues, only the results can disambiguate same-named clubs. Divisions and cups that share
teams form a *league system*, within which a name identifies a single club.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import record
from kickcast.functions.dates import from_date_key
from kickcast.functions.squads import normalize_team_name
from kickcast.functions.text import trim_to_null
from kickcast.operators.components import (
    find_conflicting_nodes,
    label_components,
    drop_links_with_nodes,
)
from kickcast.operators.ordering import first_per_group, with_global_row_number
from kickcast.parallelism import prepare_for_skew_join
from kickcast.scratch import materialize

_MENTION_KEY = ["league", "name"]
_CLUB_KEY = ["group_name"]


def club_lineage(results: DataFrame, notices: DataFrame) -> DataFrame:
    """Return one row per ``league`` and ``name``, with its club and the date range it was used in.

    Matching ignores case, accents and punctuation. ``club_name`` is the club's most recent name. A
    rename notice (``league``, ``old_name``, ``new_name``) merges two names only within its league
    system, and only if the results confirm it: both names appear there, but never on the same day.
    Notice dates are not needed, and duplicate or incomplete notices are ignored. Names that play on
    the same day remain separate clubs even if notices would merge them transitively.
    """
    name = F.explode(F.array("home", "away")).alias("name")
    appearances = results.select("league", name, from_date_key().alias("day"))
    mentions = appearances.groupBy(*_MENTION_KEY).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("matches"),
    )
    mentions = materialize(mentions)
    systems = materialize(league_systems(mentions))
    members = materialize(
        mentions.join(systems, "league").withColumn("node", _scoped_name_key("name"))
    )

    match_days = (
        appearances.join(members, _MENTION_KEY).select("node", "day").distinct()
    )
    nodes = members.select("node").distinct()
    links = materialize(_confirmed_renames(notices, systems, match_days))
    conflicts = find_conflicting_nodes(nodes, links, match_days.toDF("node", "slot"))
    components = label_components(nodes, drop_links_with_nodes(links, conflicts))
    members = materialize(members.join(components, "node"))
    latest = first_per_group(
        members, _CLUB_KEY, [F.desc("last_day"), F.desc("matches"), "name"]
    )
    clubs = with_global_row_number(
        latest.selectExpr(*_CLUB_KEY, "name AS club_name"), _CLUB_KEY, "club_id"
    )
    return members.join(clubs, _CLUB_KEY).select(
        *_MENTION_KEY,
        "club_id",
        "club_name",
        "league_system",
        "first_day",
        "last_day",
        "matches",
    )


def league_systems(mentions: DataFrame) -> DataFrame:
    """Map each ``league`` to a ``league_system``, labelled by its alphabetically first league.

    A name's home league is the one where it has the most ``matches``. League A links to league B if
    most names whose home league is A also play in B; a single name is not enough. Leagues are never
    self-joined on name, so a name shared by many clubs adds only one row per league.
    """
    match_counts = mentions.groupBy("league", _key("name").alias("key")).agg(
        F.sum("matches").alias("n")
    )
    home_leagues = match_counts.groupBy("key").agg(
        F.max(F.struct("n", "league"))["league"].alias("home")
    )
    shared_counts = materialize(
        match_counts.join(prepare_for_skew_join(home_leagues), "key")
        .groupBy("home", "league")
        .count()
    )
    home_counts = shared_counts.filter("home = league").selectExpr(
        "home", "count AS residents"
    )
    links = shared_counts.join(home_counts, "home").filter(
        "2 * count > residents AND count > 1"
    )
    leagues = mentions.select(F.col("league").alias("node")).distinct()
    systems = label_components(leagues, links.select("home", "league"))
    return systems.selectExpr("node AS league", "group_name AS league_system")


def _key(name_column: str) -> Column:
    return F.coalesce(trim_to_null(normalize_team_name(name_column)), name_column)


def _scoped_name_key(name_column: str) -> Column:
    return record(league_system=F.col("league_system"), key=_key(name_column))


def _confirmed_renames(
    notices: DataFrame, systems: DataFrame, match_days: DataFrame
) -> DataFrame:
    """Return the ``old`` and ``new`` nodes of each rename notice confirmed by the results."""
    valid_notices = notices.filter(
        trim_to_null("old_name").isNotNull() & trim_to_null("new_name").isNotNull()
    )
    links = valid_notices.join(systems, "league").select(
        _scoped_name_key("old_name"), _scoped_name_key("new_name")
    )
    links = materialize(links.toDF("old", "new").distinct())
    endpoint_days = links.select(
        "*", F.explode(F.array("old", "new")).alias("node")
    ).join(match_days, "node")
    is_new = F.col("node") == F.col("new")
    by_day = endpoint_days.groupBy("old", "new", "day").agg(
        F.bool_or(~is_new).alias("has_old"), F.bool_or(is_new).alias("has_new")
    )
    has_conflict = F.col("has_old") & F.col("has_new")
    is_confirmed = (
        F.bool_or("has_old") & F.bool_or("has_new") & ~F.bool_or(has_conflict)
    )
    flagged_links = by_day.groupBy("old", "new").agg(is_confirmed.alias("took_effect"))
    return flagged_links.filter("took_effect").select("old", "new")
