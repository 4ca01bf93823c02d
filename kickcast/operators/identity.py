"""Entity resolution for clubs across leagues, sources, aliases and renames.

The results are the source of truth for clubs, and only an alias can merge two of their names. An
odds name resolves to at most one club, so a bad mapping cannot transitively merge two clubs.
Women's, youth and reserve teams are separate entities.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.columns import record, explode_structs
from kickcast.functions.dates import from_date_key, iso_date, season_of
from kickcast.functions.squads import normalize_team_name, classify_squad
from kickcast.functions.text import name_key, trim_to_null, words
from kickcast.operators.components import (
    find_conflicting_nodes,
    label_components,
    drop_links_with_nodes,
)
from kickcast.operators.matches import team_appearances
from kickcast.operators.ordering import first_per_group, with_global_row_number
from kickcast.parallelism import run_concurrently, prepare_for_skew_join
from kickcast.scratch import materialize
from kickcast.sources.mappings import Mappings

# Minimum Jaccard similarity of a name's home-country and foreign match slots to imply two clubs.
_DISTINCT_CLUB_THRESHOLD = 0.25

# Clubs are keyed by normalized name, plus country for all but the primary club with that name.
_CLUB_KEY = ["club_key", "club_country"]
_MENTION_KEY = ["league", "name"]
# Sentinel country that keeps clubs without matches from colliding with clubs in the results.
_NO_COUNTRY = "?"


def resolve_clubs(
    results: DataFrame,
    raw_odds: DataFrame,
    mappings: Mappings,
    aliases: DataFrame,
    listed_teams: DataFrame,
) -> DataFrame:
    """Return one row per ``source``, ``league`` and ``name``, with its club and ``evidence``.

    Odds names are matched by mapping, then by known spelling, then by fixtures; unmatched names
    become separate clubs. ``aliases`` has ``team_id``, ``team_name`` and ``alias``, and
    ``listed_teams`` maps those ids to a ``league_name`` to disambiguate same-named clubs. An alias
    that still matches several clubs gets one row per club, marked as ambiguous. Aliases that would
    transitively merge two clubs playing on the same day are also marked as ambiguous.
    """
    result_clubs, odds_fixtures = run_concurrently(
        results.sparkSession,
        lambda: materialize(_clubs_in_results(results, mappings.league_names)),
        lambda: materialize(
            _team_fixtures(raw_odds.withColumn("day", iso_date(F.col("match_date"))))
        ),
    )
    odds_names = _with_key(odds_fixtures.select(*_MENTION_KEY).distinct())
    mapped, alias_clubs = run_concurrently(
        results.sparkSession,
        lambda: materialize(_match_by_mapping(odds_names, mappings, result_clubs)),
        lambda: materialize(_resolve_aliases(aliases, listed_teams, result_clubs)),
    )
    renames, conflicts = _find_renamed_clubs(alias_clubs, result_clubs, results)
    result_clubs, mapped, alias_clubs = (
        _apply_club_renames(df, renames) for df in (result_clubs, mapped, alias_clubs)
    )
    result_clubs, alias_clubs = materialize(result_clubs), _with_alias_evidence(
        alias_clubs.distinct(), conflicts
    )
    unmapped = odds_names.join(mapped, _MENTION_KEY, "left_anti")
    by_name = materialize(
        mapped.unionByName(
            _match_by_spelling(unmapped, result_clubs, mapped, alias_clubs)
        )
    )
    unmatched = odds_names.join(by_name, _MENTION_KEY, "left_anti")
    by_fixtures = _match_by_fixtures(
        unmatched, odds_fixtures, by_name, results, result_clubs
    )
    remaining = unmatched.join(by_fixtures, _MENTION_KEY, "left").withColumns(
        {
            "evidence": F.when(F.col("club_key").isNull(), "none").otherwise(
                "fixtures"
            ),
            "club_key": F.coalesce("club_key", "key"),
            "club_country": F.coalesce("club_country", F.lit(_NO_COUNTRY)),
        }
    )
    mentions = result_clubs.withColumns(
        {"source": F.lit("results"), "evidence": F.lit("results")}
    )
    for source, names in (
        ("odds", by_name),
        ("odds", remaining),
        ("aliases", alias_clubs),
    ):
        labelled = names.withColumn("source", F.lit(source))
        mentions = mentions.unionByName(labelled, allowMissingColumns=True)
    return _with_club_ids(mentions)


def _key(name_column: str) -> Column:
    """Normalize a name, falling back to the trimmed original if it is all punctuation."""
    return F.coalesce(
        trim_to_null(normalize_team_name(name_column)), trim_to_null(name_column)
    )


def _with_key(mentions: DataFrame) -> DataFrame:
    return mentions.withColumn("key", _key("name"))


def _team_fixtures(matches: DataFrame) -> DataFrame:
    """Unpivot distinct fixtures to one row per team, dropping null leagues and blank names."""
    side_structs = [
        record(side=F.lit(side), name=F.col(side), opponent=F.col(other))
        for side, other in (("home", "away"), ("away", "home"))
    ]
    fixtures = matches.select("league", "day", "home", "away").distinct()
    appearances = fixtures.select("league", "day", explode_structs(side_structs))
    return appearances.filter(
        F.col("league").isNotNull() & trim_to_null("name").isNotNull()
    )


def _unambiguous_clubs(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the club for each key that maps to exactly one club."""
    club = F.struct(*_CLUB_KEY)
    bounds = df.groupBy(*key).agg(F.min(club).alias("first"), F.max(club).alias("last"))
    return prepare_for_skew_join(
        bounds.filter(F.col("first") == F.col("last")).select(*key, "first.*")
    )


def _is_same_squad() -> Column:
    return classify_squad(F.col("key")) == classify_squad(F.col("club_key"))


def _clubs_in_results(results: DataFrame, league_names: DataFrame) -> DataFrame:
    """Assign one club per normalized name, splitting off namesakes in foreign domestic leagues."""
    countries = league_names.groupBy(name_key("league_name").alias("league_key")).agg(
        F.min(trim_to_null("country")).alias("country")
    )
    mentions = materialize(
        results.select("league", F.explode(F.array("home", "away")).alias("name"))
        .groupBy(*_MENTION_KEY)
        .agg(F.count("*").alias("matches"))
        .withColumns(
            {"key": F.coalesce(_key("name"), "name"), "league_key": name_key("league")}
        )
        .join(prepare_for_skew_join(countries), "league_key", "left")
    )
    return (
        mentions.join(_find_namesakes(mentions, results), _MENTION_KEY, "left")
        .fillna("", "club_country")
        .select(
            *_MENTION_KEY,
            "matches",
            "key",
            F.col("key").alias("club_key"),
            "club_country",
        )
    )


def _find_namesakes(mentions: DataFrame, results: DataFrame) -> DataFrame:
    """Find mentions outside a name's home country that refer to a different club.

    A name's home league is the one where it has the most matches. A league is domestic unless most
    of its teams have a home league abroad, as in friendlies and continental cups. Each name is
    evaluated independently. It is split across two countries' domestic leagues if it has parallel
    season schedules (a cup run or a promotion is not enough), or if the two share no season and no
    opponent. It is split across leagues of any type if their match dates repeatedly conflict.
    """
    with_country = mentions.dropna(subset="country")
    home_candidate = record(
        matches=F.col("matches"),
        home_country=F.col("country"),
        home_league=F.col("league_key"),
    )
    home_leagues = with_country.groupBy("key").agg(F.max(home_candidate).alias("home"))
    home_leagues = prepare_for_skew_join(
        home_leagues.select("key", "home.home_country", "home.home_league")
    )
    is_abroad = F.col("country") != F.col("home_country")
    flagged_mentions = materialize(
        with_country.join(home_leagues, "key").withColumn("is_abroad", is_abroad)
    )

    domestic_flags = flagged_mentions.groupBy("league_key").agg(
        F.avg(F.col("is_abroad").cast("int")) <= 0.5
    )
    foreign_mentions = (
        flagged_mentions.filter("is_abroad")
        .join(
            prepare_for_skew_join(domestic_flags).toDF("league_key", "is_domestic"),
            "league_key",
        )
        .join(
            prepare_for_skew_join(domestic_flags).toDF(
                "home_league", "home_is_domestic"
            ),
            "home_league",
        )
        .join(_home_league_overlap(flagged_mentions, results), ["key", "country"])
    )
    shared_slots = F.col("shared_slot")
    schedules_overlap = shared_slots >= _DISTINCT_CLUB_THRESHOLD * (
        F.col("days") + F.col("home_days") - shared_slots
    )
    is_independent = schedules_overlap | (shared_slots + F.col("shared_opponent") == 0)
    has_date_conflicts = 2 * F.col("shared_day") > F.greatest(
        "days", "home_days", F.lit(2)
    )
    is_other_club = (
        F.col("is_domestic") & F.col("home_is_domestic") & is_independent
    ) | has_date_conflicts
    return foreign_mentions.filter(is_other_club).select(
        *_MENTION_KEY, F.col("country").alias("club_country")
    )


def _home_league_overlap(flagged_mentions: DataFrame, results: DataFrame) -> DataFrame:
    """Count days, slots and opponents shared with the home country, per name and foreign country.

    A slot is the n-th match day of a season, regardless of its date.
    """
    group_key = ["key", "country", "is_abroad"]
    day = F.col("date_key")
    multi_country = flagged_mentions.join(
        flagged_mentions.filter("is_abroad"), "key", "left_semi"
    )
    appearances = (
        team_appearances(results)
        .withColumnRenamed("team", "name")
        .join(multi_country, _MENTION_KEY)
    )
    appearances = materialize(
        appearances.select(*group_key, day, name_key("opponent").alias("opponent"))
    )
    match_days = appearances.select(*group_key, day).distinct()
    slot_number = F.row_number().over(
        Window.partitionBy(*group_key, season_of()).orderBy(day)
    )
    features_by_kind = {
        "day": match_days.select(*group_key, day.cast("string")),
        "slot": match_days.select(
            *group_key, F.concat_ws("/", season_of(), slot_number)
        ),
        "opponent": appearances.select(*group_key, "opponent").distinct(),
    }
    labelled = [
        df.toDF(*group_key, "value").withColumn("kind", F.lit(k))
        for k, df in features_by_kind.items()
    ]
    features = materialize(reduce(DataFrame.union, labelled))

    def count_features(kind: str, condition: Column) -> Column:
        return F.count_if((F.col("kind") == kind) & condition)

    home_features = features.filter("NOT is_abroad").selectExpr(
        "key", "kind", "value", "true AS is_shared"
    )
    home_days = home_features.groupBy("key").agg(
        count_features("day", F.lit(True)).alias("home_days")
    )
    shared_counts = [
        count_features(kind, F.col("is_shared")).alias(f"shared_{kind}")
        for kind in features_by_kind
    ]
    return (
        features.filter("is_abroad")
        .join(home_features, ["key", "kind", "value"], "left")
        .groupBy("key", "country")
        .agg(count_features("day", F.lit(True)).alias("days"), *shared_counts)
        .join(home_days, "key")
    )


def _match_by_mapping(
    odds_names: DataFrame, mappings: Mappings, result_clubs: DataFrame
) -> DataFrame:
    """Map odds names to clubs in the mapped league, ignoring case and surrounding whitespace."""
    league_lookup = mappings.league_names.select(
        name_key("league_odds").alias("odds_league"),
        name_key("league_name").alias("league_key"),
    )
    team_lookup = mappings.team_names.select(
        name_key("league_name").alias("league_key"),
        _key("odds_team_name").alias("key"),
        _key("team_name").alias("club_key"),
    )
    league_clubs = result_clubs.select(
        name_key("league").alias("league_key"), *_CLUB_KEY
    )
    candidates = (
        odds_names.withColumn("odds_league", name_key("league"))
        .join(league_lookup.distinct(), "odds_league")
        .join(team_lookup.distinct(), ["league_key", "key"])
        .join(league_clubs.distinct(), ["league_key", "club_key"])
    )
    return _unambiguous_clubs(candidates, odds_names.columns).withColumn(
        "evidence", F.lit("mapping")
    )


def _resolve_aliases(
    aliases: DataFrame, listed_teams: DataFrame, result_clubs: DataFrame
) -> DataFrame:
    """Resolve each alias to its team's club in the listed league, else to all same-named clubs."""
    team_columns = ["team_id", _key("team_name").alias("club_key")]
    team_leagues = listed_teams.select(
        *team_columns, name_key("league_name").alias("league_key")
    ).distinct()
    league_clubs = result_clubs.select(
        name_key("league").alias("league_key"), *_CLUB_KEY
    ).distinct()
    by_league = (
        team_leagues.join(league_clubs, ["league_key", "club_key"])
        .select("team_id", *_CLUB_KEY)
        .distinct()
    )
    by_name = result_clubs.select(
        "club_key", F.col("club_country").alias("any_country")
    ).distinct()

    alias_names = _with_key(
        aliases.select(*team_columns, F.col("alias").alias("name")).distinct()
    )
    return (
        alias_names.dropna(subset="key")
        .join(by_league, ["team_id", "club_key"], "left")
        .join(by_name, "club_key", "left")
        .select(
            "name",
            "key",
            F.coalesce("club_key", "key").alias("club_key"),
            F.coalesce("club_country", "any_country", F.lit(_NO_COUNTRY)).alias(
                "club_country"
            ),
        )
        .distinct()
    )


def _with_alias_evidence(alias_clubs: DataFrame, conflicts: DataFrame) -> DataFrame:
    has_played = F.col("club_country") != _NO_COUNTRY
    unambiguous = _unambiguous_clubs(
        alias_clubs.filter(has_played), ["key"]
    ).selectExpr("key", "'alias' AS evidence")
    unambiguous = unambiguous.join(
        conflicts.selectExpr("node.club_key AS key"), "key", "left_anti"
    )
    evidence = F.when(has_played, F.coalesce("evidence", F.lit("ambiguous"))).otherwise(
        "none"
    )
    return alias_clubs.join(unambiguous, "key", "left").withColumn("evidence", evidence)


def _find_renamed_clubs(
    alias_clubs: DataFrame, result_clubs: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map clubs that appear under several names in the results to a canonical club.

    Two clubs merge if one's name is an unambiguous alias of the other and their squad types match,
    unless they ever played on the same day, against each other or not. Also returns the conflicting
    clubs that would merge transitively despite sharing a match day; these are left unmerged.
    """
    club = F.struct(*_CLUB_KEY)
    alias_targets = _unambiguous_clubs(
        alias_clubs.filter(F.col("club_country") != _NO_COUNTRY), ["key"]
    )
    alias_targets = alias_targets.filter(_is_same_squad()).select(
        "key", club.alias("other")
    )
    clubs_by_name = _unambiguous_clubs(result_clubs, ["key"]).select(
        "key", club.alias("club")
    )
    links = materialize(
        clubs_by_name.join(alias_targets, "key").drop("key").filter("club != other")
    )

    nodes = links.select(F.explode(F.array("club", "other")).alias("node")).distinct()
    linked_mentions = result_clubs.select(*_MENTION_KEY, club.alias("node")).join(
        nodes, "node", "left_semi"
    )
    appearances = (
        team_appearances(results)
        .withColumnRenamed("team", "name")
        .join(linked_mentions, _MENTION_KEY)
    )
    match_days = materialize(appearances.select("node", "date_key").distinct())
    conflicting_links = links.join(match_days.toDF("club", "date_key"), "club").join(
        match_days.toDF("other", "date_key"), ["other", "date_key"], "left_semi"
    )
    links = materialize(links.join(conflicting_links, links.columns, "left_anti"))
    conflicts = find_conflicting_nodes(nodes, links, match_days.toDF("node", "slot"))
    components = label_components(nodes, drop_links_with_nodes(links, conflicts))
    return (
        materialize(
            components.select("node.*", F.col("group_name").alias("remaining"))
        ),
        conflicts,
    )


def _apply_club_renames(df: DataFrame, renames: DataFrame) -> DataFrame:
    canonical_key = {
        name: F.coalesce(F.col("remaining")[name], name) for name in _CLUB_KEY
    }
    return (
        df.join(renames, _CLUB_KEY, "left")
        .withColumns(canonical_key)
        .select(df.columns)
    )


def _match_by_spelling(
    odds_names: DataFrame,
    result_clubs: DataFrame,
    mapped: DataFrame,
    alias_clubs: DataFrame,
) -> DataFrame:
    """Match odds names on a club's name in the results or a globally unambiguous variant."""
    clubs_by_name = _unambiguous_clubs(result_clubs, ["key"])
    alias_clubs = alias_clubs.filter(F.col("evidence") == "alias")
    variants = mapped.unionByName(alias_clubs, allowMissingColumns=True).filter(
        _is_same_squad()
    )
    spellings = clubs_by_name.union(
        _unambiguous_clubs(variants.join(result_clubs, "key", "left_anti"), ["key"])
    )
    return odds_names.join(spellings, "key").withColumn("evidence", F.lit("spelling"))


def _match_by_fixtures(
    unmatched: DataFrame,
    odds_fixtures: DataFrame,
    matched: DataFrame,
    results: DataFrame,
    result_clubs: DataFrame,
) -> DataFrame:
    """Infer an unmatched name's club from who its resolved opponents played on the same dates.

    A club needs a majority of the votes, plus at least two votes or a word shared with the name.
    """
    fixture_key = ["opponent_club", "side", "day"]

    def with_opponent_club(fixtures: DataFrame, clubs: DataFrame) -> DataFrame:
        opponents = clubs.select(*_MENTION_KEY, F.struct(*_CLUB_KEY))
        opponents = opponents.toDF("league", "opponent", "opponent_club")
        return fixtures.join(opponents, ["league", "opponent"])

    # The odds service's UTC date can be one day behind the local date.
    unresolved = with_opponent_club(
        odds_fixtures.join(unmatched, _MENTION_KEY), matched
    )
    unresolved = materialize(
        unresolved.withColumn("day", F.explode(F.array("day", F.date_add("day", 1))))
    )
    played = with_opponent_club(
        _team_fixtures(results.withColumn("day", from_date_key())), result_clubs
    )
    candidates = _unambiguous_clubs(
        played.join(unresolved, fixture_key, "left_semi").join(
            result_clubs, _MENTION_KEY
        ),
        fixture_key,
    )
    votes = (
        unresolved.join(candidates, fixture_key)
        .groupBy(*_MENTION_KEY, "key", *_CLUB_KEY)
        .count()
    )
    vote_totals = votes.groupBy(*_MENTION_KEY, "key").agg(
        F.sum("count").alias("cast"),
        F.max(F.struct("count", *_CLUB_KEY)).alias("leader"),
    )
    top_candidates = vote_totals.select(*_MENTION_KEY, "key", "cast", "leader.*")
    is_plausible = (F.col("count") >= 2) | F.arrays_overlap(
        words("key"), words("club_key")
    )
    has_majority = 2 * F.col("count") > F.col("cast")
    return top_candidates.filter(has_majority & is_plausible & _is_same_squad()).select(
        *_MENTION_KEY, *_CLUB_KEY
    )


def _with_club_ids(mentions: DataFrame) -> DataFrame:
    """Assign club ids in name order, using the spelling with the most matches as ``club_name``."""
    mentions = materialize(mentions)
    canonical_names = first_per_group(mentions, _CLUB_KEY, [F.desc("matches"), "name"])
    clubs = canonical_names.select(
        *_CLUB_KEY,
        F.trim("name").alias("club_name"),
        classify_squad(F.col("club_key")).alias("squad"),
    )
    return mentions.join(
        with_global_row_number(clubs, _CLUB_KEY, "club_id"), _CLUB_KEY
    ).select("source", *_MENTION_KEY, "club_id", "club_name", "squad", "evidence")
