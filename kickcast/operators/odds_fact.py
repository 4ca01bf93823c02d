"""Build the odds fact table from raw odds via staging, name mappings and dimension lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickcast.buckets import BucketSpec
from kickcast.functions.columns import KEY_HASH, all_not_null, hash_prefixed_key
from kickcast.functions.dates import iso_date, to_date_key
from kickcast.operators.dimensions import Dimensions, match_id, with_bookmaker_id
from kickcast.operators.merging import replace_by_key, require_unique, without_keys_in
from kickcast.operators.ordering import with_range_partitioned_window
from kickcast.parallelism import prepare_for_skew_join
from kickcast.scratch import materialize
from kickcast.sources.mappings import Mappings
from kickcast.sources.schemas import PRICES

STAGING_RENAMES = {
    "home": "home_team",
    "away": "away_team",
    "bookmaker": "bookmaker_name",
    "loaded_at": "update_date",
}
STAGED_KEY = ["league", "home_team", "away_team", "match_date", "bookmaker_name"]
# Staged odds are bucketed by this subset of their key to co-locate an event's quotes.
_HOME_TEAM_KEY = ["league", "home_team", "match_date"]

FACT_KEY = ["match_id", "bookmaker_id"]
# Groups rows the same way as FACT_KEY, since the match id includes the date and the league.
_DATED_FACT_KEY = ["match_date", "league_id", *FACT_KEY]
_NAME_COLUMNS = ["bookmaker_name", "league", "home_team", "away_team"]
_ID_COLUMNS = ["league_id", "home_team_id", "away_team_id"]
FACT_COLUMNS = [
    *FACT_KEY,
    "match_date",
    "date_key",
    *_ID_COLUMNS,
    *PRICES,
    *_NAME_COLUMNS,
]

# The high-water mark of a fact table that exists but is empty.
INITIAL_WATERMARK = date(2000, 1, 1)
NO_DAY = ""


def as_staged(raw_odds: DataFrame) -> DataFrame:
    return raw_odds.withColumnsRenamed(STAGING_RENAMES)


def keep_latest_loads(staged: DataFrame) -> DataFrame:
    """For each quote, keep all rows from the latest load that contains it."""
    return _keep_max_rank(staged, F.col("update_date"))


def restage(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Merge new loads into staged rows. Idempotent and safe for late-arriving loads."""
    combined = staged.withColumn("_is_new", F.lit(False)).unionByName(
        loads.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    return _keep_max_rank(combined, F.struct("update_date", "_is_new")).drop("_is_new")


def with_canonical_names(
    odds: DataFrame,
    mappings: Mappings,
    home_col: str = "home_team",
    away_col: str = "away_team",
) -> DataFrame:
    """Add ``league_name``, ``home_name`` and ``away_name`` as spelled in the results table.

    Unmapped names yield null. A name with several distinct mappings yields one row per mapping;
    duplicate mapping rows are ignored.
    """
    leagues = mappings.league_names.select("league_odds", "league_name").distinct()
    teams = mappings.team_names.select(
        "league_name", "odds_team_name", "team_name"
    ).distinct()
    return (
        odds.join(leagues.toDF("league", "league_name"), "league", "left")
        .join(
            teams.toDF("league_name", home_col, "home_name"),
            ["league_name", home_col],
            "left",
        )
        .join(
            teams.toDF("league_name", away_col, "away_name"),
            ["league_name", away_col],
            "left",
        )
        .select(*odds.columns, "league_name", "home_name", "away_name")
    )


def build_name_lookup(mappings: Mappings, dimensions: Dimensions) -> DataFrame:
    """Build a lookup from each odds name to its canonical name and dimension id, if any.

    Rows with ``is_league`` are leagues; the others are teams within ``league_name``. Joining the
    mappings to the dimensions once per name saves three of the six joins on the odds.
    """
    league_ids = dimensions.leagues.groupBy("league_name").agg(
        F.min("league_id").alias("id")
    )
    team_ids = dimensions.teams.groupBy("league_id", "team_name").agg(
        F.min("team_id").alias("id")
    )
    leagues = mappings.league_names.select("league_odds", "league_name").distinct()
    teams = mappings.team_names.select(
        "odds_team_name", "league_name", "team_name"
    ).distinct()

    leagues = leagues.join(
        prepare_for_skew_join(league_ids), "league_name", "left"
    ).selectExpr("true AS is_league", "league_odds AS odds_name", "league_name", "id")
    teams = (
        teams.join(
            prepare_for_skew_join(league_ids).toDF("league_name", "league_id"),
            "league_name",
            "left",
        )
        .join(prepare_for_skew_join(team_ids), ["league_id", "team_name"], "left")
        .selectExpr(
            "false AS is_league",
            "odds_team_name AS odds_name",
            *teams.columns[1:],
            "id",
        )
    )
    return teams.unionByName(leagues, allowMissingColumns=True).dropna(
        subset="odds_name"
    )


def match_day() -> Column:
    """Return the ``day`` column for staged rows, defaulting to ``NO_DAY`` for invalid dates."""
    return F.coalesce(
        iso_date(F.col("match_date")).cast("string"), F.lit(NO_DAY)
    ).alias("day")


def name_index(staged: DataFrame, part: str) -> DataFrame:
    """Build an inverted index from league and team to ``days``, per ``part`` of the staged odds."""
    team = F.explode(F.array("home_team", "away_team")).alias("team")
    key = [part, "league", "team"]
    appearances = BucketSpec.fitting(staged).by(
        staged.select(part, "league", team, "match_date"), key
    )
    team_days = appearances.distinct().select(*key, match_day())
    return team_days.groupBy(*key).agg(F.collect_set("day").alias("days"))


def changed_names(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the odds names that resolve differently in two versions of the name lookup.

    Each row has an odds ``league`` and a ``team``, which is null if the league itself changed.
    """
    changed = materialize(
        current.exceptAll(previous).union(previous.exceptAll(current))
    )
    leagues = current.filter("is_league").selectExpr(
        "odds_name AS league", "league_name"
    )
    teams = changed.filter("NOT is_league").selectExpr(
        "league_name", "odds_name AS team"
    )
    changed_leagues = changed.filter("is_league").selectExpr(
        "odds_name", "string(null)"
    )
    changed_teams = leagues.join(teams, "league_name").select("league", "team")
    return changed_teams.union(changed_leagues).distinct()


def find_affected_days(index: DataFrame, name_changes: DataFrame) -> DataFrame:
    """Return the days affected by ``changed_names``, looked up in the ``name_index``."""
    league_days = index.join(
        name_changes.filter("team IS NULL"), "league", "left_semi"
    ).select("days")
    team_days = index.join(name_changes, ["league", "team"], "left_semi").select("days")
    return league_days.union(team_days).select(F.explode("days").alias("day"))


def unresolved_names(index: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Report the teams in the ``name_index`` that ``name_lookup`` cannot resolve to an id.

    Counts each team's match days and the slices that fixing its mapping would rewrite. ``reason`` is
    the step at which its best mapping fails. Null names and invalid dates are excluded as unfixable.
    """
    dated = index.dropna().withColumn(
        "days", F.array_remove("days", NO_DAY).cast("array<date>")
    )
    team_stats = dated.filter(F.size("days") > 0).groupBy("league", "team")
    team_stats = team_stats.agg(
        F.sum(F.size("days")).alias("match_days"),
        F.count("*").alias("slices"),
        F.min(F.array_min("days")).alias("first_day"),
        F.max(F.array_max("days")).alias("last_day"),
    )
    leagues = name_lookup.filter("is_league").selectExpr(
        "odds_name AS league", "league_name"
    )
    teams = name_lookup.filter("NOT is_league").withColumnRenamed("odds_name", "team")
    joined = team_stats.join(leagues, "league", "left").join(
        teams, ["league_name", "team"], "left"
    )
    reason = (
        F.when(F.count("league_name") == 0, "league_unmapped")
        .when(F.count("team_name") == 0, "team_unmapped")
        .when(F.count("id") == 0, "not_in_dimension")
    )
    unresolved = (
        joined.groupBy(team_stats.columns)
        .agg(reason.alias("reason"))
        .dropna(subset="reason")
    )
    return unresolved.select("league", "team", "reason", *team_stats.columns[2:])


def resolve_ids(
    staged: DataFrame, name_lookup: DataFrame, bookmakers: DataFrame
) -> DataFrame:
    """Add dimension ids and a drop ``reason`` (or 'kept') to each distinct staged row.

    ``name_lookup`` is the stored output of ``build_name_lookup``. A name with several mappings
    yields one row per mapping.
    """
    leagues = name_lookup.filter("is_league").select("odds_name", "league_name", "id")
    teams = name_lookup.filter("NOT is_league").select(
        "odds_name", "league_name", "team_name", "id"
    )
    # Materialize separately from the much larger team lookup so Spark's size estimate is accurate.
    leagues = materialize(leagues.toDF("league", "league_name", "league_id"))
    joined = staged.join(leagues, "league", "left")
    buckets = BucketSpec.fitting(staged)
    # Lookup rows are unique, so the joins cannot reintroduce the duplicates removed here.
    for side, bucket_fn in (("home", buckets.distinct_by), ("away", buckets.by)):
        join_key = [f"{side}_team", "league_name"]
        side_lookup = teams.toDF(*join_key, f"{side}_name", f"{side}_team_id")
        joined = bucket_fn(joined, join_key).join(side_lookup, join_key, "left")
    dated = joined.withColumn("day", iso_date(F.col("match_date")))
    keyed = dated.withColumn("date_key", to_date_key("day")).withColumn(
        "match_id", match_id()
    )
    reason = (
        F.when(F.col("day").isNull(), "bad_date")
        .when(F.col("league_name").isNull(), "league_unmapped")
        .when(~all_not_null(["home_name", "away_name"]), "team_unmapped")
        .when(~all_not_null(_ID_COLUMNS), "not_in_dimension")
        .when(F.col("bookmaker_id").isNull(), "no_bookmaker")
        .otherwise("kept")
    )
    return with_bookmaker_id(keyed, bookmakers).withColumn("reason", reason)


def bucket_by_match(resolved: DataFrame, buckets: BucketSpec) -> DataFrame:
    """Store the fact and quarantine columns, bucketed by match to co-locate duplicate keys."""
    projected = resolved.drop("league_name", "home_name", "away_name")
    # Salt dropped rows: their ids are unused, and a few incomplete ids would skew the buckets.
    salt = F.pmod(F.xxhash64(*_HOME_TEAM_KEY), F.lit(16 * buckets.count + 1)).cast(
        "string"
    )
    bucket_key = F.when(F.col("reason") == "kept", F.col("match_id")).otherwise(salt)
    return buckets.stored_by(projected.withColumn("match_id", bucket_key), ["match_id"])


def candidates(resolved: DataFrame) -> DataFrame:
    """Return the resolved rows eligible for the fact table, with a typed ``match_date``."""
    valid = resolved.filter(F.col("reason") == "kept").withColumn(
        "match_date", F.col("day")
    )
    return valid.select(*FACT_COLUMNS, "update_date")


def deduplicate_candidates(fact_candidates: DataFrame) -> DataFrame:
    """Keep the latest candidate per key, breaking ties by ascending names and prices."""

    def row_number_over(key: WindowSpec) -> Column:
        return F.row_number().over(_dedup_window(key))

    ranked = with_range_partitioned_window(
        fact_candidates, _DATED_FACT_KEY, "_place", row_number_over
    )
    return ranked.filter(F.col("_place") == 1).drop("_place")


def find_duplicate_candidates(fact_candidates: DataFrame) -> DataFrame:
    """Return the candidates whose key is not unique. Reads its input twice."""
    duplicate_keys = (
        fact_candidates.groupBy(*FACT_KEY).count().filter(F.col("count") > 1)
    )
    return fact_candidates.join(
        prepare_for_skew_join(duplicate_keys), FACT_KEY, "left_semi"
    )


def resolve_duplicates(
    fact_candidates: DataFrame, buckets: BucketSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the ``deduplicate_candidates`` rows, and the rejects in the ``dropped_rows`` schema.

    Only the few duplicate keys need a uniqueness check, since the window count already shows that
    the others are unique. The candidates should be stored in ``buckets`` by ``match_id``, which
    makes ranking them twice cheaper than materializing the ranks.
    """
    columns = fact_candidates.columns
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    window = _dedup_window(Window.partitionBy(KEY_HASH, *FACT_KEY))
    row = F.struct(*columns)
    ranked = fact_candidates.select("*", hash_prefixed_key(["match_id"])[0]).select(
        *columns,
        (F.row_number().over(window) == 1).alias("_wins"),
        (F.count("*").over(window.rowsBetween(*full_frame)) > 1).alias("_is_contested"),
        (row != F.first(row).over(window.rowsBetween(*full_frame))).alias("_loses"),
    )
    if not buckets.count:
        ranked = materialize(ranked)
    duplicates = materialize(ranked.filter("_is_contested"))
    require_unique(duplicates.filter("_wins"), FACT_KEY)
    deduplicated = ranked.filter("_wins").select(*columns)
    rejected = duplicates.filter("_loses").withColumns(
        {"match_date": F.col("match_date").cast("string"), "reason": F.lit("contested")}
    )
    return deduplicated, dropped_rows(rejected)


def supersede(stored: DataFrame, winners: DataFrame, revisited: DataFrame) -> DataFrame:
    """Delete the stored fact rows of reprocessed (``revisited``) quotes, then upsert ``winners``."""
    buckets = BucketSpec.fitting(stored)
    if not buckets.count:
        return replace_by_key(
            without_keys_in(stored, revisited, STAGED_KEY), winners, FACT_KEY
        )
    unaffected = buckets.without_keys_in(stored, revisited, STAGED_KEY, _HOME_TEAM_KEY)
    retained = buckets.without_keys_in(unaffected, winners, FACT_KEY, ["match_id"])
    return retained.unionByName(winners, allowMissingColumns=True)


def dropped_rows(resolved: DataFrame) -> DataFrame:
    """Return the dropped staged rows with their reason, such as a missing date or id."""
    dropped = resolved.filter(F.col("reason") != "kept")
    return dropped.select(*STAGED_KEY, *PRICES, "update_date", "reason")


def filter_by_running_watermark(pending: DataFrame) -> DataFrame:
    """Keep the candidates whose match date is past the high-water mark of all earlier loads.

    Each date is accepted only from the first load that contains it or any later date. That load can
    be derived from one row per calendar day, so any number of loads is applied in one pass.
    """
    days = pending.groupBy("match_date").agg(F.min("update_date").alias("first_quoted"))
    date_desc_window = Window.orderBy(F.desc("match_date"))
    earliest_load = F.min("first_quoted").over(date_desc_window).alias("update_date")
    accepted_loads = F.broadcast(days.select("match_date", earliest_load))
    return pending.join(accepted_loads, accepted_loads.columns, "left_semi").select(
        *pending.columns
    )


def drop_report(resolved: DataFrame) -> DataFrame:
    """Count kept and dropped rows by odds league and reason, with their share of the league."""
    counts = resolved.groupBy("league", "reason").agg(F.count("*").alias("odds_rows"))
    league_total = F.sum("odds_rows").over(Window.partitionBy("league"))
    return counts.withColumn("share", F.col("odds_rows") / league_total)


def merge_conflicts(fact_candidates: DataFrame) -> DataFrame:
    """Summarize each duplicate key with its counts of candidates, spellings and price sets."""
    duplicates = find_duplicate_candidates(fact_candidates)
    return duplicates.groupBy(*FACT_KEY).agg(
        F.count("*").alias("candidates"),
        F.count_distinct(F.struct(*_NAME_COLUMNS)).alias("spellings"),
        F.count_distinct(F.struct(*PRICES)).alias("price_sets"),
        F.max("update_date").alias("last_update"),
    )


def with_change_type(fact: DataFrame, previous_fact: DataFrame) -> DataFrame:
    """Label each fact row as added, updated or kept, compared with ``previous_fact``."""
    payload = F.struct(*FACT_COLUMNS[len(FACT_KEY) :])
    action = F.when(F.col("earlier").isNull(), "added").when(
        F.col("earlier") != payload, "updated"
    )
    current = fact.select(*FACT_COLUMNS, "loaded_at")
    previous = previous_fact.select(*FACT_KEY, payload.alias("earlier"))
    joined = BucketSpec.fitting(fact).left_join(
        current, previous, FACT_KEY, ["match_id"]
    )
    return joined.select(*current.columns, action.otherwise("kept").alias("action"))


def _dedup_window(key: WindowSpec) -> WindowSpec:
    return key.orderBy(
        F.desc("update_date"), *map(F.asc_nulls_last, [*_NAME_COLUMNS, *PRICES])
    )


def _keep_max_rank(staged: DataFrame, rank: Column) -> DataFrame:
    """Keep the rows with the highest ``rank`` for each quote, including ties."""
    bucketed = (
        BucketSpec.fitting(staged)
        .by(staged, _HOME_TEAM_KEY)
        .select("*", hash_prefixed_key(_HOME_TEAM_KEY)[0])
    )
    ranked = bucketed.withColumn(
        "_best", F.max(rank).over(Window.partitionBy(KEY_HASH, *STAGED_KEY))
    )
    return ranked.filter(rank.eqNullSafe(F.col("_best"))).select(*staged.columns)
