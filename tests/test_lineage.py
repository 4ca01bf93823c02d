"""Tests that club IDs in unmapped leagues are stable across renames and distinct for same-named clubs."""

from collections import defaultdict

from kickcast.plans.names.queries import overseas_club_lineage
from tests.builders import match


def test_links_names_only_for_renames_confirmed_by_results(spark, inputs_with):
    fixtures = [
        *[("North", "Ash", "Birch")] * 2,
        ("North", "Old Mill", "Ash"),
        ("North", "Mid Mill", "Birch"),
        ("North Cup", "Birch", "ASH"),
        ("North Cup", "Mid Mill", "Ash"),
        ("North Cup", "New Mill", "Birch"),
        ("South", "Old Mill", "Fir"),
        ("South", "Oak", "Ash"),
        ("South", "Fir", "Oak"),
    ]
    renames = [
        ("North", "Old Mill", "Mid Mill"),
        ("North", "Old Mill", "Mid Mill"),
        ("North", "Mid Mill", "New Mill"),
        ("North", "Ash", "Birch"),
        ("North", "Ash", "Ash"),
        ("South", "Old Mill", "Never"),
        ("South", "Ash", "Never"),
        ("South", " ", "Oak"),
        (None, "Ash", None),
    ]
    inputs = inputs_with(
        overseas_results=[
            match(f"2025-03-{day:02}", home, away, league=league)
            for day, (league, home, away) in enumerate(fixtures, 1)
        ],
        club_renamings=[
            (rename_id, *rename, None) for rename_id, rename in enumerate(renames)
        ],
    )
    names_by_club = defaultdict(set)
    for row in overseas_club_lineage(spark, inputs.folder).collect():
        names_by_club[row.club_id, row.league_system, row.club_name].add(row.name)
    assert names_by_club == {
        (1, "North", "Ash"): {"Ash", "ASH"},
        (2, "North", "Birch"): {"Birch"},
        (3, "North", "New Mill"): {"Old Mill", "Mid Mill", "New Mill"},
        (4, "South", "Ash"): {"Ash"},
        (5, "South", "Fir"): {"Fir"},
        (6, "South", "Oak"): {"Oak"},
        (7, "South", "Old Mill"): {"Old Mill"},
    }


def test_league_systems_map_one_to_one_to_sample_countries(spark, medium_dir):
    rows = overseas_club_lineage(spark, medium_dir).collect()
    # League names in the sample data have a country prefix, which the query does not use.
    country_system_pairs = {(row.league.split()[0], row.league_system) for row in rows}
    countries, systems = map(set, zip(*country_system_pairs))
    assert len(country_system_pairs) == len(countries) == len(systems) > 1
    assert any(row.name.split()[-1] not in row.club_name for row in rows)


def test_conflicting_renames_do_not_merge_opponents(spark, inputs_with):
    fixtures = [("Ash", "Birch"), ("Old Cedar", "Elm"), ("Cedar", "Elm")]
    old_names = ["Ash", "Birch", "Old Cedar"]
    inputs = inputs_with(
        overseas_results=[
            match(f"2025-03-0{day}", *pair) for day, pair in enumerate(fixtures, 1)
        ],
        club_renamings=[
            (n, "North", old, "Cedar", None) for n, old in enumerate(old_names)
        ],
    )
    club_ids = {
        row.name: row.club_id
        for row in overseas_club_lineage(spark, inputs.folder).collect()
    }
    assert club_ids == {"Ash": 1, "Birch": 2, "Cedar": 3, "Old Cedar": 3, "Elm": 4}
