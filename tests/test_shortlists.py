"""Shortlisting keeps each name's best fuzzy matches and prunes most others. Names are synthetic."""

from difflib import SequenceMatcher
from random import Random

from kickcast.operators import suggestions
from kickcast.operators.shortlists import shortlist_candidates
from kickcast.plans.names.queries import league_suggestions
from tests.builders import match, make_quote
from tests.comparing import collect_sorted_rows


def test_shortlist_retains_best_candidates_across_tiles(spark):
    rng = Random(3)

    def generate_strings(count: int) -> set[str]:
        lengths = rng.choices([1, 4, 7, 9, 62, 63, 64, 130], k=count)
        return {
            "".join(rng.choices("abá😀", [5, 3, 1, 1], k=length)) for length in lengths
        }

    candidates = generate_strings(50) | {"a" * 300}
    names = (
        generate_strings(25)
        | {candidate[1:] + "b" for candidate in sorted(candidates)[::3]}
        | {"a" * 280}
    )
    best_pairs = set()
    for name in names:
        ratios = {
            c: SequenceMatcher(None, c, name, autojunk=False).ratio()
            for c in candidates
        }
        best_pairs |= {
            (name, c) for c in candidates if ratios[c] == max(0.72, *ratios.values())
        }
    names_df, candidates_df = (
        spark.createDataFrame(
            [(text,) for text in [*values, "", None]], f"{column} string"
        )
        for column, values in (("name", names), ("option", candidates))
    )
    assert len(best_pairs) > 10 and best_pairs <= set(
        collect_sorted_rows(
            shortlist_candidates(names_df, candidates_df, 0.72, (15, 15))
        )
    )


def test_suggestions_do_not_enumerate_all_similar_pairs(
    spark, inputs_with, monkeypatch
):
    teams = [f"wanderers women {number:02}" for number in range(40)]
    fixtures = list(zip(teams[::2], teams[1::2]))
    inputs = inputs_with(
        raw_results=[match("2025-03-12", *fixture) for fixture in fixtures],
        raw_weekly_odds=[
            make_quote("2025-03-10", home=h[1:], away=a, league="X")
            for h, a in fixtures
        ],
    )
    captured_pairs = []
    original_gestalt_pairs = suggestions.gestalt_pairs

    def spy_gestalt_pairs(*args):
        captured_pairs.append(original_gestalt_pairs(*args))
        return captured_pairs[-1]

    monkeypatch.setattr(suggestions, "gestalt_pairs", spy_gestalt_pairs)
    assert collect_sorted_rows(league_suggestions(spark, inputs.folder)) == [
        ("X", "North", 20, 20)
    ]
    assert captured_pairs[0].count() == len(teams)
