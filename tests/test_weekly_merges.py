"""Tests for upserting weekly predictions into the predictions fact table."""

from kickcast.jobs.predictions import predict_week
from tests.builders import AS_OF, match
from tests.comparing import collect_sorted_rows
from tests.plans import written_plans


def test_weekly_predictions_are_upserted_without_rebalancing(inputs_with, warehouse):
    first_inputs, second_inputs = (
        inputs_with(raw_results=[match("2025-03-12", home) for home in home_teams])
        for home_teams in (["Ash", "Elm"], ["Ash", "Oak"])
    )
    predict_week(first_inputs, warehouse, AS_OF)
    with written_plans() as plans:
        predict_week(second_inputs, warehouse, AS_OF)
    assert not [plan for plan in plans if "REBALANCE" in plan]
    stored = warehouse["fact_match_predictions"].select("home")
    assert collect_sorted_rows(stored) == [("Ash",), ("Elm",), ("Oak",)]
