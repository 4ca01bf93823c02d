"""Jobs that write predictions and settle them against match results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.jobs.dimensions import update_match_dimensions
from kickcast.operators import predictions
from kickcast.operators.dimensions import Dimensions, with_match_ids
from kickcast.operators.merging import replace_in_buckets
from kickcast.operators.ratings import DEFAULT_RULES, RatingRules
from kickcast.operators.scorelines import scoreline_grid
from kickcast.parallelism import run_concurrently
from kickcast.scratch import materialize_measured
from kickcast.sources.inputs import Inputs
from kickcast.sources.schemas import MATCH_DAY, MATCH_KEY, PROBABILITIES
from kickcast.sources.warehouse import Warehouse


def predict_week(
    inputs: Inputs,
    warehouse: Warehouse,
    as_of: date,
    rules: RatingRules = DEFAULT_RULES,
) -> None:
    """Update dimensions and write predictions for the week of ``as_of``, preserving other weeks."""
    compute_rates = partial(
        predictions.expected_goals_of_week, as_of=as_of, rules=rules
    )
    write_predictions(
        warehouse,
        predictions.predict(
            *_compute_rates_and_update_dimensions(inputs, warehouse, compute_rates)
        ),
    )


def backfill_predictions(
    inputs: Inputs, warehouse: Warehouse, rules: RatingRules = DEFAULT_RULES
) -> None:
    """Backfill point-in-time predictions for every week in the input."""
    predictions_df, _ = _predict_all_weeks(inputs, warehouse, rules)
    write_predictions(warehouse, predictions_df)


def backfill_settlement(
    inputs: Inputs, warehouse: Warehouse, rules: RatingRules = DEFAULT_RULES
) -> None:
    """Settle every match against the point-in-time prediction for its week."""
    predictions_df, dimensions = _predict_all_weeks(inputs, warehouse, rules)
    undated = with_match_ids(
        inputs["raw_results"].filter("date_time IS NULL"), dimensions
    )
    matches = predictions_df.unionByName(undated, allowMissingColumns=True)
    _replace_matches(
        warehouse, "fact_match_results", predictions.settle_in_place(matches)
    )


def write_scorelines(warehouse: Warehouse, expected_goals: DataFrame) -> None:
    """Overwrite ``int_match_probabilities`` with the scoreline grid for the given matches."""
    grid = scoreline_grid(expected_goals.select(*MATCH_KEY, "phg", "pag"))
    columns = [*MATCH_KEY, "home_goals", "away_goals", "phg", "pag", "prob"]
    warehouse.table("int_match_probabilities").replace(grid.select(*columns))


def write_predictions(
    warehouse: Warehouse, predictions_df: DataFrame, extra_columns: Sequence[str] = ()
) -> None:
    rows = predictions_df.select(
        *predictions.PREDICTION_COLUMNS, "week_start", *PROBABILITIES, *extra_columns
    )
    _replace_matches(warehouse, "fact_match_predictions", rows)


def write_settlement(
    warehouse: Warehouse,
    results: DataFrame,
    dimensions: Dimensions,
    predictions_df: DataFrame,
    extra_columns: Sequence[str] = (),
) -> None:
    settled = predictions.settle_predictions(
        results, dimensions, predictions_df, extra_columns
    )
    _replace_matches(warehouse, "fact_match_results", settled)


def _predict_all_weeks(
    inputs: Inputs, warehouse: Warehouse, rules: RatingRules
) -> tuple[DataFrame, Dimensions]:
    compute_rates = partial(predictions.rates_of_all_weeks, rules=rules)
    rates, dimensions = _compute_rates_and_update_dimensions(
        inputs, warehouse, compute_rates
    )
    return (
        predictions.predict_all_weeks(inputs["raw_results"], rates, dimensions),
        dimensions,
    )


def _compute_rates_and_update_dimensions(
    inputs: Inputs,
    warehouse: Warehouse,
    compute_rates: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, Dimensions]:
    rates, dimensions = run_concurrently(
        warehouse.spark,
        lambda: compute_rates(inputs["raw_results"]),
        lambda: update_match_dimensions(inputs, warehouse),
    )
    return rates, dimensions


def _replace_matches(warehouse: Warehouse, table_name: str, rows: DataFrame) -> None:
    """Upsert rows on the match's natural key (its names), since the ids can be null."""
    table = warehouse.table(table_name)
    rows = warehouse.stamped(rows, "created_at")
    if table.exists():
        rows, metrics = materialize_measured(
            rows, slices=F.collect_set(table.slice_name())
        )
        # Range partitioning also suits rows that all fall in one slice, e.g. a week's predictions.
        ranged = table.is_coarse() or len(metrics["slices"]) == 1
        merge = partial(replace_in_buckets, key=MATCH_KEY, within=MATCH_DAY)
        table.update(rows, merge, ranged=ranged)
    else:
        table.replace(rows, ranged=table.is_coarse())
