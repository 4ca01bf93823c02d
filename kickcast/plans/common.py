"""Defaults and helpers shared by the named queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kickcast.operators import predictions
from kickcast.operators.dimensions import Dimensions, match_dimensions
from kickcast.parallelism import run_concurrently
from kickcast.scratch import new_scratch_path
from kickcast.session import apply_runtime_settings
from kickcast.sources.inputs import Inputs
from kickcast.sources.warehouse import Warehouse

# Default as-of date for named queries, fixed so that results are reproducible.
AS_OF = date(2025, 3, 12)


def open_inputs(spark: SparkSession, data_dir: str | Inputs) -> Inputs:
    """Open a directory of tables, or pass through existing ``Inputs`` such as a warehouse's."""
    apply_runtime_settings(spark)
    return data_dir if isinstance(data_dir, Inputs) else Inputs(spark, data_dir)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return open_inputs(spark, data_dir)[table_name]


def open_run(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[Inputs, Warehouse]:
    return open_inputs(spark, data_dir), Warehouse(
        spark, output or new_scratch_path(spark)
    )


def extended_dimensions(inputs: Inputs) -> Dimensions:
    """Return the stored leagues and teams plus any new ones in the results, without writing them."""
    stored_dimensions = inputs.optional("stored_leagues"), inputs.optional(
        "stored_teams"
    )
    return match_dimensions(inputs["raw_results"], *stored_dimensions)


def predicted(
    inputs: Inputs, expected_goals: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, Dimensions]:
    """Predict the matches returned by ``expected_goals``, preserving their goals and status."""
    rated_matches, dimensions = run_concurrently(
        inputs.spark,
        lambda: expected_goals(inputs["raw_results"]),
        lambda: extended_dimensions(inputs),
    )
    return predictions.predict(rated_matches, dimensions), dimensions


def predictions_of_all_weeks(inputs: Inputs) -> DataFrame:
    results = inputs["raw_results"]
    rates, dimensions = run_concurrently(
        inputs.spark,
        lambda: predictions.rates_of_all_weeks(results),
        lambda: extended_dimensions(inputs),
    )
    return predictions.predict_all_weeks(results, rates, dimensions)
