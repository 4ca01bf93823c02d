"""Queries on bookmaker odds and how the model compares with them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.buckets import BucketSpec
from kickcast.jobs.odds import publish_clean_quotes
from kickcast.operators import quotes
from kickcast.operators.predictions import expected_goals_of_all_weeks
from kickcast.parallelism import run_concurrently
from kickcast.plans.common import (
    open_inputs,
    open_run,
    predictions_of_all_weeks,
    read_input,
)
from kickcast.scratch import materialize
from kickcast.sources.inputs import Inputs
from kickcast.sources.mappings import Mappings
from kickcast.sources.schemas import EVENT_KEY, MATCH_KEY, PRICES, QUOTE_KEY

BLEND_TEST_START_DATE = date(2025, 1, 1)


def clean_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid, deduplicated quotes and quarantine the invalid rows; return the quotes."""
    inputs, warehouse = open_run(spark, data_dir, output)
    publish_clean_quotes(warehouse, inputs["raw_weekly_odds"])
    return warehouse["clean_quotes"]


def closing_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bookmaker's opening and closing prices for every event."""
    return _load_closing_odds(open_inputs(spark, data_dir))


def odds_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's price history as intervals of unchanged prices."""
    return quotes.price_history(_load_clean_quotes(spark, data_dir))


def _load_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.clean_quotes(read_input(spark, data_dir, "raw_weekly_odds"))


def _load_closing_odds(inputs: Inputs) -> DataFrame:
    return quotes.closing_odds(quotes.valid_quotes(inputs["raw_weekly_odds"]))
