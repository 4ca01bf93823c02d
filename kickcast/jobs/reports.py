"""Read-only reports that depend only on existing warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickcast.functions.dates import from_date_key
from kickcast.functions.outcomes import BETS
from kickcast.functions.prices import is_valid_price
from kickcast.operators.predictions import rank_predictions
from kickcast.sources.schemas import MATCH_KEY, PRICES
from kickcast.sources.warehouse import Warehouse

_VERDICT_COLUMNS = ["goals_home", "goals_away", "prediction_is_correct"]


def match_sheet(warehouse: Warehouse) -> DataFrame:
    """Return each prediction with its rank, labels, latest score, settlement and best price."""
    predictions = warehouse["fact_match_predictions"]
    ranked = rank_predictions(
        predictions, warehouse["dim_leagues"], warehouse["dim_countries"]
    )
    settled = warehouse.table("fact_match_results").read_beside(predictions)
    return (
        ranked.join(predictions.select(*MATCH_KEY, "match_id", "date_time"), MATCH_KEY)
        .join(settled.select(*MATCH_KEY, *_VERDICT_COLUMNS), MATCH_KEY, "left")
        .join(_get_best_odds(warehouse, predictions), MATCH_KEY, "left")
        .select(
            *MATCH_KEY,
            *["match_id", "date_time", "max_prob", "rank_no"],
            *["bet_name", "liability_name", "country_name"],
            *_VERDICT_COLUMNS,
            F.coalesce("offers", F.lit(0)).alias("offers"),
            "best_price",
            F.col("bookmaker_name").alias("best_bookmaker"),
        )
    )


def _get_best_odds(warehouse: Warehouse, predictions: DataFrame) -> DataFrame:
    """Return the valid offer count, best price and its bookmaker for each match's predicted bet."""
    bet_id = F.col("bet_id")
    price = (
        F.when(bet_id.isin(BETS["home"], BETS["draw->home"]), F.col("home_odds"))
        .when(bet_id.isin(BETS["away"], BETS["draw->away"]), F.col("away_odds"))
        .otherwise(F.col("draw_odds"))
    )
    match_dates = predictions.select(from_date_key().alias("match_date"))
    odds = warehouse.table("fact_bookmakers_odds").read_beside(match_dates)
    best_bookmaker_id = F.min(F.struct(-price, "bookmaker_id"))["bookmaker_id"]
    return (
        predictions.select(*MATCH_KEY, "match_id", "bet_id")
        .join(odds.select("match_id", "bookmaker_id", *PRICES), "match_id")
        .filter(is_valid_price(price))
        .groupBy(*MATCH_KEY)
        .agg(
            F.count("*").alias("offers"),
            F.max(price).alias("best_price"),
            best_bookmaker_id.alias("bookmaker_id"),
        )
        .join(warehouse["dim_bookmakers"].drop("update_date"), "bookmaker_id", "left")
    )
