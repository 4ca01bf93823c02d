"""Quote validation, deduplication and price history across loads.

After cleaning, a quote has at most one row per load. This bounds the window partition sizes,
regardless of how many duplicates the raw table contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickcast.buckets import BucketSpec
from kickcast.functions.columns import (
    KEY_HASH,
    all_not_null,
    all_of,
    hash_prefixed_key,
    record,
)
from kickcast.functions.dates import iso_date, utc_date
from kickcast.functions.outcomes import unpivot_outcomes
from kickcast.functions.prices import has_valid_prices
from kickcast.functions.text import is_blank, name_key
from kickcast.sources.schemas import EVENT_KEY, PRICES, QUOTE_KEY

OPENING_PRICES = [f"open_{price}" for price in PRICES]

# A price move is significant when the ratio of new to old price reaches either threshold.
PRICE_RISE_THRESHOLD = 1.1
PRICE_FALL_THRESHOLD = 0.9


def rejected_quotes(raw_odds: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with the first failed rule as ``reason``."""
    reasons = [
        F.when(~is_valid, reason) for reason, is_valid in _validation_rules().items()
    ]
    return raw_odds.withColumn("reason", F.coalesce(*reasons)).dropna(subset="reason")


def valid_quotes(raw_odds: DataFrame) -> DataFrame:
    """Return the valid raw rows, with a typed date and the bookmaker trimmed and lower-cased."""
    return raw_odds.filter(all_of(_validation_rules().values())).withColumns(
        {
            "match_date": F.col("match_date").try_cast("date"),
            "bookmaker": name_key("bookmaker"),
        }
    )


def deduplicate_per_load(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes within each load, keeping the row with the lowest prices."""
    key = [*QUOTE_KEY, "loaded_at"]
    lowest_prices = quotes.groupBy(*hash_prefixed_key(key)).agg(
        F.min(F.struct(*PRICES)).alias("lowest")
    )
    return lowest_prices.select(*key, "lowest.*")


def clean_quotes(raw_odds: DataFrame) -> DataFrame:
    """Return one valid row per event, bookmaker and load."""
    return deduplicate_per_load(valid_quotes(raw_odds))


def closing_odds(quotes: DataFrame) -> DataFrame:
    """Return the opening and closing prices per event and bookmaker.

    Ties within a load resolve to the lowest prices, so ``valid_quotes`` can be passed in directly,
    avoiding a deduplication shuffle. An event's quotes are co-located, so its names compress well
    and downstream per-event operations need no further shuffle.
    """
    prices = F.struct(*PRICES)
    load_micros = F.unix_micros("loaded_at")
    by_event = BucketSpec.fitting(quotes).by(quotes, EVENT_KEY)
    quote_summaries = by_event.groupBy(*hash_prefixed_key(EVENT_KEY), "bookmaker").agg(
        F.size(F.collect_set("loaded_at")).cast("long").alias("loads"),
        F.min("loaded_at").alias("opened_at"),
        F.max("loaded_at").alias("closed_at"),
        F.min(record(when=load_micros, prices=prices))["prices"].alias("opening"),
        F.min(record(when=-load_micros, prices=prices))["prices"].alias("closing"),
    )
    return quote_summaries.select(
        *QUOTE_KEY,
        "loads",
        "opened_at",
        "closed_at",
        *[
            F.col("opening")[price].alias(name)
            for price, name in zip(PRICES, OPENING_PRICES)
        ],
        "closing.*",
    )


def price_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from clean quotes; current rows have a null ``valid_to``."""
    quotes, window = _prepare_quote_window(quotes)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = F.struct(*PRICES)
    changes = quotes.withColumns(
        {
            "is_change": ~prices.eqNullSafe(F.lag(prices).over(window)),
            "load_no": F.row_number().over(window),
            "after_last": F.count("*").over(unbounded_window) + 1,
        }
    ).filter("is_change")
    next_change = F.coalesce(F.lead("load_no").over(window), "after_last")
    return changes.select(
        *QUOTE_KEY,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(window).alias("valid_to"),
        (next_change - F.col("load_no")).alias("loads"),
        *PRICES,
    )


def with_on_offer(history: DataFrame, raw_odds: DataFrame) -> DataFrame:
    """Flag current history rows as ``on_offer`` if their quote has a valid row in the raw odds."""
    active_quotes = (
        valid_quotes(raw_odds)
        .select(*QUOTE_KEY, F.lit(True).alias("on_offer"))
        .distinct()
    )
    on_offer = F.col("on_offer").isNotNull() & F.col("valid_to").isNull()
    return history.join(active_quotes, QUOTE_KEY, "left").withColumn(
        "on_offer", on_offer
    )


def price_moves(quotes: DataFrame) -> DataFrame:
    """Return a row per clean quote and outcome with a significant move since its previous load."""
    quotes, window = _prepare_quote_window(quotes)
    lag_cols = {
        f"previous_{name}": F.lag(name).over(window) for name in ["loaded_at", *PRICES]
    }
    moves = quotes.withColumns(lag_cols).select(
        *QUOTE_KEY,
        "loaded_at",
        "previous_loaded_at",
        unpivot_outcomes(
            old_price=[f"previous_{price}" for price in PRICES], new_price=PRICES
        ),
    )
    # Compare the ratio to nine decimal places, so that 2.0 to 2.2 counts as a 10% rise.
    ratio = F.col("new_price") / F.col("old_price")
    return moves.filter(
        (ratio >= PRICE_RISE_THRESHOLD - 0.5e-9)
        | (ratio < PRICE_FALL_THRESHOLD + 0.5e-9)
    ).select(
        *QUOTE_KEY,
        "loaded_at",
        "outcome",
        "previous_loaded_at",
        "old_price",
        "new_price",
    )


def _prepare_quote_window(quotes: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the quotes with their key hash, and a per-quote window ordered by load time."""
    window = Window.partitionBy(KEY_HASH, *QUOTE_KEY).orderBy("loaded_at")
    return quotes.select(*hash_prefixed_key(QUOTE_KEY), "loaded_at", *PRICES), window


def _validation_rules() -> dict[str, Column]:
    """Map each rejection reason to the condition that a valid raw row must satisfy."""
    return {
        "missing_name": all_not_null(["league", "home", "away"]),
        "bad_date": iso_date(F.col("match_date")).isNotNull(),
        "already_played": F.col("match_date").try_cast("date") >= utc_date("loaded_at"),
        "no_bookmaker": ~is_blank("bookmaker"),
        "bad_price": has_valid_prices(),
    }
