"""Column expressions for decimal betting odds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.functions.columns import all_of, total
from kickcast.sources.schemas import PRICES

MAX_PRICE = 1000.0


def is_valid_price(price: Column) -> Column:
    """Return whether a value is a valid decimal price. Null and NaN are invalid."""
    return price.isNotNull() & (price > 1) & (price <= MAX_PRICE)


def has_valid_prices() -> Column:
    return all_of(is_valid_price(F.col(price_col)) for price_col in PRICES)


def overround(price_cols: Sequence[str] = PRICES) -> Column:
    """Return the sum of the implied probabilities. The excess over 1 is the bookmaker's margin."""
    return total([1 / F.col(price_col) for price_col in price_cols])


def fair_probabilities(price_cols: Sequence[str] = PRICES) -> list[Column]:
    """Return the implied probabilities, normalized to remove the bookmaker's margin."""
    return [1 / F.col(price_col) / overround(price_cols) for price_col in price_cols]


def best_bookmaker(price_col: str) -> Column:
    """Aggregate to the bookmaker with the highest price, breaking ties by ascending name."""
    return F.min_by("bookmaker", F.struct(-F.col(price_col), "bookmaker"))
