"""Classify teams by name as a club's women's, youth, reserve or first team."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.functions.text import normalize_name

# Patterns in a normalized name that identify a squad other than the first team.
SQUAD_MARKERS = {
    "women": r"\b(women s|womens?|ladies)\b|(?<= )w(?= |$)",
    "youth": r"\b(u ?(1[4-9]|2[0-3])|youth)\b",
    "reserves": r"\breserves?\b| (ii|b)$",
}


def normalize_team_name(name: Column | str) -> Column:
    """Normalize a team name, replacing ``(W)``, ``Ladies`` and similar markers with ``women``."""
    return F.regexp_replace(normalize_name(name), SQUAD_MARKERS["women"], "women")


def classify_squad(normalized_name: Column) -> Column:
    squad_cases = [
        F.when(normalized_name.rlike(pattern), squad)
        for squad, pattern in SQUAD_MARKERS.items()
    ]
    return F.coalesce(*squad_cases, F.lit("first"))
