"""Discover named queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = [
    "ingest",
    "warehouse",
    "names",
    "predictions",
    "history",
    "market",
    "streams",
    "learning",
]


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each topic's ``queries`` module."""
    modules = [import_module(f"{__package__}.{topic}.queries") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
