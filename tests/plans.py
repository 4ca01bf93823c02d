"""Helpers for inspecting Spark physical plans."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

_stdout_lock = Lock()


def get_query_plan(df: DataFrame) -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def shuffles(plan: str) -> int:
    return plan.count("- Exchange ")


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written within the context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_query_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans
