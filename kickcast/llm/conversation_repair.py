"""Detect structural faults in conversations and repair them with minimum edit cost.

Turns are sorted with range partitioning and faults are detected with aggregations, so even very
long conversations are distributed across the cluster. Only two characters per turn are collected
into a single task for ``repair_search``, roughly the size of the resulting audit string.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kickcast.functions.columns import alias_columns
from kickcast.llm.documents import stored
from kickcast.llm.repair_search import (
    VALID_ROLE_TRANSITIONS,
    EditCosts,
    RepairSearch,
    output_roles,
)
from kickcast.llm.words import batch_udf

FAULTS = ["blank", "duplicate", "truncated"]
# Maximum number of turns of a conversation aggregated into one chunk.
CHUNK_ROWS = 4096

_CHUNK_TYPE = pa.struct(
    {
        "first": pa.int64(),
        "position": pa.int64(),
        "edits": pa.string(),
        "roles": pa.string(),
    }
)
_PLAN_TYPE = pa.struct(
    {
        "illegal": pa.int64(),
        "cost": pa.int64(),
        "audit": pa.string(),
        "pieces": pa.list_(_CHUNK_TYPE),
    }
)


class RepairedConversations(NamedTuple):
    """Result of ``repair_conversations``.

    ``reports`` has one row per ``conv_id``: ``gaps`` (turn numbers missing between the minimum and
    maximum), a count for each of the ``FAULTS``, ``illegal`` (invalid role transitions between
    adjacent turns), and the repair's ``cost`` and ``audit`` (its edit sequence). ``turns`` has the
    repaired rows: ``conv_id``, zero-based ``position``, the original ``turn`` (null if inserted),
    ``role``, ``text`` and ``edit``.
    """

    reports: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_rows: int = CHUNK_ROWS
) -> RepairedConversations:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns. Each row gets the
    first fault that applies: blank if it is only whitespace, duplicate if an earlier row has the
    same role and text, or truncated if it does not end in ``.``, ``!`` or ``?``. Blank and
    duplicate rows are deleted. Roles are identified by their first letter. Ties between
    minimum-cost repairs go to the smallest audit string. A repair may delete every turn.

    Rows are ordered by turn (nulls first), then by role and text. Null text is blank, a null role
    is invalid, and rows with a null ID form one conversation. Texts are compared in full,
    regardless of length. Empty input produces empty output.
    """
    sorted_turns = _with_sort_position(turns)
    by_chunk = _with_faults(sorted_turns).groupBy(
        "conv_id", F.expr(f"place div {piece_rows}")
    )
    turn_codes = F.sort_array(F.collect_list(F.struct("place", "initial", "mark")))
    chunks = by_chunk.agg(
        F.min("place").alias("first"),
        *[
            F.array_join(turn_codes[name], "").alias(f"{name}s")
            for name in ("initial", "mark")
        ],
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
    )
    conversations = chunks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "initials", "marks"))).alias(
            "pieces"
        ),
        *[F.sum(fault).alias(fault) for fault in FAULTS],
    )
    plan_udf = batch_udf(
        lambda: _make_planner(costs), from_arrow_type(_PLAN_TYPE).simpleString()
    )
    plans = stored(
        conversations.select("conv_id", *FAULTS, plan_udf("pieces").alias("plan"))
    )
    gaps = _count_missing_turns(sorted_turns).withColumnRenamed("conv_id", "of")
    reports = plans.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", *FAULTS, "plan.illegal", "plan.cost", "plan.audit"
    )
    return RepairedConversations(reports, _apply_repair_plans(sorted_turns, plans))


def _with_sort_position(turns: DataFrame) -> DataFrame:
    """Add the row ID ``place``: increasing within a conversation, consecutive within a partition."""
    sort_cols = ["conv_id", "turn", "role"]
    # A text prefix is enough for range boundaries and keeps long texts out of the partitioner's sample.
    partitioned = turns.select(*sort_cols, "text").repartitionByRange(
        *sort_cols, F.left("text", F.lit(32))
    )
    sorted_turns = partitioned.sortWithinPartitions(*sort_cols, "text")
    return stored(sorted_turns.withColumn("place", F.monotonically_increasing_id()))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``place``, ``fault``, ``initial`` and ``mark`` per row, without the text."""
    last_char = F.right(
        F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")), F.lit(1)
    )
    turn_metadata = turns.select("conv_id", "place", "role", last_char.alias("ending"))
    first_occurrences = turns.groupBy(
        "conv_id", "role", F.unhex(F.sha2("text", 256))
    ).agg(F.min("place").alias("place"))
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    role_code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    mark = (
        F.when(fault.isNull(), role_code)
        .when(fault == "truncated", F.upper(role_code))
        .otherwise("x")
    )
    joined = turn_metadata.join(
        first_occurrences.select("place", F.lit(True).alias("is_first")),
        "place",
        "left",
    )
    derived_cols = {"fault": fault, "initial": role_code, "mark": mark}
    return joined.select("conv_id", "place", *alias_columns(derived_cols))


def _count_missing_turns(turns: DataFrame) -> DataFrame:
    # The range of turn numbers can overflow a long, in which case the count is null.
    turn = F.col("turn").cast("decimal(21)")
    missing_count = F.max(turn) - F.min(turn) + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(
        F.coalesce(missing_count, F.lit(0)).try_cast("long").alias("gaps")
    )


def _make_planner(costs: EditCosts) -> Callable[[pa.Array], pa.Array]:
    search = RepairSearch(costs)

    def plan_repair(chunks: list[dict]) -> dict:
        """Compute a conversation's repair and split its audit string by chunk."""
        initials, marks = (
            "".join(chunk[name] for chunk in chunks) for name in ("initials", "marks")
        )
        invalid_count = sum(
            prev + curr not in VALID_ROLE_TRANSITIONS
            for prev, curr in pairwise(initials)
        )
        cost, audit = search.repair(marks)
        roles = output_roles(marks, audit)
        row_edit_indices = (i for i, edit in enumerate(audit) if edit != "I")
        ends = [
            max(islice(row_edit_indices, len(chunk["marks"]))) + 1
            for chunk in chunks[:-1]
        ]
        chunk_plans, position = [], 0
        for chunk, start, end in zip(chunks, [0, *ends], [*ends, len(audit)]):
            chunk_plans.append(
                (chunk["first"], position, audit[start:end], roles[start:end])
            )
            position += end - start - audit.count("D", start, end)
        return {
            "illegal": invalid_count,
            "cost": cost,
            "audit": audit,
            "pieces": chunk_plans,
        }

    return lambda conversations: pa.array(
        map(plan_repair, conversations.to_pylist()), _PLAN_TYPE
    )


def _apply_repair_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Explode the plans into one step per output turn and join each step to its source row."""
    chunks = plans.select("conv_id", F.inline("plan.pieces")).repartition("first")
    edits = F.split("edits", "").alias("edit")
    initials = F.split("roles", "").alias("initial")
    step_codes = F.arrays_zip(edits, initials)
    steps = chunks.select(
        "conv_id", "first", "position", F.posexplode(step_codes).alias("at", "step")
    )
    preceding_window = (
        Window.partitionBy("first")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    edit = F.col("step.edit")
    input_offset, output_offset = (
        F.count_if(edit != excluded).over(preceding_window) for excluded in "ID"
    )
    row_id = F.col("first") + input_offset
    steps = steps.select(
        "conv_id",
        (F.col("position") + output_offset).alias("position"),
        # Give insertions a join key that matches no row; null keys would skew them into one task.
        F.when(edit == "I", -1 - row_id).otherwise(row_id).alias("place"),
        "step.*",
    )
    new_role = F.when(F.col("initial") == "u", "user").otherwise("assistant")
    return (
        steps.where(F.col("edit") != "D")
        .join(turns.drop("conv_id"), "place", "left")
        .select(
            "conv_id",
            "position",
            "turn",
            F.when(F.col("edit") == "K", F.col("role"))
            .otherwise(new_role)
            .alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            "edit",
        )
    )
