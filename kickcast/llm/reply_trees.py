"""Convert reply trees into training conversations."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickcast.functions.columns import record, explode_structs
from kickcast.llm.chat_template import (
    TURN_END,
    escape_markers,
    turn_header,
    unescape_markers,
)
from kickcast.llm.documents import stored, materialize_with_count
from kickcast.llm.words import batch_udf

_PATH_KEY = ["conv_id", "branch_rank"]
_BRANCH_COLUMNS = [*_PATH_KEY, "leaf_id", "branch_score"]


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top-ranked root-to-leaf paths of each tree, or all paths if ``branches=None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. The result has one row per selected path: ``conv_id``,
    ``branch_rank``, ``leaf_id``, ``branch_score``, ``n_turns``, ``formatted`` and ``loss_spans``.
    The spans (``start``, ``end``) are zero-based code point offsets into ``formatted`` and cover
    exactly the text of the turns in ``trained_roles``.

    A null role or text is treated as empty, and text is never truncated. See ``select_best_paths``
    for how ties, duplicates and malformed trees are handled. Trees can be any size, since only a
    single path (one output string) has to be collected in a task. Empty input returns no rows.
    ``messages`` is scanned twice: once without the text to select paths, then again for the text.
    """
    contents = _deduplicate_messages(messages, "role", "text").select(
        "node", "role", "text"
    )
    return _format_paths(select_best_paths(messages, branches), contents, trained_roles)


def format_conversations(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format flat conversations (``conv_id``, ``turn``, ``role``, ``text``) as single-path trees.

    Each turn is treated as a reply to the previous one; the output matches ``format_reply_trees``.
    All rows are kept, including duplicates. Rows with a null turn sort last, and rows with the same
    turn are ordered by role and text, nulls last.
    """
    rows = turns.select("conv_id", F.col("turn").alias("message_id"), "role", "text")
    turn_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("message_id"))
    edge_columns = {
        "parent_id": F.lag("message_id").over(turn_window),
        "score": F.lit(0.0),
    }
    edges = rows.select("conv_id", "message_id").distinct().withColumns(edge_columns)
    contents = rows.select(_node_key(F.col("message_id")).alias("node"), "role", "text")
    return _format_paths(select_best_paths(edges), contents, trained_roles)


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return one row per ``message_id`` on each selected path, with its ``position`` from the root.

    Paths are ranked by mean message score, treating null and NaN as zero. Ties are broken by longer
    path, then lower leaf id. A message with a null or missing parent is a root, and paths from all
    roots of a ``conv_id`` are ranked together. Messages in or below a cycle have no root and are
    excluded. Duplicate messages are deduplicated by highest score. A null ``conv_id`` is treated as
    a regular conversation, and a message with a null id cannot have replies.

    Uses pointer doubling: each self-join doubles the distance covered towards the root, so depth d
    takes log d joins. Only the selected paths are expanded into messages. No text is read.
    """
    nodes = stored(_deduplicate_messages(messages))
    jump_tables, root_paths = _build_ancestor_paths(nodes)

    parents = stored(nodes.select(F.col("parent").alias("node")).distinct())
    leaves = root_paths.join(parents, "node", "left_anti")
    paths = leaves.select(
        "node",
        F.col("node.conv_id").alias("conv_id"),
        F.col("node.message_id").alias("leaf_id"),
        (F.col("score") / F.col("length")).alias("branch_score"),
        (F.col("length") - 1).alias("position"),
    )
    order = [F.desc("branch_score"), F.desc("position"), F.asc_nulls_last("leaf_id")]
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(order))
    paths = paths.withColumn("branch_rank", rank)
    if branches is not None:
        paths = paths.filter(F.col("branch_rank") <= branches)

    # Each distance from the leaf is a unique sum of distinct powers of two, so no node repeats.
    current = record(node=F.col("node"), position=F.col("position"))
    ancestor = record(node=F.col("above"), position=F.col("position") - F.col("length"))
    for jumps in reversed(jump_tables):
        paths = paths.join(jumps, "node", "left").select(
            *_BRANCH_COLUMNS, explode_structs([current, ancestor])
        )
        paths = paths.filter(F.col("node").isNotNull())
    # Materialize the paths to release the shuffle data of these joins before the text is shuffled.
    return stored(paths.select(*_BRANCH_COLUMNS, "position", "node.message_id"))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, concatenated in order and unescaped."""

    # Python indexes strings in constant time, whereas Spark would scan the string for every span.
    def extract_spans(conversations: pa.Array) -> pa.Array:
        texts = (
            "".join(
                row["formatted"][span["start"] : span["end"]]
                for span in row["spans"] or ()
            )
            for row in (conversation.as_py() for conversation in conversations)
        )
        return pa.array(texts, pa.string())

    masked = batch_udf(lambda: extract_spans, "string")(
        record(formatted=formatted, spans=loss_spans)
    )
    return unescape_markers(masked)


def _format_paths(
    paths: DataFrame, contents: DataFrame, trained_roles: Sequence[str]
) -> DataFrame:
    """Format each path as a conversation, with one turn per matching row in ``contents``."""
    # Never broadcast the paths: they grow with the input and expand to many times their file size.
    path_nodes = paths.withColumn("node", _node_key(F.col("message_id"))).hint("merge")
    order = ["position", F.asc_nulls_last("role"), F.asc_nulls_last("text")]
    window = (
        Window.partitionBy(_PATH_KEY)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Escape after the shuffle to avoid shuffling a second copy of each text.
    turns = path_nodes.join(contents, "node").repartition(*_PATH_KEY)
    turns = turns.withColumns(
        {"header": turn_header(turns.role), "body": escape_markers(turns.text)}
    )

    turn = F.concat("header", "body", F.lit(TURN_END))
    turns = turns.withColumn("end", F.sum(F.length(turn)).over(window) - len(TURN_END))
    span = record(start=F.col("end") - F.length("body"), end=F.col("end"))
    is_trained_role = F.col("role").isin(list(trained_roles))
    sorted_turns = F.sort_array(F.collect_list(record(end=F.col("end"), turn=turn)))
    return turns.groupBy(_BRANCH_COLUMNS).agg(
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns["turn"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(is_trained_role, span))).alias("loss_spans"),
    )


def _node_key(message_id: Column) -> Column:
    return record(conv_id=F.col("conv_id"), message_id=message_id)


def _deduplicate_messages(messages: DataFrame, *content_cols: str) -> DataFrame:
    """Return ``score``, ``parent`` and ``content_cols`` from the top-scoring row per ``node``."""
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    version = record(
        score=F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ),
        parent=F.when(parent_id.isNotNull(), _node_key(parent_id)),
        **{name: F.col(name) for name in content_cols},
    )
    versions = messages.select(
        _node_key(F.col("message_id")).alias("node"), version.alias("version")
    )
    return (
        versions.groupBy("node")
        .agg(F.max("version").alias("best"))
        .select("node", "best.*")
    )


def _build_ancestor_paths(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor jump tables for distances 1, 2, 4, ... and the paths that reach a root.

    Each path starts at ``node`` and has a total ``score`` and ``length``. ``above`` is the next
    ancestor, or null once the path has reached a root.
    """
    node_keys = nodes.select(F.col("node").alias("above"))
    paths = nodes.join(node_keys, F.col("parent") == F.col("above"), "left")
    paths = paths.select(
        "node", "above", "score", F.lit(1).cast("long").alias("length")
    )
    jump_tables = []
    root_paths = paths.limit(0)
    prev_n_pending = None
    while True:
        paths, n_pending = materialize_with_count(paths, "above")
        root_paths = root_paths.union(paths.filter(F.col("above").isNull()))
        # While any pending path can reach a root, each iteration completes at least one.
        if n_pending in (0, prev_n_pending):
            return jump_tables, root_paths
        prev_n_pending = n_pending
        jump_tables.append(paths.filter(F.col("above").isNotNull()))
        extensions = root_paths.union(jump_tables[-1]).toDF(
            "above", "beyond", "more_score", "more_length"
        )
        paths = (
            jump_tables[-1]
            .join(extensions, "above")
            .select(
                "node",
                F.col("beyond").alias("above"),
                (F.col("score") + F.col("more_score")).alias("score"),
                (F.col("length") + F.col("more_length")).alias("length"),
            )
        )
