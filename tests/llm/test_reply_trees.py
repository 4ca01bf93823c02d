"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kickcast.llm.chat_template import parse_turns
from kickcast.llm.reply_trees import (
    select_best_paths,
    format_conversations,
    format_reply_trees,
    extract_loss_text,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_conversations(formatted_df) -> dict:
    """Return the turns and the text in the loss spans, keyed by (conv_id, branch_rank)."""
    text = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        "branch_rank",
        parse_turns(text),
        extract_loss_text(text, F.col("loss_spans")),
    )
    return {
        (conv_id, rank): (list(map(tuple, turns)), loss_text)
        for conv_id, rank, turns, loss_text in parsed_df.collect()
    }


def extract_turn_texts(formatted_df) -> dict:
    return {
        key: [text for _, text in turns]
        for key, (turns, _) in parse_formatted_conversations(formatted_df).items()
    }


def test_ranked_paths_match_brute_force(spark):
    rng, rows, expected = random.Random(6), [], {}
    for conv_id in range(12):
        parents = [None] + [
            rng.randrange(max(n - 3, 0), n) for n in range(1, 1 + 3 * conv_id)
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [
            (conv_id, n, parents[n], "user", str(n), scores[n])
            for n in range(len(parents))
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1]))
        expected |= {
            (conv_id, rank): list(map(str, path)) for rank, path in enumerate(paths, 1)
        }

    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumn(
        "node", F.lit("mine")
    )
    assert (
        extract_turn_texts(format_reply_trees(messages_df, branches=None)) == expected
    )
    expected_top_two = {key: path for key, path in expected.items() if key[1] <= 2}
    assert (
        extract_turn_texts(format_reply_trees(messages_df, branches=2))
        == expected_top_two
    )


def test_handles_malformed_trees(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse version", 1.0),
        (1, 2, 1, "assistant", "better version", 2.0),
        (1, 2, 1, "assistant", "better version", 2.0),
        (1, None, 1, "assistant", "no id", float("nan")),
        (2, 1, 2, "user", "cycle", 9.0),
        (2, 2, 1, "user", "cycle", 9.0),
        (2, 3, 2, "user", "below the cycle", 9.0),
        (2, 4, 4, "user", "own parent", 9.0),
        (2, 5, None, "user", "sound", 0.0),
        (None, 1, None, None, None, None),
        (None, 2, 1, "user", "no conversation id", None),
    ]
    assert extract_turn_texts(
        format_reply_trees(spark.createDataFrame(rows, MESSAGES_SCHEMA), None)
    ) == {
        (1, 1): ["orphan", "better version"],
        (1, 2): ["orphan", "no id"],
        (2, 1): ["sound"],
        (None, 1): ["", "no conversation id"],
    }


def test_adversarial_turns_round_trip(spark):
    rng = random.Random(7)
    parts = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<text>",
        "\\",
        "<",
        "\n",
        "😀",
        "$1",
        "turn>",
        "é",
    ]
    roles = ["user", "assistant", "assistant", "a<text>\\"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(parts, k=n % 6))) for n in range(70)
    ]
    turns.append(("assistant", "long " * 200_000))
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert parse_formatted_conversations(format_conversations(turns_df)) == {
        (1, 1): (turns, loss_text)
    }


def test_format_conversations_keeps_ties_and_nulls(spark):
    rows = [
        (1, None, "assistant", "é\\"),
        (1, 5, "user", "b"),
        (1, 5, "user", None),
    ] * 2
    row = format_conversations(spark.createDataFrame(rows[:5], TURNS_SCHEMA)).first()
    assert row["formatted"] == (
        "<turn>user<text>b</turn>\n" * 2
        + "<turn>user<text></turn>\n"
        + "<turn>assistant<text>é\\\\</turn>\n" * 2
    )
    assert list(map(tuple, row["loss_spans"])) == [(95, 98), (127, 130)]


def test_path_selection_does_not_require_text_column(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 0.0), (1, 4, 3, 6.0)]
    edges_df = spark.createDataFrame(
        rows, "conv_id int, message_id int, parent_id int, score double"
    )
    path_df = select_best_paths(edges_df).select(
        "position", "message_id", "branch_score"
    )
    assert sorted(path_df.collect()) == [(0, 1, 2.0), (1, 3, 2.0), (2, 4, 2.0)]


def test_format_conversations_shuffles_only_for_join_and_aggregation(spark, capsys):
    format_conversations(
        spark.createDataFrame([(1, 0, "user", "a")], TURNS_SCHEMA)
    ).explain()
    # Expect one exchange for each side of the join and one for the aggregation.
    assert capsys.readouterr().out.count("Exchange") == 3


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    assert (
        format_reply_trees(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []
    )
