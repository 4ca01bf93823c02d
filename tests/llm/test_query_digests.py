"""Test queries that take a DataFrame input against Python reference implementations."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kickcast.functions.columns import record
from kickcast.llm.queries import (
    count_tokens_before_and_after_edits,
    round_trip_conversations,
)
from kickcast.llm.tables import read_table
from kickcast.llm.vocabularies import BYTE_BPE, vocabulary_path


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_conversations_round_trip(spark, small_dir):
    # Synthetic turns covering edge cases.
    edge_cases = [
        (-1, 1, "assistant", None),
        (-1, 0, "user", "😀 <turn>\\"),
        (-2, 0, "user", ""),
    ]
    edge_cases += [(-3, 0, "assistant", r"\### Assistant: </turn> twice")] * 2
    sample_df = read_table(spark, small_dir, "conversations")
    turns_df = sample_df.union(spark.createDataFrame(edge_cases, sample_df.schema))
    conversations = defaultdict(list)
    for row in sorted(turns_df.collect(), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"] or ""))

    rows = round_trip_conversations(turns_df).collect()
    assert sorted(row.conv_id for row in rows) == sorted(conversations)
    for row in rows:
        turns = conversations[row.conv_id]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row.turns_sha256 == sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(loss_text),
            sha256_hex(loss_text),
        )
        assert (row.n_turns, row.formatted_chars) == (len(turns), len(row.formatted))


def test_token_counts_match_reference_before_and_after_edit(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents").select("doc_id", "text")
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE))
    midpoint = F.floor(F.length("text") / 2)
    edits = F.array(
        record(start=midpoint, end=midpoint + 1, replacement=F.lit(" [cut] "))
    )

    def compute_counts(text: str) -> tuple:
        edited = f"{text[: len(text) // 2]} [cut] {text[len(text) // 2 + 1 :]}"
        return len(tokenizer.encode(text)), len(tokenizer.encode(edited)), len(edited)

    rows = count_tokens_before_and_after_edits(docs_df, edits).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (n, *compute_counts(t)) for n, t in docs_df.collect()
    )
