from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kickcast.llm.segment_trees import Edit, LeafCounter, SegmentTree
from kickcast.llm.token_counts import apply_edit_log, count_tokens
from kickcast.llm.vocabularies import BYTE_RANKS, vocabulary_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    results,
)

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return vocabulary_path(BYTE_RANKS)


@pytest.fixture(scope="module")
def recount():
    """Return a reference full-text token counter that uses the same vocabulary in another library."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_token_counts_match_reference_tokenizer(spark, ranks_path, recount):
    documents = [
        *make_edge_case_documents(),
        (1, "<|endoftext|>"),
        (2, "x" * 3000),
        (3, "日本語。" * 900),
    ]
    actual = results(
        count_tokens(make_documents_df(spark, documents, "n_tokens"), ranks_path),
        documents,
    )
    assert all(row["n_tokens"] == recount(text) for (_, text), row in actual.items())


@pytest.mark.parametrize("leaf_chars", [1, 4, 16])
def test_segment_tree_stays_consistent_after_random_edits(recount, leaf_chars):
    rng = random.Random(leaf_chars)
    counter = LeafCounter(recount, leaf_chars)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "'",
        "'s",
        "ll",
        "re",
        "the",
        "a",
        "12",
        ".",
        "-",
        "é",
        " ",
    ]

    def make_random_text(fragment_limit: int) -> str:
        return "".join(
            rng.choices(
                [*fragments, "\x1c", "日", "😀"], k=rng.randrange(fragment_limit)
            )
        )

    for _ in range(60):
        text = make_random_text(60)
        tree = SegmentTree.of(counter.leaves(text))
        for _ in range(8):
            offsets = sorted(
                rng.choices(range(len(text) + 1), k=2 * rng.randrange(1, 4))
            )
            max_span_length = rng.choice([0, 1, 3, 99])
            spans = zip(offsets[::2], offsets[1::2])
            edits = [
                Edit(start, min(end, start + max_span_length), make_random_text(9))
                for start, end in spans
            ]
            expected = text
            for edit in reversed(edits):
                expected = (
                    expected[: edit.start] + edit.replacement + expected[edit.end :]
                )
            text, _ = tree.edit(text, edits, counter)
            assert (text, tree.chars[1], tree.tokens[1]) == (
                expected,
                len(text),
                recount(text),
            )


def test_edit_log_reencodes_only_affected_leaves(spark, ranks_path, recount):
    long_text = generate_text(1, 20_000)
    documents = [
        (1, long_text),
        (2, "one two three"),
        (2, "one two three"),
        (3, None),
        (4, None),
    ]
    edit_log = [
        (1, 50_000, 50_010, " new words "),
        *[(2, 4, 7, "2")] * 2,
        (2, 5, 8, None),
        (2, -5, None, "zero "),
        (2, 99, 200, "!"),
        (2, None, 3, "ignored"),
        (3, 0, 0, "born"),
        (None, 0, 1, "ignored"),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, [*documents, (None, "kept")]), ranks_path
    )
    rows = apply_edit_log(
        counts_df, spark.createDataFrame(edit_log, EDITS_SCHEMA), ranks_path
    ).collect()
    expected = {
        1: long_text[:50_000] + " new words " + long_text[50_010:],
        2: "zero one 2three!",
        3: "born",
        4: None,
        None: "kept",
    }
    assert len(rows) == 6 and all(row["edits"] == "mine" for row in rows)
    for row in rows:
        assert (row["text"], row["n_tokens"]) == (
            expected[row["doc_id"]],
            recount(row["text"]),
        )
        assert row["n_encoded_chars"] < 300


def test_rejects_stale_segment_tree(spark, ranks_path):
    stale_df = count_tokens(
        make_documents_df(spark, [(1, "old")]), ranks_path
    ).withColumn("text", F.lit("newer"))
    with pytest.raises(Exception, match="has been changed"):
        apply_edit_log(
            stale_df, spark.createDataFrame([(1, 0, 1, "")], EDITS_SCHEMA), ranks_path
        ).collect()


def test_empty_tables(spark, ranks_path):
    counts_df = count_tokens(make_documents_df(spark, []), ranks_path)
    assert (
        apply_edit_log(
            counts_df, spark.createDataFrame([], EDITS_SCHEMA), ranks_path
        ).collect()
        == []
    )
