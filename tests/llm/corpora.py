"""Synthetic documents and helpers for testing the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kickcast.scratch import materialize

Document = tuple[int | None, str | None]

# Column names that operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMNS = [
    "text_hash",
    "found",
    "computed",
    "rest",
    "row",
    "block",
    "places",
    "first",
    "edits",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of ten synthetic words, with a line break after every third sentence."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        letters = "".join(
            "aebocudifñ"[int(digit)] for digit in str(rng.randrange(vocabulary))
        )
        return letters + (
            ".\n" if position % 30 == 0 else ". " if position % 10 == 0 else " "
        )

    return "".join(
        generate_word(position) for position in range(1, num_words + 1)
    ).rstrip()


def make_edge_case_documents() -> list[Document]:
    """Return edge cases: nulls, blanks, duplicate rows and ids, special characters and long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r\n"),
        (903, generate_text(903, 60)),
        (903, generate_text(903, 60)),
        (904, generate_text(904, 60)),
        (904, generate_text(905, 60)),
        (None, generate_text(906, 60)),
        (None, None),
        (907, "ÄÖÜ Straße İ 😀😀 \x00 a b \x1c 日本語。日本語！ it's #$%"),
        (-908, "One"),
        (909, generate_text(909, 30_000)),
    ]


def make_documents_df(
    spark: SparkSession, documents: Iterable[Document], *stale_columns: str
) -> DataFrame:
    """Materialize a documents DataFrame with conflicting and stale result columns set to ``mine``."""
    documents = list(documents)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
        **{
            name: pa.array(["mine"] * len(documents), pa.string())
            for name in [*CONFLICTING_COLUMNS, *stale_columns]
        },
    }
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(3))


def results(df: DataFrame, documents: list[Document]) -> dict[Document, dict]:
    """Return rows keyed by document, asserting that input rows and conflicting columns are preserved."""
    rows = df.toArrow().to_pylist()
    rows_by_document = {(row["doc_id"], row["text"]): row for row in rows}
    assert len(set(df.columns)) == len(df.columns)
    assert len(rows) == len(documents) and rows_by_document.keys() == set(documents)
    assert all(row == rows_by_document[row["doc_id"], row["text"]] for row in rows)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows_by_document


def sort_distinct_documents(documents: Iterable[Document]) -> list[Document]:
    return sorted(
        set(documents), key=lambda doc: (doc[0] is None, doc[0] or 0, doc[1] or "")
    )


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
