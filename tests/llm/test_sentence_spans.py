from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from kickcast.llm.sentence_spans import drop_repeated_spans, split_sentences
from tests.llm.corpora import (
    make_documents_df,
    sort_distinct_documents,
    make_edge_case_documents,
    generate_text,
    results,
    split_on_whitespace,
)


def clean_by_brute_force(documents) -> dict:
    seen, cleaned = set(), {}
    for document in sort_distinct_documents(documents):
        sentences = re.split(r"(?<=[.][ \n])", document[1] or "")
        duplicate_sentences = set()
        for start in range(len(sentences)):
            for length, min_words in ((1, 20), (2, 20), *[(n, 8) for n in range(3, 9)]):
                span = tuple(
                    tuple(split_on_whitespace(s))
                    for s in sentences[start : start + length]
                )
                if len(span) == length and sum(map(len, span)) >= min_words:
                    duplicate_sentences.update(
                        range(start, start + length) if span in seen else ()
                    )
                    seen.add(span)
        words = [
            (n, w)
            for n, s in enumerate(sentences)
            for w in re.findall(r"(?a)\s*\S+\s*", s)
        ]
        dropped_indices = {
            i
            for i, (sentence, _) in enumerate(words)
            if sentence in duplicate_sentences
        }
        stripped_words = split_on_whitespace(document[1])
        for start in range(len(stripped_words) - 50):
            window = " ".join(stripped_words[start : start + 51])
            dropped_indices.update(range(start, start + 51) if window in seen else ())
            seen.add(window)
        clean_text = "".join(
            word for i, (_, word) in enumerate(words) if i not in dropped_indices
        )
        cleaned[document] = clean_text if dropped_indices else document[1]
    return cleaned


def test_span_deduplication_matches_brute_force(spark):
    rng = random.Random(4)
    sentences = [" ".join([f"w{n}"] * n) + "." for n in (1, 2, 3, 5, 9, 11, 19, 20)]

    def make_text() -> str:
        return "".join(
            rng.choice(sentences) + rng.choice(" \n") for _ in range(7)
        ).rstrip()

    documents = [
        *make_edge_case_documents(),
        *[(n, make_text()) for n in range(60)],
        (None, generate_text(903, 60)),
    ]
    rows_by_doc = results(
        drop_repeated_spans(make_documents_df(spark, documents, "clean_text")),
        documents,
    )
    assert {
        doc: row["clean_text"] for doc, row in rows_by_doc.items()
    } == clean_by_brute_force(documents)
    assert rows_by_doc[None, generate_text(903, 60)]["clean_text"] == ""
    assert rows_by_doc[903, generate_text(903, 60)]["n_dropped_chars"] == 0


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    passage = generate_text(0, 60)

    def make_text(n: int, middle: str) -> str:
        return f"{generate_text(n, 20)} {middle if n % 3 == 1 else ''}{generate_text(1000 + n, 20)}"

    documents = [(n, make_text(n, f"{passage} ")) for n in range(1, 600)]
    rows_by_doc = results(
        drop_repeated_spans(make_documents_df(spark, documents)), documents
    )
    assert rows_by_doc[documents[0]]["dropped_sentences"] == []
    assert rows_by_doc[documents[3]]["dropped_sentences"] == [2, 3, 4, 5, 6, 7]
    expected = {n: make_text(n, "") for n, _ in documents}
    # Here an earlier document has the same word next to the passage, so the duplicate is 61 words.
    for n in [295, 310, 418, 457, 586, 598]:
        expected[n] = f"{generate_text(n, 19)} {generate_text(1000 + n, 20)}"
    for n in [121, 256, 517, 535]:
        expected[n] = (
            f"{generate_text(n, 20)} {generate_text(1000 + n, 20).partition(' ')[2]}"
        )
    assert all(
        rows_by_doc[doc]["clean_text"] == expected[doc[0]] for doc in documents[1:]
    )


def test_deduplicates_short_sentences_and_text_without_spaces(spark):
    # Synthetic test texts.
    texts = [
        " ".join(f"Word{n}." for n in range(60)),
        "今天下雨。比赛推迟了！球迷回家了。明天再来吗？",
        "あめがふる。しあいはない。また、あした。",
        f"{generate_text(1, 10)} Yes. No. Maybe. Never.",
    ]
    below_min_length = ["Oh. Ah. Well. So.", "好。是。对。"]
    documents = list(enumerate([*texts, *below_min_length] * 2))
    rows_by_doc = results(
        drop_repeated_spans(make_documents_df(spark, documents)), documents
    )
    expected = [*texts, *below_min_length, *[""] * len(texts), *below_min_length]
    assert [rows_by_doc[document]["clean_text"] for document in documents] == expected


def test_deduplicates_passages_over_fifty_words_regardless_of_sentence_boundaries(
    spark,
):
    def make_passage(prefix: str, n_words: int, *sentence_ends: int) -> str:
        return " ".join(
            f"{prefix}{n}{'.' * (n in sentence_ends)}" for n in range(n_words)
        )

    long_passages = [
        make_passage("a", 51),
        make_passage("b", 51, 25),
        make_passage("c", 76, 30, 40, 49),
    ]
    long_passages.append("".join(chr(0x4E00 + n) for n in range(51)))
    passages = [*long_passages, make_passage("d", 50, 25)]
    documents = [
        (n, f"Before{n} {passage} after{n}.") for n, passage in enumerate(passages * 3)
    ]
    rows_by_doc = results(
        drop_repeated_spans(make_documents_df(spark, documents)), documents
    )
    for (n, text), passage in zip(documents, passages * 3):
        should_drop = n >= len(passages) and passage in long_passages
        assert rows_by_doc[n, text]["clean_text"] == (
            f"Before{n} after{n}." if should_drop else text
        )
        assert rows_by_doc[n, text]["dropped_sentences"] == (
            [1, 2] if should_drop and "c0" in text else []
        )


def test_overlapping_and_periodic_passages_match_brute_force(spark):
    rng = random.Random(5)
    sources = [
        [f"w{n}" for n in range(2000)],
        generate_text(1, 2000).split(),
        ["x"] * 200,
        [*"abc"] * 70,
    ]

    def sample_excerpt() -> str:
        source = rng.choice(sources)
        return " ".join(source[rng.randrange(len(source)) :][: rng.randrange(30, 140)])

    documents = [(n, " ".join(sample_excerpt() for _ in range(3))) for n in range(150)]
    rows_by_doc = results(
        drop_repeated_spans(make_documents_df(spark, documents)), documents
    )
    cleaned = {doc: row["clean_text"] for doc, row in rows_by_doc.items()}
    assert cleaned == clean_by_brute_force(documents)


def test_sentence_splitting_is_lossless(spark):
    expected = [
        [
            ' He said "Go."  ',
            "Pi is 3.14, see a.b!? ",
            "No stop\n\n ",
            "日本。",
            "語！ ",
            "...",
        ],
        ["a.b" * 200_000],
    ]
    docs_df = spark.createDataFrame(
        [("".join(sentences),) for sentences in expected], "text string"
    )
    assert [
        row[0] for row in docs_df.select(split_sentences(F.col("text"))).collect()
    ] == expected


def test_empty_table(spark):
    assert drop_repeated_spans(make_documents_df(spark, [])).collect() == []
