from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kickcast.llm.quality_rules import apply_quality_rules, line_fault
from kickcast.llm.queries import quality_verdicts
from kickcast.llm.tables import read_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    results,
    split_on_whitespace,
)


def compute_base_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def test_metrics_match_brute_force(spark):
    documents = [
        *make_edge_case_documents(),
        *[(n, generate_text(n, 40 + 3 * n, vocabulary=2 + n)) for n in range(12)],
        (20, "a a a a"),
        (21, "a a a"),
        (22, "x\n \nx\n \nx \nx"),
    ]
    rows_by_doc = results(
        apply_quality_rules(make_documents_df(spark, documents, "kept", "n_words")),
        documents,
    )
    for (_, text), row in rows_by_doc.items():
        expected = compute_base_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])
    assert rows_by_doc[900, None]["clean_text"] is None
    assert (rows_by_doc[901, ""]["clean_text"], rows_by_doc[901, ""]["lost_share"]) == (
        "",
        0,
    )


def test_reports_first_violated_rule_per_line(spark):
    expected = {
        "A plain sentence.": None,
        'He said "stop!" \r': None,
        "Wow!": None,
        "日本語です。": None,
        " \t": None,
        "The first sentence of this paragraph is quite long and complete. But th": None,
        "Either a | b holds in the first of the two long cases that were set out above, or else "
        "c | d holds in the second of them, as the reader may easily check for themselves.": None,
        "Home | News | Privacy Policy.": "navigation",
        "Shop » Shoes » Red": "navigation",
        "Copyright 2020. All Rights Reserved.": "boilerplate",
        "Read more": "punctuation",
        "Version 2.0": "punctuation",
        "BUY!! NOW!! CHEAP!! OK.": "punctuation",
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert (
        dict(lines_df.select("line", line_fault(F.col("line"))).collect()) == expected
    )


def test_rejects_document_when_over_half_of_text_is_removed(spark):
    body = generate_text(1, 60)
    body_chars = len(body.replace("\n", ""))
    documents = [
        (1, f"{'x' * body_chars}\n\n{body}"),
        (2, f"{'x' * (body_chars + 1)}\n{body}"),
    ]
    at_limit, over_limit = map(
        results(
            apply_quality_rules(make_documents_df(spark, documents)), documents
        ).get,
        documents,
    )
    assert (at_limit["kept"], at_limit["lost_share"], at_limit["clean_text"]) == (
        True,
        0.5,
        f"\n{body}",
    )
    assert (
        over_limit["kept"],
        over_limit["base_failed"],
        over_limit["n_punctuation_lines"],
    ) == (False, False, 1)


def test_handles_empty_table_and_avoids_shuffle(spark):
    result_df = apply_quality_rules(make_documents_df(spark, []))
    assert result_df.collect() == []
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_quality_verdicts_match_labels(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    assert labelled_df.agg(F.avg(F.expr("int(kept = (quality = 1))"))).first()[0] > 0.99
