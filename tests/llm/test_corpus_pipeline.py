from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kickcast.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(5000, 30)


def good(seed: int, num_words: int = 120) -> str:
    return generate_text(seed, num_words, vocabulary=300)


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return good(seed).upper().replace(" ", "### ")


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = {"doc_id": list(range(80)), "quality": [int(n % 4 > 0) for n in range(80)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, data_dir):
    texts = {n: good(n) if n % 4 else generate_corrupted_text(n) for n in range(100)}
    texts |= {n: f"{good(n)}\nSeen {n} times so far." for n in range(100, 106)}
    texts |= {110: good(110, 3000), 111: good(110, 3000), 112: good(110, 3010)}
    texts |= {120: f"{good(120)} {BENCHMARK_ITEM}"}
    documents = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "lang": ["xx"] * len(texts),
    }
    documents |= {
        "source": [None, "a"] * (len(texts) // 2),
        "n_chars": list(map(len, texts.values())),
    }
    pq.write_table(pa.table(documents), f"{data_dir}/documents.parquet")

    result_df = corpus_pipeline.run(spark, data_dir)
    expected = {n: good(n) for n in range(106) if n % 4 or n > 100} | {
        n: texts[n] for n in (100, 110)
    }
    rows = result_df.collect()
    assert result_df.columns == [*documents, "piece_ids", "round_trip"]
    assert {row["doc_id"]: row["text"] for row in rows} == expected
    assert all(row["round_trip"] and row["n_chars"] == len(row["text"]) for row in rows)


def test_template_line_removal_preserves_near_duplicates(spark, data_dir):
    documents = [(1, good(1, 3000)), (2, good(1, 3010))]
    cleaned_df = corpus_pipeline.remove_template_lines(
        spark, make_documents_df(spark, documents), data_dir
    )
    assert (
        sorted((row["doc_id"], row["text"]) for row in cleaned_df.collect())
        == documents
    )


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_stages_preserve_input_columns(spark, data_dir, documents):
    stale_columns = ["score", "clean_text", "fingerprint", "contaminated"]
    docs_df = make_documents_df(spark, documents, *stale_columns).selectExpr(
        "*", "bigint(null) AS n_chars"
    )
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
    rows = docs_df.collect()
    # The four null or blank texts deduplicate to one row, as do the two rows of document 903.
    assert len(rows) == max(len(documents) - 4, 0)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in [*CONFLICTING_COLUMNS, *stale_columns]
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_in_isolation(spark, data_dir, name, stage):
    docs_df, expected = make_documents_df(spark, make_edge_case_documents()), Counter(
        make_edge_case_documents()
    )
    result_df = stage(spark, docs_df, data_dir)
    if name == "simhash_near_dedup":
        expected = Counter(
            {row for row in expected if (row[1] or "").strip() or row[0] == 900}
        )
    assert result_df.drop("piece_ids", "round_trip").dtypes == docs_df.dtypes
    assert (
        Counter((row["doc_id"], row["text"]) for row in result_df.collect()) == expected
    )
