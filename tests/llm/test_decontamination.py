from __future__ import annotations

import hashlib

import numpy as np
import pytest

from kickcast.llm import shards
from kickcast.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_contamination,
)
from kickcast.llm.queries import benchmark_overlap
from kickcast.llm.suffix_arrays import build_suffix_array
from kickcast.llm.tables import read_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    plain_words,
    generate_text,
    results,
)

ITEMS_SCHEMA = "item_id long, text string"


def hits(text: str | None, items, width: int = 13) -> tuple[int, set]:
    """Return the number of words covered by benchmark n-grams and the ids of the matching items."""
    words = tuple(plain_words(text))
    item_ids_by_ngram = {}
    for item_id, item in items:
        item = tuple(plain_words(item))
        for start in range(max(len(item) - width + 1, min(len(item), 1))):
            item_ids_by_ngram.setdefault(item[start : start + width], set()).add(
                item_id
            )
    covered_positions, matched_item_ids = set(), set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if words[start : start + size] in item_ids_by_ngram:
                covered_positions.update(range(start, start + size))
                matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
    return len(covered_positions), matched_item_ids


def test_suffix_array_is_sorted():
    tokens = np.append(
        np.random.default_rng(1).integers(3, size=300), [3, *[1] * 90, 4]
    )
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:].tolist())
    assert build_suffix_array(tokens).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_hits_match_brute_force(spark, block_bytes):
    documents = [
        *make_edge_case_documents(),
        *[(n, generate_text(n, 150, vocabulary=3)) for n in range(20)],
    ]
    documents += [(30, "a " * 300), (31, "Start, ÄÖÜ straße end")]
    items = [(n, generate_text(100 + n, 3 * n, vocabulary=3)) for n in range(1, 12)]
    items += [
        (1, generate_text(909, 400)),
        (20, "A " * 40),
        (21, "ÄÖÜ STRAßE"),
        (22, None),
        (23, " - "),
    ]
    items += [(None, "one"), (21, "ÄÖÜ STRAßE")]
    rules = ContaminationRules(window_words=6, block_bytes=block_bytes)
    docs_df = make_documents_df(spark, documents, "n_hit", "searched")
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    for (_, text), row in results(
        find_contamination(docs_df, benchmark_df, rules), documents
    ).items():
        assert (row["n_hit"], set(row["item_ids"])) == hits(text, items, width=6)
        assert row["n_words"] == len(plain_words(text))
        end_offsets = [match["doc_start"] + match["length"] for match in row["matches"]]
        assert end_offsets == sorted(set(end_offsets))
        for doc_start, length, item_id, item_start in (
            match.values() for match in row["matches"]
        ):
            item_spans = [
                plain_words(item)[item_start : item_start + length]
                for n, item in items
                if n == item_id
            ]
            assert plain_words(text)[doc_start : doc_start + length] in item_spans


@pytest.mark.parametrize("block_bytes", [1 << 20, 100_000])
def test_shared_prompt_is_reported_once_per_occurrence(spark, block_bytes):
    prompt = generate_text(1, 14)
    benchmark_df = spark.createDataFrame(
        [(n, f"q{n} {prompt} a{n}") for n in range(2000)], ITEMS_SCHEMA
    )
    rules = ContaminationRules(block_bytes=block_bytes)
    row = find_contamination(
        make_documents_df(spark, [(1, f"{prompt} z " * 1000)]), benchmark_df, rules
    ).first()
    assert row["matches"] == [(15 * n, 14, 0, 1) for n in range(1000)]
    assert row["item_ids"] == list(range(2000))


def test_reports_maximal_matches_with_offsets(spark):
    item_words = [f"w{n}" for n in range(40)]
    documents = [
        (
            1,
            " ".join(
                [
                    "x",
                    "y",
                    *item_words[5:25],
                    "z",
                    *item_words[:12],
                    "z",
                    *item_words[27:],
                ]
            ),
        ),
        (2, " ".join(item_words[:8])),
        (3, " ".join(item_words[8:16])),
    ]
    benchmark_df = spark.createDataFrame([(7, " ".join(item_words))], ITEMS_SCHEMA)
    actual = results(
        find_contamination(
            make_documents_df(spark, documents).coalesce(1), benchmark_df
        ),
        documents,
    )
    matches = [tuple(match.values()) for match in actual[documents[0]]["matches"]]
    assert matches == [(2, 20, 7, 5), (36, 13, 7, 27)]
    assert [actual[document]["longest_match"] for document in documents] == [20, 0, 0]


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    item = generate_text(1, 13)
    docs_df = make_documents_df(
        spark, [(1, f"{item} {'z ' * 247}"), (2, f"{item} {'z ' * 248}"), (3, None)]
    )
    decontaminated_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert sorted(row["doc_id"] for row in decontaminated_df.collect()) == [2, 3]


def test_single_block_benchmark_avoids_shuffle(spark, small_dir, capsys):
    tables = (read_table(spark, small_dir, name) for name in ("documents", "benchmark"))
    drop_contaminated(*tables).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1


def test_empty_tables(spark):
    empty_benchmark_df, single_item_df = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], [(1, "a")])
    )
    assert (
        find_contamination(make_documents_df(spark, []), single_item_df).collect() == []
    )
    assert (
        find_contamination(
            make_documents_df(spark, [(1, "a")]), empty_benchmark_df
        ).first()["n_hit"]
        == 0
    )


def test_query_matches_brute_force(spark, small_dir):
    items = read_table(spark, small_dir, "benchmark").collect()
    actual = {row[0]: row[1:6] for row in benchmark_overlap(spark, small_dir).collect()}
    for row in read_table(spark, small_dir, "documents").collect():
        n_words, (n_hit, item_ids) = len(plain_words(row["text"])), hits(
            row["text"], items
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert actual[row["doc_id"]] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            0 < n_hit and n_words <= 20 * n_hit,
        )
    assert any(row[-1] for row in actual.values())


def test_suffix_arrays_are_built_once_for_all_blocks(spark, monkeypatch):
    build_count = spark.sparkContext.accumulator(0)
    original_build = shards.build_suffix_array

    def build_and_count(tokens):
        build_count.add(1)
        return original_build(tokens)

    monkeypatch.setattr(shards, "build_suffix_array", build_and_count)
    documents = [(1, "a red fox and a grey owl"), (2, "no such animal"), (None, None)]
    docs_df = spark.createDataFrame(documents, "doc_id long, text string").coalesce(1)
    items = [(7, "red fox"), (8, "grey owl"), (9, "blue jay")]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    small_block_rules = ContaminationRules(block_bytes=12)
    rows = find_contamination(docs_df, benchmark_df, small_block_rules).collect()
    assert {
        row["doc_id"]: (row["n_words"], row["n_hit"], row["item_ids"]) for row in rows
    } == {
        1: (7, 4, [7, 8]),
        2: (3, 0, []),
        None: (0, 0, []),
    }
    assert build_count.value == 1
    assert (
        find_contamination(docs_df.limit(0), benchmark_df, small_block_rules).collect()
        == []
    )
