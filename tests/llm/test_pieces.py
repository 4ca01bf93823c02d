from __future__ import annotations

import itertools
import random
import weakref

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from kickcast.llm import pieces
from kickcast.llm.piece_lattice import PieceModel, boundary_states
from kickcast.llm.pieces import decode_pieces, encode_pieces
from kickcast.llm.queries import piece_encodings
from kickcast.llm.tables import read_table
from kickcast.llm.vocabularies import PIECE_MODEL, vocabulary_path
from kickcast.llm.words import WordCache
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    results,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.mark.parametrize("chunk_chars", [16, 37, 1 << 15])
def test_ids_match_sentencepiece_for_any_chunk_size(
    spark, model_path, library, chunk_chars
):
    rng = random.Random(chunk_chars)
    parts = [
        " ",
        "    ",
        "\n",
        "▁",
        "a",
        "aaa",
        "the",
        "in",
        "ter",
        "=",
        "--",
        "😀",
        "日本",
        "<s>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(60)]
    texts += [
        "a" * 1001,
        " " * 333,
        "=" * 500 + "x",
        generate_text(1, 300).replace(" ", ""),
    ]
    texts += ["internationalization"[:size] * 2 for size in range(7, 21)]
    documents = [
        *make_edge_case_documents()[: None if chunk_chars > 100 else -1],
        *enumerate(texts),
    ]
    docs_df = make_documents_df(spark, documents, "piece_ids")
    encoded_df = encode_pieces(docs_df, model_path, chunk_chars, decode_into="at_once")
    for (_, text), row in results(
        decode_pieces(encoded_df, model_path), documents
    ).items():
        assert row["piece_ids"] == (None if text is None else library.encode(text))
        assert (
            row["decoded_text"] == row["at_once"] == (text and text.replace("▁", " "))
        )


@pytest.mark.parametrize("chunks", range(1, 8))
def test_boundary_states_match_highest_scoring_path(chunks):
    rng = np.random.default_rng(chunks)
    state_counts = [1, *rng.integers(1, 4, chunks)]
    matrices = [rng.normal(size=shape) for shape in zip(state_counts, state_counts[1:])]

    def score_path(states) -> float:
        return sum(
            matrix[step] for matrix, step in zip(matrices, zip(states, states[1:]))
        )

    best_path = max(itertools.product(*map(range, state_counts)), key=score_path)
    assert boundary_states(matrices) == list(best_path)


def test_transfer_matrices_and_backtrace_cover_entire_chunk(
    model_path, library, monkeypatch
):
    monkeypatch.delattr(PieceModel, "encode_words")
    with open(model_path, "rb") as file:
        model = PieceModel(file.read())
    text = generate_text(2, 500)
    trace_cache = WordCache(model.trace_words)
    chunk = {"text": f" {text}", "start": 0, "end": len(text) + 1}
    expected = library.encode(text)

    ((scores,),) = pieces._transfer_matrices(
        model, trace_cache, pa.array([chunk])
    ).to_pylist()
    assert max(scores) == sum(map(library.get_score, expected))
    chunks_with_states = pa.array([{**chunk, "states": [0, scores.index(max(scores))]}])
    assert pieces._backtrace(model, trace_cache, chunks_with_states).to_pylist() == [
        expected
    ]

    # A model uses about 10 MB, so it must be freed without waiting for cyclic garbage collection.
    model_ref = weakref.ref(model)
    del model, trace_cache
    assert model_ref() is None


def test_decodes_special_and_invalid_ids(spark, model_path, library):
    hello_ids = library.encode("Hello there")
    expected = {
        (1, *hello_ids, 2): "Hello there",
        (1, 2): "",
        (*hello_ids, None, 10**6, -1): library.decode([*hello_ids, 0, 0, 0]),
        (*hello_ids, library.piece_to_id("<0xE6>")): "Hello there�",
    }
    ids_df = spark.createDataFrame(
        [(list(ids),) for ids in expected], "piece_ids array<int>"
    )
    assert [row[1] for row in decode_pieces(ids_df, model_path).collect()] == list(
        expected.values()
    )


def test_empty_table(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_piece_encodings_query_round_trips(spark, medium_dir, library):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = piece_encodings(spark, medium_dir).toArrow().to_pylist()
    assert len(rows) == len(texts) and all(row["round_trip"] for row in rows)
    assert all(row["piece_ids"] == library.encode(texts[row["doc_id"]]) for row in rows)
