from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from kickcast.llm.linear_svm import fit_hinge_loss, fit_sigmoid, sigmoid
from kickcast.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from kickcast.llm.queries import quality_scores
from kickcast.llm.tables import read_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    results,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, 80, vocabulary=50).upper().replace(" ", "$$$ ")


def extract_hashed_features(text: str | None) -> set[int]:
    def hash_bigram(first: int, second: int) -> int:
        mixed = (first * 0x9E3779B97F4A7C15 + second) % 2**64
        return (mixed ^ mixed >> 31) * 0xBF58476D1CE4E5B9 % 2**64

    tokens = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+", (text or "").encode()
    )
    unigrams = list(map(xxhash.xxh64_intdigest, tokens))
    bigrams = [hash_bigram(*pair) for pair in pairwise(unigrams)]
    bigrams = [
        0 if bigrams[max(n - 2, 0) : n][:-1] == [b] else b
        for n, b in enumerate(bigrams)
    ]
    return {value >> 44 for value in unigrams + bigrams}


def test_log_count_ratios_and_scores_match_reference(spark):
    examples = [
        (
            n,
            (
                generate_corrupted_text(n)
                if n % 3 == 0
                else generate_text(n, 80, vocabulary=50)
            ),
        )
        for n in range(45)
    ]
    examples += [(45, "so so so so $$$"), (46, "one two one two three")]
    labels_df = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n, _ in examples], LABELS_SCHEMA
    )
    model = fit_quality_model(make_documents_df(spark, examples), labels_df)

    pos_counts, neg_counts = (
        Counter(
            f
            for n, text in examples
            if (n % 3 > 0) == label
            for f in extract_hashed_features(text)
        )
        for label in (True, False)
    )
    train_features = pos_counts.keys() | neg_counts.keys()
    scale = (neg_counts.total() + len(train_features)) / (
        pos_counts.total() + len(train_features)
    )
    ratios = {
        f: math.log((pos_counts[f] + 1) / (neg_counts[f] + 1) * scale)
        for f in train_features
    }
    assert {f: model.ratios[f] for f in np.flatnonzero(model.ratios)} == pytest.approx(
        ratios
    )

    documents = [*examples, *make_edge_case_documents()]
    for (_, text), row in results(
        score_quality(make_documents_df(spark, documents), model), documents
    ).items():
        known_features = extract_hashed_features(text) & train_features
        norm = math.hypot(*(ratios[f] for f in known_features)) or 1
        margin = (
            model.bias
            + sum(ratios[f] * float(model.weights[f]) for f in known_features) / norm
        )
        expected = 1 / (1 + math.exp(-model.slope * margin - model.intercept))
        assert row["score"] == pytest.approx(expected, abs=1e-5)


def test_warns_when_fit_does_not_converge():
    with pytest.warns(RuntimeWarning, match="converged"):
        fit_hinge_loss(
            [np.arange(1)], np.ones((1, 1)), np.ones(1), 1, cost=1, max_passes=1
        )


def test_coordinate_descent_minimizes_objective():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(80, 4))
    labels = np.sign(features @ [1, -2, 0, 1] + 0.5 + rng.normal(size=80))
    weights, bias = fit_hinge_loss(
        [np.arange(4)] * 80, features, labels, 4, cost=0.5, tolerance=1e-7
    )

    def objective(params: np.ndarray) -> float:
        margins = labels * (features @ params[:4] + params[4])
        return params @ params / 2 + 0.5 * np.maximum(0, 1 - margins).sum()

    fitted = np.append(weights, bias)
    assert all(
        objective(fitted) <= objective(fitted + step)
        for step in rng.normal(0, 0.01, (500, 5))
    )


def test_fit_sigmoid_recovers_known_parameters():
    rng = np.random.default_rng(3)
    margins = rng.normal(size=20_000)
    labels = np.where(rng.random(20_000) < sigmoid(2 * margins - 1), 1, -1)
    assert fit_sigmoid(margins, labels) == pytest.approx((2, -1), abs=0.1)


def test_held_out_accuracy(spark, medium_dir):
    scores_df = quality_scores(spark, medium_dir)
    rows = scores_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id", "left"
    ).collect()
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and row["quality"] == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    examples = [
        (
            n,
            (
                generate_corrupted_text(n)
                if n % 3 == 0
                else generate_text(n, 80, vocabulary=50)
            ),
        )
        for n in range(60)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(45)]
    model = fit_quality_model(
        make_documents_df(spark, examples), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    documents = [*examples, *examples[:9], *make_edge_case_documents()]
    docs_df = make_documents_df(spark, documents, "score", "quality")
    dirty_labels = [
        *labels * 2,
        (46, None),
        (47, 5),
        (48, 0),
        (48, 1),
        (None, 0),
        (5000, 0),
    ]
    refit_model = fit_quality_model(
        docs_df, spark.createDataFrame(dirty_labels, LABELS_SCHEMA)
    )
    assert np.array_equal(refit_model.weights, model.weights)

    rows_by_doc = results(score_quality(docs_df, model), documents)
    assert all(
        rows_by_doc[example]["predicted"] == (example[0] % 3 > 0)
        for example in examples
    )
    assert all(0 <= row["score"] <= 1 for row in rows_by_doc.values())
    assert rows_by_doc[900, None]["score"] == rows_by_doc[901, ""]["score"]


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents_df(spark, [(n, f"word{n:02}") for n in range(50)])
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(50)], LABELS_SCHEMA)
    for config, size in (
        (TrainingConfig(max_rows=20), 20),
        (TrainingConfig(max_bytes=65), 10),
    ):
        assert (
            np.count_nonzero(fit_quality_model(docs_df, labels_df, config).ratios)
            == size
        )


@pytest.mark.parametrize(
    "labels, predicted", [([], [1, 1]), ([(1, 0)], [0, 0]), ([(1, 0), (2, 1)], [0, 1])]
)
def test_handles_empty_or_minimal_training_set(spark, labels, predicted):
    docs_df = make_documents_df(spark, [(1, "bad"), (2, "good")])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_rows = sorted(score_quality(docs_df, model, threshold=0.5).collect())
    assert [row["predicted"] for row in scored_rows] == predicted
    assert score_quality(docs_df.limit(0), model).collect() == []
