"""Text quality classifier using an SVM with naive Bayes features (Wang and Manning, 2012)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.llm.documents import DOC_KEY, select_key_and_text, with_results
from kickcast.llm.linear_svm import fit_hinge_loss, fit_sigmoid, sigmoid
from kickcast.llm.words import (
    ALPHANUMERIC_OR_MARKS,
    combine_hashes,
    is_run_start,
    slice_udf,
    split_words,
)

_CALIBRATION_FOLDS = 3
# Any bigram that immediately repeats itself maps to feature 0, regardless of its tokens.
_REPEATED_TOKEN_FEATURE = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Hashed feature space size, SVM cost parameter, and training sample limits.

    The model is fitted on at most ``max_rows`` labelled documents totalling at most ``max_bytes``
    of text, sampled by key hash. Their features are collected to the driver, never their text.
    """

    feature_bits: int = 20
    cost: float = 1.0
    max_rows: int = 10_000
    max_bytes: int = 48 << 20


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, plus the sigmoid calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: pa.ListArray) -> np.ndarray:
        row_indices = features.value_parent_indices().to_numpy()
        feature_ids = features.flatten().to_numpy()
        ratios = self.ratios[feature_ids]
        norms = np.sqrt(np.bincount(row_indices, ratios * ratios, len(features)))
        dot_products = np.bincount(
            row_indices, ratios * self.weights[feature_ids], len(features)
        )
        return self.bias + dot_products / np.where(norms > 0, norms, 1)

    def scores(self, texts: pa.Array) -> pa.Array:
        features = ngram_features(texts, len(self.ratios).bit_length() - 1)
        return pa.array(sigmoid(self.slope * self.margins(features) + self.intercept))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a binary ``quality`` classifier on the documents that match ``labels`` by id.

    Binary unigram and bigram features are scaled by their log-count ratio between the classes and
    L2-normalized. A linear model with hinge loss is then fitted by dual coordinate descent. A
    sigmoid fitted to cross-validated margins calibrates the scores as probabilities.

    Labels that are null or neither 0 nor 1 are ignored, as are null ids and ids with conflicting
    labels. Duplicate rows count once. If the sample lacks either class, the model is constant:
    every text scores 0 if only negative examples were seen, and 1 otherwise.
    """
    features, y = _collect_training_sample(docs, labels, config)
    if len(set(y)) < 2:
        zeros = np.zeros(1 << config.feature_bits, np.float32)
        return QualityModel(zeros, zeros, bias=-np.inf if -1 in y else np.inf)

    folds = np.argsort(np.argsort(y, kind="stable")) % _CALIBRATION_FOLDS
    margins = np.zeros(len(y))
    for fold in np.unique(folds):
        fold_model = _fit_margins(
            list(compress(features, folds != fold)), y[folds != fold], config
        )
        for held_out in np.flatnonzero(folds == fold):
            margins[held_out] = fold_model.margins(pa.array([features[held_out]]))[0]
    model = _fit_margins(features, y, config)
    return QualityModel(
        model.ratios, model.weights, model.bias, *fit_sigmoid(margins, y)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns.

    ``score`` is the probability of good quality; ``predicted`` is 1 if ``score >= threshold``.
    The full text is the only input. Null or empty text has no features, so its margin is the bias
    alone. Rows are scored independently, without a shuffle. Empty input returns no rows.
    """
    # The broadcast holds two arrays of 2^feature_bits floats, regardless of the data size.
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))
    score_udf = slice_udf(
        lambda: QualityModel(**broadcast_params.value).scores, "double"
    )

    def build_result_columns(score: Column) -> dict[str, Column]:
        return {"score": score, "predicted": (score >= threshold).cast("int")}

    return with_results(docs, score_udf("text"), build_result_columns)


def ngram_features(texts: pa.Array, bits: int) -> pa.ListArray:
    """Return the distinct hashed unigrams and bigrams of each text.

    Tokens are runs of alphanumeric characters or of punctuation. Case is preserved because
    all-caps text is a quality signal.
    """
    tokens = split_words(texts, ALPHANUMERIC_OR_MARKS)
    hashes = tokens.hashes()
    row_indices = tokens.owners()
    positions = tokens.places()
    bigram_ends = np.flatnonzero(positions)
    bigrams = combine_hashes(hashes[bigram_ends - 1], hashes[bigram_ends])
    bigrams[(bigrams == np.roll(bigrams, 2)) & (positions[bigram_ends] >= 3)] = (
        _REPEATED_TOKEN_FEATURE
    )

    features = (np.concatenate([hashes, bigrams]) >> np.uint64(64 - bits)).view(
        np.int64
    )
    keys = np.sort(
        np.concatenate([row_indices, row_indices[bigram_ends]]) << bits | features
    )
    keys = keys[is_run_start(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << bits)
    return pa.ListArray.from_arrays(offsets, (keys & (1 << bits) - 1).astype(np.int32))


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each sampled example's features (as zero-copy views) and its label (1 or -1)."""
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    unanimous_label = F.when(
        F.min("quality") == F.max("quality"), F.min("quality")
    ).cast("int")
    doc_labels = (
        valid_labels.groupBy("doc_id").agg(unanimous_label.alias("quality")).dropna()
    )

    hashed = select_key_and_text(docs).withColumn("ticket", F.xxhash64(*DOC_KEY))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    candidates = hashed.select("doc_id", "ticket", size).filter(
        F.col("size") <= config.max_bytes
    )
    selected = (
        candidates.join(doc_labels, "doc_id")
        .select("ticket", "quality", "size")
        .distinct()
    )
    selected = selected.orderBy("ticket").limit(config.max_rows).toArrow()
    selected = selected.filter(
        np.cumsum(selected["size"].to_numpy()) <= config.max_bytes
    )

    sample_keys = F.broadcast(docs.sparkSession.createDataFrame(selected))
    texts = (
        hashed.join(sample_keys, "ticket")
        .select("ticket", "quality", "text")
        .distinct()
    )
    extract_features = partial(ngram_features, bits=config.feature_bits)
    features = slice_udf(lambda: extract_features, "array<int>")("text").alias(
        "features"
    )
    sample = texts.select("ticket", "quality", features).toArrow()
    rows = [row.values.to_numpy() for row in sample["features"]]
    order = np.argsort(sample["ticket"].to_numpy())
    return [rows[i] for i in order], 2.0 * sample["quality"].to_numpy()[order] - 1


def _fit_margins(
    features: list[np.ndarray], y: np.ndarray, config: TrainingConfig
) -> QualityModel:
    ratios = _log_count_ratios(features, y, 1 << config.feature_bits)
    values = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in features]
    weights, bias = fit_hinge_loss(features, values, y, len(ratios), config.cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _log_count_ratios(
    features: list[np.ndarray], y: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log-count ratio, or zero if unseen."""
    pos_counts, neg_counts = np.zeros((2, n_features), np.int32)
    for row, label in zip(features, y):
        (pos_counts if label > 0 else neg_counts)[row] += 1
    seen = pos_counts + neg_counts > 0
    pos_counts = pos_counts[seen] + 1
    neg_counts = neg_counts[seen] + 1
    ratios = np.zeros(n_features, np.float32)
    ratios[seen] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios
