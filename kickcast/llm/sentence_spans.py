"""Deduplicate passages using sliding sentence spans (based on Raffel et al., 2020).

A long passage may not contain a complete sentence, so sliding word windows are also compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import record
from kickcast.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    document_sort_key,
    stored,
    unique_column_name,
    with_results,
)
from kickcast.llm.span_hashes import (
    REMAINDER_SCHEMA,
    SPANS_SCHEMA,
    TokenizedTexts,
    hash_runs_by_text,
    tokenize_texts,
    runs_from_positions,
    sentence_runs,
    stretches,
    sliding_windows,
    remove_runs,
)
from kickcast.llm.words import batch_udf, slices, struct_array

# A sentence ends at a line break or at terminal punctuation followed by whitespace, and includes its
# surrounding whitespace. Concatenating the sentences reproduces the text, unless it is all blank.
_CLOSING_PUNCTUATION = r"""["'”’»)\]]*+"""
_SENTENCE_PATTERN = rf"\G\s*+(?=\S)(?:[^.!?\n。！？]++|[.!?]++{_CLOSING_PUNCTUATION}(?=\S))*+[.!?。！？]*+{_CLOSING_PUNCTUATION}\s*+"


@dataclass(frozen=True)
class SpanRules:
    """Span thresholds: ``sentences`` consecutive sentences with at least ``min_words`` words.

    Shorter runs repeat by chance, so they are extended with more sentences until they reach the
    minimum. A run of fewer sentences also qualifies if it has at least ``long_words`` words, which
    catches passages of one or two long sentences. Every window of ``passage_words`` words is also
    a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 8
    long_words: int = 20
    passage_words: int = 51


def drop_repeated_spans(docs: DataFrame, rules: SpanRules = SpanRules()) -> DataFrame:
    """Remove every word covered by a duplicate of an earlier span.

    Occurrences are ordered by document id and then by position, so duplicates within a document
    are also removed. The first occurrence is kept unless a later one overlaps it. Matching is exact
    apart from whitespace. Words are whitespace-delimited; in unspaced scripts such as Chinese, each
    character counts as a word. Removing a word also removes its trailing whitespace.

    Adds or replaces ``clean_text``, ``dropped_sentences`` (zero-based indices of fully removed
    sentences) and ``n_dropped_chars``. Texts are searched in full regardless of length. Null or
    empty texts and texts shorter than a span are returned unchanged. Duplicate rows of the same
    document are not matched against each other. Empty input produces empty output.
    """
    duplicate_spans, first_spans = _split_duplicate_and_first_spans(
        extract_sentence_spans(docs, rules)
    )
    duplicate_windows, _ = _split_duplicate_and_first_spans(
        _hash_candidate_windows(docs, first_spans, rules)
    )
    duplicate_positions = stored(
        _positions_by_document(duplicate_spans.unionByName(duplicate_windows))
    )

    positions_col = unique_column_name(docs, "places")
    joined = join_results(
        docs, duplicate_positions, lambda result: {positions_col: result["places"]}
    )
    cleaned = with_results(joined, _remove_spans(F.col(positions_col)), _results).drop(
        positions_col
    )
    dropped_chars = F.coalesce(
        F.length("text") - F.length("clean_text"), F.lit(0)
    ).cast("long")
    return cleaned.withColumn("n_dropped_chars", dropped_chars)


def extract_sentence_spans(
    docs: DataFrame, rules: SpanRules = SpanRules()
) -> DataFrame:
    """Return one row per span: document key, ``start``, ``words``, ``span_hash`` and ``anchor``.

    To limit the row count, adjacent windows with the same anchor are merged into one stretch.
    Sentence runs have a null anchor.
    """

    def hash_spans(texts: TokenizedTexts, _: pa.Array) -> pa.Array:
        runs = sentence_runs(texts, rules.sentences, rules.min_words, rules.long_words)
        return struct_array(
            runs=hash_runs_by_text(texts, runs),
            stretches=hash_runs_by_text(texts, *stretches(texts, rules.passage_words)),
        )

    spans = _map_text_batches(
        hash_spans,
        f"struct<runs: {SPANS_SCHEMA}, stretches: {SPANS_SCHEMA}>",
        F.col("text"),
    )
    doc_spans = select_key_and_text(docs).select(*DOC_KEY, spans.alias("found"))
    return doc_spans.select(
        *DOC_KEY, F.inline(F.concat("found.runs", "found.stretches"))
    )


def split_sentences(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0)


def _split_duplicate_and_first_spans(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return duplicate spans, and the first occurrence of each span whose hash or anchor repeats."""
    spans = stored(spans).withColumn("key", F.coalesce("anchor", "span_hash"))
    # Counting is much cheaper than finding first occurrences, and filters out nearly all spans.
    repeated_keys = stored(
        spans.groupBy("key").count().filter("count > 1").select("key")
    )
    candidates = stored(spans.join(repeated_keys, "key").drop("key"))
    sort_key = document_sort_key("start", "words")
    first_spans = stored(
        candidates.groupBy("span_hash", "anchor").agg(F.min(sort_key).alias("first"))
    )
    duplicates = candidates.join(first_spans.drop("anchor"), "span_hash").filter(
        sort_key != F.col("first")
    )
    return duplicates.select(*DOC_KEY, "start", "words"), first_spans


def _hash_candidate_windows(
    docs: DataFrame, first_spans: DataFrame, rules: SpanRules
) -> DataFrame:
    """Hash each window of the stretches that share an anchor with a different stretch.

    Only these can be partial duplicates. Exact duplicates of a stretch are removed in full, so
    their windows do not need hashing.
    """

    def hash_windows(texts: TokenizedTexts, rows: pa.Array) -> pa.Array:
        runs = runs_from_positions(texts, rows.field("places"))
        return hash_runs_by_text(texts, sliding_windows(runs, rules.passage_words))

    distinct_stretches = first_spans.filter(F.col("anchor").isNotNull()).select(
        "anchor", "first.*"
    )
    # Materialize both sides so Spark can split a skewed join when most stretches share an anchor.
    shared_anchors = stored(
        distinct_stretches.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor")
    )
    candidates = stored(
        _positions_by_document(distinct_stretches.join(shared_anchors, "anchor"))
    )
    joined = join_results(
        select_key_and_text(docs),
        candidates,
        lambda result: {"places": result["places"]},
    )
    spans = _map_text_batches(
        hash_windows, SPANS_SCHEMA, F.col("text"), places=F.col("places")
    )
    doc_spans = joined.filter(F.col("places").isNotNull()).select(
        *DOC_KEY, spans.alias("spans")
    )
    return doc_spans.select(*DOC_KEY, F.inline("spans"))


def _positions_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "words")).alias("places")
    )


def _remove_spans(positions: Column) -> Column:
    def remove_from_batch(texts: TokenizedTexts, rows: pa.Array) -> pa.Array:
        return remove_runs(texts, runs_from_positions(texts, rows.field("places")))

    # Skip sentence splitting and transfer to Python for texts with nothing to remove.
    text = F.when(positions.isNotNull(), F.col("text"))
    return F.when(
        positions.isNotNull(),
        _map_text_batches(remove_from_batch, REMAINDER_SCHEMA, text, places=positions),
    )


def _map_text_batches(
    batch_fn: Callable[[TokenizedTexts, pa.Array], pa.Array],
    result_type: str,
    text: Column,
    **extra_cols: Column,
) -> Column:
    """Apply ``batch_fn`` to tokenized texts and their ``extra_cols``, a few megabytes at a time."""

    def process_batch(rows: pa.Array) -> pa.Array:
        sentences = rows.field("sentences")
        chunks = slices(
            pc.binary_join(sentences, pa.scalar("", sentences.type.value_type))
        )
        return pa.concat_arrays(
            [
                batch_fn(tokenize_texts(sentences[chunk]), rows[chunk])
                for chunk in chunks
            ]
        )

    return batch_udf(lambda: process_batch, result_type)(
        record(sentences=split_sentences(text), **extra_cols)
    )


def _results(remainder: Column) -> dict[str, Column]:
    empty_array = F.array().cast("array<int>")
    return {
        "clean_text": F.coalesce(remainder["text"], F.col("text")),
        "dropped_sentences": F.coalesce(remainder["dropped_sentences"], empty_array),
    }
