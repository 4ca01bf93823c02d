"""Stupid Backoff language-model scoring (Brants et al., 2007) using aggregations and joins.

Each word starts with the out-of-vocabulary (OOV) score. Each observed n-gram ending in that word
then overrides the estimate from its suffix, which must also have been observed.

When a corpus is scored against itself, the same n-grams are counted and looked up. A single shuffle
handles both steps, and the counts are mapped back to word positions; see ``ngram_blocks``.

A count table can score arbitrary documents. In log space, each observed n-gram adds a gain of

    log(count(ngram) / count(prefix)) - log(discount * count(suffix) / count(middle))

regardless of the surrounding text. The count table stores these four counts in one row, so a
document's score is a sum over its distinct n-grams joined to the table. Word order does not need to
be restored, and unseen n-grams drop out of the join.

A frequent n-gram produces one row per document, or one per task during counting. Tables are
materialized before joining so that Spark can split the skewed partitions. Exploded n-grams are
several times larger than the source text, so they are shuffled in sequential batches (waves).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from kickcast.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    stored,
    materialize_and_clean_up,
    materialize_with_count,
    materialize_with_metrics,
    materialize_large_rows,
)
from kickcast.llm.ngram_blocks import (
    WordBlock,
    choose_bucket_count,
    counts_in_other_blocks,
    build_word_blocks,
)
from kickcast.llm.ngrams import (
    NGRAM_PARTS,
    empty_hash,
    partial_ngram_counts,
    ngrams_by_document,
)
from kickcast.parallelism import shuffle_partitions

# Uniquely identifies a document in the exploded rows.
_DOC_VARIANT_KEY = ["doc_id", "variant"]
# Max count table rows per partition for a shuffle hash join; larger tables use a sort-merge join.
_MOST_HASHED_ROWS = 1_000_000


@dataclass(frozen=True)
class BackoffModel:
    """Model configuration: the maximum n-gram order and the backoff discount.

    N-grams of order three or higher are counted in ``count_waves`` batches, and documents are
    joined to the counts in ``join_waves`` batches. More waves use less disk but need more corpus
    scans; the results are the same.
    """

    order: int = 3
    discount: float = 0.4
    count_waves: int = 2
    join_waves: int = 3

    def __post_init__(self) -> None:
        if min(self.order, self.discount, self.count_waves, self.join_waves) <= 0:
            raise ValueError(f"Invalid backoff model: {self}")


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    model: BackoffModel = BackoffModel(),
) -> DataFrame:
    """Score each document using n-gram counts from ``corpus`` (default: all *other* documents).

    Words are runs of letters and digits, with A to Z lowercased. A word's score is the count of
    the longest observed n-gram ending in it, divided by the count of that n-gram's context, and
    discounted once for each longer unseen n-gram. An OOV word backs off once more, to one over the
    total word count. Without a corpus, scoring is leave-one-out, since a document would never back
    off if its own n-grams were counted. Copies under other ids are counted, but duplicate rows
    are not.

    Adds or replaces ``n_words``, ``log_score`` (the sum of natural logarithms over the whole text)
    and ``perplexity``. Text that is null or has no words gets 0 words, a ``log_score`` of 0 and a
    null ``perplexity``. Empty input produces empty output.
    """
    if corpus is not None:
        return score_from_counts(docs, ngram_counts(corpus, model), model)

    def compute_scores() -> DataFrame:
        return _score_leave_one_out(_deduplicate_documents(docs), model)

    return join_results(
        docs,
        materialize_and_clean_up(docs.sparkSession, compute_scores),
        _score_columns,
    )


def ngram_counts(corpus: DataFrame, model: BackoffModel = BackoffModel()) -> DataFrame:
    """Build a count table, one row per n-gram, to save and pass to ``score_from_counts``.

    Each row has the order ``n``, ``ngram_hash``, ``suffix_hash`` and ``ngram_count``, plus counts
    of the n-gram without its last word, its first word, or both: ``prefix_count``, ``suffix_count``
    and ``middle_count``. The ``n = 0`` row holds the total word count. Duplicate rows count once.
    """
    return _build_count_table(_deduplicate_documents(corpus), model)


def score_from_counts(
    docs: DataFrame,
    counts: DataFrame,
    model: BackoffModel = BackoffModel(),
    leave_own_out: bool = False,
) -> DataFrame:
    """Compute ``backoff_scores`` using a count table precomputed by ``ngram_counts``.

    For documents in the counted corpus, set ``leave_own_out`` to exclude each one's own n-grams.

    Text that is null or has no words gets 0 words, a ``log_score`` of 0 and a null ``perplexity``.
    Duplicate rows get identical results, and empty input produces empty output.
    """

    def compute_scores() -> DataFrame:
        return _score_documents(
            _deduplicate_documents(docs), counts, model, leave_own_out
        )

    return join_results(
        docs,
        materialize_and_clean_up(docs.sparkSession, compute_scores),
        _score_columns,
    )


def _score_columns(found: Column) -> dict[str, Column]:
    n_words = found["n_words"]
    score = found["log_score"]
    return {
        "n_words": n_words,
        "log_score": score,
        "perplexity": F.exp(F.try_divide(-score, n_words)),
    }


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one keyed row per document, comparing only rows with duplicate ids.

    ``variant`` is the text hash for those rows and zero otherwise, which avoids shuffle overhead.
    """
    id_counts = (
        docs.groupBy(F.col("doc_id").alias("shared_id")).count().filter("count > 1")
    )
    duplicate_ids, n_duplicate_ids = materialize_with_count(
        id_counts.select("shared_id")
    )
    rows = select_key_and_text(docs).withColumn("variant", F.lit(0).cast("long"))
    if not n_duplicate_ids:
        return rows
    same_id = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    variants = rows.join(duplicate_ids, same_id, "left_semi").withColumn(
        "variant", F.col("text_hash")
    )
    return stored(
        rows.join(duplicate_ids, same_id, "left_anti").unionByName(variants.distinct())
    )


def _score_leave_one_out(documents: DataFrame, model: BackoffModel) -> DataFrame:
    """Count n-grams of each order, cogroup the counts with their blocks, and sum word scores."""
    documents = documents.select(*DOC_KEY, "text")
    blocks = materialize_large_rows(build_word_blocks(documents))
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    buckets = choose_bucket_count(documents.sparkSession, total, model.count_waves)
    counts = []
    for n in range(1, model.order + 1):
        n_waves = model.count_waves if n > 2 else 1
        for wave in range(n_waves):
            counts.append(
                materialize_large_rows(
                    counts_in_other_blocks(blocks, n, buckets, wave, n_waves)
                )
            )

    def score_block(block: pa.Table, found: pa.Table) -> pa.Table:
        scores = _compute_word_scores(WordBlock.of(block), found, total, buckets, model)
        keys = pa.Table.from_struct_array(block["documents"][0].values)
        return keys.append_column("words", scores)

    def score_wave(wave: int) -> DataFrame:
        in_wave = F.pmod(F.xxhash64("block"), F.lit(model.join_waves)) == wave
        grouped_blocks, grouped_counts = (
            df.filter(in_wave).groupBy("block") for df in (blocks, _union_all(counts))
        )
        schema = StructType(list(documents.drop("text").schema))
        schema.add("words", ArrayType(DoubleType()))
        log_score = F.aggregate("words", F.lit(0.0), lambda acc, score: acc + score)
        columns = {"n_words": F.size("words").cast("long"), "log_score": log_score}
        return (
            grouped_blocks.cogroup(grouped_counts)
            .applyInArrow(score_block, schema)
            .withColumns(columns)
            .drop("words")
        )

    return _union_all([stored(score_wave(wave)) for wave in range(model.join_waves)])


def _compute_word_scores(
    block: WordBlock, found: pa.Table, total: int, buckets: int, model: BackoffModel
) -> pa.Array:
    """Return the per-word log scores for each document in the block."""
    context_counts = block.per_word(total - np.diff(block.bounds))
    scores = -np.log(np.maximum(context_counts, 1))
    for n in range(1, model.order + 1):
        counts = block.counts_in_other_documents(n, found, buckets)
        observed = np.flatnonzero(counts)
        scores += (block.places >= n - 1) * math.log(model.discount)
        scores[observed] = np.log(counts[observed] / context_counts[observed])
        context_counts = np.roll(counts, 1)
    return pa.ListArray.from_arrays(block.bounds.astype(np.int32), scores)


def _build_count_table(documents: DataFrame, model: BackoffModel) -> DataFrame:
    """Count n-grams one order at a time, joining subgram counts from the previous order."""
    spark = documents.sparkSession

    def count_ngrams(n: int, wave: int = 0, n_waves: int = 1) -> DataFrame:
        by_ngram = partial_ngram_counts(documents, n, wave, n_waves).groupBy(
            "prefix_hash", "last_word"
        )
        return by_ngram.agg(F.sum("tally").alias("ngram_count"))

    def with_ngram_hash(ngrams: DataFrame) -> DataFrame:
        ngram_hash = F.xxhash64("prefix_hash", "last_word")
        return ngrams.withColumn("ngram_hash", ngram_hash).drop(
            "prefix_hash", "last_word"
        )

    def build_next_order(n: int, lower_order: DataFrame) -> DataFrame:
        n_waves = model.count_waves if n > 2 else 1
        ngrams = [stored(count_ngrams(n, wave, n_waves)) for wave in range(n_waves)]
        return with_ngram_hash(_with_subgram_counts(_union_all(ngrams), lower_order))

    unigrams, metrics = materialize_with_metrics(
        count_ngrams(1), total=F.sum("ngram_count")
    )
    total = F.lit(metrics["total"] or 0).cast("long")
    empty_subgrams = {
        "suffix_hash": empty_hash(),
        "prefix_count": total,
        "suffix_count": total,
    }
    one_row = spark.range(1, numPartitions=1)
    tables = [
        one_row.select(empty_hash().alias("ngram_hash"), total.alias("ngram_count")),
        with_ngram_hash(unigrams.withColumns(empty_subgrams)),
    ]
    for n in range(2, model.order + 1):
        tables.append(
            materialize_and_clean_up(spark, partial(build_next_order, n, tables[-1]))
        )
    return _union_all(
        [table.select(F.lit(n).alias("n"), "*") for n, table in enumerate(tables)]
    )


def _with_subgram_counts(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add prefix, suffix and middle counts from the previous order's count table.

    A subgram is at least as frequent as its n-gram, so the inner joins drop no rows.
    """
    lower_order = _with_join_hint(lower_order)
    prefixes = lower_order.selectExpr(
        "ngram_hash AS prefix_hash",
        "ngram_count AS prefix_count",
        "suffix_hash AS middle_hash",
        "suffix_count AS middle_count",
    )
    suffixes = lower_order.selectExpr(
        "ngram_hash AS suffix_hash", "ngram_count AS suffix_count"
    )
    return (
        ngrams.join(prefixes, "prefix_hash")
        .withColumn("suffix_hash", F.xxhash64("middle_hash", "last_word"))
        .drop("middle_hash")
        .join(suffixes, "suffix_hash")
    )


def _with_join_hint(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if partitions fit in memory, to avoid sorting the other side.

    The join keys are unique hashes, so partitions are evenly sized.
    """
    fits_in_memory = table.count() <= _MOST_HASHED_ROWS * shuffle_partitions(
        table.sparkSession
    )
    return table.hint("shuffle_hash" if fits_in_memory else "merge")


def _score_documents(
    documents: DataFrame, counts: DataFrame, model: BackoffModel, leave_own_out: bool
) -> DataFrame:
    """Score each document as an all-OOV baseline plus the gains from every n-gram order."""
    orders = range(1, model.order + 1)
    gains = []
    for n in orders:
        table = _with_join_hint(counts.filter(F.col("n") == n))
        n_waves = model.join_waves if n > 1 else 1
        for wave in range(n_waves):
            wave_docs = documents.filter(
                F.pmod(F.xxhash64(*_DOC_VARIANT_KEY), F.lit(n_waves)) == wave
            )
            gains.append(
                stored(
                    _compute_gains(wave_docs, table, n, model.discount, leave_own_out)
                )
            )
    doc_totals = _union_all([documents.drop("text"), *gains]).groupBy(_DOC_VARIANT_KEY)
    doc_totals = doc_totals.agg(
        F.max("text_hash").alias("text_hash"),
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
        F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"),
    )
    n_words = F.col("n_words")
    total = F.lit(counts.filter("n = 0").agg(F.sum("ngram_count")).first()[0] or 0)
    n_corpus_words = F.greatest(total - n_words if leave_own_out else total, F.lit(1))
    n_backoffs = sum(F.greatest(n_words - n + 1, F.lit(0)) for n in orders)
    oov_score = n_backoffs * math.log(model.discount) - n_words * F.log(n_corpus_words)
    return doc_totals.select(
        *DOC_KEY, "n_words", (F.col("gain") + oov_score).alias("log_score")
    )


def _compute_gains(
    documents: DataFrame, table: DataFrame, n: int, discount: float, leave_own_out: bool
) -> DataFrame:
    """Sum the ``gain`` of each document's observed n-grams; for unigrams, also add ``n_words``."""

    def get_count(part: str) -> Column:
        corpus_count = F.col(f"{part}_count")
        return corpus_count - F.col(f"own_{part}") if leave_own_out else corpus_count

    parts = tuple(NGRAM_PARTS) if leave_own_out and n > 1 else ("ngram",)
    ngrams = ngrams_by_document(documents.select(*_DOC_VARIANT_KEY, "text"), n, parts)
    joined = ngrams.join(table, "ngram_hash", "inner" if n > 1 else "left")
    # A unigram's count replaces the pseudocount of 1 given to OOV words.
    expected = (
        get_count("prefix") / get_count("middle") * get_count("suffix")
        if n > 1
        else F.lit(1)
    )
    gain = F.when(
        get_count("ngram") > 0, F.log(get_count("ngram") / expected / discount)
    )
    extra_aggs = [F.sum("own_ngram").alias("n_words")] if n == 1 else []
    return joined.groupBy(_DOC_VARIANT_KEY).agg(
        F.sum(F.col("own_ngram") * gain).alias("gain"), *extra_aggs
    )


def _union_all(tables: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
