from __future__ import annotations

import math
from collections import Counter
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F

from kickcast.llm import backoff, ngram_blocks
from kickcast.llm.backoff import (
    BackoffModel,
    backoff_scores,
    ngram_counts,
    score_from_counts,
)
from kickcast.llm.documents import materialize_large_rows
from kickcast.llm.ngrams import NGRAM_PARTS, partial_ngram_counts, ngrams_by_document
from kickcast.llm.queries import language_model_scores
from kickcast.llm.statements import LANGUAGE_MODEL_SCORES_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    plain_words,
    generate_text,
    results,
)


def count_ngrams(texts, order: int) -> Counter:
    return Counter(
        tuple(words[end - length : end])
        for words in map(plain_words, texts)
        for end in range(1, len(words) + 1)
        for length in range(min(order, end) + 1)
    )


def log_score(text: str | None, counts: Counter, order: int) -> float:
    def score_ngram(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(plain_words(text))
    end_offsets = range(1, len(words) + 1)
    return sum(
        math.log(score_ngram(words[max(end - order, 0) : end])) for end in end_offsets
    )


def make_single_wave_model(order: int = 3) -> BackoffModel:
    return BackoffModel(order, count_waves=1, join_waves=1)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_brute_force(spark, order):
    documents = [
        *make_edge_case_documents(),
        *[(n, generate_text(n // 2, 90, vocabulary=9)) for n in range(9)],
    ]
    docs_df = make_documents_df(spark, documents, "log_score")
    actual = results(
        backoff_scores(docs_df, model=make_single_wave_model(order)), documents
    )
    corpus_counts = count_ngrams((text for _, text in set(documents)), order)
    for (_, text), row in actual.items():
        expected = log_score(text, corpus_counts - count_ngrams([text], order), order)
        assert row["n_words"] == len(plain_words(text))
        assert row["log_score"] == pytest.approx(expected)
    assert actual[900, None]["perplexity"] is None


def test_scores_against_separate_corpus(spark):
    corpus_df = make_documents_df(
        spark, [(1, "a b c"), (2, "A b, d"), (3, "x b c"), (4, None)]
    )
    documents = [(1, "a b c"), (2, "d b c"), (3, "c a zebra")]
    actual = results(
        backoff_scores(
            make_documents_df(spark, documents), corpus_df, make_single_wave_model()
        ),
        documents,
    )
    expected = [
        2 / 9 * 1 * 1 / 2,
        1 / 9 * 0.4 * 3 / 9 * 0.4 * 2 / 3,
        2 / 9 * 0.4 * 2 / 9 * 0.064 / 9,
    ]
    assert [math.exp(actual[doc]["log_score"]) for doc in documents] == pytest.approx(
        expected
    )
    assert actual[1, "a b c"]["perplexity"] == pytest.approx(9 ** (1 / 3))


@pytest.mark.parametrize("has_corpus", [False, True])
def test_multi_pass_sort_merge_join_scores_match_brute_force(
    spark, monkeypatch, has_corpus
):
    monkeypatch.setattr(backoff, "_MOST_HASHED_ROWS", 0)
    documents = [
        (0, None),
        *[(n, generate_text(n // 2, 90, vocabulary=12)) for n in range(1, 30)],
    ]
    corpus = [(n, generate_text(n, 50, vocabulary=9)) for n in range(20)]
    corpus_df = make_documents_df(spark, corpus) if has_corpus else None
    actual = results(
        backoff_scores(make_documents_df(spark, documents), corpus_df), documents
    )
    for document, row in actual.items():
        training_documents = corpus if has_corpus else set(documents) - {document}
        counts = count_ngrams((text for _, text in training_documents), 3)
        assert row["log_score"] == pytest.approx(log_score(document[1], counts, 3))


def test_exploded_ngrams_have_per_document_part_counts(spark):
    texts = [
        None,
        "",
        "a",
        "a b",
        "a a a a",
        "b a b a b",
        generate_text(1, 300, vocabulary=4),
        "a",
    ]
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(1)
    rows = (
        ngrams_by_document(docs_df, 3, tuple(NGRAM_PARTS)).drop("ngram_hash").collect()
    )
    expected = [
        (
            doc_id,
            *(
                counts[ngram[left_trim : 3 - right_trim]]
                for left_trim, right_trim in NGRAM_PARTS.values()
            ),
        )
        for doc_id, counts in enumerate(count_ngrams([text], 3) for text in texts)
        for ngram in counts
        if len(ngram) == 3
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)

    partial_counts = [
        row
        for shard in range(2)
        for row in partial_ngram_counts(docs_df, 3, shard, 2).collect()
    ]
    trigram_counts = [
        count for ngram, count in count_ngrams(texts, 3).items() if len(ngram) == 3
    ]
    assert sorted(row["tally"] for row in partial_counts) == sorted(trigram_counts)


def test_count_table_has_one_row_per_ngram_with_part_counts(spark):
    documents = [(n, generate_text(n, 200, vocabulary=30)) for n in range(10)]
    rows = ngram_counts(make_documents_df(spark, documents + documents[:2])).collect()
    counts = count_ngrams((text for _, text in documents), 3)
    assert sorted(row["ngram_count"] for row in rows) == sorted(counts.values())
    assert len({row["ngram_hash"] for row in rows}) == len(counts)
    actual = [
        (
            row["n"],
            *(row[f"{part}_count"] for part in ("ngram", "prefix", "suffix", "middle")),
        )
        for row in rows
        if row["n"] > 1
    ]
    expected = [
        (len(ngram), count, counts[ngram[:-1]], counts[ngram[1:]], counts[ngram[1:-1]])
        for ngram, count in counts.items()
        if len(ngram) > 1
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("order, corpus_size", [(1, 9), (3, 9), (3, 0)])
def test_scores_new_documents_from_persisted_counts(
    spark, tmp_path, order, corpus_size
):
    corpus = [(n, generate_text(n, 90, vocabulary=9)) for n in range(corpus_size)]
    model = make_single_wave_model(order)
    ngram_counts(make_documents_df(spark, corpus), model).write.parquet(
        f"{tmp_path}/counts"
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    counts = count_ngrams((text for _, text in corpus), order)

    documents = [
        *make_edge_case_documents(),
        *[(n, generate_text(n, 90, vocabulary=12)) for n in range(20, 25)],
    ]
    scored_df = score_from_counts(
        make_documents_df(spark, documents, "count", "n_words"), counts_df, model
    )
    for (_, text), row in results(scored_df, documents).items():
        assert row["n_words"] == len(plain_words(text))
        assert row["log_score"] == pytest.approx(log_score(text, counts, order))
    assert (
        score_from_counts(make_documents_df(spark, []), counts_df, model).collect()
        == []
    )


def test_hot_bigram_triggers_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    text_expr = "if(id % 10 = 0, 'of the ' || id, 'of the') AS text"
    docs_df = session.range(8000, numPartitions=4).selectExpr(
        "id AS doc_id", "0L AS variant", text_expr
    )
    counts_df = backoff._with_join_hint(
        ngram_counts(docs_df, make_single_wave_model(2)).filter("n = 2")
    )
    gains_df = backoff._compute_gains(docs_df, counts_df, 2, 0.4, leave_own_out=True)
    assert len(gains_df.collect()) == 8000
    assert "skew=true" in gains_df._jdf.queryExecution().executedPlan().toString()


def test_leave_one_out_scoring_reads_each_text_only_twice(spark):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read_text(doc_id: int) -> str:
        read_count.add(1)
        return f"a b c {doc_id}"

    docs_df = (
        spark.range(20, numPartitions=2)
        .toDF("doc_id")
        .withColumn("text", read_text("doc_id"))
    )
    assert [row["n_words"] for row in backoff_scores(docs_df).collect()] == [4] * 20
    # Each text is read once to tokenize it and once to join the score back to its row.
    assert read_count.value == 2 * 20


def test_scores_across_many_blocks_and_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_blocks, "_BLOCK_BYTES", 600)
    monkeypatch.setattr(ngram_blocks, "_BUCKET_WORDS", 1500)
    documents = [
        *make_edge_case_documents(),
        *[(n, generate_text(n // 2, 90, vocabulary=30)) for n in range(40)],
    ]
    actual = results(backoff_scores(make_documents_df(spark, documents)), documents)
    corpus_counts = count_ngrams((text for _, text in set(documents)), 3)
    for (_, text), row in actual.items():
        expected = log_score(text, corpus_counts - count_ngrams([text], 3), 3)
        assert row["n_words"] == len(plain_words(text))
        assert row["log_score"] == pytest.approx(expected, rel=1e-10)


def test_hot_bigram_is_shuffled_once_per_block(spark):
    docs_df = spark.range(8000, numPartitions=4).selectExpr(
        "id AS doc_id", "'of the' AS text"
    )
    blocks_df = materialize_large_rows(ngram_blocks.build_word_blocks(docs_df))
    counts_df = ngram_blocks.counts_in_other_blocks(blocks_df, 2, buckets=4)
    assert [row["counts"] for row in counts_df.collect()] == [
        [6000 * ngram_blocks._MAX_POSITIONS]
    ] * 4
    plan = (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("- Exchange") == plan.count("- ReusedExchange") == 1


def test_score_from_counts_supports_leave_one_out(spark):
    documents = [
        (0, None),
        *[(n, generate_text(n // 2, 90, vocabulary=12)) for n in range(1, 9)],
    ]
    docs_df = make_documents_df(spark, documents)
    model = make_single_wave_model()
    scored_df = score_from_counts(
        docs_df, ngram_counts(docs_df, model), model, leave_own_out=True
    )
    for document, row in results(scored_df, documents).items():
        counts = count_ngrams((text for _, text in set(documents) - {document}), 3)
        assert row["log_score"] == pytest.approx(log_score(document[1], counts, 3))


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "a")])
    score_documents = partial(backoff_scores, model=make_single_wave_model())
    assert (
        score_documents(empty_df).collect()
        == score_documents(empty_df, single_doc_df).collect()
        == []
    )
    assert score_documents(single_doc_df, empty_df).first()[
        "log_score"
    ] == pytest.approx(math.log(0.4))


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = connection.sql(LANGUAGE_MODEL_SCORES_SQL).to_arrow_table()
    assert_same_rows(language_model_scores(spark, small_dir), expected)
