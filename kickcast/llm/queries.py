"""Named queries that each apply one operator to a whole table with default settings.

Most read the table from a directory. The conversation and edit queries take a DataFrame instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.columns import evaluate_once
from kickcast.llm.backoff import backoff_scores
from kickcast.llm.chat_template import parse_turns
from kickcast.llm.conversation_repair import repair_conversations
from kickcast.llm.decontamination import find_contamination
from kickcast.llm.documents import stored
from kickcast.llm.line_templates import drop_template_lines
from kickcast.llm.personal_data import find_personal_data
from kickcast.llm.pieces import encode_pieces
from kickcast.llm.quality_classifier import fit_quality_model, score_quality
from kickcast.llm.quality_rules import LINE_FAULTS, apply_quality_rules
from kickcast.llm.reply_trees import format_conversations, extract_loss_text
from kickcast.llm.sentence_spans import drop_repeated_spans
from kickcast.llm.simhash import group_near_duplicates
from kickcast.llm.tables import is_holdout, read_table, read_training_labels
from kickcast.llm.token_alignment import TokenizerPair, align_tokens
from kickcast.llm.token_counts import apply_edits, count_tokens
from kickcast.llm.transcripts import transcript_digests
from kickcast.llm.vocabularies import BYTE_BPE, BYTE_RANKS, PIECE_MODEL, vocabulary_path

# PII kinds that can be detected by pattern alone. Each gets its own count column.
BASE_PII_KINDS = ["email", "ip", "card", "phone"]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cleaned text, quality metrics and ``kept`` flag."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *[f"n_{fault}_lines" for fault in LINE_FAULTS],
        "lost_share",
        "clean_text",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with stupid backoff, using trigram counts from all other documents."""
    scored = backoff_scores(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", "n_words", "log_score", "perplexity")


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template repeats across documents."""
    cleaned = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_dropped_lines", F.col("clean_text").alias("text")
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans across the corpus, keeping the first occurrence."""
    return drop_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("dropped_sentences").cast("long").alias("n_dropped_sentences"),
        "n_dropped_chars",
        F.col("clean_text").alias("text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return grouped.select("doc_id", fingerprint, "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlap size, matched items and locations."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ",", ""
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "matches",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select("doc_id", is_holdout().alias("held_out"), "score", "predicted")


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, model_path, decode_into="decoded_text").select(
        "doc_id",
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
        F.col("decoded_text").eqNullSafe(F.col("text")).alias("round_trip"),
        "piece_ids",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the two tokenizers' tokens in each document and report link frequency statistics."""
    paths = (vocabulary_path(name, tokenizer_dir) for name in (BYTE_BPE, PIECE_MODEL))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return align_tokens(
        read_table(spark, data_dir, "documents"), TokenizerPair(*paths)
    ).select(
        "doc_id",
        *["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"],
        digest.alias("groups_sha256"),
    )


def round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation as a string, then hash the turns and loss text parsed from it."""

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    formatted = F.col("formatted")
    parsed = (
        format_conversations(turns)
        .withColumn("loss", extract_loss_text(formatted, F.col("loss_spans")))
        .select("*", evaluate_once(turns=parse_turns(formatted)))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )


def count_tokens_before_and_after_edits(
    docs: DataFrame, edits: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, apply its edits, and update the counts."""
    ranks_path = vocabulary_path(BYTE_RANKS, tokenizer_dir)
    # Mirror production use: write the counts, then read them back before applying the edits.
    counted = stored(count_tokens(docs, ranks_path)).withColumn(
        "n_before", F.col("n_tokens")
    )
    return apply_edits(counted, edits, ranks_path).select(
        "doc_id",
        F.col("n_before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_edited"),
        F.length("text").cast("long").alias("n_chars_edited"),
        "n_encoded_chars",
    )


def repair_reports(turns: DataFrame) -> DataFrame:
    """Report each conversation's errors, minimum-cost repair, and digest of the repaired turns."""
    reports, repaired = repair_conversations(turns)
    digests = transcript_digests(repaired).withColumnRenamed("conv_id", "of")
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    joined = reports.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    return joined.select(*reports.columns, digest)
