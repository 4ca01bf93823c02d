"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns exactly its input columns,
regardless of their names. No stage truncates long texts, and all stages accept empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.llm.decontamination import drop_contaminated
from kickcast.llm.documents import filter_documents, stored
from kickcast.llm.line_templates import TemplateRules, drop_template_lines
from kickcast.llm.pieces import encode_pieces
from kickcast.llm.quality_classifier import fit_quality_model, score_quality
from kickcast.llm.simhash import drop_near_duplicates
from kickcast.llm.tables import read_table, read_training_labels
from kickcast.llm.vocabularies import PIECE_MODEL, vocabulary_path
from kickcast.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Null text is scored as empty text.

    Duplicate rows count once in training and get the same prediction. If there are no negative
    training examples, all rows are kept.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return filter_documents(
        docs, lambda df: score_quality(df, model).filter("predicted = 1")
    )


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines that match recurring templates, and drop documents left blank.

    ``n_chars`` is recomputed if present. Texts that were already null or blank are unchanged, and
    duplicate rows get the same result. Long lines shared by only a few documents are kept: removing
    them would reduce a near-duplicate to its edited lines, and the next stage would not detect it.
    """

    def strip_boilerplate(df: DataFrame) -> DataFrame:
        has_content = (F.col("n_dropped_lines") == 0) | F.col("clean_text").rlike(r"\S")
        stripped_df = drop_template_lines(df, TemplateRules(long_words=None))
        return stripped_df.filter(has_content).withColumn("text", F.col("clean_text"))

    clean_df = filter_documents(docs, strip_boilerplate)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    return (
        clean_df.withColumn("n_chars", F.length("text").cast(n_chars_type))
        if n_chars_type
        else clean_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per SimHash cluster. Null and wordless texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps with the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``piece_ids`` and ``round_trip`` (whether the IDs decode back to the text).

    Null text gives null IDs, and empty text an empty array. Duplicate rows are each encoded.
    """
    model_path = vocabulary_path(PIECE_MODEL)
    encoded_df = encode_pieces(docs, model_path, decode_into="round_trip")
    return encoded_df.withColumn(
        "round_trip", F.col("round_trip").eqNullSafe(F.col("text"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_template_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Take documents through all stages to token ids."
    )
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)
