"""Apply one text operator to a Parquet table and write the result to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kickcast.llm.backoff import backoff_scores, ngram_counts, score_from_counts
from kickcast.llm.conversation_repair import repair_conversations
from kickcast.llm.decontamination import drop_contaminated
from kickcast.llm.line_templates import drop_template_lines
from kickcast.llm.personal_data import redact_personal_data
from kickcast.llm.pieces import encode_pieces
from kickcast.llm.quality_classifier import fit_quality_model, score_quality
from kickcast.llm.quality_rules import apply_quality_rules
from kickcast.llm.reply_trees import format_conversations
from kickcast.llm.sentence_spans import drop_repeated_spans
from kickcast.llm.simhash import drop_near_duplicates
from kickcast.llm.token_alignment import TokenizerPair, align_tokens
from kickcast.llm.token_counts import count_tokens
from kickcast.llm.vocabularies import BYTE_BPE, BYTE_RANKS, PIECE_MODEL, vocabulary_path
from kickcast.session import build_session

# Operators that only require the input DataFrame.
SIMPLE_OPERATORS = {
    "quality-rules": apply_quality_rules,
    "count-ngrams": ngram_counts,
    "line-dedup": drop_template_lines,
    "passage-dedup": drop_repeated_spans,
    "near-dedup": drop_near_duplicates,
    "redact": redact_personal_data,
    "format-chats": format_conversations,
    "repair-chats": lambda turns: repair_conversations(turns).turns,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    df = build_session("kickcast-text").read.parquet(args.table)
    _apply_operator(df, args).write.parquet(args.output)


def _apply_operator(df: DataFrame, args: Namespace) -> DataFrame:
    read_parquet = df.sparkSession.read.parquet

    def get_tokenizer_path(file_name: str) -> str:
        return vocabulary_path(file_name, args.tokenizers)

    match args.operator:
        case "perplexity" if args.counts:
            return score_from_counts(df, read_parquet(args.counts))
        case "perplexity":
            return backoff_scores(df)
        case "classify":
            return score_quality(df, fit_quality_model(df, read_parquet(args.labels)))
        case "decontaminate":
            return drop_contaminated(df, read_parquet(args.benchmark))
        case "count-tokens":
            return count_tokens(df, get_tokenizer_path(BYTE_RANKS))
        case "encode":
            return encode_pieces(df, get_tokenizer_path(PIECE_MODEL))
        case "align":
            return align_tokens(
                df,
                TokenizerPair(
                    get_tokenizer_path(BYTE_BPE), get_tokenizer_path(PIECE_MODEL)
                ),
            )
        case name:
            return SIMPLE_OPERATORS[name](df)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kickcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="operator")

    def add_subcommand(name: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name)
        subparser.add_argument("table", help="documents, or the turns of conversations")
        subparser.add_argument("output", help="new folder for the result")
        return subparser

    for name in SIMPLE_OPERATORS:
        add_subcommand(name)
    add_subcommand("perplexity").add_argument(
        "--counts", help="from count-ngrams; default: the table's own"
    )
    add_subcommand("classify").add_argument(
        "--labels", required=True, help="table of doc_id and quality"
    )
    add_subcommand("decontaminate").add_argument(
        "--benchmark", required=True, help="of item_id and text"
    )
    for name in ("count-tokens", "encode", "align"):
        add_subcommand(name).add_argument(
            "--tokenizers", help="their folder; default: TOKENIZER_DIR"
        )
    return parser
