"""Exact token counts, updated incrementally as documents are edited."""

from __future__ import annotations

import base64
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kickcast.functions.columns import record
from kickcast.llm.documents import unique_column_name, with_results
from kickcast.llm.segment_trees import PRE_TOKEN, Edit, LeafCounter, SegmentTree
from kickcast.llm.vocabularies import broadcast_vocabulary
from kickcast.llm.words import batch_udf

LEAF_CHARS = 128

_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
_EDIT_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("tree", _TREE_TYPE), ("encoded", pa.int64())]
)


def count_tokens(
    docs: DataFrame, ranks_path: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add or replace ``n_tokens`` and the ``token_tree`` used for edits, without a shuffle.

    ``ranks_path`` is a byte-level BPE vocabulary in tiktoken's format. Special-token strings are
    encoded as ordinary text. Null and empty texts have 0 tokens and an empty tree. Each row is
    counted independently and in full, regardless of its id. Empty input produces empty output.
    """
    build_tree_udf = _counting_udf(
        docs.sparkSession, ranks_path, leaf_chars, _build_tree, _TREE_TYPE
    )
    return with_results(docs, build_tree_udf("text"), _tree_columns)


def apply_edits(
    counted_docs: DataFrame,
    edits: Column,
    ranks_path: str,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply edits and update ``text``, ``token_tree`` and ``n_tokens``, without a shuffle.

    ``edits`` is an array of ``start``, ``end`` and ``replacement`` structs, with zero-based code
    point offsets into the current text. Only leaves that overlap or are adjacent to an edit are
    re-encoded; the added ``n_encoded_chars`` column holds the number of re-encoded characters.

    Edits are sorted by start, end and replacement, deduplicated, and clipped to stay within the
    text and avoid overlapping earlier edits. A null ``end`` inserts, a null ``replacement``
    deletes, and an edit with a null ``start`` is ignored. A null text is treated as empty, and
    stays null if it has no edits. An edited row without a tree is counted from scratch.
    """
    text, tree = F.col("text"), F.col("token_tree")

    def normalize_edit(edit: Column) -> Column:
        return record(
            start=edit["start"].cast("long"),
            end=F.greatest(edit["start"], edit["end"]).cast("long"),
            replacement=F.coalesce(edit["replacement"], F.lit("")),
        )

    def build_output_columns(edited: Column) -> dict[str, Column]:
        return {
            "text": F.when(edited.isNull(), text).otherwise(edited["text"]),
            **_tree_columns(F.when(edited.isNull(), tree).otherwise(edited["tree"])),
            "n_encoded_chars": F.coalesce(edited["encoded"], F.lit(0)),
        }

    valid_edits = F.filter(edits, lambda edit: edit["start"].isNotNull())
    sorted_edits = F.sort_array(F.transform(valid_edits, normalize_edit))
    udf_input = F.when(
        F.array_size(valid_edits) > 0, record(text=text, tree=tree, edits=sorted_edits)
    )
    edit_udf = _counting_udf(
        counted_docs.sparkSession,
        ranks_path,
        leaf_chars,
        _apply_row_edits,
        _EDIT_RESULT_TYPE,
    )
    return with_results(counted_docs, edit_udf(udf_input), build_output_columns)


def apply_edit_log(
    counted_docs: DataFrame,
    edit_log: DataFrame,
    ranks_path: str,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Like ``apply_edits``, but read the edits from a table with one edit per row.

    Each edit applies to every row with its ``doc_id``. Edits with a null or unmatched ``doc_id``
    are ignored.
    """
    edits_col = unique_column_name(counted_docs, "edits")
    edits = F.collect_set(F.struct("start", "end", "replacement")).alias(edits_col)
    edits_by_doc = (
        edit_log.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(edits)
    )
    joined = counted_docs.join(edits_by_doc, "doc_id", "left")
    return apply_edits(joined, F.col(edits_col), ranks_path, leaf_chars).drop(edits_col)


def _tree_columns(tree: Column) -> dict[str, Column]:
    return {"token_tree": tree, "n_tokens": tree["tokens"][1].cast("long")}


def _build_tree(counter: LeafCounter, text: str | None) -> dict:
    return vars(SegmentTree.of(counter.leaves(text or "")))


def _apply_row_edits(counter: LeafCounter, row: dict | None) -> dict | None:
    if row is None:
        return None
    text = row["text"] or ""
    tree = SegmentTree(**(row["tree"] or _build_tree(counter, text)))
    if tree.chars[1] != len(text):
        raise ValueError("A text has been changed since its token_tree was made.")
    text, n_encoded_chars = tree.edit(
        text, _clip_overlapping_edits(row["edits"], len(text)), counter
    )
    return {"text": text, "tree": vars(tree), "encoded": n_encoded_chars}


def _clip_overlapping_edits(edits: list[dict], text_length: int) -> list[Edit]:
    clipped, last_end = [], 0
    for edit in dict.fromkeys(Edit(**fields) for fields in edits):
        start = min(max(edit.start, last_end), text_length)
        last_end = min(max(edit.end, start), text_length)
        clipped.append(Edit(start, last_end, edit.replacement))
    return clipped


def _counting_udf(
    spark: SparkSession,
    ranks_path: str,
    leaf_chars: int,
    process_row: Callable,
    result_type: pa.DataType,
) -> Callable[[Column | str], Column]:
    vocabulary = broadcast_vocabulary(spark, ranks_path)

    def make_batch_function() -> Callable[[pa.Array], pa.Array]:
        lines = map(bytes.split, filter(None, vocabulary.value.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoder = tiktoken.Encoding(
            "", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
        )
        counter = LeafCounter(
            lambda text: len(encoder.encode_ordinary(text)), leaf_chars
        )
        return lambda rows: pa.array(
            [process_row(counter, row.as_py()) for row in rows], result_type
        )

    return batch_udf(make_batch_function, from_arrow_type(result_type).simpleString())
