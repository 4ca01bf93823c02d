"""Remove boilerplate lines whose template recurs across documents.

Lines are parsed with a fixed-depth tree, as in log parsing (He et al., 2017). A line's *shape* is
the line with its obviously variable tokens masked. The first tree level is the shape's token count
and the following levels are its leading tokens, with a wildcard child for tokens that are rare
under their parent. Within a leaf, positions where similar shapes differ become variable fields.

Each level is one aggregation over the distinct shapes, and fields are found by counting tokens per
position. The result is therefore independent of row order, and skewed nodes are never collected
into a single task. Text is only needed for shapes that share a leaf with other shapes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import evaluate_once, record
from kickcast.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    document_sort_key,
    normalize_whitespace,
    stored,
    materialize_and_clean_up,
    materialize_with_metrics,
    remove_at_indices,
    word_count,
)
from kickcast.llm.span_hashes import UNSPACED_CHARACTER
from kickcast.llm.words import is_run_start, lengths_to_offsets, expand_ranges
from kickcast.parallelism import shuffle_partitions

WILDCARD = "<*>"

# Numbers, dates, email addresses and URLs are treated as variable at any position.
_VARIABLE_TOKEN = r"(?<!\S)\S*?[0-9@/]\S*"
# Lines without these characters need no masking or added spacing; all scripts before Thai
# in Unicode separate words with spaces.
_SPECIAL_CHAR_PATTERN = r"[0-9@/\t\x0b\f\r\x{e00}-\x{10ffff}]"
_LINE_KEY = [*DOC_KEY, "line_no"]
# Leaves with at most this many tokens are not worth splitting across tasks.
_SMALL_TOKEN_COUNT = 4096


@dataclass(frozen=True)
class TemplateRules:
    """Tree depth, minimum line-to-template similarity, and thresholds for recurring templates.

    A template is recurring if it appears in at least ``min_documents`` documents. One with at least
    ``long_words`` tokens and no variable fields is unlikely to repeat by chance, so two documents
    are enough; ``None`` disables this lower threshold. A leaf with more than ``task_tokens`` tokens,
    or more than one task's share of the total, is counted across the cluster with the same result.
    """

    leading_tokens: int = 4
    min_similarity_percent: int = 66
    min_documents: int = 5
    keep_first: bool = True
    long_words: int | None = 8
    task_tokens: int = 1 << 19


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove lines that match a recurring template; see ``extract_line_templates``.

    With ``keep_first``, the document with the lowest ID keeps these lines, so heavily duplicated
    text is not removed from the corpus entirely. Adds or replaces ``clean_text`` and
    ``n_dropped_lines``. Lines of any length are eligible, but lines without tokens are always kept,
    so null and empty texts are unchanged. Templates that repeat only within one document or its
    duplicate rows are also kept. Empty input produces empty output.
    """

    def find_lines_to_drop() -> DataFrame:
        occurrences = materialize_and_clean_up(
            docs.sparkSession,
            lambda: _template_occurrences(extract_line_templates(docs, rules), rules),
        )
        template_key = ["template_id", "needed"]
        by_template = (
            occurrences.select(*template_key, *DOC_KEY).distinct().groupBy(template_key)
        )
        doc_counts = by_template.agg(
            F.count("*").alias("documents"), F.min(document_sort_key()).alias("first")
        )
        lines_to_drop = occurrences.join(
            stored(doc_counts.filter("documents >= needed")), template_key
        )
        if rules.keep_first:
            lines_to_drop = lines_to_drop.filter(document_sort_key() != F.col("first"))
        return lines_to_drop.groupBy(*DOC_KEY).agg(
            F.collect_set("line_no").alias("places")
        )

    return join_results(
        docs, materialize_and_clean_up(docs.sparkSession, find_lines_to_drop), _results
    )


def extract_line_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the document key, ``line_no`` and template IDs for each non-blank line.

    ``template_id`` is the ``xxhash64`` of the most general template, e.g. ``Posted by <*> on <*>``.
    ``verbatim_id`` is the hash of the unmasked line, and is null unless the line is long. Tokens
    are split on whitespace; in scripts written without spaces, each character is a token.
    """
    numbered_lines = F.posexplode(_lines()).alias("line_no", "line")
    line_shapes = _with_shape(
        select_key_and_text(docs).select(*DOC_KEY, numbered_lines)
    )
    leading_tokens = F.split(F.substring_index("shape", " ", rules.leading_tokens), " ")
    parsed = line_shapes.select(
        "*", evaluate_once(size=word_count(F.col("shape")), leading=leading_tokens)
    )
    is_long = F.col("size") >= F.lit(rules.long_words).cast("int")
    lines = stored(
        parsed.filter(F.col("shape") != "").select(
            *_LINE_KEY,
            F.xxhash64("shape").alias("shape_id"),
            F.when(is_long, F.xxhash64("verbatim")).alias("verbatim_id"),
            "size",
            *[
                F.xxhash64(F.get("leading", level)).alias(name)
                for level, name in enumerate(_level_columns(rules))
            ],
        )
    )
    shape_templates = materialize_and_clean_up(
        docs.sparkSession, lambda: _generalize_shapes(docs, lines, rules)
    )
    template_id = F.coalesce("template_id", "shape_id").alias("template_id")
    return lines.join(shape_templates, "shape_id", "left").select(
        *_LINE_KEY, template_id, "verbatim_id"
    )


def _template_occurrences(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return one row per line and template, with its document count threshold in ``needed``."""
    general_id = F.col("template_id")
    verbatim_id = F.col("verbatim_id")
    templates = F.array(
        record(
            template_id=F.nullif(general_id, verbatim_id),
            needed=F.lit(rules.min_documents),
        ),
        record(template_id=verbatim_id, needed=F.lit(min(rules.min_documents, 2))),
    )
    return lines.select(*_LINE_KEY, F.inline(templates)).dropna(subset="template_id")


def _lines() -> Column:
    return F.split("text", "\n")


def _level_columns(rules: TemplateRules) -> list[str]:
    return [f"token_{level}" for level in range(rules.leading_tokens)]


def _with_shape(lines: DataFrame) -> DataFrame:
    """Add the whitespace-normalized line as ``verbatim`` and its masked form as ``shape``.

    The shape falls back to ``verbatim`` if masking would leave no letters.
    """
    line = F.col("line")
    verbatim = F.col("verbatim")
    is_plain = F.col("is_plain")
    normalized = normalize_whitespace(
        F.regexp_replace(line, UNSPACED_CHARACTER, " $0 ")
    )
    masked = F.regexp_replace(verbatim, _VARIABLE_TOKEN, WILDCARD)
    shape = F.when(~is_plain & masked.rlike(r"\p{L}"), masked).otherwise(verbatim)
    return (
        lines.select(
            "*",
            evaluate_once(
                is_plain=~line.rlike(_SPECIAL_CHAR_PATTERN) & ~line.contains("  ")
            ),
        )
        .select(
            "*",
            evaluate_once(
                verbatim=F.when(is_plain, F.trim(line)).otherwise(normalized)
            ),
        )
        .select("*", evaluate_once(shape=shape))
    )


def _find_frequent_nodes(
    paths: DataFrame, node: Column, rules: TemplateRules
) -> DataFrame:
    """Return the nodes whose shapes could form a recurring template, with their total ``tokens``."""
    is_common = (F.count("*") > 1) & (F.sum("documents") >= rules.min_documents)
    nodes = paths.groupBy(node).agg(
        is_common.alias("is_common"), F.sum("size").alias("tokens")
    )
    return nodes.filter("is_common").drop("is_common")


def _assign_shapes_to_leaves(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Assign distinct shapes to leaves and return one example line per shape in a frequent leaf.

    A template must keep most of its tokens, so paths with wildcards at over half the levels are
    pruned.
    """
    shape_aggs = [
        F.first(name).alias(name)
        for name in ["line_no", "size", *_level_columns(rules)]
    ]
    doc_key_aggs = [F.first(name).alias(name) for name in DOC_KEY]
    by_document = lines.groupBy("shape_id", *DOC_KEY).agg(*shape_aggs)
    shapes = by_document.groupBy("shape_id").agg(
        F.count("*").alias("documents"), *doc_key_aggs, *shape_aggs
    )
    paths = shapes.drop("shape_id").withColumns(
        {"node": F.xxhash64("size"), "wildcards": F.lit(0)}
    )
    for token_col in _level_columns(rules):
        paths = stored(
            paths.withColumn("child", F.xxhash64("node", token_col)).drop(token_col)
        )
        # Materialize both sides so Spark can split a skewed join when one child holds most shapes.
        children = stored(_find_frequent_nodes(paths, F.col("child"), rules))
        is_rare = F.col("tokens").isNull()
        node = F.when(is_rare, F.xxhash64("node")).otherwise(F.col("child"))
        paths = (
            paths.join(children, "child", "left")
            .withColumns(
                {"node": node, "wildcards": F.col("wildcards") + is_rare.cast("int")}
            )
            .filter(2 * F.col("wildcards") <= rules.leading_tokens)
            .drop("child", "tokens")
        )
    paths = stored(paths.withColumnRenamed("node", "leaf"))
    leaves = stored(_find_frequent_nodes(paths, F.col("leaf"), rules))
    return paths.join(leaves, "leaf").select(*_LINE_KEY, "leaf", "tokens")


def _generalize_shapes(
    docs: DataFrame, lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Assign a template ID to each shape that is similar to others in its leaf.

    A token's support is the number of shapes in the leaf that have it at the same position. The
    highest-support tokens, as many as the similarity threshold requires, are fixed. Any token with
    at most half the minimum support of the fixed tokens becomes a variable field.
    """
    leaf_shapes = _with_shape_text(
        docs,
        materialize_and_clean_up(
            docs.sparkSession, lambda: _assign_shapes_to_leaves(lines, rules)
        ),
    )
    leaf_shapes, token_counts = materialize_with_metrics(
        leaf_shapes, all=F.sum(word_count(F.col("shape"))), largest=F.max("tokens")
    )
    tokens_per_partition = (token_counts["all"] or 0) // shuffle_partitions(
        docs.sparkSession
    )
    max_leaf_tokens = min(
        max(tokens_per_partition, _SMALL_TOKEN_COUNT), rules.task_tokens
    )
    is_skewed = F.col("tokens") > max_leaf_tokens
    shape_supports = _compute_supports_in_tasks(
        leaf_shapes.filter(~is_skewed), token_counts["all"] or 0, rules
    )
    if (token_counts["largest"] or 0) > max_leaf_tokens:
        shape_supports = shape_supports.union(
            _compute_supports_distributed(leaf_shapes.filter(is_skewed))
        )

    def mask_variable_token(token: Column, support: Column) -> Column:
        return F.when(2 * support > F.col("weakest"), token).otherwise(WILDCARD)

    n_fixed_tokens = F.ceil(
        F.size("supports") * rules.min_similarity_percent / 100
    ).cast("int")
    min_fixed_support = F.get(
        F.sort_array("supports", asc=False), F.greatest(n_fixed_tokens - 1, F.lit(0))
    )
    template = F.array_join(
        F.zip_with(F.split("shape", " "), "supports", mask_variable_token), " "
    )
    return shape_supports.select("*", evaluate_once(weakest=min_fixed_support)).select(
        F.xxhash64("shape").alias("shape_id"), F.xxhash64(template).alias("template_id")
    )


def _with_shape_text(docs: DataFrame, leaf_lines: DataFrame) -> DataFrame:
    """Join each line in ``leaf_lines`` back to its document to recover the ``shape`` text."""
    line_refs = F.collect_list(F.struct("line_no", "leaf", "tokens")).alias("wanted")
    refs_by_doc = leaf_lines.groupBy(*DOC_KEY).agg(line_refs)
    joined = join_results(
        select_key_and_text(docs),
        refs_by_doc,
        lambda found: {"wanted": found["wanted"]},
    )
    doc_lines = joined.dropna(subset="wanted").select(
        "wanted", evaluate_once(lines=_lines())
    )
    refs_with_text = F.transform(
        "wanted", lambda ref: ref.withField("line", F.col("lines")[ref["line_no"]])
    )
    return (
        _with_shape(doc_lines.select(F.inline(refs_with_text)))
        .select("leaf", "tokens", "shape")
        .distinct()
    )


def _compute_supports_in_tasks(
    leaf_shapes: DataFrame, total_tokens: int, rules: TemplateRules
) -> DataFrame:
    """Compute ``supports`` for the shapes that share enough tokens to have a variable field."""

    def compute_block_supports(block: pa.Table) -> pa.Table:
        block = block.sort_by("leaf")
        tokens = pc.split_pattern(block["shape"].combine_chunks(), " ")
        lengths = tokens.value_lengths().to_numpy()
        encoded_tokens = tokens.flatten().dictionary_encode()
        # Assign an index to each (leaf, position) pair; all shapes in a leaf have the same length.
        ends = np.cumsum(lengths * is_run_start(block["leaf"].to_numpy()))
        token_keys = (
            expand_ranges(ends - lengths, ends)[1] << 32
            | encoded_tokens.indices.to_numpy()
        )
        _, key_indices, counts = np.unique(
            token_keys, return_inverse=True, return_counts=True
        )
        supports = counts[key_indices]
        offsets = lengths_to_offsets(lengths)
        shared_counts = np.diff(lengths_to_offsets(supports > 1)[offsets])
        columns = {
            "shape": block["shape"],
            "supports": pa.ListArray.from_arrays(offsets, supports),
        }
        is_similar = 100 * shared_counts >= rules.min_similarity_percent * np.diff(
            offsets
        )
        return pa.table(columns).filter(is_similar)

    n_blocks = max(
        4 * shuffle_partitions(leaf_shapes.sparkSession),
        total_tokens // rules.task_tokens,
    )
    bucketed = leaf_shapes.select(
        F.pmod("leaf", F.lit(n_blocks)).alias("block"), "leaf", "shape"
    )
    return bucketed.groupBy("block").applyInArrow(
        compute_block_supports, "shape string, supports array<long>"
    )


def _compute_supports_distributed(leaf_shapes: DataFrame) -> DataFrame:
    shapes = leaf_shapes.withColumn("shape_id", F.xxhash64("shape"))
    tokens = shapes.select(
        "*", F.posexplode(F.split("shape", " ")).alias("at", "token")
    )
    token_keys = tokens.select(
        "shape_id", "at", F.xxhash64("leaf", "at", "token").alias("field")
    )
    token_supports = token_keys.join(
        stored(token_keys.groupBy("field").count()), "field"
    )
    supports = F.sort_array(F.collect_list(F.struct("at", "count")))["count"].alias(
        "supports"
    )
    by_shape = token_supports.groupBy("shape_id").agg(supports)
    return shapes.join(by_shape, "shape_id").select("shape", "supports")


def _results(found: Column) -> dict[str, Column]:
    clean_text = F.array_join(remove_at_indices(_lines(), found["places"]), "\n")
    return {
        "clean_text": F.when(found.isNull(), F.col("text")).otherwise(clean_text),
        "n_dropped_lines": F.coalesce(F.array_size(found["places"]), F.lit(0)).cast(
            "long"
        ),
    }
