"""Rule-based quality filtering: remove non-prose lines, then check how much text was removed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import any_of, record
from kickcast.llm.documents import with_results
from kickcast.llm.words import (
    NON_SPACE,
    Words,
    batch_udf,
    by_slice,
    split_words,
    struct_array,
)

LINE_FAULTS = ("navigation", "boilerplate", "punctuation")

# Lowercase phrases found in consent banners, legal footers and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?:…。！？؟।]["'”’»)\]]*(?: |\z)"""
_MENU_SEPARATORS = (" | ", " » ", " › ", " > ", " · ", " • ")
_SYMBOLS = "[#*$%&|<>]"
_NOISY_PUNCTUATION = "[#*$%&|<>!^~=]"
_WORD_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_repeat_words long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level rules, the fraction of text removed, and document-level rules."""

    min_menu_separators: int = 2
    max_menu_item_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    max_loud_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that fail the rules and flag which documents to keep, without a shuffle.

    Blank lines are always kept. Other lines are classified by the first rule they violate:

    - navigation: a list of short items delimited by separators such as ``|`` or ``»``;
    - boilerplate: a short line that contains a boilerplate phrase;
    - punctuation: no sentence ending in the last quarter, or too many symbols such as ``#`` and
      ``!``. This keeps paragraphs where only the last sentence is truncated.

    Adds ``clean_text``, ``n_<rule>_lines`` and ``lost_share`` (the fraction of line characters
    removed). Also adds metrics on the original text: ``n_words`` (split on ASCII whitespace),
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and
    ``n_repeat_words`` (words in trigrams that occur more than once). ``base_failed`` flags texts
    with too few words or too many repeated words. ``kept`` is true for the rest, unless their
    ``lost_share`` exceeds the threshold.

    Null and empty texts get zero for every metric and are not kept. Each row is evaluated in full
    and independently, regardless of its id. Output columns replace existing columns of the same
    name. Empty input returns no rows.
    """
    count_words = batch_udf(
        lambda: partial(by_slice, _compute_word_counts), _WORD_COUNTS_SCHEMA
    )
    metrics_df = with_results(
        docs, count_words("text"), partial(_base_rule_columns, rules)
    )
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    judged = F.transform(
        lines, lambda line: record(line=line, fault=line_fault(line, rules))
    )
    # Use a generator so the line rules are evaluated once, however many output columns use them.
    return with_results(
        metrics_df, F.explode(F.array(judged)), partial(_line_rule_columns, rules)
    )


def line_fault(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule the line violates, or null if it passes."""
    length = F.length(line)
    trimmed = F.rtrim(line, F.lit(" \t\r\x0b\x0c"))

    def is_menu(separator: str) -> Column:
        n_separators = (length - F.length(F.replace(line, F.lit(separator)))) / len(
            separator
        )
        has_short_items = length <= (n_separators + 1) * rules.max_menu_item_chars
        has_separator = line.contains(separator.strip())
        return (
            has_separator
            & (n_separators >= rules.min_menu_separators)
            & has_short_items
        )

    def has_boilerplate(lowered: Column) -> Column:
        return any_of([F.lit(False), *map(lowered.contains, rules.boilerplate_phrases)])

    def has_sentence_end(suffix_length: Column) -> Column:
        return F.right(trimmed, suffix_length.cast("int")).rlike(_SENTENCE_END)

    # Check the last few characters first so that most lines skip the longer search.
    is_terminated = has_sentence_end(F.lit(4)) | has_sentence_end(length / 4)
    is_short = length <= rules.max_boilerplate_chars
    # Allow one extra symbol so that a short exclamation passes.
    is_noisy = (
        F.regexp_count(line, F.lit(_NOISY_PUNCTUATION))
        > 1 + rules.max_loud_share * length
    )
    return (
        F.when(trimmed == "", None)
        .when(any_of(map(is_menu, _MENU_SEPARATORS)), "navigation")
        .when(
            is_short & F.exists(F.array(F.lower(line)), has_boilerplate), "boilerplate"
        )
        .when(~is_terminated | is_noisy, "punctuation")
    )


def _base_rule_columns(rules: QualityRules, counts: Column) -> dict[str, Column]:
    metrics = {name: counts[name] for name in ("n_words", "word_chars", "n_symbols")}
    n_words = counts["n_words"]
    n_repeated = counts["n_repeat_words"]
    failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    return {**metrics, "n_repeat_words": n_repeated, "base_failed": failed}


def _line_rule_columns(rules: QualityRules, judged: Column) -> dict[str, Column]:
    def count_violations(rule: str) -> Column:
        return F.size(F.filter(judged["fault"], lambda fault: fault == rule)).cast(
            "long"
        )

    valid_lines = F.filter(judged, lambda line: line["fault"].isNull())["line"]
    before, after = (
        F.length(F.array_join(lines, "")) for lines in (judged["line"], valid_lines)
    )
    lost_share = F.coalesce(F.try_divide(before - after, before), F.lit(0.0))
    non_blank = F.filter(judged["line"], lambda line: line.rlike(r"\S"))
    return {
        "n_dup_lines": (F.size(non_blank) - F.size(F.array_distinct(non_blank))).cast(
            "long"
        ),
        **{f"n_{fault}_lines": count_violations(fault) for fault in LINE_FAULTS},
        "lost_share": lost_share,
        "kept": ~F.col("base_failed") & (lost_share <= rules.max_lost_share),
        "clean_text": F.when(
            F.col("text").isNotNull(), F.array_join(valid_lines, "\n")
        ),
    }


def _compute_word_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_SPACE)
    vocabulary = words.vocabulary.view(pa.large_string())
    lengths = pc.utf8_length(vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(vocabulary, _SYMBOLS).to_numpy()
    return struct_array(
        n_words=words.counts(),
        word_chars=words.totals(lengths[words.ids]),
        n_symbols=words.totals(symbol_counts[words.ids]),
        n_repeat_words=words.totals(_is_in_repeated_window(words)),
    )


def _is_in_repeated_window(words: Words, ngram_size: int = 3) -> np.ndarray:
    starts = np.flatnonzero(words.places() >= ngram_size - 1) - (ngram_size - 1)
    # Dictionary-encode each text's n-grams one word at a time, dropping those that occur only once.
    ngram_ids = words.owners()[starts]
    for offset in range(ngram_size):
        keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary)
            + words.ids[starts + offset]
        )
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        mask[starts + offset] = True
    return mask
