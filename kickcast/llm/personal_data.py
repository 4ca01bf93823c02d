"""Detect and redact personal data (PII) by anchor expansion.

One Aho-Corasick automaton finds the anchors of all PII kinds in a single pass: at-signs, digits,
URL scheme markers, and keywords such as ``password``. Only the text around an anchor is then parsed;
see ``anchor_parsers``. Each text is processed in its input partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.llm.anchor_parsers import PII_KINDS
from kickcast.llm.documents import with_results
from kickcast.llm.words import slice_udf, struct_array

Span = tuple[str, int, int]

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def find_personal_data(
    docs: DataFrame, kinds: Collection[str] = tuple(PII_KINDS)
) -> DataFrame:
    """Add or replace ``spans``: the ``kind``, ``start`` and ``end`` of each PII match in the text.

    Offsets are zero-based code point indices, and the end is exclusive. Spans are sorted by start,
    then by kind in ``PII_KINDS`` order. Spans of different kinds may overlap, such as a URL and an
    email address inside it. A null or empty text has no spans, texts are scanned in full regardless
    of length, and duplicate rows get identical results. Empty input produces empty output.
    """

    def make_scanner() -> Callable[[pa.Array], pa.Array]:
        scanner = PiiScanner(kinds)
        return lambda texts: pa.array(scanner.scan(texts), pa.list_(_SPAN_TYPE))

    return docs.withColumn(
        "spans", slice_udf(make_scanner, _SPANS_SCHEMA)(_validated_text(kinds))
    )


def redact_personal_data(
    docs: DataFrame, kinds: Collection[str] = tuple(PII_KINDS)
) -> DataFrame:
    """Add ``spans`` as in ``find_personal_data``, and the redacted text as ``clean_text``.

    Each span is replaced with a placeholder such as ``<email>``. Overlapping spans are merged and
    use the first span's placeholder. A null text stays null.
    """

    def make_redactor() -> Callable[[pa.Array], pa.Array]:
        scanner = PiiScanner(kinds)

        def redact(texts: pa.Array) -> pa.Array:
            matches = scanner.scan(texts)
            # Return null for texts without matches to avoid sending them back to the JVM.
            redacted = [
                _redact_spans(text.as_py(), s) if s else None
                for text, s in zip(texts, matches)
            ]
            spans = pa.array(matches, pa.list_(_SPAN_TYPE))
            redacted = pa.array(redacted, pa.string())
            return struct_array(spans=spans, changed=redacted)

        return redact

    def to_columns(result: Column) -> dict[str, Column]:
        return {
            "spans": result["spans"],
            "clean_text": F.coalesce(result["changed"], "text"),
        }

    redact_udf = slice_udf(make_redactor, f"spans {_SPANS_SCHEMA}, changed string")
    return with_results(docs, redact_udf(_validated_text(kinds)), to_columns)


class PiiScanner:
    """Finds the anchors of the given PII kinds and dispatches each match to its parsers."""

    def __init__(self, kinds: Collection[str]):
        self._kinds = [kind for kind in PII_KINDS if kind in kinds]
        parsers_by_anchor = defaultdict(list)
        for kind_index, kind in enumerate(self._kinds):
            for anchor in PII_KINDS[kind].anchors:
                parsers_by_anchor[anchor].append((kind_index, PII_KINDS[kind].parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        texts = texts.fill_null("")
        # Lowercase only ASCII letters to preserve character offsets.
        return list(
            map(self._spans, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
        )

    def _spans(self, text: str, lowercase_text: str) -> list[Span]:
        cursors, matches = [0] * len(self._kinds), []
        for last_index, (length, parsers) in self._automaton.iter(lowercase_text):
            anchor_start = last_index + 1 - length
            for kind_index, parse in parsers:
                if anchor_start >= cursors[kind_index]:
                    start, cursors[kind_index], is_valid = parse(
                        text, anchor_start, last_index + 1, cursors[kind_index]
                    )
                    if is_valid:
                        matches.append((start, kind_index, cursors[kind_index]))
        return [
            (self._kinds[kind_index], start, end)
            for start, kind_index, end in sorted(matches)
        ]


def _validated_text(kinds: Collection[str]) -> Column:
    if not kinds or not set(kinds) <= PII_KINDS.keys():
        raise ValueError(
            f"Choose one or more of the kinds {list(PII_KINDS)}, not {list(kinds)}."
        )
    return F.make_valid_utf8("text")


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
