"""Chat template for serializing conversations to text and parsing them back.

Each turn is ``<turn>role<text>message</turn>`` followed by a newline. Roles and messages are
escaped by doubling backslashes and inserting one after the ``<`` of any marker, so a message cannot
inject a turn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.functions.columns import record

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"


def turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), escape_markers(role), F.lit(TEXT_START))


def escape_markers(text: Column) -> Column:
    """Escape template markers and backslashes, treating null as an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"\\|<(?=/?turn>|text>)", r"$0\\"
    )


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into one ``role`` and ``text`` struct per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, TEXT_START, 1), F.lit(len(TURN_START) + 1)
        )
        text = F.substring_index(turn, TEXT_START, -1)
        return record(role=unescape_markers(role), text=unescape_markers(text))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)
