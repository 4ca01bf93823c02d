"""Digests of whole conversations, for comparison and deduplication."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_BATCH_ROWS = 10_000


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute a ``sha256`` per ``conv_id`` over its ``role:text`` lines, ordered by ``position``.

    Hashing is sequential, so each conversation is processed by a single task. Its lines are
    streamed rather than collected in memory. A null role or text is treated as empty.
    """
    line = F.concat_ws(":", *[F.coalesce(name, F.lit("")) for name in ("role", "text")])
    lines = turns.select("conv_id", line.cast("binary").alias("line"), "position")
    schema = lines.select("conv_id", F.lit("").alias("sha256")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {
                "conv_id": conv_id,
                "sha256": _hash_lines(map(itemgetter("line"), conv_rows)),
            }
            for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_lines = lines.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_lines.mapInArrow(hash_partition, schema)


def _hash_lines(lines: Iterator[bytes]) -> str:
    hasher = hashlib.sha256(next(lines))
    for line in lines:
        hasher.update(b"\n" + line)
    return hasher.hexdigest()
