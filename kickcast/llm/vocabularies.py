"""Locate tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

# Tokenizer files used by the named queries.
BYTE_BPE = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, file_name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a local tokenizer file, so executors do not need it on disk."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes.")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
