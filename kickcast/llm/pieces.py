"""SentencePiece encoding and decoding, with large documents encoded in parallel across tasks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import evaluate_once, record
from kickcast.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    stored,
    with_results,
)
from kickcast.llm.piece_lattice import (
    SPACE_MARK,
    Chunk,
    PieceModel,
    boundary_states,
    concat_word_piece_ids,
    split_fragments,
)
from kickcast.llm.vocabularies import broadcast_vocabulary
from kickcast.llm.words import (
    WordCache,
    batch_udf,
    lengths_to_offsets,
    slice_udf,
    struct_array,
)
from kickcast.parallelism import shuffle_partitions

CHUNK_CHARS = 1 << 15

_CACHE_BYTES = 16 << 20
_IDS_TYPE = pa.list_(pa.int32())


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    decode_into: str | None = None,
) -> DataFrame:
    """Add or replace ``piece_ids`` with exactly the ids the model produces for each full text.

    Texts longer than ``chunk_chars`` are split into fixed-size chunks, ignoring word boundaries.
    Each chunk yields a transfer matrix, a max-plus scan over the matrices finds the piece at every
    chunk boundary, and each chunk then backtraces its part of the path; see ``piece_lattice``.
    Texts that fit in one chunk are encoded directly, without a shuffle.

    ``decode_into`` optionally names a column for the decoded ids, as ``decode_pieces`` would return
    them. Decoding in the same UDF as encoding avoids a second Python worker per task.

    A null text produces null and an empty text produces no ids. No BOS or EOS id is added, and
    strings that look like control pieces are treated as plain text. Duplicate rows and rows without
    an id are encoded normally. Empty input produces empty output.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, model_path)
    context_chars = PieceModel(vocabulary.value).longest
    if chunk_chars < context_chars:
        raise ValueError(
            f"A chunk must hold the longest piece, which has {context_chars} characters."
        )

    # Check the byte length first: it is cheap and short-circuits the character count for most texts.
    is_large = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    large_docs = docs.filter(is_large)
    small_docs = docs.filter(~is_large | F.col("text").isNull())
    large_doc_pieces = _encode_by_scan(
        _split_into_chunks(large_docs, chunk_chars, context_chars), vocabulary
    )
    large_docs = join_results(
        large_docs, large_doc_pieces, lambda result: {"piece_ids": result["ids"]}
    )
    if decode_into:
        large_docs = decode_pieces(large_docs, model_path, decode_into)
    return _encode_whole(small_docs, vocabulary, decode_into).union(large_docs)


def decode_pieces(
    encoded: DataFrame, model_path: str, output_column: str = "decoded_text"
) -> DataFrame:
    """Add or replace ``output_column`` with the text decoded from ``piece_ids``, without a shuffle.

    This inverts ``encode_pieces``, except that a ``▁`` in the text is decoded as a space, as
    in SentencePiece itself. Null input produces null. Control pieces decode to an empty string, null
    or unknown ids decode to the model's unknown-token placeholder, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = broadcast_vocabulary(encoded.sparkSession, model_path)
    decode_udf = slice_udf(
        lambda: _make_decoder(PieceModel(vocabulary.value)), "binary"
    )
    return encoded.withColumn(output_column, _decode_utf8(decode_udf("piece_ids")))


def _text_to_fragment() -> Column:
    normalized_text = F.replace(
        F.make_valid_utf8("text"), F.lit(SPACE_MARK), F.lit(" ")
    )
    return F.when(F.col("text") != "", F.concat(F.lit(" "), normalized_text))


def _encode_whole(
    docs: DataFrame, vocabulary: Broadcast, decode_into: str | None
) -> DataFrame:
    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        model = PieceModel(vocabulary.value)
        decode = (
            _make_decoder(model)
            if decode_into
            else lambda ids: pa.nulls(len(ids), pa.binary())
        )
        encode_words = WordCache(model.encode_words, _CACHE_BYTES)

        def encode(fragments: pa.Array) -> pa.Array:
            words = split_fragments(fragments)
            ids = concat_word_piece_ids(words, encode_words(words.vocabulary))
            return struct_array(ids=ids, spelled=decode(ids))

        return encode

    def to_columns(encoded: Column) -> dict[str, Column]:
        columns = {"piece_ids": encoded["ids"]}
        if decode_into:
            columns[decode_into] = _decode_utf8(encoded["spelled"])
        return {
            name: F.when(F.col("text").isNotNull(), value)
            for name, value in columns.items()
        }

    encode_udf = slice_udf(make_encoder, "ids array<int>, spelled binary")
    return with_results(docs, encode_udf(_text_to_fragment()), to_columns)


def _decode_utf8(utf8_bytes: Column) -> Column:
    return F.make_valid_utf8(utf8_bytes.cast("string"))


def _split_into_chunks(
    docs: DataFrame, chunk_chars: int, context_chars: int
) -> DataFrame:
    """Split documents into chunks with ``context_chars`` of overlap per side, and repartition them."""

    def add_context(part: Column, index: Column) -> Column:
        left_context = F.coalesce(
            F.right(F.get("parts", index - 1), F.lit(context_chars)), F.lit("")
        )
        right_context = F.coalesce(
            F.left(F.get("parts", index + 1), F.lit(context_chars)), F.lit("")
        )
        start = F.length(left_context)
        return record(
            text=F.concat(left_context, part, right_context),
            start=start,
            end=start + F.length(part),
        )

    parts = F.regexp_extract_all(
        _text_to_fragment(), F.lit(rf"(?s).{{1,{chunk_chars}}}+"), 0
    )
    split_docs = select_key_and_text(docs).select(
        F.struct(*DOC_KEY).alias("document"), evaluate_once(parts=parts)
    )
    chunks = F.posexplode(F.transform("parts", add_context)).alias("chunk_no", "chunk")
    num_partitions = shuffle_partitions(docs.sparkSession)
    partitioned_chunks = split_docs.select("document", chunks).repartition(
        num_partitions, "document", "chunk_no"
    )
    return stored(partitioned_chunks.distinct())


def _encode_by_scan(chunks: DataFrame, vocabulary: Broadcast) -> DataFrame:
    def collect_in_chunk_order(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("chunk_no", column)))[column]

    matrix = _model_udf(vocabulary, _transfer_matrices, "array<array<double>>")("chunk")
    matrices = chunks.select("document", "chunk_no", matrix.alias("matrix"))
    # Only a document's small transfer matrices are shuffled to a single task, never its text.
    doc_matrices = matrices.groupBy("document").agg(
        collect_in_chunk_order("matrix").alias("matrices")
    )
    state_pairs = batch_udf(lambda: _chunk_boundary_states, "array<array<int>>")(
        "matrices"
    )
    states = doc_matrices.select("document", state_pairs.alias("ends"))
    states = states.select("document", F.posexplode("ends").alias("chunk_no", "states"))

    chunk = F.col("chunk").withField("states", F.col("states"))
    ids = _model_udf(vocabulary, _backtrace, "array<int>")(chunk)
    chunks_with_states = chunks.join(stored(states), ["document", "chunk_no"])
    encoded_chunks = chunks_with_states.select("document", "chunk_no", ids.alias("ids"))
    encoded_docs = encoded_chunks.groupBy("document").agg(
        F.flatten(collect_in_chunk_order("ids")).alias("ids")
    )
    return stored(encoded_docs.select("document.*", "ids"))


def _model_udf(
    vocabulary: Broadcast,
    batch_fn: Callable[[PieceModel, WordCache, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[Column | str], Column]:
    def bind_model() -> Callable[[pa.Array], pa.Array]:
        model = PieceModel(vocabulary.value)
        return partial(batch_fn, model, WordCache(model.trace_words, _CACHE_BYTES))

    return slice_udf(bind_model, result_type)


def _transfer_matrices(model: PieceModel, trace: WordCache, rows: pa.Array) -> pa.Array:
    chunks = [Chunk.of(model, **row) for row in rows.to_pylist()]
    words = split_fragments(pa.array([chunk.words for chunk in chunks]))
    scores = trace(words.vocabulary).field("score").to_numpy()[words.ids]
    matrices = map(
        Chunk.transfer_matrix, chunks, np.bincount(words.owners(), scores, len(chunks))
    )
    return pa.array(matrices, pa.list_(pa.list_(pa.float64())))


def _chunk_boundary_states(documents: pa.Array) -> pa.Array:
    """Return the start and end state of every chunk, given each document's transfer matrices."""
    states = (
        boundary_states([np.array(m) for m in matrices.as_py()])
        for matrices in documents
    )
    return pa.array(
        (list(zip(doc_states, doc_states[1:])) for doc_states in states),
        pa.list_(_IDS_TYPE),
    )


def _backtrace(model: PieceModel, trace: WordCache, decided: pa.Array) -> pa.Array:
    rows, encoded_chunks = decided.to_pylist(), []
    chunks = [Chunk.of(model, row["text"], row["start"], row["end"]) for row in rows]
    words = split_fragments(pa.array([chunk.words for chunk in chunks]))
    interior_ids_by_chunk = concat_word_piece_ids(
        words, trace(words.vocabulary).field("ids")
    )
    for chunk, row, interior_ids in zip(chunks, rows, interior_ids_by_chunk):
        prefix_ids, suffix_ids = chunk.backtrace(*row["states"])
        encoded_chunks.append(
            np.r_[prefix_ids, interior_ids.values.to_numpy(), suffix_ids].astype(
                np.int32
            )
        )
    return pa.array(encoded_chunks, _IDS_TYPE)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    # The first non-empty piece must drop the leading space added during encoding, so the lookup
    # table has a second entry for each id to use in that position.
    vocab_size = len(model.spellings)
    first_piece_bytes = list(model.spellings)
    for piece, piece_id in model.pieces.items():
        first_piece_bytes[piece_id] = piece.removeprefix(" ").encode()
    bytes_by_id = pa.array(model.spellings + first_piece_bytes, pa.binary())
    is_nonempty = np.array([bool(piece_bytes) for piece_bytes in model.spellings])

    def decode(rows: pa.Array) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, model.library.unk_id())
        offsets = lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())
        nonempty_positions = np.append(np.flatnonzero(is_nonempty[ids]), len(ids))
        first_positions = nonempty_positions[
            np.searchsorted(nonempty_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        decoded_pieces = pa.ListArray.from_arrays(
            offsets, bytes_by_id.take(ids), mask=rows.is_null()
        )
        return pc.binary_join(decoded_pieces, b"")

    return decode
