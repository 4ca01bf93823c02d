from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kickcast.llm.perfect_hash import UNKNOWN, PerfectHash, build_shard
from kickcast.llm.queries import tokenizer_alignment
from kickcast.llm.tables import read_table
from kickcast.llm.token_alignment import (
    TableLimits,
    TokenizerPair,
    align_tokens,
    count_links,
    explode_link_counts,
    parse_groups,
)
from kickcast.llm.vocabularies import BYTE_BPE, PIECE_MODEL, vocabulary_path
from kickcast.llm.words import WordCache
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    results,
)

METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class ReferenceAligner:
    """Reference implementation that aligns full texts token by token using the tokenizer libraries."""

    def __init__(self, files: TokenizerPair):
        self.a = Tokenizer.from_file(files.byte_bpe_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=files.piece_model_path)

    def tokens(self, text: str | None) -> tuple[list, list]:
        """Return each tokenizer's tokens as (id, start, end) tuples with byte offsets."""
        b_ids = self.b.encode(text or "")
        b_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if self.b.is_byte(n)
                else piece.replace("▁", " ").encode()
            )
            for n, piece in zip(b_ids, map(self.b.id_to_piece, b_ids))
        ]
        if b"".join(b_bytes) != f" {text}".encode():
            return [], []
        a_encoding = self.a.encode(f" {text}", add_special_tokens=False)
        boundaries = (
            list(accumulate(map(len, parts), initial=0))
            for parts in (a_encoding.tokens, b_bytes)
        )
        return tuple(
            list(zip(ids, offsets, offsets[1:]))
            for ids, offsets in zip((a_encoding.ids, b_ids), boundaries)
        )

    def links(self, text: str | None) -> list[tuple[int, int]]:
        tokens_by_byte = (
            [t for t in tokens for _ in range(t[1], t[2])]
            for tokens in self.tokens(text)
        )
        return [(a[0], b[0]) for a, b in set(zip(*tokens_by_byte))]

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        token_lists = self.tokens(text)
        shared_ends = {token[2] for token in token_lists[0]} & {
            token[2] for token in token_lists[1]
        }
        grouped = [[]], [[]]
        for tokens, groups in zip(token_lists, grouped):
            for token_id, _, end in tokens:
                groups[-1].append(token_id)
                groups += [[]] * (end in shared_ends)
        return list(zip(*grouped))[:-1]

    def counts(self, texts) -> Counter:
        return Counter(link for text in texts for link in self.links(text))

    def rows(self, texts, counts: Counter) -> list[dict]:
        max_counts = defaultdict(int)
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)

        def build_row(text: str | None) -> dict:
            links = self.links(text)
            groups = self.groups(text)
            n_best = sum(counts[link] == max_counts[link[1]] > 0 for link in links)
            sizes = map(len, (*self.tokens(text), groups, links))
            serialized = ";".join(
                "|".join(",".join(map(str, ids)) for ids in g) for g in groups
            )
            values = [*sizes, n_best, sum(counts[link] for link in links), serialized]
            return dict(zip([*METRIC_COLUMNS, "groups"], values))

        return list(map(build_row, texts))


@pytest.fixture(scope="module")
def files() -> TokenizerPair:
    return TokenizerPair(vocabulary_path(BYTE_BPE), vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def plain(files) -> ReferenceAligner:
    return ReferenceAligner(files)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 50_000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(size):
    rng = np.random.default_rng(size)
    keys = np.unique(
        rng.integers(0, 50_000, 2 * size) << 32 | rng.integers(0, 300, 2 * size)
    )
    known_keys = keys[::2]
    unknown_keys = np.append(keys[1::2], 301)
    shards = [build_shard(known_keys[known_keys % 4 == shard]) for shard in range(4)]
    sizes = np.array([len(pilots) for pilots, _ in shards])
    hash_table = PerfectHash(sizes, *map(np.concatenate, zip(*shards)))
    assert sorted(hash_table.slots(known_keys)) == list(range(len(known_keys)))
    assert (hash_table.slots(unknown_keys) == UNKNOWN).all()


@pytest.mark.parametrize("max_bytes", [0, 300, 1 << 20])
def test_word_cache_does_not_change_results(max_bytes):
    rng, computed_words = random.Random(0), []

    def compute_lengths(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, max_bytes)
    for batch_size in [5, 0, 20, 20, 30, 1]:
        lengths = rng.sample(range(30), batch_size)
        assert (
            cache(pa.array(["x" * n for n in lengths], pa.string())).to_pylist()
            == lengths
        )
    assert (len(computed_words) == 30) == (max_bytes > 300)


@pytest.mark.parametrize(
    "limits", [TableLimits(), TableLimits(100, 400, 2)], ids=["one", "many"]
)
def test_alignment_matches_full_text_reference(spark, files, plain, limits):
    rng = random.Random(2)
    parts = [" ", " ", "   ", "\n", "\t", "\xa0", "\u2003", "\u3000", "\x85"]
    parts += ["\x1c", "\x00", "\x01"]
    parts += [
        "'s",
        "'",
        "the",
        "é",
        "ß",
        "12",
        "...",
        "😀",
        "日本",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    documents = [
        *make_edge_case_documents(),
        *enumerate([*texts, "the ▁ mark", "a" * 3000, " " * 99]),
    ]
    docs_df = make_documents_df(spark, documents, "groups", "n_best", "carried")
    rows_by_doc = results(align_tokens(docs_df, files, limits=limits), documents)
    texts = [text for _, text in documents]
    for document, expected in zip(documents, plain.rows(texts, plain.counts(texts))):
        assert {name: rows_by_doc[document][name] for name in expected} == expected
        assert rows_by_doc[document]["carried"] == "mine"


def test_saved_link_counts_score_unseen_texts(spark, files, plain, tmp_path):
    corpus = [generate_text(n, 50) for n in range(5)]
    unseen_texts = [generate_text(9, 50), "Quite unknown words"]
    count_links(make_documents_df(spark, enumerate(corpus)), files).write.parquet(
        str(tmp_path / "table")
    )
    counts_df = spark.read.parquet(str(tmp_path / "table"))
    counts = plain.counts(corpus)
    assert {
        (a, b): count for a, b, count in explode_link_counts(counts_df).collect()
    } == counts

    aligned_df = align_tokens(
        make_documents_df(spark, enumerate(unseen_texts)), files, counts_df
    )
    rows = (
        aligned_df.withColumn("parsed", parse_groups(F.col("groups")))
        .orderBy("doc_id")
        .collect()
    )
    for row, expected in zip(rows, plain.rows(unseen_texts, counts), strict=True):
        assert {name: row[name] for name in expected} == expected
        assert row["parsed"] == plain.groups(row["text"])


def test_handles_input_without_tokens(spark, files):
    assert align_tokens(make_documents_df(spark, []), files).collect() == []
    docs_df = spark.sql(
        "VALUES (1, null), (2, ''), (3, '▁'), (4, string(x'61ff'))"
    ).toDF("id", "text")
    rows = (
        align_tokens(docs_df, files)
        .select(*METRIC_COLUMNS, parse_groups(F.col("groups")))
        .collect()
    )
    assert rows == [(0, 0, 0, 0, 0, 0, [])] * 4


def test_rejects_lossy_tokenizer(spark, files):
    lossy_pair = TokenizerPair(
        vocabulary_path("word_bpe_49k.json"), files.piece_model_path
    )
    with pytest.raises(ValueError):
        count_links(make_documents_df(spark, []), lossy_pair)


def test_tokenizer_alignment_query_matches_reference(spark, small_dir, plain):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            *map(row.get, METRIC_COLUMNS),
            row["groups"] and sha256_hex(row["groups"]),
        )
        for doc_id, row in zip(
            texts, plain.rows(texts.values(), plain.counts(texts.values()))
        )
    ]
    assert sorted(tokenizer_alignment(spark, small_dir).collect()) == sorted(expected)
