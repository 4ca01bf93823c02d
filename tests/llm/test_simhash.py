from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from kickcast.llm.bit_planes import find_close_pairs
from kickcast.llm.queries import near_duplicates
from kickcast.llm.simhash import (
    SimHashRules,
    link_close_fingerprints,
    drop_near_duplicates,
    group_near_duplicates,
)
from kickcast.llm.tables import read_table
from tests.llm.corpora import (
    lowercase_ascii,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    results,
    split_on_whitespace,
)


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(lowercase_ascii(text))
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                components[src] | components[dst], components[src] | components[dst]
            )
    return components


def group_by_hamming_distance(values, radius: int = 3) -> dict:
    values = set(values)
    return groups(
        values,
        ((a, b) for a in values for b in values if (a ^ b).bit_count() <= radius),
    )


def generate_similar_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng, values = np.random.default_rng(5), []
    for _ in range(count):
        is_new_cluster = not values or rng.random() < 0.05
        value = (
            int.from_bytes(rng.bytes(8))
            if is_new_cluster
            else values[rng.integers(len(values))]
        )
        for bit in rng.integers(64, size=rng.integers(1, 7)):
            value ^= 1 << int(bit)
        values.append(value)
    return np.array(values, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_brute_force(radius):
    fingerprints = generate_similar_fingerprints(700)
    bucket_ends = np.repeat([1, 64, 65, 200, 700], [1, 63, 1, 135, 500])
    actual = [
        pair
        for batch in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*batch)
    ]
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert sorted(actual) == [(i, j) for i, j in close_pairs if i < j < bucket_ends[i]]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_similar_fingerprints(400)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    edges = link_close_fingerprints(
        fingerprints_df, SimHashRules(bucket_size=16)
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges]
    assert groups(fingerprints.tolist(), edges) == group_by_hamming_distance(
        fingerprints.tolist()
    )


def test_near_duplicate_groups_match_brute_force(spark):
    similar_docs = [(n, generate_text(1, 400 + 10 * n)) for n in range(12)]
    documents = [
        *make_edge_case_documents(),
        *similar_docs,
        (20, "ONE"),
        (21, "a b"),
        (22, "a b c d"),
    ]
    rows_by_doc = results(
        group_near_duplicates(make_documents_df(spark, documents, "fingerprint")),
        documents,
    )
    fingerprints = {document: fingerprint(document[1]) for document in rows_by_doc}
    components = group_by_hamming_distance(fingerprints.values())
    for document, row in rows_by_doc.items():
        ids = [
            n
            for (n, _), other in fingerprints.items()
            if other in components[fingerprints[document]]
        ]
        min_id = min((n for n in ids if n is not None), default=None)
        assert (row["fingerprint"] % 2**64, row["component_id"]) == (
            fingerprints[document],
            min_id,
        )
        assert row["is_first"] == (document[0] == min_id)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    duplicates = [(n, generate_text(0, 50)) for n in range(5, 400)]
    docs_df = make_documents_df(
        spark,
        [
            *duplicates,
            (5, generate_text(0, 50)),
            (1, None),
            (2, ""),
            (3, generate_text(3, 50)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row["doc_id"] for row in deduplicated_df.collect()) == [1, 3, 5]


def test_empty_table(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_formats_fingerprints_as_hex(spark, small_dir):
    documents = (
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    actual = dict(
        near_duplicates(spark, small_dir).select("doc_id", "fingerprint").collect()
    )
    assert actual == {doc_id: f"{fingerprint(text):016x}" for doc_id, text in documents}
