"""Shared helpers for document operators: keys, materialization and joining results to documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.functions.columns import record
from kickcast.scratch import materialize_measured, new_scratch_path, scratch_scope

DOC_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active writes, and the config value from before the first one.
_active_writers: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str] = {}
_setting_lock = Lock()

# By default Parquet buffers at least 100 rows, regardless of their size.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

ResultColumnsFn = Callable[[Column], Mapping[str, Column]]


def text_hash() -> Column:
    return F.xxhash64("text")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and text, avoiding collisions with the caller's columns."""
    return docs.select("doc_id", text_hash().alias("text_hash"), "text")


def document_sort_key(*within: str) -> Column:
    """Build a sort key that orders by document key (null IDs last), then by the ``within`` columns."""
    sort_cols = {name: F.col(name) for name in [*DOC_KEY, *within]}
    return record(lacks_id=F.col("doc_id").isNull(), **sort_cols)


def with_results(
    docs: DataFrame, expr: Column, results_fn: ResultColumnsFn
) -> DataFrame:
    """Add the columns that ``results_fn`` derives from one expensive per-row expression."""
    temp_name = unique_column_name(docs, "computed")
    return (
        docs.withColumn(temp_name, expr)
        .withColumns(dict(results_fn(F.col(temp_name))))
        .drop(temp_name)
    )


def join_results(
    docs: DataFrame, doc_results: DataFrame, results_fn: ResultColumnsFn
) -> DataFrame:
    """Left join ``doc_results`` on the document key and add the columns ``results_fn`` derives.

    ``results_fn`` receives the joined row as a struct, which is null for unmatched documents.
    """
    result_name = unique_column_name(docs, "found")
    hash_name = unique_column_name(docs, "text_hash")
    result = F.col(result_name)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.col(hash_name) == result["text_hash"]
    )
    # Hashing before the join keeps the text out of the shuffle unless it is used downstream.
    hashed = docs.withColumn(hash_name, text_hash())
    # Never broadcast the results: they grow with the corpus and decompress to many times their file size.
    joined = hashed.join(
        doc_results.select(F.struct("*").alias(result_name)).hint("merge"),
        join_condition,
        "left",
    )
    return joined.withColumns(dict(results_fn(result))).drop(result_name, hash_name)


def filter_documents(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows with ``filter_fn``, keeping its changes to ``text`` and preserving other columns."""
    passthrough = F.struct("*").withField("text", F.lit(None).cast("string"))
    filtered = filter_fn(docs.select("doc_id", "text", passthrough.alias("rest")))
    return filtered.select(
        F.col("rest").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def stored(rows: DataFrame) -> DataFrame:
    return materialize_with_count(rows)[0]


def materialize_with_count(
    rows: DataFrame, count_col: str = "*"
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows where ``count_col`` is not null."""
    materialized, metrics = materialize_with_metrics(rows, count=F.count(count_col))
    return materialized, metrics["count"]


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a DataFrame to shared scratch storage, collect metrics and free its shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_measured(rows, **metrics)


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Materialize like ``stored``, but buffer only a few rows, as each may be megabytes in size."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate data it wrote."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        df = build_fn()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def word_count(single_spaced_text: Column) -> Column:
    text = single_spaced_text
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1


def remove_at_indices(array_col: Column, indices: Column) -> Column:
    """Remove the array elements at the given zero-based indices, in linear time."""

    def take_remaining(array: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(array) - 1), indices
        )
        return F.transform(remaining_indices, lambda i: array[i])

    # Bind the array to a lambda variable so it is not recomputed for every element.
    return F.transform(F.array(array_col), take_remaining)[0]


def unique_column_name(docs: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files.

    Shuffles here are as large as the corpus, and Spark would keep them until garbage collection.
    The setting is session-wide, so only the last concurrent thread to exit restores it.
    """
    with _setting_lock:
        _previous_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        _active_writers[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _setting_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _previous_settings.pop(spark))
