"""Co-locate rows by key using bucketed tables instead of shuffles.

Match and odds data is mostly long, repeated names. Shuffles are row-oriented, so they take several
times as many bytes as columnar Parquet. Spark can join, group and rank a bucketed table by its
bucket key without a shuffle on every read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickcast.functions.columns import KEY_HASH, all_not_null, hash_prefixed_key
from kickcast.parallelism import shuffle_partitions
from kickcast.scratch import materialize, new_scratch_path

# Up to this row count, a shuffle is faster than creating a bucketed table.
FEW_ROWS = 10_000
# The minimum bucket size justifies a task's overhead. Up to the maximum, an 800 MB task can hold a
# bucket twice without spilling: once sorted for a join or window, and once sorted for the write.
_LEAST_BUCKET_ROWS = 100_000
_MOST_BUCKET_ROWS = 750_000
# Each task writes one file per bucket, so exceed this cap only up to the shuffle partition count.
_MAX_BUCKETS = 256
_IS_OTHER = "_is_other"


@dataclass(frozen=True)
class BucketSpec:
    """The number of buckets to distribute rows across. Zero falls back to a regular shuffle."""

    count: int

    @classmethod
    def fitting(cls, df: DataFrame) -> BucketSpec:
        """Choose a bucket count for tables the size of ``df``, which should be cheap to count."""
        spark, row_count = df.sparkSession, df.count()
        if row_count <= FEW_ROWS:
            return cls(0)
        buckets_for_parallelism = min(
            ceil(row_count / _LEAST_BUCKET_ROWS), spark.sparkContext.defaultParallelism
        )
        buckets_for_memory = min(
            ceil(row_count / _MOST_BUCKET_ROWS),
            max(_MAX_BUCKETS, shuffle_partitions(spark)),
        )
        # Spark treats a table with a single bucket as unbucketed.
        return cls(max(buckets_for_parallelism, buckets_for_memory, 2))

    def by(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Partition ``df`` by ``key``. Buckets cannot be split, so avoid skewed keys."""
        return self.stored_by(df, key) if self.count else df.repartition(*key)

    def distinct_by(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Partition like ``by``, deduplicate, and leave the rows sorted for a join on ``key``.

        ``distinct`` would hold each bucket in two hash tables on top of the join's sort, and spill.
        """
        non_key_cols = [name for name in df.columns if name not in key]
        partitioned_df = self.by(df, key).select("*", hash_prefixed_key(df.columns)[0])
        dedup_window = Window.partitionBy(*key, KEY_HASH, *non_key_cols).orderBy(
            KEY_HASH
        )
        numbered_df = partitioned_df.withColumn(
            "_copy", F.row_number().over(dedup_window)
        )
        return numbered_df.filter(F.col("_copy") == 1).select(*df.columns)

    def stored_by(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Materialize ``df`` for downstream joins or aggregations on ``key``."""
        if not self.count:
            return materialize(df)
        spark = df.sparkSession
        table_name = f"kickcast_buckets_{uuid4().hex}"
        writer = df.write.bucketBy(self.count, *key)
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark), compression="zstd"
        )
        try:
            return spark.table(table_name)
        finally:
            # Drops only the catalog entry: the table is external and the scan is already resolved.
            spark.sql(f"DROP TABLE {table_name}")

    def join(
        self, df: DataFrame, small_df: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with a much smaller table, shuffling only the small side."""
        return (self.stored_by(df, key) if self.count else df).join(
            small_df, list(key), how
        )

    def left_join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        key: Sequence[str],
        within: Sequence[str],
    ) -> DataFrame:
        """Left join two large tables, bucketing by ``within``, a subset of the join key.

        Rows with the same ``within`` values are co-located, so their shared columns compress well.
        """
        right_cols = [name for name in right_df.columns if name not in key]
        union_df, key_window = self._mingled(
            left_df, right_df.filter(all_not_null(key)), key, within
        )
        right_rows = F.collect_list(
            F.when(F.col(_IS_OTHER), F.struct(*right_cols))
        ).over(key_window)
        joined_df = union_df.withColumn("_partners", right_rows).filter(
            ~F.col(_IS_OTHER)
        )
        return joined_df.select(*left_df.columns, F.inline_outer("_partners"))

    def without_keys_in(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        key: Sequence[str],
        within: Sequence[str],
    ) -> DataFrame:
        """Perform a null-safe left anti join on ``key``. See ``left_join`` for the bucketing."""
        union_df, key_window = self._mingled(
            left_df, right_df.select(*key), key, within
        )
        flagged_df = union_df.withColumn(
            "_is_listed", F.max(_IS_OTHER).over(key_window)
        )
        return flagged_df.filter(~F.col("_is_listed")).select(*left_df.columns)

    def _mingled(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        key: Sequence[str],
        within: Sequence[str],
    ) -> tuple[DataFrame, WindowSpec]:
        """Return the union of both sides, partitioned by ``within``, and a window over ``key``.

        A join would require bucketing on the full key, whereas a window accepts any subset of it.
        """
        union_df = left_df.withColumn(_IS_OTHER, F.lit(False)).unionByName(
            right_df.withColumn(_IS_OTHER, F.lit(True)), allowMissingColumns=True
        )
        partitioned_df = self.by(union_df, within).select(
            "*", hash_prefixed_key(within)[0]
        )
        return partitioned_df, Window.partitionBy(KEY_HASH, *key)
