from __future__ import annotations

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from kickcast.llm.documents import stored, materialize_and_clean_up
from kickcast.parallelism import run_concurrently


def test_concurrent_materialization_preserves_spark_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    run_concurrently(
        spark, *[partial(stored, spark.range(10**n).repartition(2)) for n in range(6)]
    )
    assert spark.conf.get(config_key) == original_value


def test_materialize_and_clean_up_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = stored(spark.range(3, numPartitions=1))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("id > 0")

    assert materialize_and_clean_up(spark, build_result).count() == 2
    assert intermediate_files and not any(map(Path.exists, intermediate_files))
