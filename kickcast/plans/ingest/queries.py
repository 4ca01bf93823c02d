"""Queries on landed pages, payloads, scrapes and uploads."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.jobs.odds import ingest_latest_pull
from kickcast.jobs.uploads import load_uploads
from kickcast.operators import quotes
from kickcast.plans.common import AS_OF, open_inputs, open_run, read_input


def odds_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the raw odds table with the soccer prices from the latest pull and return it."""
    inputs, warehouse = open_run(spark, data_dir, output)
    ingest_latest_pull(inputs, warehouse)
    return warehouse["raw_weekly_odds"]


def csv_staging_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV uploads into the four staging tables; return their union with positional field names."""
    inputs, warehouse = open_run(spark, data_dir, output)

    def read_with_positional_names(table_name: str) -> DataFrame:
        table = warehouse[table_name]
        fields = [f"field_{index}" for index in range(2, len(table.columns))]
        renamed = table.toDF("file_id", "record_id", *fields)
        return renamed.select(F.lit(table_name).alias("table_name"), "*")

    tables = map(
        read_with_positional_names, load_uploads(inputs["csv_files"], warehouse)
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
