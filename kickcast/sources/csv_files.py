"""Read and write hand-editable CSV: UTF-8 with a byte-order mark, header and CRLF line endings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickcast.scratch import new_scratch_path, scratch_scope
from kickcast.sources.folders import Folder

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_WRITE_OPTIONS = {
    "lineSep": "\r\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained CSV. Empty fields become null; malformed records fail the read."""
    return spark.read.csv(
        path, schema, header=True, multiLine=True, escape='"', mode="FAILFAST"
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write spreadsheet-compatible CSV files to a new directory, preserving whitespace."""
    # Prefix the first column name with the BOM so that the header puts it at each file's start.
    first_column = rows.columns[0]
    with_bom = rows.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    with_bom.write.csv(path, header=True, **_WRITE_OPTIONS)


def write_csv_file(rows: DataFrame, folder: str, name: str) -> None:
    """Write a single new CSV file for manual editing, sorted by its first column.

    The cluster sorts and formats the rows; the part files are then streamed into the output file.
    """
    spark = rows.sparkSession
    header = BYTE_ORDER_MARK + ",".join(rows.columns) + _WRITE_OPTIONS["lineSep"]
    with scratch_scope(spark):
        parts_path = new_scratch_path(spark)
        rows.orderBy(rows.columns[0]).write.csv(parts_path, **_WRITE_OPTIONS)
        Folder(spark, folder).create_text(
            name, header, followed_by=Folder(spark, parts_path)
        )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively, returning one row per file in the ``csv_files`` schema."""
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
    )
