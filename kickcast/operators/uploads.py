"""Parse uploaded CSV files, each stored as a single string, into typed staging rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.columns import lookup_literal
from kickcast.sources.csv_files import BYTE_ORDER_MARK


class UploadKind(NamedTuple):
    """An upload's file name and columns. The first column is an integer id; the rest are strings."""

    file_name: str
    columns: tuple[str, ...]


# Maps each staging table to its source file.
UPLOAD_KINDS = {
    "raw_flags": UploadKind("country_flags.csv", ("country_id", "country", "flag_url")),
    "raw_teams": UploadKind(
        "teams.csv", ("team_id", "team_name", "league_name", "ground")
    ),
    "raw_leagues": UploadKind(
        "leagues.csv", ("league_id", "league_name", "league_odds", "country")
    ),
    "raw_team_aliases": UploadKind(
        "team_aliases.csv", ("team_id", "team_name", "alias")
    ),
}

# Quoted newlines and commas are not delimiters. A doubled quote parses as adjacent quoted segments.
_RECORD_PATTERN = r'(?:"[^"]*+"?+|[^"\r\n]++|\r(?!\n))++'
_FIELD_PATTERN = r'\G((?:"[^"]*+"|[^",]++)*+),'
_RECORD_ID_PATTERN = r"\A-?[0-9]{1,18}\z"


def split_records(files: DataFrame) -> DataFrame:
    """Split known files into one row per non-header record, with its ``fields`` and any ``problem``."""
    field_counts = {kind.file_name: len(kind.columns) for kind in UPLOAD_KINDS.values()}
    text = F.regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", "")
    lines = F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    records = (
        files.filter(F.col("file_name").isin(list(field_counts)))
        .select(
            "file_id", "file_name", F.posexplode(lines).alias("record_no", "record")
        )
        .filter(F.col("record_no") > 0)
    )
    cells = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    has_valid_field_count = F.size("fields") == lookup_literal(
        F.col("file_name"), field_counts
    )
    has_valid_id = F.get("fields", 0).rlike(_RECORD_ID_PATTERN).eqNullSafe(True)
    reject_reason = F.when(~has_valid_field_count, "field_count").when(
        ~has_valid_id, "bad_id"
    )
    return records.withColumn("fields", F.transform(cells, _parse_cell)).withColumn(
        "problem", reject_reason
    )


def rejected_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("problem").isNotNull()).drop("fields")


def staged_records(records: DataFrame, table_name: str) -> DataFrame:
    """Return a staging table's valid records in its schema, each with its source ``file_id``."""
    file_name, (id_column, *text_columns) = UPLOAD_KINDS[table_name]
    return records.filter(
        (F.col("file_name") == file_name) & F.col("problem").isNull()
    ).select(
        "file_id",
        F.get("fields", 0).try_cast("long").alias(id_column),
        *[
            F.get("fields", index).alias(name)
            for index, name in enumerate(text_columns, 1)
        ],
    )


def _parse_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )
