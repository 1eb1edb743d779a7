"""Roster spreadsheet exports: picking the current file and parsing its table.

Each export arrives as text lines with a preamble, a CSV header on a fixed
line and one record per later line.  Parsing stays in Spark: a pattern splits
records of any width (RFC 4180 quoting), and fields are mapped by the header's
positions through an equi-join on the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from fieldreports.operators.joins import dimension

# One field with the comma before it: quoted with doubled inner quotes, or plain.
# Possessive, so that long fields need no stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

# Roster header names and the columns they load into.
ROSTER_FIELDS = (
    ("Geo ID", "geo_id"),
    ("Geo Name", "geo_name"),
    ("Role", "role"),
    ("First Name", "first_name"),
    ("Last Name", "last_name"),
    ("Business Email Address", "email"),
    ("Start Date", "start_date"),
)


def latest_roster_file(roster_exports: DataFrame, pattern: str) -> DataFrame:
    """The newest export whose whole name matches ``pattern``; ties go to the greater name.

    Fails when no file name matches.
    """
    matching = roster_exports.where(F.col("file_name").rlike(f"^(?:{pattern})$"))
    per_file = matching.groupBy("file_name").agg(
        F.max("created_at").alias("created_at"), F.count_distinct("line_no").alias("line_count")
    )
    best = per_file.agg(
        F.max_by(F.struct("file_name", "created_at", "line_count"), F.struct("created_at", "file_name")).alias("b")
    )
    return best.select(
        F.coalesce(F.col("b.file_name"), F.raise_error(F.lit(f"no roster export matches {pattern}")).cast("string"))
        .alias("file_name"),
        F.col("b.created_at").alias("created_at"),
        F.col("b.line_count").cast("long").alias("line_count"),
    )


def _fields(line: str) -> Column:
    """All fields of a record, unquoted; empty ones are NULL."""
    found = F.regexp_extract_all(F.concat(F.lit(","), F.col(line)), F.lit(_FIELD), F.lit(1))
    return F.transform(found, lambda x: F.nullif(
        F.when(x.startswith('"'), F.replace(F.regexp_replace(x, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(x), F.lit("")))


def load_roster(roster_exports: DataFrame, current: DataFrame, header_line: int = 11) -> DataFrame:
    """Records of the current export under its header, every value kept as text."""
    lines = roster_exports.join(dimension(current.select("file_name")), "file_name", "left_semi")
    header = lines.where(F.col("line_no") == header_line).select(
        F.col("file_name").alias("_hf"), _fields("line").alias("_header")
    )
    records = lines.where((F.col("line_no") > header_line) & (F.length("line") > 0)).select(
        "file_name", "line_no", _fields("line").alias("_fields")
    ).dropDuplicates(["file_name", "line_no"])
    joined = records.join(dimension(header), records["file_name"] == header["_hf"], "inner")
    cols = []
    for title, name in ROSTER_FIELDS:
        pos = F.array_position(F.col("_header"), F.lit(title)).cast("int")
        cols.append(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)).alias(name))
    return joined.select(F.col("line_no").cast("int").alias("line_no"), *cols)
