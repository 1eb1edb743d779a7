"""Exported workbooks read back as the rows they were made from."""

from __future__ import annotations

import csv
import glob
import os

from pyspark.sql import functions as F

from fieldreports.functions.text import delimited
from fieldreports.jobs import export, ranked
from fieldreports.sources.sinks import write_text_files
from tests.conftest import assert_same, duck, folder


def read_back(path: str) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_every_sheet_is_a_file(spark, out_dir):
    for data in (folder("sf0.001"), folder("odd")):
        rows = export.export_workbooks(spark, data, out_dir)
        assert_same(rows, duck(data), export.EXPORT_WORKBOOKS_SQL)
        sheets = {}
        for r in sorted(rows.collect(), key=lambda r: r.row_no):
            sheets.setdefault((r.artifact_name, r.sheet_no, r.sheet_label), []).append(["" if v is None else str(v) for v in r[6:]])
        files = {os.path.relpath(f, f"{out_dir}/workbooks/data_week=2026-07-31"): read_back(f)
                 for f in glob.glob(f"{out_dir}/workbooks/data_week=2026-07-31/**/*.csv", recursive=True)}
        assert len(files) == ranked.sheet_manifest(spark, data, out_dir).count()
        named = {f"{book}/{no:02d} {label.replace('/', '-')}.csv": lines for (book, no, label), lines in sheets.items()}
        heads = {tuple(lines[0]) for lines in files.values()}
        assert len(heads) == 1 and {"region", "INHAVIA 202508", "INHAVIA 202607", "npi"} <= set(*heads)
        assert {name: lines[1:] for name, lines in files.items() if len(lines) > 1} == named


def test_odd_text_reads_back_unchanged(spark, out_dir):
    # Made-up values with everything that has a meaning in delimited text.
    values = ['a,b', 'say "hi"', '"', "two\nlines", "\r\n", "  blanks  ", "", "\t", "'0123", "é/ü", "x" * 5000]
    rows = spark.createDataFrame([(i, v, None) for i, v in enumerate(values)], "line_no int, a string, b string")
    lines = rows.select((F.col("line_no") % 2).alias("file"), "line_no", delimited(["line_no", "a", "b"]).alias("line"))
    names = {0: "even/one.csv", 1: "odd.csv"}
    for _ in range(2):  # the second write replaces the first
        write_text_files(lines, names, f"{out_dir}/text")
        back = {n: read_back(f"{out_dir}/text/{name}") for n, name in names.items()}
        assert back == {n: [[str(i), v, ""] for i, v in enumerate(values) if i % 2 == n] for n in names}
    assert not glob.glob(f"{out_dir}/text/file=*")
    first = delimited([F.lit(""), F.lit(None)])
    assert spark.range(1).select(first).first()[0] == '"",'
